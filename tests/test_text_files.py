import sys

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import xxhash64

from tests.support.compare import rows_of
from tests.support.odd_data import EXPECTED_REJECT_REASONS
from warpweft.frames import create_small_df
from warpweft.session import session_settings
from warpweft.sources.label_text import read_labels, write_labels
from warpweft.sources.matrix_text import (
    check_lines,
    read_entries,
    read_lines,
    read_partitioned_matrices,
    write_entries,
)


def test_lines_get_first_matching_reject_reason(spark):
    lines = create_small_df(
        spark, enumerate(EXPECTED_REJECT_REASONS), "n int, line string"
    )
    validated_df = check_lines(lines, (30, 12)).frame
    assert (
        dict(
            zip(
                EXPECTED_REJECT_REASONS,
                (row.reason for row in validated_df.orderBy("n").collect()),
            )
        )
        == EXPECTED_REJECT_REASONS
    )


def test_entries_round_trip_losslessly(spark, tmp_path):
    values = [0.1, 1 / 3, -2e-3, 2e23, 5e-324, sys.float_info.max, 0.0, 0.0]
    entries = [(-(2**63), 2**63 - 1, value) for value in values]
    path = str(tmp_path / "matrix")
    write_entries(create_small_df(spark, entries, "i long, j long, v double"), path)
    assert rows_of(read_entries(spark, path)) == sorted(entries)


def test_strict_read_fails_on_invalid_line(spark, tmp_path):
    (tmp_path / "matrix.csv").write_text("0,0,1\n5,0,1\n")
    with pytest.raises(PySparkException, match="out_of_shape: 5,0,1"):
        read_entries(spark, str(tmp_path), (2, 2)).count()


def test_partitions_are_matched_to_shapes_by_exact_name(spark, tmp_path):
    for name in ("007", "7"):
        (tmp_path / "input" / f"matrix={name}").mkdir(parents=True)
        (tmp_path / "input" / f"matrix={name}" / "lines.csv").write_bytes(
            b"0,1,2\r\n3,0,1\r\n"
        )
    shapes = create_small_df(
        spark, [("007", 2, 2)], "matrix string, n_rows long, n_cols long"
    )
    entries = read_partitioned_matrices(
        spark, str(tmp_path / "input"), shapes, str(tmp_path / "rejected")
    )
    assert rows_of(entries) == [("007", 0, 1, 2.0)]
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 3


def test_label_order_is_preserved_across_files_and_splits(spark, tmp_path):
    labels = spark.range(-500, 2500).selectExpr(
        "id * 7 AS id", "IF(id = 9, NULL, int(pmod(id * id, 13))) AS label"
    )
    expected = [
        n * n % 13 if n != 9 and n * n % 13 < 12 else -1 for n in range(-500, 2500)
    ]
    path = tmp_path / "labels"
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "300",
    }
    with session_settings(spark, small_partitions_conf):
        write_labels(labels.orderBy(xxhash64("id")), 12, str(path))
        assert rows_of(read_labels(spark, str(path))) == list(enumerate(expected))

    part_files = sorted(path.glob("part-*"))
    assert len(part_files) > 1
    assert "".join(part_file.read_text() for part_file in part_files) == "".join(
        f"{label}\n" for label in expected
    )


def test_writers_fail_if_output_dir_exists(spark, tmp_path):
    df = spark.range(1).selectExpr("id", "0 AS label", "id AS i", "id AS j", "1D AS v")
    with pytest.raises(FileExistsError):
        write_labels(df, 2, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_entries(df, str(tmp_path))


def test_byte_order_mark_is_allowed_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "matrix.csv").write_text(
        "\N{BOM}0,0,1\n\N{BOM}1,1,2\n", encoding="utf-8"
    )
    lines = check_lines(read_lines(spark, str(tmp_path)))
    assert rows_of(lines.accepted) == [(0, 0, 1.0)]
    assert rows_of(lines.rejected) == [("\N{BOM}1,1,2", "bad_index")]
