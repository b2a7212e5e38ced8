"""Tests for the file-based jobs, mostly run through the CLI."""

import json

import numpy as np
import pytest

from tests.support.compare import rows_of
from tests.support.dense import Dense
from warpweft.cli import main
from warpweft.clustering.starts import random_labels
from warpweft.frames import create_small_df
from warpweft.jobs.compaction import write_compact_matrix
from warpweft.jobs.settings import JobSettings
from warpweft.jobs.validation import validate_lines

MATRIX = Dense.of(
    [
        [3, 2, 0, 0, 0],
        [2, 3, 1, 0, 0],
        [0, 0, 0, 0, 0],
        [0, 0, 2, 3, 1],
        [0, 1, 0, 2, 4],
    ]
)

# Synthetic invalid lines: a header and an entry with an out-of-bounds index.
BAD_LINES = {"i,j,value": "bad_index", "9,0,1": "out_of_shape"}


def format_matrix_text(values):
    return "".join(f"{i},{j},{values[i, j]}\n" for i, j in np.argwhere(values))


def read_output_lines(folder):
    return "".join(
        part.read_text() for part in sorted(folder.glob("part-*"))
    ).splitlines()


def read_output_matrix(folder, shape):
    entries = [
        (int(i), int(j), float(v))
        for i, j, v in (line.split(",") for line in read_output_lines(folder))
    ]
    return Dense.from_entries(entries, *map(range, shape)).a


@pytest.fixture
def required(tmp_path):
    (tmp_path / "matrix.csv").write_text(
        format_matrix_text(MATRIX.a) + "\n".join(BAD_LINES)
    )
    return {
        "input-path": str(tmp_path / "matrix.csv"),
        "n-rows": 5,
        "n-cols": 5,
        "k": 3,
        "max-iterations": 30,
        "epsilon": 1e-9,
        "results-path": str(tmp_path / "results"),
    }


def to_cli_flags(settings):
    return [f"--{key}={value}" for key, value in settings.items()]


@pytest.mark.parametrize(
    ("extra", "rules"),
    [
        (["--method=rowMatrix", "--center"], {}),
        (["--method=block", "--center"], {}),
        ([], {"center": False, "last": False}),
    ],
    ids=["row", "block", "fallbacks"],
)
def test_run_writes_labels_report_and_rejected_lines(
    spark, tmp_path, required, extra, rules
):
    main(["run", *to_cli_flags(required), *extra])

    expected = MATRIX.fit(dict(random_labels(spark.range(5), 3).collect()), 3, **rules)
    assert read_output_lines(tmp_path / "results") == [
        str(label) for label in expected.rows.values()
    ]
    report = json.loads((tmp_path / "results-report" / "report.json").read_text())
    assert report["criteria"][: len(expected.criteria)] == pytest.approx(
        expected.criteria
    )
    assert report["rejected_lines"] == 2
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "results-report" / "rejected")).collect()
        )
        == BAD_LINES
    )


def test_export_uses_config_file_with_cli_override(spark, tmp_path, required):
    config_path = tmp_path / "job.toml"
    file_settings = required | {"algorithm": "modularity"}
    del file_settings["k"], file_settings["max-iterations"], file_settings["epsilon"]
    config_path.write_text(
        "".join(f"{key} = {value!r}\n" for key, value in file_settings.items())
    )
    main(["run", f"--config={config_path}", "--algorithm=compute-independence"])

    expected = np.divide(*MATRIX.scaled())
    assert len(read_output_lines(tmp_path / "results")) == np.count_nonzero(expected)
    assert (read_output_matrix(tmp_path / "results", (5, 5)) == expected).all()


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"epsilon": None, "k": None}, "missing required settings: k, epsilon"),
        ({"algorithm": "other"}, "unknown algorithm"),
        ({"method": "other"}, "unknown method"),
        ({"k": 0}, "at least 1"),
        ({"center": "no"}, "must be of type bool"),
        ({"centre": True}, "unknown settings: centre"),
    ],
)
def test_invalid_settings_raise_value_error(required, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        JobSettings.from_mapping(required | change)


def test_cli_exits_without_writing_when_required_setting_is_missing(
    tmp_path, required, capsys
):
    del required["n-cols"]
    with pytest.raises(SystemExit):
        main(["run", *to_cli_flags(required)])
    assert "n_cols" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["matrix.csv"]


def test_multiply_writes_products_and_report(spark, tmp_path, required):
    operand = np.arange(10.0).reshape(5, 2)
    operand_path = tmp_path / "operand.csv"
    operand_path.write_text(format_matrix_text(operand))
    common_settings = {
        key: required[key] for key in ("input-path", "n-rows", "n-cols", "results-path")
    }
    main(
        [
            "multiply",
            *to_cli_flags(common_settings),
            "--operand",
            str(operand_path),
            "2",
            "--first-rows=2",
        ]
    )

    product = (MATRIX.a @ operand).tolist()
    expected = [("all", i, product[i]) for i in (0, 1, 3, 4)] + [
        ("first_2", i, product[i]) for i in (0, 1)
    ]
    assert (
        rows_of(
            spark.read.parquet(str(tmp_path / "results" / "products")).drop("operand")
        )
        == expected
    )
    assert json.loads((tmp_path / "results" / "report.json").read_text()) == {
        "rejected_lines": 2,
        "extent_entries": {"all": 11, "first_2": 5},
        "operand_entries": {str(operand_path): 9},
        "product_rows": {
            "all": {str(operand_path): 4},
            "first_2": {str(operand_path): 2},
        },
    }


def test_validation_accepts_or_quarantines_every_line(spark, tmp_path):
    raw_lines = [("a", "0,1,2"), ("a", "0,1,2"), ("a", None), ("b", "0,0,1")]
    lines_df = create_small_df(spark, raw_lines, "matrix string, line string")
    shapes_df = create_small_df(
        spark, [("a", 1, 1), ("a", 0, 2)], "matrix string, n_rows long, n_cols long"
    )
    result = validate_lines(lines_df, shapes_df, str(tmp_path / "checked"))
    assert rows_of(result.entries) == [("a", 0, 1, 2.0)] * 2
    assert rows_of(result.quarantine) == [
        ("a", None, "too_few_fields"),
        ("b", "0,0,1", "out_of_shape"),
    ]
    assert set(result.counts.collect()) == {
        ("a", None, 2),
        ("a", "too_few_fields", 1),
        ("b", "out_of_shape", 1),
    }


def test_compaction_writes_matrix_shape_and_id_mappings(spark, tmp_path):
    entries = [(50, -3, 1.0), (50, -3, 1.0), (7, 2**50, 4.0), (9, 8, 1.0), (9, 8, -1.0)]
    output_dir = tmp_path / "compact"
    write_compact_matrix(
        create_small_df(spark, entries, "i long, j long, v double"), str(output_dir)
    )
    assert json.loads((output_dir / "shape.json").read_text()) == {
        "n_rows": 2,
        "n_cols": 2,
    }
    assert read_output_matrix(output_dir / "matrix", (2, 2)).tolist() == [
        [0, 4],
        [2, 0],
    ]
    assert rows_of(spark.read.parquet(str(output_dir / "row_ids"))) == [(7, 0), (50, 1)]
    assert rows_of(spark.read.parquet(str(output_dir / "col_ids"))) == [
        (-3, 0),
        (2**50, 1),
    ]
