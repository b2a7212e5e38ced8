"""Tests that sweeps clean up their shuffle files and that multi-run fits use little driver memory."""

from pathlib import Path

import numpy as np
import pytest

from tests.support.dense import Dense
from warpweft import FitSettings, SparseMatrix
from warpweft.clustering import sweeps as sweep_loop
from warpweft.clustering.starts import random_initial_labels
from warpweft.clustering.strips import RowSizeEstimate, RowStrips
from warpweft.clustering.sweeps import SweepRunner
from warpweft.operators.joins import BROADCAST_CONFIG_KEY
from warpweft.session import session_settings


def list_shuffle_ids_on_disk(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("method", ["row", "block"])
def test_shuffle_files_do_not_accumulate_across_sweeps(spark, method):
    matrix = Dense.of(np.random.default_rng(0).poisson(0.1, (200, 150))).to_spark(spark)
    with SweepRunner(
        matrix,
        random_initial_labels(matrix.cols.ids, 4, 2),
        FitSettings(4, method=method),
        [4, 4],
    ) as runner:
        initial_shuffle_ids = list_shuffle_ids_on_disk(spark)
        for _ in range(4):
            runner.step()
        # Cleanup is asynchronous, so files from the last shuffle may still exist.
        assert (
            runner.progress[0, 0].sweeps == 4
            and len(list_shuffle_ids_on_disk(spark) - initial_shuffle_ids) <= 1
        )


def test_nine_runs_are_broadcast_within_fifty_bytes_per_column(spark, monkeypatch):
    dense = Dense.of(np.random.default_rng(1).poisson(0.3, (60, 40)))
    matrix = dense.to_spark(spark)
    initial_labels = random_initial_labels(matrix.cols.ids, 5, 9)
    monkeypatch.setattr(sweep_loop, "ShuffleSweeper", None)
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "2000"}), SweepRunner(
        matrix, initial_labels, FitSettings(5), [5] * 9
    ) as runner:
        runner.finish()
        actual = runner.col_labels().collect()
    initial_label_rows = initial_labels.collect()
    for run in range(9):
        expected = dense.fit({j: labels[run] for j, labels in initial_label_rows}, 5)
        assert {col.id: col.label for col in actual if col.run == run} == expected.cols
        assert {col.id: col.score for col in actual if col.run == run} == pytest.approx(
            expected.col_scores
        )


def test_sweep_collects_only_column_bitmask_and_changed_labels(spark, monkeypatch):
    matrix = Dense.of(np.random.default_rng(2).poisson(0.3, (8, 2_000))).to_spark(spark)
    collected = []
    original_reduce = RowStrips.reduce_by_column
    monkeypatch.setattr(
        RowStrips,
        "reduce_by_column",
        lambda *args: collected.append(original_reduce(*args)) or collected[-1],
    )
    with SweepRunner(
        matrix, random_initial_labels(matrix.cols.ids, 3, 1), FitSettings(3)
    ) as runner:
        runner.finish()
    arrays = [
        value
        for result in collected[-1]
        for value in vars(result).values()
        if isinstance(value, np.ndarray)
    ]
    assert sum(array.nbytes for array in arrays) < 2_000


def test_runs_share_one_shuffle_record_per_strip_and_bucket(spark, monkeypatch):
    dense = Dense.of(
        np.random.default_rng(3).poisson([3.0] * 3 + [0.05] * 40 + [0.0] * 2, (60, 45))
    )
    matrix = dense.to_spark(spark)
    repartition_calls = []
    initial_labels = random_initial_labels(matrix.cols.ids, 4, 5)
    df_class = type(matrix.stored)
    original_repartition = df_class.repartitionById

    def spy_repartition(df, n_buckets, key):
        repartition_calls.append((df.count(), n_buckets))
        return original_repartition(df, n_buckets, key)

    monkeypatch.setattr("warpweft.clustering.strips.task_count", lambda *_: 3)
    monkeypatch.setattr(df_class, "repartitionById", spy_repartition)
    with SweepRunner(matrix, initial_labels, FitSettings(4), [4] * 5) as runner:
        runner.finish()
        actual = runner.col_labels().collect()
    assert set(repartition_calls) == {(9, 3)}
    initial_label_rows = initial_labels.collect()
    for run in range(5):
        expected = dense.fit({j: labels[run] for j, labels in initial_label_rows}, 4)
        assert {col.id: col.label for col in actual if col.run == run} == expected.cols
        assert {col.id: col.score for col in actual if col.run == run} == pytest.approx(
            expected.col_scores
        )


def test_sampled_short_rows_are_not_classified_as_long(spark, monkeypatch):
    monkeypatch.setattr("warpweft.clustering.strips.MAX_STRIP_ENTRIES", 1_000)
    entries = spark.range(60_000).selectExpr(
        "IF(id < 30000, 0, id DIV 10) AS i", "id % 10 AS j", "1D AS v"
    )
    assert RowSizeEstimate.of(
        SparseMatrix.shaped(entries, 6_000, 10), 4
    ).long_rows.tolist() == [0]
