"""Scalability tests for large, skewed data: hot key salting, size limits and predicate pushdown."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import get_physical_plan
from tests.support.dense import Dense, index_labels_by_side, make_labels_df
from warpweft import CoClustering, FitSettings, SparseMatrix, fit
from warpweft.clustering import strips
from warpweft.clustering.sweeps import SweepRunner, to_single_run_labels
from warpweft.operators import joins, modularity
from warpweft.operators.joins import hot_keys, join_many_to_many, lookup_join
from warpweft.plans import matrices
from warpweft.session import session_settings

N_ROWS = 150_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are duplicates of one matrix entry."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 5, pmod(xxhash64(id), 300)) AS i",
        "IF(id % 3 = 0, 7, id % 200) AS j",
        "1D AS v",
    )


@pytest.fixture
def fixed_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def evict_cached_blocks(spark):
    """Remove all cached blocks directly from the block manager to simulate executor loss."""
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    first_block_ids = [
        spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
        for rdd_id in spark._jsc.getPersistentRDDs()
    ]
    assert any(
        block_manager.getStatus(block_id).isDefined() for block_id in first_block_ids
    )
    for block_id in first_block_ids:
        block_manager.removeRdd(block_id.rddId())
    assert not any(
        block_manager.getStatus(block_id).isDefined() for block_id in first_block_ids
    )


def test_lookup_join_salts_hot_key_above_broadcast_limit(
    spark, skewed, no_broadcast, fixed_partitions
):
    lookup_df = spark.range(100).selectExpr("id AS j", "id * 2 AS twice")
    joined = lookup_join(skewed, lookup_df, "j", "left")
    assert hot_keys(skewed, "j") == {7: pytest.approx(N_ROWS / 3, rel=0.4)}
    assert "Broadcast" not in get_physical_plan(joined)
    assert (
        max_partition_share(joined)
        < 0.2
        < max_partition_share(skewed.join(lookup_df, "j", "left"))
    )
    assert (
        joined.filter("twice <=> IF(j < 100, j * 2, NULL)").count()
        == joined.count()
        == N_ROWS
    )


def test_lookup_join_salts_null_keys(spark, skewed, no_broadcast, fixed_partitions):
    joined = lookup_join(
        skewed.selectExpr("nullif(j, 7) AS j"), spark.range(100).toDF("j"), "j", "left"
    )
    assert max_partition_share(joined) < 0.2
    assert joined.count() == N_ROWS


def test_salt_count_scales_with_hot_key_row_count(
    spark, skewed, no_broadcast, fixed_partitions
):
    lookup_df = spark.range(100).toDF("j")
    plans = [
        get_physical_plan(lookup_join(skewed, lookup_df, "j", hot=lambda: {7: n_rows}))
        for n_rows in (10**6, 10**10)
    ]
    assert "THEN 128" in plans[0] and "THEN 16384" in plans[1]
    assert 10**10 / joins.salt_count(spark, 10**10) <= joins.ROWS_PER_SALT


def test_many_to_many_join_splits_high_fanout_key_that_is_not_hot(
    spark, no_broadcast, fixed_partitions
):
    left, right = (
        spark.range(9_000).selectExpr(f"IF(id < {n}, -1, id) AS t", f"id AS v{n}")
        for n in (8_000, 600)
    )
    joined = join_many_to_many(left, right, "t", 9_000)
    assert not hot_keys(left, "t") and not hot_keys(right, "t")
    assert max_partition_share(joined) < 0.3 and joined.count() == 8_000 * 600 + 1_000


def test_distributed_sweep_does_not_shuffle_cached_strips(spark, skewed):
    initial_labels = to_single_run_labels(
        make_labels_df(spark, [j % 4 for j in range(200)])
    )
    with SweepRunner(
        SparseMatrix.shaped(skewed, 300, 200),
        initial_labels,
        FitSettings(4, method="block"),
    ) as runner:
        plan_above_cache, _, _ = get_physical_plan(runner.row_labels()).partition(
            "InMemoryTableScan"
        )
    assert (
        "FlatMapCoGroupsInArrow" in plan_above_cache
        and "Exchange" not in plan_above_cache
    )


def test_join_with_hot_keys_on_both_sides_matches_plain_join(
    spark, skewed, no_broadcast, fixed_partitions
):
    def make_skewed_df(hot_key, value_col):
        return spark.range(N_ROWS, numPartitions=8).selectExpr(
            f"IF(id % 3 = 0, {hot_key}, id) AS t", f"id AS {value_col}"
        )

    left = make_skewed_df(1, "a")
    right = make_skewed_df(2, "b")
    joined = join_many_to_many(left, right, "t", N_ROWS)
    checksum_exprs = ["count(*)", "bit_xor(xxhash64(a, b))"]
    assert (
        joined.selectExpr(*checksum_exprs).first()
        == left.join(right, "t").selectExpr(*checksum_exprs).first()
    )
    assert max_partition_share(joined) < max_partition_share(left.join(right, "t"))


def test_fit_with_hot_cell_across_many_tasks(spark, monkeypatch, skewed, either_budget):
    monkeypatch.setattr(strips, "MAX_STRIP_ENTRIES", 20_000)
    monkeypatch.setattr(strips, "MAX_TABLE_CELLS", 250)
    dense = Dense.from_entries(
        skewed.groupBy("i", "j").sum("v").collect(), range(300), range(200)
    )
    initial_labels = dict(
        enumerate(np.random.default_rng(0).integers(4, size=200).tolist())
    )
    model = fit(
        SparseMatrix.shaped(skewed, 300, 200),
        FitSettings(4, max_iterations=1),
        make_labels_df(spark, initial_labels),
    )
    assert (
        index_labels_by_side(model.labels.collect())
        == dense.fit(initial_labels, 4, sweeps=2).labels
    )
    assert "WindowGroupLimit" in get_physical_plan(model.top_columns(3))


@pytest.mark.parametrize("method", ["row", "block"])
def test_fit_recovers_from_cache_eviction(spark, method):
    dense = Dense.of(np.random.default_rng(3).poisson(0.6, (30, 24)))
    initial_labels = {j: j % 4 for j in dense.cols}
    with SweepRunner(
        dense.to_spark(spark),
        to_single_run_labels(make_labels_df(spark, initial_labels)),
        FitSettings(4, method=method),
    ) as runner:
        for _ in range(2):
            runner.step()
            evict_cached_blocks(spark)
        model = CoClustering.from_sweeps(runner)
    assert (
        index_labels_by_side(model.labels.collect())
        == dense.fit(initial_labels, 4, sweeps=2).labels
    )


def test_dense_export_is_partitioned_by_output_size(spark, monkeypatch):
    monkeypatch.setattr(modularity, "MAX_TASK_CELLS", 100)
    cells = modularity.modularity_matrix(Dense.of(np.eye(40, 50)).to_spark(spark))
    assert cells.rdd.getNumPartitions() == 20


def test_row_slice_uses_predicate_pushdown(spark, sample_tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(i,3999)" in get_physical_plan(
            matrices.row_slice(spark, sample_tables)
        )
