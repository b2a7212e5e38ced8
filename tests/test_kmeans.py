import json

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.support.compare import get_physical_plan, rows_of
from tests.support.dense import (
    Dense,
    index_labels_by_side,
    load_doc_term_matrix,
    load_text_matrix,
)
from warpweft import ModularityCoClustering, SparseMatrix
from warpweft.clustering import strips
from warpweft.clustering.kmeans import kmeans_col_labels
from warpweft.clustering.kmeans.broadcast import broadcast_space
from warpweft.clustering.kmeans.seeding import cluster_by_distances
from warpweft.clustering.kmeans.shuffle import shuffle_space
from warpweft.clustering.routed_strips import RoutedStrips, concat_array_field
from warpweft.functions.portable import hash_to_uniform
from warpweft.plans import fits
from warpweft.storage import ScratchSpace


def assert_valid_kmeans(dense, result_df, center=True):
    rows = rows_of(result_df)
    labels = {j: label for j, label, _ in rows}
    distances = dense.distances_to_means(labels, center)
    assert [j for j, _, _ in rows] == dense.cols
    expected = [distances[labels[j]][idx] for idx, j in enumerate(dense.cols)]
    assert [distance for _, _, distance in rows] == pytest.approx(
        expected, rel=1e-9, abs=1e-9
    )
    assert dense.share_nearest_own_mean(labels, center) >= 0.95
    return labels


def test_kmeans_produces_valid_term_clusters(spark, tables):
    labels = assert_valid_kmeans(
        load_doc_term_matrix(tables), fits.kmeans_col_labels(spark, tables)
    )
    assert len(set(labels.values())) >= 10


def test_only_identical_columns_share_a_label(spark, either_budget):
    groups = [0, 1, 0, 2, 1, 0, 3, 3]
    dense = Dense.of(np.array([[4, 0, 0], [0, 4, 0], [0, 0, 4], [0, 0, 0]])[groups].T)
    labels = assert_valid_kmeans(dense, kmeans_col_labels(dense.to_spark(spark), 6))
    assert len(set(zip(groups, labels.values()))) == len(set(labels.values())) == 4


def test_best_run_on_uncentred_columns_recovers_separated_clusters(spark):
    groups = np.array([0, 1, 1, 0, 1, 0])
    noise = np.random.default_rng(0).integers(3, size=(4, 6))
    dense = Dense.of(np.array([[50, 0, 50, 0], [0, 50, 0, 50]])[groups].T + noise)
    labels = assert_valid_kmeans(
        dense,
        kmeans_col_labels(dense.to_spark(spark), 2, center=False, runs=2),
        center=False,
    )
    assert len(set(zip(groups, labels.values()))) == len(set(labels.values())) == 2


def make_clustered_matrix():
    """Build a matrix with six column clusters and return it with the true labels.

    If seeding sampled by norm alone, every centroid would come from the many high-norm columns.
    """
    groups = np.repeat(np.arange(6), [150, 60, 8, 20, 3, 40])
    magnitudes = np.array([9_000, 2_000, 700, 200, 300, 60])
    noise = np.random.default_rng(0).integers(3, size=(18, len(groups)))
    return (
        Dense.of(np.repeat(np.diag(magnitudes), 3, axis=0)[:, groups] + noise),
        groups,
    )


@pytest.mark.parametrize("seed", range(4))
def test_single_run_recovers_clusters_with_unequal_norms(spark, seed):
    dense, groups = make_clustered_matrix()
    labels = [
        label
        for _, label, _ in rows_of(
            kmeans_col_labels(dense.to_spark(spark), 6, seed=seed)
        )
    ]
    assert len(set(zip(groups, labels))) == len(set(labels)) == 6


def test_seeding_adds_rounds_when_duplicates_dominate_candidates(spark):
    groups = np.repeat(np.arange(4), 20)
    dense = Dense.of(np.diag([10**6, 10**4, 10**2, 1])[:, groups])
    result_df = kmeans_col_labels(
        dense.to_spark(spark), 4, center=False, seeding_rounds=1
    )
    assert (
        len(
            {(group, label) for group, (_, label, _) in zip(groups, rows_of(result_df))}
        )
        == 4
    )
    assert {distance for *_, distance in rows_of(result_df)} == {0}


@pytest.mark.parametrize("space", [broadcast_space, shuffle_space])
def test_seeding_round_matches_brute_force(spark, space):
    dense = Dense.of(np.random.default_rng(1).poisson(2.0, (12, 30)))
    candidates = [17, 3, 25, 0, 9]
    points = np.divide(*dense.scaled()).T
    distances = np.square(points[:, None] - points[candidates]).sum(axis=2)
    with space(dense.to_spark(spark), 2, center=True) as backend:
        backend.forget()
        backend.approach(candidates[:3], 3)
        np.testing.assert_allclose(
            backend.approach(candidates, 2), distances[candidates, 3:], atol=1e-9
        )
        assert (
            backend.followers(5).tolist()
            == np.bincount(distances.argmin(axis=1)).tolist()
        )
        priorities = distances.min(axis=1) / hash_to_uniform(np.arange(30), 7, 2)
        assert backend.draw(30, 7, 2) == np.argsort(-priorities)[:25].tolist()


def test_candidates_are_clustered_from_pairwise_distances():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 3))
    weights = rng.integers(1, 50, 40)
    cost, labels = cluster_by_distances(
        np.square(points[:, None] - points).sum(axis=2), weights, 5, rng
    )
    centroids = np.array(
        [
            np.average(points[labels == cluster], 0, weights[labels == cluster])
            for cluster in range(5)
        ]
    )
    centroid_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.array_equal(
        labels, centroid_distances.argmin(axis=1)
    ) and cost == pytest.approx(weights @ centroid_distances.min(axis=1))


def test_distributed_rounds_do_not_reshuffle_entries_with_skewed_row(
    spark, monkeypatch, no_broadcast
):
    plans, original_replace = [], ScratchSpace.replace
    monkeypatch.setattr(
        ScratchSpace,
        "replace",
        lambda *args: plans.append(get_physical_plan(args[2]))
        or original_replace(*args),
    )
    monkeypatch.setattr(strips, "MAX_STRIP_ENTRIES", 8_000)
    dense = Dense.of(np.random.default_rng(3).poisson(2.0, (10, 12)))
    skewed_entries = spark.range(24_000).selectExpr(
        "7L AS i", "id % 12 AS j", "1D AS v"
    )
    matrix = SparseMatrix.shaped(
        dense.to_spark(spark).stored.union(skewed_entries), 10, 12
    )
    dense.a[7] += 2_000
    assert_valid_kmeans(dense, kmeans_col_labels(matrix, 3, seeding_rounds=1))
    for plan in plans:
        plan_above_cache_scan, _, _ = plan.partition("InMemoryTableScan")
        assert (
            "Exchange"
            not in plan_above_cache_scan.rpartition("FlatMapCoGroupsInArrow")[2]
        )


def test_distributed_rounds_shuffle_only_nonzero_inner_products(
    spark, monkeypatch, no_broadcast
):
    shuffled_sums = []
    original_on_buckets = RoutedStrips.on_buckets

    def spy_on_buckets(layout, step, df, *schema):
        if "sums" in df.columns:
            shuffled_sums.append(concat_array_field(df.toArrow(), "sums"))
        return original_on_buckets(layout, step, df, *schema)

    monkeypatch.setattr(RoutedStrips, "on_buckets", spy_on_buckets)
    dense = Dense.of(np.diag(np.arange(1, 13)))
    assert_valid_kmeans(
        dense, kmeans_col_labels(dense.to_spark(spark), 3, seeding_rounds=1)
    )
    assert len(shuffled_sums[-1]) == 12 and all(sums.all() for sums in shuffled_sums)


def test_distributed_rounds_do_not_recompute_earlier_distances(
    spark, monkeypatch, no_broadcast
):
    plans, original_replace = [], ScratchSpace.replace

    def spy_replace(scratch, name, df):
        if name in ("labels", "points"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_replace(scratch, name, df)

    monkeypatch.setattr(ScratchSpace, "replace", spy_replace)
    dense = Dense.of(np.random.default_rng(4).poisson(2.0, (10, 12)))
    assert_valid_kmeans(
        dense, kmeans_col_labels(dense.to_spark(spark), 3, seeding_rounds=1)
    )
    assert len(plans) >= 5 and not any("transform(raw" in plan for plan in plans)


def test_labels_match_with_and_without_broadcast(spark, folder, request):
    broadcast_rows = rows_of(fits.kmeans_col_labels(spark, folder))
    request.getfixturevalue("no_broadcast")
    assert rows_of(fits.kmeans_col_labels(spark, folder)) == [
        pytest.approx(row, rel=1e-12) for row in broadcast_rows
    ]


def test_saved_model_uses_lowest_cost_restart(spark, folder, tmp_path):
    rows = fits.kmeans_restarts_model_job(spark, folder, output=str(tmp_path)).collect()
    dense = load_text_matrix(folder, "wide")
    runs = [
        {row.id: row.kmeans_labels[run] for row in rows if row.side == "col"}
        for run in range(3)
    ]
    costs = []
    for labels in runs:
        distances = dense.distances_to_means(labels)
        costs.append(sum(distances[labels[j]][j] for j in dense.cols))
        assert np.min(list(distances.values()), axis=0).sum() >= 0.99 * costs[-1] - 1e-9

    [best_run] = {row.best_run for row in rows}
    assert costs[best_run] == pytest.approx(min(costs))
    assert index_labels_by_side(rows) == dense.fit(runs[best_run], 20).labels
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == {
        "kmeans_costs": pytest.approx(costs, abs=1e-6),
        "changed_predictions": 0,
    }


def test_pipeline_save_and_load_preserves_params_and_predictions(spark, tmp_path):
    entries = (
        Dense.of(np.random.default_rng(3).poisson(0.6, (12, 9))).to_spark(spark).entries
    )
    estimator = ModularityCoClustering(
        k=3, shape=[14, 9], initMode="kmeans", kmeansRuns=2, kmeansMaxIter=4
    )
    Pipeline(stages=[estimator]).save(str(tmp_path / "plan"))
    fitted = Pipeline.load(str(tmp_path / "plan")).fit(entries)
    fitted.save(str(tmp_path / "fitted"))
    loaded = PipelineModel.load(str(tmp_path / "fitted"))

    assert (
        loaded.stages[0].getOrDefault("kmeansMaxIter") == 4
        and loaded.stages[0].result.rows.count() == 14
    )
    assert rows_of(loaded.transform(entries)) == rows_of(fitted.transform(entries))
