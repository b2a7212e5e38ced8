import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.texts import sort_rows, table
from tests.support.compare import assert_matches_sql
from warpweft.llm import queries, queries_sql
from warpweft.llm.centroids import Centroids
from warpweft.llm.nearest_centroid import CentroidIndex, max_safe_component
from warpweft.llm.tables import read_table

SCHEMA = "vec_id long, embedding array<double>"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_embeddings_df(spark, rows):
    return table(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS i", "0 AS vec", "0 AS cluster", "0 AS distance"
    )


def reference_kmeans(rows, k, dimensions, n_iterations=10):
    """Return the centroids and ``(vec_id, cluster, distance)`` for each valid row, using exact integer arithmetic."""
    valid_rows = [
        (i, v)
        for i, v in rows
        if v and len(v) == dimensions and all(x is not None for x in v)
    ]
    valid_rows = [(i, v) for i, v in valid_rows if all(map(math.isfinite, v))]
    valid_rows.sort(
        key=lambda row: ("none" if row[0] is None else digest(f"3:{row[0]}"), row[1])
    )
    points = [
        [math.floor(1024 * Fraction(x)) for x in vector] for _, vector in valid_rows
    ]
    centroids = points[:k]

    def find_nearest(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), c)
            for c, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(n_iterations):
        clusters = [find_nearest(point)[0] for point in points]
        members = [
            [point for point, cluster in zip(points, clusters) if cluster == c]
            for c in range(len(centroids))
        ]
        centroids = [
            [sum(x) // len(group) for x in zip(*group)] or previous
            for group, previous in zip(members, centroids)
        ]
    return centroids, [
        (i, *find_nearest(point)) for (i, _), point in zip(valid_rows, points)
    ]


@settings(max_examples=200, deadline=None)
@given(
    data=st.data(),
    dimensions=st.integers(1, 4),
    k=st.integers(1, 9),
    n=st.integers(0, 12),
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_index(data, dimensions, k, n):
    scale = np.array(
        data.draw(st.sampled_from([1, max_safe_component(dimensions) // 3, 10**30]))
    )
    centroids, vectors = (
        scale
        * data.draw(arrays(np.int64, (count, dimensions), elements=st.integers(-3, 3)))
        for count in (k, n)
    )
    distances = np.square(vectors[:, None].astype(object) - centroids).sum(axis=2)
    result = CentroidIndex(centroids).nearest(vectors)
    assert result.cluster.tolist() == [list(row).index(min(row)) for row in distances]
    assert result.distance.tolist() == [min(row) for row in distances]


def test_search_stops_only_when_threshold_exceeds_best_distance():
    result = CentroidIndex(np.array([[1], [-1], [2], [9]])).nearest(np.array([[0]]))
    assert [values.tolist() for values in result] == [[0], [1], [2]]


def test_threshold_prunes_most_comparisons_in_low_dimensions():
    centroids, vectors = np.random.default_rng(0).integers(0, 10_000, (2, 3_000, 2))
    result = CentroidIndex(centroids).nearest(vectors)
    assert np.array_equal(
        result.cluster,
        np.square(vectors[:, None] - centroids).sum(axis=2).argmin(axis=1),
    )
    assert result.n_compared.mean() < 0.1 * len(centroids)


@pytest.mark.parametrize(("k", "dimensions"), [(40, 3), (5, 300)])
def test_compares_only_centroids_visited_before_threshold(k, dimensions):
    def count_visited(vector):
        distances = np.square(centroids - vector).sum(axis=1)
        sorted_indices = np.argsort(np.abs(centroids - vector), axis=0)
        visited = set()
        for frontier in sorted_indices:
            if (
                visited
                and np.square(centroids[frontier, range(dimensions)] - vector).sum()
                > distances[[*visited]].min()
            ):
                break
            visited.update(frontier)
        return len(visited)

    rng = np.random.default_rng(2)
    centroids, vectors = (
        rng.integers(0, 10**7, (count, dimensions)) for count in (k, 200)
    )
    assert CentroidIndex(centroids).nearest(vectors).n_compared.tolist() == list(
        map(count_visited, vectors)
    )


def test_edge_case_rows_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(n, (rng.integers(-4, 5, 3) / 700).tolist()) for n in range(150)]
    rows += [rows[0]] * 80 + [
        (None, [0.0, -0.0, 1.0]),
        (None, [2.0, 0.0, 0.0]),
        (1, [-1e-9, 5.0, 5.0]),
    ]
    rows += [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0, None, 1.0])]
    rows += [
        (910 + n, [0.0, non_finite, 0.0])
        for n, non_finite in enumerate([math.nan, math.inf, -math.inf])
    ]
    centroids, expected = reference_kmeans(rows, 12, 3)

    model = Centroids.fit(make_embeddings_df(spark, rows), 12, 3)
    assert model.points.tolist() == centroids
    assert sort_rows(
        model.assign(make_embeddings_df(spark, rows)).drop("n_compared").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.5, 0.5])] * 2 + [(None, [1.0, 0.0])]]
)
def test_handles_fewer_vectors_than_centroids_and_empty_clusters(spark, rows):
    centroids, expected = reference_kmeans(rows, 8, 2)
    model = Centroids.fit(make_embeddings_df(spark, rows), 8, 2)
    assert [
        [1024 * x for x in row.centroid] for row in model.table(spark).collect()
    ] == centroids
    assert sort_rows(
        model.assign(make_embeddings_df(spark, rows)).drop("n_compared").collect()
    ) == sort_rows(expected)
    assert model.assign(make_embeddings_df(spark, [(5, [0.0, 0.0])])).count() == bool(
        centroids
    )


@pytest.mark.parametrize(
    "points",
    [np.zeros((0, 2), np.int64), np.array([[1, -2]]), np.array([[10**40, 3]])],
    ids=str,
)
def test_save_and_load_round_trip(spark, tmp_path, points):
    Centroids(points, 512).save(spark, f"{tmp_path}/centroids.json")
    loaded = Centroids.load(spark, f"{tmp_path}/centroids.json")
    assert (
        loaded.scale == 512
        and loaded.points.dtype == points.dtype
        and np.array_equal(loaded.points, points)
    )


def test_query_matches_sql(spark, sample_tables):
    result_df = queries.embedding_clusters(spark, sample_tables).drop("n_compared")
    assert_matches_sql(result_df, queries_sql.EMBEDDING_CLUSTERS, sample_tables)


def assert_query_matches_reference(spark, folder):
    def to_long_or_none(value):
        return value if value < 2**63 else None

    centroids, assignments = reference_kmeans(
        read_table(spark, folder, "embeddings")["vec_id", "embedding"].collect(), 8, 64
    )
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == c)
        for c in range(8)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (
            i,
            c,
            *map(to_long_or_none, [distance, inertias[c], sum(inertias)]),
            digests[c],
        )
        for i, c, distance in assignments
    ]
    assert sort_rows(
        queries.embedding_clusters(spark, folder).drop("n_compared").collect()
    ) == sort_rows(expected)


def test_query_matches_brute_force(spark, sample_tables):
    assert_query_matches_reference(spark, sample_tables)


@pytest.mark.parametrize(
    "sizes", [[], [1e6, -2e6, 1.5e6, 0.5], [3e38, -1e308, 1e-300, 1e7]], ids=str
)
def test_query_handles_empty_input_and_extreme_values(spark, tmp_path, sizes):
    rows = [
        (n, [size * (1 - n % 3 / 7), *[n / 9] * 63]) for n, size in enumerate(sizes * 6)
    ]
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_query_matches_reference(spark, str(tmp_path))
