"""K-means for any number of columns. Entries stay in their strips; each round shuffles labels and dot products."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, closing, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    when,
)

from warpweft.clustering.kmeans.geometry import (
    MOMENTS,
    ColumnSpace,
    AssignmentMetrics,
    centred_dot_product,
    column_moments,
    partial_squared_distance,
    exceeds_rounding_error,
    sampling_priority,
    cluster_dot_products,
)
from warpweft.clustering.kmeans.seeding import CANDIDATES_PER_CLUSTER
from warpweft.clustering.routed_strips import (
    BucketedStrip,
    RoutedStrips,
    RoutingTable,
    concat_array_field,
    repeat_key_per_value,
)
from warpweft.clustering.strips import Strip
from warpweft.functions.numeric import long_array, sum_or_zero, zeros
from warpweft.matrix import SparseMatrix
from warpweft.operators.modularity import require_centrable
from warpweft.packing import Batches, from_list_array, to_list_array
from warpweft.storage import ScratchSpace, checkpoint

_DISTANCE_COLUMN_TYPES = {"closest": "int", "to_closest": "double", "to_own": "double"}
_SUMS_SCHEMA = pa.schema({"id": pa.int64(), "raw": pa.list_(pa.float64())})


@contextmanager
def shuffle_space(matrix: SparseMatrix, k: int, center: bool) -> Iterator[ColumnSpace]:
    with closing(
        ScratchSpace(matrix.spark, "kmeans")
    ) as scratch, ExitStack() as exit_stack:
        layout = RoutedStrips(matrix, exit_stack, CANDIDATES_PER_CLUSTER * k)
        yield _ShuffleColumnSpace(matrix.cols.ids, layout, k, center, scratch)


class _ClusterMeans(NamedTuple):
    """Cluster centroids, represented by the four statistics that ``partial_squared_distance`` takes."""

    clusters: np.ndarray
    r_norm: float

    @property
    def sizes(self) -> np.ndarray:
        return self.clusters[-1]

    def distances(self, points: pa.RecordBatch) -> np.ndarray:
        """Return the ``partial_squared_distance`` from each point to each centroid."""
        point = [points[name].to_numpy()[:, None] for name in ("share", "pull")]
        cluster_stats = *self.clusters[:-1], self.sizes.clip(min=1)
        distances = partial_squared_distance(
            from_list_array(points["raw"], len(self.sizes)),
            point,
            cluster_stats,
            self.r_norm,
        )
        distances[:, self.sizes == 0] = np.inf
        return distances

    def compare(self, batches: Batches) -> Batches:
        """Replace ``raw`` with the ``_DISTANCE_COLUMN_TYPES`` columns. Ignore ``to_own`` for unlabelled points."""
        for points in batches:
            distances = self.distances(points)
            passthrough = points.drop_columns("raw")
            assigned_distances = distances[
                np.arange(len(points)), points["label"].fill_null(0).to_numpy()
            ]
            new_columns = (
                np.int32(distances.argmin(axis=1)),
                distances.min(axis=1),
                assigned_distances,
            )
            yield pa.record_batch(
                [*passthrough.columns, *new_columns],
                [*passthrough.column_names, *_DISTANCE_COLUMN_TYPES],
            )


class _ShuffleColumnSpace:
    """Stores the points in a DataFrame with their ``id``, ``MOMENTS``, ``share``, ``label``, and ``norm = b . b``."""

    def __init__(
        self,
        ids: DataFrame,
        layout: RoutedStrips,
        k: int,
        center: bool,
        scratch: ScratchSpace,
    ):
        self._layout = layout
        self._k = k
        self._scratch = scratch
        one_cluster_df = ids.withColumn("label", lit(0))
        sums_df = self._with_sums(
            one_cluster_df,
            1,
            lambda strip, weights: column_moments(strip, weights[:, 0]).T,
            len(MOMENTS),
        )
        moments = {name: col("raw")[idx] for idx, name in enumerate(MOMENTS)}
        sums_df = scratch.replace(
            "moments", sums_df.withColumns(moments).drop("label", "raw")
        )
        total, self._r_norm = sums_df.agg(
            sum_or_zero("total"), sum_or_zero("pull")
        ).first()
        if center:
            require_centrable(total)
        self._divisor = total if center else math.inf
        point = col("total") / self._divisor, col("pull")
        sq_norm = centred_dot_product(col("squares"), point, point, self._r_norm)
        self._points = sums_df.withColumns({"share": point[0], "norm": sq_norm})

    def forget(self) -> None:
        self._seeded = self._points.withColumns({"gap": col("norm"), "nearest": lit(0)})

    def draw(self, count: int, seed: int, round_idx: int) -> list[int]:
        eligible_df = self._seeded.filter(
            exceeds_rounding_error(col("gap"), col("squares"))
        )
        priority_df = eligible_df.select(
            "id",
            sampling_priority(col("id"), col("gap"), seed, round_idx).alias("priority"),
        )
        return [
            point.id
            for point in priority_df.orderBy(desc("priority"), "id").take(count)
        ]

    def approach(self, candidates: list[int], n_new: int) -> np.ndarray:
        n_old = len(candidates) - n_new
        is_candidate = col("id").isin(candidates)
        position = array_position(long_array(candidates[n_old:]), col("id")).cast("int")
        points, centroids = self._with_products(
            self._seeded.withColumn("label", when(position > 0, position - 1)), n_new
        )

        old_distance = col("gap") if n_old else lit(math.inf)
        new_distance = expr("norm + to_closest")
        nearest = when(new_distance < old_distance, n_old + col("closest")).otherwise(
            col("nearest")
        )
        min_distance = when(is_candidate, 0.0).otherwise(
            least(new_distance, old_distance)
        )
        distances_df = self._with_distances(points, centroids)
        distances_by_id = {}
        self._seeded = distances_df.withColumns(
            {"gap": min_distance, "nearest": nearest}
        ).drop(*_DISTANCE_COLUMN_TYPES)
        for batch in points.filter(is_candidate).toArrow().to_batches():
            distances_by_id.update(
                zip(
                    batch["id"].to_pylist(),
                    batch["norm"].to_numpy()[:, None] + centroids.distances(batch),
                )
            )
        return np.array([distances_by_id[candidate] for candidate in candidates])

    def followers(self, n_candidates: int) -> np.ndarray:
        counts = dict(self._seeded.groupBy("nearest").count().collect())
        return np.array([counts.get(idx, 0) for idx in range(max(1, n_candidates))])

    def start(self, candidate_labels: np.ndarray) -> None:
        label = long_array(candidate_labels)[col("nearest")].cast("int")
        self._labelled = self._seeded.withColumn("label", label).drop("gap", "nearest")

    def measure(self) -> AssignmentMetrics:
        points, centroids = self._with_products(self._labelled, self._k)
        sizes = long_array(np.int64(centroids.sizes))
        sq_distance = when(
            sizes[col("label")] > 1, expr("greatest(norm + to_own, 0D)")
        ).otherwise(0.0)
        self._measured = self._with_distances(points, centroids).withColumn(
            "sq_distance", sq_distance
        )
        cost_reduction = expr("to_own - to_closest")
        n_misassigned = expr("count_if(label != closest)")
        return AssignmentMetrics(
            *self._measured.agg(
                n_misassigned, sum_or_zero(cost_reduction), sum_or_zero("sq_distance")
            ).first()
        )

    def advance(self) -> None:
        self._labelled = self._measured.withColumn("label", col("closest")).drop(
            *_DISTANCE_COLUMN_TYPES, "sq_distance"
        )

    def result(self) -> DataFrame:
        return checkpoint(self._measured.select("id", "label", "sq_distance"))

    def _with_products(
        self, labelled_df: DataFrame, k: int
    ) -> tuple[DataFrame, _ClusterMeans]:
        """Add ``raw``, the dot product with the sum of each of ``k`` clusters. Also return the centroids."""
        points = self._with_sums(
            labelled_df,
            k,
            lambda strip, weights: cluster_dot_products(strip, weights[:, :k]),
            k,
        )
        points = self._scratch.replace("points", points)
        cluster_stats = np.zeros((4, k))
        clusters = points.dropna(subset="label").groupBy("label")
        clusters = clusters.agg(
            F.sum("total") / self._divisor,
            F.sum("pull"),
            expr("sum(raw[label])"),
            F.count("*"),
        )
        for label, *stats in clusters.collect():
            cluster_stats[:, label] = stats
        return points, _ClusterMeans(cluster_stats, self._r_norm)

    def _with_distances(self, points: DataFrame, centroids: _ClusterMeans) -> DataFrame:
        """Add the ``_DISTANCE_COLUMN_TYPES`` columns and materialize the result, since several steps read it."""
        schema = ", ".join(
            [
                points.drop("raw").schema.toDDL(),
                *map(" ".join, _DISTANCE_COLUMN_TYPES.items()),
            ]
        )
        return self._scratch.replace(
            "distances", points.mapInArrow(centroids.compare, schema)
        )

    def _with_sums(
        self,
        labelled_df: DataFrame,
        k: int,
        sum_fn: Callable[[Strip, np.ndarray], Iterable[np.ndarray]],
        width: int,
    ) -> DataFrame:
        """Add ``raw``: the ``width`` sums per column that ``sum_fn`` computes from the row weights for ``k`` labels.

        ``sum_fn`` yields one array per sum, covering all of a strip's columns. Most values are 0, so only the
        nonzero ones are shuffled to the buckets.
        """
        layout, long_rows = self._layout, self._layout.long_rows

        def route_labels(routes: RoutingTable, assignments: pa.Table) -> pa.Table:
            labels = routes.in_slots(assignments, "label").fill_null(k).to_numpy()
            return routes.to_strips(0, labels, labels < k)

        def compute_weights(strip: BucketedStrip, messages: pa.Table) -> np.ndarray:
            labels = np.full(len(strip.col_ids), k)
            labels[concat_array_field(messages, "cols")] = concat_array_field(
                messages, "labels"
            )
            return strip.cells.weights_by_label(labels, k)

        def emit_partial_sums(strip: BucketedStrip, messages: pa.Table) -> pa.Table:
            tables = []
            for idx, sums in enumerate(
                sum_fn(
                    strip.cells,
                    long_rows.completed(strip, 0, compute_weights(strip, messages)),
                )
            ):
                nonzero = np.flatnonzero(sums != 0)
                tables.append(strip.to_buckets(idx, nonzero, sums=sums[nonzero]))
            return pa.concat_tables(tables)

        def merge_partial_sums(
            routes: RoutingTable, partial_sums: pa.Table
        ) -> pa.Table:
            sums = np.zeros(len(routes.ids) * width)
            for batch in partial_sums.to_batches(
                max_chunksize=1 + len(partial_sums) // width
            ):
                cells = routes.slots_of(batch) * width + repeat_key_per_value(
                    batch, "run", "cols"
                )
                np.add.at(sums, cells, concat_array_field(batch, "sums"))
            return pa.table(
                [routes.ids, to_list_array(sums.reshape(-1, width))],
                schema=_SUMS_SCHEMA,
            )

        assignments_df = labelled_df.select(
            "id", "label", layout.bucket_of("id").alias("bucket")
        ).dropna()
        messages_df = self._scratch.replace(
            "labels", layout.on_buckets(route_labels, assignments_df)
        )
        if len(long_rows.ids):
            partials_df = layout.on_strips(
                lambda strip, msgs: long_rows.pieces(
                    strip, 0, compute_weights(strip, msgs)
                ),
                messages_df,
            )
            long_rows = long_rows.summed(partials_df, 1, k + 1)
        sums_df = layout.on_buckets(
            merge_partial_sums,
            layout.on_strips(emit_partial_sums, messages_df),
            _SUMS_SCHEMA,
        )
        return labelled_df.join(sums_df.hint("merge"), "id", "left").withColumn(
            "raw", coalesce("raw", zeros(width))
        )
