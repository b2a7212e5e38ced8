"""K-means over embeddings in integer arithmetic, so results do not depend on partitioning or summation order.

Embeddings are ``(vec_id, embedding)`` rows. Each iteration is one pass over the cached vectors: tasks find the nearest
centroids (:mod:`warpweft.llm.nearest_centroid`) and emit one partial sum per cluster and component. Vectors are never
shuffled, so clusters and groups of duplicates can be arbitrarily large.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2
from pyspark.sql.types import StructType

from warpweft.frames import create_small_df
from warpweft.llm.nearest_centroid import MAX_LONG, CentroidIndex, max_safe_component
from warpweft.operators.joins import fits_broadcast
from warpweft.operators.vectors import filter_complete_vectors
from warpweft.packing import Batches, PackedRows, from_list_array
from warpweft.storage import persisted, read_json, write_json

_BLOCK_CODEC = PackedRows(components=np.float64)

# Each centroid component is stored as a raw value, as a sorted index entry with its cluster id, and as a running sum.
_BYTES_PER_COMPONENT = 32
_DIGIT_BITS = 32


@dataclass(frozen=True)
class Centroids:
    """K-means model. ``points[c]`` is cluster ``c``'s centroid, with components quantized as ``floor(scale * x)``.

    Vectors are skipped if their dimension differs from the centroids' or if any component is null or non-finite.
    Components may have any magnitude.
    """

    points: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        k: int,
        dimensions: int,
        *,
        rounds: int = 10,
        scale: int = 1024,
        seed: int = 3,
    ) -> Centroids:
        """Run up to ``rounds`` iterations, starting from the ``k`` vectors with the lowest SHA-256 of ``seed:vec_id``.

        Each centroid is updated to the floored mean of its vectors; an empty cluster keeps its centroid. Duplicate rows
        are all counted. During initialisation, null ids sort last and duplicate ids are ordered by vector. With fewer
        than ``k`` vectors, the model has only that many centroids, possibly none.
        """
        spark = embeddings.sparkSession
        if k < 1 or dimensions < 1:
            raise ValueError(
                f"k and dimensions must be positive, got {k} and {dimensions}"
            )
        if not fits_broadcast(spark, k * dimensions * _BYTES_PER_COMPONENT):
            raise ValueError(
                f"{k} centroids of {dimensions} components do not fit the broadcast budget"
            )

        vectors = _usable(embeddings, dimensions)
        sample_key = sha2(concat(lit(f"{seed}:"), col("i").cast("string")), 256)
        initial_vectors = (
            vectors.orderBy(sample_key.asc_nulls_last(), "vec")
            .limit(k)
            .toArrow()["vec"]
            .combine_chunks()
        )
        points = _quantize(from_list_array(initial_vectors, dimensions), scale)

        def pack_vectors(batches: Batches) -> Batches:
            for batch in batches:
                yield _BLOCK_CODEC.encode([{"components": batch["vec"].flatten()}])

        with persisted(
            vectors.select("vec").mapInArrow(pack_vectors, _BLOCK_CODEC.schema)
        ) as blocks:
            for _ in range(rounds if len(points) else 0):
                previous_points, points = points, _update_centroids(
                    blocks, points, scale
                )
                if np.array_equal(previous_points, points):
                    break
        return cls(points, scale)

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Return ``(vec_id, cluster, distance, n_compared)`` per valid vector, including null and duplicate ids.

        ``distance`` is the squared distance to the nearest centroid in quantized units, or null if it overflows 64
        bits. Ties go to the lowest cluster id. ``n_compared`` is the number of centroids the search could not prune.
        Other columns are ignored. The result is empty if there are no centroids or no vectors.
        """
        (k, dimensions), scale = self.points.shape, self.scale
        vectors = (
            _usable(embeddings, dimensions)
            .filter(lit(k > 0))
            .withColumnRenamed("i", "vec_id")
        )
        points_broadcast = embeddings.sparkSession.sparkContext.broadcast(self.points)

        def assign_clusters(batches: Batches) -> Batches:
            index = CentroidIndex(points_broadcast.value) if k else None
            for batch in batches:
                nearest = index.nearest(
                    _quantize(from_list_array(batch["vec"], dimensions), scale)
                )
                distance = pa.array(
                    np.int64(nearest.distance.clip(max=MAX_LONG)),
                    mask=nearest.distance > MAX_LONG,
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        **nearest._asdict(),
                        "distance": distance,
                    }
                )

        assignment_schema = StructType.fromDDL(
            "cluster int, distance long, n_compared int"
        )
        return vectors.mapInArrow(
            assign_clusters, StructType([vectors.schema["vec_id"], *assignment_schema])
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a ``(cluster, centroid)`` DataFrame, scaled back to the units of the embeddings."""
        return create_small_df(
            spark,
            enumerate((self.points / self.scale).tolist()),
            "cluster int, centroid array<double>",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the exact centroids to a new JSON file, so that later batches can be assigned without refitting."""
        write_json(
            spark,
            path,
            {
                "scale": self.scale,
                "shape": self.points.shape,
                "points": self.points.tolist(),
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Centroids:
        saved = read_json(spark, path)
        return cls(
            _downcast_if_safe(
                np.array(saved["points"], object).reshape(saved["shape"])
            ),
            saved["scale"],
        )


def _usable(embeddings: DataFrame, dimensions: int) -> DataFrame:
    return filter_complete_vectors(
        embeddings.selectExpr("vec_id AS i", "CAST(embedding AS array<double>) AS vec"),
        dimensions,
    )


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    def quantize_scalar(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * scale
        )

    if np.abs(vectors).max(initial=0) < max_safe_component(vectors.shape[1]) // scale:
        return np.floor(vectors * scale).astype(np.int64)
    return np.array(
        [list(map(quantize_scalar, vector)) for vector in vectors.tolist()], object
    ).reshape(vectors.shape)


def _update_centroids(blocks: DataFrame, points: np.ndarray, scale: int) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    points_broadcast = blocks.sparkSession.sparkContext.broadcast(points)
    partial_sums = blocks.mapInArrow(
        partial(_cluster_sums, points=points_broadcast, scale=scale),
        "cell long, shift long, digit long",
    )
    cells, shifts, digits = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell", "shift").sum("digit").toArrow()
    )
    points_broadcast.unpersist()

    totals = np.zeros((len(points), points.shape[1] + 1), object)
    np.add.at(totals.ravel(), cells, digits.astype(object) << shifts.astype(object))
    sums, counts = totals[:, :-1], totals[:, -1:]
    return _downcast_if_safe(
        np.where(counts > 0, sums // np.maximum(counts, 1), points)
    )


def _downcast_if_safe(points: np.ndarray) -> np.ndarray:
    """Downcast Python integers to int64 if no distance can overflow it."""
    return (
        points.astype(np.int64)
        if np.abs(points).max(initial=0) <= max_safe_component(points.shape[1])
        else points
    )


def _cluster_sums(batches: Batches, points: Broadcast, scale: int) -> Batches:
    """Compute one partition's matrix of per-cluster component sums, with the vector count in the last column.

    Each cell is emitted as 32-bit digits, which Spark can sum across any number of tasks without overflow.
    """
    (k, dimensions), index = points.value.shape, CentroidIndex(points.value)
    totals = np.zeros((k, dimensions + 1), np.int64)
    shift = 0
    for block in _BLOCK_CODEC.decode(batches):
        vectors = _quantize(block.components.reshape(-1, dimensions), scale)
        totals = totals.astype(np.result_type(totals, vectors), copy=False)
        np.add.at(
            totals,
            index.nearest(vectors).cluster,
            np.hstack([vectors, np.ones_like(vectors[:, :1])]),
        )
    while len(cells := np.flatnonzero(totals)):
        carry = np.sign(totals) * (np.abs(totals) >> _DIGIT_BITS)
        digits = np.int64((totals - (carry << _DIGIT_BITS)).take(cells))
        yield pa.record_batch(
            {"cell": cells, "shift": np.full(len(cells), shift), "digit": digits}
        )
        totals, shift = carry, shift + _DIGIT_BITS
