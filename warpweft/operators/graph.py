"""Weighted directed graphs with one cluster label per vertex."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    when,
)

from warpweft.functions.labels import DEFAULT_SEED, TieBreak, argmax, seeded_label
from warpweft.functions.numeric import is_finite, sum_or_zero
from warpweft.matrix import SparseMatrix
from warpweft.operators.joins import lookup_join
from warpweft.operators.scoring import nullify_invalid_labels
from warpweft.operators.vectors import sum_by_position

# The label assigned to unlabelled vertices.
DEFAULT_LABEL = 1

# Edges point from words to documents, so each side of the bipartite graph maps to one endpoint column.
_SIDE_TO_ENDPOINT = {"words": "src", "docs": "dst"}


def filter_finite_edges(df: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` rows with non-null endpoints and finite weight. Keeps self-loops and duplicates."""
    typed_df = df.selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst", "double(weight) AS weight"
    )
    return typed_df.filter("src IS NOT NULL AND dst IS NOT NULL").filter(
        is_finite("weight")
    )


@dataclass(frozen=True)
class Graph:
    """A graph of ``edges`` and ``(id, label)`` rows. Endpoints missing from ``labels`` get ``default_label``."""

    edges: DataFrame
    labels: DataFrame
    default_label: int = DEFAULT_LABEL

    @classmethod
    def labelled(cls, edges: DataFrame, labels: DataFrame, k: int) -> Graph:
        """Create a graph with ``k`` clusters, replacing null or out-of-range labels with the default."""
        default = min(DEFAULT_LABEL, k - 1)
        return cls(
            filter_finite_edges(edges),
            nullify_invalid_labels(labels, k).fillna({"label": default}),
            default,
        )

    @classmethod
    def from_matrix(cls, matrix: SparseMatrix) -> Graph:
        """Create a graph with one column-to-row edge per entry. Column ids are offset past the largest row id."""
        offset = matrix.rows.ids.selectExpr("coalesce(max(id) + 1, 0)").first()[0]
        edges = matrix.entries.selectExpr(
            f"j + {offset}L AS src", "i AS dst", "v AS weight"
        )
        return cls(edges, matrix.spark.range(0).withColumn("label", lit(DEFAULT_LABEL)))

    @property
    def vertices(self) -> DataFrame:
        """One ``(id, label)`` row per distinct edge endpoint or labelled id."""
        endpoints = self.edges.select(explode(array("src", "dst")).alias("id"))
        grouped_by_id = endpoints.unionByName(
            self.labels, allowMissingColumns=True
        ).groupBy("id")
        return grouped_by_id.agg(
            coalesce(F.max("label"), lit(self.default_label)).alias("label")
        )

    def matrix_labels(self, n_rows: int) -> tuple[DataFrame, DataFrame]:
        """Return the row labels and column labels of a graph built from a zero-based matrix."""
        is_row = col("id") < n_rows
        return self.vertices.filter(is_row), self.vertices.filter(~is_row).withColumn(
            "id", col("id") - n_rows
        )

    def reversed(self) -> Graph:
        reversed_edges = self.edges.selectExpr("dst AS src", "src AS dst", "weight")
        return Graph(reversed_edges, self.labels, self.default_label)

    def relabelled(self, new_labels: DataFrame) -> Graph:
        """Return a copy of the graph with labels updated from ``new_labels``. Unknown ids are ignored."""
        labels = overwrite_labels(self.vertices, new_labels).drop("updated")
        return Graph(self.edges, labels, self.default_label)

    def edges_with_labels(self, *endpoints: str) -> DataFrame:
        """Return the edges with ``src_label``, ``dst_label`` or both, as selected by ``endpoints``."""
        edges, n_labels = self.edges, self.labels.count()
        label_cols = [f"{endpoint}_label" for endpoint in endpoints]
        for endpoint, label_col in zip(endpoints, label_cols):
            edges = lookup_join(
                edges,
                self.labels.toDF(endpoint, label_col),
                endpoint,
                "left",
                max_rows=n_labels,
            )
        return edges.fillna(self.default_label, label_cols).select(
            "src", "dst", "weight", *label_cols
        )


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, in_degree, out_degree)`` for every vertex with at least one edge."""
    endpoints = edges.select(posexplode(array("dst", "src")).alias("is_source", "id"))
    return endpoints.groupBy("id").agg(
        F.sum(1 - col("is_source")).alias("in_degree"),
        F.sum("is_source").alias("out_degree"),
    )


def overwrite_labels(labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return ``(id, label, updated)`` for each id in ``labels``, using the new label where one exists."""
    joined_df = labels.join(
        new_labels.selectExpr("id", "label AS new_label"), "id", "left"
    )
    return joined_df.selectExpr(
        "id", "coalesce(new_label, label) AS label", "new_label IS NOT NULL AS updated"
    )


def random_side_labels(
    edges: DataFrame, side: str, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign uniform random labels to the ``"words"`` (source vertices) or the ``"docs"`` (destination vertices)."""
    if side not in _SIDE_TO_ENDPOINT:
        raise ValueError(
            f"unknown side {side!r}; choose from {', '.join(_SIDE_TO_ENDPOINT)}"
        )
    ids = edges.select(col(_SIDE_TO_ENDPOINT[side]).alias("id")).distinct()
    return ids.withColumn("label", seeded_label("id", k, f"{seed}:{side}"))


def neighbor_label_weights(graph: Graph, k: int) -> DataFrame:
    """Sum incoming edge weights by source label into ``(id, weights, best_label)``. Ties go to the lowest label."""
    in_edges = graph.edges_with_labels("src").selectExpr(
        "dst AS id", "src_label", "weight AS v"
    )
    weights_df = sum_by_position(in_edges, ["id"], "src_label", k)
    return weights_df.select(
        "id",
        col("vec").alias("weights"),
        argmax("vec", TieBreak.FIRST).alias("best_label"),
    )


def cut_weight(graph: Graph) -> DataFrame:
    """Return a single row with the weight and count of edges between clusters, and the total edge weight."""
    is_cut = col("src_label") != col("dst_label")
    return graph.edges_with_labels("src", "dst").agg(
        sum_or_zero(when(is_cut, col("weight"))).alias("cut_weight"),
        count_if(is_cut).alias("cut_edges"),
        sum_or_zero("weight").alias("total_weight"),
    )
