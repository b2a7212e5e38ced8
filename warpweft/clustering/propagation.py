"""Label propagation on a weighted directed graph.

In each sweep, every vertex with an in-edge takes the highest-weighted label among its sources, and then every
vertex with an out-edge takes the highest-weighted label among its targets. The first phase reads only
labels written by the second, and vice versa. This is equivalent to an uncentred fit of the matrix whose
rows are targets and whose columns are sources, even if a vertex is both; such a vertex ends a sweep with
its column label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, max_by

from warpweft.clustering.settings import FitSettings, Method
from warpweft.clustering.sweeps import SweepRunner, to_single_run_labels
from warpweft.frames import create_small_df, union_all
from warpweft.matrix import SparseMatrix
from warpweft.operators.graph import Graph
from warpweft.storage import checkpoint

# Sweep phases in order. If a vertex is labelled in several phases, the latest takes precedence.
_AT_START, _AS_TARGET, _AS_SOURCE = 0, 1, 2


def _build_adjacency_matrix(graph: Graph) -> SparseMatrix:
    return SparseMatrix.from_entries(
        graph.edges.selectExpr("dst AS i", "src AS j", "weight AS v")
    )


def _build_sweep_runner(
    graph: Graph, matrix: SparseMatrix, k: int, max_iterations: int
) -> SweepRunner:
    initial_labels = matrix.cols.complete(graph.labels).fillna(
        {"label": graph.default_label}
    )
    settings = FitSettings(k, max_iterations, center=False, method=Method.GRAPH)
    return SweepRunner(matrix, to_single_run_labels(initial_labels), settings)


def _tag_labels(labels: DataFrame, phase: int) -> DataFrame:
    return labels.select("id", "label", lit(phase).alias("moment"))


def _get_sweep_labels(runner: SweepRunner) -> DataFrame:
    return _tag_labels(runner.row_labels(), _AS_TARGET).unionByName(
        _tag_labels(runner.col_labels(), _AS_SOURCE)
    )


def propagate_labels(graph: Graph, k: int, max_iterations: int = 30) -> Graph:
    """Return the graph after sweeps 0 to ``max_iterations``. Isolated vertices keep their label."""
    with _build_sweep_runner(
        graph, _build_adjacency_matrix(graph), k, max_iterations
    ) as runner:
        runner.finish()
        updated_labels = checkpoint(_get_sweep_labels(runner))
    labels_by_id = updated_labels.unionByName(
        _tag_labels(graph.labels, _AT_START)
    ).groupBy("id")
    return Graph(
        graph.edges,
        labels_by_id.agg(max_by("label", "moment").alias("label")),
        graph.default_label,
    )


def compute_cut_history(graph: Graph, k: int, max_iterations: int = 30) -> DataFrame:
    """Return ``(iteration, cut_weight, moved)`` after each of sweeps 0 to ``max_iterations``.

    Each vertex's label history is collected into one array, so the edges are joined once for all sweeps.
    """
    matrix = _build_adjacency_matrix(graph)
    snapshots = [_tag_labels(graph.vertices, _AT_START).withColumn("step", lit(0))]
    with _build_sweep_runner(graph, matrix, k, max_iterations) as runner:
        while not runner.finished:
            runner.step()
            snapshots.append(
                checkpoint(_get_sweep_labels(runner)).withColumn(
                    "step", lit(len(snapshots))
                )
            )

    steps = range(1, len(snapshots))
    label_exprs = ", ".join(
        f"max_by(label, moment) FILTER (WHERE step = {step})"
        for step in range(len(snapshots))
    )
    label_history = checkpoint(
        union_all(snapshots)
        .groupBy("id")
        .agg(expr(f"array({label_exprs})").alias("trail"))
    )
    moved_counts = label_history.selectExpr(
        *(f"count_if(trail[{step}] != trail[{step - 1}])" for step in steps)
    ).first()

    edges = matrix.entries
    for axis, join_key in ((matrix.rows, "i"), (matrix.cols, "j")):
        axis_history = axis.complete(
            label_history.withColumnRenamed("trail", f"{join_key}_trail")
        )
        edges = axis.join(
            edges, join_key, axis_history, payload_bytes=16 + 4 * len(snapshots)
        )
    cut_template = "coalesce(sum(v) FILTER (WHERE i_trail[{0}] != j_trail[{0}]), 0D)"
    cut_weights = edges.selectExpr(*map(cut_template.format, steps)).first()

    # Labels no longer change after a fixed point, so pad the remaining sweeps with the final cut weight.
    metrics = list(zip(cut_weights, moved_counts))
    metrics += [(cut_weights[-1], 0)] * (max_iterations + 1 - len(metrics))
    rows = [(iteration, *values) for iteration, values in enumerate(metrics)]
    return create_small_df(
        matrix.spark, rows, "iteration int, cut_weight double, moved long"
    )
