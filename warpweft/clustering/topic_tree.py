"""Hierarchical co-clustering that recursively bisects rows and columns while modularity increases.

Each node is a block of the modularity matrix and is never re-centred. It is stored as the block's entries plus a
border (:mod:`warpweft.clustering.problem`): row and column ``OUTSIDE_ID`` aggregate the rest of the matrix, so the
node preserves the global marginals and is self-contained. Every member has a border entry, even if it is zero.

Large nodes at the same level are fitted together as parts of one distributed fit. Nodes small enough for a single
task have their entire subtree fitted locally, in parallel with each other. Both paths produce the same tree.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import closing
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

from warpweft.clustering.grouped import GROUPS_PER_PASS
from warpweft.clustering.problem import ClusterAssigner
from warpweft.clustering.settings import FitSettings
from warpweft.clustering.strips import MAX_STRIP_ENTRIES
from warpweft.clustering.sweeps import SweepRunner, to_single_run_labels
from warpweft.frames import union_with_side_column, union_all
from warpweft.functions.labels import DEFAULT_SEED
from warpweft.functions.portable import Numbers, hash_to_uniform
from warpweft.kernels import sum_by_cell
from warpweft.matrix import SparseMatrix
from warpweft.operators.bitmaps import Bitmap
from warpweft.operators.blocks import excess_weight
from warpweft.operators.modularity import require_centrable
from warpweft.operators.numbering import number_rows
from warpweft.partitioning import spread
from warpweft.storage import ScratchSpace, checkpoint, require_paths_absent, write_table

log = logging.getLogger(__name__)

OUTSIDE_ID = -1

_BORDER_SCHEMA = "node string, i long, j long"


class TopicTree(NamedTuple):
    """A fitted topic tree. ``members`` holds ``(side, id, start_labels, path)`` for every row and column.

    ``path`` lists the branches (0 or 1) from the root to the member's leaf. A column's ``start_labels`` are its
    random initial labels at each node on that path, including the leaf.
    """

    members: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """Return ``(path, n_rows, n_cols, is_leaf)`` for every node."""
        leaf_aggs = map(
            expr,
            ["count_if(side = 'row') AS n_rows", "count_if(side = 'col') AS n_cols"],
        )
        leaves = self.members.groupBy("path").agg(*leaf_aggs)
        ancestors = leaves.withColumn("depth", explode(expr("sequence(0, size(path))")))
        node_aggs = map(
            expr,
            [
                "sum(n_rows) AS n_rows",
                "sum(n_cols) AS n_cols",
                "any(depth = size(path)) AS is_leaf",
            ],
        )
        return ancestors.groupBy(expr("slice(path, 1, depth) AS path")).agg(*node_aggs)

    def save(self, path: str) -> TopicTree:
        """Write ``members`` and ``nodes`` to a new directory and return a tree backed by the written data."""
        require_paths_absent(self.members.sparkSession, path)
        saved_tree = TopicTree(write_table(self.members, f"{path}/members"))
        saved_tree.nodes.write.parquet(f"{path}/nodes")
        return saved_tree


def fit_topic_tree(
    matrix: SparseMatrix,
    *,
    max_iterations: int = 30,
    epsilon: float = 1e-9,
    seed: int = DEFAULT_SEED,
    task_share: float = 0.3,
) -> TopicTree:
    """Fit two clusters per node from random column labels, and split the node if modularity increases.

    A node is fitted in a single task once its size is at most ``task_share`` of all entries and at most
    ``MAX_STRIP_ENTRIES``.
    """
    spark = matrix.spark
    settings = FitSettings(2, max_iterations, epsilon)
    rows = number_rows(matrix.rows.ids, ["id"], "row")
    cols = number_rows(matrix.cols.ids, ["id"], "col")
    with closing(ScratchSpace(spark, "topic-tree")) as scratch:
        root = scratch.replace("root", _build_root_entries(matrix, rows, cols))
        n_entries, total_weight = root.selectExpr("count(*)", "sum(v)").first()
        require_centrable(total_weight)

        max_task_entries = min(MAX_STRIP_ENTRIES, task_share * n_entries)
        pending, small_node_dfs, leaf_dfs, n_small_entries = (
            [(root, {"": n_entries})],
            [],
            [],
            0,
        )
        while pending:
            entries, node_sizes = pending.pop()
            large_nodes = sorted(
                node for node, size in node_sizes.items() if size > max_task_entries
            )
            small_node_dfs.append(entries.filter(~col("node").isin(large_nodes)))
            n_small_entries += sum(
                size for size in node_sizes.values() if size <= max_task_entries
            )
            for offset in range(0, len(large_nodes), GROUPS_PER_PASS):
                nodes = large_nodes[offset : offset + GROUPS_PER_PASS]
                labelled, split_nodes = _bisect(
                    entries.filter(col("node").isin(nodes)), nodes, settings, seed
                )
                log.info(
                    "%d of %d large nodes at depth %d are split",
                    len(split_nodes),
                    len(nodes),
                    len(nodes[0]),
                )
                leaf_dfs.append(
                    entries.filter(
                        col("node").isin(*set(nodes) - set(split_nodes))
                    ).drop("v")
                )
                if split_nodes:
                    child_entries = _halves(
                        labelled.filter(col("node").isin(split_nodes))
                    )
                    child_entries = scratch.replace(
                        f"halves{len(leaf_dfs)}", child_entries
                    )
                    pending.append(
                        (
                            child_entries,
                            dict(child_entries.groupBy("node").count().collect()),
                        )
                    )

        by_node = spread(union_all(small_node_dfs), n_small_entries, "node").groupBy(
            "node"
        )
        leaf_dfs.append(
            by_node.applyInArrow(
                lambda table: _fit_subtree(table, settings, seed), _BORDER_SCHEMA
            )
        )
        assignments = checkpoint(
            union_all(leaf_dfs).filter(
                (col("i") == OUTSIDE_ID) != (col("j") == OUTSIDE_ID)
            )
        )

    depths = sequence(lit(0), length("node"))
    start_labels = transform(
        depths, lambda depth: _draw_initial_split(col("col"), seed, depth).cast("int")
    ).alias("start_labels")
    rows = rows.join(
        assignments.filter(f"j = {OUTSIDE_ID}").selectExpr("i AS row", "node"), "row"
    )
    cols = cols.join(
        assignments.filter(f"i = {OUTSIDE_ID}").selectExpr("j AS col", "node"), "col"
    ).select("*", start_labels)
    path = regexp_extract_all("node", lit("."), 0).cast("array<int>").alias("path")
    return TopicTree(
        union_with_side_column(row=rows, col=cols).select(
            "side", "id", "start_labels", path
        )
    )


def _draw_initial_split(cols: Numbers, seed: int, depth: Numbers) -> Numbers:
    return hash_to_uniform(cols, seed, depth) < 0.5


def _should_split(block_weights: np.ndarray) -> bool:
    """Return whether the weight between the two halves is below expectation, given the bordered block weights."""
    row_masses = block_weights.sum(axis=1)[[0, 1]]
    opposite_masses = block_weights.sum(axis=0)[[1, 0]]
    return (
        excess_weight(
            block_weights[0, 1] + block_weights[1, 0],
            row_masses,
            opposite_masses,
            block_weights.sum(),
        )
        < 0
    )


def _build_root_entries(
    matrix: SparseMatrix, rows: DataFrame, cols: DataFrame
) -> DataFrame:
    """Return the root's ``(node, i, j, v)`` entries with zero-based indices. ``node`` is the path as a digit string."""
    corner = matrix.spark.range(1).selectExpr("0D AS v")
    cells = matrix.cells
    for axis, index_col, id_map, number_col in (
        (matrix.rows, "i", rows, "row"),
        (matrix.cols, "j", cols, "col"),
    ):
        bitmap = Bitmap(id_map, numbered_by=number_col)
        cells = (
            bitmap.keep(cells, index_col)
            if bitmap.is_small
            else axis.join(cells, index_col, id_map)
        )
    bordered = union_all([cells.select("row", "col", "v"), rows, cols, corner])
    filled = bordered.fillna({"row": OUTSIDE_ID, "col": OUTSIDE_ID, "v": 0.0})
    return filled.selectExpr("'' AS node", "row AS i", "col AS j", "v")


def _bisect(
    entries: DataFrame, nodes: list[str], settings: FitSettings, seed: int
) -> tuple[DataFrame, list[str]]:
    """Fit two clusters per node. Return the entries with ``row_half`` and ``col_half``, and the nodes to split."""
    part = array_position(lit(nodes), col("node")) - 1
    row = when(col("i") == OUTSIDE_ID, OUTSIDE_ID - part).otherwise(col("i"))
    encoded = entries.withColumns({"row": row, "col": col("j") * len(nodes) + part})
    initial_label = _draw_initial_split(col("j"), seed, length("node")).cast("int")
    start_labels = encoded.filter(f"i = {OUTSIDE_ID}").select(
        col("col").alias("id"), initial_label.alias("label")
    )
    stacked = SparseMatrix.declared(
        encoded.selectExpr("row AS i", "col AS j", "v"),
        encoded.filter(f"j = {OUTSIDE_ID}").select("row"),
        start_labels.select("id"),
    )
    with SweepRunner(
        stacked,
        to_single_run_labels(start_labels),
        settings,
        parts=len(nodes),
        bordered=True,
    ) as runner:
        runner.finish()
        row_bitmap = Bitmap(runner.row_labels().filter("label = 1"))
        col_bitmap = Bitmap(
            runner.col_labels()
            .filter("label = 1 AND id >= 0")
            .selectExpr(f"id DIV {len(nodes)} AS id")
        )

    # Each label is a single bit, so look the labels up in bitmaps to avoid shuffling the entries.
    labelled = entries
    for bitmap, index_col, half_col in (
        (row_bitmap, "i", "row_half"),
        (col_bitmap, "j", "col_half"),
    ):
        half = expr(f"IF({index_col} = {OUTSIDE_ID}, 2, int({half_col}))")
        labelled = bitmap.mark(labelled, index_col, half_col).withColumn(half_col, half)
    block_weights = {node: np.zeros((3, 3)) for node in nodes}
    for node, row_half, col_half, weight in (
        labelled.groupBy("node", "row_half", "col_half").sum("v").collect()
    ):
        block_weights[node][row_half, col_half] = weight
    return labelled, [node for node in nodes if _should_split(block_weights[node])]


def _halves(labelled: DataFrame) -> DataFrame:
    """Return the entries of each node's two children, merging each child's sibling into its border."""

    def index_or_outside(index_col: str, half_col: str) -> Column:
        return (
            when(col(half_col) == col("half"), col(index_col))
            .otherwise(OUTSIDE_ID)
            .alias(index_col)
        )

    exploded = labelled.withColumn("half", explode(lit([0, 1])))
    entries = exploded.select(
        expr("node || half AS node"),
        index_or_outside("i", "row_half"),
        index_or_outside("j", "col_half"),
        "v",
    )
    # Only border cells can have duplicate entries, so only they need aggregating.
    in_border = least("i", "j") == OUTSIDE_ID
    return entries.filter(~in_border).union(
        entries.filter(in_border).groupBy("node", "i", "j").sum("v")
    )


class _Node(NamedTuple):
    """An in-memory tree node. ``i`` and ``j`` index ``rows`` and ``cols``, whose first element is ``OUTSIDE_ID``."""

    name: str
    rows: np.ndarray
    cols: np.ndarray
    i: np.ndarray
    j: np.ndarray
    v: np.ndarray

    def halves(
        self, choose: ClusterAssigner, settings: FitSettings, seed: int
    ) -> Iterator[_Node]:
        """Yield both child nodes if splitting increases modularity, otherwise nothing."""
        col_halves, criteria = (
            np.where(
                self.cols == OUTSIDE_ID,
                2,
                _draw_initial_split(self.cols, seed, len(self.name)),
            ),
            [],
        )
        while len(criteria) <= settings.max_iterations:
            row_halves, weights = self._choose(
                choose, self.rows, self.i, col_halves[self.j]
            )
            criteria.append(_compute_criterion(row_halves, weights))
            prev_col_halves, (col_halves, _) = col_halves, self._choose(
                choose, self.cols, self.j, row_halves[self.i]
            )
            converged = (
                len(criteria) > 1
                and abs(criteria[-1] - criteria[-2]) <= settings.epsilon
            )
            if converged or np.array_equal(prev_col_halves, col_halves):
                break
        if _should_split(self._blocks(row_halves, col_halves)):
            yield from (
                self._half(half, row_halves == half, col_halves == half)
                for half in (0, 1)
            )

    def border(self) -> pa.Table:
        i = np.pad(self.rows, (0, len(self.cols)), "minimum")
        j = np.pad(self.cols, (len(self.rows), 0), "minimum")
        return pa.table({"node": pa.repeat(self.name, len(i)), "i": i, "j": j})

    def _choose(
        self,
        choose: ClusterAssigner,
        ids: np.ndarray,
        member_indices: np.ndarray,
        opposite_labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the new labels for one axis, and its members' weights summed by the opposite axis's labels."""
        weights = np.bincount(
            3 * member_indices + opposite_labels, self.v, 3 * len(ids)
        ).reshape(-1, 3)
        return (
            choose(
                ids,
                weights,
                weights.sum(axis=1),
                np.zeros_like(ids),
                weights.sum(axis=0)[None],
                0,
            )[0],
            weights,
        )

    def _blocks(self, row_halves: np.ndarray, col_halves: np.ndarray) -> np.ndarray:
        return np.bincount(
            3 * row_halves[self.i] + col_halves[self.j], self.v, 9
        ).reshape(3, 3)

    def _half(self, half: int, row_mask: np.ndarray, col_mask: np.ndarray) -> _Node:
        rows = np.append(OUTSIDE_ID, self.rows[row_mask])
        cols = np.append(OUTSIDE_ID, self.cols[col_mask])
        i = (row_mask * row_mask.cumsum())[self.i]
        j = (col_mask * col_mask.cumsum())[self.j]
        cells, v = sum_by_cell(i * len(cols) + j, self.v, len(rows) * len(cols))
        return _Node(f"{self.name}{half}", rows, cols, *np.divmod(cells, len(cols)), v)


def _compute_criterion(row_halves: np.ndarray, weights: np.ndarray) -> Fraction:
    blocks = np.column_stack(
        [np.bincount(row_halves, half_weights, 3) for half_weights in weights.T]
    )
    return excess_weight(
        blocks.trace(), blocks.sum(axis=1), blocks.sum(axis=0), blocks.sum()
    )


def _fit_subtree(entries: pa.Table, settings: FitSettings, seed: int) -> pa.Table:
    """Fit one node's subtree locally and return the border entries of its leaves, which identify their members."""
    (rows, i), (cols, j), v = (
        np.unique_inverse(entries["i"]),
        np.unique_inverse(entries["j"]),
        entries["v"].to_numpy(),
    )
    assigner = ClusterAssigner((2,), last_wins=True, bordered=True).centred_on(
        v.sum(keepdims=True)
    )
    stack = [_Node(entries["node"][0].as_py(), rows, cols, i, j, v)]
    leaves = []
    while stack:
        node = stack.pop()
        if children := list(node.halves(assigner, settings, seed)):
            stack += children
        else:
            leaves.append(node.border())
    return pa.concat_tables(leaves)
