"""Shuffle-based sweeps for matrices of any size. Labels are never collected or broadcast; only deltas are exchanged.

Sweeps run on :mod:`warpweft.clustering.routed_strips`. A strip's state holds its row and column labels, and a bucket's
state holds its column labels and their weight per row cluster. In each sweep, a strip applies column label updates,
reassigns its rows, and sends the resulting weight deltas to the buckets. A bucket applies the deltas, reassigns its
columns, and sends the changed labels to the strips. Message volume therefore shrinks with the *frontier* of changed
labels. The state and the pending strip updates are materialized after each sweep to truncate the lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode

from warpweft.clustering.problem import (
    ClusterAssigner,
    FitProblem,
    RowSample,
    SweepStats,
    sum_cluster_weights,
)
from warpweft.clustering.routed_strips import (
    SkewedRows,
    BucketedStrip,
    RoutedStrips,
    RoutingTable,
    concat_array_field,
    make_message,
    repeat_key_per_value,
    sum_message_stats,
)
from warpweft.frames import union_all
from warpweft.functions.numeric import long_array
from warpweft.packing import Batches
from warpweft.session import disable_adaptive_execution
from warpweft.storage import ScratchSpace

# Output-only fields. Strips and buckets never read them, so they are dropped before shuffling.
_RESULT_FIELDS = "ids", "scores", "totals", "tallies"


class ShuffleSweeper:
    """A ``Sweeper`` that collects only a few aggregates per fit and cluster. Label ``max_k`` means unassigned.

    Strips ignore the final column updates of a stopped fit, so that fit just repeats its last sweep.
    """

    def __init__(self, problem: FitProblem):
        self._problem = problem
        self._resources = ExitStack()
        self._scratch = ScratchSpace(problem.matrix.spark, "sweeps")
        self._resources.callback(self._scratch.close)

    def prepare(self) -> None:
        problem = self._problem
        n_runs = self._problem.runs
        n_parts = self._problem.parts
        k = self._problem.max_k
        self._layout = layout = RoutedStrips(
            problem.matrix, self._resources, k, n_parts
        )
        initial_labels = problem.starts.withColumn("bucket", layout.bucket_of("id"))
        initial_state = layout.on_buckets(
            partial(_start, n_runs=n_runs, n_parts=n_parts, k=k), initial_labels
        )
        self._stored = self._scratch.replace("memories", initial_state)

        masses = sum_message_stats(self._stored, n_runs, n_parts * (k + 1)).reshape(
            n_runs, n_parts, k + 1
        )
        self.totals, self.col_masses = masses[0].sum(axis=1), masses[..., :-1]
        all_inactive = np.zeros((n_runs, n_parts), bool)
        self._rows = _RowUpdateStep(
            problem.chooser(self.totals),
            self.col_masses,
            all_inactive,
            layout.long_rows,
        )

    def sweep(self, active: np.ndarray, sample: RowSample | None = None) -> SweepStats:
        layout, (n_runs, n_parts, k) = self._layout, self.col_masses.shape
        masses = np.where(active[..., None], self.col_masses, self._rows.masses)
        step = self._rows._replace(active=active, masses=masses, sample=sample)
        strip_input = self._for_strips()
        if len(step.long_rows.ids):
            step = step._replace(
                long_rows=step.long_rows.summed(
                    layout.on_strips(step.weigh_long, strip_input), n_runs, k + 3
                )
            )
        with disable_adaptive_execution(strip_input.sparkSession):
            strip_output = self._scratch.replace(
                "sent", layout.on_strips(step.move, strip_input)
            )
            row_masses, sample_stats = np.hsplit(
                sum_message_stats(strip_output, n_runs, n_parts * k + 2), [-2]
            )
            row_masses = row_masses.reshape(n_runs, n_parts, k)
            reassign = partial(
                _reassign_columns,
                choose=step.choose,
                row_masses=row_masses,
                sampled=sample is not None,
            )
            bucket_input = (
                self._stored.filter("strip IS NULL")
                .union(strip_output.filter("bucket IS NOT NULL"))
                .drop(*_RESULT_FIELDS)
            )
            state = union_all(
                [
                    layout.on_buckets(reassign, bucket_input),
                    strip_output.filter("bucket IS NULL").drop("tallies"),
                ]
            )
            self._stored = self._scratch.replace("memories", state)
            stats = sum_message_stats(self._stored, n_runs, n_parts * (k + 4)).reshape(
                n_runs, n_parts, k + 4
            )
        self._rows, self.col_masses = (
            step._replace(active=np.zeros_like(active)),
            stats[..., :k],
        )
        return SweepStats(
            row_masses, stats[..., -3], stats[..., -2], stats[..., -1] > 0, sample_stats
        )

    def row_labels(self, runs: list[int]) -> DataFrame:
        schema = "run int, id long, label int, score double"
        return self._layout.on_strips(
            self._rows.label, self._for_strips(), schema
        ).filter(col("run").isin(runs))

    def col_labels(self, runs: list[int]) -> DataFrame:
        bucket_state = self._stored.filter("strip IS NULL").filter(
            col("run").isin(runs)
        )
        assignments = bucket_state.mapInArrow(
            _unpack_columns, "run int, id long, label int, score double, total double"
        )
        all_cols = self._problem.matrix.cols.ids.withColumn(
            "run", explode(long_array(runs).cast("array<int>"))
        )
        tie_label = long_array(map(self._problem.tie.label, self._problem.ks))[
            col("run")
        ]
        label = coalesce("label", tie_label).cast("int").alias("label")
        return (
            all_cols.join(assignments, ["run", "id"], "left")
            .select("run", "id", label, "score", "total")
            .fillna(0.0)
        )

    def close(self) -> None:
        self._resources.close()

    def _for_strips(self) -> DataFrame:
        return self._stored.filter("strip IS NOT NULL").select(
            "run", "strip", "bucket", "cols", "labels", "own_labels"
        )


class _RowUpdateStep(NamedTuple):
    """The row step of a sweep, computed per strip from its state and the label updates sent by the buckets."""

    choose: ClusterAssigner
    masses: np.ndarray
    active: np.ndarray
    long_rows: SkewedRows
    sample: RowSample | None = None

    def weigh_long(self, strip: BucketedStrip, parcels: pa.Table) -> pa.Table:
        by_run = self._col_labels(strip, parcels)
        return pa.concat_tables(
            self.long_rows.pieces(strip, run, self._sums(strip, labels))
            for run, labels, _ in by_run
        )

    def move(self, strip: BucketedStrip, parcels: pa.Table) -> pa.Table:
        cells, (_, n_parts, k), messages = strip.cells, self.masses.shape, []
        for run, col_labels, state in self._col_labels(strip, parcels):
            (labels, scores), sample_stats = self._choose(strip, run, col_labels), [
                0,
                0,
            ]
            if self.sample:
                in_sample, in_probe = self.sample.masks(cells.row_ids)
                labels[~in_sample] = k
                sample_stats = (
                    in_sample[: strip.n_declared].sum(),
                    (scores * in_probe)[: strip.n_declared].sum(),
                )
            old_labels = (
                concat_array_field(state, "own_labels")
                if len(state)
                else np.full(len(labels), k)
            )
            stats = np.append(
                sum_cluster_weights(
                    labels, cells.row_parts, cells.row_totals, n_parts, k
                )[:, :k],
                sample_stats,
            )
            messages.append(
                make_message(
                    run,
                    strip=strip.number,
                    labels=col_labels,
                    own_labels=labels,
                    tallies=stats,
                )
            )
            messages.append(_compute_weight_deltas(strip, run, old_labels, labels, k))
        return pa.concat_tables(messages)

    def label(self, strip: BucketedStrip, parcels: pa.Table) -> pa.Table:
        tables = []
        for run, col_labels, _ in self._col_labels(strip, parcels):
            labels, scores = self._choose(strip, run, col_labels)
            columns = [
                np.full(len(labels), run, np.int32),
                strip.cells.row_ids,
                np.int32(labels),
                scores,
            ]
            tables.append(
                pa.table(columns, ["run", "id", "label", "score"])[: strip.n_declared]
            )
        return pa.concat_tables(tables)

    def _col_labels(
        self, strip: BucketedStrip, parcels: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, pa.Table]]:
        """Yield ``(run, col_labels, state)`` for each run, applying label updates for active fits only."""
        n_runs, n_parts, k = self.masses.shape
        for run, (state, updates) in enumerate(
            _split_messages_by_run(parcels, n_runs, "bucket")
        ):
            col_labels = (
                concat_array_field(state, "labels").copy()
                if len(state)
                else np.full(len(strip.col_ids), k)
            )
            cols = concat_array_field(updates, "cols")
            new_labels = concat_array_field(updates, "labels")
            is_active = self.active[run, strip.col_ids[cols] % n_parts]
            col_labels[cols[is_active]] = new_labels[is_active]
            yield run, col_labels, state

    def _sums(self, strip: BucketedStrip, col_labels: np.ndarray) -> np.ndarray:
        """Return per-row sums that are additive across a split row: weight per label, length, and length times part."""
        cells = strip.cells
        weights = cells.weights_by_label(col_labels, self.masses.shape[2])
        return np.column_stack(
            [weights, cells.row_lengths, cells.row_lengths * cells.row_parts]
        )

    def _choose(
        self, strip: BucketedStrip, run: int, col_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sums = self.long_rows.completed(strip, run, self._sums(strip, col_labels))
        weights = sums[:, :-2]
        parts = np.intp(sums[:, -1] / sums[:, -2].clip(min=1))
        return self.choose(
            strip.cells.row_ids,
            weights,
            weights.sum(axis=1),
            parts,
            self.masses[run],
            run,
        )


def _compute_weight_deltas(
    strip: BucketedStrip, run: int, old: np.ndarray, new: np.ndarray, k: int
) -> pa.Table:
    """Compute the change in weight and cell count per column and cluster caused by the reassigned rows."""
    changed = strip.cells.select(old != new)
    labels = np.concatenate(
        [changed.per_entry(row_labels[old != new]) for row_labels in (old, new)]
    )
    signs = np.repeat([-1, 1], len(changed.cols))
    is_assigned = labels < k
    cells, inverse = np.unique_inverse(
        (np.tile(changed.cols, 2) * k + labels)[is_assigned]
    )
    counts, sums = (
        np.bincount(inverse, (signs * values)[is_assigned])
        for values in (1, np.tile(changed.values, 2))
    )
    return strip.to_buckets(run, cells // k, labels=cells % k, counts=counts, sums=sums)


def _start(
    routes: RoutingTable, starts: pa.Table, n_runs: int, n_parts: int, k: int
) -> pa.Table:
    """Initialize a bucket's state, sum its mass per label, and send its initial labels to the strips."""
    by_run = (
        pc.list_flatten(routes.in_slots(starts, "labels"))
        .fill_null(k)
        .to_numpy()
        .reshape(-1, n_runs)
        .T
    )
    messages = []
    for run, labels in enumerate(by_run):
        masses = sum_cluster_weights(
            labels, routes.ids % n_parts, routes.totals, n_parts, k
        )
        messages.append(
            make_message(
                run, bucket=routes.bucket, own_labels=labels, tallies=masses.ravel()
            )
        )
        messages.append(routes.to_strips(run, labels, labels < k))
    return pa.concat_tables(messages)


def _reassign_columns(
    routes: RoutingTable,
    parcels: pa.Table,
    choose: ClusterAssigner,
    row_masses: np.ndarray,
    sampled: bool,
) -> pa.Table:
    """Reassign a bucket's columns. Per part, report masses, within-cluster weight before and after, and change count."""
    (n_runs, n_parts, k), slots, messages = (
        row_masses.shape,
        np.arange(len(routes.ids)),
        [],
    )
    parts = routes.ids % n_parts
    n_cells = len(slots) * (k + 1)
    for run, (state, deltas) in enumerate(
        _split_messages_by_run(parcels, n_runs, "strip")
    ):
        combined, old_labels = pa.concat_tables([state, deltas]), concat_array_field(
            state, "own_labels"
        )
        cells = np.append(
            concat_array_field(state, "cols"), routes.slots_of(deltas)
        ) * (k + 1) + concat_array_field(combined, "labels")
        counts, weights = (
            np.bincount(cells, concat_array_field(combined, name), n_cells)
            for name in ("counts", "sums")
        )
        # Reset the weight to exactly 0 where a column has no cells left in a cluster, discarding rounding error.
        weights = np.where(counts > 0, weights, 0.0).reshape(-1, k + 1)
        labels, scores = choose.for_columns(
            routes.ids, weights, old_labels, row_masses[run], run, sampled
        )

        col_stats = (
            weights[slots, old_labels],
            weights[slots, labels],
            old_labels != labels,
        )
        part_sums = [np.bincount(parts, values, n_parts) for values in col_stats]
        stats = np.column_stack(
            [sum_cluster_weights(labels, parts, routes.totals, n_parts, k), *part_sums]
        ).ravel()
        nonzero = np.flatnonzero(counts)
        cols, clusters = np.divmod(nonzero, k + 1)
        state_fields = {
            "cols": cols,
            "labels": clusters,
            "counts": counts[nonzero],
            "sums": weights.take(nonzero),
        }
        result_fields = dict(
            zip(_RESULT_FIELDS, (routes.ids, scores, routes.totals, stats))
        )
        messages.append(
            make_message(
                run,
                bucket=routes.bucket,
                own_labels=labels,
                **state_fields,
                **result_fields,
            )
        )
        messages.append(routes.to_strips(run, labels, old_labels != labels))
    return pa.concat_tables(messages)


def _split_messages_by_run(
    parcels: pa.Table, n_runs: int, sender_col: str
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield ``(state, updates)`` for each run. State rows are those where ``sender_col`` is null."""
    runs = parcels["run"].to_numpy()
    is_update = parcels[sender_col].is_valid().to_numpy()
    for run in range(n_runs):
        yield parcels.filter((runs == run) & ~is_update), parcels.filter(
            (runs == run) & is_update
        )


def _unpack_columns(batches: Batches) -> Batches:
    for batch in batches:
        arrays = [
            concat_array_field(batch, name)
            for name in ("ids", "own_labels", "scores", "totals")
        ]
        yield pa.record_batch(
            [repeat_key_per_value(batch, "run", "ids"), *arrays],
            ["run", "id", "label", "score", "total"],
        )
