"""Sweep implementation for matrices whose column labels fit the broadcast budget. The row count is unlimited.

A full sweep is one pass over the cached row strips and one shuffle. Each strip labels its rows and emits
each column's weight per row cluster; each bucket then labels its columns. Row labels are never collected
to the driver, and only the column labels that changed are. Row and column scores are computed on demand
by replaying the last sweep.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from warpweft.clustering.labelled_entries import LABELLED_ENTRIES_PROTOCOL, LabelledRows
from warpweft.clustering.problem import (
    ClusterAssigner,
    FitProblem,
    RowSample,
    SweepStats,
    sum_cluster_weights,
)
from warpweft.clustering.strips import (
    Bucket,
    ShuffleProtocol,
    PartialSums,
    RowStrips,
    Strip,
)
from warpweft.kernels import sum_by_cell
from warpweft.operators.joins import fits_broadcast
from warpweft.packing import Batches, CompressedRows

# Memory per column: its id, total and part, plus its label before, during and after a sweep for each run.
_BYTES_PER_COLUMN = 20
_LABELS_PER_COLUMN_AND_RUN = 3

# Ids that differ only in this many low bits share a partition. Otherwise their deltas would grow with the task count.
_NEIGHBOUR_BITS = 14

_COLUMN_RESULT_SCHEMA = "run int, id long, label int, score double, total double"
_INITIAL_LABELS_CODEC = CompressedRows(
    first_id=np.int64, gaps=np.int64, labels=np.int32
)
_BUCKET_RESULT_DTYPES = {
    "moved": np.uint8,
    "labels": np.int32,
    "overall": np.float64,
    "within_after_rows": np.float64,
    "within_after_cols": np.float64,
}


def can_broadcast_columns(problem: FitProblem) -> bool:
    label_bytes = np.min_scalar_type(problem.max_k).itemsize
    bytes_per_column = (
        _BYTES_PER_COLUMN + _LABELS_PER_COLUMN_AND_RUN * problem.runs * label_bytes
    )
    return fits_broadcast(
        problem.matrix.spark, problem.matrix.cols.size * bytes_per_column
    )


def _collect_initial_labels(
    labels_df: DataFrame, n_runs: int, max_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted column ids and their labels per run. Ids are delta-encoded, so most take a single byte."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["id"].to_numpy()
            labels = pc.list_flatten(batch["labels"]).fill_null(max_k)
            yield _INITIAL_LABELS_CODEC.encode(
                [{"first_id": ids[:1], "gaps": np.diff(ids), "labels": labels}]
            )

    partitioned_df = labels_df.repartition(shiftright("id", _NEIGHBOUR_BITS))
    encoded = (
        partitioned_df.sortWithinPartitions("id")
        .mapInArrow(encode, _INITIAL_LABELS_CODEC.schema)
        .toArrow()
    )
    ids, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.min_scalar_type(max_k))]
    for block in _INITIAL_LABELS_CODEC.decode(encoded.to_batches()):
        ids.append(np.append(block.first_id, block.gaps).cumsum())
        labels.append(block.labels.astype(labels[0].dtype))
    ids, labels = np.concatenate(ids), np.concatenate(labels).reshape(-1, n_runs)
    order = np.argsort(ids, kind="stable")
    return ids[order], np.ascontiguousarray(labels[order].T)


class BroadcastSweeper:
    """A ``Sweeper`` for problems that satisfy ``can_broadcast_columns``. Label ``max_k`` means unassigned."""

    def __init__(self, problem: FitProblem):
        self._problem = problem
        self._col_ids, self._labels = _collect_initial_labels(
            problem.starts, problem.runs, problem.max_k
        )
        self._col_parts = np.int32(self._col_ids % problem.parts)
        self._has_scores = np.zeros((problem.runs, problem.parts), bool)
        self._sample = None
        self._strips = RowStrips(
            problem.matrix, self._col_ids, problem.max_k, problem.runs, problem.parts
        )

    def prepare(self) -> None:
        self._col_totals = self._strips.column_sums(
            lambda strip: strip.col_sums(strip.values), 1
        ).ravel()
        masses = self._masses()
        self.totals, self.col_masses = masses[0].sum(axis=1), masses[..., :-1]
        self._seen_by_rows = self._labels, self.col_masses

    def sweep(self, active: np.ndarray, sample: RowSample | None = None) -> SweepStats:
        problem = self._problem
        active_cols = active[:, self._col_parts]
        prev_labels, prev_masses = self._seen_by_rows
        self._seen_by_rows = (
            np.where(active_cols, self._labels, prev_labels),
            np.where(active[..., None], self.col_masses, prev_masses),
        )
        runs, self._sample = np.flatnonzero(active.any(axis=1)).tolist(), sample
        with self._strips.lend(self._seen_by_rows[0]) as col_labels_bc:
            tasks = self._steps(col_labels_bc, runs, active)
            map_fn, protocol = tasks.row_step()
            results = self._strips.reduce_by_column(
                map_fn, problem.max_k, tasks.col_step, _BUCKET_RESULT_DTYPES, protocol
            )

        labels = self._labels.copy()
        if results:
            self._has_scores = self._has_scores | active
        else:
            # A matrix with no rows has no strips, so its columns get the tie-break label.
            labels[:] = [[problem.tie.label(k)] for k in problem.ks]
        within_weights = np.zeros((2, *active.shape))
        sample_stats = np.zeros((problem.runs, 2))
        stats = SweepStats(
            np.zeros_like(self.col_masses),
            *within_weights,
            np.zeros_like(active),
            sample_stats,
        )
        for result in results:
            bucket_labels = labels[result.run, result.positions]
            bucket_labels[
                np.unpackbits(result.moved, count=len(bucket_labels)).view(bool)
            ] = result.labels
            stats.row_masses[result.run].flat, stats.sampling[result.run] = np.split(
                result.overall, [-2]
            )
            stats.within_after_rows[result.run] += result.within_after_rows
            stats.within_after_cols[result.run] += result.within_after_cols

        for run in runs:
            stats.cols_moved[
                run,
                self._col_parts[active_cols[run] & (labels[run] != self._labels[run])],
            ] = True
        self._labels = np.where(active_cols, labels, self._labels)
        self.col_masses = self._masses()[..., :-1]
        return stats

    def row_labels(self, runs: list[int]) -> DataFrame:
        tasks = self._steps(
            self._strips.share(self._seen_by_rows[0]), runs, self._has_scores
        )
        return self._strips.flat_map(
            tasks.row_labels, "run int, id long, label int, score double"
        )

    def col_labels(self, runs: list[int]) -> DataFrame:
        tasks = self._steps(
            self._strips.share(self._seen_by_rows[0]), runs, self._has_scores
        )
        col_state_bc = self._strips.share((self._labels, self._col_totals))
        problem = self._problem

        def to_batch(
            run: int, positions: slice | np.ndarray, ids: np.ndarray, scores: np.ndarray
        ) -> pa.RecordBatch:
            labels, totals = col_state_bc.value
            columns = {
                "run": np.full(len(ids), run, np.int32),
                "id": ids,
                "label": np.int32(labels[run, positions]),
            }
            return pa.record_batch(
                columns | {"score": scores, "total": totals[positions]}
            )

        def score_bucket(bucket: Bucket) -> Batches:
            yield to_batch(
                bucket.run,
                bucket.positions,
                bucket.col_ids,
                tasks.choose_cols(bucket)[1],
            )

        if self._has_scores.any():
            map_fn, protocol = tasks.row_step()
            return self._strips.flat_map_buckets(
                map_fn, problem.max_k, score_bucket, _COLUMN_RESULT_SCHEMA, protocol
            )
        ids_bc = self._strips.share(self._col_ids)

        def emit_zero_scores(batches: Batches) -> Batches:
            for positions in (batch["id"].to_numpy() for batch in batches):
                yield from (
                    to_batch(
                        run,
                        positions,
                        ids_bc.value[positions],
                        np.zeros(len(positions)),
                    )
                    for run in runs
                )

        return problem.matrix.spark.range(len(self._col_ids)).mapInArrow(
            emit_zero_scores, _COLUMN_RESULT_SCHEMA
        )

    def close(self) -> None:
        self._strips.close()

    def _steps(
        self, labels_bc: Broadcast, runs: list[int], active: np.ndarray
    ) -> _SweepTasks:
        """Build the tasks for each ``active`` fit's latest sweep, given the column labels used to assign its rows."""
        return _SweepTasks(
            labels_bc,
            self._seen_by_rows[1],
            runs,
            active,
            self._problem.chooser(self.totals),
            self._sample,
        )

    def _masses(self) -> np.ndarray:
        shape = self._problem.parts, self._problem.max_k
        return np.array(
            [
                sum_cluster_weights(labels, self._col_parts, self._col_totals, *shape)
                for labels in self._labels
            ]
        )


class _SweepTasks(NamedTuple):
    """Executor-side functions for one sweep of the given runs."""

    col_labels: Broadcast
    col_masses: np.ndarray
    runs: list[int]
    active: np.ndarray
    choose: ClusterAssigner
    sample: RowSample | None

    def row_step(self) -> tuple[Callable[[Strip], object], ShuffleProtocol | None]:
        """Return the map function and shuffle protocol. Multiple runs share one message; a single run emits sums."""
        return (
            (self.labelled_rows, LABELLED_ENTRIES_PROTOCOL)
            if len(self.runs) > 1
            else (self.partial_sums, None)
        )

    def partial_sums(self, strip: Strip) -> Iterator[PartialSums]:
        max_k, (rows, *per_run_fields) = self.col_masses.shape[2], self.labelled_rows(
            strip
        )
        for run, labels, run_stats in zip(*per_run_fields):
            sums = sum_by_cell(
                rows.per_entry(labels) + rows.cols * max_k,
                rows.values,
                len(rows.col_positions) * max_k,
            )
            yield PartialSums(run, *sums, run_stats)

    def labelled_rows(self, strip: Strip) -> LabelledRows:
        """Label a strip's rows. Every bucket gets the row masses followed by the two ``SweepStats.sampling`` values."""
        _, n_parts, max_k = self.col_masses.shape
        if not (active_parts := self.active.any(axis=0)).all():
            strip = strip.select(active_parts[strip.row_parts])
        if self.sample:
            strip, eval_strip = map(strip.select, self.sample.masks(strip.row_ids))
        labels_by_run, stats_by_run = [], []
        for run in self.runs:
            labels, _ = self._choose_rows(strip, run)
            row_masses = np.bincount(
                strip.row_parts * max_k + labels, strip.row_totals, n_parts * max_k
            )
            sample_stats = (
                [len(labels), self._choose_rows(eval_strip, run)[1].sum()]
                if self.sample
                else [0, 0]
            )
            labels_by_run.append(labels)
            stats_by_run.append(np.append(row_masses, sample_stats))
        return LabelledRows(
            strip, self.runs, np.array(labels_by_run), np.array(stats_by_run)
        )

    def col_step(self, bucket: Bucket) -> dict[str, np.ndarray]:
        _, n_parts, max_k = self.col_masses.shape
        parts = bucket.col_ids % n_parts
        old_labels = self.col_labels.value[bucket.run, bucket.positions]
        labels, _ = self.choose_cols(bucket)

        def sum_within_clusters(col_labels: np.ndarray) -> np.ndarray:
            labelled = np.flatnonzero(col_labels < max_k)
            return np.bincount(
                parts[labelled], bucket.sums[labelled, col_labels[labelled]], n_parts
            )

        return {
            "moved": np.packbits(labels != old_labels),
            "labels": labels[labels != old_labels],
            "overall": bucket.overall,
            "within_after_rows": sum_within_clusters(old_labels),
            "within_after_cols": sum_within_clusters(labels),
        }

    def row_labels(self, strip: Strip) -> Batches:
        for run in self.runs:
            labels, scores = self._choose_rows(strip, run)
            run_ids = np.full(len(labels), run, np.int32)
            yield pa.record_batch(
                {
                    "run": run_ids,
                    "id": strip.row_ids,
                    "label": np.int32(labels),
                    "score": scores,
                }
            )

    def choose_cols(self, bucket: Bucket) -> tuple[np.ndarray, np.ndarray]:
        """Return labels and scores for a bucket's columns. Columns of inactive fits keep their labels and score 0."""
        _, n_parts, max_k = self.col_masses.shape
        old_labels = self.col_labels.value[bucket.run, bucket.positions]
        is_active = self.active[bucket.run, bucket.col_ids % n_parts]
        row_masses = bucket.overall[:-2].reshape(-1, max_k)
        is_sampled = self.sample is not None
        labels, scores = self.choose.for_columns(
            bucket.col_ids, bucket.sums, old_labels, row_masses, bucket.run, is_sampled
        )
        return np.where(is_active, labels, old_labels), np.where(is_active, scores, 0.0)

    def _choose_rows(self, strip: Strip, run: int) -> tuple[np.ndarray, np.ndarray]:
        weights = strip.weights_by_label(
            self.col_labels.value[run], self.col_masses.shape[2]
        )
        return self.choose(
            strip.row_ids,
            weights,
            strip.row_totals,
            strip.row_parts,
            self.col_masses[run],
            run,
        )
