"""Shuffle protocol that sends one message per strip and bucket, covering all runs of a sweep.

Most columns have only a few entries in a strip, so pre-aggregating them by cluster costs a sort per run and saves little.
These entries are instead shuffled once, unaggregated, with their row's label in every run. Only columns with at least
as many entries as there are clusters are pre-aggregated, so frequent columns still cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from warpweft.clustering.strips import Bucket, ShuffleProtocol, Strip
from warpweft.packing import Batches, PackedRows

_MESSAGE_CODEC = PackedRows(
    "bucket",
    runs=np.int32,
    slots=np.intp,
    values=np.float64,
    labels=np.int32,
    summed_slots=np.intp,
    sums=np.float64,
    overall=np.float64,
)


class LabelledRows(NamedTuple):
    """A subset of a strip's ``rows``. ``labels`` and ``overall`` have one array row for each of the ``runs``."""

    rows: Strip
    runs: list[int]
    labels: np.ndarray
    overall: np.ndarray


def _scatter(strip: Strip, sent: LabelledRows, width: int, n_buckets: int) -> Batches:
    rows, (slots, buckets) = sent.rows, np.divmod(strip.col_positions, n_buckets)
    is_summed = np.bincount(rows.cols, minlength=len(slots)) >= width

    # Sort the entries by bucket, placing the ones to pre-aggregate last.
    sort_keys = (
        np.where(is_summed, n_buckets, buckets)
        .astype(np.min_scalar_type(n_buckets))
        .take(rows.cols)
    )
    order = np.argsort(sort_keys, kind="stable")
    indices = np.where(is_summed, (is_summed.cumsum() - 1) * width, slots).take(
        rows.cols.take(order)
    )
    entry_rows = rows.per_entry(np.arange(len(rows.row_ids))).take(order)
    labels = sent.labels.astype(np.min_scalar_type(width)).take(entry_rows, axis=1)
    values = rows.values.take(order)

    entry_offsets = np.searchsorted(sort_keys.take(order), np.arange(n_buckets + 1))
    summed_offsets = np.searchsorted(buckets[is_summed], np.arange(n_buckets + 1))
    tail = slice(entry_offsets[-1], None)
    summed_slots = slots[is_summed]
    sums = np.array(
        [
            np.bincount(
                indices[tail] + run_labels[tail],
                values[tail],
                len(summed_slots) * width,
            )
            for run_labels in labels
        ]
    )

    def build_message(bucket: int) -> dict:
        entries, (start, end) = (
            slice(*entry_offsets[bucket : bucket + 2]),
            summed_offsets[bucket : bucket + 2],
        )
        return {
            "bucket": bucket,
            "runs": sent.runs,
            "slots": indices[entries],
            "values": values[entries],
            "labels": labels[:, entries],
            "summed_slots": summed_slots[start:end],
            "sums": sums[:, start * width : end * width],
            "overall": sent.overall,
        }

    yield _MESSAGE_CODEC.encode(map(build_message, range(n_buckets)))


def _gather(
    batches: Batches, col_ids: np.ndarray, width: int, n_buckets: int
) -> Iterator[Bucket]:
    buckets: dict[tuple[int, int], Bucket] = {}
    for message in _MESSAGE_CODEC.decode(batches):
        positions = slice(message.bucket, None, n_buckets)
        slot_offsets = message.slots * width
        ids, runs = col_ids[positions], message.runs.tolist()
        by_run = (
            array.reshape(len(runs), -1)
            for array in (message.labels, message.sums, message.overall)
        )
        for run, labels, sums, overall in zip(runs, *by_run):
            if (key := (message.bucket, run)) not in buckets:
                buckets[key] = Bucket(
                    run,
                    positions,
                    ids,
                    np.zeros((len(ids), width)),
                    np.zeros(len(overall)),
                )
            bucket = buckets[key]
            np.add.at(bucket.sums.ravel(), slot_offsets + labels, message.values)
            bucket.sums[message.summed_slots] += sums.reshape(-1, width)
            bucket.overall[:] += overall
    yield from buckets.values()


LABELLED_ENTRIES_PROTOCOL = ShuffleProtocol(_MESSAGE_CODEC, _scatter, _gather)
