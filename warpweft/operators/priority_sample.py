"""Single-pass, fixed-size weighted sampling of entries (priority sampling; Duffield, Lund and Thorup, 2007).

An entry's *priority* is its absolute value divided by a uniform random number; the sample is the top entries by priority.
Samples are mergeable, so each partition is sampled independently and the results are combined by tree aggregation.
No statistics about the entries are needed up front, and the result does not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from warpweft.frames import from_arrow
from warpweft.packing import Batches, PackedRows, skip_arrow_batch_size_checks

# Maximum number of samples merged by one task, or by the driver at the root of the tree.
FAN_IN = 16

_FIELD_DTYPES = {"i": np.int64, "j": np.int64, "v": np.float64, "priority": np.float64}
_SAMPLE_ROW_FORMAT = PackedRows(**_FIELD_DTYPES)

Arrays = dict[str, np.ndarray]


class PrioritySample(NamedTuple):
    """A sample whose ``entries`` are the ``size`` rows ``(i, j, v)`` with a priority above ``threshold``.

    An entry with ``|v|`` below the threshold has inclusion probability ``|v| / threshold``, so its adjusted weight is
    the threshold. The threshold is 0 if the sample includes every nonzero entry.
    """

    entries: DataFrame
    size: int
    threshold: float


def priority_sample(
    entries: DataFrame, size: int, uniform: Column, floor: float = 0.0
) -> PrioritySample:
    """Sample up to ``size`` nonzero entries. ``uniform`` must be between 0 and 1, and independent even for duplicates.

    ``floor`` is a low estimate of the threshold, used to filter out most entries during the scan. It does not affect
    the result: if too few entries pass the filter, the scan is retried without it.
    """

    def sample_partition(batches: Batches) -> Batches:
        parts = (
            {name: batch[name].to_numpy() for name in _FIELD_DTYPES}
            for batch in batches
        )
        yield _SAMPLE_ROW_FORMAT.encode([_select_top_priority(parts, size + 1)])

    def merge_samples(batches: Batches) -> Batches:
        yield _SAMPLE_ROW_FORMAT.encode(
            [
                _select_top_priority(
                    map(vars, _SAMPLE_ROW_FORMAT.decode(batches)), size + 1
                )
            ]
        )

    candidates = entries.select("i", "j", "v", (F.abs("v") / uniform).alias("priority"))
    candidates = candidates.filter(col("priority") > floor)
    samples = candidates.mapInArrow(sample_partition, _SAMPLE_ROW_FORMAT.schema)
    n_samples = candidates.rdd.getNumPartitions()
    while n_samples > FAN_IN:
        n_samples = math.ceil(n_samples / FAN_IN)
        grouped = samples.withColumn("group", spark_partition_id() % n_samples)
        samples = grouped.repartitionById(n_samples, "group").mapInArrow(
            merge_samples, _SAMPLE_ROW_FORMAT.schema
        )
    with skip_arrow_batch_size_checks(entries.sparkSession):
        merged = _select_top_priority(
            map(vars, _SAMPLE_ROW_FORMAT.decode(samples.toArrow().to_batches())),
            size + 1,
        )

    priorities = merged.pop("priority")
    if len(priorities) <= size and floor > 0:
        return priority_sample(entries, size, uniform)
    threshold = float(priorities.min()) if len(priorities) > size else 0.0
    sample_table = pa.table(merged).filter(priorities > threshold)
    return PrioritySample(
        from_arrow(entries.sparkSession, sample_table), len(sample_table), threshold
    )


def _select_top_priority(parts: Iterable[Arrays], limit: int) -> Arrays:
    """Return the top ``limit`` entries by priority. Entries below the running cutoff are never buffered."""
    buffer, n_buffered, cutoff = (
        [{name: np.zeros(0, dtype) for name, dtype in _FIELD_DTYPES.items()}],
        0,
        0.0,
    )

    def select_top() -> Arrays:
        combined = {
            name: np.concatenate([part[name] for part in buffer])
            for name in _FIELD_DTYPES
        }
        top_indices = (
            np.argpartition(combined["priority"], -limit)[-limit:]
            if n_buffered > limit
            else slice(None)
        )
        return {name: values[top_indices] for name, values in combined.items()}

    for part in parts:
        candidate_indices = np.flatnonzero(part["priority"] > cutoff)
        buffer.append({name: part[name][candidate_indices] for name in _FIELD_DTYPES})
        if (n_buffered := n_buffered + len(candidate_indices)) >= 2 * limit:
            buffer, n_buffered = [select_top()], limit
            cutoff = buffer[0]["priority"].min()
    return select_top()
