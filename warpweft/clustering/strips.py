"""A cached layout for iterative algorithms on a matrix whose per-column state fits the broadcast budget.

Entries are shuffled by row once and packed into *strips*: size-bounded blocks of complete rows, stored as flat
arrays. Given the broadcast column state, each strip processes its rows independently and emits a few partial
sums per column. These are shuffled to *buckets* of columns for the final aggregation. Map-side aggregation keeps
a strip's output per column small regardless of the entry count, so frequent columns cause no skew.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from warpweft.kernels import sum_by_cell
from warpweft.matrix import SparseMatrix
from warpweft.operators.joins import SKEW_SAMPLE_FRACTION
from warpweft.packing import (
    Batches,
    CompressedRows,
    PackedRows,
    skip_arrow_batch_size_checks,
)
from warpweft.partitioning import task_count
from warpweft.session import disable_adaptive_execution, eager_shuffle_cleanup
from warpweft.storage import persisted

# Per-task size limits: entries per strip, and cells in a dense table of per-row or per-column sums.
MAX_STRIP_ENTRIES = 2_500_000
MAX_TABLE_CELLS = 4_000_000
_MIN_STRIP_ENTRIES = 25_000

# Lower strip size limit for tasks that also hold the state of all columns.
_MAX_ENTRIES_EXCLUDING_COLUMNS = 1_000_000

# Minimum bucket sizes, so that each task has enough to aggregate and per-message overhead does not dominate.
_MIN_BUCKET_SUMS = 1_000_000
_MIN_BUCKET_CELLS = 4_000

STRIP_DTYPES = {
    "row_ids": np.int64,
    "row_parts": np.intp,
    "row_lengths": np.intp,
    "row_totals": np.float64,
    "col_positions": np.intp,
    "cols": np.intp,
    "values": np.float64,
}
_STRIP_CODEC = PackedRows(**STRIP_DTYPES)
_MESSAGE_CODEC = PackedRows(
    "bucket", "run", gaps=np.intp, sums=np.float64, overall=np.float64
)


class Strip(NamedTuple):
    """A block of rows in CSR format. ``cols`` indexes ``col_positions``, which indexes the sorted column ids."""

    row_ids: np.ndarray
    row_parts: np.ndarray
    row_lengths: np.ndarray
    row_totals: np.ndarray
    col_positions: np.ndarray
    cols: np.ndarray
    values: np.ndarray

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, self.row_lengths)

    def select(self, rows: np.ndarray) -> Strip:
        """Filter the strip by the boolean mask ``rows``, keeping all columns."""
        entry_mask = self.per_entry(rows)
        row_arrays = (self.row_ids, self.row_parts, self.row_lengths, self.row_totals)
        return Strip(
            *(arr[rows] for arr in row_arrays),
            self.col_positions,
            self.cols[entry_mask],
            self.values[entry_mask],
        )

    def col_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.cols, entry_values, len(self.col_positions))

    def weights_by_label(self, col_labels: np.ndarray, k: int) -> np.ndarray:
        """Sum each row's weight by column label. The last of the ``k + 1`` sums covers unassigned columns."""
        cells = self.per_entry(np.arange(len(self.row_ids)) * (k + 1))
        cells += col_labels.take(self.col_positions).take(self.cols)
        return np.bincount(cells, self.values, len(self.row_ids) * (k + 1)).reshape(
            -1, k + 1
        )


class PartialSums(NamedTuple):
    """A strip's contribution to one run's column sums and to ``overall``, a short array sent to every bucket.

    ``cells`` is sorted in ascending order. Sum ``s`` of the strip's column ``c`` has cell index ``c * width + s``.
    """

    run: int
    cells: np.ndarray
    sums: np.ndarray
    overall: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray, overall: np.ndarray) -> PartialSums:
        """Build the partial sums of a single run from a dense table with one row per strip column."""
        nonzero = np.flatnonzero(table.ravel() != 0)
        return cls(0, nonzero, table.take(nonzero), overall)


class Bucket(NamedTuple):
    """The fully aggregated sums of one run for the columns at ``positions`` in the sorted ids."""

    run: int
    positions: slice
    col_ids: np.ndarray
    sums: np.ndarray
    overall: np.ndarray


class ShuffleProtocol(NamedTuple):
    """The message codec and the functions that split a strip's output by bucket and aggregate it after the shuffle."""

    messages: PackedRows
    scatter: Callable[..., Batches]
    gather: Callable[..., Iterator[Bucket]]


class RowStrips:
    """The strips of ``matrix``, cached until ``close``. Lost partitions are recomputed from the matrix.

    ``col_ids`` holds the matrix's sorted column ids. Tasks are sized for ``runs`` tables of ``width`` sums per row
    or column. For ``parts``, see :mod:`warpweft.clustering.problem`.
    """

    def __init__(
        self,
        matrix: SparseMatrix,
        col_ids: np.ndarray,
        width: int,
        runs: int = 1,
        parts: int = 1,
    ):
        self._spark = spark = matrix.spark
        self._resources = ExitStack()
        by_row, n_strips = _partition_by_row(matrix, width)
        min_cells = max(_MIN_BUCKET_SUMS / n_strips, _MIN_BUCKET_CELLS)
        n_buckets = task_count(
            spark, len(col_ids) * runs * width, min_cells, MAX_TABLE_CELLS
        )
        ids_bc = self.share(col_ids)
        packed = by_row.mapInArrow(
            lambda batches: _pack(batches, ids_bc.value, parts, n_buckets),
            _STRIP_CODEC.schema,
        )
        with skip_arrow_batch_size_checks(spark):
            self._strips = self._resources.enter_context(persisted(packed))
        self._col_ids = ids_bc
        self._n_cols = len(col_ids)
        self._n_buckets = n_buckets

    def share(self, value: object) -> Broadcast:
        """Broadcast ``value`` and unpersist it on ``close``."""
        broadcast = self._spark.sparkContext.broadcast(value)
        self._resources.callback(broadcast.unpersist)
        return broadcast

    @contextmanager
    def lend(self, value: object) -> Iterator[Broadcast]:
        """Broadcast ``value`` and destroy it when the ``with`` block exits."""
        broadcast = self._spark.sparkContext.broadcast(value)
        try:
            yield broadcast
        finally:
            broadcast.destroy()

    def flat_map(self, func: Callable[[Strip], Batches], schema: str) -> DataFrame:
        return self._strips.mapInArrow(
            lambda batches: (
                result for strip in _unpack(batches) for result in func(strip)
            ),
            schema,
        )

    def flat_map_buckets(
        self,
        map_strip: Callable[[Strip], object],
        width: int,
        map_bucket: Callable[[Bucket], Batches],
        schema: object,
        protocol: ShuffleProtocol | None = None,
    ) -> DataFrame:
        """Apply ``map_strip`` to each strip, sum the output by bucket, and flat-map the buckets with ``map_bucket``.

        ``map_strip`` must return an iterable of ``PartialSums`` unless a custom ``protocol`` is given.
        """
        ids_bc, n_buckets = self._col_ids, self._n_buckets
        codec, scatter, gather = protocol or ShuffleProtocol(
            _MESSAGE_CODEC, _scatter, _gather
        )

        def map_partition(batches: Batches) -> Batches:
            return (
                batch
                for strip in _unpack(batches)
                for batch in scatter(strip, map_strip(strip), width, n_buckets)
            )

        def reduce_partition(batches: Batches) -> Batches:
            return (
                result
                for bucket in gather(batches, ids_bc.value, width, n_buckets)
                for result in map_bucket(bucket)
            )

        shuffled = self._strips.mapInArrow(map_partition, codec.schema).repartitionById(
            n_buckets, "bucket"
        )
        return shuffled.mapInArrow(reduce_partition, schema)

    def reduce_by_column(
        self,
        map_strip: Callable[[Strip], object],
        width: int,
        finalize: Callable[[Bucket], Mapping[str, np.ndarray]],
        result_types: Mapping[str, type],
        protocol: ShuffleProtocol | None = None,
    ) -> list[SimpleNamespace]:
        """Sum the output of ``map_strip`` by bucket and collect the arrays that ``finalize`` returns for each bucket.

        Each result exposes those arrays as attributes, along with the bucket's ``run`` and ``positions``.
        """
        codec = CompressedRows("bucket", "run", **result_types)

        def encode_bucket(bucket: Bucket) -> Batches:
            yield codec.encode(
                [
                    {
                        "bucket": bucket.positions.start,
                        "run": bucket.run,
                        **finalize(bucket),
                    }
                ]
            )

        with disable_adaptive_execution(self._spark), eager_shuffle_cleanup(
            self._spark
        ):
            collected = self.flat_map_buckets(
                map_strip, width, encode_bucket, codec.schema, protocol
            ).toArrow()
        results = list(codec.decode(collected.to_batches()))
        for result in results:
            result.positions = slice(result.bucket, None, self._n_buckets)
        return results

    def column_sums(
        self, func: Callable[[Strip], np.ndarray], width: int
    ) -> np.ndarray:
        """Sum ``func(strip)``, a table of ``width`` values per strip column, over all strips.

        Iterative algorithms call this first, so it also materializes the cached strips.
        """
        with skip_arrow_batch_size_checks(self._spark), disable_adaptive_execution(
            self._spark
        ):
            self._strips.count()

        def compute_partial_sums(strip: Strip) -> list[PartialSums]:
            return [PartialSums.of(func(strip), np.zeros(0))]

        sums = np.zeros((self._n_cols, width))
        for result in self.reduce_by_column(
            compute_partial_sums, width, Bucket._asdict, {"sums": np.float64}
        ):
            sums[result.positions] = result.sums.reshape(-1, width)
        return sums

    def close(self) -> None:
        self._resources.close()


class RowSizeEstimate(NamedTuple):
    """Sample-based estimates of how many strips a matrix needs and which rows may be too long for one strip."""

    n_strips: int
    long_rows: np.ndarray

    @classmethod
    def of(
        cls, matrix: SparseMatrix, width: int, max_entries: float = math.inf
    ) -> RowSizeEstimate:
        sampled = with_declared_rows(matrix, matrix.stored).sample(
            SKEW_SAMPLE_FRACTION, seed=0
        )
        row_counts = sampled.groupBy("i").agg(
            expr("count(j) AS entries"), expr("count_if(j IS NULL) AS declared")
        )
        long_rows = f"collect_list(i) FILTER (WHERE entries > {MAX_STRIP_ENTRIES / 2 * SKEW_SAMPLE_FRACTION})"
        [(*counts, long_rows)] = row_counts.selectExpr(
            "sum(entries)", "sum(declared)", long_rows
        ).collect()
        if long_rows:
            # Verify with exact counts: a false positive from sampling would add a second pass to every sweep.
            lengths = (
                matrix.stored.filter(col("i").isin(long_rows))
                .groupBy("i")
                .count()
                .collect()
            )
            long_rows = [i for i, length in lengths if length > MAX_STRIP_ENTRIES / 2]
        n_entries, n_rows = ((count or 0) / SKEW_SAMPLE_FRACTION for count in counts)
        min_strips = task_count(
            matrix.spark,
            n_entries,
            _MIN_STRIP_ENTRIES,
            min(MAX_STRIP_ENTRIES, max_entries),
        )
        return cls(
            max(min_strips, math.ceil(n_rows * width / MAX_TABLE_CELLS)),
            np.sort(np.int64(long_rows)),
        )


def with_declared_rows(matrix: SparseMatrix, entries: DataFrame) -> DataFrame:
    """Append a marker record with a null ``j`` to ``entries`` for each declared row."""
    return entries.unionByName(
        matrix.rows.ids.selectExpr("id AS i", "bigint(NULL) AS j", "0D AS v")
    )


def make_strip(
    entries: pa.Table,
    row_ids: np.ndarray,
    col_ids: np.ndarray,
    positions: np.ndarray,
    parts: int,
) -> Strip:
    """Build the strip for rows ``row_ids`` and columns ``col_ids[positions]``, dropping all other entries."""
    rows = pc.index_in(entries["i"], pa.array(row_ids))
    cols = pc.index_in(entries["j"], pa.array(col_ids[positions]))
    matched = pa.table({"row": rows, "col": cols, "v": entries["v"]}).drop_null()
    rows, cols, values = (column.to_numpy() for column in matched.columns)
    cells, values = sum_by_cell(
        rows * np.intp(len(positions)) + cols, values, len(row_ids) * len(positions)
    )
    rows, cols = np.divmod(cells, max(len(positions), 1))

    row_parts = np.zeros(len(row_ids), np.intp)
    row_parts[rows] = (col_ids[positions] % parts)[cols]
    lengths = np.bincount(rows, minlength=len(row_ids))
    totals = np.bincount(rows, values, len(row_ids))
    return Strip(row_ids, row_parts, lengths, totals, positions, cols, values)


def _partition_by_row(matrix: SparseMatrix, width: int) -> tuple[DataFrame, int]:
    """Repartition the entries and declared rows by row id into partitions of bounded size."""
    n_strips, long_rows = RowSizeEstimate.of(
        matrix, width, _MAX_ENTRIES_EXCLUDING_COLUMNS
    )
    # Duplicate cells only matter if they make a row too long for a strip. Once they are summed, a
    # row has at most one entry per column, and the caller has already checked the column count.
    entries = matrix.cells if len(long_rows) else matrix.stored
    return with_declared_rows(matrix, entries).repartition(n_strips, "i"), n_strips


def _pack(batches: Batches, col_ids: np.ndarray, parts: int, n_buckets: int) -> Batches:
    """Pack one partition into a strip. Entries outside the axes are filtered out here to avoid two joins."""
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    row_ids = table["i"].filter(table["j"].is_null()).to_numpy()

    distinct_cols = np.sort(pc.unique(table["j"]).drop_null().to_numpy())
    lower = np.searchsorted(col_ids, distinct_cols)
    upper = np.searchsorted(col_ids, distinct_cols, side="right")
    positions = lower[lower < upper]
    positions = positions[np.argsort(positions % n_buckets, kind="stable")]
    yield _STRIP_CODEC.encode(
        [make_strip(table, row_ids, col_ids, positions, parts)._asdict()]
    )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Strip]:
    return (Strip(**vars(row)) for row in _STRIP_CODEC.decode(batches))


def _scatter(
    strip: Strip, sent: Iterable[PartialSums], width: int, n_buckets: int
) -> Batches:
    """Split a strip's partial sums into one message per bucket. The strip's columns must be sorted by bucket.

    Cell indices are delta-encoded to reduce the message size.
    """
    slots, buckets = np.divmod(strip.col_positions, n_buckets)
    first_cells = np.searchsorted(buckets, np.arange(n_buckets + 1)) * width
    cell_offsets = (slots - np.arange(len(slots))) * width
    for run, cells, sums, overall in sent:
        bounds = np.searchsorted(cells, first_cells)
        cells = cells + cell_offsets[cells // width]
        deltas, bucket_starts = np.diff(cells, prepend=0), bounds[bounds < len(cells)]
        deltas[bucket_starts] = cells[bucket_starts]
        yield _MESSAGE_CODEC.encode(
            {
                "bucket": bucket,
                "run": run,
                "gaps": deltas[start:end],
                "sums": sums[start:end],
                "overall": overall,
            }
            for bucket, (start, end) in enumerate(zip(bounds, bounds[1:]))
        )


def _gather(
    batches: Batches, col_ids: np.ndarray, width: int, n_buckets: int
) -> Iterator[Bucket]:
    """Aggregate messages incrementally so that memory use does not grow with the number of strips."""
    tables = defaultdict(lambda: np.zeros((len(col_ids) // n_buckets + 1) * width))
    overall = defaultdict(float)
    for message in _MESSAGE_CODEC.decode(batches):
        tables[message.bucket, message.run][message.gaps.cumsum()] += message.sums
        overall[message.bucket, message.run] += message.overall
    for (bucket, run), table in tables.items():
        positions = slice(bucket, None, n_buckets)
        ids = col_ids[positions]
        yield Bucket(
            run,
            positions,
            ids,
            table.reshape(-1, width)[: len(ids)],
            overall[bucket, run],
        )
