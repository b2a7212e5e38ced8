"""A cached, partitioned layout for iterating over a matrix with any number of rows and columns.

The entries are shuffled by row once and cached as strips (:mod:`warpweft.clustering.strips`). The columns are hashed
into buckets, each cached with a routing table that records which strips use which of its columns. Neither is shuffled
again. Each step cogroups one of them with a table of labels or sums, and only that table is shuffled. It has one message
row per (strip, bucket) pair, with the values as flat arrays. Skewed rows, too large for one strip, are split across all strips.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, when
from pyspark.sql.pandas.types import from_arrow_schema

from warpweft.clustering.strips import (
    MAX_TABLE_CELLS,
    STRIP_DTYPES,
    RowSizeEstimate,
    Strip,
    make_strip,
    with_declared_rows,
)
from warpweft.kernels import run_length_encode
from warpweft.matrix import SparseMatrix
from warpweft.packing import (
    Batches,
    PackedRows,
    from_binary_runs,
    skip_arrow_batch_size_checks,
    to_binary_runs,
)
from warpweft.session import disable_adaptive_execution, eager_shuffle_cleanup
from warpweft.storage import persisted

_STRIP_CODEC = PackedRows(
    "strip", "n_declared", col_ids=np.int64, col_buckets=np.int32, **STRIP_DTYPES
)

# A message is keyed by strip, bucket or both, and populates a subset of these arrays. ``cols`` are strip-local indices.
_ARRAY_DTYPES = (
    dict.fromkeys(["cols", "labels", "own_labels"], "i4")
    | dict.fromkeys(["ids", "counts"], "i8")
    | dict.fromkeys(["sums", "scores", "totals"], "f8")
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["run", "strip", "bucket"], pa.int32())
    | dict.fromkeys(_ARRAY_DTYPES, pa.binary())
    | {"tallies": pa.list_(pa.float64())}
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)


def make_message(
    run: int,
    *,
    strip: int | None = None,
    bucket: int | None = None,
    **arrays: np.ndarray,
) -> pa.Table:
    """Build a single message row from whole arrays. ``tallies`` holds statistics for ``sum_message_stats``."""
    packed = {
        name: (
            values
            if name == "tallies"
            else values.astype(_ARRAY_DTYPES[name]).tobytes()
        )
        for name, values in arrays.items()
    }
    return pa.Table.from_pylist(
        [{"run": run, "strip": strip, "bucket": bucket, **packed}],
        _MESSAGE_ARROW_SCHEMA,
    )


def _make_messages_by_destination(
    run: int,
    source: dict[str, int],
    dest_col: str,
    destinations: np.ndarray,
    arrays: dict,
) -> pa.Table:
    """Build one message per group of consecutive equal ``destinations``, with the matching slice of each array."""
    destinations, lengths = run_length_encode(destinations)
    columns = {
        field.name: pa.nulls(len(lengths), field.type)
        for field in _MESSAGE_ARROW_SCHEMA
    } | {dest_col: destinations}
    columns |= {
        name: np.full(len(lengths), value, np.int32)
        for name, value in {"run": run, **source}.items()
    }
    offsets = np.append(0, lengths.cumsum())
    columns |= {
        name: to_binary_runs(values.astype(_ARRAY_DTYPES[name]), offsets)
        for name, values in arrays.items()
    }
    return pa.table(columns, schema=_MESSAGE_ARROW_SCHEMA)


def concat_array_field(messages: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Concatenate the array field ``name`` across all messages."""
    return from_binary_runs(messages[name], _ARRAY_DTYPES[name])[0]


def repeat_key_per_value(
    messages: pa.Table | pa.RecordBatch, key: str, name: str
) -> np.ndarray:
    """Repeat each message's ``key`` once per element of its array field ``name``."""
    return np.repeat(
        messages[key].to_numpy(),
        np.diff(from_binary_runs(messages[name], _ARRAY_DTYPES[name])[1]),
    )


def sum_message_stats(messages: DataFrame, n_runs: int, length: int) -> np.ndarray:
    sums = np.zeros((n_runs, length))
    grouped = messages.select("run", posexplode("tallies")).groupBy("run", "pos")
    with eager_shuffle_cleanup(messages.sparkSession):
        for run, pos, value in grouped.sum("col").coalesce(1).collect():
            sums[run, pos] = value
    return sums


class BucketedStrip(NamedTuple):
    """A strip with columns sorted by bucket. Its ``n_declared`` rows are followed by the skewed rows of other strips."""

    number: int
    cells: Strip
    n_declared: int
    col_ids: np.ndarray
    col_buckets: np.ndarray

    def to_buckets(self, run: int, cols: np.ndarray, **arrays: np.ndarray) -> pa.Table:
        """Build messages that route the values for ``cols`` (ascending, strip-local) to those columns' buckets."""
        return _make_messages_by_destination(
            run,
            {"strip": self.number},
            "bucket",
            self.col_buckets[cols],
            {"cols": cols, **arrays},
        )


class RoutingTable:
    """A bucket's distinct column ``ids`` and their ``totals``. A *slot* is an index into those arrays."""

    def __init__(self, routes: pa.Table):
        routes = routes.sort_by("strip")
        self.bucket = routes["bucket"][0].as_py()
        self._strips = repeat_key_per_value(routes, "strip", "cols")
        self._cols = concat_array_field(routes, "cols")
        self.ids, self._slots = np.unique_inverse(concat_array_field(routes, "ids"))
        self.totals = np.bincount(self._slots, concat_array_field(routes, "sums"))

    def slots_of(self, messages: pa.Table) -> np.ndarray:
        """Map the strip-local ``cols`` in messages from strips to slots."""
        strip_starts = np.searchsorted(self._strips, messages["strip"].to_numpy())
        cols, offsets = from_binary_runs(messages["cols"], _ARRAY_DTYPES["cols"])
        return self._slots[
            np.repeat(strip_starts - self._cols[strip_starts], np.diff(offsets)) + cols
        ]

    def in_slots(self, table: pa.Table, name: str) -> pa.ChunkedArray:
        """Return column ``name`` of a table keyed by ``id`` in slot order, with null for missing ids."""
        return table[name].take(pc.index_in(self.ids, table["id"]))

    def to_strips(
        self, run: int, labels: np.ndarray, slot_mask: np.ndarray
    ) -> pa.Table:
        """Build messages that route the labels selected by ``slot_mask`` to the strips that use those columns."""
        route_idx = np.flatnonzero(slot_mask[self._slots])
        arrays = {
            "cols": self._cols[route_idx],
            "labels": labels[self._slots[route_idx]],
        }
        return _make_messages_by_destination(
            run, {"bucket": self.bucket}, "strip", self._strips[route_idx], arrays
        )


class SkewedRows(NamedTuple):
    """The ``ids`` of the rows that are split across all strips and, once aggregated, their global ``sums``."""

    ids: np.ndarray
    sums: np.ndarray | None = None

    def pieces(self, strip: BucketedStrip, run: int, per_row: np.ndarray) -> pa.Table:
        """Build a message with the strip's partial sums for the skewed rows. ``per_row`` is indexed by strip row."""
        return make_message(run, tallies=per_row[self._places(strip)].ravel())

    def summed(self, partial_sums: DataFrame, n_runs: int, width: int) -> SkewedRows:
        return SkewedRows(
            self.ids,
            sum_message_stats(partial_sums, n_runs, len(self.ids) * width).reshape(
                n_runs, -1, width
            ),
        )

    def completed(
        self, strip: BucketedStrip, run: int, per_row: np.ndarray
    ) -> np.ndarray:
        """Return ``per_row`` with the skewed rows' partial sums replaced by their global sums."""
        if len(self.ids):
            per_row = per_row.astype(float)
            per_row[self._places(strip)] = self.sums[run]
        return per_row

    def _places(self, strip: BucketedStrip) -> np.ndarray:
        return pc.index_in(self.ids, pa.array(strip.cells.row_ids)).to_numpy()


class RoutedStrips:
    """The strips and routing tables of ``matrix``, cached until ``resources`` is closed.

    Lost partitions are recomputed from ``matrix``. Tasks are sized for ``width`` sums per row or column.
    For ``parts`` see :mod:`warpweft.clustering.problem`.
    """

    def __init__(
        self, matrix: SparseMatrix, resources: ExitStack, width: int, parts: int = 1
    ):
        self._n_strips, long_rows = RowSizeEstimate.of(matrix, width)
        self._n_buckets = max(
            self._n_strips, matrix.cols.size * width // MAX_TABLE_CELLS
        )
        self.long_rows = SkewedRows(long_rows)

        def partition_and_persist(
            df: DataFrame, n_partitions: int, key: str
        ) -> DataFrame:
            partitioned = df.repartitionById(n_partitions, key).sortWithinPartitions(
                key
            )
            return resources.enter_context(persisted(partitioned))

        with skip_arrow_batch_size_checks(matrix.spark):
            self._strips = partition_and_persist(
                self._packed(matrix, parts), self._n_strips, "strip"
            )
            # Later plans can reuse a cache's partitioning only if it is materialised or was planned without AQE.
            self._strips.count()
        with disable_adaptive_execution(matrix.spark):
            self._routes = partition_and_persist(
                self._strips.mapInArrow(_emit_column_usage, MESSAGE_SCHEMA),
                self._n_buckets,
                "bucket",
            )

    def bucket_of(self, col_id: str) -> Column:
        return pmod(F.hash(col_id), lit(self._n_buckets))

    def on_strips(
        self,
        func: Callable[[BucketedStrip, pa.Table], pa.Table],
        df: DataFrame,
        schema: object = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup the strips with ``df`` on ``strip`` and apply ``func`` to each group."""
        cogrouped = self._strips.groupBy("strip").cogroup(
            df.repartitionById(self._n_strips, "strip").groupBy("strip")
        )
        return cogrouped.applyInArrow(
            lambda packed, group: func(*_unpack(packed.to_batches()), group), schema
        )

    def on_buckets(
        self,
        func: Callable[[RoutingTable, pa.Table], pa.Table],
        df: DataFrame,
        schema: pa.Schema = _MESSAGE_ARROW_SCHEMA,
    ) -> DataFrame:
        """Cogroup the routing tables with ``df`` on ``bucket`` and apply ``func`` to each bucket that has entries."""

        def process_bucket(routes: pa.Table, group: pa.Table) -> pa.Table:
            return (
                func(RoutingTable(routes), group)
                if len(routes)
                else schema.empty_table()
            )

        cogrouped = self._routes.groupBy("bucket").cogroup(
            df.repartitionById(self._n_buckets, "bucket").groupBy("bucket")
        )
        return cogrouped.applyInArrow(process_bucket, from_arrow_schema(schema))

    def _packed(self, matrix: SparseMatrix, parts: int) -> DataFrame:
        long_rows = self.long_rows.ids
        n_strips = self._n_strips
        entries = (
            matrix.cells if len(long_rows) else matrix.cols.restrict(matrix.stored, "j")
        )
        salt = when(col("i").isin(long_rows.tolist()), col("j"))
        partitioned = with_declared_rows(matrix, entries).withColumn(
            "strip", pmod(F.hash("i", salt), lit(n_strips))
        )
        partitioned = partitioned.repartitionById(n_strips, "strip").withColumn(
            "bucket", self.bucket_of("j")
        )
        return partitioned.mapInArrow(
            partial(_pack, long_rows=long_rows, parts=parts), _STRIP_CODEC.schema
        )


def _pack(batches: Batches, long_rows: np.ndarray, parts: int) -> Batches:
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches)
    # Sort rows and columns so that a recomputed strip assigns them the same indices.
    declared_ids = np.sort(table["i"].filter(table["j"].is_null()).to_numpy())
    row_ids = np.concatenate([declared_ids, np.setdiff1d(long_rows, declared_ids)])
    cols = table.group_by(["bucket", "j"], use_threads=False).aggregate([]).drop_null()
    cols = cols.sort_by([("bucket", "ascending"), ("j", "ascending")])
    col_ids = cols["j"].to_numpy()
    metadata = {
        "strip": table["strip"][0].as_py(),
        "n_declared": len(declared_ids),
        "col_buckets": cols["bucket"],
    }
    strip = make_strip(table, row_ids, col_ids, np.arange(len(col_ids)), parts)
    yield _STRIP_CODEC.encode([{"col_ids": col_ids, **metadata, **strip._asdict()}])


def _unpack(batches: Batches) -> list[BucketedStrip]:
    def to_bucketed_strip(row: object) -> BucketedStrip:
        cells = Strip(*(getattr(row, name) for name in Strip._fields))
        return BucketedStrip(
            row.strip, cells, row.n_declared, row.col_ids, row.col_buckets
        )

    return list(map(to_bucketed_strip, _STRIP_CODEC.decode(batches)))


def _emit_column_usage(batches: Batches) -> Batches:
    for strip in _unpack(batches):
        sums = strip.cells.col_sums(strip.cells.values)
        yield from strip.to_buckets(
            0, strip.cells.col_positions, ids=strip.col_ids, sums=sums
        ).to_batches()
