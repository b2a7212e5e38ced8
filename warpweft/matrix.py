"""The sparse matrix representation shared by all operators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from warpweft import partitioning
from warpweft.frames import union_all
from warpweft.functions.numeric import is_finite
from warpweft.operators.bitmaps import Bitmap
from warpweft.operators.joins import HotKeys, hot_keys, is_small, lookup_join
from warpweft.storage import checkpoint


def filter_finite_entries(df: DataFrame) -> DataFrame:
    """Return the ``(i, j, v)`` rows of ``df`` with non-null indices and a finite value."""
    typed_df = df.selectExpr("bigint(i) AS i", "bigint(j) AS j", "double(v) AS v")
    return typed_df.filter("i IS NOT NULL AND j IS NOT NULL").filter(is_finite("v"))


def nonzero_cells(entries: DataFrame) -> DataFrame:
    """Sum the entries of each cell and drop the cells that sum to 0."""
    return entries.groupBy("i", "j").agg(F.sum("v").alias("v")).filter("v != 0")


def transpose(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("j AS i", "i AS j", "v")


class Axis:
    """The row ids or the column ids of a matrix.

    The axis size is an upper bound for any table with one row per id, so the axis chooses the strategy for
    joining such tables to the entries. The size, entry count and hot keys are computed at most once.
    """

    def __init__(
        self,
        ids: DataFrame,
        stored: DataFrame,
        index_col: str,
        *,
        covers_entries: bool,
        size: int | None = None,
    ):
        """Create the axis for ``stored[index_col]``. Set ``covers_entries`` if ``ids`` contains all its values."""
        self._listed = ids
        self._stored = stored
        self._index = index_col
        self._covers_entries = covers_entries
        self._known_size = size

    @cached_property
    def ids(self) -> DataFrame:
        return self._listed.toDF("id").selectExpr("bigint(id) AS id")

    @cached_property
    def size(self) -> int:
        return self.ids.count() if self._known_size is None else self._known_size

    @cached_property
    def hot(self) -> HotKeys:
        return hot_keys(self._stored, self._index)

    @cached_property
    def n_entries(self) -> int:
        return self._stored.count()

    @cached_property
    def heavy(self) -> list[int]:
        """The skewed ids that have too many entries to share a partition with other ids."""
        if self.n_entries <= partitioning.MAX_TASK_ROWS:
            return []
        return [
            key
            for key, n_entries in self.hot.items()
            if 2 * n_entries > partitioning.MAX_TASK_ROWS
        ]

    @cached_property
    def _bitmap(self) -> Bitmap | None:
        """A bitmap of the ids if it fits the broadcast budget and the id table does not, otherwise None."""
        if is_small(self.ids, self.size) or not is_small(self.ids, self.size // 64):
            return None
        return bitmap if (bitmap := Bitmap(self.ids)).is_small else None

    def spread(self, facts: DataFrame, key: str) -> DataFrame:
        """Partition ``facts`` by ``key`` into bounded-size partitions. Assumes at most ``n_entries`` rows."""
        return partitioning.spread(facts, self.n_entries, key)

    def cells_of(self, entries: DataFrame, key: str) -> DataFrame:
        """Compute ``nonzero_cells`` over bounded-size partitions."""
        return self.grouped(entries, key, nonzero_cells)

    def grouped(
        self, entries: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a per-id ``aggregate`` after ``spread``. Skewed ids skip ``spread`` and are pre-aggregated map-side."""
        if not self.heavy:
            return aggregate(self.spread(entries, key))
        is_skewed = col(key).isin(self.heavy)
        return union_all(
            map(
                aggregate,
                [
                    self.spread(entries.filter(~is_skewed), key),
                    entries.filter(is_skewed),
                ],
            )
        )

    def complete(self, table: DataFrame) -> DataFrame:
        """Left join the axis ids to ``table``, giving exactly one row per id with nulls for unmatched ids."""
        return self.ids.join(table, "id", "left")

    def join(
        self,
        facts: DataFrame,
        key: str,
        table: DataFrame,
        how: str = "inner",
        payload_bytes: int = 0,
    ) -> DataFrame:
        """Join ``facts[key]`` to ``table``, whose ``id`` column holds distinct ids of this axis."""
        lookup_df = table.withColumnRenamed("id", key)
        join_stats = {
            "max_rows": self.size,
            "hot": lambda: self.hot,
            "n_facts": lambda: self.n_entries,
        }
        return lookup_join(
            facts, lookup_df, key, how, payload_bytes=payload_bytes, **join_stats
        )

    def restrict(
        self, entries: DataFrame, key: str, attributes: DataFrame | None = None
    ) -> DataFrame:
        """Filter ``entries`` to the ids of this axis, adding the columns of ``attributes`` in the same join."""
        if attributes is not None:
            return self.join(entries, key, self.complete(attributes))
        if self._covers_entries:
            return entries
        return (
            self._bitmap.keep(entries, key)
            if self._bitmap
            else self.join(entries, key, self.ids, "left_semi")
        )


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix in coordinate (COO) format: ``(i, j, v)`` entries plus a row axis and a column axis.

    Duplicate entries for a cell are summed and a missing cell is 0. Entries with a null, NaN or infinite
    value, or outside the axes, are not part of the matrix. ``stored`` may still contain the latter, so that
    operators can drop them in a join they need anyway; ``entries`` never does.
    """

    stored: DataFrame
    rows: Axis
    cols: Axis

    @classmethod
    def declared(
        cls, entries: DataFrame, row_ids: DataFrame, col_ids: DataFrame
    ) -> SparseMatrix:
        """Create a matrix whose axes are given by two single-column tables of distinct ids."""
        stored = filter_finite_entries(entries)
        return cls(
            stored,
            Axis(row_ids, stored, "i", covers_entries=False),
            Axis(col_ids, stored, "j", covers_entries=False),
        )

    @classmethod
    def shaped(cls, entries: DataFrame, n_rows: int, n_cols: int) -> SparseMatrix:
        """Create a matrix with zero-based indices and the given shape."""
        spark = entries.sparkSession
        stored = filter_finite_entries(entries).filter(
            f"i >= 0 AND i < {n_rows:d} AND j >= 0 AND j < {n_cols:d}"
        )
        return cls(
            stored,
            Axis(spark.range(n_rows), stored, "i", covers_entries=True, size=n_rows),
            Axis(spark.range(n_cols), stored, "j", covers_entries=True, size=n_cols),
        )

    @classmethod
    def from_entries(cls, entries: DataFrame) -> SparseMatrix:
        """Create a matrix whose axes are inferred from the distinct ids in its entries."""
        stored = filter_finite_entries(entries)
        return cls(
            stored,
            Axis(
                checkpoint(stored.select("i").distinct()),
                stored,
                "i",
                covers_entries=True,
            ),
            Axis(
                checkpoint(stored.select("j").distinct()),
                stored,
                "j",
                covers_entries=True,
            ),
        )

    @property
    def spark(self) -> SparkSession:
        return self.stored.sparkSession

    @cached_property
    def entries(self) -> DataFrame:
        """All entries within the axes, including duplicates and explicit zeros."""
        return self.annotated().select("i", "j", "v")

    @property
    def cells(self) -> DataFrame:
        """One row per nonzero cell."""
        return self.rows.cells_of(self.entries, "i")

    def annotated(
        self, rows: DataFrame | None = None, cols: DataFrame | None = None
    ) -> DataFrame:
        """Return ``entries`` joined to optional row and column attribute tables, both keyed by ``id``."""
        return self.cols.restrict(self.rows.restrict(self.stored, "i", rows), "j", cols)

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(transpose(self.stored), self.cols, self.rows)
