"""Streaming jobs that incrementally compute labels and modularity from count updates.

Both tables store per-cluster running sums alongside each result. Updates increment those sums, so a result
can be recomputed for arbitrarily late data without reprocessing earlier updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from warpweft.functions.labels import TieBreak
from warpweft.matrix import SparseMatrix
from warpweft.operators.algebra import col_sums
from warpweft.operators.scoring import ClusterScorer, nullify_invalid_labels
from warpweft.streaming.job import CountUpdateStream


def _cluster_column_names(prefix: str, k: int) -> list[str]:
    return [f"{prefix}_{cluster}" for cluster in range(k)]


def _pivot_by_cluster_exprs(column_names: list[str], label_column: str) -> list[str]:
    """Return one SQL expression per cluster: ``v`` if ``label_column`` matches that cluster, otherwise 0."""
    return [
        f"IF({label_column} = {cluster}, v, 0D) AS {name}"
        for cluster, name in enumerate(column_names)
    ]


class RowAssignmentStream(CountUpdateStream):
    """Assigns each updated row to a cluster, using only its streamed updates and fixed column labels.

    Scores are centred using each cluster's share of the total weight of ``matrix``.
    """

    keys = ("i",)

    def __init__(
        self, base_path: str, matrix: SparseMatrix, col_labels: DataFrame, k: int
    ):
        self._sums = _cluster_column_names("weight", k)
        self.schema = "i long, weight double, label int, score double" + "".join(
            f", {name} double" for name in self._sums
        )
        labels_df = nullify_invalid_labels(col_labels, k)
        super().__init__(base_path, matrix.rows.ids, matrix.cols.complete(labels_df))
        self._scorer = ClusterScorer.from_columns(
            col_sums(matrix).join(labels_df, "id", "left"), k
        )

    def merge(self, accepted_df: DataFrame, version: int) -> None:
        increments_df = accepted_df.selectExpr(
            "i", "v AS weight", *_pivot_by_cluster_exprs(self._sums, "label")
        )
        self.table.add(version, increments_df, derive=self._label)

    def _label(self, sums_df: DataFrame) -> DataFrame:
        return self._scorer.assign(
            sums_df.withColumns({"total": col("weight"), "vec": array(*self._sums)}),
            TieBreak.LAST,
        )

    def result(self) -> DataFrame:
        return super().result().drop(*self._sums)


class DailyModularityStream(CountUpdateStream):
    """Computes the modularity of fixed labels on each UTC day's updates. A decline signals that a refit is needed.

    ``row_labels`` and ``col_labels`` must cover every row and column. Updates without ``event_ts`` are quarantined.
    """

    keys = ("event_day",)
    feed_columns = (*CountUpdateStream.feed_columns, "event_ts")

    def __init__(
        self, base_path: str, row_labels: DataFrame, col_labels: DataFrame, k: int
    ):
        self._row_sums = _cluster_column_names("row", k)
        self._col_sums = _cluster_column_names("col", k)
        self.schema = "event_day date, n_updates long, total double, within_weight double, modularity double"
        self.schema += "".join(
            f", {name} double" for name in self._row_sums + self._col_sums
        )
        super().__init__(
            base_path,
            nullify_invalid_labels(row_labels, k, "row_label"),
            nullify_invalid_labels(col_labels, k, "col_label"),
        )

    def check(self, batch_df: DataFrame) -> DataFrame:
        return (
            super()
            .check(batch_df)
            .withColumn("usable", expr("usable AND event_ts IS NOT NULL"))
        )

    def merge(self, accepted_df: DataFrame, version: int) -> None:
        increments_df = accepted_df.selectExpr(
            # Derive the date from epoch seconds so that it is independent of the session time zone.
            "date_from_unix_date(int(floor(unix_seconds(event_ts) / 86400))) AS event_day",
            "1L AS n_updates",
            "v AS total",
            "IF(row_label = col_label, v, 0D) AS within_weight",
            *_pivot_by_cluster_exprs(self._row_sums, "row_label"),
            *_pivot_by_cluster_exprs(self._col_sums, "col_label"),
        )
        self.table.add(version, increments_df, derive=self._modularity)

    def _modularity(self, sums_df: DataFrame) -> DataFrame:
        expected_expr = " + ".join(
            f"{row_sum} * {col_sum}"
            for row_sum, col_sum in zip(self._row_sums, self._col_sums)
        )
        return sums_df.selectExpr(
            "*",
            f"try_divide(within_weight * total - ({expected_expr}), total * total) AS modularity",
        )

    def result(self) -> DataFrame:
        return super().result().drop(*self._row_sums, *self._col_sums)
