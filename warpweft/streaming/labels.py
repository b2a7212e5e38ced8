"""Streaming job that applies manual corrections to vertex labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from warpweft.operators.updates import is_usable_label_update, latest_label_update
from warpweft.streaming.job import TableStream, deduplicate_updates


class LabelCorrectionStream(TableStream):
    """Keeps each vertex's latest correction by event time, so late-arriving older events never overwrite it.

    Corrections without an update id, a vertex id or one of the ``k`` valid labels are quarantined.
    """

    schema = "id long, label int, update_id long, event_ts timestamp, n_updates long"
    keys = ("id",)

    def __init__(self, spark: SparkSession, base_path: str, k: int):
        super().__init__(spark, base_path)
        self._usable = col("update_id").isNotNull() & is_usable_label_update(k)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_updates(
            stream_df.select("update_id", "id", "label", "event_ts")
        )

    def check(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("usable", self._usable)

    def merge(self, accepted_df: DataFrame, version: int) -> None:
        self.table.merge(
            version, accepted_df.selectExpr("*", "1L AS n_updates"), _latest
        )


def _latest(corrections: DataFrame) -> DataFrame:
    latest_update = latest_label_update().alias("latest")
    update_count = F.sum("n_updates").alias("n_updates")
    return (
        corrections.groupBy("id")
        .agg(latest_update, update_count)
        .select("id", "latest.*", "n_updates")
    )
