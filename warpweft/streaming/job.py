"""Base classes for streaming jobs: directory layout, target table and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from warpweft.functions.numeric import is_finite
from warpweft.operators.joins import hot_keys, is_small, lookup_join
from warpweft.packing import Batches
from warpweft.session import session_settings
from warpweft.sources.keyed_table import KeyedTable
from warpweft.storage import VersionedDirectory, checkpoint, exists, persisted

_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"

# Applied only where the session config does not already provide a value.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class TableStream(ABC):
    """Maintains one keyed table under ``base_path``. To restart, create a new instance with the same path.

    Each micro-batch is validated once and staged in ``journal``, in the partitions ``status=accepted`` and
    ``status=quarantined``. Its accepted rows are then merged into the next version of ``table``. Both steps
    are idempotent, because Spark replays the last batch with the same batch id after a crash.

    Accepted rows are deleted from the journal after ``keep_batches`` more batches of the same run.
    Quarantined rows are retained.
    """

    schema: str
    keys: tuple[str, ...]
    keep_batches = 16

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.table = KeyedTable(spark, f"{base_path}/table", self.schema, self.keys)
        self._checkpoint = f"{base_path}/checkpoint"
        self._journal = VersionedDirectory(spark, f"{base_path}/journal")

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a micro-batch every ``trigger_interval``, or an ``availableNow`` trigger if unset.

        ``state_partitions`` defaults to the number of shuffle partitions and cannot change after the first start.
        """
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, None) or default
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._handle)
            .trigger(**trigger)
        )
        with session_settings(spark, settings):
            return writer.option("checkpointLocation", self._checkpoint).start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()

    def result(self) -> DataFrame:
        return self.table.read()

    def quarantined(self) -> DataFrame | None:
        """Return the quarantined rows, or ``None`` if there are none."""
        paths = [
            f"{entry.path}/status={_QUARANTINED}"
            for entry in self._journal.newest_first()
        ]
        paths = [path for path in paths if exists(self.spark, path)]
        return self.spark.read.parquet(*paths) if paths else None

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def check(self, batch_df: DataFrame) -> DataFrame:
        """Validate a micro-batch and return it with a boolean ``usable`` column. Null is treated as false."""

    @abstractmethod
    def merge(self, accepted_df: DataFrame, version: int) -> None:
        """Merge the accepted rows of a micro-batch into the table as ``version``."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with persisted(batch_df):
            validated_df = self.check(batch_df)
            latest_entry = self._journal.latest()
            if latest_entry and latest_entry.number > version:
                raise ValueError(
                    f"{self._checkpoint} is older than the table that it feeds"
                )
            if latest_entry and latest_entry.number == version:
                # Stateful operators commit only once every partition has been read, even in a replay.
                batch_df.count()
                path = latest_entry.path
            else:
                status = when(col("usable"), _ACCEPTED).otherwise(_QUARANTINED)
                with self._journal.commit(version, "batch") as path:
                    validated_df.withColumn("status", status).drop(
                        "usable"
                    ).write.partitionBy("status").parquet(path)
        if exists(self.spark, accepted_path := f"{path}/status={_ACCEPTED}"):
            self.merge(
                self.spark.read.schema(validated_df.drop("usable").schema).parquet(
                    accepted_path
                ),
                version,
            )
        for expired_entry in islice(
            self._journal.newest_first(), self.keep_batches + 1, self.keep_batches + 2
        ):
            self._journal.discard(expired_entry, f"status={_ACCEPTED}")


def deduplicate_updates(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id``, however late the duplicates arrive. Rows with a null id are all kept.

    Every id is retained as state, on disk in RocksDB, because a watermark would drop late updates or
    double-count late duplicates. Streaming deduplication has no map-side aggregation, so each Arrow batch is
    deduplicated first to avoid skew from a heavily duplicated id being shuffled to a single task.
    """

    def deduplicate_each_batch(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.take(
                np.unique(batch["update_id"].to_numpy(), return_index=True)[1]
            )

    deduped_df = (
        stream_df.filter("update_id IS NOT NULL")
        .mapInArrow(deduplicate_each_batch, stream_df.schema)
        .dropDuplicates(["update_id"])
    )
    return deduped_df.unionByName(stream_df.filter("update_id IS NULL"))


class CountUpdateStream(TableStream):
    """Base class for streams of count updates ``(update_id, i, j, v)`` to a matrix with fixed rows and columns.

    ``rows`` and ``cols`` are lookup tables with one row per ``id``. Their other columns are joined to each update.
    An update is valid if it has an ``update_id``, its value is finite, and ``i`` and ``j`` are in the lookup tables.
    """

    feed_columns = ("update_id", "i", "j", "v")

    def __init__(self, base_path: str, rows: DataFrame, cols: DataFrame):
        super().__init__(rows.sparkSession, base_path)
        self._listings = [
            (key, axis_df, axis_df.count())
            for key, axis_df in (("i", rows), ("j", cols))
        ]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_updates(stream_df.select(*self.feed_columns))

    def check(self, batch_df: DataFrame) -> DataFrame:
        updates_df = batch_df
        output_columns = list(batch_df.columns)
        for key, axis_df, max_rows in self._listings:
            lookup_df = axis_df.withColumnRenamed("id", key).selectExpr(
                "*", f"true AS _has_{key}"
            )
            if not is_small(lookup_df, max_rows):
                # Semi-join on the batch's keys first, so a large lookup table is scanned rather than shuffled.
                max_rows = batch_df.count()
                keys_df = batch_df.select(key).distinct()
                lookup_df = checkpoint(
                    lookup_join(
                        lookup_df,
                        keys_df,
                        key,
                        "left_semi",
                        max_rows=max_rows,
                        hot=dict,
                    )
                )
            updates_df = lookup_join(
                updates_df,
                lookup_df,
                key,
                "left",
                max_rows=max_rows,
                hot=partial(hot_keys, batch_df, key),
            )
            output_columns += [name for name in axis_df.columns if name != "id"]
        is_valid = is_finite("v") & expr("update_id IS NOT NULL AND _has_i AND _has_j")
        return updates_df.select(*output_columns, is_valid.alias("usable"))
