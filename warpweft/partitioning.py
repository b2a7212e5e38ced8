"""Helpers for choosing task counts and repartitioning DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

# With this many partitions per core, a few skewed partitions make no difference.
_SUFFICIENT_PARTITIONS = 16

# A task can sort or hash this many narrow rows in about 100 MB of memory.
MAX_TASK_ROWS = 1_000_000


def task_count(spark: SparkSession, work: float, least: float, most: float) -> int:
    """Return a task count that caps the work per task at ``most``.

    The count is rounded up towards a multiple of the core count, as long as each task still gets about ``least``.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = max(1, math.ceil(work / most))
    return max(
        min_tasks, min(cores * math.ceil(min_tasks / cores), math.ceil(work / least))
    )


def task_count_for_rows(spark: SparkSession, n_rows: float) -> int:
    return task_count(spark, n_rows, MAX_TASK_ROWS / 10, MAX_TASK_ROWS)


def spread(df: DataFrame, n_rows: float, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` for a join or aggregation, if ``n_rows`` exceeds ``MAX_TASK_ROWS``.

    This bounds the task size, which would otherwise grow with the data as the number of shuffle partitions is fixed.
    """
    return (
        df.repartition(task_count_for_rows(df.sparkSession, n_rows), *keys)
        if n_rows > MAX_TASK_ROWS
        else df
    )


def repartition_if_skewed(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if any partition holds at least twice the average number of rows per core.

    The partition count alone does not reveal skew: files are split by bytes, but each row group goes to a single split.
    Counting the rows of such a file reads no column data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= _SUFFICIENT_PARTITIONS * cores:
        return df
    partition_sizes = df.groupBy(spark_partition_id()).count()
    is_skewed = partition_sizes.selectExpr(
        f"max(count) * {cores} >= 2 * sum(count)"
    ).first()[0]
    return df.repartition(cores, key) if is_skewed else df
