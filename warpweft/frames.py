"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warpweft.session import session_settings


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which produces a local relation that needs no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert a size-checked Arrow table to a partitioned DataFrame without embedding it in the query plan."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.localRelationThreshold": "0"}
    ):
        return spark.createDataFrame(table)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_side_column(**dfs_by_side: DataFrame) -> DataFrame:
    """Union DataFrames, prepending a ``side`` column that holds each one's keyword argument name."""
    return union_all(
        df.select(lit(side).alias("side"), "*") for side, df in dfs_by_side.items()
    )
