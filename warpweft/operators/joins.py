"""Joins that handle skewed keys.

A table is broadcast only after its row count has been checked against a byte budget. Larger tables use
a shuffle join in which the hottest keys are salted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType

from warpweft.partitioning import spread

BROADCAST_CONFIG_KEY = "spark.warpweft.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

# Fraction of rows sampled to estimate key frequencies. The estimates affect partitioning only, never results.
SKEW_SAMPLE_FRACTION = 0.001
_HOT_KEY_ROWS = 20_000
_MAX_SALTED_KEYS = 1_000
_MIN_SALTS = 128
_HASH_ENTRY_BYTES = 48

# Approximate maximum number of join output rows per salt, or per salt pair when both sides are salted.
ROWS_PER_SALT = 1_000_000

# Maps each hot key to its estimated row count.
HotKeys = Mapping[object, int]


def broadcast_budget(spark: SparkSession) -> int:
    """Return the configured broadcast limit in bytes, or the default capped at an eighth of the driver heap."""
    if (configured := spark.conf.get(BROADCAST_CONFIG_KEY, None)) is not None:
        return int(configured)
    return min(
        DEFAULT_BROADCAST_BYTES, spark._jvm.Runtime.getRuntime().maxMemory() // 8
    )


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes < broadcast_budget(spark)


def is_small(table: DataFrame, n_rows: int, payload_bytes: int = 0) -> bool:
    """Return whether ``n_rows`` rows, each with ``payload_bytes`` of array or string data, can be broadcast."""
    row_bytes = _HASH_ENTRY_BYTES + 8 * len(table.columns) + payload_bytes
    return fits_broadcast(table.sparkSession, n_rows * row_bytes)


def _estimate_key_counts(facts: DataFrame, key: str) -> DataFrame:
    sample = facts.select(key).sample(SKEW_SAMPLE_FRACTION, seed=0)
    return sample.groupBy(key).agg(
        (F.count("*") / SKEW_SAMPLE_FRACTION).cast("long").alias("_rows")
    )


def hot_keys(facts: DataFrame, key: str) -> HotKeys:
    """Find the keys frequent enough to salt, including null. Any other key has at most about 0.1% of the rows."""
    hot_keys_df = _estimate_key_counts(facts, key).filter(col("_rows") >= _HOT_KEY_ROWS)
    return dict(hot_keys_df.orderBy(desc("_rows")).take(_MAX_SALTED_KEYS))


def salt_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of salts for a key: at least one per shuffle partition, increasing with ``n_rows``."""
    return max(
        _MIN_SALTS,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_rows / ROWS_PER_SALT),
    )


def _salt_count_for_key(key: str, salt_counts: Mapping[object, int]) -> Column:
    """Return each key's salt count, rounded up to a power of two to limit the number of ``isin`` checks."""
    keys_by_count = defaultdict(list)
    result = lit(1)
    for value, count in salt_counts.items():
        keys_by_count[1 << (count - 1).bit_length()].append(value)
    for count, values in keys_by_count.items():
        is_match = col(key).isin(*values)
        result = when(
            is_match | col(key).isNull() if None in values else is_match, count
        ).otherwise(result)
    return result


def _add_salt(
    facts: DataFrame,
    key: str,
    salt_counts: Mapping[object, int],
    salt_col: str,
    hash_cols: Sequence[str] = (),
) -> DataFrame:
    """Salt hot keys by hashing the numeric columns and the input partition id, which spreads out duplicate rows.

    Unlike a random salt, this is deterministic across task retries. If ``hash_cols`` is given, only those are hashed.
    """
    numeric_names = [
        field.name for field in facts.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_cols = (col(f"`{name.replace('`', '``')}`") for name in numeric_names)
    row_hash = (
        F.hash(*hash_cols) if hash_cols else F.hash(spark_partition_id(), *numeric_cols)
    )
    return facts.withColumn(
        salt_col, pmod(row_hash, _salt_count_for_key(key, salt_counts))
    )


def _replicate_hot_keys(
    table: DataFrame, key: str, salt_counts: Mapping[object, int], salt_col: str
) -> DataFrame:
    """Replicate each hot key's rows once per salt, to match the side salted by ``_add_salt``."""
    return table.withColumn(
        salt_col, explode(sequence(lit(0), _salt_count_for_key(key, salt_counts) - 1))
    )


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    max_rows: int | None = None,
    payload_bytes: int = 0,
    hot: Callable[[], HotKeys] | None = None,
    n_facts: Callable[[], int] | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with at most one row per ``key``, broadcasting the table if it fits.

    ``max_rows`` is an upper bound on the table's row count, and ``hot`` returns the hot keys of ``facts``. Each is
    computed on demand if omitted. ``n_facts`` optionally returns the row count of ``facts``, used to size the shuffle.
    """
    if is_small(table, table.count() if max_rows is None else max_rows, payload_bytes):
        return facts.join(broadcast(table), key, how)
    return shuffle_lookup_join(facts, table, key, how, hot, n_facts)


def shuffle_lookup_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: Callable[[], HotKeys] | None = None,
    n_facts: Callable[[], int] | None = None,
) -> DataFrame:
    """Shuffle variant of ``lookup_join``, for a table that grows with ``facts`` and is not worth broadcasting."""
    hot_counts = hot() if hot else hot_keys(facts, key)
    n_fact_rows = n_facts() if n_facts else 0
    if not hot_counts:
        # Repartition both sides, or Spark could shuffle the repartitioned one to match the other's partitioning.
        return spread(facts, n_fact_rows, key).join(
            spread(table, n_fact_rows, key), key, how
        )
    salt_counts = {
        value: salt_count(facts.sparkSession, n_rows)
        for value, n_rows in hot_counts.items()
    }
    salt_col = "_salt" + "_" * max(map(len, facts.columns))
    salted_df = spread(
        _add_salt(facts, key, salt_counts, salt_col), n_fact_rows, key, salt_col
    )
    return salted_df.join(
        spread(
            _replicate_hot_keys(table, key, salt_counts, salt_col),
            n_fact_rows,
            key,
            salt_col,
        ),
        [key, salt_col],
        how,
    ).drop(salt_col)


def find_skewed_join_keys(left: DataFrame, right: DataFrame, key: str) -> list:
    """Return the keys whose join output is too large for one task, based on exact counts."""
    key_counts = (
        left.groupBy(key)
        .count()
        .toDF(key, "_left")
        .join(right.groupBy(key).count().hint("merge"), key)
    )
    n_pairs = expr("double(_left) * count")
    return [
        row[key]
        for row in key_counts.filter(n_pairs >= ROWS_PER_SALT)
        .orderBy(n_pairs.desc())
        .take(_MAX_SALTED_KEYS)
    ]


def estimate_join_rows(left: DataFrame, right: DataFrame, key: str) -> int:
    """Estimate the row count of an inner join."""
    key_counts = _estimate_key_counts(left, key).join(right.groupBy(key).count(), key)
    return int(
        key_counts.selectExpr("coalesce(sum(double(_rows) * count), 0)").first()[0]
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    max_right_rows: int,
    payload_bytes: int = 0,
) -> DataFrame:
    """Run a many-to-many inner join. Broadcasts ``right`` if it fits, otherwise salts skewed keys on both sides."""
    if is_small(right, max_right_rows, payload_bytes):
        return left.join(broadcast(right), key)
    left, right, join_keys = salt_both_sides(left, right, key)
    return left.join(right, join_keys).drop(*join_keys[1:])


def salt_both_sides(
    left: DataFrame, right: DataFrame, key: str, colocate_by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both salted sides and their join keys. Left rows with equal ``colocate_by`` values get the same salt."""
    joined_counts = (
        _estimate_key_counts(left, key)
        .join(right.groupBy(key).count(), key, "full")
        .dropna(subset=key)
    )
    key_counts = joined_counts.select(
        key, expr("coalesce(_rows, 1) AS _left"), expr("coalesce(count, 1) AS _right")
    )
    hot_keys_df = key_counts.filter(
        f"greatest(_left, _right) >= {_HOT_KEY_ROWS} OR double(_left) * _right >= {ROWS_PER_SALT}"
    )

    left_salts, right_salts = {}, {}
    for value, n_left, n_right in hot_keys_df.orderBy(
        expr("double(_left) * _right").desc()
    ).take(_MAX_SALTED_KEYS):
        # Salt counts proportional to each side's row count minimise replication.
        n_salt_pairs = salt_count(left.sparkSession, n_left * n_right)
        left_salts[value] = min(
            n_salt_pairs, math.ceil(math.sqrt(n_salt_pairs * n_left / n_right))
        )
        right_salts[value] = math.ceil(n_salt_pairs / left_salts[value])
    left = _replicate_hot_keys(
        _add_salt(left, key, left_salts, "_left", colocate_by),
        key,
        right_salts,
        "_right",
    )
    right = _replicate_hot_keys(
        _add_salt(right, key, right_salts, "_right"), key, left_salts, "_left"
    )
    return left, right, [key, "_left", "_right"]
