"""Detect benchmark items in documents with MinHash containment search, using only DataFrame operations.

The *containment* of an item in a document is the fraction of the item's distinct shingles found in the document.
Unlike Jaccard similarity, it does not decrease as the document grows, so only the items are sketched, and each
document probes with every hash that could be in a sketch.

1. Items are partitioned by size, in powers of two. Each gets a bottom-k MinHash sketch, with ``k`` chosen per
   partition to exceed the number of shingles that a match may be missing.
2. A document probes the partitions whose items it is long enough to contain, using its hashes up to their largest
   sketched hash. It becomes a candidate for an item if it misses no more sketch hashes than a match may miss
   shingles of the whole item, so there are no false negatives.
3. Candidates are verified by computing exact containment on the shingle text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    lower,
    octet_length,
    row_number,
    sequence,
    when,
    xxhash64,
)

from warpweft.llm.columns import (
    row_key,
    temp_column_name,
    sanitize_text,
    explode_shingles,
    extract_words,
)
from warpweft.operators.joins import join_many_to_many, lookup_join
from warpweft.storage import checkpoint

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_KEY_BYTES = 48

# Minimum number of hashes a candidate must share with a sketch, so that a single common phrase is not enough.
_MIN_SHARED_HASHES = 2


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` for each document containing at least ``min_containment`` of an item.

    ``items`` are ``(item_id, text)`` rows. Words are case-insensitive sequences of letters and digits. An item
    shorter than one shingle must appear in full. Text that is null or has no words, on either side, never matches.
    Ids may be null or non-unique: each distinct id and text pair is evaluated independently, and duplicate rows are
    reported once. Other columns are ignored. The result is empty if either input is empty.
    """
    return _find_matches(docs, items, shingle_words, min_containment).select(
        "doc_id", "item_id", "containment"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` reports, preserving all columns."""
    key = temp_column_name()
    matched = checkpoint(
        _find_matches(docs, items, shingle_words, min_containment).select(
            col("doc").alias(key)
        )
    )
    return lookup_join(
        docs.withColumn(key, row_key()),
        matched,
        key,
        "left_anti",
        payload_bytes=_KEY_BYTES,
    ).drop(key)


def _find_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_containment above 0 and at most 1"
        )
    docs = docs.select(row_key().alias("doc"), "doc_id", "text")
    shingles = checkpoint(_sketched_shingles(items, shingle_words, min_containment))
    partitions = _collect_size_partitions(shingles)
    widths = sorted({partition.width for partition in partitions}) or [shingle_words]
    n_shingles = sum(partition.n_shingles for partition in partitions)
    row_bytes = _KEY_BYTES + sum(partition.n_bytes for partition in partitions) // max(
        1, n_shingles
    )

    sketches = shingles.filter("sketched").select("hash", "item", "min_shared")
    hash_matches = join_many_to_many(
        _build_probe_hashes(docs, partitions, widths),
        sketches,
        "hash",
        n_shingles,
        _KEY_BYTES,
    )
    hash_counts = hash_matches.groupBy("doc", "item", "min_shared").agg(
        count_distinct("hash").alias("n_shared")
    )
    candidates = checkpoint(
        hash_counts.filter("n_shared >= min_shared").select("doc", "item")
    )

    candidate_docs = lookup_join(
        docs, candidates.select("doc"), "doc", "left_semi", payload_bytes=_KEY_BYTES
    )
    doc_shingles = explode_shingles(
        candidate_docs.select("doc", "doc_id", _words().alias("words")),
        widths,
        _join_words,
        "shingle",
    )
    distinct_shingles = shingles.select("shingle").distinct()
    shared_shingles = lookup_join(
        doc_shingles,
        distinct_shingles,
        "shingle",
        max_rows=n_shingles,
        payload_bytes=row_bytes,
    )
    shared_shingles = shared_shingles.drop("position").distinct()
    item_shingles = shingles.select("item", "item_id", "size", "needed", "shingle")
    matches = join_many_to_many(
        candidates, item_shingles, "item", n_shingles, row_bytes
    ).join(shared_shingles, ["doc", "shingle"])
    match_counts = matches.groupBy(
        "doc", "doc_id", "item", "item_id", "size", "needed"
    ).count()
    return match_counts.filter("count >= needed").withColumn(
        "containment", expr("count / size")
    )


def _words() -> Column:
    return extract_words(lower(sanitize_text("text")), _WORD_PATTERN)


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _sketched_shingles(
    items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return one row per item and distinct shingle, with ``sketched`` flagging those in the item's sketch."""

    def min_overlap(size: Column) -> Column:
        return greatest(ceil(size * min_containment - 1e-9), lit(1))

    words = col("words")
    width = col("width")
    size = col("size")
    tokenized = items.select(
        row_key("item_id").alias("item"), "item_id", _words().alias("words")
    )
    tokenized = tokenized.filter(F.size(words) > 0).withColumn(
        "width", least(F.size(words), lit(shingle_words))
    )
    exploded = tokenized.withColumn(
        "start", explode(sequence(lit(1), F.size(words) - width + 1))
    )
    ngram = F.slice(words, col("start"), width)
    shingles = exploded.select(
        "item",
        "item_id",
        width,
        _join_words(ngram).alias("shingle"),
        xxhash64(ngram).alias("hash"),
    )
    shingles = checkpoint(shingles.distinct())

    # Rank boilerplate shared by many items last, otherwise every document containing it would join to all of them.
    common_hashes = (
        shingles.groupBy("hash").agg(count("*").alias("n_items")).filter("n_items > 1")
    )
    item_window = Window.partitionBy("item")
    rank = row_number().over(
        item_window.orderBy(asc_nulls_first("n_items"), "hash", "shingle")
    )
    ranked = lookup_join(shingles, common_hashes, "hash", "left").withColumns(
        {"size": count("*").over(item_window), "rank": rank}
    )
    max_size = F.pow(lit(2), ceil(log2(size))).cast("long")
    k = least(size, max_size - min_overlap(max_size) + _MIN_SHARED_HASHES)
    thresholds = {
        "max_size": max_size,
        "needed": min_overlap(size),
        "min_shared": k - size + min_overlap(size),
    }
    return ranked.withColumns(thresholds | {"sketched": col("rank") <= k}).drop(
        "rank", "n_items"
    )


def _collect_size_partitions(shingles: DataFrame) -> list[Row]:
    """Collect statistics per power-of-two size and shingle width. This returns a few dozen rows at most."""
    partitions = shingles.groupBy("max_size", "width").agg(
        F.min(col("needed") + col("width") - 1).alias("min_words"),
        F.max(when(col("sketched"), col("hash"))).alias("max_hash"),
        count("*").alias("n_shingles"),
        F.sum(octet_length("shingle")).alias("n_bytes"),
    )
    return partitions.collect()


def _build_probe_hashes(
    docs: DataFrame, partitions: list[Row], widths: list[int]
) -> DataFrame:
    # Keep max_hash non-nullable. Otherwise Spark pushes a null check down to the scan, which tokenizes each text again.
    max_hash = lit(-(2**63))
    for partition in partitions:
        max_hash = greatest(
            max_hash, when(F.size("words") >= partition.min_words, partition.max_hash)
        )
    tokenized = docs.select("doc", _words().alias("words")).withColumn(
        "max_hash", max_hash
    )
    return (
        explode_shingles(tokenized, widths, xxhash64, "hash")
        .filter("hash <= max_hash")
        .select("doc", "hash")
    )
