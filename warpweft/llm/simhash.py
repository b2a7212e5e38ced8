"""Near-duplicate detection with SimHash (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected component forms a
group. Fingerprints are deduplicated before the similarity search, so exact duplicates add no search cost. See
:mod:`warpweft.llm.anchors` for the search itself.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    xxhash64,
)

from warpweft.llm.anchors import link_fingerprints
from warpweft.llm.batches import (
    batched_udf,
    lengths_to_offsets,
    to_flat_bytes,
    offsets_to_parent_indices,
    concat_ranges,
    split_on_whitespace,
)
from warpweft.llm.columns import row_key, temp_column_name, sanitize_text
from warpweft.llm.components import connected_components
from warpweft.operators.joins import lookup_join, shuffle_lookup_join
from warpweft.storage import checkpoint, new_temp_path, write_table

_SEED = 42
_BATCH_BYTES = 1 << 20
_KEY_BYTES = 48


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint in which a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are consecutive words joined by a space, ASCII-lowercased and weighted by frequency. A text shorter
    than ``shingle_words`` is a single shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return batched_udf("simhash", lambda: fingerprint_fn, "long", _BATCH_BYTES)(
        sanitize_text(text)
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, where ``component_id`` is the group's minimum id.

    Texts without words are linked like any other. Duplicate rows are preserved, ``component_id`` is null only if all
    ids in the group are null, other columns are ignored, and empty input produces an empty result.
    """
    fingerprints_df, groups_df = _group_by_fingerprint(
        docs, col("doc_id"), shingle_words, max_distance
    )
    # Most rows are singletons and need no lookup. Materializing both sides lets Spark split any skewed join partition.
    duplicates_df = groups_df.filter("n_rows > 1 OR own IS DISTINCT FROM first").select(
        "fingerprint", "first"
    )
    joined_df = shuffle_lookup_join(
        fingerprints_df,
        write_table(duplicates_df, new_temp_path(docs.sparkSession, "groups")),
        "fingerprint",
        "left",
    )
    return joined_df.selectExpr(
        "rank AS doc_id", "fingerprint", "coalesce(first, rank) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the minimum id, with all its columns.

    Ties are broken by a hash of the text, then by a hash of the whole row. Deduplication runs on row keys, so the texts
    are only filtered, and are not shuffled as long as the dropped keys fit within the broadcast budget.
    """
    rank = struct(
        col("doc_id").isNull().alias("anonymous"), "doc_id", row_key().alias("key")
    )
    fingerprints_df, groups_df = _group_by_fingerprint(
        docs, rank, shingle_words, max_distance
    )
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    canonical_keys_df = groups_df.filter("own = first").select(
        col("first.key").alias(key_col), lit(True).alias("stays")
    )
    key_counts_df = (
        fingerprints_df.groupBy(col("rank.key").alias(key_col))
        .count()
        .join(canonical_keys_df, key_col, "left")
    )
    duplicate_keys_df = checkpoint(key_counts_df.filter("stays IS NULL OR count > 1"))

    keyed_df = docs.withColumn(key_col, row_key())
    tied_keys_df = duplicate_keys_df.filter("stays").select(key_col)
    unique_df = lookup_join(
        keyed_df,
        duplicate_keys_df.select(key_col),
        key_col,
        "left_anti",
        payload_bytes=_KEY_BYTES,
    ).drop(key_col)
    if tied_keys_df.isEmpty():
        return unique_df
    # Spark applies the one-row-per-key limit before the shuffle, so heavily duplicated rows do not cause skew.
    tiebreak_window = Window.partitionBy(key_col).orderBy(
        xxhash64(struct(docs["*"]).cast("string"))
    )
    tied_rows_df = lookup_join(
        keyed_df, tied_keys_df, key_col, "left_semi", payload_bytes=_KEY_BYTES
    )
    deduplicated_df = tied_rows_df.withColumn(
        row_number_col, row_number().over(tiebreak_window)
    ).filter(col(row_number_col) == 1)
    return unique_df.union(deduplicated_df.drop(key_col, row_number_col))


def _group_by_fingerprint(
    docs: DataFrame, rank: Column, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(rank, fingerprint)`` per row, and ``(fingerprint, n_rows, own, first)`` per fingerprint.

    ``own`` is the minimum rank among the fingerprint's rows, and ``first`` is the minimum in its connected component.
    """
    fingerprints_df = docs.select(
        rank.alias("rank"), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = write_table(
        fingerprints_df, new_temp_path(docs.sparkSession, "fingerprints")
    )
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("rank").alias("own"), count("*").alias("n_rows")
        )
    )
    components_df = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked_df = checkpoint(distinct_df.join(components_df, "fingerprint"))
    min_ranks_df = shuffle_lookup_join(
        linked_df, linked_df.groupBy("root").agg(F.min("own").alias("first")), "root"
    )
    groups_df = distinct_df.join(
        min_ranks_df.select("fingerprint", "first"), "fingerprint", "left"
    )
    return fingerprints_df, groups_df.withColumn("first", coalesce("first", "own"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    word_bytes, word_starts = to_flat_bytes(pc.binary_join_element_wise(words, "", " "))
    shingle_widths = np.diff(offsets).clip(1, shingle_words)
    n_shingles = np.diff(offsets) - shingle_widths + 1
    shingle_starts = concat_ranges(offsets[:-1], n_shingles)
    text_indices = offsets_to_parent_indices(lengths_to_offsets(n_shingles))
    spans = zip(
        memoryview(word_starts[shingle_starts]),
        memoryview(word_starts[shingle_starts + shingle_widths[text_indices]] - 1),
    )
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[start:stop], _SEED) for start, stop in spans),
        "<u8",
        len(text_indices),
    )

    # A per-text histogram of each hash byte gives the counts for eight bit positions at once.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(
            256 * text_indices + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
        ).view("<i8")
    )
