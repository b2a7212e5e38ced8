"""Mix sources by target weight, with exact word counts, into shards that are each a uniform sample of the mix.

Each source's documents are concatenated in a seeded random order, and the resulting word sequence is split into
fixed-size blocks. :mod:`warpweft.llm.splitting_tree` assigns the blocks to shards, and a join maps each block to the
document spans (pieces) it covers. These steps shuffle only a few numbers per document; text is shuffled only on write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from warpweft.frames import create_small_df
from warpweft.functions.labels import DEFAULT_SEED
from warpweft.llm.columns import WORD_PATTERN, row_key, sanitize_text, extract_words
from warpweft.llm.splitting_tree import BLOCK_SCHEMA, SplittingTree
from warpweft.operators.joins import lookup_join, shuffle_lookup_join
from warpweft.packing import Batches
from warpweft.partitioning import task_count
from warpweft.storage import checkpoint, new_temp_path, write_table

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_TASK_BLOCKS = 20_000
_MAX_TASK_BLOCKS = 2_000_000
_WORD_WITH_WHITESPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the total word count that reads each source at most ``max_epochs`` times.

    Computing the targets collects one row per source to the driver, so exceeding ``max_sources`` raises an error.
    """

    share: float = 1.0
    max_epochs: int = 4
    block_words: int = 2_048
    shard_blocks: int = 4_096
    seed: int = DEFAULT_SEED
    max_sources: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"share must not be negative, and the sizes must be positive: {self}"
            )


@dataclass(frozen=True)
class Mix:
    """Materialized tables that map document spans to shards.

    * ``sources``: ``(source_id, source, source_size, target)``, with sizes and targets in words.
    * ``documents``: ``(row, doc_id, source_id, size)`` for each input row; ``row`` distinguishes duplicate rows.
    * ``pieces``: ``(shard, position, offset, row, doc_id, key, source_id, epoch, first_word, n_words)``. Each row is a
      document span that starts ``offset`` words into the block at ``position`` in the shard.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken)`` per input row; ``taken`` sums words over all epochs."""
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        joined = lookup_join(
            self.documents.join(sampled_counts, "row", "left"),
            self.sources.drop("source"),
            "source_id",
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def write(self, docs: DataFrame, path: str) -> DataFrame:
        """Write the mixed ``docs`` as one Parquet file per shard, with one row per piece in reading order.

        A piece's ``text`` preserves the whitespace after each word. Documents that are not in the mix are ignored. If a
        sampled document is missing or its text has changed, the write fails rather than miss the targets.
        """
        piece_struct = struct(
            "shard",
            "position",
            "offset",
            "doc_id",
            "source_id",
            "epoch",
            "first_word",
            "n_words",
        )
        # The size of each collected list is bounded by the length of the row's text.
        pieces_by_row = self.pieces.groupBy("row", "key").agg(
            collect_list(piece_struct).alias("pieces")
        )
        texts = docs.select(
            row_key().alias("key"), sanitize_text("text").alias("text")
        ).dropDuplicates(["key"])

        def slice_pieces(words: Column) -> Column:
            def with_text(piece: Column) -> Column:
                return piece.withField(
                    "text",
                    array_join(
                        F.slice(words, piece["first_word"] + 1, piece["n_words"]), ""
                    ),
                )

            return transform("pieces", with_text)

        error_msg = format_string(
            "document %s has changed or gone since it was mixed",
            col("pieces")[0]["doc_id"],
        )
        wrapped_words = array(
            extract_words(
                coalesce("text", raise_error(error_msg)), _WORD_WITH_WHITESPACE_PATTERN
            )
        )
        text_pieces = shuffle_lookup_join(
            checkpoint(pieces_by_row), texts, "key", "left"
        ).select(inline(transform(wrapped_words, slice_pieces)[0]))
        shards = text_pieces.repartitionById(max(1, self.n_shards), "shard")
        return write_table(
            shards.sortWithinPartitions("shard", "position", "offset"), path
        )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Mix rows ``(doc_id, text, source)`` so that each source's share of the words follows its weight.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a list that is cycled
    over the sources in code point order. Null counts as a source and sorts last. Each source contributes the word count
    from ``compute_capped_targets``, rounded to the nearest integer, and no word is sampled twice until every word of
    its source has been sampled once.

    Null and blank texts have no words and produce no pieces, and a long text spans multiple blocks. Rows with a null or
    duplicate id, and fully duplicate rows, each count as a separate document. Other columns are ignored, an empty input
    produces an empty mix, and the result does not depend on row order or partitioning.
    """
    spark = docs.sparkSession
    temp_dir = new_temp_path(spark, "mix")
    doc_sizes = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        row_key().alias("key"),
        make_valid_utf8(col("source").cast("string")).alias("source"),
        regexp_count(sanitize_text("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    documents = _add_global_offsets(
        write_table(doc_sizes, f"{temp_dir}/sizes"),
        settings.seed,
        f"{temp_dir}/documents",
    )

    names, sizes = _collect_source_sizes(documents, settings.max_sources)
    targets = compute_capped_targets(
        sizes,
        _resolve_weights(names, weights),
        Fraction(settings.share),
        settings.max_epochs,
    )
    rows = zip(
        range(len(names)),
        names,
        sizes,
        map(float, targets),
        accumulate(sizes, initial=0),
    )
    sources = create_small_df(
        spark,
        rows,
        "source_id int, source string, source_size long, target double, before long",
    )
    documents = _to_source_offsets(documents, sources, names)

    rounded_targets = np.int64([round(target) for target in targets])
    tree = SplittingTree(
        np.int64(sizes),
        rounded_targets,
        settings.block_words,
        settings.shard_blocks,
        settings.seed,
    )
    pieces = write_table(
        _split_documents_by_block(
            documents, _assign_blocks_to_shards(spark, tree), settings.block_words
        ),
        f"{temp_dir}/pieces",
    )
    return Mix(
        sources.drop("before"),
        documents.select("row", "doc_id", "source_id", "size"),
        pieces,
        tree.n_shards,
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[Fraction], share: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``share`` times the total size by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources by weight. If every source with a nonzero weight reaches its cap,
    the targets sum to less than the requested total.
    """
    targets = [Fraction(0)] * len(sizes)
    remaining_words = share * sum(sizes)
    remaining_weight = sum(weights)
    # Sources with a lower size-to-weight ratio reach their cap first, so a single pass in this order is enough.
    for source_id in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source_id] = min(
            Fraction(max_epochs * sizes[source_id]),
            remaining_words * weights[source_id] / remaining_weight,
        )
        remaining_words = remaining_words - targets[source_id]
        remaining_weight = remaining_weight - weights[source_id]
    return targets


def _resolve_weights(names: list[str | None], weights: Weights) -> list[Fraction]:
    raw_weights = (
        (weights.get(name, 0) for name in names)
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    exact_weights = [Fraction(weight) for weight in islice(raw_weights, len(names))]
    if len(exact_weights) < len(names) or min(exact_weights, default=0) < 0:
        raise ValueError(f"weights must be given and not negative, got {weights}")
    return exact_weights


def _add_global_offsets(doc_sizes: DataFrame, seed: int, path: str) -> DataFrame:
    """Add ``start``, each row's global word offset when rows are ordered by source and then by a seeded hash.

    Prefix sums are computed per range partition, so a large source or a heavily duplicated row spans many tasks.
    """

    def add_prefix_sums(batches: Batches) -> Batches:
        offset = 0
        for batch in batches:
            sizes = batch["size"].to_numpy()
            yield batch.append_column(
                "start", pa.array(offset + np.cumsum(sizes) - sizes)
            )
            offset += sizes.sum()

    sort_keys = col("source").asc_nulls_last(), xxhash64(lit(seed), "key"), "key", "row"
    partitioned = (
        doc_sizes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    partitioned = write_table(
        partitioned.mapInArrow(
            add_prefix_sums, partitioned.withColumn("start", col("size")).schema
        ),
        path,
    )

    totals = dict(sorted(partitioned.groupBy("part").sum("size").collect()))
    partition_offsets = create_small_df(
        partitioned.sparkSession,
        zip(totals, accumulate(totals.values(), initial=0)),
        "part int, n long",
    )
    joined = lookup_join(partitioned, partition_offsets, "part", max_rows=len(totals))
    return joined.withColumn("start", col("start") + col("n")).drop("part", "n")


def _collect_source_sizes(
    documents: DataFrame, max_sources: int
) -> tuple[list[str | None], list[int]]:
    sizes = dict(documents.groupBy("source").sum("size").take(max_sources + 1))
    if len(sizes) > max_sources:
        raise ValueError(
            f"there are over {max_sources} sources; group them, or raise max_sources"
        )
    names = sorted(sizes, key=lambda name: (name is None, name))
    return names, [sizes[name] for name in names]


def _to_source_offsets(
    documents: DataFrame, sources: DataFrame, names: list[str | None]
) -> DataFrame:
    """Replace ``source`` with ``source_id``, and make ``start`` relative to the source's first word."""
    # Unlike the source name, this join key is never null.
    join_key = {"source": concat_ws(":", lit(""), "source")}
    lookup_df = sources.select("source", "source_id", "before")
    max_name_bytes = 4 * max(map(len, map(str, names)), default=0)
    joined = lookup_join(
        documents.withColumns(join_key),
        lookup_df.withColumns(join_key),
        "source",
        max_rows=len(names),
        payload_bytes=max_name_bytes,
    )
    return joined.withColumn("start", col("start") - col("before")).drop(
        "source", "before"
    )


def _assign_blocks_to_shards(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    broadcast_tree = spark.sparkContext.broadcast(cloudpickle.dumps(tree))

    def generate_blocks(batches: Batches) -> Batches:
        local_tree = cloudpickle.loads(broadcast_tree.value)
        for (shard_ids,) in batches:
            yield from map(
                local_tree.blocks,
                local_tree.leaves(
                    range(shard_ids[0].as_py(), shard_ids[-1].as_py() + 1)
                ),
            )

    n_tasks = task_count(spark, tree.n_blocks, _MIN_TASK_BLOCKS, _MAX_TASK_BLOCKS)
    return spark.range(tree.n_shards, numPartitions=n_tasks).mapInArrow(
        generate_blocks, BLOCK_SCHEMA
    )


def _split_documents_by_block(
    documents: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    overlapping_blocks = expr(
        f"explode(sequence(start DIV {block_words:d}, (start + size - 1) DIV {block_words:d}))"
    )
    # Force a sort-merge join: Spark would estimate the size of blocks from the small shard id range and broadcast it.
    joined = (
        documents.filter("size > 0")
        .withColumn("block", overlapping_blocks)
        .join(blocks.hint("merge"), ["source_id", "block"])
    )
    doc_start = col("start")
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    piece_end = least(doc_start + col("size"), block_start + col("block_words"))
    pieces = joined.withColumns(
        {
            "offset": piece_start - block_start,
            "first_word": piece_start - doc_start,
            "n_words": piece_end - piece_start,
        }
    )
    columns = (
        "shard",
        "position",
        "offset",
        "row",
        "doc_id",
        "key",
        "source_id",
        "epoch",
        "first_word",
        "n_words",
    )
    return pieces.filter("n_words > 0").select(*columns)
