"""Exact BM25 search over all documents for a set of query items, scoring identical term bags only once.

A document's score depends only on its frequencies of the query terms and its length normalization factor ``m``.
Documents that agree on both form an *equivalence class*, such as exact duplicates, or near-duplicates that differ only
in non-query terms. Classes are grouped by hash and verified by comparing the bags. Each class is scored once, and the
top classes are expanded to their members in ID order. Items are processed in blocks of bounded size, with one pass over
the documents per block.

Scoring uses integer arithmetic, so ties are exact. Given ``N`` non-empty documents with ``L`` terms in total, a term
with document frequency ``df`` has weight ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, and a document of ``n`` terms
has ``m = 100 - b + b n N div L``. Each query term with term frequency ``tf`` in the document contributes
``w (10^9 tf div (1000 tf + k1 m))``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from warpweft.frames import create_small_df, union_all
from warpweft.llm.batches import batched_udf, offsets_to_parent_indices, slice_by_bytes
from warpweft.llm.columns import sanitize_text
from warpweft.llm.term_bags import TermBags, InvertedIndexBlock
from warpweft.packing import Batches, sum_over_batches
from warpweft.storage import ScratchSpace, checkpoint

_BYTES_PER_ITEM = 64
_TOP_CLASSES_SCHEMA = "item long, score long, members array<long>"
_HIT_SCHEMA = "item long, rank int, doc_id long, score long"


@dataclass(frozen=True)
class SearchSettings:
    """BM25 search settings. Up to ``top`` documents are returned per item. ``k1`` is in tenths and ``b`` in percent.

    About ``block_bytes`` of item text is collected and broadcast at a time. This does not affect the results.
    """

    top: int = 10
    k1: int = 8
    b: int = 75
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            self.top < 1
            or self.block_bytes < 1
            or self.k1 < 0
            or not 0 <= self.b <= 100
        ):
            raise ValueError(
                f"top and block_bytes must be positive, k1 not negative, and b a percentage: {self}"
            )


def search(
    docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the top documents of each ``(item_id, text)`` query.

    Only positive scores are returned. Ranks start at 1, and ties are broken by ascending ID, nulls last. Null or empty
    texts have no terms and never match; long texts are not truncated. Every row of ``docs`` counts as a document,
    including duplicates. Items are deduplicated, and different texts with the same ID are ranked separately. Other
    columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    distinct_items = items.select(
        "item_id", sanitize_text("text").alias("text")
    ).distinct()
    keyed_items = checkpoint(
        distinct_items.withColumn("item", monotonically_increasing_id())
    )
    hits = [create_small_df(spark, [], _HIT_SCHEMA)]
    with closing(ScratchSpace(spark, "search")) as scratch:
        for keys, block in _blocks(keyed_items, settings.block_bytes):
            hits.append(
                checkpoint(
                    _rank_documents(
                        scratch.replace("bags", _build_term_bags(docs, block)),
                        keys,
                        block,
                        settings,
                    )
                )
            )
    return (
        union_all(hits)
        .join(keyed_items.drop("text"), "item")
        .select("item_id", "rank", "doc_id", "score")
    )


def group_identical_bags(bags: DataFrame, max_members: int) -> DataFrame:
    """Group ``(doc_id, bag, m)`` rows into one ``(bag, m, first, members)`` row per equivalence class.

    Only the ``max_members`` smallest IDs are kept, since the remaining members tie on score and can never outrank them.
    Spark applies this limit before the shuffle, so each task shuffles at most ``max_members`` rows per class, even for
    the largest class.
    """
    # The hash is the first partition key, so bags are only compared when their hashes are equal.
    class_window = Window.partitionBy("hash", "m", "bag").orderBy(
        col("doc_id").asc_nulls_last()
    )
    ranked_df = bags.withColumn("hash", xxhash64("bag", "m")).withColumn(
        "place", row_number().over(class_window)
    )
    unbounded_window = class_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    members = collect_list(struct("doc_id")).over(unbounded_window)
    classes = (
        ranked_df.filter(col("place") <= max_members)
        .withColumn("members", members)
        .filter("place = 1")
    )
    return classes.selectExpr(
        "bag", "m", "doc_id AS first", "members.doc_id AS members"
    )


def _blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[np.ndarray, InvertedIndexBlock]]:
    """Yield the item keys and inverted index of each block of items, skipping blocks with no terms."""
    n_bytes = items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    n_blocks = math.ceil(n_bytes / block_bytes)
    for block_idx in range(n_blocks):
        keys, texts = (
            items.select("item", "text")
            .filter(f"pmod(xxhash64(item), {n_blocks}) = {block_idx}")
            .toArrow()
        )
        if len((block := InvertedIndexBlock(texts.combine_chunks())).vocabulary):
            yield keys.to_numpy(), block


def _build_term_bags(docs: DataFrame, block: InvertedIndexBlock) -> DataFrame:
    restrict_udf = batched_udf(
        "restrict_to_items", lambda: block.restrict, "n_terms long, bag binary"
    )
    bags = docs.select(
        col("doc_id").cast("long"), restrict_udf(sanitize_text("text")).alias("found")
    )
    return bags.select("doc_id", "found.*")


def _rank_documents(
    bags: DataFrame,
    keys: np.ndarray,
    block: InvertedIndexBlock,
    settings: SearchSettings,
) -> DataFrame:
    n_docs, n_terms = bags.selectExpr(
        "count_if(n_terms > 0)", "coalesce(sum(n_terms), 0)"
    ).first()
    b = settings.b
    scorer = _BM25Scorer(
        block, keys, _compute_idf_weights(bags, len(block.vocabulary), n_docs), settings
    )
    length_norm = expr(
        f"{100 - b:d} + decimal(n_terms) * {b * n_docs:d}BD DIV {max(n_terms, 1):d}BD"
    )
    classes = group_identical_bags(
        bags.filter("length(bag) > 0").select("doc_id", "bag", length_norm.alias("m")),
        settings.top,
    )

    scorer_bc = bags.sparkSession.sparkContext.broadcast(cloudpickle.dumps(scorer))
    top_classes = classes.mapInArrow(
        lambda batches: cloudpickle.loads(scorer_bc.value).leaders(batches),
        _TOP_CLASSES_SCHEMA,
    )
    candidates = top_classes.select("item", "score", explode("members").alias("doc_id"))
    rank = row_number().over(
        Window.partitionBy("item").orderBy(
            desc("score"), col("doc_id").asc_nulls_last()
        )
    )
    return candidates.select("item", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= settings.top
    )


def _compute_idf_weights(bags: DataFrame, vocab_size: int, n_docs: int) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(TermBags.unpack(batch["bag"]).terms, minlength=vocab_size)

    doc_freqs = sum_over_batches(bags.select("bag"), count_doc_freqs, (vocab_size,))
    return np.int64(
        [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
            for doc_freq in doc_freqs
        ]
    )


class _BM25Scorer(NamedTuple):
    block: InvertedIndexBlock
    keys: np.ndarray
    weights: np.ndarray
    settings: SearchSettings

    def leaders(self, batches: Batches) -> Batches:
        """Yield the partition's top-k classes for each item, ranked by score and then by first member.

        These classes are guaranteed to contain the partition's top-k documents.
        """
        k = self.settings.top
        thresholds = np.ones(self.block.n_items, np.int64)
        top_k = []
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in slice_by_bytes(full_batch["bag"])
        ):
            for offset, scores in self._scores(batch):
                classes, items = np.nonzero(scores >= thresholds)
                class_columns = {
                    name: batch[name].take(offset + classes)
                    for name in ("first", "members")
                }
                candidates = pa.concat_tables(
                    [
                        *top_k,
                        pa.table(
                            {
                                "item": items,
                                "score": scores[classes, items],
                                **class_columns,
                            }
                        ),
                    ]
                )
                candidates = candidates.sort_by(
                    [
                        ("item", "ascending"),
                        ("score", "descending"),
                        ("first", "ascending"),
                    ]
                )
                items = candidates["item"].to_numpy()
                ranks = np.arange(1, len(items) + 1) - np.searchsorted(items, items)
                thresholds[items[ranks == k]] = candidates["score"].to_numpy()[
                    ranks == k
                ]
                top_k = [candidates.filter(ranks <= k)]
        for table in top_k:
            keys = pa.array(self.keys[table["item"].to_numpy()])
            yield from table.drop_columns("first").set_column(
                0, "item", keys
            ).to_batches()

    def _scores(self, classes: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        bags = TermBags.unpack(classes["bag"])
        saturation = (
            self.settings.k1
            * classes["m"].to_numpy()[offsets_to_parent_indices(bags.bounds)]
        )
        return self.block.sums(
            bags,
            self.weights[bags.terms]
            * (10**9 * bags.counts // (1000 * bags.counts + saturation)),
        )
