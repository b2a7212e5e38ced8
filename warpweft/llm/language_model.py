"""Text scoring with an unpruned n-gram language model trained on the corpus itself.

The model grows with the corpus and is never materialized on a single node. Texts are tokenized once into *blocks*,
which are written to shared storage. Each block fetches the corpus-wide counts of its own n-grams
(:mod:`warpweft.llm.shared_counts`), builds only the states and arcs reachable by its texts
(:mod:`warpweft.llm.backoff_automaton`), and scores its texts with the resulting automaton.

Across blocks, words are identified by 64-bit hashes and higher-order n-grams by 56-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from warpweft.frames import union_all
from warpweft.llm.backoff_automaton import END, BackoffAutomaton, NGrams, Smoothing
from warpweft.llm.batches import (
    Words,
    to_list_array,
    lengths_to_offsets,
    unique_with_inverse,
    concat_ranges,
    splitmix64_mix,
    slice_by_bytes,
)
from warpweft.llm.columns import sanitize_text
from warpweft.llm.files import create_file, open_file
from warpweft.llm.shared_counts import REQUEST_SCHEMA, CountExchange, read_totals
from warpweft.packing import Batches
from warpweft.partitioning import task_count
from warpweft.storage import new_temp_path, qualify_path, write_table

_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double"
_WORD_BITS, _GRAM_BITS = 64, 56
_MAX_BLOCKS_PER_TASK = 16


def score_texts(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 10 << 20,
    team_size: int = 256,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``is_training`` is true (null is treated as false).

    Returns ``(doc_id, trained, n_tokens, n_known, unigram_score, score, train_tokens)``. Scores are log10
    probabilities under the unigram model and the full model. Tokens are the ASCII-lowercased words plus one
    end-of-text token, so a null or blank text has one token. IDs are passed through: rows with null or duplicate IDs
    are scored, and duplicate rows are each counted. Other columns are ignored, and empty input returns no rows.
    Without training rows, every token maps to the unknown word and all scores are 0.

    A block holds up to ``block_bytes`` of text, or a single longer text. Neither ``block_bytes`` nor ``team_size``
    affects the result.
    """
    if order < 1:
        raise ValueError(f"order must be positive, got {order}")
    spark = docs.sparkSession
    path = new_temp_path(spark, "language-model")
    folder = f"{qualify_path(spark, path)}/blocks"
    texts = docs.select(
        col("doc_id").cast("long"), is_training.eqNullSafe(True), sanitize_text("text")
    )
    texts = texts.toDF("doc_id", "trained", "text")
    manifest = texts.mapInArrow(
        lambda batches: _write_blocks(batches, folder, block_bytes),
        "block long, n_trained long",
    )
    blocks = write_table(manifest, f"{path}/manifest")
    n_blocks, n_tokens = blocks.selectExpr(
        "count(*)", "coalesce(sum(n_trained), 0)"
    ).first()
    n_tasks = task_count(spark, n_blocks, 1, _MAX_BLOCKS_PER_TASK)

    def fetch_corpus_counts(n: int) -> DataFrame:
        exchange = CountExchange(
            n_blocks, _WORD_BITS if n == 1 else _GRAM_BITS, team_size
        )
        request_counts = partial(
            _request_ngram_counts, folder=folder, n=n, exchange=exchange
        )
        return exchange.replies(
            blocks.repartition(n_tasks).mapInArrow(request_counts, REQUEST_SCHEMA)
        ).withColumn("n", lit(n))

    word_counts = write_table(fetch_corpus_counts(1), f"{path}/word-counts")
    vocab_size = word_counts.select(F.sum("n_seen")).first()[0] or 0

    def score_block(replies: pa.Table) -> pa.Table:
        block = _TokenBlock.load(folder, replies["sender"][0].as_py())
        grams_by_order, counts = block.with_corpus_counts(replies, order)
        unigram_probs = smoothing.unigram(counts[0], n_tokens, vocab_size)
        by_token = {
            "score": BackoffAutomaton(
                grams_by_order, counts, unigram_probs, smoothing
            ).traverse(block.tokens),
            "unigram_score": np.log10(unigram_probs)[block.tokens],
            "n_known": np.int64(counts[0] > 0)[block.tokens],
        }
        sums = {
            name: np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])
            for name, values in by_token.items()
        }
        doc_columns = {
            "doc_id": block.texts["doc_id"],
            "trained": block.texts["trained"],
            "n_tokens": block.lengths,
        }
        return pa.table(doc_columns | sums)

    replies = union_all([word_counts, *map(fetch_corpus_counts, range(2, order + 1))])
    scores = (
        replies.repartition(n_tasks, "sender")
        .groupBy("sender")
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
    return scores.withColumn("train_tokens", lit(n_tokens).cast("long"))


class _TokenBlock(NamedTuple):
    """A block of tokenized texts. ``texts`` is ``(doc_id, trained, tokens)``; tokens index into ``word_hashes``."""

    texts: pa.RecordBatch
    word_hashes: np.ndarray

    @classmethod
    def tokenize(cls, rows: pa.RecordBatch) -> _TokenBlock:
        words = Words.split(pc.ascii_lower(rows["text"]))
        tokens = to_list_array(
            np.insert(words.codes + 1, words.bounds[1:], END),
            words.bounds + np.arange(len(rows) + 1),
        )
        vocabulary = chain(
            [b""], words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)
        return cls(rows.drop_columns("text").append_column("tokens", tokens), hashes)

    def save(self, folder: str, block_id: int) -> None:
        for kind, table in {
            "texts": pa.table(self.texts),
            "words": pa.table({"hash": self.word_hashes}),
        }.items():
            with create_file(f"{folder}/{block_id}.{kind}.parquet") as sink:
                token_columns = ["tokens.list.element"]
                pq.write_table(
                    table,
                    sink,
                    compression="zstd",
                    use_dictionary=False,
                    use_byte_stream_split=token_columns,
                )

    @classmethod
    def load(cls, folder: str, block_id: int) -> _TokenBlock:
        def read(kind: str) -> pa.RecordBatch:
            with open_file(f"{folder}/{block_id}.{kind}.parquet") as source:
                return pa.concat_batches(
                    pq.ParquetFile(source).read(use_threads=False).to_batches()
                )

        return cls(read("texts"), read("words")["hash"].to_numpy())

    @property
    def tokens(self) -> np.ndarray:
        return self.texts["tokens"].values.to_numpy()

    @property
    def lengths(self) -> np.ndarray:
        return self.texts["tokens"].value_lengths().to_numpy().astype(np.int64)

    @property
    def trained(self) -> np.ndarray:
        return np.repeat(
            self.texts["trained"].to_numpy(zero_copy_only=False), self.lengths
        )

    def orders(self) -> Iterator[tuple[NGrams, np.ndarray, np.ndarray]]:
        """Yield the block's n-grams, their hashes, and their counts in its training texts, for n = 1, 2, ...

        An end-of-text token serves as the initial context of each text, and no n-gram extends back past it.
        """
        tokens = self.tokens
        is_training = self.trained
        n_words = len(self.word_hashes)
        zeros = np.zeros(n_words, np.int32)
        grams = NGrams(zeros, np.arange(n_words, dtype=np.int32), zeros)
        hashes = self.word_hashes
        yield grams, hashes, np.bincount(tokens[is_training], minlength=n_words)

        gram_ids = tokens.copy()
        context_left = concat_ranges(
            np.zeros(len(self.texts), np.int64), self.lengths
        ).astype(np.int32)
        while True:
            valid = context_left >= 0
            keys, inverse = unique_with_inverse(
                np.roll(gram_ids, 1)[valid] * np.int64(n_words) + tokens[valid]
            )
            grams = NGrams(
                *np.int32(np.divmod(keys, n_words)), np.empty(len(keys), np.int32)
            )
            grams.suffix[inverse] = gram_ids[valid]
            hashes = (
                splitmix64_mix(
                    splitmix64_mix(hashes)[grams.context] + self.word_hashes[grams.word]
                )
                >> 64 - _GRAM_BITS
            )
            gram_ids[valid] = inverse
            context_left -= 1
            yield grams, hashes, np.bincount(
                inverse[is_training[valid]], minlength=len(keys)
            )

    def with_corpus_counts(
        self, replies: pa.Table, order: int
    ) -> tuple[list[NGrams], list[np.ndarray]]:
        grams_by_order, counts = [], []
        for n, (grams, hashes, _) in zip(range(1, order + 1), self.orders()):
            grams_by_order.append(grams)
            counts.append(
                read_totals(replies.filter(pc.equal(replies["n"], n)))[
                    unique_with_inverse(hashes)[1]
                ]
            )
        return grams_by_order, counts


def _write_blocks(batches: Batches, folder: str, block_bytes: int) -> Batches:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], block_bytes):
            block = _TokenBlock.tokenize(batch[chunk])
            block_id = xxhash.xxh64_intdigest(uuid.uuid4().bytes) >> 1
            block.save(folder, block_id)
            yield pa.record_batch(
                {"block": [block_id], "n_trained": [int(block.trained.sum())]}
            )


def _request_ngram_counts(
    batches: Batches, folder: str, n: int, exchange: CountExchange
) -> Batches:
    for block_id in chain.from_iterable(
        batch["block"].to_pylist() for batch in batches
    ):
        _, hashes, counts = next(
            islice(_TokenBlock.load(folder, block_id).orders(), n - 1, None)
        )
        keys, inverse = unique_with_inverse(hashes)
        yield from exchange.requests(block_id, keys, np.bincount(inverse, counts))
