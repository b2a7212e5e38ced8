"""BPE encoding and decoding, with a precompiled lexicon of the corpus's frequent words to speed up encoding.

Spark counts words across the corpus and encodes the most frequent ones once. These words and their token ids are
compiled into a minimal transducer that workers memory-map. Words missing from it fall back to exact BPE merging,
so the lexicon size affects only speed, never the token ids.

Token ids are stored as binary values of little-endian unsigned 32-bit integers. Read them with
``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, octet_length

from warpweft.llm.batches import (
    ArrayFunction,
    MemoizedTransform,
    to_list_array,
    batched_udf,
    to_flat_bytes,
    merge_by_mask,
    concat_lists,
    pack_ids,
    split_on_whitespace,
    slice_by_bytes,
)
from warpweft.llm.bpe_vocabulary import Vocabulary
from warpweft.llm.columns import sanitize_text
from warpweft.llm.ranking import get_top_n_rows
from warpweft.llm.transducer import MAX_WORD_BYTES, Transducer, compile_transducer
from warpweft.packing import Batches
from warpweft.storage import ScratchSpace, qualify_path, require_paths_absent

_WORD_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder for arbitrary text, backed by a vocabulary and the URI of its compiled lexicon."""

    vocabulary: Vocabulary
    lexicon_uri: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_json: str,
        lexicon_path: str,
        lexicon_size: int = 100_000,
    ) -> BpeCodec:
        """Compile up to ``lexicon_size`` frequent words from the ``text`` column into a new file at ``lexicon_path``.

        Frequency ties are broken alphabetically. An empty DataFrame produces an empty but usable lexicon.
        """
        spark = docs.sparkSession
        vocabulary = Vocabulary.from_json(tokenizer_json)
        require_paths_absent(spark, lexicon_path)
        split_udf = batched_udf(
            "split_words", lambda: vocabulary.words, "array<string>"
        )
        merge_udf = batched_udf("merge_bytes", lambda: vocabulary.merge, "array<int>")

        def sum_counts(counts: DataFrame) -> DataFrame:
            return (
                counts.filter(octet_length("word") <= MAX_WORD_BYTES)
                .groupBy("word")
                .agg(F.sum("n").alias("n"))
            )

        # Count raw whitespace-delimited chunks first, so that only the frequent ones need splitting into words.
        partial_counts = docs.select(sanitize_text("text")).mapInArrow(
            _count_chunks, "word string, n long"
        )
        with closing(ScratchSpace(spark, "word-counts")) as scratch:
            chunks = get_top_n_rows(
                scratch.replace("chunks", sum_counts(partial_counts)),
                col("n"),
                "word",
                lexicon_size,
            )
            words = sum_counts(
                chunks.select(explode(split_udf(col("word"))).alias("word"), "n")
            )
            words = scratch.replace(
                "words", words.orderBy(desc("n"), "word").limit(lexicon_size)
            )
            lexicon = words.select(
                col("word").cast("binary"), merge_udf(col("word"))
            ).toArrow()
        codec = cls(vocabulary, qualify_path(spark, lexicon_path))
        compile_transducer(
            zip(*(column.to_pylist() for column in lexicon)), codec.lexicon_uri
        )
        return codec

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, matching the ``tokenizers`` library with ``add_special_tokens=False``.

        Null or blank text produces no ids.
        """
        return batched_udf("bpe_encode", self._encoder, "binary")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens, keeping special tokens and end-of-word suffixes as ``tokenizers`` does.

        Null ids decode to an empty string. An out-of-vocabulary id raises an error.
        """
        return batched_udf("bpe_decode", lambda: self._spell, "string")(
            coalesce(ids, lit(b""))
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return ``struct(ids, decoded)``, encoding and decoding in one UDF to avoid sending the ids back and forth."""

        def make_round_trip_func() -> ArrayFunction:
            encode = self._encoder()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, self._spell(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return batched_udf(
            "bpe_round_trip", make_round_trip_func, "ids binary, decoded string"
        )(sanitize_text(text))

    def _spell(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(packed_ids)
        return pc.binary_join(
            to_list_array(self.vocabulary.tokens.take(data.view("<u4")), offsets // 4),
            " ",
        )

    def _encoder(self) -> ArrayFunction:
        lexicon = Transducer(self.lexicon_uri)

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            words = self.vocabulary.words(chunks)
            in_lexicon, ids = lexicon.look_up(words.values)
            ids = merge_by_mask(
                in_lexicon, ids, self.vocabulary.merge(words.values.filter(~in_lexicon))
            )
            return concat_lists(ids, words.offsets.to_numpy())

        encode_chunks_cached = MemoizedTransform(
            encode_chunks, budget=_WORD_BATCH_BYTES
        )

        def encode(texts: pa.Array) -> pa.Array:
            chunks, offsets = split_on_whitespace(texts)
            ids = concat_lists(encode_chunks_cached(chunks), offsets)
            return pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy())

        return encode


def _count_chunks(batches: Batches) -> Batches:
    for (texts,) in batches:
        for rows in slice_by_bytes(texts):
            yield pa.record_batch(
                split_on_whitespace(texts[rows])[0].value_counts().flatten(),
                ["word", "n"],
            )
