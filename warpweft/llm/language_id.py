"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its character n-grams. All filters use the same hash functions and are
stored side by side, one bit per language in every slot, so the AND of an n-gram's slots is the bitmask of all
languages that contain it. A text's matches are counted per language, each count is corrected for its filter's
false positive rate, and the language with the highest score is selected.

N-grams are extracted from lowercased runs of letters, padded with a space on each side. Words are deduplicated
within each text, so that spam repeating a word cannot dominate the text's score or the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from warpweft.llm.batches import (
    ArrayFunction,
    MemoizedTransform,
    Words,
    batched_udf,
    splitmix64_mix,
    slice_by_bytes,
)
from warpweft.llm.columns import sanitize_text
from warpweft.operators.joins import lookup_join
from warpweft.packing import Batches
from warpweft.storage import checkpoint

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_N_HASHES = 3
_WORD_BATCH_BYTES = 32 << 10
_MAX_CACHED_COUNTS = 1_250_000


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``l % 8`` of ``slots[s, l // 8]`` is slot ``s`` in the filter of ``languages[l]``.
    """

    languages: tuple[str, ...]
    slots: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        min_rate: float = 5e-6,
        max_odds: float = 4.0,
        slots_per_gram: float = 8.0,
        max_grams: int = 20_000_000,
    ) -> LanguageBloomFilters:
        """Fit the filters on all ``(text, lang)`` rows with a non-null language. Duplicate rows are each counted.

        An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_rate``
        and no other language uses it more than ``max_odds`` times as often. Each language therefore has at most
        ``1 / min_rate`` n-grams, regardless of corpus size. Raises ``ValueError`` if the total across all languages
        exceeds ``max_grams``.
        """
        labeled_df = docs.filter("lang IS NOT NULL").select(
            "lang", sanitize_text("text").alias("text")
        )
        partial_counts = labeled_df.mapInArrow(
            _count_ngrams, "lang string, gram long, n double"
        )
        counts = checkpoint(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        rates = lookup_join(counts, totals, "lang").select(
            "lang", "gram", expr("n / total AS rate")
        )
        with_max_rate = rates.withColumn(
            "highest", F.max("rate").over(Window.partitionBy("gram"))
        )
        selected_df = with_max_rate.filter(
            col("rate") >= greatest(lit(min_rate), col("highest") / max_odds)
        )
        lang_grams = checkpoint(selected_df.select("lang", "gram"))
        if (n_grams := lang_grams.count()) > max_grams:
            raise ValueError(
                f"the languages have {n_grams} n-grams; raise min_rate or max_grams"
            )
        return cls._filled(lang_grams.toArrow(), slots_per_gram)

    @classmethod
    def _filled(
        cls, lang_grams: pa.Table, slots_per_gram: float
    ) -> LanguageBloomFilters:
        languages = pc.unique(lang_grams["lang"]).sort()
        lang_indices = pc.index_in(lang_grams["lang"], languages).to_numpy()
        n_slots = (
            1
            << int(
                slots_per_gram * np.bincount(lang_indices).max(initial=0)
            ).bit_length()
        )
        slots = np.zeros((n_slots, -(-len(languages) // 8)), np.uint8)
        for slot_indices in _bloom_slots(
            lang_grams["gram"].to_numpy().view(np.uint64), n_slots
        ):
            np.bitwise_or.at(
                slots,
                (slot_indices, lang_indices // 8),
                (1 << lang_indices % 8).astype(np.uint8),
            )
        return cls(tuple(languages.to_pylist()), slots)

    @property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each language's filter."""
        return (
            np.array([bits.mean() for bits in self._bits_by_language(self.slots)])
            ** _N_HASHES
        )

    def identify(self, text: Column | str) -> Column:
        """Return the best-matching language and its score as ``struct(lang, score)``.

        The score is the fraction of the text's n-grams found in the language's filter, corrected for false positives.
        Ties go to the language that sorts first. Null texts and texts without letters get ``und`` and 0, as do
        all texts if the model has no languages.
        """
        return batched_udf(
            "identify_language", self._identifier, "lang string, score double"
        )(sanitize_text(text))

    def _identifier(self) -> ArrayFunction:
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates
        popcounts = MemoizedTransform(
            self._popcounts, _MAX_CACHED_COUNTS // len(labels), _WORD_BATCH_BYTES
        )

        def identify(texts: pa.Array) -> pa.Array:
            words = Words.split(texts)
            text_indices, codes = words.once_per_text()
            by_word = (
                popcounts(words.distinct).flatten().to_numpy().reshape(-1, len(labels))
            )
            *match_counts, n_grams = (
                np.bincount(text_indices, column[codes], len(texts))
                for column in by_word.T
            )
            lang_scores = np.full((len(texts), len(labels)), -np.inf)
            for lang_idx, (count, fp_rate) in enumerate(zip(match_counts, fp_rates)):
                lang_scores[:, lang_idx] = (
                    count / np.maximum(n_grams, 1) - fp_rate
                ) / max(1 - fp_rate, 1e-9)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best = np.where(has_letter, lang_scores.argmax(axis=1), len(self.languages))
            scores = lang_scores[np.arange(len(texts)), best].clip(0, 1)
            return pa.StructArray.from_arrays(
                [labels.take(best), scores], ["lang", "score"]
            )

        return identify

    def _popcounts(self, words: pa.Array) -> pa.Array:
        """Return each word's number of matching n-grams per filter, followed by its total n-gram count."""
        word_indices, grams = _hash_ngrams(words)
        masks = np.bitwise_and.reduce(
            [
                self.slots.take(indices, 0)
                for indices in _bloom_slots(grams, len(self.slots))
            ]
        )
        counts = [
            np.bincount(word_indices, bits, len(words))
            for bits in [*self._bits_by_language(masks), None]
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.int32(counts).T.ravel(), len(counts)
        )

    def _bits_by_language(self, masks: np.ndarray) -> Iterator[np.ndarray]:
        return (
            masks[:, lang_idx // 8] >> lang_idx % 8 & 1
            for lang_idx in range(len(self.languages))
        )


def filter_known_languages(
    docs: DataFrame, *, margin: float = 0.3, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows whose text matches one of the languages in the ``lang`` column, preserving all columns.

    A tenth of the labeled texts is held out to calibrate a threshold per language. A text is kept if its score is at
    least ``min_score`` and at least ``1 - margin`` times the 5th percentile of that language's held-out scores. Null
    texts and texts without letters are dropped. If no row is labeled, all other texts are kept. Duplicate rows are
    either all kept or all dropped.
    """
    is_held_out = pmod(xxhash64("text"), lit(10)) == 0
    filters = LanguageBloomFilters.fit(docs.filter(~is_held_out))
    holdout_df = docs.filter(is_held_out & col("lang").isNotNull()).select(
        "lang", filters.identify("text").alias("found")
    )
    p5_score = expr(
        "percentile_approx(found.score, 0.05) FILTER (WHERE found.lang = lang)"
    )
    p5_by_lang = dict(
        holdout_df.groupBy("lang").agg(coalesce(p5_score, lit(0.0))).collect()
    )
    if p5_by_lang.keys() - set(filters.languages):
        filters = LanguageBloomFilters.fit(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))

    thresholds = [
        max(min_score, (1 - margin) * p5_by_lang.get(lang, 0.0))
        for lang in filters.languages
    ]
    prediction = filters.identify("text")
    threshold_map = map_from_arrays(lit(list(filters.languages)), lit(thresholds))
    return docs.filter(prediction["score"] >= threshold_map[prediction["lang"]])


def _bloom_slots(grams: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """Yield the slot indices for each hash function, by double hashing with the two halves of each n-gram's hash."""
    stride = grams >> 32 | 1
    return (
        (grams + step * stride & n_slots - 1).view(np.int64)
        for step in range(_N_HASHES)
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and the hash of every character n-gram."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " ")
    letters = pc.binary_join_element_wise("", letters, "", " ")
    code_points = np.frombuffer(
        "".join(letters.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    char_to_word = np.repeat(np.arange(len(words)), pc.utf8_length(letters).to_numpy())
    is_letter = code_points != ord(" ")

    hashes = splitmix64_mix(code_points.astype(np.uint64))
    valid = is_letter
    word_indices = [char_to_word[valid]]
    grams = [hashes[valid]]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = splitmix64_mix(hashes[:-1] + code_points[offset:])
        # Only the first and last characters of an n-gram may be spaces.
        valid = (
            is_letter[:-1] | is_letter[1:]
            if offset == 1
            else valid[:-1] & is_letter[offset - 1 : -1]
        )
        word_indices.append(char_to_word[:-offset][valid])
        grams.append(hashes[valid])
    return np.concatenate(word_indices), np.concatenate(grams)


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slice_by_bytes(texts):
                if partial_counts := list(
                    _partial_ngram_counts(Words.split(texts[chunk]))
                ):
                    counts = _sum_by_ngram(pa.concat_tables(partial_counts))
                    yield from counts.add_column(
                        0, "lang", pa.repeat(lang, len(counts))
                    ).to_batches()


def _partial_ngram_counts(words: Words) -> Iterator[pa.Table]:
    doc_freqs = np.bincount(words.once_per_text()[1]).astype(float)
    for chunk in slice_by_bytes(words.distinct, _WORD_BATCH_BYTES):
        word_indices, grams = _hash_ngrams(words.distinct[chunk])
        yield _sum_by_ngram(
            pa.table(
                {"gram": grams.view(np.int64), "n": doc_freqs[chunk][word_indices]}
            )
        )


def _sum_by_ngram(counts: pa.Table) -> pa.Table:
    return (
        counts.group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
        .rename_columns(["gram", "n"])
    )
