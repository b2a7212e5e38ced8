"""Toxicity scoring with a weighted lexicon, fuzzy matching and context rules that distinguish quotation from abuse.

Each occurrence of a term adds ``weight * trust ** edits * factor`` to a text's log-odds, where ``trust`` discounts
misspellings and ``factor`` depends on the context (:mod:`warpweft.llm.term_context`). The lexicon can be supplied
directly or learned from labels.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sqrt,
    xxhash64,
)

from warpweft.kernels import sum_by_cell
from warpweft.llm.batches import (
    ArrayFunction,
    to_list_array,
    batched_udf,
    lengths_to_offsets,
    slice_by_bytes,
)
from warpweft.llm.columns import sanitize_text
from warpweft.llm.term_context import CONTEXT_TYPES, ContextModel
from warpweft.llm.term_hits import TermMatcher, extract_normalized_words
from warpweft.llm.term_weights import (
    TrainingExamples,
    TermWeights,
    fit_term_weights,
    logistic,
)
from warpweft.operators.joins import BROADCAST_CONFIG_KEY, fits_broadcast, lookup_join
from warpweft.packing import Batches
from warpweft.storage import ScratchSpace, checkpoint

_HIT_SCHEMA = "position: long, word: string, term: string, edits: long, context: string, factor: double"
_COUNT_COLUMNS = "n_toxic", "n_clean", "n_sampled"
_TYPICAL_WORDS = 256
_PRIOR_TRUST = 0.8
_VALIDATION_FOLDS = 4
_ROW_BYTES, _FEATURE_BYTES = 48, 16

# Minimums for a candidate term: the number of toxic texts containing it, the z-score of that count relative to
# chance, and the ratio of its frequency in toxic texts to its frequency in clean texts.
_MIN_TOXIC_TEXTS = 2
_MIN_SURPRISE = 3.0
_MIN_ODDS = 3.0


class Term(NamedTuple):
    """A lexicon entry.

    ``spelling`` is a case-insensitive word or phrase. ``trust`` (0 to 1) scales the weight once per edit in a fuzzy match.
    """

    spelling: str
    weight: float
    trust: float = _PRIOR_TRUST


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier. ``ordinary`` is an allowlist of benign words spelled similarly to a term."""

    terms: Sequence[Term]
    ordinary: Collection[str] = ()
    bias: float = -3.0
    length_weight: float = 0.0
    context: ContextModel = ContextModel()

    def __post_init__(self) -> None:
        words, _, offsets = extract_normalized_words(
            pa.array([term.spelling for term in self.terms], pa.string())
        )
        if "" in words.to_pylist() or 0 in np.diff(offsets):
            raise ValueError(
                "every term needs a word, and each of its words a letter or a digit"
            )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_sample: int = 50_000,
        context: ContextModel = ContextModel(),
    ) -> ToxicityModel:
        """Fit a model on the ``docs`` that have a ``(doc_id, toxic)`` row in ``labels``.

        Document frequencies are computed over all labelled documents, and every word overrepresented in toxic texts
        becomes a candidate. Weights are fitted on a uniform sample of at most ``max_sample`` documents, a quarter of
        which is first held out to tune the regularization penalty. Words from clean texts that fuzzy-match a term are
        then added to ``ordinary``. Word lists are never truncated; exceeding the broadcast budget raises ``ValueError``.

        Null labels and ids are ignored, an id with conflicting labels is treated as toxic, and documents are not
        deduplicated. If either class is missing, as with empty input, the lexicon is empty.
        """
        doc_labels_df = (
            labels.filter("toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(expr("any(toxic = 1) AS toxic"))
        )
        labelled_df = lookup_join(
            docs.select("doc_id", sanitize_text("text").alias("text")),
            checkpoint(doc_labels_df),
            "doc_id",
        )
        with closing(ScratchSpace(docs.sparkSession, "toxicity")) as scratch:
            labelled_df = scratch.replace("labelled", labelled_df)
            n_texts, n_toxic = labelled_df.selectExpr(
                "count(*)", "count_if(toxic)"
            ).first()
            if not 0 < n_toxic < n_texts:
                return cls([], context=context)

            is_sampled = (pmod(xxhash64("doc_id"), lit(n_texts)) < max_sample).alias(
                "sampled"
            )
            counts_df = scratch.replace(
                "counts",
                _count_document_frequencies(
                    labelled_df.select("toxic", is_sampled, "text")
                ),
            )
            candidates = _select_candidate_terms(counts_df, n_toxic / n_texts)
            bias, length_weight, weights = _fit_candidate_weights(
                labelled_df.filter(is_sampled), candidates, context, max_sample
            )

            term_indices = sorted(
                np.flatnonzero(weights), key=lambda index: -weights[index]
            )
            spellings = [candidates[index] for index in term_indices]
            allowlist, trusts = _analyze_spelling_neighbours(
                counts_df, spellings, context
            )
        return cls(
            list(map(Term, spellings, weights[term_indices].tolist(), trusts)),
            allowlist,
            bias,
            length_weight,
            context,
        )

    def score(self, text: Column | str) -> Column:
        """Return ``struct(score, hits)``: the probability that the text is toxic, and each term match with its context.

        A word that fuzzy-matches several lexicon words resolves to the closest, with ties going to the first. A phrase
        and a term nested within it both count. Null or empty text has no hits and is scored by the bias alone.
        """
        return batched_udf(
            "toxicity", self._scorer, f"score double, hits array<struct<{_HIT_SCHEMA}>>"
        )(sanitize_text(text))

    def _scorer(self) -> ArrayFunction:
        spellings = [term.spelling for term in self.terms]
        weights, trusts = (
            np.array([(term.weight, term.trust) for term in self.terms], float)
            .reshape(-1, 2)
            .T
        )
        matcher = TermMatcher(spellings, self.context, self.ordinary)
        term_names = pa.array(spellings, pa.string())

        def score_batch(texts: pa.Array) -> pa.Array:
            hits, n_words = matcher(texts)
            hit_weights = (
                weights[hits.term]
                * trusts[hits.term] ** hits.edits
                * hits.contexts.factor
            )
            logits = (
                self.bias
                + self.length_weight * _length_feature(n_words)
                + np.bincount(hits.text, hit_weights, len(texts))
            )
            fields = {
                "position": hits.position,
                "word": hits.word,
                "term": term_names.take(hits.term),
                "edits": hits.edits,
            }
            fields |= {
                "context": pa.array(CONTEXT_TYPES).take(hits.contexts.kind),
                "factor": hits.contexts.factor,
            }
            hits_by_text = _group_by_text(
                pa.record_batch(fields).to_struct_array(), hits.text, texts
            )
            return pa.StructArray.from_arrays(
                [logistic(logits), hits_by_text], ["score", "hits"]
            )

        return score_batch


def _length_feature(n_words: np.ndarray) -> np.ndarray:
    return np.log1p(n_words / _TYPICAL_WORDS)


def _group_by_text(
    values: pa.Array | np.ndarray, text_indices: np.ndarray, texts: pa.Array
) -> pa.ListArray:
    return to_list_array(
        values, lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    )


def _collect_as_arrow(
    materialized_df: DataFrame, row_bytes: Column, description: str
) -> pa.Table:
    n_bytes = materialized_df.agg(F.sum(row_bytes + _ROW_BYTES)).first()[0] or 0
    if not fits_broadcast(materialized_df.sparkSession, n_bytes):
        raise ValueError(
            f"{description} take {n_bytes} bytes; lower max_sample or raise {BROADCAST_CONFIG_KEY}"
        )
    return materialized_df.toArrow()


def _collect_sorted_words(materialized_df: DataFrame, description: str) -> list[str]:
    return sorted(
        _collect_as_arrow(
            materialized_df.select("word"), octet_length("word"), description
        )["word"].to_pylist()
    )


def _count_document_frequencies(labelled_df: DataFrame) -> DataFrame:
    """Count the toxic, clean and sampled toxic texts that contain each word."""

    def count_partition(batches: Batches) -> Batches:
        for *flags, texts in batches:
            for row_slice in slice_by_bytes(texts):
                words = extract_normalized_words(texts[row_slice])
                text_indices, codes = words.once_per_text()
                is_toxic, is_sampled = (
                    flag[row_slice].to_numpy(zero_copy_only=False)[text_indices]
                    for flag in flags
                )
                masks = is_toxic, ~is_toxic, is_toxic & is_sampled
                counts = [
                    np.bincount(codes[mask], minlength=len(words.distinct))
                    for mask in masks
                ]
                yield pa.record_batch(
                    [words.distinct, *counts], ["word", *_COUNT_COLUMNS]
                )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition,
        ", ".join(["word string", *(f"{name} long" for name in _COUNT_COLUMNS)]),
    )
    return partial_counts_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _select_candidate_terms(counts_df: DataFrame, toxic_fraction: float) -> list[str]:
    """Return the words that are significantly overrepresented in toxic texts.

    Words absent from the sampled toxic texts could not receive a weight and are excluded, which bounds the result by
    the sample's vocabulary.
    """
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    expected = (n_toxic + n_clean) * toxic_fraction
    z_score = (n_toxic - expected) / sqrt(expected * (1 - toxic_fraction))
    is_overrepresented = n_toxic / toxic_fraction >= _MIN_ODDS * n_clean / (
        1 - toxic_fraction
    )
    candidates_df = counts_df.filter(
        (n_toxic >= _MIN_TOXIC_TEXTS) & (z_score >= _MIN_SURPRISE) & is_overrepresented
    )
    return _collect_sorted_words(
        candidates_df.filter("word != '' AND n_sampled > 0"), "the candidate terms"
    )


def _fit_candidate_weights(
    sample_df: DataFrame, candidates: list[str], context: ContextModel, max_sample: int
) -> TermWeights:
    """Fit the candidate weights on the driver, collecting per-text feature sums rather than the texts themselves.

    The validation split is based on a hash of the text, so duplicates always fall in the same fold.
    """

    def build_extractor() -> ArrayFunction:
        matcher = TermMatcher(candidates, context, misspellings=False)
        n_terms = max(1, len(candidates))

        def extract_features(texts: pa.Array) -> pa.Array:
            hits, n_words = matcher(texts)
            flat_indices, sums = sum_by_cell(
                hits.text * n_terms + hits.term,
                hits.contexts.factor,
                len(texts) * n_terms,
            )
            list_arrays = [
                _group_by_text(values, flat_indices // n_terms, texts)
                for values in (flat_indices % n_terms, sums)
            ]
            return pa.StructArray.from_arrays(
                [n_words, *list_arrays], ["n_words", "terms", "sums"]
            )

        return extract_features

    features_udf = batched_udf(
        "term_features",
        build_extractor,
        "n_words long, terms array<long>, sums array<double>",
    )
    features = checkpoint(
        sample_df.select(
            xxhash64("text").alias("digest"),
            "toxic",
            features_udf("text").alias("found"),
        )
    )
    features = features.limit(max_sample).selectExpr(
        "digest", "double(toxic) AS toxic", "found.*"
    )
    features = _collect_as_arrow(
        features, _FEATURE_BYTES * size("terms").cast("long"), "the sample's terms"
    )
    features = features.sort_by([("digest", "ascending"), ("toxic", "ascending")])

    digests, labels, n_words, terms, sums = (
        column.combine_chunks() for column in features
    )
    coo_arrays = (
        array.to_numpy()
        for array in (terms.value_parent_indices(), terms.flatten(), sums.flatten())
    )
    examples = TrainingExamples(
        labels.to_numpy(),
        _length_feature(n_words.to_numpy()),
        *coo_arrays,
        len(candidates),
    )
    return fit_term_weights(examples, digests.to_numpy() % _VALIDATION_FOLDS == 0)


def _analyze_spelling_neighbours(
    counts_df: DataFrame, spellings: list[str], context: ContextModel
) -> tuple[list[str], list[float]]:
    """Return the allowlist of benign words that fuzzy-match a term, and the estimated ``trust`` of each term.

    An unseen neighbour is either a misspelling or a benign word missing from the training data. The frequency of the
    latter is estimated with Good-Turing, from the neighbours that occur in exactly one clean text.
    """
    match_udf = batched_udf(
        "nearest_term",
        lambda: TermMatcher(spellings, context).match,
        "code int, edits byte",
    )
    matches_df = counts_df.select("*", inline(F.array(match_udf(col("word")))))
    neighbours_df = checkpoint(
        matches_df.filter("edits > 0").withColumn(
            "ordinary", expr("n_clean >= n_toxic")
        )
    )
    n_misspelled = expr("sum(IF(ordinary, 0, n_toxic))") + _PRIOR_TRUST
    n_benign = expr("count_if(n_clean = 1)") + (1 - _PRIOR_TRUST)
    trust_rows = (
        neighbours_df.groupBy("code")
        .agg(n_misspelled / (n_misspelled + n_benign))
        .collect()
    )

    words = extract_normalized_words(pa.array(spellings, pa.string())).distinct
    trust_by_word = {words[code].as_py(): trust for code, trust in trust_rows}
    allowlist = _collect_sorted_words(
        neighbours_df.filter("ordinary"), "the ordinary words"
    )
    return allowlist, [
        trust_by_word.get(spelling, _PRIOR_TRUST) for spelling in spellings
    ]
