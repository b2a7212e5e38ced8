import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    table,
    words,
)
from warpweft.llm import queries
from warpweft.llm.backoff_automaton import BackoffAutomaton, NGrams, Smoothing
from warpweft.llm.batches import unique_with_inverse
from warpweft.llm.language_model import score_texts


def reference_scores(rows, order):
    """Compute ``(doc_id, trained, n_tokens, n_known, unigram_score, score, train_tokens)`` by the recursive formula."""
    padded_docs = [("", *words(ascii_lower(text)), "") for _, _, text in rows]
    grams_per_doc = [
        [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]
        for tokens in padded_docs
    ]
    counts = Counter(
        gram[start:]
        for row, grams in zip(rows, grams_per_doc)
        if row[1]
        for gram in grams
        for start in range(len(gram))
    )
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / smoothed_total
        backoff_mass = 4 * max(counts[gram[:-1]], 1) ** 0.75
        return (counts[gram] + backoff_mass * probability(gram[1:])) / (
            counts[gram[:-1]] + backoff_mass
        )

    def compute_metrics(grams):
        scores = (
            math.fsum(math.log10(probability(gram[-n:])) for gram in grams)
            for n in (1, order)
        )
        return (
            len(grams),
            sum(counts[gram[-1:]] > 0 for gram in grams),
            *scores,
            sum(unigram_counts),
        )

    return [
        (*row[:2], *compute_metrics(grams)) for row, grams in zip(rows, grams_per_doc)
    ]


def assert_scores_close(actual, expected):
    def to_sorted_array(rows):
        return np.array(
            sorted([-1 if value is None else value for value in row] for row in rows),
            float,
        )

    np.testing.assert_allclose(
        to_sorted_array(actual), to_sorted_array(expected), rtol=1e-10, atol=1e-10
    )


@pytest.mark.parametrize(("order", "team_size"), [(1, 256), (2, 3), (4, 256)])
def test_scores_match_reference_regardless_of_partitioning(spark, order, team_size):
    rows = make_edge_case_rows() + [
        (200 + seed, generate_text(seed % 30, 90)) for seed in range(40)
    ]
    is_train = col("doc_id") % 3 != 0
    scores_df = score_texts(
        table(spark, rows),
        is_train,
        order=order,
        block_bytes=1_500,
        team_size=team_size,
    )
    assert_scores_close(
        scores_df.collect(),
        reference_scores([(i, bool(i and i % 3), text) for i, text in rows], order),
    )


def test_handles_empty_training_set_blank_texts_and_empty_input(spark):
    assert_scores_close(
        score_texts(table(spark, [(1, "a b")]), lit(False)).collect(),
        [(1, False, 3, 0, 0, 0, 0)],
    )
    assert_scores_close(
        score_texts(table(spark, [(1, None)]), lit(True)).collect(),
        reference_scores([(1, True, None)], 3),
    )
    assert score_texts(table(spark, []), lit(True)).isEmpty()


def test_probabilities_sum_to_one_in_every_state():
    # N-grams of the text "a a b", where 0 is the end-of-text token and 3 is an out-of-vocabulary word.
    ngrams_by_order = [
        NGrams(*np.array([[0, 0, 0, 0], [0, 1, 2, 3], [0, 0, 0, 0]])),
        NGrams(*np.array([[0, 1, 1, 2], [1, 1, 2, 0], [1, 1, 2, 0]])),
        NGrams(*np.array([[0, 1, 2], [1, 2, 0], [1, 2, 3]])),
    ]
    counts = [np.array([1, 2, 1, 0]), np.ones(4), np.ones(3)]
    automaton = BackoffAutomaton(
        ngrams_by_order, counts, Smoothing().unigram(counts[0], 4, 3), Smoothing()
    )
    # The last context ("b", end-of-text) is unreachable because the end-of-text token starts the next text.
    for state in range(8):
        _, log_probs = automaton.step(np.full(4, state), np.arange(4))
        assert (10**log_probs).sum() == pytest.approx(1)


def test_query_matches_reference_and_beats_unigram_baseline(spark, sample_tables):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    rows = [
        (doc["doc_id"], zlib.crc32(str(doc["doc_id"]).encode()) % 10 != 0, doc["text"])
        for doc in docs
    ]
    columns = (
        "doc_id",
        "NOT held_out",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "train_tokens",
    )
    scores = (
        queries.language_model_scores(spark, sample_tables)
        .selectExpr(*columns)
        .collect()
    )
    assert_scores_close(scores, reference_scores(rows, 3))
    assert sum(row.score - row.base_score for row in scores if not row[1]) > 0


@given(st.lists(st.integers(0, 9)), st.sampled_from([0, 2**56, 2**64 - 10]))
def test_unique_with_inverse_distinguishes_keys_differing_in_low_bits(offsets, base):
    keys = np.array([base + offset for offset in offsets], np.uint64)
    assert all(map(np.array_equal, unique_with_inverse(keys), np.unique_inverse(keys)))
