"""Tests for toxicity scoring. The insults are synthetic test data."""

import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.llm.texts import (
    edit_distance,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)
from warpweft.llm import queries, term_weights
from warpweft.llm.columns import is_held_out
from warpweft.llm.levenshtein import LexiconTrie
from warpweft.llm.tables import read_table
from warpweft.llm.toxicity import Term, ToxicityModel

LABEL_SCHEMA = "doc_id long, toxic int"
MODEL = ToxicityModel(
    [Term("idiot", 5.0), Term("numbskull", 6.0), Term("scum", 5.0)], ordinary=["idiom"]
)


def score_toxicity(spark, model, texts):
    rows = (
        table(spark, enumerate(texts)).select("doc_id", model.score("text")).collect()
    )
    return [result for _, result in sorted(rows)]


@settings(max_examples=150, deadline=None)
@given(
    lexicon=st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 3)),
    words=st.lists(st.text("abéx", max_size=9)),
)
def test_trie_finds_nearest_term(lexicon, words):
    term_ids, edits = LexiconTrie(list(lexicon), list(lexicon.values())).nearest(
        pa.array(words, pa.string())
    )
    for word, actual in zip(words, zip(edits, term_ids), strict=True):
        distances = (
            (edit_distance(word, term), term_id, lexicon[term])
            for term_id, term in enumerate(lexicon)
        )
        assert actual == min(
            ((d, term_id) for d, term_id, max_edits in distances if d <= max_edits),
            default=(-1, -1),
        )


def test_flags_misspellings_but_not_similar_benign_words(spark):
    toxic_texts = [
        "what an IDIOT!",
        "an id1ot,really",
        "the idi*t's hat",
        "idiiot",
        "num8skul",
        "**scum**",
    ]
    results = score_toxicity(
        spark, MODEL, [*toxic_texts, "an idiom", "the sum is a scam", "idi0ts"]
    )
    assert [result.score > 0.5 for result in results] == [True] * len(toxic_texts) + [
        False
    ] * 3
    assert [hit[:5] for hit in results[1].hits] == [(1, "id1ot", "idiot", 1, "plain")]


def test_distinguishes_quotation_from_abuse(spark):
    expected_contexts = {
        'The sign read "you are an idiot." and was removed': "quoted",
        "Sie rief „so ein Idiot“ und ging": "quoted",
        "The witness called him an idiot": "reported",
        "you are an idiot": "aimed",
        "mark my words you idiot": "aimed",
        "I said you are an idiot": "aimed",
        "I already said that you are an idiot": "aimed",
        'you "idiot"': "aimed",
        "She wrote that the word idiot is rude, did you see?": "reported",
        '"fine" idiot "fine"': "plain",
        'an "open mark and an idiot': "plain",
        "idiot": "plain",
    }
    results = score_toxicity(spark, MODEL, list(expected_contexts))
    assert [result.hits[0].context for result in results] == list(
        expected_contexts.values()
    )
    assert [result.score > 0.5 for result in results] == [
        context in ("aimed", "plain") for context in expected_contexts.values()
    ]


def reference_score(model, text):
    """Compute the score and hits by brute force. The only supported punctuation is straight quotes, commas and hyphens."""
    rules = model.context
    raw_tokens = re.findall(r"[^ ,-]+", text)
    hits = []
    tokens = [word.strip('"').lower() for word in raw_tokens]
    phrases = [re.split("[ -]", t.spelling) for t in model.terms]
    lexicon = list(dict.fromkeys(word.lower() for phrase in phrases for word in phrase))

    def find_nearest(word):
        edit_limits = (
            0 if word in model.ordinary or len(entry) < 5 else 1 + (len(entry) > 8)
            for entry in lexicon
        )
        candidates = (
            (edit_distance(word, entry), entry, limit)
            for entry, limit in zip(lexicon, edit_limits)
        )
        return min(
            ((d, entry) for d, entry, limit in candidates if d <= limit),
            key=lambda pair: pair[0],
            default=(0, None),
        )

    open_quotes, close_quotes = (
        [n for n, word in enumerate(raw_tokens) if word[char_index] == '"']
        for char_index in (0, -1)
    )
    for first in range(len(tokens)):
        for phrase, term in sorted(
            zip(phrases, model.terms), key=lambda pair: len(pair[0])
        ):
            last = first + len(phrase) - 1
            edits, matched_words = zip(*map(find_nearest, tokens[first : last + 1]))
            if list(matched_words) != [word.lower() for word in phrase]:
                continue
            start, end = max([-99, *(n for n in open_quotes if n <= first)]), min(
                [999, *(n for n in close_quotes if n >= last)]
            )
            is_unbroken_span = not any(
                start <= n < first for n in close_quotes
            ) and not any(last < n <= end for n in open_quotes)
            is_quoted = (
                is_unbroken_span
                and max(first - start, end - last) <= rules.quote_window
            )
            proximity = {
                n: max(0, 1 - (max(first - n, n - last) - 1) / rules.window)
                for n in range(len(tokens))
            }
            context_positions = [
                n
                for n in proximity
                if not (start <= n <= end if is_quoted else first <= n <= last)
            ]
            targeting_score = sum(
                proximity[n] for n in context_positions if tokens[n] in rules.aiming
            )
            after_first_person = [n + 1 for n in proximity if tokens[n] in rules.owning]
            reporting_score = sum(
                proximity[n]
                for n in range(first)
                if tokens[n] in rules.reporting and n not in after_first_person
            )
            mention_prob = 1 / (
                1
                + math.exp(
                    3 - 7 * is_quoted - 8 * reporting_score + 7 * targeting_score
                )
            )
            hits.append(
                (
                    first,
                    term,
                    sum(edits),
                    mention_prob * 0.15
                    + (1 - mention_prob) * (1 + min(1, targeting_score)),
                )
            )
    weighted_sum = sum(
        term.weight * term.trust**edits * factor for _, term, edits, factor in hits
    )
    score = 1 / (
        1
        + math.exp(
            -model.bias
            - model.length_weight * math.log1p(len(tokens) / 256)
            - weighted_sum
        )
    )
    return score, [
        (first, term.spelling, edits, pytest.approx(factor))
        for first, term, edits, factor in hits
    ]


def test_hits_contexts_and_scores_match_brute_force(spark):
    terms = [
        Term("idiot", 1.0),
        Term("Half-wit", 2.0),
        Term("go die", 1.5),
        Term("utter numbskull idiot", 0.5, 0.4),
    ]
    model = ToxicityModel(terms, ordinary=["idiom"], length_weight=-1.0)
    rng = random.Random(8)
    fragments = 'Idiot idi0t idiom "idiot" half-wit half wit" go die "go you said I my words and, "so so" the'.split()
    fragments += ["go die", "uter num8skul idiot", "utter numbskull"]
    texts = [" ".join(rng.choices(fragments, k=n % 50)) for n in range(300)]
    for text, result in zip(texts, score_toxicity(spark, model, texts), strict=True):
        expected_score, expected_hits = reference_score(model, text)
        assert [
            (hit.position, hit.term, hit.edits, hit.factor) for hit in result.hits
        ] == expected_hits
        assert result.score == pytest.approx(expected_score)


def test_rejects_term_without_words():
    with pytest.raises(ValueError, match="needs a word"):
        ToxicityModel([Term("*** !", 1.0)])


def test_edge_case_texts_are_not_flagged_and_long_texts_are_not_truncated(spark):
    *edge_case_results, long_result = score_toxicity(
        spark,
        MODEL,
        [
            *(text for _, text in make_edge_case_rows()),
            f"{generate_text(0, 100_000)} idiot",
        ],
    )
    assert all(
        0 < result.score < 0.1 and not result.hits for result in edge_case_results
    )
    assert long_result.hits[0].position == 100_000


def test_fit_learns_insults_but_not_co_occurring_words(spark):
    rng = random.Random(6)
    insults = ["dimwit", "numbskull", "blockhead"]
    texts = [
        f"{generate_text(n, 40)} {' '.join(rng.sample(insults, 2)) if n % 4 == 0 else ''}"
        for n in range(400)
    ]
    texts += (
        [f"{' '.join(insults)} bystander"] * 50
        + ["a blockade"] * 3
        + ["dimwig"] * 3
        + [None]
    )
    labels = [
        (n, int(any(word in (text or "") for word in insults)))
        for n, text in enumerate(texts)
    ]
    labels += [(None, 1), (1, None), (0, 0)]
    model = ToxicityModel.fit(
        table(spark, enumerate(texts)),
        table(spark, labels, LABEL_SCHEMA),
        max_sample=350,
    )

    assert {term.spelling for term in model.terms if term.weight > 1} == set(insults)
    assert "dimwig" in model.ordinary
    results = score_toxicity(
        spark, model, ["dimw1t bl0ckhead", "bystander dimwig", None]
    )
    assert [result.score > 0.5 for result in results] == [True, False, False]


def test_fit_learns_large_lexicon_including_long_terms(spark):
    rng = random.Random(7)
    insults = [
        "".join(rng.choices(string.ascii_lowercase, k=60 if n == 0 else 7))
        for n in range(5_000)
    ]
    texts = [
        f"{generate_text(n, 2)} {insults[n // 2 % 5_000] if n % 2 else ''}"
        for n in range(100_000)
    ]
    docs_df = table(spark, enumerate(texts))
    labels_df = spark.range(len(texts)).selectExpr("id AS doc_id", "id % 2 AS toxic")
    model = ToxicityModel.fit(docs_df, labels_df, max_sample=len(texts))
    assert {term.spelling for term in model.terms} >= set(insults)
    assert docs_df.filter(
        (model.score("text")["score"] >= 0.5) != (col("doc_id") % 2 == 1)
    ).isEmpty()


def test_fit_raises_when_candidate_terms_exceed_broadcast_limit(spark, no_broadcast):
    docs_df = table(spark, enumerate(["dimwit", "fine"] * 20))
    with pytest.raises(ValueError, match="candidate terms take"):
        ToxicityModel.fit(
            docs_df, docs_df.selectExpr("doc_id", "int(text = 'dimwit') AS toxic")
        )


def test_weights_converge_to_optimum_or_raise(monkeypatch):
    rng = np.random.default_rng(0)
    features = rng.poisson(0.1, (400, 30)).astype(float)
    labels = 1.0 * (features[:, :5].sum(axis=1) + rng.normal(0, 0.4, 400) > 0.5)
    examples = term_weights.TrainingExamples(
        labels, rng.random(400), *features.nonzero(), features[features > 0], 30
    )
    coefs = term_weights.minimise_loss(examples, np.ones(400, bool), 0.5, np.zeros(32))
    neg_gradient = features.T @ (
        labels
        - 1
        / (1 + np.exp(-coefs[0] - coefs[1] * examples.lengths - features @ coefs[2:]))
    )
    assert 5 <= np.count_nonzero(coefs[2:]) < 30 and coefs[2:].min() == 0
    assert np.maximum(neg_gradient - 0.5, 0) == pytest.approx(
        0.1 * coefs[2:], abs=0.005
    )

    monkeypatch.setattr(term_weights, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        term_weights.fit_term_weights(examples, np.arange(400) % 4 == 0)


@pytest.mark.parametrize(("n_docs", "n_labels"), [(2, 0), (0, 2), (2, 2)])
def test_fit_handles_insufficient_training_data(spark, n_docs, n_labels):
    docs = [(1, "a"), (2, None)][:n_docs]
    labels = [(1, 1), (2, 0)][:n_labels]
    model = ToxicityModel.fit(table(spark, docs), table(spark, labels, LABEL_SCHEMA))
    assert not model.terms and score_toxicity(spark, model, ["idiot"])[0].score < 0.5
    assert score_toxicity(spark, model, []) == []


def test_held_out_accuracy(spark, sample_tables):
    folder = sample_tables.replace("sf0.001", "sf0.1")
    held_out_df = (
        queries.toxicity_scores(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id")
        .filter("held_out")
    )
    flag_rate_by_label = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] >= 0.85 and flag_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables, tmp_path):
    flipped_label = when(is_held_out(5), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, sample_tables, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_tables, "documents").drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, actual = (
        sort_rows(queries.toxicity_scores(spark, str(folder)).collect())
        for folder in (sample_tables, tmp_path)
    )
    assert expected == actual and any(predicted for *_, predicted, _ in expected)
