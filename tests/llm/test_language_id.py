import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.texts import (
    SYLLABLES,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)
from warpweft.llm import queries
from warpweft.llm.columns import is_held_out
from warpweft.llm.language_id import LanguageBloomFilters, filter_known_languages
from warpweft.llm.tables import read_table

SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 200, lang), lang) for lang in SYLLABLES for seed in range(10)
]


def identify_languages(spark, filters, texts):
    rows = (
        table(spark, enumerate(texts))
        .select("doc_id", filters.identify("text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


@pytest.fixture(scope="module")
def filters(spark):
    edge_case_rows = [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        (generate_text("unlabelled", 50), None),
        TRAINING_ROWS[0],
    ]
    return LanguageBloomFilters.fit(
        table(spark, TRAINING_ROWS + edge_case_rows, SCHEMA)
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, filters):
    texts = [generate_text("new", 8, lang).upper() for lang in SYLLABLES] + [
        f"{generate_text(1, 300, 'bb')} {generate_text(2, 2_000, 'cc')}"
    ]
    predictions = identify_languages(spark, filters, [*texts, "中文 没有空格"])
    assert filters.languages == ("aa", "bb", "cc")
    assert [lang for lang, _ in predictions[:-1]] == ["aa", "bb", "cc", "cc"]
    assert (
        min(score for _, score in predictions[:-1]) > 0.7 and predictions[-1][1] < 0.2
    )


def extract_char_ngrams(text):
    padded = [f" {word} " for word in set(text.split())]
    return [
        word[n:][:size]
        for word in padded
        for size in range(1, 5)
        for n in range(len(word) - size + 1)
    ]


@pytest.mark.parametrize(("slots_per_gram", "error"), [(2_000, 1e-6), (4, 0.15)])
def test_bloom_filters_match_exact_ngram_sets(spark, slots_per_gram, error):
    counts = defaultdict(Counter)
    for text, lang in TRAINING_ROWS:
        counts[lang].update(gram for gram in extract_char_ngrams(text) if gram != " ")
    rates = {
        lang: Counter(
            {gram: n / lang_counts.total() for gram, n in lang_counts.items()}
        )
        for lang, lang_counts in counts.items()
    }
    max_rates = rates["aa"] | rates["bb"] | rates["cc"]
    profiles = {
        lang: {g for g in lang_rates if lang_rates[g] >= max(2e-4, max_rates[g] / 4)}
        for lang, lang_rates in rates.items()
    }

    texts = [
        f"{generate_text(n, 40, a)} {generate_text(n, n, b)}"
        for a in SYLLABLES
        for b in SYLLABLES
        for n in (1, 5)
    ]
    filters = LanguageBloomFilters.fit(
        table(spark, TRAINING_ROWS, SCHEMA),
        min_rate=2e-4,
        slots_per_gram=slots_per_gram,
    )
    for text, prediction in zip(
        texts, identify_languages(spark, filters, texts), strict=True
    ):
        grams = [gram for gram in extract_char_ngrams(text) if gram != " "]
        hit_rate, lang = max(
            (np.mean([gram in profile for gram in grams]), lang)
            for lang, profile in profiles.items()
        )
        assert prediction == (lang, pytest.approx(hit_rate, abs=error))


def test_language_is_undetermined_iff_text_has_no_letters(spark, filters):
    texts = [text for _, text in make_edge_case_rows()] + ["́ ½"]
    for text, (lang, score) in zip(
        texts, identify_languages(spark, filters, texts), strict=True
    ):
        assert (
            lang in filters.languages
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )
        assert 0 <= score <= 1


def test_saturated_filter_false_positives_do_not_bias_prediction(spark, filters):
    noise = np.random.default_rng(0).random(filters.slots.shape) < 0.93
    saturated_filters = LanguageBloomFilters(
        filters.languages, filters.slots | noise.astype(np.uint8)
    )
    [(lang, score)] = identify_languages(
        spark,
        saturated_filters,
        [f"{generate_text(1, 400, 'bb')} {generate_text(2, 400, 'cc')}"],
    )
    assert lang == "bb" and score < saturated_filters.false_positive_rates[0]


def test_handles_more_than_eight_languages_and_ties(spark):
    rows = [(letter * 5, f"l{letter}") for letter in "abcdefghijk"] + [
        ("kkkkk", "twin")
    ]
    filters = LanguageBloomFilters.fit(table(spark, rows, SCHEMA))
    assert [
        lang
        for lang, _ in identify_languages(spark, filters, ["aaaaa", "jjjjj", "kkkkk"])
    ] == ["la", "lj", "lk"]


def test_empty_training_set(spark):
    filters = LanguageBloomFilters.fit(table(spark, [], SCHEMA))
    assert identify_languages(spark, filters, ["text", None]) == [("und", 0)] * 2
    assert identify_languages(spark, filters, []) == []


def test_held_out_accuracy(spark, sample_tables):
    docs = read_table(spark, sample_tables, "documents")
    joined_df = queries.language_predictions(spark, sample_tables).join(docs, "doc_id")
    assert (
        joined_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.95
    )


def test_held_out_labels_do_not_affect_predictions(spark, sample_tables, tmp_path):
    docs = read_table(spark, sample_tables, "documents")
    relabelled_df = docs.withColumn(
        "lang", when(is_held_out(5), "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected, actual = (
        queries.language_predictions(spark, str(path)).collect()
        for path in (sample_tables, tmp_path)
    )
    assert sort_rows(expected) == sort_rows(actual)


def test_drops_unknown_language_in_known_script(spark):
    """The synthetic unknown language shares its letters with a trained one, so it scores above the minimum threshold."""
    rng = random.Random(1)
    syllables = "ak ik ot on ka mi ur".split()
    unknown_texts = [
        " ".join("".join(rng.choices(syllables, k=3)) for _ in range(80))
        for _ in range(20)
    ]
    known_rows = [
        (generate_text(seed, 80, lang), lang if seed % 2 else None)
        for lang in ("aa", "bb")
        for seed in range(100)
    ]
    docs = table(spark, known_rows + [(text, None) for text in unknown_texts], SCHEMA)
    assert filter_known_languages(docs, margin=1).count() == len(known_rows) + len(
        unknown_texts
    )
    assert sort_rows(
        filter_known_languages(docs).select("text", "lang").collect()
    ) == sort_rows(known_rows)


def test_learns_language_with_only_held_out_texts(spark):
    docs = table(
        spark, [(generate_text(seed, 30), "aa") for seed in range(60)], SCHEMA
    ).filter("pmod(xxhash64(text), 10) = 0")
    assert filter_known_languages(docs).count() == docs.count() > 0
