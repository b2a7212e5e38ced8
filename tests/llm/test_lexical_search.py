import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support.compare import assert_matches_sql, get_physical_plan
from warpweft.llm import queries, queries_sql
from warpweft.llm.lexical_search import SearchSettings, group_identical_bags, search

ITEM_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_search(docs, items, settings):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(bag) for _, bag in bags)
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)

    def bm25_score(bag, query_terms):
        length_norm = 100 - settings.b + settings.b * bag.total() * n_docs // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[t] * (10**9 * bag[t] // (1000 * bag[t] + settings.k1 * length_norm))
            for t in query_terms
            if t in bag
        )

    for item_id, text in set(items):
        hits = [
            (doc_id, score)
            for doc_id, bag in bags
            if (score := bm25_score(bag, terms(text))) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(hits[: settings.top], 1)
        )


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(top=3, k1=0, b=0),
        SearchSettings(top=1, b=100, block_bytes=4_000),
    ],
)
def test_edge_cases_duplicates_and_ties_match_brute_force(spark, settings):
    rng = random.Random(3)
    docs = make_edge_case_rows() + [
        (n, " ".join(rng.choices(["Ka", "ki,", "ku_", "mo", "É"], k=n % 7)))
        for n in range(200, 500)
    ]
    # Two groups with tied scores and interleaved ids, made of near duplicates that differ only in non-query terms.
    docs += [
        (1_000 - n, f"{'left' if n % 2 else 'right'} unasked{n}") for n in range(60)
    ]
    docs += [(None, "left x"), (None, "right x"), (2**62, "one")]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "ka KA ka mo"),
        (50, "ka KA ka mo"),
        (50, "É ku"),
        (None, "left right"),
    ]
    items += [(60, generate_text("item", 500)), (61, "é absent")]
    result_df = search(
        table(spark, docs).selectExpr("*", "0 AS bag", "0 AS m"),
        table(spark, items, ITEM_SCHEMA),
        settings,
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_search(docs, items, settings)
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs = table(spark, [(n, "all" if n else "all rare") for n in range(600)])
    result_df = search(docs, table(spark, [(1, "all"), (2, "rare all")], ITEM_SCHEMA))
    assert [tuple(row[:3]) for row in result_df.collect()] == [(2, 1, 0)]


def test_grouping_handles_hash_collisions_and_limits_rows_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda bag, length_norm: length(bag))
    rows = [(n, b"one", 100) for n in range(90)] + [
        (95, b"one", 99),
        (None, b"two", 100),
        (96, b"two", 100),
    ]
    groups_df = group_identical_bags(
        table(spark, rows, "doc_id long, bag binary, m long"), 3
    )
    assert sort_rows(groups_df.collect()) == sort_rows(
        [
            (b"one", 100, 0, [0, 1, 2]),
            (b"one", 99, 95, [95]),
            (b"two", 100, 96, [96, None]),
        ]
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(groups_df))


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a"), (2, None)])],
)
def test_empty_or_null_input_returns_no_hits(spark, docs, items):
    assert search(table(spark, docs), table(spark, items, ITEM_SCHEMA)).isEmpty()


def test_query_matches_sql(spark, sample_tables):
    result_df = queries.benchmark_neighbours(spark, sample_tables)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_NEIGHBOURS, sample_tables)
