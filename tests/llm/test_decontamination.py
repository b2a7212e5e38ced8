import random

import pytest
import regex

from tests.llm.texts import sort_rows, make_edge_case_rows, generate_text, table
from tests.support.compare import assert_matches_sql
from warpweft.llm import queries, queries_sql
from warpweft.llm.decontamination import drop_contaminated, find_contamination

ITEM_SCHEMA = "item_id long, text string"
BOILERPLATE_PREFIX = "which of the following statements is true"
ITEMS = [
    (length, f"{BOILERPLATE_PREFIX} {generate_text(length, length)}")
    for length in (2, 7, 13, 14, 30, 61, 200)
]
ITEMS += [
    (300, "Exactly three, words"),
    (301, None),
    (302, "..."),
    (None, generate_text("no id", 12)),
]
ITEMS += [ITEMS[1], (7, "A b C d")]


def make_contaminated_rows():
    """Build short and very long documents that contain complete, truncated and edited benchmark items."""
    rng = random.Random(3)
    rows = [
        (999, f"{generate_text('long', 30_000)} {ITEMS[2][1].upper()}!"),
        (None, ITEMS[3][1]),
    ]
    for i in range(120):
        item_words = rng.choice(ITEMS[:7])[1].split()
        item_words = item_words[
            : rng.randint(len(item_words) * 2 // 3, len(item_words))
        ]
        if i % 2:
            item_words[rng.randrange(len(item_words))] = "changed"
        rows.append(
            (
                1_000 + i // 2,
                f"{generate_text(-i, i % 7)} {', '.join(item_words)} {BOILERPLATE_PREFIX}",
            )
        )
    return rows + rows[-20:] + make_edge_case_rows()


def reference_contamination(docs, items, threshold):
    def get_shingles(text, width):
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        width = width or min(5, len(tokens))
        return set(zip(*(tokens[offset:] for offset in range(width))))

    matches = []
    for doc_id, text in set(docs):
        doc_shingles = set().union(*(get_shingles(text, width) for width in (3, 4, 5)))
        item_shingles = (
            (item_id, get_shingles(item, 0)) for item_id, item in set(items)
        )
        containments = (
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
            if shingles
        )
        matches += [
            (doc_id, item_id, containment, text)
            for item_id, containment in containments
            if containment >= threshold
        ]
    return matches


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_find_contamination_matches_brute_force(spark, threshold, request):
    if threshold < 0.8:
        request.getfixturevalue("no_broadcast")
    docs = table(spark, make_contaminated_rows())
    items = table(spark, ITEMS, ITEM_SCHEMA)
    result_df = find_contamination(docs, items, min_containment=threshold)
    expected = [
        match[:3]
        for match in reference_contamination(make_contaminated_rows(), ITEMS, threshold)
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert {threshold, 1.0} < {containment for _, _, containment in expected}


def test_drops_only_contaminated_rows(spark):
    docs = table(spark, make_contaminated_rows())
    clean_df = drop_contaminated(docs, table(spark, ITEMS, ITEM_SCHEMA))
    contaminated = {
        (doc_id, text)
        for doc_id, _, _, text in reference_contamination(
            make_contaminated_rows(), ITEMS, 0.8
        )
    }
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        r for r in make_contaminated_rows() if r not in contaminated
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], ITEMS), (ITEMS, [])], ids=["no documents", "no items"]
)
def test_empty_tables(spark, docs, items):
    assert find_contamination(
        table(spark, docs), table(spark, items, ITEM_SCHEMA)
    ).isEmpty()


def test_query_matches_sql(spark, sample_tables):
    assert_matches_sql(
        queries.benchmark_leaks(spark, sample_tables),
        queries_sql.BENCHMARK_CONTAINMENT,
        sample_tables,
    )
