import random
import re
import time

import pytest

from tests.llm.texts import (
    ascii_lower,
    edit_distance,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support.compare import assert_matches_sql
from warpweft.llm import queries, queries_sql
from warpweft.llm.license_templates import (
    BASE_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    OTHER_NAME_TEMPLATES,
    LicenseTemplate,
)
from warpweft.llm.licenses import scan_licenses


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_finds_every_occurrence_of_license_names(spark, either_budget):
    rng = random.Random(5)
    templates = BASE_NAME_TEMPLATES + OTHER_NAME_TEMPLATES
    fragments = [
        "MIT",
        "license",
        "License,",
        "apache-",
        "general public",
        "lesser",
        "mİt",
        "licensé",
        "CC_BY",
        "nc\n",
    ]
    rows = make_edge_case_rows() + [
        (n % 90 or None, " ".join(rng.choices(fragments, k=n % 40))) for n in range(200)
    ]
    rows += [(7, "mit license " * 2_000)] * 2

    expected = []
    for doc_id, text in rows:
        tokens = words(text)
        occurrences = [
            (start, start + len(phrase), template_id, templates[template_id].label, 1.0)
            for template_id, phrase in enumerate(
                words(template.text) for template in templates
            )
            for start in range(len(tokens))
            if tokens[start : start + len(phrase)] == phrase
        ]
        expected.append((doc_id, len(tokens), sorted(occurrences)))
    actual = scan_licenses(table(spark, rows), templates).collect()
    assert sort_rows(
        (i, n_words, list(map(tuple, matches))) for i, n_words, matches in actual
    ) == sort_rows(expected)


def test_matches_edited_notices_but_not_reordered_ones(spark):
    rows, expected = [], {}
    for template_id, notice in enumerate(NOTICE_TEMPLATES):
        original = words(notice.text)
        # Synthetic edits: insert two words and delete one, so the votes are spread over three alignment diagonals.
        edited = [*original[:5], "kindly", "so", *original[5:-6], *original[-5:]]
        reordered = original[len(original) // 2 :] + original[: len(original) // 2]
        rows += [
            (
                template_id,
                " ".join([generate_text(template_id, 30), *edited, *original]),
            ),
            (100 + template_id, " ".join(reordered)),
        ]
        edited_end = 30 + len(edited)
        similarity = 1 - edit_distance(edited, original) / len(original)
        expected[template_id] = [
            (30, edited_end, template_id, notice.label, pytest.approx(similarity)),
            (edited_end, edited_end + len(original), template_id, notice.label, 1.0),
        ]
        expected[100 + template_id] = []
    actual = scan_licenses(table(spark, rows), NOTICE_TEMPLATES).collect()
    assert {row.doc_id: list(map(tuple, row.matches)) for row in actual} == expected


def test_fragments_between_two_notices_do_not_merge_matches(spark):
    # Two copies of a synthetic notice, separated by fragments of it that vote for every fourth diagonal between them.
    notice = [f"word{i}" for i in range(20)]
    fragments = [
        word for start in range(17, 0, -1) for word in notice[start : start + 3]
    ]
    docs = table(spark, [(1, " ".join(notice + fragments + notice))])
    [row] = scan_licenses(
        docs, [LicenseTemplate("own", " ".join(notice), 0.8)]
    ).collect()
    assert [(match.start, match.stop, match.similarity) for match in row.matches] == [
        (0, 20, 1.0),
        (71, 91, 1.0),
    ]


def reference_matches(tokens, template_id, template):
    """Compute the edit distance of every span, then keep the matching spans that have no better match nearby."""
    pattern = words(template.text)
    required = " ".join(["", *words(template.required), ""])
    max_edits = int(len(pattern) * (1 - template.min_similarity) + 1e-9)
    spans = []
    for start in range(len(tokens)):
        row = list(range(len(pattern) + 1))
        for size, token in enumerate(tokens[start:][: 2 * len(pattern)], 1):
            previous, row = row, [size]
            for n, word in enumerate(pattern):
                row.append(
                    min(previous[n] + (token != word), previous[n + 1] + 1, row[n] + 1)
                )
            if row[-1] <= max_edits and required in " ".join(
                ["", *tokens[start:][:size], ""]
            ):
                spans.append((row[-1], start, abs(size - len(pattern)), size))
    best_spans = [
        span
        for span in spans
        if span
        == min(other for other in spans if abs(other[1] - span[1]) <= 2 * max_edits)
    ]
    return [
        (start, start + size, template_id, template.label, 1 - edits / len(pattern))
        for edits, start, _, size in best_spans
    ]


def test_edited_notices_match_brute_force(spark):
    """Edits are random. The last template is synthetic, and deliberately repetitive with a high edit tolerance."""
    rng, rows, expected = random.Random(9), [], {}
    templates = [
        NOTICE_TEMPLATES[4],
        NOTICE_TEMPLATES[-1],
        LicenseTemplate("own", "to be or not to be or to be", 0.5),
    ]
    for doc_id in range(150):
        tokens = words(templates[doc_id % 3].text) * rng.choice([1, 1, 2])
        for _ in range(rng.randint(0, 8)):
            position = rng.choice(
                [0, len(tokens) - 1, *rng.choices(range(len(tokens)), k=3)]
            )
            tokens[position : position + rng.randint(0, 1)] = rng.choices(
                [*tokens, *["other"] * 20], k=rng.randint(0, 1)
            )
        tokens = (
            words(generate_text(doc_id, doc_id % 4))
            + tokens
            + words(generate_text(-doc_id, doc_id % 5))
        )
        rows.append((doc_id, " ".join(tokens)))
        expected[doc_id] = sorted(
            match
            for entry in enumerate(templates)
            for match in reference_matches(tokens, *entry)
        )
    actual = scan_licenses(table(spark, rows), templates).collect()
    assert {row.doc_id: list(map(tuple, row.matches)) for row in actual} == expected
    assert 100 < sum(map(bool, expected.values())) < 150


def test_runtime_scales_linearly_with_matches_per_document(spark):
    def time_scan(n_matches):
        start_time = time.perf_counter()
        result_df = scan_licenses(table(spark, [(1, "mit license " * n_matches)]))
        assert result_df.selectExpr("size(matches)").first()[0] == n_matches
        return time.perf_counter() - start_time

    assert 10 * time_scan(20_000) > time_scan(200_000)


def test_empty_table(spark):
    assert scan_licenses(table(spark, [])).isEmpty()


def test_query_matches_sql(spark, sample_tables):
    findings_df = queries.license_findings(spark, sample_tables)
    assert_matches_sql(
        findings_df.drop("labels", "score"),
        queries_sql.LICENSE_NAME_PLACES,
        sample_tables,
    )
    for row in findings_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)
