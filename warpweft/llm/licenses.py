"""License detection by diagonal voting, using only DataFrame operations.

Each word k-gram of a document is hashed and joined to its occurrences in the templates. A hit at document position
``p`` and template position ``q`` votes for the *diagonal* ``p - q``, the position where the template would start.
A verbatim copy puts all its votes on one diagonal, while each inserted or deleted word shifts the remaining votes to an
adjacent one, so neighboring diagonals are merged into bands. A band with enough votes yields candidate start positions,
and all spans starting there are verified by their word-level edit distance to the template. The vote filter has no
false negatives: every span within a template's edit limit receives enough votes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    decode,
    exists,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from warpweft.llm.columns import (
    ascii_lower,
    let_bind,
    row_key,
    sanitize_text,
    explode_shingles,
    extract_words,
)
from warpweft.llm.license_templates import TEMPLATES, LicenseTemplate
from warpweft.operators.joins import lookup_join
from warpweft.storage import checkpoint

# In lowercased text, a word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_PROPOSAL_BYTES = 192
_BYTES_PER_LETTER = 4
_BYTES_PER_START = 4


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Scan documents for license text and return ``(doc_id, n_words, matches)`` for every row.

    ``matches`` is an array of ``(start, stop, template, label, similarity)`` sorted by position, where the words in
    ``[start, stop)`` match ``templates[template]``. Overlapping matches of different templates are all kept. A span is
    suppressed if a better span for the same template starts within twice the allowed edit distance. Spans are ranked by
    fewest edits, then earliest start, then length closest to the template's, then shortest length.

    A null or empty text has no words and no matches, and run time is linear in text length. Null and duplicate IDs are
    passed through, and each row is matched on its own text. Other columns are ignored, and empty input returns no rows.
    """
    if gram_words < 1 or not templates:
        raise ValueError("a scan needs a positive gram_words and at least one template")
    catalog = _build_template_catalog(docs.sparkSession, templates, gram_words)
    keyed_docs = docs.select(row_key().alias("doc"), "doc_id", "text")
    starts = checkpoint(_starts(_count_diagonal_votes(keyed_docs, catalog), catalog))

    candidate = struct("starts", "template", "label", "words", "required", "max_edits")
    by_doc = (
        starts.join(broadcast(catalog), "template")
        .groupBy("doc")
        .agg(collect_list(candidate).alias("found"))
    )
    n_candidates, avg_starts = starts.selectExpr(
        "count(*)", "ceil(coalesce(avg(size(starts)), 0))"
    ).first()
    template_bytes = _PROPOSAL_BYTES + _BYTES_PER_LETTER * max(
        len(t.text + t.required) for t in templates
    )
    candidate_bytes = template_bytes + _BYTES_PER_START * avg_starts
    with_candidates = lookup_join(
        keyed_docs,
        by_doc,
        "doc",
        "left",
        max_rows=n_candidates,
        payload_bytes=candidate_bytes,
    )

    def verify_candidates(words: Column) -> Column:
        by_template = transform(
            coalesce("found", array()), lambda c: _match_template(words, c)
        )
        matches = sort_array(flatten(by_template))
        return struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    return with_candidates.select(
        "doc_id", inline(transform(array(_words("text")), verify_candidates))
    )


def _words(text: Column | str) -> Column:
    return extract_words(ascii_lower(sanitize_text(text)), _WORD_PATTERN)


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Build one row per template, tokenized the same way as the documents.

    A template's k-gram width is reduced below ``gram_words`` if its allowed edits could otherwise break every k-gram.
    """
    templates_json = json.dumps(
        [{"template": i, **template._asdict()} for i, template in enumerate(templates)]
    )
    schema = "array<struct<template: int, label: string, text: string, min_similarity: double, required: string>>"
    templates_df = spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(templates_json), schema))
    )
    tokenized_df = templates_df.withColumns(
        {"words": _words("text"), "required": _words("required")}
    ).filter("size(words) > 0")
    max_edits = "least(int(size(words) * (1 - min_similarity) + 1e-9), size(words) - 1)"
    catalog = tokenized_df.withColumn("max_edits", expr(max_edits))
    width = f"int(least(size(words) DIV (max_edits + 1), {gram_words})) AS width"
    return catalog.selectExpr(
        "template",
        "label",
        "words",
        "required",
        "size(words) AS length",
        width,
        "max_edits",
    )


def _count_diagonal_votes(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the votes per document, template and diagonal. Duplicate rows are counted once."""
    with_offsets = catalog.withColumn(
        "offset", expr("explode(sequence(0, length - width))")
    )
    template_grams = with_offsets.selectExpr(
        "template", "offset", "xxhash64(slice(words, offset + 1, width)) AS hash"
    )
    widths = [row.width for row in catalog.select("width").distinct().collect()] or [1]
    doc_grams = explode_shingles(
        docs.select("doc", _words("text").alias("words")), widths, xxhash64, "hash"
    )
    # Safe to broadcast: there is at most one k-gram per template word, and the templates already fit in driver memory.
    hits = doc_grams.join(broadcast(template_grams), "hash").withColumn(
        "diagonal", expr("position - offset")
    )
    return hits.groupBy("doc", "template", "diagonal").agg(
        count_distinct("offset").alias("votes")
    )


def _starts(diagonals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the candidate start positions for each document and template.

    Each diagonal is merged with the next ``max_edits`` diagonals into a band, and bands with enough votes are kept.
    An edit breaks at most ``width`` k-grams, and a match starts within ``max_edits`` of its lowest diagonal. ``starts``
    is sorted ascending and bounded in size by the document's word count, even if the document is duplicated.
    """
    joined_df = diagonals.join(
        broadcast(catalog.select("template", "length", "width", "max_edits")),
        "template",
    )
    # Normalize by the edit limit so one window frame fits all templates. The 0.5 keeps diagonals off the frame boundary.
    joined_df = joined_df.withColumn(
        "reaches", col("diagonal") / (col("max_edits") + 0.5)
    )
    band_window = (
        Window.partitionBy("doc", "template").orderBy("reaches").rangeBetween(0, 1)
    )
    bands = joined_df.withColumn("votes", F.sum("votes").over(band_window)).filter(
        "votes > length - width * (max_edits + 1)"
    )
    starts = bands.withColumn(
        "start", expr("explode(sequence(diagonal - max_edits, diagonal + max_edits))")
    )
    return (
        starts.filter("start >= 0")
        .groupBy("doc", "template")
        .agg(expr("sort_array(collect_set(start)) AS starts"))
    )


def _match_template(words: Column, candidate: Column) -> Column:
    """Return the matches for one template.

    Each word is encoded as a single character so that ``levenshtein`` computes the word-level edit distance.
    """
    length = F.size(candidate["words"])
    max_edits = candidate["max_edits"]

    def encode_words(tokens: Column) -> Column:
        def to_hex_codes(vocabulary: Column) -> Column:
            return transform(
                tokens, lambda word: F.hex(array_position(vocabulary, word) + 0x1000)
            )

        codes = let_bind(
            concat(candidate["words"], candidate["required"]), to_hex_codes
        )
        return decode(unhex(concat_ws("", codes)), "UTF-16BE")

    def find_best_prefix(
        start: Column, segment: Column, template: Column, required: Column
    ) -> Column:
        def score_span(size: Column) -> Column:
            span = left(segment, size)
            sort_key = {
                "edits": levenshtein(span, template),
                "start": start,
                "off": F.abs(size - length),
                "size": size,
            }
            return when(
                (size <= F.length(segment)) & span.contains(required),
                _named_struct(sort_key),
            )

        return array_min(
            transform(sequence(length - max_edits, length + max_edits), score_span)
        )

    def find_spans(patterns: Column) -> Column:
        def find_best_span(start: Column) -> Column:
            segment = encode_words(F.slice(words, start + 1, length + max_edits))
            return let_bind(
                segment,
                lambda encoded: find_best_prefix(
                    start, encoded, patterns[0], patterns[1]
                ),
            )

        return F.filter(
            transform(candidate["starts"], find_best_span),
            lambda span: span["edits"] <= max_edits,
        )

    def deduplicate_spans(spans: Column) -> Column:
        def is_local_best(span: Column, index: Column) -> Column:
            radius = 2 * max_edits
            neighbors = F.slice(
                spans, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            return ~exists(
                neighbors,
                lambda other: (F.abs(other["start"] - span["start"]) <= radius)
                & (other < span),
            )

        return F.filter(spans, is_local_best)

    def to_match(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "stop": span["start"] + span["size"],
            "template": candidate["template"],
        }
        return _named_struct(
            fields
            | {"label": candidate["label"], "similarity": 1 - span["edits"] / length}
        )

    patterns = transform(array(candidate["words"], candidate["required"]), encode_words)
    return transform(
        let_bind(let_bind(patterns, find_spans), deduplicate_spans), to_match
    )


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
