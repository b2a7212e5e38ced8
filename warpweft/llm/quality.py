"""Quality filters with thresholds certified on labelled documents, using only DataFrame operations.

Two base rules are fixed: a document fails if it has fewer than 50 words, or if more than half of its words are in
repeated trigrams. Thresholds on the other signals are learned, with a per-stratum guarantee on the fraction of
good documents that they reject; see :mod:`warpweft.llm.risk_control`.

Computing the metrics is the expensive step. Materialize the output of ``compute_text_metrics`` once, then run both
``fit`` and ``judge`` on that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from warpweft.llm.columns import (
    WORD_PATTERN,
    let_bind,
    temp_column_name,
    sanitize_text,
    extract_words,
)
from warpweft.llm.risk_control import (
    RiskLimit,
    calibrate_slack,
    propose_cutoffs,
    compute_severity,
)
from warpweft.operators.joins import lookup_join
from warpweft.storage import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_STRATUM_BYTES = 128


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, plus its ``digest``. All counts are 0 for null or blank text.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, ``n_dup_lines`` those that
    duplicate an earlier line, and ``n_repeat_words`` the words covered by any trigram that occurs more than once.
    """

    def build_metrics(clean_text: Column, words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(clean_text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(clean_text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "digest": xxhash64(clean_text),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    def tokenize_and_measure(clean_text: Column) -> Column:
        lines = F.filter(split(clean_text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let_bind(
            array(extract_words(clean_text), lines),
            lambda parts: build_metrics(clean_text, parts[0], parts[1]),
        )

    return let_bind(sanitize_text(text), tokenize_and_measure)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent, so each text takes ``O(n log n)`` time and needs no shuffle.
    """
    n_trigrams = size(words) - (_WINDOW_WORDS - 1)
    offsets = range(_WINDOW_WORDS)
    shifted = [
        F.slice(words, offset + 1, n_trigrams).alias(f"word{offset}")
        for offset in offsets
    ]
    trigrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("start"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_previous(idx: Column) -> Column:
            first, second, third = (
                sorted_trigrams[idx][f"word{i}"] == sorted_trigrams[idx - 1][f"word{i}"]
                for i in offsets
            )
            return third & second & first

        duplicate_indices = F.filter(sequence(lit(1), n_trigrams - 1), equals_previous)
        start_pairs = transform(
            duplicate_indices,
            lambda idx: array(
                sorted_trigrams[idx - 1]["start"], sorted_trigrams[idx]["start"]
            ),
        )
        covered_positions = transform(
            array_distinct(flatten(start_pairs)),
            lambda start: array(*(start + i for i in offsets)),
        )
        return size(array_distinct(flatten(covered_positions)))

    return let_bind(trigrams, count_covered_words)


def fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def compute_quality_signals(metrics: Column) -> dict[str, Column]:
    """Return the ratios for which a threshold can be learned. For each, a higher value means lower quality."""
    ratios = {
        "symbols": ("n_symbols", "n_words"),
        "capitals": ("n_capitals", "word_chars"),
        "duplicate_lines": ("n_dup_lines", "n_lines"),
        "repeated_words": ("n_repeat_words", "n_words"),
        "long_words": ("word_chars", "n_words"),
        "short_words": ("n_words", "word_chars"),
        "short_lines": ("n_lines", "n_words"),
    }
    return {
        name: metrics[numerator] / greatest(metrics[denominator], lit(1))
        for name, (numerator, denominator) in ratios.items()
    }


@dataclass(frozen=True)
class QualityRules:
    """Per-signal ``cutoffs``, and ``certificates`` with each stratum's slack on them and the supporting evidence."""

    strata: tuple[str, ...]
    cutoffs: dict[str, float]
    certificates: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        metrics: Column,
        labels: DataFrame,
        strata: Sequence[str] = ("lang",),
        risk_limit: RiskLimit = RiskLimit(),
    ) -> QualityRules:
        """Fit on the ``docs`` that pass the base rules and have a label ``(doc_id, quality)``, where 1 means good.

        Null labels and ids are ignored, and null is a valid stratum. Duplicate texts are not independent samples, so
        they are deduplicated and count as good if any copy is labelled good. An empty input produces no cutoffs.
        """
        doc_labels = (
            labels.filter("quality IS NOT NULL")
            .groupBy("doc_id")
            .agg(expr("any(quality = 1) AS good"))
        )
        doc_metrics = docs.select(
            "doc_id", _stratum_key(strata).alias("stratum"), metrics.alias("measures")
        )
        metrics = col("measures")
        labelled = lookup_join(doc_metrics, doc_labels, "doc_id").filter(
            ~fails_base_rules(metrics)
        )
        deduplicated = checkpoint(
            labelled.groupBy("stratum", "measures").agg(expr("any(good) AS good"))
        )

        is_train = pmod(metrics["digest"], lit(3)) == 0
        cutoffs = propose_cutoffs(
            deduplicated.filter(is_train), compute_quality_signals(metrics)
        )
        holdout = deduplicated.filter(~is_train & col("good")).withColumn(
            "severity", compute_severity(compute_quality_signals(metrics), cutoffs)
        )
        return cls(
            tuple(strata), cutoffs, checkpoint(calibrate_slack(holdout, risk_limit))
        )

    def judge(
        self, docs: DataFrame, metrics: Column, output_col: str = "verdict"
    ) -> DataFrame:
        """Add or replace ``output_col`` with ``struct(base_failed, severity, risk_bound, kept)`` for every row.

        A signal exactly at its threshold passes. In a stratum with too few labels for a certificate, only the base
        rules apply and ``risk_bound`` is null. Duplicate rows get the same verdict, and an empty input returns no rows.
        """
        key_col = temp_column_name()
        certificate_col = temp_column_name()
        lookup_df = self.certificates.select(
            col("stratum").alias(key_col),
            struct("slack", "risk_bound").alias(certificate_col),
        )
        joined = lookup_join(
            docs.withColumn(key_col, _stratum_key(self.strata)),
            lookup_df,
            key_col,
            "left",
            payload_bytes=_STRATUM_BYTES,
        )
        base_failed = fails_base_rules(metrics)
        severity = compute_severity(compute_quality_signals(metrics), self.cutoffs)
        verdict = struct(
            base_failed.alias("base_failed"),
            severity.alias("severity"),
            col(certificate_col)["risk_bound"].alias("risk_bound"),
            (
                ~base_failed
                & coalesce(severity <= col(certificate_col)["slack"], lit(True))
            ).alias("kept"),
        )
        return joined.withColumn(output_col, verdict).drop(key_col, certificate_col)


def _stratum_key(columns: Sequence[str]) -> Column:
    return to_json(array(*(col(column).cast("string") for column in columns)))
