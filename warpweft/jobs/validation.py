"""Validate matrix text input before a long-running job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from warpweft.sources.matrix_text import ValidatedLines, DeclaredShapes
from warpweft.storage import persisted, require_paths_absent, write_table


class ValidationResult(NamedTuple):
    """The three output tables. ``counts`` is ``(matrix, reason, count)``, with a null reason for accepted lines."""

    entries: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def validate_lines(
    lines: DataFrame, declarations: DataFrame, results_path: str
) -> ValidationResult:
    """Validate ``(matrix, line)`` rows and write typed entries, quarantined lines and counts to a new directory."""
    require_paths_absent(lines.sparkSession, results_path)
    with persisted(DeclaredShapes(declarations).check(lines).frame) as df:
        validated = ValidatedLines(df)
        return ValidationResult(
            write_table(validated.accepted, f"{results_path}/entries"),
            write_table(validated.rejected, f"{results_path}/quarantine"),
            write_table(
                df.groupBy("matrix", "reason").count(), f"{results_path}/counts"
            ),
        )
