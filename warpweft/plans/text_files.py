"""Queries that validate, read and write matrix text files and label files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.jobs.validation import validate_lines
from warpweft.matrix import SparseMatrix
from warpweft.operators.vectors import dense_rows
from warpweft.sources.label_text import read_labels, write_labels
from warpweft.sources.matrix_text import check_lines, read_entries, write_entries
from warpweft.sources.tables import N_CLUSTERS, TableCatalog
from warpweft.storage import new_temp_path


def validate_matrix_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the matrix lines and return the quarantined ones with their rejection reasons."""
    tables = TableCatalog(spark, sf_dir)
    output_dir = new_temp_path(spark, "validation")
    return validate_lines(
        tables.read("matrix_lines"), tables.read("matrix_shapes"), output_dir
    ).quarantine


def dense_row_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row of the ``narrow`` text matrix as a dense vector."""
    tables = TableCatalog(spark, sf_dir)
    entries = check_lines(tables.text_lines("narrow")).accepted
    return dense_rows(SparseMatrix.shaped(entries, *tables.text_shape("narrow")))


def write_matrix_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the document-term entries as text and read them back."""
    output_dir = new_temp_path(spark, "matrix-text")
    write_entries(TableCatalog(spark, sf_dir).term_entries(), output_dir)
    return read_entries(spark, output_dir)


def write_label_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the document labels one per line, ordered by document id, and read them back."""
    output_dir = new_temp_path(spark, "label-file")
    write_labels(TableCatalog(spark, sf_dir).doc_labels(), N_CLUSTERS, output_dir)
    return read_labels(spark, output_dir)
