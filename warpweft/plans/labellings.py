"""Scoring and evaluation queries for the document and term labels in the input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from warpweft.clustering.classifier import accuracy, classify_rows
from warpweft.frames import union_with_side_column
from warpweft.operators import blocks, scoring
from warpweft.sources.tables import N_CLUSTERS, TableCatalog
from warpweft.storage import checkpoint, new_temp_path, write_json

log = logging.getLogger(__name__)

# Labelled documents whose id is a multiple of this value are held out of training to measure accuracy.
HOLD_OUT_EVERY = 5


def assign_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its highest-scoring cluster, given the term labels."""
    tables = TableCatalog(spark, sf_dir)
    assignments = scoring.assign_rows(
        tables.doc_term_matrix(), tables.term_labels(), N_CLUSTERS
    )
    return assignments.withColumnRenamed("id", "i")


def assign_cols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each term to its highest-scoring cluster, given the document labels."""
    tables = TableCatalog(spark, sf_dir)
    assignments = scoring.assign_cols(
        tables.doc_term_matrix(), tables.doc_labels(), N_CLUSTERS
    )
    return assignments.withColumnRenamed("id", "j")


def cluster_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-cluster scores (soft memberships) of every document and term."""
    tables = TableCatalog(spark, sf_dir)
    matrix = tables.doc_term_matrix()
    return union_with_side_column(
        row=scoring.row_scores(matrix, tables.term_labels(), N_CLUSTERS),
        col=scoring.row_scores(matrix.transposed(), tables.doc_labels(), N_CLUSTERS),
    )


def block_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the observed and excess weight for each pair of document cluster and term cluster."""
    tables = TableCatalog(spark, sf_dir)
    return blocks.block_summary(
        tables.doc_term_matrix(), tables.doc_labels(), tables.term_labels(), N_CLUSTERS
    )


def modularity_criterion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the within-cluster excess weight and the modularity of the input labels."""
    tables = TableCatalog(spark, sf_dir)
    return blocks.criterion(
        tables.doc_term_matrix(), tables.doc_labels(), tables.term_labels(), N_CLUSTERS
    )


def cocluster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size, density, weight and modularity contribution of each co-cluster."""
    tables = TableCatalog(spark, sf_dir)
    return blocks.cluster_profile(
        tables.doc_term_matrix(), tables.doc_labels(), tables.term_labels(), N_CLUSTERS
    )


def misfiled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find labelled documents that score higher in another category, for manual review."""
    tables = TableCatalog(spark, sf_dir)
    misclassified = scoring.find_misclassified_rows(
        tables.doc_term_matrix(), tables.doc_labels(), N_CLUSTERS
    )
    return misclassified.withColumnRenamed("id", "i")


def classify_unlabelled_documents(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict a category for each unlabelled or held-out document and report the held-out accuracy."""
    tables = TableCatalog(spark, sf_dir)
    labels = (
        tables.doc_labels()
        .dropna()
        .withColumn("held_out", col("id") % HOLD_OUT_EVERY == 0)
    )
    predictions = checkpoint(
        classify_rows(
            tables.doc_term_matrix(), labels.filter("NOT held_out"), N_CLUSTERS
        )
    )

    report = {"held_out_accuracy": accuracy(predictions, labels.filter("held_out"))}
    write_json(
        spark, f"{output or new_temp_path(spark, 'classification')}/report.json", report
    )
    log.info("%s", report)
    flagged = predictions.join(labels.select("id", "held_out"), "id", "left")
    return flagged.selectExpr(
        "id AS i", "coalesce(held_out, false) AS held_out", "label AS predicted"
    )
