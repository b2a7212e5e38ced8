"""Pipeline that turns raw documents into token ids for training: four filter stages followed by BPE encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory read by ``warpweft.llm.tables``, and fits
any model it needs on its input documents. Filters return the retained rows with all columns unchanged, regardless of
column names. Ids and other columns may be null, texts may be of any length, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from warpweft.llm.columns import temp_column_name
from warpweft.llm.decontamination import drop_contaminated
from warpweft.llm.language_id import filter_known_languages
from warpweft.llm.quality import QualityRules, compute_text_metrics
from warpweft.llm.queries import bpe_round_trip
from warpweft.llm.simhash import drop_near_duplicates
from warpweft.llm.tables import read_table
from warpweft.storage import new_temp_path, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in the ``lang`` column.

    The score threshold is calibrated on held-out texts. Without language labels, every text with a letter is kept.
    """
    return filter_known_languages(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those failing the per-language thresholds calibrated on ``labels``.

    A text exactly at a threshold is kept. Duplicate rows are either all kept or all dropped.
    """
    metrics_col = temp_column_name()
    verdict_col = temp_column_name()
    metrics_df = write_table(
        docs.withColumn(metrics_col, compute_text_metrics("text")),
        new_temp_path(spark, "measures"),
    )
    rules = QualityRules.fit(
        metrics_df, col(metrics_col), read_table(spark, sf_dir, "labels")
    )
    return (
        rules.judge(metrics_df, col(metrics_col), verdict_col)
        .filter(col(verdict_col)["kept"])
        .drop(metrics_col, verdict_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per group of exact or near duplicates. All blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains at least 80% of a ``benchmark`` item. Null and blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null or blank text), with digests of the ids and the decoded text.

    ``doc_id`` is the only input column retained. Duplicate rows are each encoded.
    """
    return bpe_round_trip(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written under ``spark.checkpoint.dir`` and read back."""
    output_dir = new_temp_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
