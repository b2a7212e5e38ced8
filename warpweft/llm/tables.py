"""Reader for the standard corpus tables, each stored as a Parquet file or directory under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns:

    * ``documents``: ``doc_id``, ``text``, ``lang``, ``source``.
    * ``labels``: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, for a subset of the documents.
    * ``benchmark``: ``item_id`` and ``text`` of the test items that training data must not contain.
    * ``pages``: ``page_id``, ``url``, ``html``.
    * ``embeddings``: ``vec_id`` and ``embedding``, a numeric array.
    """
    return spark.read.parquet(f"{folder}/{table_name}.parquet")
