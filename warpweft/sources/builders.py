"""Build sparse matrices from raw documents and order data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, posexplode, sort_array

from warpweft.functions.text import words
from warpweft.matrix import SparseMatrix
from warpweft.operators.joins import lookup_join, shuffle_lookup_join
from warpweft.operators.numbering import number_rows
from warpweft.partitioning import repartition_if_skewed
from warpweft.storage import checkpoint


def word_counts(documents: DataFrame) -> DataFrame:
    """Count each distinct word of each ``(id, text)`` row and return ``(i, term, v)``.

    Counts are computed by run-length encoding each document's sorted words, which avoids a shuffle.
    """
    sorted_words = documents.select(
        "id", explode(array(sort_array(words("text")))).alias("words")
    )
    starts_expr = "filter(sequence(0, size(words)), place -> get(words, place - 1) IS DISTINCT FROM get(words, place))"
    with_starts = sorted_words.filter("size(words) > 0").withColumn(
        "starts", explode(array(expr(starts_expr)))
    )
    runs = with_starts.select("*", posexplode("starts").alias("run", "start")).filter(
        "start < size(words)"
    )
    return runs.selectExpr(
        "id AS i", "words[start] AS term", "starts[run + 1] - start AS v"
    )


def build_document_term_matrix(
    documents: DataFrame, min_documents: int
) -> tuple[SparseMatrix, DataFrame]:
    """Build a word count matrix from ``(id, text)`` rows and return it with its ``(term, j)`` vocabulary.

    A term is kept if it occurs in at least ``min_documents`` documents; ``j`` is its rank in code point order.
    """
    spark = documents.sparkSession
    counts = checkpoint(word_counts(repartition_if_skewed(documents, "id")))
    frequent_terms = (
        counts.groupBy("term").count().filter(col("count") >= min_documents)
    )
    vocabulary = number_rows(frequent_terms.select("term"), ["term"], "j")
    n_terms, avg_term_bytes = vocabulary.selectExpr(
        "count(*)", "int(coalesce(avg(octet_length(term)), 0))"
    ).first()
    entries = lookup_join(
        counts,
        vocabulary,
        "term",
        max_rows=n_terms,
        payload_bytes=2 * (avg_term_bytes + 8),
    )
    entries = checkpoint(entries.select("i", "j", "v"))
    return (
        SparseMatrix.declared(entries, documents.select("id"), spark.range(n_terms)),
        vocabulary,
    )


def build_purchase_matrix(orders: DataFrame, lines: DataFrame) -> SparseMatrix:
    """Build a customer-product quantity matrix from ``(order, customer)`` and ``(order, product, quantity)`` rows."""
    purchases = shuffle_lookup_join(
        lines, orders.hint("merge"), "order", n_facts=lines.count
    )
    return SparseMatrix.from_entries(
        checkpoint(
            purchases.selectExpr("customer AS i", "product AS j", "quantity AS v")
        )
    )
