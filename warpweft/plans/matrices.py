"""Queries that reshape, aggregate and multiply the document-term and term link matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.frames import union_with_side_column
from warpweft.jobs.compaction import write_compact_matrix
from warpweft.matrix import transpose
from warpweft.operators import algebra, argmax, modularity, vectors
from warpweft.operators.products import multiply, multiply_to_vectors
from warpweft.operators.reindex import order_by_cluster
from warpweft.partitioning import task_count
from warpweft.sources.bucketed import BucketedMatrix
from warpweft.sources.tables import N_CLUSTERS, N_FEATURES, TableCatalog
from warpweft.storage import new_temp_path

SLICE_ROWS = 4_000

_MIN_BUCKET_ENTRIES = 10_000
_MAX_BUCKET_ENTRIES = 10_000_000


def row_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entries of the first 4,000 rows, across all columns."""
    return algebra.first_rows(TableCatalog(spark, sf_dir).term_entries(), SLICE_ROWS)


def scale_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply every entry by the centring factor, ``-1 / total``."""
    entries = TableCatalog(spark, sf_dir).term_entries()
    total = algebra.grand_total(entries)
    modularity.require_centrable(total)
    return algebra.scale(entries, -1 / total)


def transpose_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transpose the document-term matrix into a term-document matrix."""
    return transpose(TableCatalog(spark, sf_dir).term_entries())


def sparse_row_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's nonzero cells as a sparse vector."""
    matrix = TableCatalog(spark, sf_dir).doc_term_matrix()
    return vectors.sparse_rows(matrix.rows.spread(matrix.cells, "i"))


def vectors_to_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the document vectors into their nonzero entries."""
    return vectors.entries_from_dense(TableCatalog(spark, sf_dir).read("doc_vectors"))


def indicator_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode the document labels and the term labels."""
    tables = TableCatalog(spark, sf_dir)
    rows, cols = (
        argmax.indicator_entries(side, N_CLUSTERS)
        for side in (tables.doc_labels(), tables.term_labels())
    )
    return union_with_side_column(row=rows, col=cols).toDF(
        "side", "id", "label_col", "v"
    )


def labels_from_indicator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the document labels from their one-hot matrix. An all-zero row gets a null label."""
    one_hot = argmax.indicator_matrix(
        TableCatalog(spark, sf_dir).doc_labels(), N_CLUSTERS
    )
    return argmax.labels_from_indicator(one_hot).withColumnRenamed("id", "i")


def col_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total weight of each term, including terms with no entries."""
    return algebra.col_sums(
        TableCatalog(spark, sf_dir).doc_term_matrix()
    ).withColumnRenamed("id", "j")


def row_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total weight of each document, both unscaled and scaled by the centring factor."""
    return algebra.centring_row_sums(
        TableCatalog(spark, sf_dir).doc_term_matrix()
    ).withColumnRenamed("id", "i")


def matrix_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the document-term matrix: shape, entry counts, total, and non-empty row and column counts."""
    tables = TableCatalog(spark, sf_dir)
    return algebra.describe_matrix(
        tables.doc_term_matrix(), tables.read("term_counts").count()
    )


def row_argmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each term's highest-weight link, with first- and last-index tie-breaking. Missing links count as 0."""
    return argmax.row_argmax(
        TableCatalog(spark, sf_dir).link_matrix()
    ).withColumnRenamed("i", "from_j")


def matrix_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the trace (diagonal sum) of the term link matrix."""
    return algebra.trace(TableCatalog(spark, sf_dir).link_matrix())


def matrix_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Symmetrise the term link matrix by adding its transpose."""
    links = TableCatalog(spark, sf_dir).link_matrix().entries
    return algebra.add(links, transpose(links))


def matrix_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply the document-term matrix by the term link matrix, propagating counts to linked terms."""
    tables = TableCatalog(spark, sf_dir)
    return multiply(tables.doc_term_matrix(), tables.link_matrix())


def two_step_term_links(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute two-hop link weights between terms by squaring the term link matrix.

    The links are bucketed by column and by row, so that this and later products can join them without a shuffle.
    """
    links = TableCatalog(spark, sf_dir).link_matrix()
    output_dir = output or new_temp_path(spark, "links")
    n_buckets = task_count(
        spark, links.stored.count(), _MIN_BUCKET_ENTRIES, _MAX_BUCKET_ENTRIES
    )
    by_column = BucketedMatrix.store(links, f"{output_dir}/by-column", "j", n_buckets)
    return multiply(
        by_column,
        BucketedMatrix.store(by_column, f"{output_dir}/by-row", "i", n_buckets),
    )


def matrix_times_indicator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply the document-term matrix by the one-hot term labels to get each document's weight per term cluster."""
    tables = TableCatalog(spark, sf_dir)
    one_hot = argmax.indicator_matrix(tables.term_labels(), N_CLUSTERS)
    return multiply_to_vectors(tables.doc_term_matrix(), one_hot).withColumnRenamed(
        "vec", "product"
    )


def independence_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the expected weight of each cell of the document vectors, assuming independent rows and columns."""
    return modularity.expected_weights(
        TableCatalog(spark, sf_dir).read("doc_vectors"), N_FEATURES
    )


def modularity_at_stored_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the observed, expected and excess weight of each nonzero cell of the document-term matrix."""
    return modularity.stored_cell_excess(TableCatalog(spark, sf_dir).doc_term_matrix())


def compact_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the graph edges as a zero-based matrix file with id maps, and return the cells with old and new ids."""
    entries = (
        TableCatalog(spark, sf_dir)
        .read("graph_edges")
        .selectExpr("dst AS i", "src AS j", "weight AS v")
    )
    return write_compact_matrix(
        entries, new_temp_path(spark, "compact-matrix")
    ).cells.toDF("dst", "src", "i", "j", "v")


def reorder_matrix_by_cluster(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reindex the cells so that the input clusters form diagonal blocks, and write the row and column mappings."""
    tables = TableCatalog(spark, sf_dir)
    reordered = order_by_cluster(
        tables.doc_term_matrix(), tables.doc_labels(), tables.term_labels(), N_CLUSTERS
    )
    output_dir = output or new_temp_path(spark, "cluster-order")
    reordered.row_map.write.parquet(f"{output_dir}/rows")
    reordered.col_map.write.parquet(f"{output_dir}/cols")
    return reordered.cells
