"""Standard input tables, stored as one Parquet file or directory per table under a common directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from warpweft.matrix import SparseMatrix, filter_finite_entries
from warpweft.operators.graph import Graph
from warpweft.operators.scoring import nullify_invalid_labels
from warpweft.sources.matrix_text import get_effective_shapes

# Number of clusters in the label columns, and number of features in each document vector.
N_CLUSTERS = 20
N_FEATURES = 128

# Graph vertex ids below this value are documents.
FIRST_WORD_VERTEX = 2**40

# Read schema for each table. Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {
    "term_counts": "i long, j long, v double",
    "corpus_docs": "i long, corpus string, label int",
    "corpus_terms": "j long, term string, label int",
    "term_links": "from_j long, to_j long, v double",
    "doc_vectors": "i long, vec array<double>",
    "count_updates": "update_id long, i long, j long, v double, event_ts timestamp, logged_ts timestamp",
    "matrix_lines": "line_id long, matrix string, line string",
    "matrix_shapes": "matrix string, n_rows long, n_cols long",
    "small_operands": "width int, sparsity int, row_pos long, col_pos long, v double",
    "graph_edges": "src long, dst long, weight double",
    "graph_vertices": "id long, label int",
    "label_updates": "update_id long, id long, label int, event_ts timestamp, logged_ts timestamp",
    "documents": "doc_id long, text string",
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long, l_quantity double",
}


@dataclass(frozen=True)
class TableCatalog:
    """Reads the tables in ``folder`` and builds matrices, labels and the graph from them."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def term_entries(self) -> DataFrame:
        """Return the finite entries of the document-term matrix, without validating their ids."""
        return filter_finite_entries(self.read("term_counts"))

    def doc_term_matrix(self) -> SparseMatrix:
        doc_ids = self.read("corpus_docs").select("i")
        term_ids = self.read("corpus_terms").select("j")
        return SparseMatrix.declared(self.read("term_counts"), doc_ids, term_ids)

    def link_matrix(self) -> SparseMatrix:
        """Return the square matrix of term-to-term substitution weights."""
        term_ids = self.read("corpus_terms").select("j")
        return SparseMatrix.declared(
            self.read("term_links").toDF("i", "j", "v"), term_ids, term_ids
        )

    def doc_labels(self) -> DataFrame:
        """Return each document's category label, or null if it is missing or invalid."""
        return nullify_invalid_labels(
            self.read("corpus_docs").withColumnRenamed("i", "id"), N_CLUSTERS
        )

    def term_labels(self) -> DataFrame:
        """Return each term's initial cluster label, or null if it is missing or invalid."""
        return nullify_invalid_labels(
            self.read("corpus_terms").withColumnRenamed("j", "id"), N_CLUSTERS
        )

    def graph(self) -> Graph:
        return Graph.labelled(
            self.read("graph_edges"), self.read("graph_vertices"), N_CLUSTERS
        )

    def text_lines(self, matrix_name: str) -> DataFrame:
        return (
            self.read("matrix_lines")
            .filter(col("matrix") == matrix_name)
            .select("line")
        )

    def text_shape(self, matrix_name: str) -> tuple[int, int]:
        shape = get_effective_shapes(
            self.read("matrix_shapes").filter(col("matrix") == matrix_name)
        ).first()
        if shape is None:
            raise ValueError(f"no shape is declared for matrix {matrix_name!r}")
        return shape.n_rows, shape.n_cols
