"""Queries over the word-document graph and its vertex labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warpweft.clustering.propagation import compute_cut_history, propagate_labels
from warpweft.frames import union_with_side_column, union_all
from warpweft.jobs.graph_labels import run_graph_job
from warpweft.operators import graph
from warpweft.operators.numbering import number_rows
from warpweft.operators.updates import latest_labels
from warpweft.sources.label_text import read_labels
from warpweft.sources.tables import FIRST_WORD_VERTEX, N_CLUSTERS, TableCatalog
from warpweft.storage import new_temp_path


def bipartite_graph(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert the document-term matrix to edges from words to documents, and write the vertex table."""
    word_doc_graph = graph.Graph.from_matrix(
        TableCatalog(spark, sf_dir).doc_term_matrix()
    )
    word_doc_graph.vertices.write.parquet(output or new_temp_path(spark, "vertices"))
    return word_doc_graph.edges


def reverse_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every edge reversed, with its weight and endpoint labels."""
    return (
        TableCatalog(spark, sf_dir).graph().reversed().edges_with_labels("src", "dst")
    )


def vertex_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vertex's in-degree and out-degree, which distinguish documents from words."""
    return graph.degrees(TableCatalog(spark, sf_dir).graph().edges)


def update_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the latest manual correction to each vertex label."""
    tables = TableCatalog(spark, sf_dir)
    corrections = latest_labels(tables.read("label_updates"), N_CLUSTERS)
    return graph.overwrite_labels(tables.read("graph_vertices"), corrections)


def neighbor_label_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vertex's incoming edge weight per source label, and the label with the highest weight."""
    return graph.neighbor_label_weights(TableCatalog(spark, sf_dir).graph(), N_CLUSTERS)


def cut_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total weight of the edges whose endpoints have different labels."""
    return graph.cut_weight(TableCatalog(spark, sf_dir).graph())


def random_vertex_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign reproducible random initial labels to the word and document vertices."""
    edges = TableCatalog(spark, sf_dir).graph().edges
    return union_with_side_column(
        **{
            side: graph.random_side_labels(edges, side, N_CLUSTERS)
            for side in ("words", "docs")
        }
    )


def graph_label_propagation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vertex labels after 31 sweeps of label propagation, initialised from the input labels."""
    return propagate_labels(TableCatalog(spark, sf_dir).graph(), N_CLUSTERS).labels


def graph_propagation_from_random_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vertex labels after 31 sweeps from random word labels, for a graph without useful initial labels."""
    input_graph = TableCatalog(spark, sf_dir).graph()
    initial_graph = input_graph.relabelled(
        graph.random_side_labels(input_graph.edges, "words", N_CLUSTERS)
    )
    return propagate_labels(initial_graph, N_CLUSTERS).labels


def graph_to_label_file_job(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Propagate random word labels and write the document label file. Document labels are read back from that file."""
    tables = TableCatalog(spark, sf_dir)
    path = output or new_temp_path(spark, "graph-labels")
    inputs = tables.read("graph_edges"), tables.read("graph_vertices")
    initial_labels, labels = run_graph_job(
        *inputs, FIRST_WORD_VERTEX, N_CLUSTERS, max_iterations=30, results_path=path
    )

    is_document = labels["id"] < FIRST_WORD_VERTEX
    line_numbers = number_rows(
        labels.filter(is_document).select("id"), ["id"], "line_no"
    )
    vertices = union_all(
        [
            line_numbers.join(read_labels(spark, path), "line_no"),
            labels.filter(~is_document),
        ]
    )
    return vertices.join(initial_labels.toDF("id", "start_label"), "id", "left").select(
        "id", "start_label", "label", "line_no"
    )


def graph_cut_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cut weight and the number of vertices that changed label after each of 31 sweeps."""
    return compute_cut_history(TableCatalog(spark, sf_dir).graph(), N_CLUSTERS)
