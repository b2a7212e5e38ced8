"""Run label propagation on a word-document graph and write the document labels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from warpweft.clustering.propagation import propagate_labels
from warpweft.functions.labels import DEFAULT_SEED
from warpweft.operators.graph import Graph, random_side_labels
from warpweft.sources.label_text import write_labels
from warpweft.storage import checkpoint, require_paths_absent


class LabelledGraph(NamedTuple):
    """The random initial word labels (``drawn``) and the final vertex labels (``labels``), both ``(id, label)``."""

    drawn: DataFrame
    labels: DataFrame


def run_graph_job(
    edges: DataFrame,
    labels: DataFrame,
    document_bound: int,
    k: int,
    max_iterations: int,
    results_path: str,
    seed: int = DEFAULT_SEED,
) -> LabelledGraph:
    """Initialize word labels randomly, propagate them, and write the labels of ids below ``document_bound``.

    Output goes to the new directory ``results_path``, one label per line in id order. Missing ids produce no lines.
    """
    require_paths_absent(edges.sparkSession, results_path)
    graph = Graph.labelled(edges, labels, k)
    initial_labels = checkpoint(random_side_labels(graph.edges, "words", k, seed))
    final_labels = checkpoint(
        propagate_labels(graph.relabelled(initial_labels), k, max_iterations).labels
    )
    write_labels(
        final_labels.filter(final_labels["id"] < document_bound), k, results_path
    )
    return LabelledGraph(initial_labels, final_labels)
