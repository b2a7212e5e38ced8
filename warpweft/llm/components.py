"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from warpweft.operators.joins import shuffle_lookup_join
from warpweft.packing import Batches
from warpweft.storage import ScratchSpace, checkpoint

LINK_SCHEMA = "child long, parent long"

_LINKS_AT_ONCE = 1_000_000


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star, with one edge from every ``child`` to the minimum node, its ``parent``."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"child": nodes[children], "parent": nodes[roots[children]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node connected to another, where ``root`` is its component's minimum node.

    ``edges`` are ``(child, parent)`` rows. In each iteration, tasks contract their local edges into stars, then
    pointer jumping redirects every edge to its parent's minimum parent. This halves the depth of every tree and
    merges trees that share a node.
    """
    with closing(ScratchSpace(edges.sparkSession, "components")) as scratch:
        while True:
            partitioned = edges.repartition("child").sortWithinPartitions("child")
            edges = scratch.replace(
                "links", partitioned.mapInArrow(contract, LINK_SCHEMA)
            )
            endpoints = edges.select(
                explode(array("child", "parent")).alias("node"), "parent"
            )
            nodes = endpoints.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("rival")
            )
            nodes = scratch.replace("nodes", nodes)
            if nodes.filter("root != rival").isEmpty():
                return checkpoint(nodes.drop("rival"))
            edges_with_roots = shuffle_lookup_join(
                edges, nodes.selectExpr("node AS parent", "root"), "parent"
            )
            edges = edges_with_roots.selectExpr("child", "root AS parent")


def contract(batches: Batches) -> Batches:
    """Apply ``contract_to_stars`` to a partition's edges in chunks of bounded size.

    Consecutive chunks overlap by one edge, so that a child's parents stay connected across chunk boundaries.
    """
    pending, n_pending = [], 0
    for batch in batches:
        pending.append(batch)
        n_pending += len(batch)
        if n_pending >= _LINKS_AT_ONCE:
            yield contract_to_stars(
                *(column.to_numpy() for column in pa.Table.from_batches(pending))
            )
            pending, n_pending = [batch[-1:]], 1
    if pending:
        yield contract_to_stars(
            *(column.to_numpy() for column in pa.Table.from_batches(pending))
        )
