"""Compare the topic tree and cluster coherence against dense reference implementations."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.support.compare import get_physical_plan, rows_of
from tests.support.dense import (
    Dense,
    index_labels_by_side,
    choose,
    load_doc_term_matrix,
    one_hot,
    load_initial_term_labels,
)
from warpweft.clustering import topic_tree
from warpweft.clustering.topic_tree import fit_topic_tree
from warpweft.operators.joins import BROADCAST_CONFIG_KEY
from warpweft.plans import fits
from warpweft.session import session_settings


def assert_tree_matches_reference(dense, members, sweeps=31):
    (scaled_matrix, scale), initial_labels, expected_paths = (
        dense.scaled(),
        index_labels_by_side(members, "start_labels"),
        {},
    )
    unvisited = [([], np.arange(len(dense.rows)), np.arange(len(dense.cols)))]
    while unvisited:
        path, rows, cols = unvisited.pop()
        block, col_labels, criteria = (
            scaled_matrix[np.ix_(rows, cols)],
            [initial_labels["col", dense.cols[j]][len(path)] for j in cols],
            [],
        )
        while len(criteria) < sweeps and (
            len(criteria) < 2 or abs(criteria[-1] - criteria[-2]) > 1e-9 * scale
        ):
            row_labels = choose(scores := block @ one_hot(col_labels, 2))
            col_labels, criteria = choose(block.T @ one_hot(row_labels, 2)), [
                *criteria,
                scores.max(axis=1).sum(),
            ]
        if block[np.not_equal.outer(row_labels, col_labels)].sum() < 0:
            unvisited += [
                (
                    [*path, child],
                    rows[np.equal(row_labels, child)],
                    cols[np.equal(col_labels, child)],
                )
                for child in (0, 1)
            ]
        else:
            expected_paths |= {("row", dense.rows[i]): path for i in rows} | {
                ("col", dense.cols[j]): path for j in cols
            }
    assert index_labels_by_side(members, "path") == expected_paths
    assert all(
        (
            labels is None
            if key[0] == "row"
            else len(labels) == len(expected_paths[key]) + 1
        )
        for key, labels in initial_labels.items()
    )


def test_topic_tree_matches_reference_and_writes_nodes(spark, folder, tmp_path):
    members = fits.topic_tree_job(spark, folder, output=f"{tmp_path}/tree").collect()
    assert_tree_matches_reference(load_doc_term_matrix(folder), members)

    node_sizes = Counter(
        (tuple(member.path[:depth]), member.side)
        for member in members
        for depth in range(len(member.path) + 1)
    )
    leaves = {tuple(member.path) for member in members}
    expected_nodes = {
        (path, node_sizes[path, "row"], node_sizes[path, "col"], path in leaves)
        for path, _ in node_sizes
    }
    stored_nodes = rows_of(spark.read.parquet(f"{tmp_path}/tree/nodes"))
    assert [(tuple(path), *rest) for path, *rest in stored_nodes] == sorted(
        expected_nodes
    )
    assert len(leaves) > 2 and spark.read.parquet(
        f"{tmp_path}/tree/members"
    ).count() == len(members)


def test_distributed_and_single_task_fits_produce_same_tree(
    spark, monkeypatch, either_budget
):
    """Use a matrix with a negative total, one empty row and one empty column."""
    monkeypatch.setattr(topic_tree, "GROUPS_PER_PASS", 3)
    clustered_counts = np.random.default_rng(1).poisson(
        3 - 2.8 * np.equal.outer(np.arange(12) % 3, np.arange(9) % 3)
    )
    dense = Dense.of(-np.pad(clustered_counts, (0, 1)))
    distributed, single_task = (
        fit_topic_tree(dense.to_spark(spark), max_iterations=2, task_share=share)
        for share in (0, 1)
    )
    assert (
        rows_of(distributed.members) == rows_of(single_task.members)
        and single_task.nodes.count() > 3
    )
    assert_tree_matches_reference(dense, single_task.members.collect(), sweeps=3)


def test_node_split_avoids_shuffle_when_members_exceed_broadcast_limit(
    spark, monkeypatch
):
    dense = Dense.of(
        np.random.default_rng(2).poisson(
            0.2 + 3 * np.equal.outer(np.arange(130) % 2, np.arange(70) % 2)
        )
    )
    plans, original_halves = [], topic_tree._halves
    monkeypatch.setattr(
        topic_tree,
        "_halves",
        lambda labelled_df: plans.append(get_physical_plan(labelled_df))
        or original_halves(labelled_df),
    )
    with session_settings(
        spark,
        {BROADCAST_CONFIG_KEY: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        members = fit_topic_tree(
            dense.to_spark(spark), max_iterations=2, task_share=0.9
        ).members.collect()
    assert plans and not any("hashpartitioning" in plan for plan in plans)
    assert_tree_matches_reference(dense, members, sweeps=3)


def test_independent_matrix_yields_single_leaf_and_zero_sum_matrix_raises(spark):
    assert rows_of(fit_topic_tree(Dense.of(np.ones((3, 2))).to_spark(spark)).nodes) == [
        ([], 3, 2, True)
    ]
    with pytest.raises(ValueError, match="cannot be centred"):
        fit_topic_tree(Dense.of([[1, -1]]).to_spark(spark))


def reference_coherence(dense, term_ids):
    def npmi(x, y):
        joint_prob = (x & y).mean()
        return (
            -1
            if joint_prob == 0
            else (
                1
                if joint_prob == 1
                else -math.log(joint_prob / (x.mean() * y.mean()))
                / math.log(joint_prob)
            )
        )

    scores = [
        npmi(x, y)
        for x, y in combinations(
            (dense.a[:, dense.cols.index(j)] > 0 for j in term_ids), 2
        )
    ]
    return pytest.approx(np.mean(scores)) if scores else None


def test_cluster_coherence_matches_reference(spark, folder):
    dense = load_doc_term_matrix(folder)
    reference_fit = dense.fit(load_initial_term_labels(folder), 20)
    ranked_terms = sorted(dense.cols, key=lambda j: -reference_fit.col_scores[j])
    top_terms = [
        [j for j in ranked_terms if reference_fit.cols[j] == label][:10]
        for label in range(20)
    ]
    expected = [
        (label, term_ids, reference_coherence(dense, term_ids))
        for label, term_ids in enumerate(top_terms)
    ]
    assert rows_of(fits.term_cluster_coherence(spark, folder)) == expected
