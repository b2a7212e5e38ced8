"""Metrics for evaluating a clustering against ground-truth categories."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from warpweft.frames import create_small_df


def build_contingency_table(clusters: DataFrame, categories: DataFrame) -> DataFrame:
    """Return ``(cluster, category, n)`` counts over the ids that have a label in both inputs."""
    label_pairs = clusters.selectExpr("id", "label AS cluster").join(
        categories.selectExpr("id", "label AS category"), "id"
    )
    return (
        label_pairs.dropna()
        .groupBy("cluster", "category")
        .count()
        .withColumnRenamed("count", "n")
    )


def agreement_scores(contingency_table: DataFrame) -> DataFrame:
    """Compute purity, normalised mutual information and adjusted Rand index from ``build_contingency_table`` output.

    Mutual information is normalised by the arithmetic mean of the two entropies. A score whose denominator
    is 0 is null. The table is safe to collect: it has one row per pair of labels, regardless of the number of ids.
    """
    cells = contingency_table.collect()
    cluster_sizes = Counter()
    category_sizes = Counter()
    majority_counts = Counter()
    for cluster, category, count in cells:
        cluster_sizes[cluster] += count
        category_sizes[category] += count
        majority_counts[cluster] = max(majority_counts[cluster], count)
    n = cluster_sizes.total()

    mutual_info = math.fsum(
        count
        / n
        * math.log(count * n / (cluster_sizes[cluster] * category_sizes[category]))
        for cluster, category, count in cells
    )
    entropy_sum = math.fsum(
        size / n * math.log(n / size)
        for size in [*cluster_sizes.values(), *category_sizes.values()]
    )

    # Use Python integers to stay exact; the products overflow 64 bits at about 100,000 ids.
    joint_pairs = _pairs(cell.n for cell in cells)
    total_pairs = _pairs([n])
    cluster_pairs = _pairs(cluster_sizes.values())
    category_pairs = _pairs(category_sizes.values())
    chance_term = cluster_pairs * category_pairs
    ari = _safe_divide(
        2 * (joint_pairs * total_pairs - chance_term),
        (cluster_pairs + category_pairs) * total_pairs - 2 * chance_term,
    )

    row = (
        n,
        _safe_divide(majority_counts.total(), n),
        _safe_divide(2 * mutual_info, entropy_sum),
        ari,
    )
    return create_small_df(
        contingency_table.sparkSession,
        [row],
        "n_docs long, purity double, nmi double, ari double",
    )


def _pairs(sizes: Iterable[int]) -> int:
    return sum(math.comb(size, 2) for size in sizes)


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None
