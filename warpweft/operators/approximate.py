"""Approximate statistics with error bounds, for planning and comparing fits on very large matrices."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    monotonically_increasing_id,
    percentile_approx,
    signum,
    when,
    xxhash64,
)

from warpweft.frames import create_small_df
from warpweft.functions.labels import DEFAULT_SEED, seeded_fraction
from warpweft.functions.numeric import sum_or_zero
from warpweft.matrix import Axis, SparseMatrix
from warpweft.operators.blocks import BlockWeights, criterion
from warpweft.operators.joins import lookup_join
from warpweft.operators.priority_sample import PrioritySample, priority_sample
from warpweft.operators.scoring import nullify_invalid_labels
from warpweft.storage import checkpoint

NO_CATEGORY = -1

# 2^15 HyperLogLog registers give a standard error of about 0.6%. Relative quantile rank error is at most 1 / accuracy.
_SKETCH_BITS = 15
_QUANTILE_ACCURACY = 2_000

# Probability that the true modularity falls outside the confidence interval.
_FAILURE_PROBABILITY = 1e-6
_ROUNDING_TOLERANCE = 1e-9

# Oversampling factor relative to the size needed for clusters of equal weight, and the cap on the sample size.
_SAMPLE_MARGIN = 1.5
_MAX_SAMPLE_SIZE = 1_000_000


def profile_by_category(
    matrix: SparseMatrix, row_labels: DataFrame, k: int
) -> DataFrame:
    """Return the exact entry count and sketch-based statistics for each row label.

    ``terms`` and ``cells`` are approximate distinct counts; ``p50_weight`` and ``p99_weight`` are approximate
    quantiles of the row sums. Rows without a valid label are reported under ``NO_CATEGORY``.
    """
    entries = matrix.annotated(rows=nullify_invalid_labels(row_labels, k)).fillna(
        {"label": NO_CATEGORY}
    )
    counts = entries.groupBy("label").agg(
        count("*").alias("entries"),
        hll_sketch_estimate(hll_sketch_agg("j", _SKETCH_BITS)).alias("terms"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64("i", "j"), _SKETCH_BITS)).alias(
            "cells"
        ),
    )
    weights = (
        entries.groupBy("label", "i").agg(F.sum("v").alias("weight")).groupBy("label")
    )
    quantiles = weights.agg(
        percentile_approx("weight", [0.5, 0.99], _QUANTILE_ACCURACY).alias("q")
    )
    return counts.join(
        quantiles.selectExpr("label", "q[0] AS p50_weight", "q[1] AS p99_weight"),
        "label",
    )


def find_heavy_hitter_columns(
    entries: DataFrame, min_fraction: float = 0.001
) -> DataFrame:
    """Return ``(j, entries)`` for the columns with at least ``min_fraction`` of the entries.

    The counts are exact, because map-side aggregation before the shuffle makes them cheaper than a sketch.
    """
    counts = checkpoint(entries.groupBy("j").agg(count("*").alias("entries")))
    return counts.filter(
        col("entries") >= min_fraction * counts.agg(sum_or_zero("entries")).first()[0]
    )


def estimate_modularity(
    matrix: SparseMatrix,
    row_labels: DataFrame,
    col_labels: DataFrame,
    k: int,
    *,
    tolerance: float = 0.01,
    entry_id: Column | None = None,
    n_counts: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return modularity as ``(estimate, lower_bound, upper_bound)``, with bounds within ``tolerance`` of the estimate.

    The entries are scanned once to draw a ``priority_sample``, whose size depends on ``tolerance`` and not on the
    matrix. Only the sample is joined to the labels. Entries are sampled in proportion to their weight, so a few large
    values cannot distort the estimate. If positive and negative weights cancel enough to make the interval too wide,
    the function retries with a larger sample and eventually falls back to the exact modularity.

    ``entry_id`` distinguishes duplicate entries so that each is sampled independently. The default is deterministic
    as long as the input partitioning is unchanged. ``n_counts`` is a conservative (low) estimate of the number of
    entries with magnitude 1 or more; it speeds up the scan without affecting the result.
    """
    uniform_draw = seeded_fraction(
        seed, "i", "j", monotonically_increasing_id() if entry_id is None else entry_id
    )
    sample_size = math.ceil(
        _SAMPLE_MARGIN * math.log(2 / _FAILURE_PROBABILITY) / (2 * tolerance**2)
    )
    margin = math.inf
    while margin > tolerance and sample_size <= _MAX_SAMPLE_SIZE:
        sample = priority_sample(
            matrix.stored, sample_size, uniform_draw, floor=n_counts // sample_size
        )
        block_sums = _estimate_block_weights(matrix, sample, row_labels, col_labels, k)
        sample_size = 8 * sample_size
        if (blocks := BlockWeights(block_sums, k)).total != 0:
            estimate = blocks.criterion / blocks.total
            margin = _margin_of_error(blocks, block_sums, sample.threshold)
    if margin > tolerance:
        estimate = criterion(matrix, row_labels, col_labels, k).first().modularity
        margin = _ROUNDING_TOLERANCE
    row = (estimate, estimate - margin, estimate + margin)
    return create_small_df(
        matrix.spark, [row], "estimate double, lower_bound double, upper_bound double"
    )


def _estimate_block_weights(
    matrix: SparseMatrix,
    sample: PrioritySample,
    row_labels: DataFrame,
    col_labels: DataFrame,
    k: int,
) -> list[Row]:
    """Return unbiased estimates of each block's ``weight`` and of that estimate's ``variance``."""
    sample_df, sample_size, threshold = sample
    for key, axis, labels, side in ("i", matrix.rows, row_labels, "row"), (
        "j",
        matrix.cols,
        col_labels,
        "col",
    ):
        lookup_df = _lookup_sample_labels(
            sample.entries, key, sample_size, axis, labels, k
        ).toDF(key, f"{side}_label")
        sample_df = lookup_join(sample_df, lookup_df, key, max_rows=sample_size)
    # Multiply by the threshold after summing, so that integer sums stay exact and the result is deterministic.
    small = when(F.abs("v") < threshold, col("v"))
    large = when(F.abs("v") >= threshold, col("v"))
    weight = threshold * sum_or_zero(signum(small)) + sum_or_zero(large)
    variance = threshold * (threshold * count(small) - sum_or_zero(F.abs(small)))
    return (
        sample_df.groupBy("row_label", "col_label")
        .agg(weight.alias("weight"), variance.alias("variance"))
        .collect()
    )


def _lookup_sample_labels(
    sample: DataFrame, key: str, size: int, axis: Axis, labels: DataFrame, k: int
) -> DataFrame:
    """Return ``(id, label)`` for sampled ids on the axis. Broadcasts the sample so the tables are only scanned."""
    candidates = axis.ids.selectExpr("id", f"{k} AS label").unionByName(
        nullify_invalid_labels(labels, k)
    )
    matched_df = lookup_join(
        candidates,
        sample.selectExpr(f"{key} AS id"),
        "id",
        "left_semi",
        max_rows=size,
        hot=dict,
    )
    labels_by_id = matched_df.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("mark")
    )
    return labels_by_id.filter(col("mark") == k).drop("mark")


def _margin_of_error(
    blocks: BlockWeights, block_sums: list[Row], threshold: float
) -> float:
    """Return the Bernstein error bound for the modularity, linearised in the block weights around the estimate."""
    proportions = blocks.weights / blocks.total
    rows = np.append(blocks.row_masses, 0) / blocks.total
    cols = np.append(blocks.col_masses, 0) / blocks.total
    diagonal = np.diag(np.append(np.ones(blocks.k), 0))
    gradient = (
        diagonal
        - (diagonal * proportions).sum()
        - cols[:, None]
        - rows
        + 2 * rows @ cols
    ) / blocks.total

    variance = math.fsum(
        block.variance * gradient[block.row_label, block.col_label] ** 2
        for block in block_sums
    )
    log_term = math.log(2 / _FAILURE_PROBABILITY)
    max_increment = threshold * float(np.abs(gradient).max())
    return (
        math.sqrt(2 * log_term * variance)
        + 3 * log_term * max_increment
        + _ROUNDING_TOLERANCE
    )
