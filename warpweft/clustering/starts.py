"""Random label initialization. For k-means initialization, see :mod:`warpweft.clustering.kmeans`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from warpweft.functions.labels import DEFAULT_SEED, seeded_label


def random_labels(ids: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return ``(id, label)`` with uniformly distributed labels that depend only on ``seed`` and the id."""
    return ids.select("id", seeded_label("id", k, seed).alias("label"))


def random_initial_labels(
    ids: DataFrame, k: int, n_runs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(id, labels)`` with one independent random label per run; run ``r`` uses ``seed + r``."""
    if n_runs < 1:
        raise ValueError(f"runs must be at least 1, got {n_runs}")
    return ids.select(
        "id",
        array(*(seeded_label("id", k, seed + run) for run in range(n_runs))).alias(
            "labels"
        ),
    )
