"""Top-N selection for tables with too many partitions for a plain ``orderBy`` and ``limit``."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, log2

_BINS_PER_DOUBLING = 16


def get_top_n_rows(df: DataFrame, score: Column, tie_breaker: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the highest positive ``score``, in descending order.

    ``df`` is scanned twice, so it should be materialized. A plain limit sends ``n`` rows from every partition to a
    single node. This function first uses a histogram of the scores to find a threshold that leaves little more than
    ``n`` rows in total.
    """
    score_bin = floor(log2(score) * _BINS_PER_DOUBLING)
    histogram = sorted(
        df.filter(score > 0).groupBy(score_bin).count().collect(), reverse=True
    )
    candidate_bins = (
        bin_id
        for (bin_id, _), cumulative_count in zip(
            histogram, accumulate(count for _, count in histogram)
        )
        if cumulative_count >= n
    )
    min_bin = next(candidate_bins, histogram[-1][0] if histogram else 0)
    return df.filter(score_bin >= min_bin).orderBy(score.desc(), tie_breaker).limit(n)
