"""Filter cutoffs with a statistical guarantee on the false rejection rate, using only DataFrame operations.

Implements Learn then Test (Angelopoulos et al., 2021). A third of the labelled rows is used to propose a cutoff for
each useful signal. Scaling all cutoffs by a *slack* factor gives a sequence of increasingly lenient filters. The
remaining rows form the holdout set, used to certify the strictest filter in each stratum whose exact binomial
(Clopper-Pearson) upper bound on the false rejection rate is within the limit. The significance level is divided
across strata (Bonferroni correction). Within a stratum the filters are nested, so testing them is a fixed-sequence
test and needs no further correction.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    when,
)

from warpweft.llm.columns import let_bind

SLACK_FACTORS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0)

_BISECTION_STEPS = 30
_TAIL_DEVIATIONS, _MIN_TAIL_TERMS = 20, 100
_BINS_PER_DOUBLING = 16
_MIN_SIGNAL = 1e-6

# Cost of rejecting a good row relative to the gain from rejecting a bad one, used when proposing cutoffs.
_FALSE_REJECTION_COST = 3


@dataclass(frozen=True)
class RiskLimit:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                f"false_rejection must lie between 0 and 1, and confidence between 0.5 and 1: {self}"
            )


def binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """Return ``P(X <= k)`` for ``X ~ Binomial(n, p)`` with ``k / n < p < 1``.

    Both tails are summed relative to the term at ``k`` using Horner's rule. Terms many standard deviations away
    are negligible in double precision and are skipped, so the cost grows only with the square root of ``k``.
    """
    odds = p / (1 - p)
    n_tail_terms = ceil(_TAIL_DEVIATIONS * sqrt(k)) + _MIN_TAIL_TERMS
    lower_range = sequence(greatest(k - n_tail_terms, lit(0)), k)
    upper_range = sequence(least(k + n_tail_terms, n), k)
    lower_tail = aggregate(
        lower_range, lit(1.0), lambda acc, i: 1 + acc * (i / (n - i + 1) / odds)
    )
    upper_tail = aggregate(
        upper_range, lit(1.0), lambda acc, i: 1 + acc * ((n - i) / (i + 1) * odds)
    )
    return let_bind(lower_tail, lambda lower: lower / (lower + upper_tail - 1))


def clopper_pearson_upper_bound(k: Column, n: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= k)`` in ``n`` trials is ``alpha`` (< 0.5)."""

    def bisect_step(interval: Column, midpoint: Column) -> Column:
        return when(
            binomial_cdf(k, n, midpoint) > alpha, array(midpoint, interval[1])
        ).otherwise(array(interval[0], midpoint))

    steps = array_repeat(lit(0), _BISECTION_STEPS)
    initial_interval = array(k / n, lit(1.0))
    final_interval = aggregate(
        steps,
        initial_interval,
        lambda acc, _: let_bind(
            (acc[0] + acc[1]) / 2, lambda mid: bisect_step(acc, mid)
        ),
    )
    return when(k < n, final_interval[1]).otherwise(1.0)


def compute_severity(
    signals: Mapping[str, Column], cutoffs: Mapping[str, float]
) -> Column:
    """Return the maximum signal-to-cutoff ratio. A filter rejects rows whose severity exceeds its slack factor."""
    return array_max(
        array(lit(0.0), *(signals[name] / cutoff for name, cutoff in cutoffs.items()))
    )


def propose_cutoffs(
    labelled_df: DataFrame, signals: Mapping[str, Column]
) -> dict[str, float]:
    """Greedily select cutoffs, each maximizing the gain on the rows not yet rejected, using the ``good`` label.

    Signals are non-negative, and higher is worse. A signal that offers no further gain gets no cutoff.
    """
    cutoffs: dict[str, float] = {}
    while remaining_signals := {
        name: signal for name, signal in signals.items() if name not in cutoffs
    }:
        best = _compute_cutoff_gains(
            labelled_df.filter(compute_severity(signals, cutoffs) <= 1),
            remaining_signals,
        ).first()
        if best is None:
            break
        cutoffs[best["signal"]] = best["cutoff"]
    return cutoffs


def _compute_cutoff_gains(
    labelled_df: DataFrame, signals: Mapping[str, Column]
) -> DataFrame:
    """Return cutoffs with positive gain, best first. Each lies midway between adjacent log-scale histogram bins."""
    signal_structs = (
        struct(lit(name).alias("signal"), value.alias("value"))
        for name, value in signals.items()
    )
    values_df = labelled_df.select("good", inline(array(*signal_structs)))
    bin_index = floor(log2(col("value") + _MIN_SIGNAL) * _BINS_PER_DOUBLING)
    bins_df = values_df.groupBy("signal", bin_index.alias("level")).agg(
        F.sum(when(col("good"), -_FALSE_REJECTION_COST).otherwise(1)).alias("gain"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    desc_window = Window.partitionBy("signal").orderBy(desc("level"))
    cumulative_df = bins_df.withColumns(
        {
            "gain": F.sum("gain").over(desc_window),
            "below": lead("most").over(desc_window),
        }
    )
    candidates_df = cumulative_df.filter("gain > 0 AND below IS NOT NULL").withColumn(
        "cutoff", expr("(least + below) / 2")
    )
    return candidates_df.orderBy(
        desc("gain"), expr("below / least"), "signal", desc("cutoff")
    )


def calibrate_slack(good_holdout_df: DataFrame, limit: RiskLimit) -> DataFrame:
    """Find the smallest certified slack factor per stratum, given good holdout rows ``(stratum, severity)``.

    Returns ``(stratum, slack, n_good, n_rejected, risk_bound)``. Strata with no certified slack factor are omitted.
    """
    rejection_counts = (
        struct(lit(s).alias("slack"), count_if(col("severity") > s).alias("n_rejected"))
        for s in SLACK_FACTORS
    )
    strata_df = good_holdout_df.groupBy("stratum").agg(
        count("*").alias("n_good"), array(*rejection_counts).alias("tests")
    )
    alpha = (1 - limit.confidence) / max(1, strata_df.count())

    n, k = col("n_good"), col("n_rejected")
    candidates_df = strata_df.select("stratum", n, inline("tests")).filter(
        k <= limit.false_rejection * n
    )
    bounds_df = candidates_df.withColumn(
        "risk_bound", clopper_pearson_upper_bound(k, n, alpha)
    )
    certified_df = bounds_df.filter(col("risk_bound") <= limit.false_rejection)
    strictest = F.min(struct("slack", n, k, "risk_bound")).alias("strictest")
    return (
        certified_df.groupBy("stratum").agg(strictest).select("stratum", "strictest.*")
    )
