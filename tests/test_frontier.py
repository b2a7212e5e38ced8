"""Check that the distributed sweep shuffles only incremental updates."""

from collections import defaultdict

import numpy as np
import pyarrow.compute as pc

from tests.support.compare import rows_of
from tests.support.dense import Dense, index_labels_by_side, make_labels_df
from warpweft import FitSettings, fit
from warpweft.clustering import strips
from warpweft.clustering.routed_strips import RoutedStrips, concat_array_field


def test_shuffle_volume_shrinks_as_fewer_labels_change(spark, monkeypatch):
    rng = np.random.default_rng(0)
    shuffled_tables = defaultdict(list)
    dense = Dense.of(
        rng.poisson(
            0.01 + 0.08 * np.equal.outer(np.arange(1_500) % 4, np.arange(500) % 4)
        )
    )
    initial_labels = dict(enumerate(rng.integers(4, size=500).tolist()))

    def make_spy(name):
        original_method = getattr(RoutedStrips, name)
        return lambda *args: shuffled_tables[name].append(
            args[2].toArrow()
        ) or original_method(*args)

    monkeypatch.setattr(strips, "MAX_STRIP_ENTRIES", 2_000)
    for name in ("on_strips", "on_buckets"):
        monkeypatch.setattr(RoutedStrips, name, make_spy(name))
    model = fit(
        dense.to_spark(spark),
        FitSettings(4, method="block"),
        make_labels_df(spark, initial_labels),
    )
    assert (
        index_labels_by_side(model.labels.collect())
        == dense.fit(initial_labels, 4).labels
    )

    to_strips = shuffled_tables["on_strips"][1:]
    to_buckets = shuffled_tables["on_buckets"][1:]
    n_strips = len(pc.unique(to_strips[0]["strip"]))
    is_update = pc.field("strip").is_valid() & pc.field("bucket").is_valid()
    states = [
        dense.fit(initial_labels, 4, sweeps=n + 1) for n in range(len(to_buckets))
    ]
    for before, after, weights, labels in zip(
        states, states[1:], to_buckets[1:], to_strips[1:]
    ):
        changed_rows = [i for i in dense.rows if before.rows[i] != after.rows[i]]
        assert len(
            concat_array_field(weights.filter(is_update), "sums")
        ) <= 2 * np.count_nonzero(dense.a[changed_rows])
        n_changed_cols = len(before.cols.items() - after.cols.items())
        assert (
            n_changed_cols
            <= len(concat_array_field(labels.filter(is_update), "labels"))
            <= n_strips * n_changed_cols
        )
    assert (
        n_strips > 3
        and len(states) > 3
        and to_buckets[-1].nbytes < to_buckets[0].nbytes / 3
    )


def test_emptied_cluster_has_exactly_zero_weight(spark):
    """Three rows leave cluster 1 in successive sweeps. Subtracting their last-column values leaves a rounding error."""
    dense = Dense.of(
        [[9, 8, 0, 0, 0], [0, 4, 3, 0, -0.1], [0, 0, 2, 1, -0.2], [0, 0, 0, 0.5, -0.3]]
    )
    initial_labels = make_labels_df(spark, [0, 2, 2, 2, 1])
    row_model, block_model = (
        fit(
            dense.to_spark(spark),
            FitSettings(3, center=False, method=m),
            initial_labels,
        )
        for m in ("row", "block")
    )
    assert block_model.progress.sweeps > 3 and rows_of(block_model.labels) == rows_of(
        row_model.labels
    )
    assert rows_of(block_model.cols)[-1][:3] == (4, 2, 0.0)
