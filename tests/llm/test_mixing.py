import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.texts import sort_rows, make_edge_case_rows, generate_text, table, words
from tests.support.compare import assert_matches_sql
from warpweft.llm import queries, queries_sql
from warpweft.llm.mixing import MixSettings, compute_capped_targets, mix_sources
from warpweft.llm.splitting_tree import (
    SplittingTree,
    multivariate_hypergeometric,
    feistel_permute,
)
from warpweft.llm.tables import read_table

SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCKS = MixSettings(share=1.5, max_epochs=2, block_words=64, shard_blocks=50)


def documents(spark, rows):
    return table(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS row", "0 AS shard", "0 AS source_id", "0 AS taken"
    )


def reference_targets(sizes, weights, share, max_epochs):
    """Compute targets by repeatedly capping sources and redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining = share * sum(sizes) - sum(max_epochs * sizes[n] for n in capped)
        words_per_weight = remaining / (
            sum(weight for n, weight in enumerate(weights) if n not in capped) or 1
        )
        targets = [
            max_epochs * size if n in capped else words_per_weight * weights[n]
            for n, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                n for n, size in enumerate(sizes) if targets[n] > max_epochs * size
            }
        ):
            return targets
        capped |= over_cap


def assert_usage_matches_weights(usage, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = [weight for weight, _ in zip(cycle([3, 1, 2]), names)]
    targets = dict(
        zip(
            names,
            reference_targets(
                [sizes[name] for name in names], weights, Fraction(3, 2), 2
            ),
        )
    )
    expected = [
        (i, len(words(text)), sizes[source], float(targets[source]))
        for i, text, source in rows
    ]
    assert sort_rows(row[:4] for row in usage) == sort_rows(expected)

    actual_totals = Counter()
    expected_totals = Counter()
    for name in names:
        expected_totals[sizes[name], float(targets[name])] += round(targets[name])
    for _, size, source_size, target, n_sampled in usage:
        epochs = round(target) / max(source_size, 1)
        assert (
            math.floor(epochs) * size
            <= n_sampled
            <= math.ceil(epochs) * size
            <= 2 * size
        )
        actual_totals[source_size, target] += n_sampled
    assert actual_totals == expected_totals


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 4))),
    st.fractions(0, 3),
    st.integers(1, 3),
)
def test_capped_targets_match_iterative_redistribution(sources, share, max_epochs):
    sizes = [size for size, _ in sources]
    weights = [Fraction(weight) for _, weight in sources]
    assert compute_capped_targets(
        sizes, weights, share, max_epochs
    ) == reference_targets(sizes, weights, share, max_epochs)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([5, 0, 2, 3])
    n_draws = 20_000
    frequencies = Counter(
        tuple(multivariate_hypergeometric(rng, counts, 4)) for _ in range(n_draws)
    )
    assert len(frequencies) == 11
    for sample, frequency in frequencies.items():
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(10, 4)
        assert sum(sample) == 4 and abs(
            frequency - n_draws * probability
        ) < 4 * math.sqrt(n_draws * probability)


def test_samples_from_huge_population_have_expected_std():
    rng = np.random.default_rng(0)
    counts = np.array([10**12, 3 * 10**12])
    samples = np.array(
        [multivariate_hypergeometric(rng, counts, 2 * 10**12) for _ in range(2_000)]
    )
    assert set(samples.sum(axis=1)) == {2 * 10**12}
    assert samples[:, 0].std() == pytest.approx(
        math.sqrt(2e12 * 1 / 4 * 3 / 4 * 1 / 2), rel=0.06
    )


@given(st.integers(1, 300), st.integers(0, 2**64 - 1))
def test_feistel_permute_returns_permutation_for_any_key(size, key):
    order = feistel_permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    ).tolist()
    assert sorted(order) == list(range(size)) and (size < 30 or order != sorted(order))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.floats(0, 3)), max_size=6),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_shards_are_balanced_disjoint_and_meet_exact_quotas(
    sources, block_words, shard_blocks
):
    sizes = np.int64([size for size, _ in sources])
    quotas = np.int64([size * epochs for size, epochs in sources])
    tree = SplittingTree(sizes, quotas, block_words, shard_blocks, seed=-1)
    shards = [tree.blocks(leaf) for leaf in tree.leaves(range(tree.n_shards))]
    assert shards == [
        tree.blocks(*tree.leaves(range(n, n + 1))) for n in range(tree.n_shards)
    ]

    read_counts = Counter()
    for shard in shards:
        assert sorted(shard["position"].to_pylist()) == list(range(len(shard)))
        assert max(map(len, shards)) - 1 <= len(shard) <= shard_blocks
        for _, _, source, epoch, block, n_words in zip(*shard.to_pydict().values()):
            read_counts.update(
                (source, epoch, block * block_words + n) for n in range(n_words)
            )
    assert set(read_counts.values()) <= {1} and all(
        word < sizes[source] for source, _, word in read_counts
    )
    assert np.array_equal(
        np.bincount(
            np.int64([source for source, *_ in read_counts]), minlength=len(quotas)
        ),
        quotas,
    )


def test_shard_composition_matches_uniform_shuffle():
    sizes = np.array([30_000, 70_000])
    tree = SplittingTree(sizes, sizes, block_words=1, shard_blocks=100, seed=0)
    blocks = pa.Table.from_batches(map(tree.blocks, tree.leaves(range(1_000))))
    sorted_blocks = blocks.sort_by([("shard", "ascending"), ("position", "ascending")])
    is_first_source = sorted_blocks["source_id"].to_numpy().reshape(1_000, 100) == 0
    assert is_first_source.sum(axis=1).var() == pytest.approx(100 * 0.3 * 0.7, rel=0.15)
    assert np.abs(is_first_source.mean(axis=0) - 0.3).max() < 0.06


def test_edge_case_rows_meet_targets_regardless_of_input_order(spark, either_budget):
    names = cycle(["b", "a", None, "", "é", "Z", "\U0001f600", "～"])
    rows = [(*row, next(names)) for row in make_edge_case_rows()] + [
        (200 + n, generate_text(n, 300), next(names)) for n in range(160)
    ]
    rows += [(7, "a much repeated row", "a")] * 100 + [(8, None, "wordless")]
    mixes = [
        mix_sources(documents(spark, input_rows), [3, 1, 2], SMALL_BLOCKS)
        for input_rows in (rows, rows[::-1])
    ]
    assert_usage_matches_weights(mixes[0].usage().collect(), rows)
    assert sort_rows(mixes[0].pieces.drop("row").collect()) == sort_rows(
        mixes[1].pieces.drop("row").collect()
    )


def test_written_shards_preserve_text_and_are_sorted_by_position(spark, tmp_path):
    rows = [
        (n, generate_text(n, 30 * n).replace("a ", "a\n\t"), "xyz"[n % 3])
        for n in range(30)
    ]
    docs = documents(spark, [*rows, rows[3]])
    mix = mix_sources(
        docs,
        {"x": 5, "y": 1},
        MixSettings(share=0.9, max_epochs=2, block_words=64, shard_blocks=50),
    )
    written_pieces = mix.write(docs, f"{tmp_path}/mix").collect()
    assert (
        sum(piece.n_words for piece in written_pieces)
        == mix.usage().groupBy().sum("taken").first()[0]
    )

    reconstructed = defaultdict(str)
    for piece in sorted(written_pieces, key=lambda piece: piece.first_word):
        assert (
            words(piece.text)
            == words(rows[piece.doc_id][1])[piece.first_word :][: piece.n_words]
        )
        reconstructed[piece.doc_id, piece.epoch] += piece.text
    assert all(
        reconstructed[n, epoch] == rows[n][1]
        for n in range(6, 30, 3)
        for epoch in (0, 1)
    )
    assert not any(rows[n][2] == "z" for n, _ in reconstructed)
    assert all(
        "xyz"[piece.source_id] == rows[piece.doc_id][2] for piece in written_pieces
    )

    files = [
        pq.read_table(path).to_pydict()
        for path in sorted(tmp_path.glob("mix/*.parquet"))
    ]
    assert [set(file["shard"]) for file in files] == [
        {n} for n in range(mix.n_shards)
    ] and mix.n_shards > 2
    assert all(file["position"] == sorted(file["position"]) for file in files)


def test_write_fails_if_documents_were_modified_or_deleted_after_mixing(
    spark, tmp_path
):
    rows = [(1, "one two", "a"), (2, "three", "a")]
    mix = mix_sources(documents(spark, rows), [1])
    assert (
        mix.write(
            documents(spark, [*rows, (3, "added", "a")]), f"{tmp_path}/more"
        ).count()
        == 2
    )
    for name, changed_rows in (
        ("gone", rows[:1]),
        ("edited", [rows[0], (2, "four", "a")]),
    ):
        with pytest.raises(PySparkException, match="document 2 has changed or gone"):
            mix.write(documents(spark, changed_rows), f"{tmp_path}/{name}")
        assert not list(tmp_path.glob(f"{name}/*.parquet"))


def test_empty_table(spark, tmp_path):
    mix = mix_sources(documents(spark, []), [1])
    assert (
        mix.usage().isEmpty()
        and mix.write(documents(spark, []), f"{tmp_path}/mix").isEmpty()
    )


def test_rejects_too_many_sources_and_invalid_weights(spark):
    docs = documents(spark, [(1, "one", "a"), (2, "two", "b")])
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(docs, [1], MixSettings(max_sources=1))
    with pytest.raises(ValueError, match="weights"):
        mix_sources(docs, {"a": -1})


def test_query_usage_matches_weights(spark, sample_tables):
    rows = (
        read_table(spark, sample_tables, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    usage_df = queries.source_mix(spark, sample_tables)
    assert_usage_matches_weights(usage_df.collect(), rows)
    assert_matches_sql(
        usage_df.drop("taken"), queries_sql.SOURCE_TARGETS, sample_tables
    )
