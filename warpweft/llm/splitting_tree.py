"""Assign blocks from multiple sources to shards as a global shuffle would, without performing one.

Each source has an exact block quota. A binary tree over the shards recursively splits the quotas using multivariate
hypergeometric samples, which model how many blocks of each source a uniform shuffle places in the left half. This
gives each shard a block count and a start offset for every source. The shard takes that slice of a keyed permutation
of the source's blocks, disjoint from every other shard's slice, and shuffles its blocks locally.

Every sample is seeded by its tree node. Each task can therefore traverse from the root to its own shards without
coordinating with other tasks, and a retried task produces the same blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from warpweft.llm.batches import concat_ranges, splitmix64_mix

BLOCK_SCHEMA = (
    "shard int, position long, source_id int, epoch int, block long, block_words long"
)

_FEISTEL_ROUNDS = 8


def multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts for a uniform sample without replacement. Unlike NumPy, supports over 10^9 items.

    Items are added or removed independently, with the probability that gives ``sample_size`` in expectation, until the
    size is exact. Each step treats all items identically, so all subsets of that size are equally likely.
    """
    sampled = np.zeros_like(counts)
    while deficit := sample_size - sampled.sum():
        pool = counts - sampled if deficit > 0 else sampled
        sampled += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sampled


def feistel_permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    Uses a Feistel network on the next even bit width, with cycle walking until the result is in range.
    """
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64_mix(splitmix64_mix(key + round_index) ^ right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


class BlockQuotas(NamedTuple):
    """The slice of each source's block sequence assigned to ``shards``: ``counts`` blocks starting at ``firsts``."""

    shards: range
    sources: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


class SplittingTree:
    """Distributes blocks across evenly sized shards of at most ``shard_blocks`` blocks.

    Source ``s`` has ``source_sizes[s]`` words and contributes ``target_words[s]``. Sources are read in epochs. Each
    epoch has its own permutation of the full blocks, followed by the trailing partial block. A source's final block
    is truncated to meet its target exactly.
    """

    def __init__(
        self,
        source_sizes: np.ndarray,
        target_words: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self._sizes = source_sizes
        self._taken = target_words
        self._block_words = block_words
        self._seed = seed % 2**64
        self._epoch_blocks = -(-source_sizes // block_words)
        full_epochs, remainder = np.divmod(target_words, source_sizes.clip(min=1))
        self.quotas = full_epochs * self._epoch_blocks - (-remainder // block_words)
        self.n_blocks = int(self.quotas.sum())
        self.n_shards = -(-self.n_blocks // shard_blocks)

    def leaves(self, shard_range: range) -> Iterator[BlockQuotas]:
        """Yield the quotas for each shard in ``shard_range``."""
        sources = np.arange(len(self.quotas))
        stack = [
            BlockQuotas(
                range(self.n_shards), sources, np.zeros_like(sources), self.quotas
            )
        ]
        while stack:
            node = stack.pop()
            if max(node.shards.start, shard_range.start) >= min(
                node.shards.stop, shard_range.stop
            ):
                continue
            if len(node.shards) == 1:
                yield node
            else:
                stack += reversed(self._halves(node))

    def blocks(self, leaf: BlockQuotas) -> pa.RecordBatch:
        """Return one shard's blocks as ``BLOCK_SCHEMA`` rows."""
        sources = np.repeat(leaf.sources, leaf.counts)
        epochs, indices = np.divmod(
            concat_ranges(leaf.firsts, leaf.counts), self._epoch_blocks[sources]
        )
        source_sizes = self._sizes[sources]
        remaining_words = (
            np.minimum(source_sizes, self._taken[sources] - epochs * source_sizes)
            - indices * self._block_words
        )

        block_ids = indices.copy()
        n_full_blocks = source_sizes // self._block_words
        keys = splitmix64_mix(
            splitmix64_mix(np.uint64(sources << 32 | epochs)) + np.uint64(self._seed)
        )
        is_full = indices < n_full_blocks
        block_ids[is_full] = feistel_permute(
            indices[is_full], n_full_blocks[is_full], keys[is_full]
        )
        columns = {
            "shard": np.full(len(block_ids), leaf.shards.start, np.int32),
            "position": self._generator(leaf).permutation(len(block_ids)),
            "source_id": np.int32(sources),
            "epoch": np.int32(epochs),
            "block": block_ids,
            "block_words": remaining_words.clip(max=self._block_words),
        }
        return pa.record_batch(columns)

    def _halves(self, node: BlockQuotas) -> list[BlockQuotas]:
        left = node.shards[: len(node.shards) // 2]
        right = node.shards[len(node.shards) // 2 :]
        left_capacity = (
            self.n_blocks * left.stop // self.n_shards
            - self.n_blocks * left.start // self.n_shards
        )
        left_counts = multivariate_hypergeometric(
            self._generator(node), node.counts, left_capacity
        )
        children = (left, node.firsts, left_counts), (
            right,
            node.firsts + left_counts,
            node.counts - left_counts,
        )
        return [
            BlockQuotas(shards, node.sources[n > 0], starts[n > 0], n[n > 0])
            for shards, starts, n in children
        ]

    def _generator(self, node: BlockQuotas) -> np.random.Generator:
        return np.random.default_rng([self._seed, node.shards.start, node.shards.stop])
