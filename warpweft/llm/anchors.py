"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2012).

Anchors are the codewords of a covering code, so every fingerprint has a *home* anchor within the covering radius.
Any match within the distance threshold is then within radius plus threshold of that home anchor. Each fingerprint is
therefore replicated to all anchors in that range (the probe side) and compared with the fingerprints whose home is
that anchor (the build side). Anchors below its own home are skipped, because a pair only needs to be compared at the
higher of its two home anchors.

A code over all 64 bits would need thousands of replicas. However, two fingerprints within distance ``d`` are within
``d // 2`` on their low halves or within ``(d - 1) // 2`` on their high halves. Each half is therefore covered
separately, by the perfect Hamming code on 31 of its bits: 2**26 anchors, radius 1. At distance 4 this gives 87 replicas
on average, and two unrelated fingerprints are compared with a probability of about 1 in 400,000.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import combinations
from operator import xor
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    posexplode,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from warpweft.frames import create_small_df
from warpweft.llm.components import LINK_SCHEMA, contract
from warpweft.operators.joins import lookup_join
from warpweft.packing import Batches
from warpweft.partitioning import task_count
from warpweft.storage import checkpoint

MAX_DISTANCE = 7

_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1

# Minimum and maximum number of replicas written per task.
_REPLICAS_PER_TASK_RANGE = 500_000, 16_000_000

# To mitigate skew, an anchor with more build rows (residents) or probe rows (visitors) than these limits is split
# into a grid of tiles that are partitioned independently.
_TILE_RESIDENTS = 1 << 10
_TILE_VISITORS = 1 << 18
_CENSUS_ONE_IN = 32


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(child, parent)`` edges that connect distinct ``fingerprint`` values within ``max_distance``.

    The edges give the same connected components as the full set of matching pairs. Pairs are contracted as they are
    found, so the edge count for a cluster of near-duplicates is linear in its size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {MAX_DISTANCE}, got {max_distance}"
        )
    spark = fingerprints.sparkSession
    offsets = _anchor_offsets(spark, max_distance)
    # Fingerprints are tiny, so size partitions by the number of output replicas rather than by input size.
    n_replicas = fingerprints.count() * fmean(
        len(row.flips) for row in offsets.collect()
    )
    repartitioned = fingerprints.repartition(
        task_count(spark, n_replicas, *_REPLICAS_PER_TASK_RANGE), "fingerprint"
    )
    replicas = lookup_join(
        _replicate_to_anchors(repartitioned, offsets),
        _estimate_skewed_anchors(fingerprints, offsets),
        "anchor",
        "left",
    )
    tiled = _assign_tiles(replicas.fillna(1, ["n_rows", "n_columns"])).repartition(
        shiftright("place", 1)
    )
    return tiled.sortWithinPartitions("place").mapInArrow(
        lambda batches: _compare(batches, max_distance), LINK_SCHEMA
    )


def _anchor_offsets(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build a lookup table (at most 64 rows) of the XOR masks that reach nearby anchors, per half and syndrome.

    The first mask gives the home anchor. Bit ``b`` has syndrome ``b + 1``, and anchors are the words whose set bits'
    syndromes XOR to zero.
    """
    offsets = defaultdict(list)
    for half in range(2 if max_distance else 1):
        for n_flips in range((max_distance - half) // 2 + 2):
            for bits in combinations(range(_CODE_BITS), n_flips):
                offsets[half, reduce(xor, (bit + 1 for bit in bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
    rows = [(*key, flips) for key, flips in offsets.items()]
    return create_small_df(spark, rows, "half int, syndrome int, flips array<long>")


def _replicate_to_anchors(fingerprints: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return ``(fingerprint, anchor, is_home)`` replicas. The bit above the codeword identifies the anchor's half."""
    halves = [shiftrightunsigned("fingerprint", 32 * half) for half in range(2)]
    points = [
        bits.bitwiseAND(2**_CODE_BITS - 1) + (half << _CODE_BITS)
        for half, bits in enumerate(halves)
    ]
    point = col("point")

    def compute_parity(check_bit: int) -> Column:
        mask = sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        return bit_count(point.bitwiseAND(mask)) % 2

    points_df = fingerprints.select(
        "fingerprint", posexplode(array(*points)).alias("half", "point")
    )
    points_df = points_df.withColumn(
        "syndrome",
        sum(
            compute_parity(check_bit) * 2**check_bit for check_bit in range(_CHECK_BITS)
        ),
    )
    replicas = points_df.join(broadcast(offsets), ["half", "syndrome"]).withColumn(
        "flip", explode("flips")
    )
    anchor = point.bitwiseXOR(col("flip"))
    home = point.bitwiseXOR(col("flips")[0])
    return replicas.filter(anchor >= home).select(
        "fingerprint", anchor.alias("anchor"), (anchor == home).alias("is_home")
    )


def _estimate_skewed_anchors(fingerprints: DataFrame, offsets: DataFrame) -> DataFrame:
    """Estimate the tile grid ``(anchor, n_rows, n_columns)`` of each skewed anchor from a sample.

    The estimate only affects partitioning, never the result.
    """
    sample = fingerprints.filter(xxhash64("fingerprint") % _CENSUS_ONE_IN == 0)
    grids = (
        _replicate_to_anchors(sample, offsets)
        .groupBy("anchor")
        .agg(
            (floor(count_if("is_home") * _CENSUS_ONE_IN / _TILE_RESIDENTS) + 1).alias(
                "n_rows"
            ),
            (floor(count("*") * _CENSUS_ONE_IN / _TILE_VISITORS) + 1).alias(
                "n_columns"
            ),
        )
    )
    return checkpoint(grids.filter("n_rows * n_columns > 1"))


def _assign_tiles(replicas: DataFrame) -> DataFrame:
    """Assign replicas to tiles and return ``(place, fingerprint)``.

    Each replica probes one column of the tile grid; home replicas are also added to the build side of one row.
    ``place`` packs the anchor, the tile and the join side (lowest bit), so a tile's build rows sort immediately
    before its probe rows.
    """
    with_side = replicas.withColumn(
        "visits", explode(expr("IF(is_home, array(0, 1), array(1))"))
    )
    exploded = with_side.withColumn(
        "step", explode(expr("sequence(0L, IF(visits = 1, n_rows, n_columns) - 1)"))
    )
    tile_row = "IF(visits = 1, step, pmod(hash(fingerprint), n_rows))"
    tile_col = "IF(visits = 1, pmod(hash(fingerprint), n_columns), step)"
    sort_key = f"shiftleft(anchor, 32) + 2 * ({tile_row} * n_columns + {tile_col}) + visits AS place"
    return exploded.selectExpr(sort_key, "fingerprint")


def _compare(batches: Batches, max_distance: int) -> Batches:
    """Stream each tile's probe rows against its build rows. Only one tile's build rows are buffered across batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        keys = rows["place"].to_numpy()
        fingerprints = rows["fingerprint"].to_numpy()
        is_probe = keys & 1 == 1
        build_keys = keys[~is_probe]
        build_values = fingerprints[~is_probe]
        probe_values = fingerprints[is_probe]
        starts = np.searchsorted(build_keys, keys[is_probe] - 1)
        counts = np.searchsorted(build_keys, keys[is_probe]) - starts
        yield from contract(
            _find_close_pairs(probe_values, build_values, starts, counts, max_distance)
        )
        buffered = [rows.filter(keys == keys[-1] & ~1)]


def _find_close_pairs(
    probe_values: np.ndarray,
    build_values: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    max_distance: int,
) -> Batches:
    """Compare each probe value with ``counts`` build values beginning at ``starts``, without materializing all pairs.

    Each iteration compares every active probe with its next candidate. Probes are sorted by descending candidate
    count, so the active ones always form a prefix.
    """
    order = np.argsort(-counts, kind="stable")
    probe_values = probe_values[order]
    starts = starts[order]
    for offset, n_active in enumerate(
        len(counts) - np.cumsum(np.bincount(counts))[:-1]
    ):
        candidates = build_values[offset:].take(starts[:n_active])
        distances = np.bitwise_count(
            (probe_values[:n_active] ^ candidates).view(np.uint64)
        )
        matches = np.flatnonzero(distances <= max_distance)
        if len(matches := matches[distances[matches] > 0]):
            yield pa.record_batch(
                {"child": probe_values[matches], "parent": candidates[matches]}
            )
