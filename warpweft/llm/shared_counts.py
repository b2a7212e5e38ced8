"""Distributed count aggregation that gives each block of a corpus the global counts of its own keys.

The full key table is never broadcast or collected. Each block range-partitions its sorted keys, a shuffle co-locates
the same range from a group of blocks (a ``team``), and the summed counts are routed back to the senders. If there are
more blocks than fit in one group, each group's merged range acts as a block at the next level. Regardless of corpus
size, a task therefore holds about one block's worth of keys in a bounded number of messages, and a key that occurs
in every block is summed by tree aggregation.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from warpweft.llm.batches import unique_with_inverse
from warpweft.packing import Batches

REQUEST_SCHEMA = "sender long, part long, keys binary, counts binary"
_REPLY_SCHEMA = "sender long, part long, totals binary, n_seen long"
_GROUP_RANGE_KEYS = ["team", "part"]


class CountExchange:
    """Aggregates counts across ``n_senders`` blocks.

    Assumes well-distributed, non-negative block ids and uniformly distributed ``key_bits``-bit keys.
    """

    def __init__(
        self,
        n_senders: int,
        key_bits: int,
        team_size: int = 256,
        n_input_partitions: int = 1,
    ):
        self._key_bits = key_bits
        self._team_size = max(2, team_size)
        self._n_teams = max(1, math.ceil(n_senders / self._team_size))
        self._fan_out = max(1, math.ceil(n_senders / self._n_teams))
        self._n_parts = n_input_partitions * self._fan_out

    def requests(
        self,
        sender: int,
        keys: np.ndarray,
        counts: np.ndarray,
        input_partition: int = 0,
    ) -> Batches:
        """Range-partition a block's sorted distinct keys and local counts into ``REQUEST_SCHEMA`` rows."""
        partitions = range(
            input_partition * self._fan_out, (input_partition + 1) * self._fan_out
        )
        offsets = np.searchsorted(
            keys,
            np.array(
                [
                    (partition << self._key_bits) // self._n_parts
                    for partition in partitions
                ],
                np.uint64,
            ),
        )
        rows = [
            {
                "sender": sender,
                "part": partition,
                "keys": _pack(_gaps(keys[start:stop])),
                "counts": _pack(counts[start:stop]),
            }
            for partition, (start, stop) in zip(
                partitions, pairwise([*offsets, len(keys)])
            )
            if start < stop
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def replies(self, requests_df: DataFrame) -> DataFrame:
        """Return one ``(sender, part, totals, n_seen)`` row per request. Decode a sender's rows with ``read_totals``.

        Summing ``n_seen`` over all rows gives the number of distinct keys with a positive total.
        """
        grouped_requests = requests_df.withColumn(
            "team", col("sender") % self._n_teams
        ).groupBy(*_GROUP_RANGE_KEYS)
        if self._n_teams == 1:
            return grouped_requests.applyInArrow(_reply_with_local_sums, _REPLY_SCHEMA)
        parent = CountExchange(
            self._n_teams, self._key_bits, self._team_size, self._n_parts
        )

        def build_parent_requests(group_key: tuple, messages: pa.Table) -> pa.Table:
            group_id, partition = (field.as_py() for field in group_key)
            keys, sums, _ = _merge_requests(messages)
            return pa.Table.from_batches(
                parent.requests(group_id, keys, sums, partition)
            )

        parent_replies_df = parent.replies(
            grouped_requests.applyInArrow(build_parent_requests, REQUEST_SCHEMA)
        )
        parent_replies_df = parent_replies_df.withColumns(
            {"team": col("sender"), "whole": expr(f"part DIV {parent._fan_out}")}
        )
        return grouped_requests.cogroup(
            parent_replies_df.groupBy("team", "whole")
        ).applyInArrow(_propagate_totals, _REPLY_SCHEMA)


def read_totals(replies: pa.Table) -> np.ndarray:
    """Decode one sender's replies into total counts, in key order."""
    return np.concatenate(
        [np.empty(0, np.uint64), *map(_unpack, replies.sort_by("part")["totals"])]
    ).view(np.int64)


def _merge_requests(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the requests' distinct keys, their summed counts, and each request's indices into those keys."""
    request_keys = [np.cumsum(_unpack(deltas)) for deltas in messages["keys"]]
    keys, inverse = unique_with_inverse(np.concatenate(request_keys))
    sums = np.bincount(
        inverse, np.concatenate([_unpack(counts) for counts in messages["counts"]])
    ).astype(np.int64)
    return keys, sums, np.split(inverse, np.cumsum(list(map(len, request_keys)))[:-1])


def _build_replies(
    messages: pa.Table, key_indices: list[np.ndarray], totals: np.ndarray, n_seen: int
) -> pa.Table:
    replies = messages.select(["sender", "part"]).append_column(
        "totals", [[_pack(totals[indices]) for indices in key_indices]]
    )
    return replies.append_column("n_seen", [[n_seen] + [0] * (len(messages) - 1)])


def _reply_with_local_sums(messages: pa.Table) -> pa.Table:
    _, sums, key_indices = _merge_requests(messages)
    return _build_replies(messages, key_indices, sums, int(np.count_nonzero(sums)))


def _propagate_totals(messages: pa.Table, from_above: pa.Table) -> pa.Table:
    return _build_replies(
        messages,
        _merge_requests(messages)[2],
        read_totals(from_above),
        sum(from_above["n_seen"].to_pylist()),
    )


_gaps = partial(np.diff, prepend=np.uint64(0))


def _pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers with zstd after byte shuffling (all first bytes, then all second bytes, and so on)."""
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    byte_planes = pa.decompress(
        buffer[8:], int.from_bytes(buffer[:8], "little"), "zstd"
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.ravel().view("<u8")
