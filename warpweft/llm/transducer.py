"""A minimal acyclic finite-state transducer from words to id sequences (Mihov and Maurel, 2000).

Each arc consumes one byte and emits zero or more ids. Ids common to all words that pass through an arc are emitted
as early as possible, so shared suffixes produce identical arcs and are stored only once. The file is an Arrow table
of arcs that is queried in place, so all workers on a machine share one memory-mapped copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from warpweft.llm.batches import lengths_to_offsets, to_flat_bytes, concat_lists
from warpweft.llm.files import create_file, open_file

MAX_WORD_BYTES = 128

# End-of-word marker, consumed by the final arc of every word.
_END_SYMBOL = 256
_N_SYMBOLS = 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "ids": pa.list_(pa.int32())}
)


def compile_transducer(
    lexicon: Iterable[tuple[bytes, Sequence[int]]], uri: str
) -> None:
    """Compile ``(word, ids)`` pairs into a transducer at ``uri``. Words must be unique and fit in ``MAX_WORD_BYTES``."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[tuple, tuple]], depth: int, n_emitted: int
    ) -> int:
        """Return the state id for sorted entries sharing a prefix of length ``depth``, reusing any equivalent state."""
        arcs = []
        for symbol, group in groupby(entries, lambda entry: entry[0][depth]):
            subtree = list(group)
            common_ids = (
                subtree[0][1]
                if len(subtree) == 1
                else commonprefix([ids for _, ids in subtree])
            )
            arcs.append(
                (
                    symbol,
                    (
                        0
                        if symbol == _END_SYMBOL
                        else build_state(subtree, depth + 1, len(common_ids))
                    ),
                    common_ids[n_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted(((*word, _END_SYMBOL), tuple(ids)) for word, ids in lexicon), 0, 0
    )
    arcs = [
        (state * _N_SYMBOLS + symbol, *rest)
        for state, state_arcs in enumerate(states)
        for symbol, *rest in state_arcs
    ]
    # Append a sentinel key that never matches, so lookups need no bounds check.
    arcs.append((len(states) * _N_SYMBOLS, 0, ()))
    schema = _ARC_SCHEMA.with_metadata({"start": str(start_state)})
    with create_file(uri) as sink, pa.ipc.new_file(sink, schema) as writer:
        writer.write_batch(pa.record_batch(list(map(list, zip(*arcs))), schema=schema))


class Transducer:
    """Reader for a compiled transducer. The file is memory-mapped if it is on a mounted file system."""

    def __init__(self, uri: str):
        reader = pa.ipc.open_file(open_file(uri))
        keys, targets, self._ids = reader.get_batch(0).columns
        self._keys = keys.to_numpy()
        self._targets = targets.to_numpy()
        self._start = int(reader.schema.metadata[b"start"])

    @property
    def n_states(self) -> int:
        return int(self._keys[-1] // _N_SYMBOLS)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the accepted words and their ids. Traversal is vectorized across words, one byte per step."""
        data, offsets = to_flat_bytes(words)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_SYMBOL)
        lengths = np.diff(offsets) + 1
        arc_by_position = np.full(len(symbols), -1, np.int32)
        positions = lengths_to_offsets(lengths)[:-1]
        states = np.full(len(words), self._start)
        while len(positions):
            lookup_keys = states.astype(np.int64) * _N_SYMBOLS + symbols[positions]
            arc_indices = np.searchsorted(self._keys, lookup_keys)
            is_match = self._keys[arc_indices] == lookup_keys
            arc_by_position[positions[is_match]] = arc_indices[is_match]
            is_active = is_match & (symbols[positions] != _END_SYMBOL)
            positions = positions[is_active] + 1
            states = self._targets[arc_indices[is_active]]
        is_accepted = arc_by_position[np.cumsum(lengths) - 1] >= 0
        emitted_ids = self._ids.take(arc_by_position[np.repeat(is_accepted, lengths)])
        return is_accepted, concat_lists(
            emitted_ids, lengths_to_offsets(lengths[is_accepted])
        )
