"""Store token ids as fixed-length sequences in Arrow IPC streams that a trainer can memory-map.

An output directory contains ``shards/`` and a Parquet ``manifest`` table listing the shards in order. Each shard
consists of two streams:

* ``NAME.tokens.arrows``: one row per sequence, with the fixed-size lists ``input_ids``, ``attention_mask``
  (false for the padding at the end of a shard) and ``document_starts`` (true at each document's first token).
  Documents are packed contiguously and may span sequences.
* ``NAME.documents.arrows``: ``doc_id`` and ``n_tokens`` of the shard's documents, in order.

Every batch in a token stream except the last has the same byte size, so the offset of any sequence can be
computed directly and the sequence read zero-copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from warpweft.llm.batches import lengths_to_offsets, pack_ids, slice_by_bytes
from warpweft.llm.columns import sanitize_text
from warpweft.llm.files import make_attempt_filename, create_file, open_file
from warpweft.llm.tokenizing import BatchTokenizer
from warpweft.packing import Batches
from warpweft.partitioning import task_count
from warpweft.storage import qualify_path, require_paths_absent, write_table

_MANIFEST_SCHEMA = "name string, n_documents long, n_tokens long, n_sequences long, first_token long, first_sequence long"
_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
_MIN_SHARD_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenLayout:
    """Sequence packing settings. ``end_id`` terminates each document and ``pad_id`` pads a shard's last sequence."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2_048
    batch_sequences: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.end_id, self.pad_id) < 0
            or min(self.sequence_length, self.batch_sequences) < 1
        ):
            raise ValueError(
                f"ids must not be negative and lengths must be positive: {self}"
            )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    layout: TokenLayout,
    shard_text_bytes: int = 128 << 20,
) -> DataFrame:
    """Tokenize ``docs`` into the new directory ``path`` in ascending ``doc_id`` order and return the manifest.

    Every row is written. Null or empty text produces only the end id, and long text spans multiple sequences. Null
    ``doc_id`` values sort first, ties are broken by a hash of the text, and other columns are ignored. Empty input
    produces an empty manifest. Token ids are stored as uint16 if the vocabulary fits, otherwise as uint32.
    """
    spark = docs.sparkSession
    require_paths_absent(spark, path)
    folder = f"{qualify_path(spark, path)}/shards"
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    n_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = task_count(spark, n_bytes, _MIN_SHARD_BYTES, shard_text_bytes)

    # The last two keys prevent skew: rows sharing a doc_id, even exact duplicates, can be spread across shards.
    sort_keys = {
        "doc_id": col("doc_id").cast("long"),
        "digest": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    keyed_df = docs.select("doc_id", sanitize_text("text").alias("text")).withColumns(
        sort_keys
    )
    sorted_df = (
        keyed_df.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards_df = sorted_df.mapInArrow(
        lambda batches: _write_shard(
            batches, folder, tokenizer_broadcast.value, layout
        ),
        "name string, n_documents long, n_tokens long, n_sequences long",
    )
    window = Window.orderBy("name")
    offset_cols = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(window) - col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    return write_table(shards_df.withColumns(offset_cols), f"{path}/manifest")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of token files as ``(doc_id, start, n_tokens, ids)``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` contains the token ids, including
    the end id, packed as little-endian uint32.
    """
    folder = f"{qualify_path(spark, path)}/shards"
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def read_shards(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_documents(
                f"{folder}/{shard['name']}", shard["first_token"]
            )

    partitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return partitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for the sequences in the token stream at ``uri``. Does not require Spark."""

    def __init__(self, uri: str):
        self._file = open_file(uri)
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self._first_batch_at = self._file.tell()
        self._batch_sequences = self._next_batch().num_rows
        self._batch_bytes = self._file.tell() - self._first_batch_at
        self.sequence_length = self._schema.field("input_ids").type.list_size

    def sequence(self, index: int) -> dict[str, pa.Array]:
        """Return the token ids and masks of one sequence as zero-copy views of the file."""
        batch_index, row_index = divmod(index, self._batch_sequences)
        batch = self._batch(batch_index)
        return {name: batch[name][row_index].values for name in self._schema.names}

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the non-empty range ``[start, stop)``, which may span sequences."""
        batch_tokens = self._batch_sequences * self.sequence_length
        first_batch = start // batch_tokens
        last_batch = (stop - 1) // batch_tokens
        chunks = [
            self._batch(index)["input_ids"].values.to_numpy()
            for index in range(first_batch, last_batch + 1)
        ]
        return np.concatenate(chunks)[
            start - first_batch * batch_tokens : stop - first_batch * batch_tokens
        ]

    def _batch(self, index: int) -> pa.RecordBatch:
        self._file.seek(self._first_batch_at + index * self._batch_bytes)
        return self._next_batch()

    def _next_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)


class _SequenceWriter:
    """Packs a stream of tokenized documents into fixed-size batches of fixed-length sequences."""

    def __init__(self, sink: pa.NativeFile, layout: TokenLayout, vocab_size: int):
        id_type = (
            np.uint16
            if max(vocab_size - 1, layout.end_id, layout.pad_id) < 1 << 16
            else np.uint32
        )
        dtypes = {
            "input_ids": pa.from_numpy_dtype(id_type),
            "attention_mask": pa.bool_(),
            "document_starts": pa.bool_(),
        }
        self._schema = pa.schema(
            {
                name: pa.list_(dtype, layout.sequence_length)
                for name, dtype in dtypes.items()
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._layout = layout
        self._ids = np.empty(0, id_type)
        self._starts = np.empty(0, bool)
        self.n_tokens = self.n_sequences = 0

    def add(self, documents: pa.ListArray) -> np.ndarray:
        """Append documents, terminating each with the end id, and return their lengths including that id."""
        lengths = documents.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            documents.flatten().to_numpy().astype(self._ids.dtype),
            np.cumsum(lengths),
            self._layout.end_id,
        )
        is_start = np.zeros(len(ids), bool)
        is_start[lengths_to_offsets(lengths + 1)[:-1]] = True
        self._ids, self._starts = np.concatenate([self._ids, ids]), np.concatenate(
            [self._starts, is_start]
        )
        batch_tokens = self._layout.batch_sequences * self._layout.sequence_length
        while len(self._ids) >= batch_tokens:
            self._write(batch_tokens)
        return lengths + 1

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()

    def _write(self, n_tokens: int) -> None:
        sequence_length = self._layout.sequence_length
        padding = (0, -n_tokens % sequence_length)
        ids = np.pad(self._ids[:n_tokens], padding, constant_values=self._layout.pad_id)
        flat_columns = [
            ids,
            np.pad(np.ones(n_tokens, bool), padding),
            np.pad(self._starts[:n_tokens], padding),
        ]
        columns = [
            pa.FixedSizeListArray.from_arrays(values, sequence_length)
            for values in flat_columns
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._starts = self._ids[n_tokens:], self._starts[n_tokens:]
        self.n_tokens += n_tokens
        self.n_sequences += len(ids) // sequence_length


def _write_shard(
    batches: Batches, folder: str, tokenizer_json: str, layout: TokenLayout
) -> Batches:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_name = make_attempt_filename()
    tokenizer = BatchTokenizer(tokenizer_json)
    n_documents = 0
    with (
        create_file(f"{folder}/{shard_name}.tokens.arrows") as token_file,
        create_file(f"{folder}/{shard_name}.documents.arrows") as document_file,
        pa.ipc.new_stream(document_file, _DOCUMENT_SCHEMA) as document_writer,
    ):
        sequence_writer = _SequenceWriter(token_file, layout, tokenizer.n_ids)
        for chunk in chain([first_chunk], chunks):
            lengths = sequence_writer.add(tokenizer(chunk["text"]))
            document_writer.write_batch(
                pa.record_batch([chunk["doc_id"], lengths], schema=_DOCUMENT_SCHEMA)
            )
            n_documents += len(chunk)
        sequence_writer.close()
    counts = {
        "n_documents": n_documents,
        "n_tokens": sequence_writer.n_tokens,
        "n_sequences": sequence_writer.n_sequences,
    }
    yield pa.RecordBatch.from_pylist([{"name": shard_name, **counts}])


def _read_documents(shard_prefix: str, first_token: int) -> Iterator[pa.RecordBatch]:
    shard = TokenShard(f"{shard_prefix}.tokens.arrows")
    tokens_read = 0
    with open_file(f"{shard_prefix}.documents.arrows") as document_file:
        for batch in pa.ipc.open_stream(document_file):
            offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            ids = pack_ids(shard.ids(tokens_read, tokens_read + offsets[-1]), offsets)
            yield batch.add_column(
                1, "start", pa.array(first_token + tokens_read + offsets[:-1])
            ).append_column("ids", ids)
            tokens_read += offsets[-1]
