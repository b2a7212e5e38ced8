import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, sort_rows, make_edge_case_rows, table
from warpweft.llm import queries
from warpweft.llm.files import read_tokenizer
from warpweft.llm.token_files import (
    TokenLayout,
    TokenShard,
    read_token_documents,
    write_token_files,
)
from warpweft.llm.tokenizing import BatchTokenizer

LAYOUT = TokenLayout(end_id=2, pad_id=7, sequence_length=16, batch_sequences=4)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("token files") / "out"
    manifest_df = write_token_files(
        table(spark, make_edge_case_rows()),
        str(path),
        tokenizer.to_str(),
        LAYOUT,
        100_000,
    )
    return path, manifest_df.orderBy("name").collect()


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_splitting_texts_preserves_token_ids(name):
    rng = random.Random(1)
    fragments = [
        *"     \n\n\t\r'.,!1aZé中 \u0085 　᠎​\x1f",
        "'s",
        "'ll",
        "the",
        "한",
        "<|endoftext|>",
    ]
    fragments += ["\nThe", "\n\nan", "Ж", "×", "\0"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)
    ] + EDGE_CASE_TEXTS[1:]
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(name))
    batch_tokenizer = BatchTokenizer(read_tokenizer(name))
    for batch in (texts[:1_000], texts[1_000:], [""]):
        assert batch_tokenizer(pa.array(batch)).to_pylist() == [
            reference_tokenizer.encode(text).ids for text in batch
        ]


def test_edge_case_rows_round_trip_in_id_order(spark, tokenizer, written):
    path, shards = written
    rows = read_token_documents(spark, str(path)).orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 2])
        for doc_id, text in make_edge_case_rows()
    ]

    assert len(shards) > 2
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == sort_rows(expected)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )


def test_sequences_support_zero_copy_random_access(written):
    path, shards = written
    largest_shard = max(shards, key=lambda shard: shard.n_tokens)
    shard_path = path / "shards" / f"{largest_shard.name}.tokens.arrows"
    streamed_rows = pa.ipc.open_stream(shard_path.read_bytes()).read_all().to_pylist()
    shard = TokenShard(shard_path.as_uri())

    assert len(streamed_rows) == largest_shard.n_sequences
    for index in (len(streamed_rows) - 1, 0, 777, 4, 3):
        sequence = shard.sequence(index)
        assert {
            name: values.to_pylist() for name, values in sequence.items()
        } == streamed_rows[index]
        assert not sequence["input_ids"].buffers()[1].is_mutable
    padding = [
        i
        for row in streamed_rows
        for i, mask in zip(row["input_ids"], row["attention_mask"])
        if not mask
    ]
    assert padding == [7] * (-largest_shard.n_tokens % 16)
    assert (
        sum(sum(row["document_starts"]) for row in streamed_rows)
        == largest_shard.n_documents
    )


def test_orphan_files_from_failed_attempts_are_ignored(spark, written):
    path, _ = written
    # Simulate the partial file a task leaves behind when its executor dies.
    (path / "shards" / "0000000-lost.tokens.arrows").write_bytes(b"\xff\xff")
    assert read_token_documents(spark, str(path)).count() == len(make_edge_case_rows())


def test_large_token_ids_empty_table_and_existing_directory(spark, tokenizer, tmp_path):
    large_ids_path = str(tmp_path / "wide")
    empty_path = str(tmp_path / "empty")
    write_token_files(
        table(spark, [(1, None)]),
        large_ids_path,
        tokenizer.to_str(),
        TokenLayout(end_id=70_000),
    )
    write_token_files(table(spark, []), empty_path, tokenizer.to_str(), LAYOUT)

    assert read_token_documents(spark, large_ids_path).first().ids == (70_000).to_bytes(
        4, "little"
    )
    assert read_token_documents(spark, empty_path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), large_ids_path, tokenizer.to_str(), LAYOUT)


def test_query_matches_reference_tokenizer(spark, sample_tables, tokenizer):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = np.array([*tokenizer.encode(doc["text"] or "").ids, 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sort_rows(
        queries.token_file_digests(spark, sample_tables).collect()
    ) == sort_rows(expected)
