import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import sort_rows, make_edge_case_rows, table
from warpweft.llm import queries
from warpweft.llm.batches import concat_lists
from warpweft.llm.bpe import BpeCodec
from warpweft.llm.bpe_vocabulary import Vocabulary
from warpweft.llm.files import read_tokenizer
from warpweft.llm.transducer import Transducer, compile_transducer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))


def compiled(lexicon, folder):
    uri = (folder / "lexicon.arrow").as_uri()
    compile_transducer(((word.encode(), ids) for word, ids in lexicon.items()), uri)
    return Transducer(uri)


short_words = st.text("abé", min_size=1, max_size=5)


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(short_words, st.lists(st.integers(0, 2), max_size=3)),
    st.lists(short_words),
)
def test_transducer_lookup_matches_lexicon(tmp_path_factory, lexicon, extra_words):
    lookup_words = [*extra_words, *lexicon]
    accepted, ids = compiled(lexicon, tmp_path_factory.mktemp("lexicon")).look_up(
        pa.array(lookup_words, pa.string())
    )
    assert accepted.tolist() == [word in lexicon for word in lookup_words]
    assert ids.to_pylist() == [
        lexicon[word] for word in lookup_words if word in lexicon
    ]


def test_transducer_shares_common_suffixes(tmp_path):
    suffixes = {"alk": [], "alked": [8], "alking": [9]}
    lexicon = {
        prefix + suffix: [prefix_id, *ids]
        for prefix_id, prefix in enumerate("btw")
        for suffix, ids in suffixes.items()
    }
    # Expected states: the start state, those before a, l and k, those after k, e, i and in, and those for the last
    # letters and the end of the word.
    assert compiled(lexicon, tmp_path).n_states == 10


def test_split_and_merge_match_tokenizers_library(tokenizer):
    rng = random.Random(2)
    vocabulary = Vocabulary.from_json(tokenizer.to_str())
    characters = [
        chr(code)
        for code in [
            *range(0x21, 0x600),
            *range(0x600, 0xD000, 23),
            *range(0xE000, 0x20000, 41),
        ]
    ]
    chunks = [f"A{character}b{character}'s" for character in characters]
    chunks += [
        "".join(rng.choices("aaeeinrstlh!.", k=length))
        for length in range(1, 200)
        for _ in range(3)
    ]
    chunks += [
        "".join(rng.choices("aet", k=length)) for length in (63, 64, 65, 5_000)
    ] + ["a" * 64, "!" * 131]
    chunk_words = vocabulary.words(pa.array(chunks))
    ids = concat_lists(
        vocabulary.merge(chunk_words.values), chunk_words.offsets.to_numpy()
    )
    assert ids.to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch(chunks)
    ]


@pytest.mark.parametrize(
    "corpus", [make_edge_case_rows(), []], ids=["own lexicon", "empty lexicon"]
)
def test_edge_case_round_trip_matches_tokenizers_library(
    spark, tokenizer, tmp_path, corpus
):
    codec = BpeCodec.compile(
        table(spark, corpus),
        tokenizer.to_str(),
        str(tmp_path / "lexicon"),
        lexicon_size=200,
    )
    encoded_df = table(spark, make_edge_case_rows()).select(
        "text", codec.encode("text").alias("ids")
    )
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()

    assert Transducer(codec.lexicon_uri).look_up(pa.array(["ka", "zebra"]))[
        0
    ].tolist() == [bool(corpus), False]
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.from_json(read_tokenizer(queries.BYTE_TOKENIZER))


def test_query_matches_tokenizers_library(spark, sample_tables, tokenizer):
    expected = []
    for doc in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist():
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sort_rows(queries.bpe_digests(spark, sample_tables).collect()) == sort_rows(
        expected
    )
