"""Test the BPE transducer and streaming decoder against tiktoken and Python's UTF-8 codec."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from demandkit.llm import bpe, queries
from demandkit.llm.bpe_machines import MergeRules, Transducer
from demandkit.llm.splitting import split
from demandkit.llm.workers import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    prose,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(codec):
    ranks = codec.transducer.rules.ranks
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def merge_by_rank(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while merges := [a + b for a, b in pairwise(parts) if a + b in ranks]:
        i = [a + b for a, b in pairwise(parts)].index(min(merges, key=ranks.get))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.fixture(scope="module")
def codec():
    return queries.load_default_codec()


@pytest.fixture(scope="module")
def expected(codec):
    return make_tiktoken_encoding(codec)


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(codec="utf-8")) | st.text("ae -='st\n0"))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, text):
    ids = unpack_token_ids(codec.encode(text))
    assert ids == expected.encode_ordinary(text)
    assert codec.decode(ids) == text


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(kind):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    assert "".join(split(regex.compile(kind), text)) == encoding.decode(
        encoding.encode(text)
    )


def test_letters_unknown_to_tiktoken_are_treated_as_symbols(codec, expected):
    text = "\u0558's a\u0558b 7\U00011de0'll \U000323b0\U00020000 é😀\U0003d000"
    assert unpack_token_ids(codec.encode(text)) == expected.encode_ordinary(text)
    assert codec.decode(unpack_token_ids(codec.encode(text))) == text


def test_multilingual_vocabulary_matches_tiktoken():
    codec = bpe.BytePairCodec.from_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    text = " ".join([*EDGE_CASE_TEXTS[1:], prose(500, 1), "Привет, мир! مرحبا بالعالم"])
    assert unpack_token_ids(codec.encode(text)) == make_tiktoken_encoding(
        codec
    ).encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_rules_match_reference_with_state_eviction(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    sample = bytes(rng.choices(b"aab", k=300))
    for _ in range(25):
        tokens = list(ranks)
        ids = merge_by_rank(sample, ranks)
        i = rng.randrange(len(ids) - 1)
        ranks[tokens[ids[i]] + tokens[ids[i + 1]]] = len(ranks)
    transducer = Transducer(MergeRules(ranks), max_arcs=30)
    for data in [
        sample,
        b"a" * 77,
        *(bytes(rng.choices(b"aab", k=40)) for _ in range(20)),
    ]:
        state, ids = transducer.feed(0, data)
        assert unpack_token_ids(ids + transducer.flush(state)) == merge_by_rank(
            data, ranks
        )


def test_lookahead_is_bounded(codec):
    state = 0
    for byte in prose(3000, 2).replace(" ", "").encode() + b"=" * 5000:
        state, _ = codec.transducer.feed(state, bytes([byte]))
        assert len(unpack_token_ids(codec.transducer.flush(state))) <= 16


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 50255), max_size=4)))
def test_streaming_decode_matches_tiktoken_for_any_batching(codec, expected, batches):
    expected_bytes = expected.decode_bytes(
        [token for batch in batches for token in batch]
    )
    assert "".join(codec.decode_stream(batches)) == expected_bytes.decode(
        errors="replace"
    )


def test_streaming_decode_buffers_incomplete_characters():
    batches = [[byte] for byte in "a🙂".encode()]
    assert list(bpe.BytePairCodec(BYTE_RANKS).decode_stream(batches)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
    ]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        MergeRules({b"a": 0})
    with pytest.raises(ValueError, match="rank after"):
        MergeRules(BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_handles_edge_case_long_and_duplicate_rows(spark, codec, expected):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", prose(100_000, 3), "twice", "twice"]
    ids = [*range(len(texts) - 2), None, None]
    docs_df = make_documents(spark, texts, ids, token_ids=texts, row=ids, decoded=ids)
    encoded_df = bpe.encode(docs_df, codec)
    rows = collect_sorted_by_id(bpe.decode(encoded_df, codec))
    assert [row.token_ids for row in rows] == [
        expected.encode_ordinary(t or "") for t in texts
    ]
    assert [row.text for row in rows] == [text or "" for text in texts]
    round_trip_rows = collect_sorted_by_id(bpe.round_trip(docs_df, codec))
    assert [(r.decoded, r.row) for r in round_trip_rows] == [
        (t or "", k) for t, k in zip(texts, ids)
    ]
    assert (
        bpe.decode(bpe.encode(make_documents(spark, []), codec), codec).collect() == []
    )


def test_verify_detects_lossy_split_pattern(spark):
    lossy_codec = bpe.BytePairCodec(BYTE_RANKS, pattern=r"\w+")
    with pytest.raises(PythonException, match="did not decode to itself"):
        bpe.encode(
            make_documents(spark, ["two words"]), lossy_codec, verify=True
        ).collect()


def test_decode_handles_null_and_unknown_ids(spark, codec):
    rows = [(0, None), (1, [64, None, -5, 10**6, 65])]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert [row.text for row in collect_sorted_by_id(bpe.decode(tokens_df, codec))] == [
        "",
        "a���b",
    ]


def test_round_trip_query_digests_match_reference(spark, sample_dir, expected):
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    for row, doc in zip(
        collect_sorted_by_id(result_df),
        collect_sorted_by_id(queries.read_table(spark, sample_dir)),
        strict=True,
    ):
        ids = np.array(expected.encode_ordinary(doc.text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        ]
        assert list(row) == [doc.doc_id, len(ids), *digests]
