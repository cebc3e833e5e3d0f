"""Test suffix arrays against naive sorting and substring deduplication against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandkit.llm import queries
from demandkit.llm.suffix_array import build_suffix_arrays
from demandkit.llm.suffix_dedup import remove_duplicate_substrings
from demandkit.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
)
from tests.support import collect_plan_metrics

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"])
).map(b"".join)


def brute_force_dedup(texts, window):
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                removed_mask[offset : offset + window] = b"\1" * window
            seen.add(data[offset : offset + window])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        yield spans, bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )


def collect_dedup_results(deduped_df):
    return [
        (row.removed_spans, row.kept_bytes) for row in collect_sorted_by_id(deduped_df)
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=60), min_size=1, max_size=6))
def test_batched_suffix_arrays_match_naive_sort(texts):
    expected, start = [], 0
    for text in texts:
        expected += [
            start + offset
            for offset in sorted(range(len(text)), key=lambda offset: text[offset:])
        ]
        start += len(text)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)))
    assert build_suffix_arrays(data, lengths).tolist() == expected


def test_deduplicates_edge_case_long_periodic_and_skewed_texts(spark):
    passage, long_text = prose(60, 1), prose(8000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "ab" * 2500,
        long_text[3:9001] + "é" + long_text[9003:],
    ]
    texts += [prose(k, k + 10) + passage + prose(20, k + 200) for k in range(80)]
    texts += [prose(40, 3)] * 50 + ["q" * 99, "q" * 99, "r" * 100, "r" * 100, "s" * 101]
    texts += [prose(12, 4), prose(12, 5), prose(12, 4) + prose(12, 5)]
    docs_df = make_documents(spark, texts, doc=texts, data=texts, kept_bytes=texts)
    assert collect_dedup_results(
        remove_duplicate_substrings(docs_df, tile_bytes=6000)
    ) == list(brute_force_dedup(texts, 100))


def test_short_window_on_two_letter_alphabet(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    deduped_df = remove_duplicate_substrings(
        make_documents(spark, texts), window=12, tile_bytes=1500
    )
    assert collect_dedup_results(deduped_df) == list(brute_force_dedup(texts, 12))


def test_texts_without_duplicates_are_not_shuffled(spark):
    rng = random.Random(1)
    texts = [rng.randbytes(150).hex() for _ in range(1000)]
    texts += [text[20:] for text in texts[:10]]
    deduped_df = remove_duplicate_substrings(materialize(make_documents(spark, texts)))
    assert sum(bool(row.removed_spans) for row in deduped_df.collect()) == 10
    assert (
        max(collect_plan_metrics(deduped_df, "Exchange", "shuffleRecordsWritten")) < 50
    )


def test_null_and_duplicate_ids(spark):
    text_a, text_b = prose(40, 1), prose(40, 2)
    docs_df = make_documents(
        spark, [text_a, text_a, text_a, text_b, text_b + "!"], [None, -5, -5, 7, 7]
    )
    kept_lengths = [
        len(data)
        for _, data in collect_dedup_results(remove_duplicate_substrings(docs_df))
    ]
    assert kept_lengths[:2] == [len(text_a.encode())] * 2 and kept_lengths[4] == 0
    assert sum(kept_lengths[2:4]) == len(text_b.encode()) + 1


def test_empty_input_and_invalid_window(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_duplicate_substrings(make_documents(spark, []), window=1)


def test_repeated_passages_match_brute_force_on_full_table(spark, larger_dir):
    docs = collect_sorted_by_id(queries.read_table(spark, larger_dir))
    expected = [
        (
            doc.doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_dedup([doc.text for doc in docs], 100)
        )
        for size in [len(doc.text.encode())]
    ]
    assert (
        collect_sorted_by_id(queries.repeated_passages(spark, larger_dir)) == expected
    )
