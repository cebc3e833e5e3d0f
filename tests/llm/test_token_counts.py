"""Test token counts against the Unigram model from the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from demandkit.llm import queries
from demandkit.llm.token_counts import UnigramCounter, count_tokens
from demandkit.llm.workers import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    prose,
)


def make_reference_token_counter(scores, byte_fallback=True):
    min_score = min(scores.values())
    fallback_tokens = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    model = Unigram([*fallback_tokens, *scores.items()], 0, byte_fallback)
    return lambda text: len(model.tokenize("▁" + text.replace(" ", "▁"))) if text else 0


@pytest.fixture(scope="module")
def counter():
    return UnigramCounter.from_file(
        get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def expected(counter):
    return make_reference_token_counter(counter.scores)


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.text("aabb é漢", max_size=30),
    st.booleans(),
)
def test_matches_reference_with_tied_scores_and_unknown_characters(
    scores, text, byte_fallback
):
    actual = UnigramCounter(scores, byte_fallback).count(text)
    assert actual == make_reference_token_counter(scores, byte_fallback)(text)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1, "a": -1, "bc": -1, "▁ab": -2, "c": -1}
    assert (
        UnigramCounter(scores).count("abc")
        == 3
        == make_reference_token_counter(scores)("abc")
    )


def test_counts_for_edge_case_long_and_duplicate_rows(spark, counter, expected):
    texts = [*EDGE_CASE_TEXTS, prose(100_000, 1), "a▁b   c", "twice", "twice"]
    docs_df = make_documents(
        spark, texts, [*range(len(texts) - 2), None, None], n_tokens=texts
    )
    counts_df = count_tokens(docs_df, counter)
    assert counts_df.columns == ["doc_id", "text", "n_tokens"]
    assert [row.n_tokens for row in collect_sorted_by_id(counts_df)] == list(
        map(expected, texts)
    )
    assert count_tokens(make_documents(spark, []), counter).collect() == []


def test_counts_match_reference_on_full_table(spark, sample_dir, expected):
    result_df = queries.unigram_token_counts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    docs = collect_sorted_by_id(queries.read_table(spark, sample_dir))
    assert collect_sorted_by_id(result_df) == [
        (doc.doc_id, expected(doc.text)) for doc in docs
    ]
