"""Test sparse matrix products against dense ones, and alignments against the tokenizer libraries."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from demandkit.llm import alignment, queries
from demandkit.llm.sparse import SparseRows
from demandkit.llm.vocabularies import Vocabulary
from demandkit.llm.workers import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "▁",
    "a",
    "the",
    "'s",
    "12",
    "é",
    "漢",
    "🙂",
    ".",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@pytest.fixture(scope="module")
def vocabularies():
    return (
        Vocabulary.from_byte_level_json(get_tokenizer_path(queries.BPE_MERGES_FILE)),
        Vocabulary.from_sentencepiece(
            get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
        ),
    )


@pytest.fixture(scope="module")
def encode():
    tokenizer_a = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(queries.BPE_MERGES_FILE)
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    return lambda text: (
        tokenizer_a.encode(" " + text, add_special_tokens=False).ids,
        tokenizer_b.encode(text),
    )


@pytest.fixture(scope="module")
def plain(vocabularies, encode):
    token_tables = [vocabulary.token_bytes.to_pylist() for vocabulary in vocabularies]

    def align(text):
        """Return both token id lists, the byte overlap per link, and the token indices per group."""
        ids = encode(text or "")
        tokens = [
            [table[token_id] for token_id in side_ids]
            for table, side_ids in zip(token_tables, ids)
        ]
        if not text or any(b"".join(side) != b" " + text.encode() for side in tokens):
            return ([], []), Counter(), []
        byte_to_token = (
            [i for i, token in enumerate(side) for _ in token] for side in tokens
        )
        links, groups = Counter(zip(*byte_to_token)), [(set(), set())]
        a_ends, b_ends = (list(accumulate(map(len, side))) for side in tokens)
        for a, b in links:
            groups[-1][0].add(a)
            groups[-1][1].add(b)
            groups += [(set(), set())] * (a_ends[a] == b_ends[b])
        return ids, links, [tuple(map(sorted, group)) for group in groups[:-1]]

    return align


def format_alignment(ids, groups):
    sides = (
        [
            ",".join(str(side_ids[i]) for i in indices)
            for side_ids, indices in zip(ids, g)
        ]
        for g in groups
    )
    return ";".join(map("|".join, sides))


def compute_link_stats(alignments):
    """Return the expected (n_best, count_sum) for each text."""
    pairs_by_doc = [
        [(ids[0][a], ids[1][b]) for a, b in links] for ids, links, _ in alignments
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in pairs)
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in pairs_by_doc
    ]


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6), st.integers(0, 10**6))
def test_sparse_matmul_matches_dense(n_rows, n_inner, n_columns, seed):
    def to_sparse(dense):
        row_offsets = np.append(0, (dense > 0).sum(1).cumsum())
        return SparseRows(
            row_offsets, dense.nonzero()[1], dense[dense > 0], dense.shape[1]
        )

    rng = np.random.default_rng(seed)
    a, b = (
        rng.integers(-3, 4, (size, n_inner)).clip(0) for size in (n_rows, n_columns)
    )
    for actual, expected in zip(
        to_sparse(a) @ to_sparse(b).transposed(), to_sparse(a @ b.T), strict=True
    ):
        np.testing.assert_array_equal(actual, expected)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_reference_tokenizers(vocabularies, encode, texts):
    texts = [text or "x" for text in texts]
    prefixed_texts = pa.array([" " + text for text in texts])
    actual = zip(
        *(
            vocabulary.encode_all(prefixed_texts).to_pylist()
            for vocabulary in vocabularies
        )
    )
    assert list(actual) == list(map(encode, texts))


def test_rejects_non_byte_level_tokenizer_file():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_byte_level_json(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("max_broadcast_pairs", [0, 10**6])
def test_handles_edge_case_long_and_duplicate_rows(
    spark, vocabularies, plain, max_broadcast_pairs
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a▁b",
        "<|endoftext|> <s> <unk> <0x41>",
        prose(60_000, 1),
    ]
    texts += ["Unbelievably, 1234 tokenizers  disagree.\n"] * 2
    ids = [*range(len(texts) - 2), None, None]
    docs_df = make_documents(spark, texts, ids, links=texts, N_BEST=ids, row_id=ids)
    aligned_df = alignment.align_tokens(
        docs_df, *vocabularies, list(alignment.OUTPUT_TYPES)
    )
    counts_df = alignment.count_token_pairs(aligned_df)
    rows = collect_sorted_by_id(
        alignment.with_link_counts(aligned_df, counts_df, max_broadcast_pairs)
    )
    expected = list(map(plain, texts))
    assert [(row.n_best, row.count_sum) for row in rows] == compute_link_stats(expected)
    assert [i for i, row in enumerate(rows) if not row.n_links] == [0, 1, 7]
    for row, (ids, links, groups) in zip(rows, expected, strict=True):
        assert (row.a_ids, row.b_ids) == ids and row.groups == format_alignment(
            ids, groups
        )
        assert row.links == [(*link, n_bytes) for link, n_bytes in links.items()]
        assert row.group_links == [
            (a, b) for left, right in groups for a in left for b in right
        ]
        sizes = row.n_a, row.n_b, row.n_groups, row.n_links, row.n_group_links
        assert sizes == tuple(map(len, (*ids, groups, links, row.group_links)))
        assert row.row_id == row.doc_id


def test_long_text_without_shared_token_boundaries(spark, vocabularies):
    output_cols = [
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_group_links",
        "groups",
        "id_pairs",
    ]
    docs_df = make_documents(spark, ["er" * 100_000])
    (row,) = alignment.align_tokens(docs_df, *vocabularies, output_cols).collect()
    assert (row.n_groups, row.n_links) == (1, row.n_a + row.n_b - 1)
    assert row.n_group_links == row.n_a * row.n_b > 2**32


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, vocabularies, texts):
    aligned_df = alignment.align_tokens(
        make_documents(spark, texts), *vocabularies, ["id_pairs", "groups"]
    )
    rows = alignment.with_link_counts(
        aligned_df, alignment.count_token_pairs(aligned_df)
    ).collect()
    assert [row[-3:] for row in rows] == [("", 0, 0)] * len(texts)


def test_token_alignments_query_matches_reference(spark, sample_dir, plain):
    docs = collect_sorted_by_id(queries.read_table(spark, sample_dir))
    alignments = [plain(doc.text) for doc in docs]
    expected = []
    for doc, (ids, links, groups), link_stats in zip(
        docs, alignments, compute_link_stats(alignments)
    ):
        digest = (
            hashlib.sha256(format_alignment(ids, groups).encode()).hexdigest()
            if groups
            else ""
        )
        expected.append(
            (doc.doc_id, *map(len, (*ids, groups, links)), *link_stats, digest)
        )
    assert [
        row[:-1]
        for row in collect_sorted_by_id(queries.token_alignments(spark, sample_dir))
    ] == expected
