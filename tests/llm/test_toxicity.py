"""Test CRF marginals against brute-force enumeration and the tagger on held-out documents.

The insults used here are made-up words.
"""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandkit.llm import queries
from demandkit.llm.crf import Tagger, forward_backward
from demandkit.llm.toxicity import tag_documents, train
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    copy_with_label_overrides,
    random_words,
)

INSULTS = ["grubnik", "zorbish", "zorbling", "fleemp"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = random_words(60, seed)
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.floats(-9, 9), st.booleans()), min_size=1, max_size=8),
    st.floats(-6, 6),
)
def test_forward_backward_matches_brute_force_enumeration(tokens, transition_weight):
    scores, is_first = map(np.array, zip(*tokens))
    tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1] * ~is_first[1:]).sum(1)
    weights = np.exp(tag_sequences @ scores + transition_weight * pair_counts)
    marginals, expected_pairs, log_partition = forward_backward(
        scores, is_first, transition_weight
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert expected_pairs == pytest.approx(weights @ pair_counts / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_crf_tags_context_dependent_word_only_next_to_an_insult():
    sequences, tags = [], []
    for seed in range(200):
        phrase = ["utter", "grubnik"] if seed % 3 == 0 else ["utter"]
        sequences.append([*random_words(4, seed), *phrase, *random_words(4, -seed)])
        tags.append([False] * 4 + [seed % 3 == 0] * len(phrase) + [False] * 4)
    marginals = Tagger.fit(sequences, tags).marginals(
        ["ka utter grubnik lo utter mi".split()]
    )
    assert (marginals > 0.5).tolist() == [False, True, True, False, False, False]


def test_spans_and_scores_for_edge_case_long_and_duplicate_rows(spark):
    texts = [
        make_toxic_text(k) if k % 5 == 0 else prose(60, k) for k in range(300)
    ] + EDGE_CASE_TEXTS
    labels = [(k, int(k % 5 == 0)) for k in range(len(texts))]
    labels += [(None, 1), (1, None), (5, 0), (999, 1)]
    model = train(
        make_documents(spark, texts),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    long_text = prose(100_000, 999)
    test_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " Fleemp",
        "🙂 ön Grubnik, zorbish ka",
    ]
    test_texts += ["zorbish", "zorbish"]
    ids = [*range(len(test_texts) - 2), None, None]
    rows = collect_sorted_by_id(
        tag_documents(
            make_documents(spark, test_texts, ids, score=test_texts, tags=ids), model
        )
    )
    assert [row.score >= 0.5 for row in rows] == [False] * 7 + [True] * 4
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and rows[0].score == rows[1].score < 0.05
    )
    span_texts = [row.text[start:end] for row in rows for start, end in row.toxic_spans]
    assert span_texts == ["Fleemp", "Grubnik, zorbish", "zorbish", "zorbish"]


def test_empty_input(spark):
    model = train(
        make_documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert tag_documents(make_documents(spark, []), model).collect() == []
    assert tag_documents(make_documents(spark, ["grubnik"]), model).first().score < 0.05


def test_held_out_labels_do_not_leak_into_scores(spark, larger_dir, tmp_path):
    flip_expr = "IF(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic)"
    data_dirs = larger_dir, copy_with_label_overrides(
        spark, larger_dir, tmp_path, toxic=flip_expr
    )
    original_rows, flipped_rows = (
        collect_sorted_by_id(queries.toxicity_scores(spark, data_dir))
        for data_dir in data_dirs
    )
    assert original_rows == flipped_rows and any(row.predicted for row in original_rows)


def test_accuracy_on_held_out_split(spark, data_root):
    # The smaller datasets have too few toxic documents in the held-out split.
    data_dir = f"{data_root}/sf0.1"
    rows = collect_sorted_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.85 * (true_positives + false_negatives + false_positives)
