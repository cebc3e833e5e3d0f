"""Test the quotient filter against a Counter, and exact deduplication against a simple group-by."""

import hashlib
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, xxhash64

from demandkit.llm import queries, screening, statements
from demandkit.llm.exact_dedup import mark_duplicates, find_duplicate_fingerprints
from demandkit.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
)
from tests.support import assert_tables_equal, collect_plan_metrics

# Cluster values at both ends of the range to force long runs and overflow past the last home slot.
FINGERPRINTS = (
    st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(FINGERPRINTS, max_size=60), min_size=1, max_size=5))
def test_filters_of_any_size_serialize_and_merge_losslessly(partitions):
    serialized = [
        QuotientFilter.of(np.array(partition, np.uint64)).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, serialized)
    ).items()
    expected = Counter(value for partition in partitions for value in partition)
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(expected.items())


def test_returns_only_duplicate_fingerprints(spark):
    fingerprints_df = spark.range(0, 9000, 1, 7).selectExpr(
        "IF(id < 3000, -1, id % 5999) AS fingerprint"
    )
    assert sorted(find_duplicate_fingerprints(fingerprints_df, 4).collect()) == [
        (-1, 3000),
        (3000, 2),
    ]


@pytest.mark.parametrize("fingerprint", [xxhash64, lambda text: length(text) % 2])
def test_handles_edge_case_long_skewed_and_duplicate_rows_despite_hash_collisions(
    spark, fingerprint
):
    long_text = prose(100_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t\nb",
        " a b",
        "A b",
        long_text,
        long_text,
        long_text + "!",
    ]
    texts += ["hot"] * 400
    ids = [*range(len(texts), 0, -1), 900, 900, None, None, None]
    texts += ["twice", "twice", "hot", "nameless", "nameless"]
    docs_df = make_documents(spark, texts, ids, kept=texts, fingerprint=ids, count=ids)
    rows = mark_duplicates(docs_df, fingerprint=fingerprint).collect()
    assert Counter((row.fingerprint, row.text) for row in rows) == Counter(
        zip(ids, texts)
    )
    groups = {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(
            row
        )
    for text, group in groups.items():
        min_doc_id = min(
            (row.doc_id for row in group if row.doc_id is not None), default=None
        )
        expected = (min_doc_id, len(group), hashlib.sha256(text.encode()).hexdigest())
        assert {(row.keep_id, row.group_size, row.text_sha256) for row in group} == {
            expected
        }
        assert [row.doc_id for row in group if row.kept] == [min_doc_id]


@pytest.mark.parametrize("max_words, most_shuffled", [(1, 50_000), (1 << 20, 1500)])
def test_bloom_filter_join_reduces_shuffle_and_matches_regular_join(
    spark, monkeypatch, max_words, most_shuffled
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    large_df = spark.range(50_000).selectExpr("nullif(id, 7) AS key", "id")
    small_df = spark.range(0, 60_000, 50).selectExpr("id AS key", "-id AS found")
    for how in ("inner", "left"):
        joined_df = screening.bloom_filter_join(large_df, small_df, "key", how)
        assert_tables_equal(joined_df, large_df.join(small_df, "key", how))
    unexecuted_df = screening.bloom_filter_join(large_df, small_df, "key", "left")
    assert (
        max(collect_plan_metrics(unexecuted_df, "Exchange", "shuffleRecordsWritten"))
        <= most_shuffled
    )


def test_handles_empty_input(spark):
    assert mark_duplicates(make_documents(spark, [])).collect() == []


def test_exact_dedup_query_matches_duckdb(spark, larger_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{larger_dir}/documents.parquet'")
        expected = sorted(conn.sql(statements.EXACT_DEDUP_SQL).fetchall())
    assert collect_sorted_by_id(queries.exact_copies(spark, larger_dir)) == expected
