"""Test mix targets against iterative reallocation, and sampling against a sort and running sum."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from demandkit.llm import queries
from demandkit.llm.columns import hash_exponential
from demandkit.llm.mixing import mix_sources, named_weights, explode_epochs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    prose,
)


def compute_standard_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_standard_mix(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    for source, target in compute_standard_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1


def test_sample_is_prefix_of_rows_sorted_by_sampling_key(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "'a' AS source",
        "id % 50 + 1 AS n",
        "id % 2 * 3 + 1 AS q",
    )
    mixed_df = mix_sources(
        docs_df, named_weights({"a": 1}), 2.1, size=col("n"), quality=col("q")
    )
    sampling_key = hash_exponential(lit(0), col("doc_id"), col("text")) / col("q")
    rows = mixed_df.orderBy(sampling_key).collect()
    budget = rows[0].target - 2 * rows[0].source_size
    for row in rows:
        assert row.copies == 2 + (row.size / 2 <= budget)
        budget -= row.size
    sampled_by_quality = Counter(row.q for row in rows if row.copies == 3)
    assert 2.8 < sampled_by_quality[4] / sampled_by_quality[1] < 5


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(30_000, 0),
        *(prose(200, k) for k in range(120)),
        "a b",
        "a b",
    ]
    sources = [
        "void",
        "void",
        *(["Z", "a", None, "é", "", "😀", "Ａ"] * 19)[: len(texts) - 2],
    ]
    ids = [*range(len(texts) - 2), None, None]
    docs_df = make_documents(
        spark, texts, ids, source=sources, size=texts, key=ids, pool=ids, epoch=texts
    )
    mixed_df = queries.build_default_mix(docs_df)
    rows = mixed_df.collect()
    assert len(rows) == len(texts) and all(row.key == row.doc_id for row in rows)
    assert_standard_mix(rows)
    assert Counter(
        queries.build_default_mix(docs_df.repartition(7)).collect()
    ) == Counter(rows)
    expected_epochs = Counter(
        (row.doc_id, epoch) for row in rows for epoch in range(row.copies)
    )
    assert (
        Counter(
            map(tuple, explode_epochs(mixed_df).select("doc_id", "epoch").collect())
        )
        == expected_epochs
    )
    assert (
        queries.build_default_mix(make_documents(spark, [], source=[])).collect() == []
    )


def test_excludes_unweighted_sources_and_ranks_invalid_quality_last(spark):
    qualities = [1.0, 2.0, float("inf"), None, float("nan"), -1.0, 1.0]
    docs_df = make_documents(
        spark, ["a b"] * 7, source=["in"] * 6 + ["out"], q=qualities
    )
    mixed_df = mix_sources(docs_df, named_weights({"in": 1}), 3 / 7, quality=col("q"))
    assert [row.copies for row in collect_sorted_by_id(mixed_df)] == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_source_mix_query_does_not_shuffle_text(spark, larger_dir):
    result_df = queries.source_mix(spark, larger_dir)
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert_standard_mix(rows)
    assert all(row.taken == row.size * row.copies for row in rows)
    docs = queries.read_table(spark, larger_dir).collect()
    word_counts = {doc.doc_id: len(doc.text.encode().split()) for doc in docs}
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert "documents.parquet" not in str(result_df.inputFiles())
