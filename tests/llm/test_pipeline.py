"""Test each stage on synthetic cases, and the pipeline end to end on the sample tables."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from demandkit.llm import bpe, queries
from demandkit.sources.folders import materialize, get_shared_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose


def run_stages(spark, docs_df):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        yield name, docs_df


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = [prose(100, seed) for seed in range(10)] + [prose(20_000, 10)]
    near_duplicates = [
        "Home | Shop | Help\n" + clean_texts[0],
        clean_texts[1].replace(" ", "  "),
        clean_texts[2] + " More.",
    ]
    texts = [
        *clean_texts,
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        clean_texts[3],
        prose(100, 99),
    ]
    ids = [*range(20), 3, None]
    sources = ["a", None] * 11
    docs_df = make_documents(
        spark, texts, ids, source=sources, n_chars=ids, kept=ids, size=ids, row=ids
    )
    stage_outputs = dict(run_stages(spark, docs_df))
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    }
    assert id_counts["quality_rules"] == Counter([*range(14), 3, None])
    assert id_counts["exact_dedup"] == Counter([*range(11), 13, None])
    assert id_counts["ngram_jaccard_dedup"] == Counter([*range(11), None])
    assert (
        set(id_counts["source_mixing"].values()) <= {1, 2}
        and id_counts["source_mixing"][1] == 2
    )
    assert id_counts["bpe_encoding"] == id_counts["source_mixing"]
    assert all(df.dtypes == docs_df.dtypes for df in list(stage_outputs.values())[:-1])
    for row in stage_outputs["source_mixing"].collect():
        assert (
            row.n_chars == len(row.text)
            and row.kept == row.size == row.row == row.doc_id
        )


def test_encoding_stage_overwrites_conflicting_columns(spark):
    docs_df = make_documents(
        spark, ["Hello world"], n_tokens=["stale"], token_ids=["stale"]
    )
    (row,) = corpus_pipeline.encode_texts(spark, docs_df, "").collect()
    assert row.asDict() == {"doc_id": 0, "n_tokens": 2, "token_ids": [15496, 995]}


def test_empty_input_produces_empty_output(spark):
    stage_outputs = run_stages(spark, make_documents(spark, [], source=[]))
    assert not any(df.count() for _, df in stage_outputs)


def test_output_tokens_decode_to_lines_of_deduplicated_documents(spark, sample_dir):
    original_texts = dict(
        queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    existing_paths = set(Path(get_shared_folder(spark)).glob("scratch/*/*/*"))
    rows = bpe.decode(
        corpus_pipeline.run(spark, sample_dir), queries.load_default_codec()
    ).collect()
    assert (
        len(set(Path(get_shared_folder(spark)).glob("scratch/*/*/*")) - existing_paths)
        == 1
    )
    assert all(
        set(row.text.split("\n")) <= set(original_texts[row.doc_id].split("\n"))
        for row in rows
    )
    assert (
        len({row.text for row in rows})
        == len({row.doc_id for row in rows})
        > len(original_texts) / 2
    )
