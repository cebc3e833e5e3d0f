"""Queries that apply each corpus operator to a full table and return a compact result per row."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, sha2, size

from demandkit.llm import (
    alignment,
    bpe,
    exact_dedup,
    html_extraction,
    jaccard_join,
    mixing,
    quality,
    quality_classifier,
    sharding,
    suffix_dedup,
    token_counts,
    toxicity,
)
from demandkit.llm.columns import text_or_empty
from demandkit.llm.shingles import JaccardSimilarity
from demandkit.llm.vocabularies import Vocabulary
from demandkit.llm.workers import get_tokenizer_path
from demandkit.sources.folders import materialize

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BPE_MERGES_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Storage overhead in bytes for each record's id and length fields.
RECORD_OVERHEAD = 16


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def load_default_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the byte-level BPE codec used to encode the corpus."""
    return bpe.BytePairCodec.from_file(
        get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    )


def build_default_mix(docs: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """Build a mix of 150% of the corpus, with cyclic source weights 3, 1, 2 and a two-epoch cap."""
    return mixing.mix_sources(
        docs,
        mixing.cyclic_weights([3, 1, 2]),
        total_share=1.5,
        max_epochs=2,
        quality=mixing.prose_weight(text_or_empty()),
        carry=carry,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir), load_default_codec(tokenizer_dir)
    ).select(
        "doc_id",
        (length("packed_ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to `build_default_mix`, and its source's target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = build_default_mix(read_table(spark, data_dir), carry=["doc_id", "source"])
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shard_placement(
    spark: SparkSession, data_dir: str, n_shards: int = 40, **layout_options: int
) -> DataFrame:
    """Return each document's shard and slot, and its shard in a layout with one additional shard.

    `layout_options` are passed to `build_uniform_layout`. Null text has the same size and checksum
    as empty text.
    """
    records = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    layout, expanded_layout = (
        sharding.build_uniform_layout(n, **layout_options)
        for n in (n_shards, n_shards + 1)
    )
    assigned = sharding.assign_shards(
        materialize(records), layout, tie_break=["text_crc32"]
    )
    return assigned.withColumn(
        "grown_shard", sharding.shard_for_key(col("doc_id"), expanded_layout)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    extracted = html_extraction.extract_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using an 85% Jaccard threshold on 4-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir), JaccardSimilarity(4, 85)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, up to whitespace."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir), carry=["doc_id"])


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    counter = token_counts.UnigramCounter.from_file(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    with_counts = token_counts.count_tokens(read_table(spark, data_dir), counter)
    return with_counts.select("doc_id", "n_tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing previously seen 100-byte substrings."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return suffix_dedup.remove_duplicate_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag, and a digest of its cleaned text."""
    cleaned = quality.clean_documents(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a tagger trained with 20% of the ids held out."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(0, n_folds=5)
    tagger = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.tag_documents(docs, tagger).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("toxic_spans").cast("long").alias("n_spans"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality, using a model trained with 25% of the ids held out."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(2, n_folds=4)
    model = quality_classifier.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = quality_classifier.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and add corpus link statistics."""
    bpe_vocab = Vocabulary.from_byte_level_json(
        get_tokenizer_path(BPE_MERGES_FILE, tokenizer_dir)
    )
    piece_vocab = Vocabulary.from_sentencepiece(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    docs = read_table(spark, data_dir)
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = alignment.align_tokens(
        docs,
        bpe_vocab,
        piece_vocab,
        [*count_cols, "n_group_links", "groups", "id_pairs"],
    )
    digest_expr = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    materialized = materialize(
        aligned.selectExpr(
            "doc_id", *count_cols, digest_expr, "n_group_links", "id_pairs"
        )
    )
    with_counts = alignment.with_link_counts(
        materialized, alignment.count_token_pairs(materialized)
    )
    return with_counts.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256", "n_group_links"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
