"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns, including any extra ones. Empty input produces
empty output. See the operators' docstrings for tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from demandkit.llm import bpe, exact_dedup, jaccard_join, mixing, quality, queries
from demandkit.llm.columns import pack_columns
from demandkit.sources.folders import Scratch, short_lived


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, null and empty documents, and remove failing lines from the rest.

    n_chars is updated to the cleaned text length. Duplicate rows are kept or dropped together.
    """
    cleaned_df = quality.clean_documents(_pack_columns(docs, "text")).filter("kept")
    result_df = _unpack_columns(cleaned_df.withColumn("text", col("clean_text")), docs)
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return result_df.withColumns(length_cols)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by whitespace-normalized text, treating null as empty."""
    return _unpack_columns(
        exact_dedup.mark_duplicates(_pack_columns(docs, "doc_id", "text")).filter(
            "kept"
        ),
        docs,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Texts with no words are always kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row 0, 1 or 2 times according to the source mix. Null counts as its own source."""
    mixed_df = queries.build_default_mix(
        _pack_columns(docs, "doc_id", "text", "source")
    )
    return _unpack_columns(mixing.explode_epochs(mixed_df), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with its lossless token_ids encoding and n_tokens. Null text has no tokens.

    Existing token_ids and n_tokens columns are overwritten.
    """
    encoded_df = bpe.encode(docs, queries.load_default_codec(), verify=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each as Parquet in the shared folder.

    Intermediate tables are deleted; only the final stage's output is retained.
    """
    docs = queries.read_table(spark, sf_dir)
    with Scratch(spark, "corpus") as scratch:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            store = Scratch(spark, "tokens") if stage_number == len(STAGES) else scratch
            with short_lived(spark):
                docs, previous_df = store.write(stage(spark, docs, sf_dir)), docs
            scratch.release(previous_df)
    return docs


def _pack_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Select `names` and pack the other columns into `row` so operators can't overwrite them."""
    other_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name not in names
    ]
    return pack_columns(
        docs, other_cols or names[:1], **{name: col(name) for name in names}
    )


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse `_pack_columns`, returning only the columns of `docs` in their original order."""
    packed_names = packed_df.schema["row"].dataType.names
    columns = (
        col("row")[name] if name in packed_names else col(name) for name in docs.columns
    )
    return packed_df.select(*columns).toDF(*docs.columns)
