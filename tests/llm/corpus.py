"""Helpers for building small synthetic test corpora and inspecting query results."""

import random

import pyarrow as pa
from pyspark.sql.functions import expr

SYLLABLES = "ka lo mi ren tu sa vor el qui ön ña the ing".split()
# Null, empty, blank, non-Latin, unusual whitespace and control characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "漢字とかな。 🙂🙂 naïve Ωμέγα",
    "a\x00b\x0bc\x1cd\u0085e f g\r\n\r\n  h  ",
    "x" * 3000,
]


def random_words(count, seed):
    """Generate `count` random synthetic words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count, seed):
    """Generate one line of `count` synthetic words ending in a period."""
    return " ".join(random_words(count, seed)) + "."


def make_documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame with three partitions. `ids` defaults to a sequence from 0."""
    ids = range(len(texts)) if ids is None else ids
    base_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array(
            values, None if any(v is not None for v in values) else pa.string()
        )
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns)).repartition(3)


def collect_sorted_by_id(df, key="doc_id"):
    """Collect the rows and sort them by `key`, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key] or 0))


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def has_native_plan(df):
    """Return whether the physical plan has no Python or RDD operators."""
    return not any(
        operator in get_physical_plan(df)
        for operator in ("Python", "Pandas", "InArrow", "ExistingRDD")
    )


def copy_with_label_overrides(spark, data_dir, output_dir, **overrides):
    """Copy the documents and labels to `output_dir`, overriding label columns with SQL expressions."""
    spark.read.parquet(f"{data_dir}/documents.parquet").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    updated_df = labels_df.withColumns(
        {name: expr(sql_expr) for name, sql_expr in overrides.items()}
    )
    updated_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)
