"""Exact text deduplication using counting quotient filters.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space (the
`share` column), and one task merges the filters for each shard. Only texts whose fingerprint
occurs more than once are then shuffled. They are compared byte for byte, so a hash collision never
drops a document.
"""

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    xxhash64,
)

from demandkit.llm.columns import pack_columns, unpack_columns, text_or_empty
from demandkit.llm.quotient_filter import QuotientFilter
from demandkit.llm.screening import bloom_filter_join
from demandkit.session import task_count
from demandkit.sources.folders import Scratch, materialize

# A task flushes its filters and starts new ones after buffering this many fingerprints.
_FINGERPRINTS_PER_FLUSH = 2_000_000
# Use one salt value per this many duplicates of a text, to spread large groups across tasks.
_DUPLICATES_PER_SALT = 64


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def mark_duplicates(
    docs: DataFrame,
    carry: Sequence[str] | None = None,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group rows by text after `normalise_whitespace` and mark one row per group as kept.

    Returns every row with the `carry` columns (default: all) plus keep_id, group_size, kept and
    text_sha256, which replace columns of the same name. The row with the smallest doc_id is kept,
    with nulls sorting last. If rows tie on doc_id, as repeated rows do, only one of them is kept.
    Null text is treated as the empty string.
    """
    n_tasks = task_count(docs)
    rows = pack_columns(docs, carry, doc_id=col("doc_id"), text=text_or_empty())
    rows = rows.withColumn("spelling", xxhash64("text"))
    text_fingerprint = fingerprint(col("text")).cast("long")
    fingerprinted = materialize(
        rows.withColumn("text", normalise_whitespace(col("text")))
        .withColumns(
            {"fingerprint": text_fingerprint, "text_sha256": sha2("text", 256)}
        )
        .drop("text")
    )
    duplicate_counts = materialize(
        find_duplicate_fingerprints(fingerprinted.select("fingerprint"), n_tasks)
    )
    n_salts = least(ceil(col("count") / _DUPLICATES_PER_SALT), lit(4 * n_tasks))
    with Scratch(docs.sparkSession, "copies") as scratch:
        # Look up candidates by their raw text hash to avoid normalising the other rows again.
        candidate_keys = (
            fingerprinted.select("fingerprint", "spelling")
            .distinct()
            .join(duplicate_counts, "fingerprint")
        )
        candidates = materialize(
            bloom_filter_join(rows, scratch.write(candidate_keys), "spelling")
            .withColumn("text", explode(F.array(normalise_whitespace(col("text")))))
            .filter(text_fingerprint == col("fingerprint"))
            .select(
                "row",
                "doc_id",
                "text",
                n_salts.alias("n_salts"),
                monotonically_increasing_id().alias("row_id"),
                sha2("text", 256).alias("text_sha256"),
            )
        )
    singleton_cols = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    result_cols = (*singleton_cols, "text_sha256")
    singletons = bloom_filter_join(
        fingerprinted, duplicate_counts, "fingerprint", "left"
    ).filter("count IS NULL")
    verified = unpack_columns(_verify_candidates(candidates), *result_cols)
    return unpack_columns(singletons.withColumns(singleton_cols), *result_cols).union(
        verified
    )


def find_duplicate_fingerprints(fingerprints: DataFrame, n_shares: int) -> DataFrame:
    """Return each fingerprint that occurs more than once, with its count.

    A filter stores each distinct fingerprint once, so frequent values cannot skew a shard.
    """
    build_filters = functools.partial(_build_filters, n_shares=n_shares)
    filters = fingerprints.mapInArrow(build_filters, "share int, filter binary")
    return filters.groupBy("share").applyInArrow(
        _merge_filters, "fingerprint long, count long"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact text, salting large groups for the join back to their rows."""
    sort_key = struct(isnull("doc_id").alias("unnumbered"), "doc_id", "row_id")
    groups = (
        candidates.groupBy("text", "n_salts")
        .agg(F.min(sort_key).alias("keeper"), count("*").alias("group_size"))
        .withColumn("salt", explode(sequence(lit(0), col("n_salts") - 1)))
        .drop("n_salts")
    )
    salted = candidates.withColumn("salt", pmod(xxhash64("row_id"), "n_salts"))
    return salted.join(groups, ["text", "salt"]).withColumns(
        {"keep_id": col("keeper.doc_id"), "kept": col("row_id") == col("keeper.row_id")}
    )


def _build_filters(
    batches: Iterator[pa.RecordBatch], n_shares: int
) -> Iterator[pa.RecordBatch]:
    def flush(buffer: list[np.ndarray]) -> pa.RecordBatch:
        fingerprints = np.concatenate(buffer)
        # Shard on the low bits so that quotients stay uniformly distributed within each shard.
        fingerprints = fingerprints[np.argsort(fingerprints % n_shares)]
        shard_ids, starts = np.unique(fingerprints % n_shares, return_index=True)
        shards = np.split(fingerprints, starts)[1:]
        filters = [QuotientFilter.of(shard).to_bytes() for shard in shards]
        columns = [pa.array(shard_ids, pa.int32()), pa.array(filters, pa.binary())]
        return pa.record_batch(columns, ["share", "filter"])

    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= _FINGERPRINTS_PER_FLUSH:
            yield flush(buffer)
            buffer = []
    if buffer:
        yield flush(buffer)


def _merge_filters(share: pa.Table) -> pa.Table:
    filters = (QuotientFilter.from_bytes(data.as_py()) for data in share["filter"])
    fingerprints, counts = (
        array.view(np.int64) for array in QuotientFilter.merge(filters).items()
    )
    return pa.table(
        {"fingerprint": fingerprints[counts > 1], "count": counts[counts > 1]}
    )
