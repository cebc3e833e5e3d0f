"""Exact substring deduplication with suffix arrays.

A corpus-wide suffix array would not fit on one machine, so candidate duplicate windows are
co-located first. Equal windows share an anchor, so windows with a unique anchor are skipped. The
rest are routed to the bucket (`cell`) of one chunk that contains their anchor, which keeps a copied
passage contiguous. Each cell is sorted with a suffix array, and neighbors are compared bytewise.

A cell that is too large for one tile is split across several. The first occurrences within each
tile then go through the same steps again, with longer anchors, until every cell fits.

Anchors are computed once and materialized. A text is shuffled only if one of its anchors repeats.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from demandkit.llm import repeat_search
from demandkit.llm.columns import let, pack_columns, unpack_columns, text_or_empty
from demandkit.llm.screening import bloom_filter_join
from demandkit.session import task_count
from demandkit.sources.folders import Scratch, materialize

_WINDOWS_PER_CHUNK = 2048
_MAX_WINDOW = 10_000
_MAX_DOC_ID = 2**63 - 1
_POSITION_COLUMNS = ("doc", "variant", "offset")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, tile_bytes: int = 16_384
) -> DataFrame:
    """Remove every byte covered by a substring of `window` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a smaller offset in the same one.
    Substrings never span documents, may overlap, and are matched against the original input.
    `tile_bytes` only affects task size.

    Adds `removed_spans`, the maximal removed byte ranges [start, end), and `kept_bytes`, the
    remaining bytes, replacing any columns of those names. A span boundary may split a multi-byte
    character. Null text is treated as empty. Null IDs sort last, and different texts with the same
    ID are ordered by hash. Rows with the same ID and text count as one document, and all of them
    get its result.
    """
    if not 2 <= window <= _MAX_WINDOW:
        raise ValueError(f"window must be from 2 to {_MAX_WINDOW} bytes")
    packed = pack_columns(
        docs,
        doc=coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
        variant=xxhash64(text_or_empty()),
    )
    data = text_or_empty("row.text").cast("binary")
    with Scratch(docs.sparkSession, "repeats") as scratch:
        chunks, slack, removed_dfs = (
            _split_into_chunks(packed, data, window),
            window * 3 // 5,
            [],
        )
        while True:
            segments = scratch.write(
                _extract_segments(
                    chunks, _route_windows(chunks, window, slack, scratch), window
                )
            )
            distinct = scratch.write(_deduplicate_segments(segments))
            duplicates = segments.join(distinct, list(_POSITION_COLUMNS), "left_anti")
            removed_dfs.append(
                scratch.write(
                    duplicates.select(
                        *_POSITION_COLUMNS, length("data").alias("n_bytes")
                    )
                )
            )
            search_results = scratch.write(
                _find_duplicate_spans(distinct, window, tile_bytes, scratch)
            )
            scratch.release(segments, distinct)
            removed_dfs.append(search_results.filter("data IS NULL").drop("data"))
            chunks = search_results.filter("data IS NOT NULL").drop("n_bytes")
            if not chunks.count():
                break
            # With zero slack a cell holds only one chunk's windows, so the maximum tile size is
            # guaranteed to shrink it.
            slack, tile_bytes = slack // 8, min(
                4 * tile_bytes, 4 * _WINDOWS_PER_CHUNK * window
            )
        spans = materialize(
            _merged(functools.reduce(DataFrame.unionByName, removed_dfs))
        )
    doc_key = struct("doc", "variant").alias("document")
    spans_by_doc = spans.select(doc_key, "removed_spans")
    deduplicated = (
        bloom_filter_join(
            packed.select("row", doc_key), spans_by_doc, "document", "left"
        )
        .withColumn("removed_spans", coalesce("removed_spans", array()))
        .withColumn(
            "kept_bytes",
            let(data, lambda doc_bytes: _remove_spans(doc_bytes, col("removed_spans"))),
        )
    )
    return unpack_columns(deduplicated, "removed_spans", "kept_bytes")


def _split_into_chunks(df: DataFrame, data: Column, window: int) -> DataFrame:
    """Split documents into overlapping chunks so that each window lies in exactly one."""

    def build_chunks(doc_bytes: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            content = substring(doc_bytes, offset + 1, _WINDOWS_PER_CHUNK + window - 1)
            return struct(offset.cast("long").alias("offset"), content.alias("data"))

        offsets = sequence(lit(0), length(doc_bytes) - window, lit(_WINDOWS_PER_CHUNK))
        return when(length(doc_bytes) >= window, transform(offsets, build_chunk))

    return df.select("doc", "variant", inline(let(data, build_chunks)))


def _route_windows(
    chunks: DataFrame, window: int, slack: int, scratch: Scratch
) -> DataFrame:
    """Return each chunk's maximal runs of windows that are routed to the same cell."""
    find_anchors = functools.partial(
        repeat_search.anchor_runs, window=window, anchor_bytes=window - slack
    )
    keyed_chunks = chunks.select(
        "doc", xxhash64(*_POSITION_COLUMNS).alias("piece"), "data"
    )
    anchors = scratch.write(
        keyed_chunks.mapInArrow(find_anchors, repeat_search.ANCHOR_SCHEMA)
    )
    cells = scratch.write(
        anchors.groupBy("anchor")
        .agg(F.min("piece").alias("cell"), F.sum("occurrences").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    starts = collect_set("first")
    stops = collect_set("stop")
    merged_runs = arrays_zip(
        sort_array(array_except(starts, stops)).alias("first"),
        sort_array(array_except(stops, starts)).alias("stop"),
    )
    routes = scratch.write(
        bloom_filter_join(anchors, cells, "anchor")
        .groupBy("doc", "piece", "cell")
        .agg(merged_runs.alias("runs"))
        .select(struct("doc", "piece").alias("origin"), "cell", inline("runs"))
    )
    scratch.release(anchors, cells)
    return routes


def _extract_segments(chunks: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    start = col("first")
    n_windows = col("stop") - col("first")
    keyed_chunks = chunks.withColumn(
        "origin", struct("doc", xxhash64(*_POSITION_COLUMNS).alias("piece"))
    )
    return bloom_filter_join(keyed_chunks, routes, "origin").select(
        "cell",
        "doc",
        "variant",
        (col("offset") + start).alias("offset"),
        substring("data", start + 1, n_windows + window - 1).alias("data"),
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment per cell, reducing hot keys before the shuffle."""
    earliest = segments.groupBy("cell", "data").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("place")
    )
    return earliest.select("cell", "place.*", "data")


def _find_duplicate_spans(
    segments: DataFrame, window: int, tile_bytes: int, scratch: Scratch
) -> DataFrame:
    n_tiles = ceil(F.sum(length("data")) / tile_bytes).alias("n_tiles")
    oversized_cells = scratch.write(
        segments.groupBy("cell").agg(n_tiles).filter("n_tiles > 1")
    )
    # A cell's tiles get consecutive IDs so that they are distributed round-robin across tasks.
    salt = zeroifnull(pmod(xxhash64(*_POSITION_COLUMNS), "n_tiles"))
    tile_id = shiftrightunsigned(xxhash64("cell"), 2) + salt
    n_tasks = task_count(segments)
    search = functools.partial(repeat_search.search_tiles, window=window)
    return (
        segments.join(oversized_cells, "cell", "left")
        .select(
            tile_id.alias("tile"),
            isnotnull("n_tiles").alias("is_partial"),
            *_POSITION_COLUMNS,
            "data",
        )
        .repartitionById(n_tasks, (col("tile") % n_tasks).cast("int"))
        .sortWithinPartitions("is_partial", "tile", *_POSITION_COLUMNS)
        .mapInArrow(search, repeat_search.MATCH_SCHEMA)
    )


def _merged(removed_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Spans are never nested, so sorting by start also sorts by end.
    """

    def merge_spans(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
        last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
        return arrays_zip(
            first_spans["start"].alias("start"), last_spans["end"].alias("end")
        )

    span = struct(col("offset").alias("start"), expr("offset + n_bytes").alias("end"))
    spans = let(sort_array(collect_set(span)), merge_spans)
    return removed_df.groupBy("doc", "variant").agg(spans.alias("removed_spans"))


def _remove_spans(data: Column, spans: Column) -> Column:
    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(data, start + 1, end - start).cast("string")

    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(data).cast("long"))
    return array_join(zip_with(starts, ends, slice_bytes), "").cast("binary")
