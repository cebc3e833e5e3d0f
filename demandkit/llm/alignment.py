"""Align two tokenizations of the same text and count the token links across the corpus.

Each tokenization is a token-byte incidence matrix, A or B. The entries of A @ B.T are the pairs of
overlapping tokens and their number of shared bytes. Token boundaries common to both tokenizations
split the text into groups, and the product of the token-group matrices links tokens in each group.

Alignment is map-only and needs no shuffle. Counting shuffles one row per task and id pair.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    expr,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
)

from demandkit.functions.batches import (
    to_list_array,
    arrow_batch_udf,
    chunk_slices,
    list_lengths,
)
from demandkit.llm.columns import pack_columns, unpack_columns, text_or_empty
from demandkit.llm.sparse import SparseRows
from demandkit.llm.vocabularies import Vocabulary
from demandkit.llm.workers import slice_by_bytes, find_runs, broadcast_model
from demandkit.sources.folders import materialize

# Columns that `align_tokens` can add. Token and group indices are zero-based within each text.
OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int, n_bytes: int>>",
    "group_links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "id_pairs": "struct<pair: array<long>, n_links: array<int>>",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "n_group_links": "long",
}
# An id pair is packed into one integer: the B id in the high bits, the A id in this many low bits.
_ID_BITS = 21
# Larger chunks of text share more words; smaller ones keep the matrices in the CPU cache.
_ENCODED_BYTES, _ALIGNED_BYTES = 1 << 22, 1 << 17
_PAIRS_PER_STEP = 1_000_000


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    outputs: Sequence[str] = ("a_ids", "b_ids", "links", "groups"),
) -> DataFrame:
    """Tokenize each full text, prefixed with a space, with both vocabularies and add `outputs`.

    See `OUTPUT_TYPES` for the available columns. links pairs tokens whose bytes overlap, and
    group_links pairs tokens in the same group. groups lists each group's ids, e.g. '1,2|7;3|8,9'.
    id_pairs counts links by id pair, as input to `count_token_pairs`. All outputs are linear in
    text length except group_links: two tokenizers may never share a boundary in a periodic text,
    making it a single group. n_group_links counts these links without materializing them.

    A text gets empty lists and zero counts if it is null or empty, or if either tokenization
    doesn't decode back to it. Invalid UTF-8 is replaced first. Rows are aligned independently, so
    duplicates are preserved and other columns may hold any data. Outputs overwrite existing
    columns with the same names.
    """
    if max(len(a.widths), len(b.widths)) > 1 << _ID_BITS:
        raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS} tokens")
    vocabularies_bc = broadcast_model(docs.sparkSession, (a, b))

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, _ENCODED_BYTES):
                for alignment in _iter_alignments(texts[chunk], *vocabularies_bc.value):
                    columns = [getattr(alignment, name)() for name in outputs]
                    yield pa.StructArray.from_arrays(columns, outputs)

    return_schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    aligned_col = arrow_udf(align, return_schema).asNondeterministic()(
        make_valid_utf8(text_or_empty())
    )
    return unpack_columns(
        pack_columns(docs, aligned=aligned_col).select("row", "aligned.*"), *outputs
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Aggregate id_pairs into (a_id, b_id, n_links, is_best) over all rows, including duplicates.

    is_best flags the A id most often linked to each B id. All tied A ids are flagged.
    """
    partial_counts = aligned_df.select("id_pairs.*").mapInArrow(
        _count_pairs, "pair long, n_links long"
    )
    counts = materialize(
        partial_counts.groupBy("pair")
        .agg(F.sum("n_links").alias("n_links"))
        .select(*_unpack_pair_ids(col("pair")), "n_links")
    )
    # Safe to broadcast: one row per token, and the vocabulary size has already been validated.
    max_counts = broadcast(
        counts.groupBy("b_id").agg(F.max("n_links").alias("highest"))
    )
    joined_df = counts.join(max_counts, "b_id")
    return joined_df.selectExpr(
        "a_id", "b_id", "n_links", "n_links = highest AS is_best"
    )


def with_link_counts(
    aligned_df: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 8_000_000
) -> DataFrame:
    """Add count_sum (total count of a row's links) and n_best (number of its is_best links).

    `counts` comes from `count_token_pairs`; pairs missing from it count as 0. It is broadcast if it
    has at most `max_broadcast_pairs` rows. Otherwise a shuffle join gives the same result.
    """
    if counts.count() <= max_broadcast_pairs:
        pair = expr(f"shiftleft(bigint(b_id), {_ID_BITS}) + a_id AS pair")
        table = counts.select(pair, "n_links", "is_best").toArrow().sort_by("pair")
        counts_bc = broadcast_model(
            aligned_df.sparkSession, [column.to_numpy() for column in table.columns]
        )
        sums = _sum_counts("id_pairs.pair", "id_pairs.n_links", counts=counts_bc)
        return unpack_columns(
            pack_columns(aligned_df, sums=sums).select("row", "sums.*"),
            "n_best",
            "count_sum",
        )
    indexed_df = materialize(
        pack_columns(aligned_df, row_id=monotonically_increasing_id())
    )
    exploded_pairs = inline(
        arrays_zip("row.id_pairs.pair", "row.id_pairs.n_links")
    ).alias("pair", "own")
    sums = (
        indexed_df.select("row_id", exploded_pairs)
        .select("row_id", "own", *_unpack_pair_ids(col("pair")))
        .join(counts, ["a_id", "b_id"])
        .groupBy("row_id")
        .agg(
            expr("sum(own * int(is_best)) AS n_best"),
            expr("sum(own * n_links) AS count_sum"),
        )
    )
    return unpack_columns(
        indexed_df.join(sums, "row_id", "left").fillna(0), "n_best", "count_sum"
    )


def _unpack_pair_ids(pair: Column) -> list[Column]:
    a_id = pair % (1 << _ID_BITS)
    b_id = shiftright(pair, _ID_BITS)
    return [a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id")]


def _iter_alignments(
    texts: pa.Array, a: Vocabulary, b: Vocabulary
) -> Iterator["_Alignment"]:
    prefixed = pc.binary_join_element_wise("", texts, " ")
    a_ids = a.encode_all(prefixed)
    b_ids = b.encode_all(prefixed)
    for chunk in slice_by_bytes(texts, _ALIGNED_BYTES):
        sides, expected_bytes = [(a, a_ids[chunk]), (b, b_ids[chunk])], prefixed[
            chunk
        ].cast(pa.binary())
        round_trip_ok = (
            pc.equal(vocabulary.spell(ids), expected_bytes) for vocabulary, ids in sides
        )
        is_valid = functools.reduce(
            pc.and_, round_trip_ok, pc.not_equal(texts[chunk], "")
        )
        yield _Alignment(
            *(_TokenBatch(*side, is_valid.to_numpy(False)) for side in sides)
        )


class _TokenBatch:
    """One tokenization of a batch's valid texts, concatenated into flat arrays."""

    def __init__(self, vocabulary: Vocabulary, ids: pa.ListArray, is_valid: np.ndarray):
        self.ids = ids.flatten().to_numpy()[is_valid.repeat(list_lengths(ids))]
        self.counts = list_lengths(ids) * is_valid
        self.numerals = vocabulary.numerals
        self.text_edges = np.append(0, self.counts.cumsum())
        self.ends = vocabulary.widths[self.ids].cumsum()

    def within_text(self, token_indices: np.ndarray) -> np.ndarray:
        return (
            token_indices - self.text_edges[:-1].repeat(self.counts)[token_indices]
        ).astype(np.int32)


class _Alignment:
    """Aligns a whole batch with one block-diagonal product, as both sides share text boundaries.

    Each key of `OUTPUT_TYPES` has a method of the same name.
    """

    def __init__(self, a: _TokenBatch, b: _TokenBatch):
        self.a, self.b = a, b
        self.overlaps = (
            SparseRows.tiling(a.ends) @ SparseRows.tiling(b.ends).transposed()
        )
        is_shared_boundary = np.bincount(np.append(a.ends, b.ends)) == 2
        group_end_masks = is_shared_boundary[a.ends], is_shared_boundary[b.ends]
        self.group_edges = np.append(0, group_end_masks[0].cumsum())[a.text_edges]
        self.a_groups, self.b_groups = (
            SparseRows.membership(
                is_group_end.cumsum() - is_group_end, self.group_edges[-1]
            )
            for is_group_end in group_end_masks
        )

    def a_ids(self) -> pa.Array:
        return to_list_array(self.a.ids, self.a.counts)

    def b_ids(self) -> pa.Array:
        return to_list_array(self.b.ids, self.b.counts)

    def links(self) -> pa.Array:
        return self._listed(
            self.overlaps, n_bytes=self.overlaps.values.astype(np.int32)
        )

    def group_links(self) -> pa.Array:
        return self._listed(self.a_groups @ self.b_groups.transposed())

    def groups(self) -> pa.Array:
        id_strings = (
            pc.binary_join(
                to_list_array(
                    side.numerals.take(side.ids), np.bincount(membership.columns)
                ),
                ",",
            )
            for side, membership in ((self.a, self.a_groups), (self.b, self.b_groups))
        )
        groups = pc.binary_join_element_wise(*id_strings, "|")
        return pc.binary_join(to_list_array(groups, self.n_groups()), ";")

    def id_pairs(self) -> pa.Array:
        text_idx = np.arange(len(self.a.counts)).repeat(self.n_links())
        a_ids = self.a.ids[self.overlaps.rows()]
        b_ids = self.b.ids[self.overlaps.columns]
        keys = np.sort((text_idx << _ID_BITS | b_ids) << _ID_BITS | a_ids)
        run_starts, n_links = find_runs(keys)
        text_idx, pairs = np.divmod(keys[run_starts], 1 << 2 * _ID_BITS)
        lengths = np.bincount(text_idx, minlength=len(self.a.counts))
        columns = [
            to_list_array(pairs, lengths),
            to_list_array(n_links.astype(np.int32), lengths),
        ]
        return pa.StructArray.from_arrays(columns, ["pair", "n_links"])

    def n_a(self) -> np.ndarray:
        return self.a.counts

    def n_b(self) -> np.ndarray:
        return self.b.counts

    def n_groups(self) -> np.ndarray:
        return np.diff(self.group_edges)

    def n_links(self) -> np.ndarray:
        return self._per_text(self.overlaps)

    def n_group_links(self) -> np.ndarray:
        """Count group links per text, multiplying right to left to avoid materializing pairs."""
        ones = SparseRows.membership(np.zeros(len(self.b.ids), np.intp), 1)
        row_sums = self.a_groups @ (self.b_groups.transposed() @ ones)
        return np.diff(
            np.append(0, row_sums.values.cumsum())[row_sums.starts[self.a.text_edges]]
        )

    def _per_text(self, links: SparseRows) -> np.ndarray:
        return np.diff(links.starts[self.a.text_edges])

    def _listed(self, links: SparseRows, **extra_fields: np.ndarray) -> pa.Array:
        positions = {
            "a": self.a.within_text(links.rows()),
            "b": self.b.within_text(links.columns),
        }
        return to_list_array(
            pa.record_batch(positions | extra_fields).to_struct_array(),
            self._per_text(links),
        )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's link counts by pair, flushing whenever the buffer grows too large."""
    buffer = []
    for batch in batches:
        for chunk in chunk_slices(list_lengths(batch["pair"]) + 1, _PAIRS_PER_STEP):
            flat_columns = [
                column.flatten().cast(pa.int64()) for column in batch[chunk].columns
            ]
            combined = pa.concat_tables(
                [*buffer, pa.table(flat_columns, batch.column_names)]
            )
            sums = combined.group_by("pair", use_threads=False).aggregate(
                [("n_links", "sum")]
            )
            buffer = [sums.rename_columns(batch.column_names)]
            if len(sums) > _PAIRS_PER_STEP:
                yield from buffer.pop().to_batches()
    for sums in buffer:
        yield from sums.to_batches()


@arrow_batch_udf("n_best long, count_sum long")
def _sum_counts(pairs: pa.Array, n_links: pa.Array, counts: Broadcast) -> pa.Array:
    lookup_keys, totals, is_best = counts.value
    sums = np.zeros((2, len(pairs)), np.int64)
    for chunk in (
        chunk_slices(list_lengths(pairs) + 1, _PAIRS_PER_STEP)
        if len(lookup_keys)
        else ()
    ):
        query_keys = pairs[chunk].flatten().to_numpy()
        match_idx = lookup_keys.searchsorted(query_keys).clip(max=len(lookup_keys) - 1)
        matched_links = n_links[chunk].flatten().to_numpy() * (
            lookup_keys[match_idx] == query_keys
        )
        offsets = np.append(0, list_lengths(pairs[chunk]).cumsum())
        for output, metric in zip(sums, (is_best, totals)):
            output[chunk] = np.diff(
                np.append(0, (matched_links * metric[match_idx]).cumsum())[offsets]
            )
    return pa.StructArray.from_arrays(list(sums), ["n_best", "count_sum"])
