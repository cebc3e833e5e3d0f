"""Conversation repair using rank-convergence parallel Viterbi (Maleki et al., 2014).

Conversations are split into chunks, so no task has to hold a whole conversation in memory. Each
chunk computes its backward costs from an initial estimate of its tail vector. Fix-up passes then
replace that estimate with the next chunk's head vector and recompute until the old and new vectors
differ only by constants, usually within a few turns. The converged costs drive the traceback,
which selects the lexicographically smallest minimum-cost edit sequence.
"""

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, count, groupby
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    nvl2,
    posexplode,
    regexp_count,
    repeat,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from demandkit.functions.batches import to_list_array
from demandkit.llm import role_edits
from demandkit.llm.columns import WORD_PATTERN
from demandkit.llm.role_edits import STATES, EditCosts, backward_costs, trace
from demandkit.llm.workers import slice_by_bytes, find_runs
from demandkit.operators.ordering import scan_in_order
from demandkit.session import prepare_for_skew_join, task_count
from demandkit.sources.folders import Scratch, materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_CHUNK_KEY = ["talk", "chunk"]
_TOTALS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_WHITESPACE = " \t\n\v\f\r"
# Conversations that haven't converged after this many fix-up passes fall back to exact tails.
_SEQUENTIAL_PASSES = 2


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_turns: int = 64
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation's role initials match `(s?(ua)+)?`.

    Takes rows (conv_id, turn, role, text) and ignores other columns. Returns them with:

    - position: 1-based, ordered by turn (nulls first), then role and text;
    - fault: the first of `FAULT_TYPES` that applies (no words, the same role and text as an
      earlier row, or no trailing '.', '!' or '?');
    - gap: the number of turn numbers missing before the next row;
    - is_illegal: whether the transition to the next row's role is invalid;
    - edits: a string of D(elete), I(nsert), K(eep) and R(erole) operations;
    - cost: the cost of those edits;
    - repaired: the turns (role, text) that replace the row. Inserted turns have empty text.

    Blank and duplicate rows are always deleted. Cost ties are broken by the lexicographic order of
    the edits. A null role or text is treated as a single space, and rows with a null conv_id form
    one conversation. `chunk_turns` controls the chunk size and does not affect the result.
    """
    chunks = materialize(_split_into_chunks(turns, chunk_turns))
    is_single_chunk = F.expr("chunk = 0 AND is_last")
    prepared = _with_initial_costs(
        _flag_faults(chunks.where(is_single_chunk), array()), costs
    )
    prepared = prepared.withColumn("entry", lit(role_edits.START))
    split_chunks = chunks.where(~is_single_chunk)
    if last_chunk := split_chunks.select(F.max("chunk")).first()[0]:
        with Scratch(turns.sparkSession, "repair") as scratch:
            initial = scratch.write(
                _with_initial_costs(_flag_faults_across_chunks(split_chunks), costs)
            )
            converged = _converge_chunk_costs(initial, last_chunk, costs, scratch)
            with_entries = materialize(
                _with_entry_states(converged, last_chunk, costs, scratch)
            )
        prepared = prepared.unionByName(
            with_entries.join(split_chunks.select(*_CHUNK_KEY, "turns"), _CHUNK_KEY)
        )
    path = trace("symbols", "vectors", "entry", costs=costs)
    return _explode_edits(prepared.withColumn("path", path), costs)


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Flatten `repair_conversations` output to (conv_id, turn, role, text), renumbered from 0."""
    turns = repairs.select(
        struct("conv_id").alias("talk"), "position", posexplode("repaired")
    )
    numbered = scan_in_order(turns, ["talk"], ["position", "pos"])
    return numbered.selectExpr(
        "talk.conv_id", "position - 1 AS turn", "col.role", "col.text"
    )


def build_repair_report(
    repairs: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Summarise `repair_conversations` output as one row per conversation.

    Reports gaps (turn numbers missing between the first and last), a count for each of
    `FAULT_TYPES`, illegal (invalid role transitions), cost, audit (all edits in order) and
    repaired_sha256 (the digest of the repaired turns as `role:text` lines). Every conv_id in
    `conversations` is also included, with zero or empty values if it has no turns.

    The digest must be computed sequentially, so one task streams each conversation in segments.
    The same pass aggregates the metrics, so the repair is computed and shuffled only once.
    """
    metric_exprs = (
        "gap",
        *(f"fault <=> '{fault}'" for fault in FAULT_TYPES),
        "is_illegal",
        "cost",
    )
    turns = repairs.selectExpr(
        "conv_id",
        "position",
        "edits",
        r"array_join(transform(repaired, t -> concat('\n', t.role, ':', t.text)), '') AS lines",
        *(f"bigint({expr}) AS {name}" for expr, name in zip(metric_exprs, _TOTALS)),
    )
    if conversations is not None:
        requested_ids = conversations.select("conv_id").distinct()
        defaults = dict.fromkeys(_TOTALS, 0) | {"edits": "", "lines": ""}
        turns = turns.unionByName(requested_ids, allowMissingColumns=True).fillna(
            defaults
        )
    report = turns.selectExpr(
        "conv_id", *_TOTALS, "edits AS audit", "lines AS repaired_sha256"
    )
    schema = report.schema.toNullable()
    return (
        turns.repartition(task_count(repairs), "conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(
            functools.partial(_build_report_batches, schema=to_arrow_schema(schema)),
            schema,
        )
    )


def _split_into_chunks(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Group turns into rows (talk, chunk, turns, is_last) of at most `chunk_turns` turns each."""
    role, text = (coalesce(name, lit(" ")) for name in ("role", "text"))
    rows = turns.select(
        # Wrapping the id in a struct makes it a null-safe join key.
        struct("conv_id").alias("talk"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        struct(F.left(role, lit(1)).alias("initial"), "turn").alias("head"),
        monotonically_increasing_id().alias("copy"),
    )
    ordered = scan_in_order(
        rows, ["talk"], ["turn", "role", "text", "copy"], following="head"
    )
    last_char = F.right(rtrim("text", lit(_WHITESPACE)), lit(1))
    is_valid_transition = concat("head.initial", "next_value.initial").isin(
        *VALID_ROLE_TRANSITIONS
    )
    turn = struct(
        "position",
        "turn",
        "role",
        "text",
        col("head.initial").alias("initial"),
        F.expr("greatest(bigint(next_value.turn) - turn - 1, 0) AS gap"),
        F.expr("unhex(sha2(concat(length(role), ':', role, text), 256)) AS digest"),
        (~col("text").rlike(WORD_PATTERN)).alias("is_blank"),
        (~last_char.isin(*".!?")).alias("is_open"),
        is_valid_transition.eqNullSafe(False).alias("is_illegal"),
    )
    return ordered.groupBy(
        "talk", F.expr(f"(position - 1) DIV {chunk_turns} AS chunk")
    ).agg(
        sort_array(collect_list(turn)).alias("turns"),
        bool_or(isnull("next_value")).alias("is_last"),
    )


def _flag_faults(chunks: DataFrame, seen_digests: Column) -> DataFrame:
    """Add each turn's fault and symbol. `seen_digests` lists digests found in earlier chunks."""

    def classify_fault(turn: Column, index: Column) -> Column:
        is_duplicate_in_chunk = array_position("turns.digest", turn.digest) <= index
        return (
            when(turn.is_blank, "blank")
            .when(
                is_duplicate_in_chunk | array_contains(seen_digests, turn.digest),
                "duplicate",
            )
            .when(turn.is_open, "truncated")
        )

    def encode_symbol(turn: Column, fault: Column) -> Column:
        fault_offset = when(fault == "truncated", role_edits.TRUNCATED).otherwise(
            role_edits.UNWANTED
        )
        role_code = array_position(lit(list(role_edits.INITIALS)), turn.initial)
        return (role_code + nvl2(fault, fault_offset, lit(0))).cast("tinyint")

    flagged = chunks.withColumn("faults", transform("turns", classify_fault))
    return flagged.withColumn("symbols", zip_with("turns", "faults", encode_symbol))


def _flag_faults_across_chunks(chunks: DataFrame) -> DataFrame:
    """Apply `_flag_faults` to multi-chunk conversations without carrying their text."""
    without_text = chunks.withColumn(
        "turns", transform("turns", lambda turn: turn.dropFields("text"))
    )
    digests = chunks.select(
        *_CHUNK_KEY, explode(array_distinct("turns.digest")).alias("digest")
    )
    first_seen = digests.groupBy("talk", "digest").agg(
        F.min("chunk").alias("first_chunk")
    )
    duplicates = (
        digests.join(prepare_for_skew_join(first_seen), ["talk", "digest"])
        .where("chunk > first_chunk")
        .groupBy(_CHUNK_KEY)
        .agg(collect_list("digest").alias("seen"))
    )
    return _flag_faults(
        without_text.join(duplicates, _CHUNK_KEY, "left"), col("seen")
    ).drop("turns", "seen")


def _with_initial_costs(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add backward cost vectors, treating each chunk as the last in its conversation."""
    vectors = backward_costs("symbols", lit(costs.closing), costs=costs)
    return chunks.withColumn("vectors", vectors)


def _converge_chunk_costs(
    chunks: DataFrame, last_chunk: int, costs: EditCosts, scratch: Scratch
) -> DataFrame:
    """Recompute costs until each chunk's tail vector equals the next chunk's head vector."""
    n_states = len(STATES)
    for iteration in count():
        tails = chunks.selectExpr(
            "talk", "chunk - 1 AS chunk", f"slice(vectors, 1, {n_states}) tail"
        )
        is_stale = F.expr(
            f"coalesce(tail != slice(vectors, -{n_states}, {n_states}), false)"
        )
        with_tails = chunks.join(tails, _CHUNK_KEY, "left")
        if with_tails.where(is_stale).isEmpty():
            return chunks
        if iteration == _SEQUENTIAL_PASSES:
            unconverged = chunks.join(
                with_tails.where(is_stale).select("talk").distinct(), "talk"
            )
            exact_tails = _exact_tails(unconverged, last_chunk, costs, scratch)
            with_tails = chunks.join(exact_tails, _CHUNK_KEY, "left")
        new_vectors = backward_costs("symbols", "tail", "vectors", costs=costs)
        updated = with_tails.where(is_stale).withColumn("vectors", new_vectors)
        chunks, previous = (
            scratch.write(with_tails.where(~is_stale).union(updated).drop("tail")),
            chunks,
        )
        scratch.release(previous)


def _exact_tails(
    chunks: DataFrame, last_chunk: int, costs: EditCosts, scratch: Scratch
) -> DataFrame:
    """Compute exact tail vectors from min-plus matrix products.

    Handles segments where the matrix rank doesn't decrease, such as runs of deleted turns.
    Ordinary fix-up passes would advance through those only one chunk at a time.
    """

    def min_plus_matvec(matrix: Column, vector: Column) -> Column:
        def dot(row: Column) -> Column:
            return array_min(
                zip_with(row, vector, lambda cost, next_cost: cost + next_cost)
            )

        return transform(matrix, dot)

    def min_plus_matmul(left: Column, right: Column) -> Column:
        def dot(row: Column, state: int) -> Column:
            return array_min(
                zip_with(row, right, lambda cost, right_row: cost + right_row[state])
            )

        return transform(
            left, lambda row: array(*(dot(row, state) for state in STATES))
        )

    steps = chunks.select(
        *_CHUNK_KEY, role_edits.transfer_matrix("symbols", costs=costs).alias("step")
    )
    heads = _prefix_scan(steps, min_plus_matmul, 1, last_chunk, scratch).withColumn(
        "head", min_plus_matvec(col("step"), lit(costs.closing))
    )
    tail_expr = "transform(head, cost -> cost - array_min(head)) AS tail"
    return heads.selectExpr("talk", "chunk - 1 AS chunk", tail_expr)


def _with_entry_states(
    chunks: DataFrame, last_chunk: int, costs: EditCosts, scratch: Scratch
) -> DataFrame:
    """Add `entry`, the state in which the optimal path enters each chunk."""

    def compose(later: Column, earlier: Column) -> Column:
        return transform(earlier, lambda state: later[state])

    paths = (trace("symbols", "vectors", lit(state), costs=costs) for state in STATES)
    exit_states = array(*(element_at(path, -1).after for path in paths))
    composed = _prefix_scan(
        chunks.select(*_CHUNK_KEY, exit_states.alias("step")),
        compose,
        -1,
        last_chunk,
        scratch,
    )
    entry_states = composed.selectExpr(
        "talk", "chunk + 1 AS chunk", f"step[{role_edits.START}] AS entry"
    )
    return chunks.join(entry_states, _CHUNK_KEY, "left").fillna(
        {"entry": role_edits.START}
    )


def _prefix_scan(
    steps: DataFrame,
    combine: Callable[[Column, Column], Column],
    direction: int,
    last_chunk: int,
    scratch: Scratch,
) -> DataFrame:
    """Combine each chunk's `step` with all those in `direction`, doubling the offset each round."""
    steps = scratch.write(steps)
    for offset in (direction << level for level in range(last_chunk.bit_length())):
        shifted = steps.selectExpr(
            "talk", f"chunk - ({offset}) AS chunk", "step AS far"
        )
        step = nvl2("far", combine(col("step"), col("far")), "step").alias("step")
        steps, previous = (
            scratch.write(
                steps.join(shifted, _CHUNK_KEY, "left").select(*_CHUNK_KEY, step)
            ),
            steps,
        )
        scratch.release(previous)
    return steps


def _explode_edits(traced: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode traced chunks into one row per turn, with its edits, cost and repaired turns."""

    def build_expected_turn(state: Column, text: Column = lit("")) -> Column:
        role = when(state == role_edits.AFTER_USER, "assistant").otherwise("user")
        return struct(role.alias("role"), text.alias("text"))

    def advance_state(state: Column) -> Column:
        return lit(list(role_edits.STATE_AFTER_EXPECTED_ROLE))[state]

    def count_edits(code: str) -> Column:
        return regexp_count("edits", lit(code))

    zipped = arrays_zip("turns", col("faults").alias("fault"), "path")
    rows = traced.select(
        "talk",
        when(col("is_last"), size("turns") - 1).alias("last_at"),
        posexplode(zipped).alias("at", "own"),
    ).selectExpr(
        "talk.*", "at <=> last_at AS ends", "own.turns.*", "own.fault", "own.path.*"
    )
    edit_op = lit(list(role_edits.EDIT_OPS))[rows.move]
    state_before = rows.before
    state_after = rows.after
    n_missing = when(
        rows.ends, lit(list(role_edits.MISSING_TURN_COUNTS))[state_after]
    ).otherwise(0)
    state_after_insert = when(
        edit_op.startswith("I"), advance_state(state_before)
    ).otherwise(state_before)
    repaired = array(
        when(edit_op.startswith("I"), build_expected_turn(state_before)),
        when(edit_op.endswith("K"), struct("role", "text")),
        when(edit_op.endswith("R"), build_expected_turn(state_after_insert, rows.text)),
        when(n_missing > 0, build_expected_turn(state_after)),
        when(n_missing > 1, build_expected_turn(advance_state(state_after))),
    )
    keeps_truncated = (rows.fault.eqNullSafe("truncated") & (edit_op != "D")).cast(
        "long"
    )
    cost = costs.delete * count_edits("D") + costs.insert * count_edits("I")
    cost += costs.rerole * count_edits("R") + costs.truncated * keeps_truncated
    return rows.withColumn(
        "edits", concat(edit_op, repeat(lit("I"), n_missing))
    ).select(
        "conv_id",
        "turn",
        "role",
        "text",
        "position",
        "fault",
        "gap",
        "is_illegal",
        "edits",
        cost.alias("cost"),
        array_compact(repaired).alias("repaired"),
    )


def _build_report_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["lines"])
    )
    segments = (
        segment for turns in sub_batches for segment in _summarise_segments(turns)
    )
    report_rows = (
        _build_report_row(*group) for group in groupby(segments, itemgetter(0))
    )
    for rows in batched(report_rows, 1000):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), schema.types)), schema=schema
        )


def _summarise_segments(turns: pa.RecordBatch) -> Iterator[tuple]:
    """Return (conv_id, joined edits, joined lines, sums) per conversation in a sorted batch."""
    starts, n_turns = find_runs(
        turns["conv_id"].dictionary_encode("encode").indices.to_numpy()
    )
    edits, lines = (
        pc.binary_join(to_list_array(turns[name], n_turns), "").to_numpy(
            zero_copy_only=False
        )
        for name in ("edits", "lines")
    )
    sums = (
        np.add.reduceat(turns[name].to_numpy(), starts).tolist() for name in _TOTALS
    )
    return zip(turns["conv_id"].take(starts).to_pylist(), edits, lines, zip(*sums))


def _build_report_row(conv_id: object, segments: Iterator[tuple]) -> tuple:
    """Merge a conversation's segments into one report row.

    Every line is prefixed with a newline, so the first newline is excluded from the digest.
    """
    totals = [0] * len(_TOTALS)
    audit = []
    digest = hashlib.sha256()
    offset = 1
    for _, edits, lines, sums in segments:
        totals = list(map(add, totals, sums))
        audit.append(edits)
        if lines:
            digest.update(lines[offset:].encode())
            offset = 0
    return conv_id, *totals, "".join(audit), digest.hexdigest()
