"""Minimum-cost edits that make conversation roles alternate, using a backward Viterbi pass.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
A cost vector holds, for each state of that grammar, the minimum cost of repairing all turns from a
given position onward. Only relative costs affect the edits, so it is normalized to a minimum of 0.

Each row holds one chunk of turns, and the functions are vectorized over a batch of chunks.
"""

import functools
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from demandkit.functions.batches import to_list_array, arrow_batch_udf, list_lengths

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# A turn's symbol is the 1-based index of its role's initial (0 for any other role), optionally
# plus one of the two flags.
INITIALS, TRUNCATED, UNWANTED = "sua", 4, 8
# Per-turn edits (Delete, Insert, Keep, Reassign role), in tie-break order. Further insertions never
# lower the cost, and an insertion before a deletion is equivalent to one after it.
EDIT_OPS = ("D", "IK", "IR", "K", "R")

_TRANSITIONS = {(START, "s"): AFTER_SYSTEM, (AFTER_USER, "a"): AFTER_ASSISTANT}
_TRANSITIONS |= {
    (state, "u"): AFTER_USER for state in (START, AFTER_SYSTEM, AFTER_ASSISTANT)
}
# Indexed by state: the state after the expected role, and the number of turns missing if the
# conversation ends there.
STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
MISSING_TURN_COUNTS = (0, 2, 1, 0)


@dataclass(frozen=True)
class EditCosts:
    """Integer edit costs. Keeping a turn is free, but a truncated one adds `truncated`."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated turn at least 0"
            )

    @property
    def closing(self) -> list[float]:
        """The terminal cost vector, after a conversation's last turn."""
        return [float(self.insert * count) for count in MISSING_TURN_COUNTS]

    @functools.cached_property
    def moves(self) -> tuple[np.ndarray, np.ndarray]:
        """Cost and next-state tables, indexed by symbol, state and op. Invalid ops cost inf."""
        op_costs = np.full((UNWANTED + TRUNCATED, len(STATES), len(EDIT_OPS)), np.inf)
        next_states = np.zeros(op_costs.shape, np.intp)
        base_costs = {"D": self.delete, "I": self.insert, "K": 0, "R": self.rerole}
        for symbol, state, (op_idx, op) in product(
            range(len(op_costs)), STATES, enumerate(EDIT_OPS)
        ):
            before = STATE_AFTER_EXPECTED_ROLE[state] if "I" in op else state
            state_if_kept = _TRANSITIONS.get(
                (before, f" {INITIALS}"[symbol % TRUNCATED])
            )
            after = {
                "D": before,
                "K": state_if_kept,
                "R": STATE_AFTER_EXPECTED_ROLE[before],
            }[op[-1]]
            if op == "D" or (symbol < UNWANTED and after is not None):
                penalty = self.truncated * (symbol >= TRUNCATED and op != "D")
                op_costs[symbol, state, op_idx] = sum(map(base_costs.get, op)) + penalty
                next_states[symbol, state, op_idx] = after
        return op_costs, next_states

    def step_back(self, symbols: np.ndarray, next_costs: np.ndarray) -> np.ndarray:
        """Compute the cost vector before each turn from the one after it."""
        op_costs, next_states = self.moves
        row_idx = np.arange(len(symbols))[:, None, None]
        return (op_costs[symbols] + next_costs[row_idx, next_states[symbols]]).min(2)


@arrow_batch_udf("array<double>")
def backward_costs(
    symbols: pa.Array,
    tails: pa.Array,
    earlier: pa.Array | None = None,
    *,
    costs: EditCosts,
) -> pa.Array:
    """Return each chunk's flattened cost vectors: one before each turn, then the tail vector.

    Given `earlier` vectors computed from another tail, a chunk is recomputed only until a new
    vector matches the old one up to a constant. All vectors before that one are reused.
    """
    flat_symbols = symbols.flatten().to_numpy()
    n_turns = list_lengths(symbols)
    shape = (n_turns.sum() + len(n_turns), len(STATES))
    vectors = (
        np.full(shape, np.nan) if earlier is None else _to_cost_matrix(earlier).copy()
    )
    chunk = np.arange(len(n_turns))
    turn = n_turns.cumsum()
    starts = n_turns.cumsum() - n_turns
    current = _to_cost_matrix(tails)
    while len(chunk):
        current = current - current.min(1, keepdims=True)
        active = (current != vectors[turn + chunk]).any(1) & (turn > starts[chunk])
        vectors[turn + chunk] = current
        chunk, turn = chunk[active], turn[active] - 1
        current = costs.step_back(flat_symbols[turn], current[active])
    return to_list_array(vectors.ravel(), (n_turns + 1) * len(STATES))


@arrow_batch_udf("array<array<double>>")
def transfer_matrix(symbols: pa.Array, *, costs: EditCosts) -> pa.Array:
    """Return each chunk's minimum edit cost, indexed by entry state and exit state."""
    flat_symbols = symbols.flatten().to_numpy()
    n_turns = list_lengths(symbols)
    n_states = len(STATES)
    ends = n_turns.cumsum().repeat(n_states)
    n_turns = n_turns.repeat(n_states)
    columns = np.tile(np.where(np.eye(n_states), 0, np.inf), (len(symbols), 1))
    for step in range(1, n_turns.max() + 1):
        active = n_turns >= step
        columns[active] = costs.step_back(
            flat_symbols[ends[active] - step], columns[active]
        )
    rows = columns.reshape(-1, n_states, n_states).transpose(0, 2, 1).ravel()
    return to_list_array(
        to_list_array(rows, [n_states] * len(columns)), [n_states] * len(symbols)
    )


@arrow_batch_udf("array<struct<move: int, before: int, after: int>>")
def trace(
    symbols: pa.Array, vectors: pa.Array, entries: pa.Array, *, costs: EditCosts
) -> pa.Array:
    """Decode the minimum-cost path from each chunk's entry state. Ties follow `EDIT_OPS` order."""
    flat_symbols = symbols.flatten().to_numpy()
    n_turns = list_lengths(symbols)
    vectors = _to_cost_matrix(vectors)
    starts = n_turns.cumsum() - n_turns
    state = entries.to_numpy().copy()
    path = np.zeros((3, len(flat_symbols)), np.int32)
    for step in range(n_turns.max()):
        chunk = (n_turns > step).nonzero()[0]
        turn = starts[chunk] + step
        op_costs, next_states = (
            table[flat_symbols[turn], state[chunk]] for table in costs.moves
        )
        best_op = (op_costs + vectors[(turn + chunk + 1)[:, None], next_states]).argmin(
            1
        )
        path[:, turn] = (
            best_op,
            state[chunk],
            next_states[np.arange(len(chunk)), best_op],
        )
        state[chunk] = path[2, turn]
    return to_list_array(
        pa.StructArray.from_arrays(list(path), ["move", "before", "after"]), n_turns
    )


def _to_cost_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, len(STATES))
