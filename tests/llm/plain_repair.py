"""Search-based reference implementation of conversation repair, independent of the library."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def reference_reports(rows, ids=()):
    """Return a report for each conversation in `rows` (conv_id, turn, role, text) or in `ids`."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn, " " if role is None else role, " " if text is None else text)
        )
    return {
        conv_id: (conv_id, *build_report(turns))
        for conv_id, turns in conversations.items()
    }


def build_report(turns):
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        if not text.strip(WHITESPACE):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, edit_script, lines = find_min_cost_repair(turns, faults)
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return n_gaps, *fault_counts, n_invalid_transitions, cost, edit_script, digest


def find_min_cost_repair(turns, faults):
    """Find the cheapest repair by uniform-cost search, breaking ties by edit script.

    The valid transitions depend only on the previous role.
    """
    queue, best_by_state = [(0, "", 0, "", ())], {}
    while True:
        cost, edit_script, position, prev_role, lines = heapq.heappop(queue)
        best_cost, best_script = best_by_state.setdefault(
            (position, prev_role), (cost, edit_script)
        )
        if cost > best_cost or not edit_script.startswith(best_script):
            continue
        if position == len(turns) and re.fullmatch(
            "(s?(ua)+)?", "".join(line[0] for line in lines)
        ):
            return cost, edit_script, lines
        edits = [(3, "I", 0, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            heapq.heappush(
                queue, (cost + 4, edit_script + "D", position + 1, prev_role, lines)
            )
            if faults[position] in (None, "truncated"):
                (_, original_role, text), penalty = turns[position], 3 * bool(
                    faults[position]
                )
                edits += [
                    (3 + penalty, "R", 1, role, text) for role in ("user", "assistant")
                ]
                edits.append((penalty, "K", 1, original_role, text))
        for edit_cost, opcode, n_consumed, role, text in edits:
            if role and prev_role + role[0] in ("s", "u", "su", "ua", "au"):
                next_state = (
                    cost + edit_cost,
                    edit_script + opcode,
                    position + n_consumed,
                    role[0],
                )
                heapq.heappush(queue, (*next_state, (*lines, f"{role}:{text}")))
