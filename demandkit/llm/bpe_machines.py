"""Finite-state transducers for byte-level BPE encoding and decoding.

Encoding relies on a known property of BPE (Berglund and van der Merwe, 2023): a token sequence is
the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Merges can therefore be applied left to right by a transducer that tracks candidate token
boundaries.
"""

import marshal
import struct

import numpy as np
import pyarrow as pa

from demandkit.llm.workers import BoundedCache

ID_BYTES = 4
REPLACEMENT_BYTES = "�".encode()
_NO_MERGE_RANK = 1 << 62

# A candidate tokenisation: the packed ids of its completed tokens, and the bytes read since.
Hypothesis = tuple[bytes, bytes]


class MergeRules:
    """A ranked vocabulary and the pair of tokens that each token is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.parts: dict[bytes, tuple[bytes, ...]] = {
            bytes([byte]): () for byte in range(256)
        }
        merged_tokens = sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        )
        for token in merged_tokens:
            if pair := self._last_merge(token):
                self.parts[token] = pair
        if any(
            self._last_merge(token)
            for token in merged_tokens
            if token not in self.parts
        ):
            raise ValueError(
                "every token must rank after the two that it is merged from"
            )

    def may_follow(
        self, left: bytes, right: bytes, rank_limit: int = _NO_MERGE_RANK
    ) -> bool:
        """Return True if no merge ranked below `rank_limit` would cross the token boundary.

        Undoes both tokens' merges in reverse order, checking each pair adjacent to the boundary.
        """
        ranks, parts = self.ranks, self.parts
        while ranks.get(left + right, _NO_MERGE_RANK) >= rank_limit:
            if parts[left] and (not parts[right] or ranks[left] > ranks[right]):
                rank_limit, left = ranks[left], parts[left][1]
            elif parts[right]:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[bytes, bytes] | None:
        for split in range(1, len(token)):
            left, right = token[:split], token[split:]
            if (
                left in self.parts
                and right in self.parts
                and self.may_follow(left, right, 0)
            ):
                return left, right
        return None


class Transducer:
    """A lazily built deterministic transducer from bytes to packed token ids.

    A state is the set of active hypotheses. Their common token prefix is emitted, so lookahead is
    bounded by the vocabulary rather than the input. The transition cache is cleared and rebuilt
    when it reaches `max_arcs` entries, which does not affect the output.
    """

    def __init__(self, rules: MergeRules, max_arcs: int = 400_000):
        self.rules, self.max_arcs = rules, max_arcs
        self.ids = {
            token: struct.pack("<I", rank) for token, rank in rules.ranks.items()
        }
        self._tokens = {packed: token for token, packed in self.ids.items()}
        self._unfinished = {
            token[:end] for token in rules.parts for end in range(1, len(token))
        }
        # Per state: its hypotheses (serialised, which is 5x smaller) and the ids to emit on flush.
        self._states: list[tuple[bytes, bytes]] = []
        self._numbers: dict[bytes, int] = {}
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece of text as packed ids. A piece in the vocabulary maps to one token."""
        if piece in self.ids:
            return self.ids[piece]
        state, emitted = self.feed(0, piece)
        return emitted + self.flush(state)

    def feed(self, state: int, data: bytes) -> tuple[int, bytes]:
        """Consume `data` and return the new state and the emitted ids.

        `state` must be 0 or the most recently returned state.
        """
        arcs, emitted = self._arcs, []
        for byte in data:
            state, ids = arcs.get(state << 8 | byte) or self._add_arc(state, byte)
            emitted.append(ids)
        return state, b"".join(emitted)

    def flush(self, state: int) -> bytes:
        """Return the ids still pending in `state` at the end of a piece."""
        return self._states[state][1]

    def _add_arc(self, state: int, byte: int) -> tuple[int, bytes]:
        hypotheses, symbol = [], bytes([byte])
        for token_ids, pending in marshal.loads(self._states[state][0]):
            extended = pending + symbol
            previous = self._tokens.get(token_ids[-ID_BYTES:])
            if extended in self._unfinished:
                hypotheses.append((token_ids, extended))
            if extended in self.rules.parts and (
                not previous or self.rules.may_follow(previous, extended)
            ):
                # Encodings are unique, so exactly one hypothesis reaches this branch.
                complete_ids = token_ids + self.ids[extended]
        common_prefix = complete_ids
        for token_ids, _ in hypotheses:
            while not token_ids.startswith(common_prefix):
                common_prefix = common_prefix[:-ID_BYTES]
        target = tuple(
            (ids[len(common_prefix) :], pending)
            for ids, pending in [*hypotheses, (complete_ids, b"")]
        )
        if len(self._arcs) >= self.max_arcs:
            self._forget()
            return self._number(target), common_prefix
        arc = self._arcs[state << 8 | byte] = self._number(target), common_prefix
        return arc

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        # Version 2 is the last marshal format that always serialises equal values identically.
        key = marshal.dumps(hypotheses, 2)
        state_id = self._numbers.setdefault(key, len(self._states))
        if state_id == len(self._states):
            self._states.append((key, hypotheses[-1][0]))
        return state_id

    def _forget(self) -> None:
        for table in (self._states, self._numbers, self._arcs):
            table.clear()
        self._number(((b"", b""),))


def utf8_step(pending: bytes, byte: int) -> tuple[bytes, bytes]:
    """Advance the UTF-8 decoder by one byte. Its state is the bytes of the incomplete character.

    Returns the next state and well-formed output. As the Unicode standard recommends, each maximal
    subpart of an ill-formed sequence is replaced with a single U+FFFD.
    """
    if not pending:
        if byte < 0x80:
            return b"", bytes([byte])
        return (
            (bytes([byte]), b"") if 0xC2 <= byte <= 0xF4 else (b"", REPLACEMENT_BYTES)
        )
    # These narrower ranges for the second byte rule out overlong forms, surrogates and overflow.
    low = {b"\xe0": 0xA0, b"\xf0": 0x90}.get(pending, 0x80)
    high = {b"\xed": 0x9F, b"\xf4": 0x8F}.get(pending, 0xBF)
    if not low <= byte <= high:
        state, output = utf8_step(b"", byte)
        return state, REPLACEMENT_BYTES + output
    extended = pending + bytes([byte])
    length = 2 if pending[0] < 0xE0 else 3 if pending[0] < 0xF0 else 4
    return (b"", extended) if len(extended) == length else (extended, b"")


def _run_utf8_decoder(data: bytes) -> tuple[bytes, bytes]:
    pending, text = b"", b""
    for byte in data:
        pending, output = utf8_step(pending, byte)
        text += output
    return pending, text


class Decoder:
    """A streaming decoder from token ids to well-formed UTF-8, with one transition per token."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        # The last entry is the placeholder for out-of-vocabulary ids.
        self._tokens = [
            tokens_by_id.get(rank, REPLACEMENT_BYTES)
            for rank in range(max(tokens_by_id) + 2)
        ]
        self._table = pa.array(self._tokens, pa.large_binary())
        self._whole = np.array(
            [_run_utf8_decoder(token) == (b"", token) for token in self._tokens]
        )
        self._moves = BoundedCache(_run_utf8_decoder, limit=100_000)

    def feed(self, pending: bytes, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Decode `ids` from state `pending` (initially empty) and return the new state and text.

        Tokens that are valid UTF-8 on their own reset the state, so runs of them are bulk-copied.
        """
        unknown_id = len(self._tokens) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        _, offsets, data = self._table.take(ids).buffers()
        offsets = np.frombuffer(offsets, np.int64)
        text = []
        start = 0
        for index in [*np.flatnonzero(~self._whole[ids]).tolist(), len(ids)]:
            if index > start:
                text += self.flush(pending), data[offsets[start] : offsets[index]]
                pending = b""
            if index < len(ids):
                pending, output = self._moves[pending + self._tokens[ids[index]]]
                text.append(output)
            start = index + 1
        return pending, b"".join(text)

    def flush(self, pending: bytes) -> bytes:
        """Return U+FFFD if the stream ends mid-character, otherwise empty bytes."""
        return REPLACEMENT_BYTES if pending else b""
