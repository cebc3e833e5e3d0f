"""Token counts for a unigram tokenizer, without materializing tokens. Map-only, with no shuffle."""

import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from demandkit.llm.columns import text_or_empty
from demandkit.llm.workers import BoundedCache, broadcast_model, text_udf

SPACE_MARK = "▁"
# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the pieces in a text's highest-scoring segmentation.

    Spaces are encoded as U+2581 in pieces, and one is prepended to every text. Behavior matches
    the Unigram model in the `tokenizers` library. Scores are summed in double precision, and ties
    at a position go to the path with the longest last piece. An out-of-vocabulary character may be
    treated as unknown: with `byte_fallback` it counts as one token per byte, and otherwise a run
    of such characters counts as one token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool = True):
        self.scores = scores
        # If no piece crosses a word boundary, every segmentation splits before each word.
        has_multiword_piece = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
        )
        split_by_word = SPACE_MARK in scores and not has_multiword_piece
        self._parts = re.compile(
            f"{SPACE_MARK}+[^{SPACE_MARK}]*" if split_by_word else "(?s).+"
        )
        self._known_parts = BoundedCache(
            _ViterbiTokenCounter(scores, byte_fallback).count, limit=800_000
        )

    @classmethod
    def from_file(cls, path: str) -> "UnigramCounter":
        """Load the non-special pieces and their scores from a SentencePiece model."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, byte_fallback=any(map(model.is_byte, range(len(model)))))

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`. No normalization is applied except to spaces."""
        if not text:
            return 0
        parts = self._parts.findall(SPACE_MARK + text.replace(" ", SPACE_MARK))
        return sum(map(self._known_parts.__getitem__, parts))


class _ViterbiTokenCounter:
    """Viterbi search over Aho-Corasick matches, tracking token counts instead of backpointers."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}

    def count(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        # Matches are ordered by end position, longest first.
        matches = self.matcher.iter(text)
        unknown_ends = set()
        if not self._alphabet.issuperset(text):
            matches = self._with_unknown(matches, text)
        for last, (length, score) in matches:
            end = last + 1
            if length:
                if (total := best_scores[end - length] + score) > best_scores[end]:
                    best_scores[end], counts[end] = total, counts[end - length] + 1
            elif (total := best_scores[last] + score) > best_scores[end]:
                n_added = (
                    len(text[last].encode())
                    if self.byte_fallback
                    else last not in unknown_ends
                )
                best_scores[end], counts[end] = total, counts[last] + n_added
                unknown_ends.add(end)
        return counts[-1]

    def _with_unknown(self, matches: Iterator[tuple], text: str) -> Iterator[tuple]:
        """Insert a zero-length match for each unknown character, after the pieces ending there."""
        unknown_positions = [
            i for i in reversed(range(len(text))) if text[i] not in self._alphabet
        ]
        for match in matches:
            while unknown_positions and unknown_positions[-1] < match[0]:
                yield unknown_positions.pop(), (0, self.unknown_score)
            yield match
        yield from ((i, (0, self.unknown_score)) for i in reversed(unknown_positions))


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, replacing any column of that name.

    Null or empty text has zero tokens, and invalid UTF-8 is read as U+FFFD. Each row is counted
    independently, so duplicate rows are preserved and other columns may hold any values.
    """
    broadcast_counter = broadcast_model(docs.sparkSession, counter)
    return docs.withColumn(
        "n_tokens", _count(make_valid_utf8(text_or_empty()), counter=broadcast_counter)
    )


@text_udf("long")
def _count(texts: pa.Array, counter: Broadcast) -> pa.Array:
    return pa.array([counter.value.count(text.as_py()) for text in texts], pa.int64())
