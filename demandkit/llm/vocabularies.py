"""A common interface to pretrained tokenizers: encode text to token ids and decode ids to bytes."""

import functools
import json
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

from demandkit.functions.batches import to_list_array, list_lengths, concat_ranges
from demandkit.llm.bpe import SPLIT_PATTERN
from demandkit.llm.token_counts import SPACE_MARK

# Number of distinct words per encode call. BPE merging slows down on much longer strings.
_WORDS_PER_RUN = 32


class Vocabulary:
    """A tokenizer wrapper. `encode` takes text with a leading space and adds no extra tokens.

    Set `by_word` only if the tokenizer encodes independently on either side of a space that
    follows a visible character. Each distinct word in a batch is then encoded only once.
    """

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        encode: Callable[[str], Sequence[int]],
        by_word: bool = False,
    ):
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.encode = encode
        self.widths = np.array([len(token) for token in token_bytes])
        self.numerals = pa.array(map(str, range(len(token_bytes))), pa.string())
        self.by_word = by_word

    @classmethod
    def from_byte_level_json(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` byte-level BPE file. Special tokens are encoded as plain text."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        vocab = config["model"]["vocab"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        merge_ids = [
            vocab["".join(merge).replace(" ", "")]
            for merge in config["model"]["merges"]
        ]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if config["normalizer"] or not is_byte_level or merge_ids != sorted(merge_ids):
            raise ValueError(
                f"{path} is no plain byte-level BPE with ids in order of merging"
            )
        char_to_byte = _build_byte_alphabet()
        ranks = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in vocab.items()
        }
        encoder = tiktoken.Encoding(
            Path(path).name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return cls(sorted(ranks, key=ranks.get), encoder.encode_ordinary, by_word=True)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model. It must prepend a space to each text (a dummy prefix)."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in range(len(model))
        ]
        token_bytes = [
            bytes.fromhex(piece[3:5]) if model.is_byte(token_id) else piece.encode()
            for token_id, piece in enumerate(pieces)
        ]
        preserves_spaces = model.decode(model.encode("a  a ")) == "a  a "
        by_word = preserves_spaces and not any(
            " " in piece.lstrip(" ") for piece in pieces
        )
        return cls(token_bytes, functools.partial(_encode_after_space, model), by_word)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null and start with a space."""
        if self.by_word and (ids := self._encode_words(texts)) is not None:
            return ids
        return pa.array(
            [self.encode(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return pc.binary_join(
            to_list_array(self.token_bytes.take(ids.flatten()), list_lengths(ids)), b""
        )

    def _encode_words(self, texts: pa.Array) -> pa.ListArray | None:
        """Encode texts by tokenizing each distinct word once.

        Return None if the tokens don't round-trip, since word boundaries then can't be recovered.
        """
        words, n_words, last_words = _words(texts)
        dict_encoded = words.dictionary_encode()
        n_chunks, remainder = divmod(len(dict_encoded.dictionary), _WORDS_PER_RUN)
        chunks = pc.binary_join(
            to_list_array(
                dict_encoded.dictionary, [_WORDS_PER_RUN] * n_chunks + [remainder]
            ),
            "",
        )
        # Encode last words separately: their trailing whitespace would merge with the next word.
        id_lists = [
            self.encode(segment) if segment else []
            for segment in [*chunks.to_pylist(), *last_words]
        ]
        ids = pa.array(id_lists, pa.list_(pa.int32()))
        if self.spell(ids[: len(chunks)]) != chunks.cast(pa.binary()):
            return None
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        word_ends = pc.binary_length(dict_encoded.dictionary).to_numpy().cumsum()
        boundaries = self.widths[flat_ids].cumsum().searchsorted(word_ends, "right")
        boundaries = np.concatenate([[0], boundaries, offsets[len(chunks) + 1 :]])
        last_word_indices = len(word_ends) + np.arange(len(texts))
        word_indices = np.insert(
            dict_encoded.indices.to_numpy(), n_words.cumsum(), last_word_indices
        )
        n_tokens = np.diff(boundaries)[word_indices]
        text_ends = n_tokens.cumsum()[(n_words + 1).cumsum() - 1]
        return to_list_array(
            flat_ids[concat_ranges(boundaries[word_indices], n_tokens)],
            np.diff(text_ends, prepend=0),
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[str]]:
    """Split texts into words. Return the non-final words, their count per text and the last words.

    A word starts at each space that follows a visible ASCII character.
    """
    words, counts, last_words = [], [], []
    for text in texts:
        data = np.frombuffer(buffer := text.as_buffer(), np.uint8)
        is_boundary = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
        offsets = np.append(0, is_boundary.nonzero()[0] + 1).astype(np.int32)
        words.append(
            pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), buffer)
        )
        counts.append(len(offsets) - 1)
        last_words.append(data[offsets[-1] :].tobytes().decode())
    return pa.concat_arrays(words), np.array(counts), last_words


def _encode_after_space(
    model: sentencepiece.SentencePieceProcessor, text: str
) -> list[int]:
    return model.encode(text[1:]) or [model.piece_to_id(SPACE_MARK)]


def _build_byte_alphabet() -> dict[str, int]:
    """Map BPE characters to bytes. Visible Latin-1 bytes are unchanged; the rest start at U+0100."""
    non_visible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_visible)}
    return {chr(byte): byte for byte in range(256)} | remapped
