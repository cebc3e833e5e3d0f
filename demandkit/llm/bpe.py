"""Byte-level BPE encoding and decoding. Both are map-only operations and need no shuffle."""

import base64
import functools
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from demandkit.functions.batches import to_list_array, arrow_batch_udf, to_numpy_views
from demandkit.llm.bpe_machines import ID_BYTES, Decoder, MergeRules, Transducer
from demandkit.llm.columns import pack_columns, unpack_columns, text_or_empty
from demandkit.llm.splitting import split
from demandkit.llm.workers import BoundedCache, broadcast_model, text_udf

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_IDS_PER_STEP = 1 << 16


class BytePairCodec:
    """BPE tokenizer that encodes each `pattern` match separately, using merges implied by `ranks`.

    Special tokens are not supported and are encoded as ordinary text. Letter and digit classes
    follow Unicode 16.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError(
                "write the pattern's groups as (?:...), so that they don't capture"
            )
        self.transducer = Transducer(MergeRules(ranks))
        self.decoder = Decoder(ranks)
        self._known_pieces = BoundedCache(
            functools.partial(_encode_pretoken, self.transducer), 600_000
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> bytes:
        """Return the token ids of `text`, packed as little-endian uint32."""
        return b"".join(map(self._known_pieces.__getitem__, split(self.pattern, text)))

    def decode_stream(self, id_chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any pending bytes."""
        pending = b""
        for ids in id_chunks:
            pending, text = self.decoder.feed(pending, np.asarray(ids, np.int64))
            yield text.decode()
        yield self.decoder.flush(pending).decode()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode `ids` to text. Unknown ids and invalid UTF-8 sequences become U+FFFD."""
        chunks = (
            ids[start : start + _IDS_PER_STEP]
            for start in range(0, len(ids), _IDS_PER_STEP)
        )
        return "".join(self.decode_stream(chunks))


def encode(docs: DataFrame, codec: BytePairCodec, verify: bool = False) -> DataFrame:
    """Tokenize each full text into a token_ids column, overwriting any existing one.

    Null or empty text yields an empty list, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, so duplicates are preserved and other columns may hold any data.
    If `verify` is set, the job fails unless the ids decode back to the text.
    """
    text = make_valid_utf8(text_or_empty())
    codec_bc = broadcast_model(docs.sparkSession, codec)
    return docs.withColumn("token_ids", _encode(text, codec=codec_bc, verify=verify))


def decode(tokens_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode token_ids into a text column, overwriting any existing one.

    A null or empty list yields an empty string. Null and unknown ids become U+FFFD.
    """
    ids = coalesce(col("token_ids").cast("array<long>"), array())
    return tokens_df.withColumn(
        "text", _decode(ids, codec=broadcast_model(tokens_df.sparkSession, codec))
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode as in `encode` and decode in the same pass, to show that tokenization is lossless.

    Adds packed_ids (little-endian 32-bit ids, as read by training data loaders) and decoded.
    """
    codec_bc = broadcast_model(docs.sparkSession, codec)
    packed_df = pack_columns(
        docs, trip=_round_trip(make_valid_utf8(text_or_empty()), codec=codec_bc)
    )
    return unpack_columns(packed_df.select("row", "trip.*"), "packed_ids", "decoded")


def _encode_pretoken(transducer: Transducer, piece: str) -> bytes:
    return transducer.encode(piece.encode())


@text_udf("array<int>")
def _encode(texts: pa.Array, codec: Broadcast, verify: bool) -> pa.Array:
    ids, token_counts = bytearray(), []
    for text in texts.to_pylist():
        encoded = codec.value.encode(text)
        if verify and codec.value.decode(np.frombuffer(encoded, "<u4")) != text:
            raise ValueError(
                "a text did not decode to itself; does the pattern skip characters?"
            )
        ids += encoded
        token_counts.append(len(encoded) // ID_BYTES)
    return to_list_array(np.frombuffer(ids, "<i4"), token_counts)


@arrow_batch_udf("string")
def _decode(ids: pa.Array, codec: Broadcast) -> pa.Array:
    filled_ids = pa.ListArray.from_arrays(ids.offsets, ids.values.fill_null(-1))
    return pa.array(map(codec.value.decode, to_numpy_views(filled_ids)), pa.string())


@text_udf("packed_ids binary, decoded string")
def _round_trip(texts: pa.Array, codec: Broadcast) -> pa.Array:
    ids = pa.array((codec.value.encode(text.as_py()) for text in texts), pa.binary())
    decoded = (codec.value.decode(np.frombuffer(row.as_py(), "<u4")) for row in ids)
    columns = [ids, pa.array(decoded, pa.string())]
    return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])
