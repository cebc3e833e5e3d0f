"""Executor-side steps for finding duplicate byte windows: anchoring and per-tile suffix sorting.

Both operate on pieces: document chunks, each representing the windows it fully contains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from demandkit.functions.batches import concat_ranges
from demandkit.llm.suffix_array import build_suffix_arrays
from demandkit.llm.workers import slice_by_bytes, find_runs, rebatch_by_tile

ANCHOR_SCHEMA = (
    "doc long, piece long, anchor long, first int, stop int, occurrences int"
)
MATCH_SCHEMA = "doc long, variant long, offset long, n_bytes long, data binary"

_POSITION_BITS = np.uint64(24)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_SORT = 1_500_000
_WINDOWS_PER_COMPARISON = 4096


def anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's runs [first, stop) of consecutive windows that share an anchor.

    A window's anchor is its minimizer: the smallest hash of its substrings of length
    `anchor_bytes`. Identical windows therefore have identical anchors. `occurrences` is the number
    of positions in the run at which the anchor was found.
    """
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["data"], 1 << 17):
            pieces = batch[batch_slice]
            data, lengths = _concat_bytes(pieces["data"])
            hashes = _window_hashes(data, anchor_bytes)
            anchor_positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
            piece_starts = lengths.cumsum() - lengths
            # Mark windows that cross a piece boundary with -1: they split runs and are dropped.
            anchor_positions[
                concat_ranges(
                    piece_starts[1:] - window + 1,
                    np.full(len(piece_starts) - 1, window - 1),
                )
            ] = -1
            run_starts, run_lengths = find_runs(anchor_positions)
            anchors = hashes[anchor_positions[run_starts]].view(np.int64) | 1
            anchors[anchor_positions[run_starts] < 0] = 0
            first_runs, occurrences = find_runs(anchors)
            first_runs, occurrences = (
                first_runs[anchors[first_runs] != 0],
                occurrences[anchors[first_runs] != 0],
            )
            piece_idx = piece_starts.searchsorted(run_starts[first_runs], "right") - 1
            stops = (run_starts + run_lengths)[first_runs + occurrences - 1]
            int_columns = (
                run_starts[first_runs] - piece_starts[piece_idx],
                stops - piece_starts[piece_idx],
                occurrences,
            )
            yield pa.record_batch(
                [
                    pieces["doc"].take(piece_idx),
                    pieces["piece"].take(piece_idx),
                    anchors[first_runs],
                ]
                + [column.astype(np.int32) for column in int_columns],
                ["doc", "piece", "anchor", "first", "stop", "occurrences"],
            )


def search_tiles(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find windows that duplicate an earlier one in their tile. Pieces must be in corpus order.

    Yields the byte spans covered by duplicates, with null data. If a tile holds only part of a
    cell, its remaining windows are unresolved and are emitted as smaller pieces with their data.
    """
    for pieces in rebatch_by_tile(batches, "data", _BYTES_PER_SORT):
        data, lengths = _concat_bytes(pieces["data"].combine_chunks())
        piece_starts = lengths.cumsum() - lengths
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(piece_starts, lengths - window + 1)] = True
        tile_lengths = np.add.reduceat(lengths, find_runs(pieces["tile"].to_numpy())[0])
        is_duplicate = _mark_duplicate_windows(
            data, tile_lengths, is_window_start, window
        )
        run_starts, run_lengths = find_runs(
            is_window_start.view(np.int8) + is_duplicate
        )
        piece_idx = piece_starts.searchsorted(run_starts, "right") - 1
        emit_mask = (
            is_duplicate[run_starts]
            | is_window_start[run_starts] & pieces["is_partial"].to_numpy()[piece_idx]
        )
        run_starts, n_bytes, piece_idx = (
            run_starts[emit_mask],
            run_lengths[emit_mask] + window - 1,
            piece_idx[emit_mask],
        )
        unresolved_data = (
            None if is_duplicate[start] else data[start : start + size].tobytes()
            for start, size in zip(run_starts, n_bytes)
        )
        columns = {
            "doc": pieces["doc"].to_numpy()[piece_idx],
            "variant": pieces["variant"].to_numpy()[piece_idx],
            "offset": pieces["offset"].to_numpy()[piece_idx]
            + run_starts
            - piece_starts[piece_idx],
            "n_bytes": n_bytes,
            "data": pa.array(unresolved_data, pa.binary()),
        }
        yield pa.record_batch(columns)


def _mark_duplicate_windows(
    data: np.ndarray, tile_lengths: np.ndarray, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Mark all but each window's first occurrence per tile, using suffix array adjacency."""
    suffixes = build_suffix_arrays(data, tile_lengths)
    tile_ids = np.arange(len(tile_lengths), dtype=np.int32).repeat(tile_lengths)[
        is_window_start[suffixes]
    ]
    suffixes = suffixes[is_window_start[suffixes]]
    is_group_start = np.diff(tile_ids, prepend=-1) != 0
    windows = sliding_window_view(data, window)
    for offset in range(0, len(suffixes), _WINDOWS_PER_COMPARISON):
        chunk = windows[suffixes[offset : offset + _WINDOWS_PER_COMPARISON + 1]]
        is_group_start[offset + 1 : offset + len(chunk)] |= (
            chunk[1:] != chunk[:-1]
        ).any(axis=1)
    is_duplicate = is_window_start.copy()
    is_duplicate[np.minimum.reduceat(suffixes, is_group_start.nonzero()[0])] = False
    return is_duplicate


def _concat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = column.to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(values), np.uint8), np.fromiter(
        map(len, values), np.intp
    )


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position, combining words of up to eight bytes."""
    word_bytes = min(length, 8)
    n_windows = len(data) - length + 1
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=1) << np.uint64(
        64 - 8 * word_bytes
    )
    for _ in range(2):
        words ^= words >> np.uint64(32)
        words *= _HASH_MULTIPLIER
    hashes = words[length - word_bytes :][:n_windows].copy()
    for offset in range(0, length - word_bytes, word_bytes):
        hashes *= _HASH_MULTIPLIER
        hashes ^= words[offset : offset + n_windows]
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width`, comparing high bits only."""
    keys = values >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(values), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).view(np.int64)
