"""Splits texts into segments so that identical windows always fall in segments with equal anchors.

A *window* is a fixed-length substring. Its *anchor* is the minimum hash of its shorter substrings
(Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003), so it depends only on the window's
bytes. Adjacent windows usually share an anchor, and a run of such windows forms a *segment*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickwin.llm import arrays

# Cap the segment length, since periodic text has the same anchor throughout.
MAX_WINDOWS_PER_SEGMENT = 32

# Number of windows hashed per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Per-segment arrays: source row, index and offset within its text, byte length and anchor."""

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def find_segments(texts: pa.Array, window: int) -> Segments:
    """Segment each text independently, assigning every window to exactly one segment."""
    data, offsets = arrays.bytes_and_offsets(texts)
    run_starts, anchors = _anchor_runs(data, window)

    # Find the runs that overlap each text's range of windows and clip them to that range.
    text_starts = offsets[:-1]
    text_stops = offsets[1:] - window + 1
    first_run = np.searchsorted(run_starts, text_starts, "right") - 1
    run_counts = np.where(
        text_stops > text_starts, np.searchsorted(run_starts, text_stops) - first_run, 0
    )
    run = arrays.concat_ranges(first_run, run_counts)
    row = arrays.parent_indices(run_counts)
    start = np.maximum(run_starts[run], text_starts[row])
    stop = np.minimum(np.append(run_starts, len(data))[run + 1], text_stops[row])

    segment_counts = -((start - stop) // MAX_WINDOWS_PER_SEGMENT)
    parent = arrays.parent_indices(segment_counts)
    row = row[parent]
    start = start[parent] + MAX_WINDOWS_PER_SEGMENT * arrays.concat_ranges(
        0, segment_counts
    )
    length = np.minimum(stop[parent] - start, MAX_WINDOWS_PER_SEGMENT) + window - 1
    number = arrays.concat_ranges(0, np.bincount(row))
    return Segments(
        row, number, start - offsets[row], length, arrays.mix64(anchors[run[parent]])
    )


def segment_bytes(texts: pa.Array, segments: Segments) -> pa.Array:
    """Extract the given segments from ``texts`` as a binary array."""
    data, offsets = arrays.bytes_and_offsets(texts)
    starts = offsets[segments.row] + segments.start
    lengths = segments.length
    chunks = [
        data[arrays.concat_ranges(starts[batch], lengths[batch])]
        for batch in arrays.slice_by_size(lengths, 8 * _BLOCK_SIZE)
    ]
    content = np.concatenate([data[:0], *chunks])
    return arrays.build_string_array(
        content, arrays.lengths_to_offsets(lengths), pa.binary()
    )


def _anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the window anchors, returning each run's start position and anchor."""
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - window + 1, _BLOCK_SIZE):
        minimizers = _window_minimizers(
            data[offset : offset + _BLOCK_SIZE + window - 1], window
        )
        local_starts = np.flatnonzero(arrays.run_start_mask(minimizers))
        run_starts.append(offset + local_starts)
        anchors.append(minimizers[local_starts])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    is_run_start = arrays.run_start_mask(anchors)
    return run_starts[is_run_start], anchors[is_run_start]


def _window_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, with k up to two thirds of the window length."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
    width = 8
    while 3 * width <= window:
        prefix = hashes[:-width]
        hashes = (prefix ^ (prefix >> 29)) * _HASH_MULTIPLIER + hashes[width:]
        width = 2 * width
    span, hashes_per_window = 1, window - width + 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
