"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time. Bounds task memory regardless of Spark's batch size.
CHUNK_BYTES = 4 << 20


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices of about ``target_size`` each. Oversized items are never split."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    bounds = [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes in the ``text`` column."""
    # Copy each chunk, so that a reference to the last one does not keep the whole batch in memory.
    yield from (
        pa.concat_batches([batch[row_slice]])
        for batch in batches
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, target_bytes
        )
    )
    release_memory()


def release_memory() -> None:
    """Release unused memory that Arrow and libc would otherwise retain until the worker exits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap a grouped map function to release unused memory after each large group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.nbytes > CHUNK_BYTES // 4:
            release_memory()
        return result

    return wrapper


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans batches. Input must be sorted by the integer ``key``."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened values, plus a final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string array's bytes, and the offsets into that view."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array of ``data_type``. Inverse of ``bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def values_and_lengths(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), lengths
