"""Build a shard's suffix and longest common prefix (LCP) arrays by external induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (ALENEX
2013). A suffix is S-type (``rising``) if it is smaller than the next suffix, and L-type otherwise.
An LMS suffix (``valley``) is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending scan induces the order of all L-type suffixes, and a descending scan that of
all S-type suffixes. The LMS suffixes are sorted by naming each LMS substring (``stretch``) with its
rank and recursively sorting the reduced text of names.

Each scan uses a priority queue of (priority, position, LCP with the previous tuple) tuples. They
are dequeued in batches, each ending before any suffix it induces would be due. Every array that
grows with the text spills to disk above the memory budget and is processed in blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickwin.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from tickwin.llm.spill import SpillingQueue, Spool, allocate

# A sequence of suffix positions, and each suffix's LCP length with the previous one.
Block = tuple[np.ndarray, np.ndarray]

MEMORY_BYTES = 64 << 20

_UNKNOWN = -1

# A priority packs a key (high bits) and a serial number (low bits), so equal keys dequeue FIFO.
_SERIAL_BITS = 31

_MAX_BATCH_SIZE = 1 << 14


def descending_suffixes(
    text: Spool, max_lcp: int, memory_bytes: int = MEMORY_BYTES
) -> Iterator[Block]:
    """Yield all suffixes of a byte string in descending order, with LCPs capped at ``max_lcp``.

    Takes ownership of ``text`` and appends padding to it in place.
    """
    if len(text) >= 1 << _SERIAL_BITS:
        raise ValueError("a shard must be under 2 GiB")
    if len(text):
        yield from _RecursionLevel(text, 256, max_lcp, memory_bytes).sort()


class _RecursionLevel:
    """One recursion level, over the shard's bytes or a reduced text of LMS substring names."""

    def __init__(
        self, text: Spool, alphabet_size: int, max_lcp: int, memory_bytes: int
    ):
        self.length = len(text)
        self.alphabet = alphabet_size
        self.depth = max_lcp
        self.memory_bytes = memory_bytes
        self.block = max(16, memory_bytes // 256)
        text.append(np.zeros(max_lcp + 1, text.values.dtype))
        self.text = text.values
        self._heads = sliding_window_view(self.text, max_lcp + 1)
        self.rising = self._classify()
        self._valleys, self._valley_number = self._find_valleys()

    def sort(self) -> Iterator[Block]:
        return self._induce(self._reversed(self._descending_valleys()), exact=True)

    def sort_in_memory(self) -> Block:
        """Sort a text that fits in one block by prefix doubling (the recursion's base case)."""
        ranks = self.text[: self.length].astype(np.int64) + 1
        prefix_length = 1
        while ranks.max() < self.length:
            pairs = (ranks << 32) + np.pad(ranks[prefix_length:], (0, prefix_length))
            ranks = np.unique(pairs, return_inverse=True)[1] + 1
            prefix_length = 2 * prefix_length
        positions = np.argsort(-ranks)
        return positions, np.append(
            0, self.common_prefix(positions[1:], positions[:-1])
        )

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute LCP lengths by direct comparison, for pairs where they cannot be induced."""
        lcp = np.zeros(len(left), np.int64)
        candidates = (self.text[left] == self.text[right]).nonzero()[0]
        for start in range(0, len(candidates), _MAX_BATCH_SIZE):
            batch = candidates[start : start + _MAX_BATCH_SIZE]
            mismatches = self._heads[left[batch]] != self._heads[right[batch]]
            mismatches[:, -1] = True
            lcp[batch] = mismatches.argmax(axis=1)
        return np.minimum(lcp, self.length - np.maximum(left, right))

    def blocks(self, length: int) -> list[slice]:
        """Split ``length`` items into slices that fit the memory budget."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]

    def _classify(self) -> np.ndarray:
        is_s_type = allocate((self.length,), bool, self.memory_bytes)
        for chunk in reversed(self.blocks(self.length - 1)):
            symbols = self.text[chunk]
            next_symbols = self.text[chunk.start + 1 : chunk.stop + 1]
            # Every suffix in a run of equal symbols has the same type as the last one in the run.
            ends = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            run_ends = np.minimum.accumulate(ends[::-1])[::-1]
            is_s_type[chunk] = np.append(symbols < next_symbols, is_s_type[chunk.stop])[
                run_ends
            ]
        return is_s_type

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return (positions > 0) & self.rising[positions] & ~self.rising[positions - 1]

    def _find_valleys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return LMS positions plus an end sentinel, and LMS indices keyed by ``position // 2``."""
        lms_positions = Spool(np.int32, self.memory_bytes)
        lms_indices = allocate((self.length // 2 + 1,), np.int32, self.memory_bytes)
        for chunk in self.blocks(self.length):
            positions = chunk.start + np.flatnonzero(
                self._is_valley(np.arange(chunk.start, chunk.stop))
            )
            lms_indices[positions // 2] = len(lms_positions) + np.arange(len(positions))
            lms_positions.append(positions)
        lms_positions.append(np.array([self.length]))
        return lms_positions.values, lms_indices

    def _descending_valleys(self) -> Iterator[Block]:
        order, names, n_distinct = self._name_stretches()
        if n_distinct == len(names):
            index_blocks = (order[chunk] for chunk in self.blocks(len(order)))
            sorted_blocks = (
                (lms_indices, np.zeros_like(lms_indices))
                for lms_indices in index_blocks
            )
        else:
            # Each LMS substring spans at least two symbols, so half as many names cover the LCP cap.
            reduced = _RecursionLevel(
                names, n_distinct, (self.depth + 1) // 2, self.memory_bytes
            )
            sorted_blocks = (
                reduced.sort()
                if reduced.length > self.block
                else [reduced.sort_in_memory()]
            )
        for lms_indices, reduced_lcp in sorted_blocks:
            positions = self._valleys[lms_indices]
            lcp = self._valleys[lms_indices + reduced_lcp] - positions
            known_lcp = lcp[1:]
            known_lcp += self.common_prefix(
                positions[1:] + known_lcp, positions[:-1] + known_lcp
            )
            lcp[0] = _UNKNOWN
            yield positions, np.minimum(lcp, self.depth)

    def _name_stretches(self) -> tuple[np.ndarray, Spool, int]:
        """Return LMS indices by descending substring, ranks in text order, and the distinct count."""
        n_lms = len(self._valleys) - 1
        seeds = ((self._valleys[chunk], None) for chunk in self.blocks(n_lms))
        order = Spool(np.int32, self.memory_bytes)
        for positions, _ in self._induce(seeds, exact=False):
            order.append(
                self._valley_number[positions[self._is_valley(positions)] // 2]
            )

        descending_ranks = allocate((n_lms,), np.int32, self.memory_bytes)
        n_distinct = min(n_lms, 1)
        for chunk in self.blocks(n_lms - 1):
            lms_indices = order.values[chunk.start + 1 : chunk.stop + 1]
            is_new = self._stretches_differ(order.values[chunk], lms_indices)
            descending_ranks[lms_indices] = n_distinct - 1 + np.cumsum(is_new)
            n_distinct += int(is_new.sum())
        names = Spool(np.int32, self.memory_bytes)
        for chunk in self.blocks(n_lms):
            names.append(n_distinct - 1 - descending_ranks[chunk])
        return order.values, names, n_distinct

    def _stretches_differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare LMS substrings, each including the next LMS position. The last one is unique."""
        left_starts = self._valleys[left]
        right_starts = self._valleys[right]
        lengths = self._valleys[left + 1] - left_starts + 1
        differ = lengths != self._valleys[right + 1] - right_starts + 1
        differ |= np.maximum(left, right) == len(self._valleys) - 2
        left_starts = left_starts[~differ]
        right_starts = right_starts[~differ]
        lengths = lengths[~differ]
        mismatches = (
            self.text[concat_ranges(left_starts, lengths)]
            != self.text[concat_ranges(right_starts, lengths)]
        )
        differ[~differ] = (
            np.diff(lengths_to_offsets(mismatches)[lengths_to_offsets(lengths)]) > 0
        )
        return differ

    def _induce(self, lms_blocks: Iterable[Block], exact: bool) -> Iterator[Block]:
        """Run both induction scans. If ``exact`` is false, only the LMS substrings are sorted."""

        def induce_l_type() -> Iterator[Block]:
            for positions, lcp in _InducedSortScan(self, False, exact).run(lms_blocks):
                is_seed = ~self.rising[positions] & (
                    exact or self.rising[positions - 1]
                )
                yield positions[is_seed], lcp[is_seed]

        return _InducedSortScan(self, True, exact).run(self._reversed(induce_l_type()))

    def _reversed(self, blocks: Iterable[Block]) -> Iterator[Block]:
        buffer = Spool(np.int32, self.memory_bytes, (2,))
        for block in blocks:
            buffer.append(np.column_stack(block))
        for chunk in reversed(self.blocks(len(buffer))):
            positions, lcp = buffer.values[chunk][::-1].T
            yield positions, np.append(_UNKNOWN, lcp[:-1])


class _InducedSortScan:
    """One ascending or descending pass over the seed suffixes and all suffixes they induce."""

    def __init__(self, level: _RecursionLevel, descending: bool, compute_lcp: bool):
        self._level = level
        self._descending = descending
        self._with_prefixes = compute_lcp
        self._queue = SpillingQueue(level.length, 3, level.memory_bytes)
        self._serial = 0
        # 16-bit keys allow radix sort and give the key table better CPU cache locality.
        self._key_type = np.uint16 if 2 * level.alphabet < 1 << 16 else np.uint32
        self._no_key = np.iinfo(self._key_type).max
        self._induced_key = allocate(
            (level.length,), self._key_type, level.memory_bytes
        )
        self._induced_key[0] = self._no_key
        for chunk in level.blocks(level.length - 1):
            keys = np.where(
                level.rising[chunk] == descending, self._keys(chunk), self._no_key
            )
            self._induced_key[chunk.start + 1 : chunk.stop + 1] = keys

    def run(self, seeds: Iterable[Block]) -> Iterator[Block]:
        level = self._level
        # Among suffixes with the same first symbol, induced suffixes come before the seeds.
        for positions, lcp in seeds:
            keys = self._keys(positions) + 1
            order = keys.argsort(kind="stable")
            self._push(
                keys[order], positions[order], _UNKNOWN if lcp is None else lcp[order]
            )
        if not self._descending:
            last_position = np.array([level.length - 1])
            self._push(self._keys(last_position), last_position, _UNKNOWN)

        buffer = []
        n_buffered = 0
        prev_position = level.length
        lookahead = 16
        while self._queue:
            tuples = self._step(
                min(lookahead, level.block, _MAX_BATCH_SIZE), prev_position
            )
            prev_position = tuples[-1, 1]
            lookahead = lookahead // 2 + len(tuples) + 64
            buffer.append(tuples)
            n_buffered += len(tuples)
            if n_buffered >= level.block or not self._queue:
                _, positions, lcp = np.concatenate(buffer).T
                buffer, n_buffered = [], 0
                yield positions, lcp

    def _step(self, lookahead: int, prev_position: int) -> np.ndarray:
        """Dequeue the next batch of tuples and enqueue the suffixes they induce."""
        tuples = self._queue.peek(lookahead)
        keys = self._induced_key.take(tuples[:, 1])
        is_deferred = (tuples[1:, 0] >> _SERIAL_BITS) > np.minimum.accumulate(keys[:-1])
        tuples = tuples[: len(tuples) - np.count_nonzero(is_deferred)].copy()
        self._queue.drop_through(tuples[-1, 0])
        if self._with_prefixes:
            self._settle_prefixes(tuples[:, 1], tuples[:, 2], prev_position)

        sources = (keys[: len(tuples)] != self._no_key).nonzero()[0]
        if len(sources):
            sources = sources[keys[sources].argsort(kind="stable")]
            lcp = (
                self._induced_prefixes(tuples[:, 2], sources)
                if self._with_prefixes
                else 0
            )
            self._push(keys[sources], tuples[sources, 1] - 1, lcp)
        return tuples

    def _keys(self, positions: np.ndarray | slice) -> np.ndarray:
        symbols = self._level.text[positions].astype(self._key_type)
        return 2 * (self._level.alphabet - 1 - symbols if self._descending else symbols)

    def _push(
        self, keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray | int
    ) -> None:
        tuples = np.empty((len(keys), 3), np.int64)
        serials = np.arange(self._serial, self._serial + len(keys))
        tuples[:, 0] = (keys.astype(np.int64) << _SERIAL_BITS) + serials
        tuples[:, 1] = positions
        # The predecessor of each key's first tuple, and so its LCP, is unknown until it is dequeued.
        tuples[:, 2] = np.where(run_start_mask(keys), _UNKNOWN, lcp)
        self._serial += len(keys)
        self._queue.push(tuples)

    def _settle_prefixes(
        self, positions: np.ndarray, lcp: np.ndarray, prev_position: int
    ) -> None:
        unknown = (lcp == _UNKNOWN).nonzero()[0]
        predecessors = np.where(unknown > 0, positions[unknown - 1], prev_position)
        lcp[unknown] = self._level.common_prefix(positions[unknown], predecessors)

    def _induced_prefixes(self, lcp: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return LCPs of adjacent suffixes in a bucket: 1 + the minimum LCP between their sources."""
        shifted_lcp = np.zeros(len(lcp), np.min_scalar_type(self._level.depth))
        shifted_lcp[:-1] = lcp[1:]
        induced_lcp = np.ones(len(sources), np.int64)
        induced_lcp[1:] += np.minimum.reduceat(shifted_lcp, sources)[:-1]
        return np.minimum(induced_lcp, self._level.depth)
