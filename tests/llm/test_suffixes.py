import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwin.llm.spill import SpillingQueue, Spool
from tickwin.llm.suffixes import descending_suffixes


def make_spool(data: bytes, memory_bytes: int) -> Spool:
    spool = Spool(np.uint8, memory_bytes)
    spool.append(np.frombuffer(data, np.uint8))
    return spool


def assert_sorted(data: bytes, depth: int, memory_bytes: int):
    blocks = descending_suffixes(make_spool(data, memory_bytes), depth, memory_bytes)
    actual = [pair for block in blocks for pair in zip(*block)]
    suffix_offsets = sorted(
        range(len(data)), key=lambda offset: data[offset:], reverse=True
    )
    prefixes = [data[offset : offset + depth] for offset in suffix_offsets]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert actual == list(zip(suffix_offsets, lcp_lengths))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=80), st.integers(1, 12))
def test_suffix_order_matches_brute_force_on_small_inputs(symbols, depth):
    assert_sorted(bytes(symbols), depth, 1 << 20)


def fibonacci_word(min_length: int) -> bytes:
    previous, current = b"a", b"ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize("memory_bytes", [2_000, 1 << 20])
@pytest.mark.parametrize(
    "data",
    [
        b"a" * 300,
        b"ab" * 300,
        fibonacci_word(3_000),
        random.Random(3).randbytes(900) * 4,
    ],
    ids=["one symbol", "periodic", "deep recursion", "long repeats"],
)
def test_sorts_pathological_inputs_in_memory_and_on_disk(data, memory_bytes):
    assert_sorted(data, 50, memory_bytes)


def test_peak_memory_stays_bounded_as_input_grows():
    def measure_peak_memory(length: int) -> int:
        spool = make_spool(bytes(random.Random(4).choices(b"abcd", k=length)), 1 << 17)
        tracemalloc.start()
        count = sum(len(block[0]) for block in descending_suffixes(spool, 50, 1 << 17))
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert count == length
        return peak_bytes

    assert measure_peak_memory(240_000) < 2 * measure_peak_memory(30_000)


def test_queue_returns_sorted_rows_across_spills():
    rows = np.random.default_rng(5).permutation(5_000).reshape(-1, 50)
    queue = SpillingQueue(rows.size, 1, memory_bytes=4_000)
    dequeued = []
    for run in rows:
        queue.push(np.sort(run)[:, None])
    while queue:
        dequeued += queue.peek(70)[:, 0].tolist()
        queue.drop_through(dequeued[-1])
    assert dequeued == list(range(5_000))
