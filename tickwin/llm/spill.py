"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Data spills to anonymous temporary files in Spark's local directory. They are deleted when the task
ends and recreated on retry, so results never depend on a particular executor's disk.
"""

import os
import tempfile

import numpy as np

_MAX_PRIORITY = np.iinfo(np.int64).max


def allocate(shape: tuple[int, ...], dtype: type, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, using a memory-mapped file if it exceeds ``memory_bytes``."""
    if np.prod(shape) * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(shape, dtype)
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    with tempfile.TemporaryFile(dir=spill_dir or None) as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=shape))


class Spool:
    """A growable array that spills to disk when it exceeds its memory budget."""

    def __init__(self, dtype: type, memory_bytes: int, row_shape: tuple[int, ...] = ()):
        self._memory_bytes = memory_bytes
        self._room = np.zeros((0, *row_shape), dtype)
        self._length = 0

    def __len__(self) -> int:
        return self._length

    @property
    def values(self) -> np.ndarray:
        return self._room[: self._length]

    def append(self, rows: np.ndarray) -> None:
        end = self._length + len(rows)
        if end > len(self._room):
            buffer = allocate(
                (2 * end, *self._room.shape[1:]), self._room.dtype, self._memory_bytes
            )
            buffer[: self._length] = self.values
            self._room = buffer
        self._room[self._length : end] = rows
        self._length = end


class SpillingQueue:
    """A min-priority queue of integer rows, keyed by the first column, which must be unique.

    Rows are stored in sorted runs. Recent runs of similar size are merged to keep the run count
    low. A run that exceeds its share of the budget spills to disk, where only its head is read.
    """

    def __init__(self, capacity: int, columns: int, memory_bytes: int):
        self._run_bytes = memory_bytes // 16
        self._free = allocate((capacity, columns), np.int64, memory_bytes)
        self._spilled: list[np.ndarray] = []
        self._recent: list[np.ndarray] = []

    def __bool__(self) -> bool:
        return bool(self._recent or self._spilled)

    def push(self, run: np.ndarray) -> None:
        """Add a sorted run. The total row count across all calls must not exceed ``capacity``."""
        while self._recent and len(self._recent[-1]) <= 4 * len(run):
            run = _merge_runs([self._recent.pop(), run])
        if run.nbytes <= self._run_bytes:
            self._recent.append(run)
            return
        spilled_run, self._free = self._free[: len(run)], self._free[len(run) :]
        spilled_run[:] = run
        self._spilled.append(spilled_run)

    def peek(self, count: int) -> np.ndarray:
        """Return the ``count`` smallest rows in order, buffering O(count) rows across all runs."""
        runs = self._spilled + self._recent
        max_priority = min(
            (run[count - 1, 0] for run in runs if len(run) >= count),
            default=_MAX_PRIORITY,
        )
        heads, num_buffered = [], 0
        for run in runs:
            if run[0, 0] <= max_priority:
                heads.append(run[: _count_up_to_priority(run, max_priority)])
                num_buffered += len(heads[-1])
            if num_buffered > 4 * count:
                smallest_rows = _merge_runs(heads)[:count]
                heads = [smallest_rows]
                num_buffered = count
                max_priority = smallest_rows[-1, 0]
        return _merge_runs(heads)[:count]

    def drop_through(self, priority: int) -> None:
        """Remove all rows with a key less than or equal to ``priority``."""
        for runs in (self._spilled, self._recent):
            runs[:] = [
                run[_count_up_to_priority(run, priority) :]
                for run in runs
                if run[-1, 0] > priority
            ]


def _count_up_to_priority(run: np.ndarray, priority: int) -> int:
    return run[:, 0].searchsorted(priority, "right")


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(runs)
    return (
        rows.take(rows[:, 0].argsort(kind="stable"), axis=0) if len(runs) > 1 else rows
    )
