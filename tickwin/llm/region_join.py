"""Base case of the pivot recursion: an in-memory similarity join for a region that fits one task.

The region is partitioned using pivots, Voronoi cells and windows as in ``voronoi`` until pruning
stops being effective. Remaining pairs are compared exactly by multiplying incidence matrices.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from tickwin.llm.arrays import parent_indices, values_and_lengths
from tickwin.operators.components import label_local_components

# The ``side`` value for all members of a self-join region. Boundary regions use sides 1 and 2.
INNER = 0

# Prevents floating-point rounding from narrowing a window.
_TOLERANCE = 1e-9

_MATRIX_CELLS = 4_000_000

# Left and right indices of the sets to compare. A self-join uses the same array object for both.
Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class JoinSettings:
    """Jaccard similarity threshold and region partitioning settings.

    With ``count_links`` disabled, sets already connected through a pivot are not compared, which
    skips most pairs in large near-duplicate clusters. The connected components are unaffected.
    """

    percent: int = 80
    count_links: bool = True
    pivots: int = 4
    leaf_sets: int = 2_000
    leaf_elements: int = 1_500_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.pivots < 2 or self.leaf_sets < 2:
            raise ValueError(
                "need a percent in 1..100, two pivots and two sets in a leaf"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return 1 - self.percent / 100 + _TOLERANCE

    def is_link(self, overlap, size, other_size):
        """Check the Jaccard threshold with integer arithmetic on Spark columns or NumPy arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def join_region(region: pa.Table, settings: JoinSettings) -> pa.Table:
    """Return a spanning forest and link counts for a bounded region, without emitting all pairs."""
    nodes, sizes, sides, weights = (
        region[name].to_numpy() for name in ("node", "size", "side", "weight")
    )
    sets = region["elements"].combine_chunks()
    indices = np.arange(len(nodes))
    root_block = (
        (indices,) * 2
        if sides[0] == INNER
        else (indices[sides == 1], indices[sides == 2])
    )
    roots = indices
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in iter_leaf_blocks(sets, root_block, settings):
        overlaps = _intersection_sizes(sets, left, right)
        for rows in np.array_split(
            np.arange(len(left)), 1 + 16 * overlaps.size // _MATRIX_CELLS
        ):
            left_chunk = left[rows, None]
            is_linked = settings.is_link(
                overlaps[rows].astype(np.int64), sizes[left_chunk], sizes[right]
            )
            row, column = np.nonzero(
                is_linked & ((left_chunk < right) | (left is not right))
            )
            src, dst = left_chunk[row, 0], right[column]
            np.add.at(link_counts, src, weights[dst])
            np.add.at(link_counts, dst, weights[src])
            roots = label_local_components(len(nodes), roots[src], roots[dst])[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def iter_leaf_blocks(
    sets: pa.ListArray, root_block: Block, settings: JoinSettings
) -> Iterator[Block]:
    """Yield leaf blocks that together cover each link in ``root_block`` exactly once."""
    pending = [root_block]
    while pending:
        block = pending.pop()
        is_tiny = _count_pairs(block) <= settings.pivots**2
        sub_blocks = (
            [block]
            if is_tiny
            else list(filter(_count_pairs, _split_block(sets, block, settings)))
        )
        if sum(map(_count_pairs, sub_blocks)) < 0.9 * _count_pairs(block):
            pending += sub_blocks
        else:
            yield block


def _count_pairs(block: Block) -> int:
    left, right = block
    return len(left) * (len(left) - 1) // 2 if left is right else len(left) * len(right)


def _split_block(
    sets: pa.ListArray, block: Block, settings: JoinSettings
) -> Iterator[Block]:
    """Yield a sub-block for each Voronoi cell and each pair of opposing boundary windows."""
    left, right = block
    members = np.union1d(left, right)
    sizes = sets.value_lengths().to_numpy()
    pivots = np.random.default_rng(len(members)).choice(
        members, settings.pivots, replace=False
    )
    overlaps = _intersection_sizes(sets, members, pivots)
    distances = np.zeros((len(sets), len(pivots)))
    distances[members] = 1 - overlaps / (
        sizes[members, None] + sizes[pivots] - overlaps
    )
    cell = distances.argmin(axis=1)
    in_window = distances <= distances.min(axis=1, keepdims=True) + 2 * settings.radius
    for p, q in product(range(len(pivots)), repeat=2):
        left_window = left[(cell[left] == p) & in_window[left, q]]
        if left is not right or p < q:
            yield left_window, right[(cell[right] == q) & in_window[right, p]]
        elif p == q:
            yield left_window, left_window


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the left-by-right matrix of intersection sizes. A self-join's diagonal is invalid."""
    members = left if left is right else np.concatenate([left, right])
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for incidence in _incidence_blocks(*values_and_lengths(sets.take(members))):
        overlaps += (incidence[: len(left)] @ incidence[-len(right) :].T).astype(
            np.int32
        )
    return overlaps


def _incidence_blocks(
    elements: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column slices of the set-by-element incidence matrix, omitting unshared elements."""
    order = np.argsort(elements)
    rows = parent_indices(lengths)[order]
    elements = elements[order]
    equals_prev = np.concatenate([[False], elements[1:] == elements[:-1], [False]])
    is_shared = (equals_prev[:-1] | equals_prev[1:])[: len(rows)]
    rows = rows[is_shared]
    columns = np.cumsum(~equals_prev[: len(is_shared)][is_shared]) - 1
    num_columns = columns.max(initial=-1) + 1
    width = max(1, _MATRIX_CELLS // len(lengths))
    for start in range(0, num_columns, width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        block = np.zeros((len(lengths), min(width, num_columns - start)), np.float32)
        block[rows[chunk], columns[chunk] - start] = 1
        yield block
