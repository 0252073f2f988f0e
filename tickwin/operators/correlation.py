"""Find all highly correlated pairs among many sparse series without materializing every pair.

Each pair is compared only over its shared periods, so hashing or indexing the values would miss
matches. Pairs can still be pruned by length and time range, because a match must share at least
half the periods of each series. Spark range-partitions the series into bounded-size tiles of
similar length and time range, and only candidate tile pairs are sent to a task, which compares them
with a few matrix multiplications. Only matches are emitted as rows. The computation is still
quadratic in the number of series with similar length and time range.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    greatest,
    least,
    sequence,
    size,
    spark_partition_id,
    struct,
)

from tickwin.operators.components import label_local_components
from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate tile size limits, and the number of rows per matrix multiplication.
MAX_TILE_CELLS = 4_000_000
SERIES_PER_TILE = 4096
_ROWS_PER_CHUNK = 256

# Recompute when the centred sum of squares is below this fraction of the raw one (cancellation).
_CONDITIONING_THRESHOLD = 1e-5


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for a match. The shared periods must also cover at least half of each series."""

    min_correlation: float = 0.7
    min_shared: int = 12


def find_correlated_pairs(
    points_df: DataFrame, criteria: MatchCriteria, tile_series: int = SERIES_PER_TILE
) -> DataFrame:
    """Return all matches ``a < b`` with their ``shared`` period count and Pearson ``correlation``.

    ``points_df`` has one row per series and period, with a string ``series``, an integer ``period``
    and a ``value``. A series that is constant over the shared periods never matches.
    """

    def compare_tiles(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        names = table["series"].combine_chunks()
        for left, right, shared_counts, correlation in _matches(key, table, criteria):
            yield pa.record_batch(
                [names.take(left), names.take(right), shared_counts, correlation],
                ["a", "b", "shared", "correlation"],
            )

    pairs_df = _group_by_tile_pair(points_df, criteria, tile_series).applyInArrow(
        compare_tiles, "a string, b string, shared bigint, correlation double"
    )
    return pairs_df.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def build_correlation_edges(
    points_df: DataFrame, criteria: MatchCriteria, tile_series: int = SERIES_PER_TILE
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the full set of matches.

    Each tile pair emits at most one edge per series, so a large cluster of correlated series does
    not produce a row for every pair.
    """

    def build_spanning_forest(key: tuple, table: pa.Table) -> pa.Table:
        roots = np.arange(len(table))
        for left, right, _, _ in _matches(key, table, criteria):
            roots = label_local_components(len(table), roots[left], roots[right])[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(table)))
        names = table["series"]
        return pa.table({"a": names.take(non_roots), "b": names.take(roots[non_roots])})

    return _group_by_tile_pair(points_df, criteria, tile_series).applyInArrow(
        build_spanning_forest, "a string, b string"
    )


def _pack_series(points_df: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Collect each series into one row of arrays, dropping series that are too short or constant.

    Array sizes are bounded by the number of calendar periods. ``band`` is the bit length of the
    series' point count, so matching series are at most one band apart.
    """
    return (
        points_df.groupBy("series")
        .agg(collect_list(struct("period", "value")).alias("points"))
        .selectExpr("series", "points.period AS periods", "points.value AS values")
        .filter(size("values") >= criteria.min_shared)
        .filter(array_min("values") < array_max("values"))
        .withColumn("band", F.length(F.bin(size("values"))))
    )


def replicate_across_tiles(
    points_df: DataFrame, criteria: MatchCriteria, tile_series: int = SERIES_PER_TILE
) -> DataFrame:
    """Assign each series a ``tile`` and emit one row to shuffle per candidate ``other`` tile."""
    series_df = materialize(_pack_series(points_df, criteria), "series")
    num_series = series_df.count()
    (num_periods,) = (
        series_df.select(explode("periods")).agg(approx_count_distinct("col")).first()
    )
    num_cores = points_df.sparkSession.sparkContext.defaultParallelism
    size_for_parallelism = math.ceil(num_series / math.sqrt(2 * num_cores))
    tile_size = max(
        1, min(tile_series, MAX_TILE_CELLS // max(num_periods, 1), size_for_parallelism)
    )
    midpoint_key = array_min("periods") + array_max("periods")
    num_tiles = max(1, math.ceil(num_series / tile_size))
    tiled_df = series_df.repartitionByRange(num_tiles, "band", midpoint_key, "series")
    tiled_df = materialize(tiled_df.withColumn("tile", spark_partition_id()), "tiles")
    return join_lookup(
        tiled_df,
        materialize(_find_candidate_tile_pairs(tiled_df, criteria), "meetings"),
        ("tile",),
    )


def _find_candidate_tile_pairs(
    tiled_df: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return the tile pairs, in both directions, whose series could share enough periods."""
    length = size("periods")
    bounds_df = tiled_df.groupBy("tile", "band").agg(
        F.min(array_min("periods")).alias("first"),
        F.max(array_max("periods")).alias("last"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
    )
    candidate_band = explode(sequence(col("band") - 1, col("band") + 1)).alias("band")
    overlap = least("last", "their.last") - greatest("first", "their.first") + 1
    max_shared = least(overlap, "longest", "their.longest")
    return (
        bounds_df.join(
            bounds_df.select(struct("*").alias("their"), candidate_band), "band"
        )
        .filter(max_shared >= criteria.min_shared)
        .filter(2 * max_shared >= greatest("shortest", "their.shortest"))
        .select("tile", col("their.tile").alias("other"))
        .distinct()
    )


def _group_by_tile_pair(
    points_df: DataFrame, criteria: MatchCriteria, tile_series: int
) -> GroupedData:
    pair_keys = {"low": least("tile", "other"), "high": greatest("tile", "other")}
    return (
        replicate_across_tiles(points_df, criteria, tile_series)
        .withColumns(pair_keys)
        .groupBy(*pair_keys)
    )


def _matches(
    key: tuple, table: pa.Table, criteria: MatchCriteria
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, shared period counts and correlations for the matches in a tile pair.

    A tile may be paired with itself. Results are yielded in chunks, so the pairs of a large cluster
    of correlated series are never all in memory at once.
    """
    values, mask = _build_series_matrix(table)
    tile_ids = table["tile"].to_numpy()
    low, high = (part.as_py() for part in key)
    left = np.flatnonzero(tile_ids == low)
    right = np.flatnonzero(tile_ids == high)
    for rows, shared_counts, correlation in _iter_correlations(
        values, mask, left, right, criteria
    ):
        is_match = correlation >= criteria.min_correlation
        i, j = np.nonzero(
            is_match & (rows[:, None] < right) if low == high else is_match
        )
        yield rows[i], right[j], shared_counts[i, j].astype(np.int64), correlation[i, j]


def _build_series_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a series-by-period matrix of median-centred values (0 if missing) and a presence mask.

    A match covers at least half of a series, so the median lies within or next to the shared
    values. Centring on it avoids catastrophic cancellation in the sums of squares.
    """
    periods, col_idx = np.unique(
        pc.list_flatten(table["periods"]).to_numpy(), return_inverse=True
    )
    row_idx = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["periods"]).to_numpy()
    )
    values = np.full((len(table), len(periods)), np.nan)
    values[row_idx, col_idx] = pc.list_flatten(table["values"]).to_numpy()
    mask = ~np.isnan(values)
    median_idx = (mask.sum(axis=1, keepdims=True) - 1) // 2
    values -= np.take_along_axis(np.sort(values, axis=1), median_idx, axis=1)
    return np.where(mask, values, 0.0), mask.astype(float)


def _iter_correlations(
    values: np.ndarray,
    mask: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    criteria: MatchCriteria,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``left`` chunks with their shared counts and correlations (or NaN) with ``right``."""
    y, mask_y = values[right].T, mask[right].T
    y_squared, length_y = y * y, mask_y.sum(axis=0)
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        rows = left[start : start + _ROWS_PER_CHUNK]
        x, mask_x = values[rows], mask[rows]
        shared_counts = mask_x @ mask_y
        max_length = np.maximum(mask_x.sum(axis=1, keepdims=True), length_y)
        sum_x, sum_y = x @ mask_y, mask_x @ y
        sum_sq_x = (x * x) @ mask_y
        sum_sq_y = mask_x @ y_squared
        with np.errstate(all="ignore"):
            sq_dev_x = sum_sq_x - sum_x**2 / shared_counts
            sq_dev_y = sum_sq_y - sum_y**2 / shared_counts
            correlation = (x @ y - sum_x * sum_y / shared_counts) / np.sqrt(
                sq_dev_x * sq_dev_y
            )
        is_eligible = (shared_counts >= criteria.min_shared) & (
            2 * shared_counts >= max_length
        )
        is_eligible &= (sum_sq_x > 0) & (sum_sq_y > 0)
        is_ill_conditioned = sq_dev_x < _CONDITIONING_THRESHOLD * sum_sq_x
        is_ill_conditioned |= sq_dev_y < _CONDITIONING_THRESHOLD * sum_sq_y
        pairs = np.argwhere(is_eligible & is_ill_conditioned)
        for batch in np.array_split(
            pairs, 1 + 8 * len(pairs) * len(y) // MAX_TILE_CELLS
        ):
            i, j = batch.T
            correlation[i, j] = _compute_centred_correlations(
                x[i], y.T[j], mask_x[i] * mask_y.T[j]
            )
        yield rows, shared_counts, np.where(
            is_eligible, np.clip(correlation, -1, 1), np.nan
        )


def _compute_centred_correlations(
    x: np.ndarray, y: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return row-wise correlations over the periods in ``mask``; NaN if either side is constant."""

    def centre(values: np.ndarray) -> np.ndarray:
        # Subtract the first shared value so that a constant series becomes exactly zero.
        values = (
            values - np.take_along_axis(values, mask.argmax(axis=1)[:, None], axis=1)
        ) * mask
        return (
            values - values.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
        ) * mask

    dx, dy = centre(x), centre(y)
    with np.errstate(all="ignore"):
        return (dx * dy).sum(axis=1) / np.sqrt(
            (dx * dx).sum(axis=1) * (dy * dy).sum(axis=1)
        )
