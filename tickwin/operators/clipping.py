"""Sigma clipping: compute each group's mean after iteratively removing all outliers."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    isnan,
    least,
    lit,
    stddev_samp,
)

from tickwin.operators.skew import apply_by_group_size, join_lookup
from tickwin.workspace import materialize, make_unique_path

# Groups up to this size are clipped as a single array; larger groups stay distributed.
MAX_ARRAY_SIZE = 250_000

# Tolerance relative to the mean, so that rounding error does not flag equal values as outliers.
_RELATIVE_TOLERANCE = 1e-9


def compute_clipped_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float = 3.0,
    array_limit: int = MAX_ARRAY_SIZE,
) -> DataFrame:
    """Return ``raw_count``, ``raw_mean``, ``kept_count``, ``clipped_mean`` and ``passes`` by group.

    Each pass drops values more than ``sigmas`` sample standard deviations from the mean of the
    remaining values. ``passes`` counts the passes that dropped a value; there is no iteration
    limit. Values must be finite and keys non-null.
    """
    if sigmas < 1:
        raise ValueError("a limit below one deviation could drop every value")
    keys = list(keys)
    return apply_by_group_size(
        df.select(*keys, col(value_col).alias("value")),
        keys,
        array_limit,
        bounded=lambda values: _clip_as_arrays(values, keys, sigmas),
        oversized=lambda values: _clip_distributed(values, keys, sigmas),
    )


def _clip_as_arrays(values: DataFrame, keys: list[str], sigmas: float) -> DataFrame:
    """Run all passes after a single shuffle, vectorised over batches of bounded-size groups."""

    @arrow_udf("kept_count bigint, clipped_mean double, passes int")
    def clip(groups: pa.Array) -> pa.Array:
        num_groups = len(groups)
        active_values = groups.flatten().to_numpy()
        group_ids = np.repeat(np.arange(num_groups), groups.value_lengths().to_numpy())
        counts = np.zeros(num_groups, np.int64)
        means = np.zeros(num_groups)
        passes = np.zeros(num_groups, np.int32)
        while len(active_values):
            active_counts = np.bincount(group_ids, minlength=num_groups)
            counts = np.where(active_counts > 0, active_counts, counts)
            means = np.where(
                active_counts > 0,
                np.bincount(group_ids, active_values, num_groups) / counts,
                means,
            )
            distance = np.abs(active_values - means[group_ids])
            stddev = np.sqrt(
                np.bincount(group_ids, distance**2, num_groups)
                / np.maximum(counts - 1, 1)
            )
            is_outlier = (
                distance
                > (sigmas * stddev + _RELATIVE_TOLERANCE * np.abs(means))[group_ids]
            )
            has_outliers = np.bincount(group_ids[is_outlier], minlength=num_groups) > 0
            passes += has_outliers
            is_active = has_outliers[group_ids] & ~is_outlier
            active_values = active_values[is_active]
            group_ids = group_ids[is_active]
        names = ["kept_count", "clipped_mean", "passes"]
        return pa.StructArray.from_arrays([counts, means, passes], names)

    return (
        values.groupBy(*keys)
        .agg(
            F.count("*").alias("raw_count"),
            avg("value").alias("raw_mean"),
            collect_list("value").alias("values"),
        )
        .withColumn("clipped", clip("values"))
        .select(*keys, "raw_count", "raw_mean", "clipped.*")
    )


def _clip_distributed(values: DataFrame, keys: list[str], sigmas: float) -> DataFrame:
    """Run one distributed aggregation per pass over the groups that have not converged.

    The retained values always form an interval, so a group's state is a single row. A group has
    converged once its minimum and maximum are both within the clipping threshold of its mean.
    """
    values = materialize(values, "large-group-values")
    mean = avg("value")
    min_value = F.min("value")
    max_value = F.max("value")
    threshold = sigmas * coalesce(
        stddev_samp("value"), lit(0.0)
    ) + _RELATIVE_TOLERANCE * F.abs(mean)
    within_threshold = (min_value >= mean - threshold) & (max_value <= mean + threshold)
    clipped_stats = [
        F.count("*").alias("kept_count"),
        mean.alias("clipped_mean"),
        greatest(min_value, mean - threshold).alias("lower"),
        least(max_value, mean + threshold).alias("upper"),
        (isnan(mean - threshold) | within_threshold).alias("settled"),
    ]
    raw_stats = [F.count("*").alias("raw_count"), mean.alias("raw_mean")]
    group_cols = [*keys, "raw_count", "raw_mean"]

    passes_dir = make_unique_path(values.sparkSession, "clipping")
    groups = values.groupBy(*keys).agg(*raw_stats, *clipped_stats)
    for passes in count():
        groups = materialize(
            groups.withColumn("passes", lit(passes)), "pass", passes_dir
        )
        unconverged = groups.filter(~col("settled"))
        if unconverged.isEmpty():
            break
        inliers = join_lookup(values, unconverged, keys).filter(
            "value BETWEEN lower AND upper"
        )
        groups = inliers.groupBy(*group_cols).agg(*clipped_stats)

    all_passes = values.sparkSession.read.schema(groups.schema).parquet(
        f"{passes_dir}/*"
    )
    return all_passes.filter("settled").select(
        *group_cols, "kept_count", "clipped_mean", "passes"
    )
