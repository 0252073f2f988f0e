"""Skew-resistant window operations that never process a whole series in one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. These operators split each
series into ordered blocks (a day, a range of offsets), process the blocks in parallel, and combine
only one or two rows per block for each key. The results are identical to those of a plain window,
for any block size.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickwin.functions.times import MINUTES_PER_DAY, floor_time, shift_time
from tickwin.operators.fence import add_optimizer_barrier

# Upper bound on exponential moving average weights within a block, well below double overflow.
_MAX_WEIGHT = 1e130


def filter_with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    keep: Column,
) -> DataFrame:
    """Return the rows that satisfy ``keep``, each with its preceding row as struct ``previous``.

    ``keep`` may reference ``previous``, which is null for the first row of a series. ``order_cols``
    must uniquely identify a row within a key.
    """
    row = struct(*[name for name in df.columns if name not in keys])
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
    is_last = lead(lit(False), default=True).over(block_window)
    # The first and last rows of a key's blocks share one partition; others stay with their block.
    boundary_window = Window.partitionBy(
        *keys, when(~col("_edge"), col("_block"))
    ).orderBy(*order_cols)
    return (
        df.withColumn("_block", block)
        .withColumns({"previous": lag(row).over(block_window), "_last": is_last})
        .withColumn("_edge", col("previous").isNull() | col("_last"))
        .filter(col("_edge") | keep)
        .select(
            *df.columns,
            coalesce("previous", lag(row).over(boundary_window)).alias("previous")
        )
        .filter(keep)
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value_col`` per key, ordered by ``order_col``.

    Nulls are ignored, so rows with a null value can serve as probes for an as-of lookup.
    Keys must not be null.
    """
    running_df = _with_running_aggregate(df, keys, order_col, block, value_col, F.max)
    return running_df.select(
        *df.columns, greatest("_within", "_carried").alias(output_col)
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running sum of ``value_col`` per key. Keys must not be null."""
    running_df = _with_running_aggregate(df, keys, order_col, block, value_col, F.sum)
    return running_df.select(
        *df.columns, (col("_within") + zeroifnull("_carried")).alias(output_col)
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add the block's running aggregate (``_within``) and that of earlier blocks (``_carried``)."""
    blocked_df = add_optimizer_barrier(df).withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(agg_func(value_col).alias("_whole"))
        .select(
            *keys, "_block", agg_func("_whole").over(preceding_window).alias("_carried")
        )
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    running_df = blocked_df.withColumn(
        "_within", agg_func(value_col).over(running_window)
    )
    return running_df.join(prefix_df, [*keys, "_block"])


def assign_blocks_with_time_lookback(
    df: DataFrame,
    time_col: str,
    lookback_minutes: int,
    block_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Add ``block``, and replicate each row into the later blocks whose lookback covers it.

    Compute over ``(key, block)``, then drop the copies with ``in_own_block``.
    """
    offsets = [*range(0, lookback_minutes, block_minutes), lookback_minutes]
    blocks = [
        floor_time(shift_time(time_col, offset), block_minutes) for offset in offsets
    ]
    return df.withColumn("block", explode(array_distinct(array(*blocks))))


def assign_blocks_with_row_lookback(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_rows: int,
    block_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Add ``block``, and replicate the preceding ``lookback_rows`` rows of any age into each block.

    Assumes at most one row per key and minute, which bounds the block size. Compute over
    ``(key, block)``, then drop the copies with ``in_own_block``.
    """

    def take_latest(items: Column) -> Column:
        return F.slice(sort_array(items, asc=False), 1, lookback_rows)

    row = struct(
        time_col, *[name for name in df.columns if name not in (*keys, time_col)]
    )
    blocked_df = add_optimizer_barrier(df).withColumn(
        "block", floor_time(time_col, block_minutes)
    )
    # Blocks are never empty, so the previous N rows lie within the previous N blocks.
    preceding_window = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(-lookback_rows, -1)
    )
    lookback_df = (
        blocked_df.groupBy(*keys, "block")
        .agg(take_latest(collect_list(row)).alias("_tail"))
        .withColumn(
            "_lead_in",
            take_latest(flatten(collect_list("_tail").over(preceding_window))),
        )
        .select(*keys, "block", inline("_lead_in"))
    )
    return blocked_df.unionByName(lookback_df)


def in_own_block(
    time_col: str | Column, block_minutes: int = MINUTES_PER_DAY
) -> Column:
    """Return true for a row in its original block and false for its lookback copies."""
    return floor_time(time_col, block_minutes) == col("block")


def with_exponential_average(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    alpha: float,
    output_col: str,
    block_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Add ``output_col``, the exponential moving average (EMA) with smoothing factor ``alpha``.

    The EMA is seeded with the first value. Assumes non-null keys and at most one row per key and
    minute. The recurrence is linear, so three numbers summarize a block's effect on the incoming
    EMA. Folding these summaries gives each block's initial EMA, and within a block the EMA is a
    running sum of weighted values.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight must lie between 0 and 1")
    decay = 1 - alpha
    block_minutes = min(block_minutes, int(math.log(_MAX_WEIGHT) / -math.log(decay)))
    blocked_df = add_optimizer_barrier(df).withColumn(
        "_block", floor_time(time_col, block_minutes)
    )

    values = col("_values")
    local_ema = aggregate(values, values[0], lambda ema, x: ema + alpha * (x - ema))
    block_summary = struct(
        values[0].alias("first"),
        local_ema.alias("fresh_end"),
        F.pow(decay, size(values)).alias("memory"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    initial_ema = aggregate(
        collect_list("_effect").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        first("_effect.first").over(key_window),
        lambda ema, block: block["fresh_end"]
        + block["memory"] * (ema - block["first"]),
    )
    initial_ema_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            sort_array(collect_list(struct(time_col, value_col)))[value_col].alias(
                "_values"
            )
        )
        .select(*keys, "_block", block_summary.alias("_effect"))
        .select(*keys, "_block", initial_ema.alias("_start"))
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    cum_decay = col("_memory")
    raw_ema = cum_decay * (
        col("_start") + F.sum(alpha * col(value_col) / cum_decay).over(running_window)
    )
    # Clamp to the observed range so that a constant series stays constant despite rounding errors.
    lower_bound = least("_start", F.min(value_col).over(running_window))
    upper_bound = greatest("_start", F.max(value_col).over(running_window))
    return (
        blocked_df.withColumn("_memory", F.pow(decay, row_number().over(block_window)))
        .join(initial_ema_df, [*keys, "_block"])
        .select(
            *df.columns,
            least(greatest(raw_ema, lower_bound), upper_bound).alias(output_col)
        )
    )
