"""Largest daily price swings: the best single-trade gain and the maximum drawdown.

Both depend on the order of all ticks. A *segment* of consecutive ticks is summarised by its lowest
and highest close, best gain and maximum drawdown, and adjacent segments can be merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    greatest,
    lit,
    posexplode,
    struct,
    unix_seconds,
    when,
)

from tickwin.functions.times import utc_date
from tickwin.operators.skew import apply_by_group_size
from tickwin.operators.ticks import TIME_ORDER, filter_positive_price_ticks
from tickwin.sources.tables import read_tick_history

# Maximum number of ticks per symbol and day to sort in a single task.
MAX_SORT_ROWS = 250_000

_DAY_KEY = ("symbol", "trade_date")


def compute_best_gain_and_drawdown(
    ticks: DataFrame, max_sort_rows: int = MAX_SORT_ROWS
) -> DataFrame:
    """Compute the best gain and maximum drawdown per symbol and UTC date.

    The gain is the largest increase from one close to a later one. The drawdown is relative to the
    preceding peak. Expects the output of ``filter_positive_price_ticks``.
    """
    closes = ticks.select(
        "symbol", utc_date("ts").alias("trade_date"), *TIME_ORDER, "close"
    )
    swings = apply_by_group_size(
        closes,
        _DAY_KEY,
        max_sort_rows,
        _compute_swings_by_tick,
        _compute_swings_by_second,
    )
    return swings.select(
        "trade_date", "symbol", "tick_count", "best_gain", "max_drawdown"
    )


def _compute_swings_by_tick(closes: DataFrame) -> DataFrame:
    return _merge_segments(_to_segments(closes, lit(1)), _DAY_KEY, TIME_ORDER)


def _compute_swings_by_second(closes: DataFrame) -> DataFrame:
    """Aggregate skewed groups in two stages: within each second, then across seconds.

    An optimal swing starts at a price's first occurrence and ends at a price's last. Ticks are
    reduced to those two before the shuffle, so many repeats within one second do not cause skew.
    """
    per_second_keys = (*_DAY_KEY, "second")
    sort_key = struct(*TIME_ORDER)
    first_and_last = array_distinct(array(F.min(sort_key), F.max(sort_key)))
    occurrences = (
        closes.withColumn("second", unix_seconds("ts"))
        .groupBy(*per_second_keys, "close")
        .agg(count("*").alias("ticks"), first_and_last.alias("positions"))
        .select(
            *per_second_keys,
            "close",
            "ticks",
            posexplode("positions").alias("sighting", "position"),
        )
    )
    tick_count_if_first = when(col("sighting") == 0, col("ticks"))
    segments = _merge_segments(
        _to_segments(occurrences, tick_count_if_first), per_second_keys, ("position",)
    )
    return _merge_segments(segments, _DAY_KEY, ("second",))


def _to_segments(closes: DataFrame, tick_count: Column) -> DataFrame:
    close, zero = col("close"), lit(0.0)
    return closes.withColumns(
        {
            "tick_count": tick_count,
            "lowest": close,
            "highest": close,
            "best_gain": zero,
            "max_drawdown": zero,
        }
    )


def _merge_segments(
    segments: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge ordered segments per key, keeping the largest swings within or across segments."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trough, peak = col("trough"), col("peak")
    return (
        segments.withColumns(
            {
                "trough": F.min("lowest").over(preceding),
                "peak": F.max("highest").over(preceding),
            }
        )
        .withColumns(
            {"rise": col("highest") - trough, "fall": (peak - col("lowest")) / peak}
        )
        .groupBy(*keys)
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.max(greatest("best_gain", "rise")).alias("best_gain"),
            F.max(greatest("max_drawdown", "fall")).alias("max_drawdown"),
        )
    )


def daily_best_gain_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's best single-trade gain and maximum drawdown per day."""
    return compute_best_gain_and_drawdown(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )
