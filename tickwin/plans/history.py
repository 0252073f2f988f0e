"""The three market analyses over stored history, windowed by event time."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, sequence, struct

from tickwin.functions.metrics import (
    average_close,
    lone_signed_volume,
    profit,
    round_metric,
)
from tickwin.functions.times import MINUTES_PER_DAY, floor_time, shift_time
from tickwin.operators.ticks import filter_complete_ticks, filter_positive_price_ticks
from tickwin.operators.windows import (
    SLIDING,
    TUMBLING,
    Windows,
    find_window_leaders,
    compute_window_totals,
)
from tickwin.sources.tables import read_tick_history

WINDOW_SWEEP = (Windows(10, 5), Windows(60, 5), Windows(240, 15), Windows(1440, 60))


def moving_average(
    ticks: DataFrame, windows: Windows = SLIDING, time: str = "ts"
) -> DataFrame:
    """Compute the sum and two averages of the close price per symbol and window.

    ``avg_close`` assumes one bar per minute and divides by the window size; ``mean_close``
    divides by the tick count. The two diverge for thinly and heavily traded symbols.
    """
    return compute_window_totals(ticks, windows, time=time).select(
        "window_start",
        "symbol",
        "tick_count",
        "sum_close",
        average_close(windows.size_minutes).alias("avg_close"),
        (col("sum_close") / col("tick_count")).alias("mean_close"),
    )


def compute_symbol_profit(
    ticks: DataFrame, windows: Windows = SLIDING, time: str = "ts"
) -> DataFrame:
    """Compute the open and close sums and their difference (profit) per symbol and window."""
    return compute_window_totals(ticks, windows, time=time).select(
        "window_start", "symbol", "sum_open", "sum_close", profit().alias("profit")
    )


def compute_symbol_volume(
    ticks: DataFrame, windows: Windows = TUMBLING, time: str = "ts"
) -> DataFrame:
    """Compute absolute volume per symbol and window, and a variant keeping a single tick's sign."""
    return compute_window_totals(ticks, windows, time=time).select(
        "window_start",
        "symbol",
        "tick_count",
        "abs_volume",
        lone_signed_volume().alias("lone_signed_volume"),
    )


def top_profit(
    ticks: DataFrame, windows: Windows = SLIDING, time: str = "ts"
) -> DataFrame:
    """Find the symbol with the highest profit in each window, even if that profit is negative."""
    return find_window_leaders(
        compute_window_totals(ticks, windows, time=time), profit(), "profit"
    )


def top_volume(
    ticks: DataFrame, windows: Windows = TUMBLING, time: str = "ts"
) -> DataFrame:
    """Find the symbol with the highest volume per window and ``volume_rule``."""
    volume_by_rule = compute_symbol_volume(ticks, windows, time).unpivot(
        ["window_start", "symbol"],
        [
            col("abs_volume").alias("absolute"),
            col("lone_signed_volume").alias("lone_signed"),
        ],
        "volume_rule",
        "volume",
    )
    return find_window_leaders(
        volume_by_rule,
        round_metric("volume"),
        "volume",
        ("volume_rule", "window_start"),
    )


def find_top_profit_by_window_size(
    ticks: DataFrame, window_configs: Sequence[Windows] = WINDOW_SWEEP
) -> DataFrame:
    """Find the most profitable symbol per window for several window configurations in one pass.

    Each tick falls in dozens of windows, so ticks are pre-aggregated into buckets sized to the GCD
    of the slide intervals, then rolled up to each configuration's slides. Only these partial sums
    are exploded into windows. Partitioning by symbol and day lets the exploded rows be combined
    map-side within one task.
    """
    sums = [F.sum(name).alias(name) for name in ("tick_count", "sum_change")]
    config_cols = ("size_minutes", "slide_minutes")
    size, slide = map(col, config_cols)
    config_array = array(
        *[
            struct(*[lit(getattr(windows, name)).alias(name) for name in config_cols])
            for windows in dict.fromkeys(window_configs)
        ]
    )
    bucket_minutes = math.gcd(*[windows.slide_minutes for windows in window_configs])
    slide_totals = (
        compute_window_totals(ticks, Windows(bucket_minutes, bucket_minutes))
        .withColumn("day", floor_time("window_start", MINUTES_PER_DAY))
        .repartition("symbol", "day")
        .select("*", inline(config_array))
        .groupBy(
            *config_cols,
            "symbol",
            "day",
            floor_time("window_start", slide).alias("slide_start")
        )
        .agg(*sums)
    )
    totals = (
        slide_totals.withColumn("back", explode(sequence(lit(0), size - slide, slide)))
        .withColumn("window_start", shift_time("slide_start", -col("back")))
        .groupBy(*config_cols, "window_start", "symbol")
        .agg(*sums)
    )
    return find_window_leaders(
        totals, profit(), "profit", (*config_cols, "window_start"), ("tick_count",)
    )


def history_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's ten-minute moving average and per-tick mean close every five minutes."""
    return moving_average(filter_complete_ticks(read_tick_history(spark, data_dir)))


def history_symbol_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's profit per ten-minute window, sliding every five minutes."""
    return compute_symbol_profit(
        filter_complete_ticks(read_tick_history(spark, data_dir))
    )


def history_symbol_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's traded volume per ten-minute tumbling window."""
    return compute_symbol_volume(
        filter_complete_ticks(read_tick_history(spark, data_dir))
    )


def history_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable symbol per ten-minute window, sliding every five minutes."""
    return top_profit(filter_complete_ticks(read_tick_history(spark, data_dir)))


def history_top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most traded symbol per ten-minute window under both single-tick sign rules."""
    return top_volume(filter_complete_ticks(read_tick_history(spark, data_dir)))


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit leaders for ten-minute, one-hour, four-hour and one-day windows."""
    return find_top_profit_by_window_size(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )
