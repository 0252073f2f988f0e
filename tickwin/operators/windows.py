"""Time windows and the per-symbol aggregates that every analysis builds on."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, window

from tickwin.functions.metrics import argmax_symbol
from tickwin.functions.times import period_number


@dataclass(frozen=True)
class Windows:
    """Time windows ``[start, start + size)``, starting at every slide interval from the origin.

    ``origin_minute`` is in minutes since the epoch; use a job's first minute to align with the job.
    """

    size_minutes: int
    slide_minutes: int
    origin_minute: int = 0

    def __post_init__(self):
        if not 0 < self.slide_minutes <= self.size_minutes:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.size_minutes % self.slide_minutes:
            raise ValueError("the window must be a whole number of slides long")

    def of(self, time: str) -> Column:
        """Return a grouping column that assigns a row to every window containing its timestamp."""
        durations = (
            self.size_minutes,
            self.slide_minutes,
            self.origin_minute % self.slide_minutes,
        )
        return window(time, *(f"{duration} minutes" for duration in durations))

    def start_every(self, minutes: int) -> Column:
        """Return true for windows that start a multiple of ``minutes`` after the origin."""
        return (period_number("window_start") - self.origin_minute) % minutes == 0

    def is_back_to_back(self) -> Column:
        """Return true for the tumbling (contiguous, non-overlapping) subset of the windows."""
        return self.start_every(self.size_minutes)


# Prices are reported every five minutes and volumes every ten, both over a ten-minute window.
SLIDING = Windows(size_minutes=10, slide_minutes=5)
TUMBLING = Windows(size_minutes=10, slide_minutes=10)


def get_time_bounds(df: DataFrame, time: str) -> tuple[Column, Column]:
    """Eagerly compute the minimum and maximum of ``time`` as literals, null if ``df`` is empty.

    Unlike a join with the aggregate, filters on literals can be pushed down to the scan.
    """
    micros = df.agg(unix_micros(F.min(time)), unix_micros(F.max(time))).first()
    min_time, max_time = (timestamp_micros(lit(value).cast("long")) for value in micros)
    return min_time, max_time


def aggregate_windows(
    df: DataFrame,
    windows: Windows,
    *aggregates: Column,
    time: str = "ts",
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by ``window_start`` and ``keys``."""
    if not df.isStreaming:
        # A flat key is faster to hash than the window struct, which is only needed for watermarks.
        return df.groupBy(windows.of(time)["start"].alias("window_start"), *keys).agg(
            *aggregates
        )
    agg_df = df.groupBy(windows.of(time), *keys).agg(*aggregates)
    return agg_df.select(col("window.start").alias("window_start"), *agg_df.columns[1:])


def compute_window_totals(
    ticks_df: DataFrame,
    windows: Windows = SLIDING,
    *aggregates: Column,
    time: str = "ts",
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Compute counts and sums of complete ticks per window and symbol, plus any ``aggregates``.

    Partial aggregation means that a hot symbol shuffles only one row per task and window. Sums that
    the caller does not use are pruned all the way down to the scan.
    """
    return aggregate_windows(
        ticks_df,
        windows,
        count("close").alias("tick_count"),
        F.sum("open").alias("sum_open"),
        F.sum("close").alias("sum_close"),
        F.sum(col("close") - col("open")).alias("sum_change"),
        F.sum(F.abs("volume")).alias("abs_volume"),
        F.sum("volume").alias("net_volume"),
        *aggregates,
        time=time,
        keys=keys,
    )


def find_window_leaders(
    totals_df: DataFrame,
    metric: Column,
    output_col: str,
    keys: Sequence[str] = ("window_start",),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the symbol with the highest ``metric`` per window, and its value as ``output_col``."""
    leaders_df = (
        totals_df.withColumn(output_col, metric)
        .groupBy(*keys)
        .agg(argmax_symbol(output_col, *extra_cols).alias("best"))
    )
    fields = [f"best.{field}" for field in ("symbol", output_col, *extra_cols)]
    return leaders_df.filter(col("best").isNotNull()).select(*keys, *fields)
