"""Approximate aggregates from bounded-size sketches, built per task and merged by Spark."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_micros,
    when,
    xxhash64,
)

from tickwin.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    MICROS_PER_SECOND,
    floor_time,
    utc_date,
)
from tickwin.operators.ticks import filter_positive_price_ticks
from tickwin.sinks.versioned import replace_table
from tickwin.sources.tables import read_tick_history
from tickwin.workspace import make_unique_path

# 2^14 registers give a standard error of about 0.8 percent.
_REGISTER_BITS = 14


def _compute_percentiles(
    grouped: GroupedData, value: Column, percentiles: tuple[int, ...], rank_error: float
) -> DataFrame:
    """Compute ``tick_count`` and approximate percentile columns, such as ``p95``, per group."""
    estimates = percentile_approx(
        value, [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        grouped.agg(count("*").alias("tick_count"), estimates.alias("estimates"))
        .withColumns(
            {f"p{p:02}": col("estimates")[i] for i, p in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def compute_arrival_delays(ticks: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate percentiles of event-to-arrival latency in seconds, per arrival hour.

    The row with a null ``hour_start`` is the rollup over all hours.
    """
    delay_seconds = (unix_micros("received_at") - unix_micros("ts")) / MICROS_PER_SECOND
    timestamped = ticks.filter(col("ts").isNotNull())
    by_hour = timestamped.withColumn(
        "hour_start", floor_time("received_at", MINUTES_PER_HOUR)
    ).rollup("hour_start")
    return _compute_percentiles(by_hour, delay_seconds, (50, 95, 99), rank_error)


def compute_daily_price_range(
    ticks: DataFrame, rank_error: float = 0.0025
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the close per symbol and UTC date."""
    by_date_and_symbol = ticks.groupBy(utc_date("ts").alias("trade_date"), "symbol")
    return _compute_percentiles(
        by_date_and_symbol, col("close"), (5, 50, 95), rank_error
    )


def build_hourly_sketches(ticks: DataFrame) -> DataFrame:
    """Compute the tick count and HyperLogLog sketches of symbols and bars per arrival hour."""

    def build_sketch(*columns: str) -> Column:
        # Hash first, because a sketch takes a single column and would skip empty-string symbols.
        return hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS)

    return (
        ticks.dropna(subset=["symbol", "ts"])
        .groupBy(floor_time("received_at", MINUTES_PER_HOUR).alias("hour_start"))
        .agg(
            count("*").alias("tick_count"),
            build_sketch("symbol").alias("symbols"),
            build_sketch("symbol", "ts").alias("bars"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct symbols and bars per ``hour``, ``day`` and ``all``."""
    hour = col("hour_start")
    day = col("day_start")
    grain = when(hour.isNotNull(), "hour").when(day.isNotNull(), "day").otherwise("all")
    return (
        sketches.withColumn("day_start", floor_time(hour, MINUTES_PER_DAY))
        .rollup(day, hour)
        .agg(
            F.sum("tick_count").alias("tick_count"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbol_count"),
            hll_sketch_estimate(hll_union_agg("bars")).alias("bar_count"),
        )
        .select(
            grain.alias("grain"),
            coalesce(hour, day).alias("period_start"),
            "tick_count",
            "symbol_count",
            "bar_count",
        )
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick arrival latency percentiles, per hour and overall."""
    return compute_arrival_delays(read_tick_history(spark, data_dir))


def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily median close and p05-p95 range, which are robust to outliers."""
    return compute_daily_price_range(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars received per hour, per day and overall."""
    sketches = build_hourly_sketches(read_tick_history(spark, data_dir))
    return estimate_distinct_counts(
        replace_table(sketches, make_unique_path(spark, "hourly-summaries"))
    )
