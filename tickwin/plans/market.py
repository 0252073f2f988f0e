"""Market-wide analytics: breadth, top movers, OHLCV candles and turnover.

The transforms expect the output of ``filter_positive_price_ticks``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tickwin.functions.metrics import (
    RATIO_DECIMALS,
    is_finite,
    argmax_symbol,
    profit,
    round_metric,
)
from tickwin.functions.times import MINUTES_PER_DAY, MINUTES_PER_HOUR, floor_time
from tickwin.operators.skew import join_lookup
from tickwin.operators.ticks import TIME_ORDER, filter_positive_price_ticks
from tickwin.operators.windows import (
    SLIDING,
    TUMBLING,
    Windows,
    aggregate_windows,
    compute_window_totals,
)
from tickwin.sources.tables import read_tick_history
from tickwin.workspace import materialize


def summarise_market(ticks: DataFrame, windows: Windows = TUMBLING) -> DataFrame:
    """Return gainer and loser counts and the top symbols by profit and volume for each window."""
    per_window = (
        compute_window_totals(ticks, windows)
        .withColumns({"profit": profit(), "abs_volume": round_metric("abs_volume")})
        .groupBy("window_start")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            count("*").alias("symbol_count"),
            count_if(col("profit") > 0).alias("gainers"),
            count_if(col("profit") < 0).alias("losers"),
            argmax_symbol("profit").alias("by_profit"),
            argmax_symbol("abs_volume").alias("by_volume"),
            F.sum("abs_volume").alias("market_volume"),
        )
    )
    return per_window.select(
        "window_start",
        "tick_count",
        "symbol_count",
        "gainers",
        "losers",
        col("by_profit.symbol").alias("profit_symbol"),
        "by_profit.profit",
        col("by_volume.symbol").alias("volume_symbol"),
        "by_volume.abs_volume",
        try_divide("by_volume.abs_volume", "market_volume").alias("volume_share"),
    )


def find_top_movers(
    ticks: DataFrame, windows: Windows = SLIDING, places: int = 3
) -> DataFrame:
    """Return each window's top gainers and losers, ranked by profit relative to summed open.

    Spark applies the top-N limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy("window_start", "side").orderBy(
        F.round(F.abs("gain"), RATIO_DECIMALS).desc(), desc("symbol")
    )
    return (
        compute_window_totals(ticks, windows)
        .withColumn("profit", profit())
        .filter(col("profit") != 0)
        .withColumn("gain", col("profit") / col("sum_open"))
        .withColumn("side", when(col("profit") > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("window_start", "side", "place", "symbol", "profit", "gain")
    )


def build_candles(
    ticks: DataFrame, intervals: Sequence[int] = (10, MINUTES_PER_HOUR, MINUTES_PER_DAY)
) -> DataFrame:
    """Build OHLCV candles per symbol for each interval, given in minutes.

    The high and low also consider opens and closes, since a tick's own high and low may be missing
    or swapped. Ticks are scanned once; every interval is rolled up from the finest-grained candles.
    """
    sort_key = struct(*TIME_ORDER)
    high, low = (when(is_finite(name), col(name)) for name in ("high", "low"))
    base_candles = ticks.groupBy(
        floor_time("ts", math.gcd(*intervals)).alias("start"), "symbol"
    ).agg(
        min_by("open", sort_key).alias("open"),
        F.max(greatest("open", "close", high)).alias("high"),
        F.min(least("open", "close", low)).alias("low"),
        max_by("close", sort_key).alias("close"),
        F.sum(F.abs("volume")).alias("abs_volume"),
        count("*").alias("tick_count"),
    )
    return (
        base_candles.withColumn("candle_minutes", explode(lit(sorted(set(intervals)))))
        .withColumn("candle_start", floor_time("start", col("candle_minutes")))
        .groupBy("candle_minutes", "candle_start", "symbol")
        .agg(
            min_by("open", "start").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "start").alias("close"),
            F.sum("abs_volume").alias("abs_volume"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def compute_turnover(ticks: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Compute turnover, volume-weighted close and market share per window and symbol.

    Market turnover is aggregated in a separate scan with a negligible shuffle. A window function
    would reshuffle the result and put all symbols of a window in one task.
    """
    turnover = F.sum(col("close") * F.abs("volume"))
    symbol_totals = compute_window_totals(ticks, windows, turnover.alias("turnover"))
    market_totals = aggregate_windows(
        ticks, windows, turnover.alias("market_turnover"), keys=()
    )
    return join_lookup(
        symbol_totals, materialize(market_totals, "turnover"), ("window_start",)
    ).select(
        "window_start",
        "symbol",
        "abs_volume",
        "turnover",
        try_divide("turnover", "abs_volume").alias("weighted_close"),
        try_divide("turnover", "market_turnover").alias("turnover_share"),
    )


def market_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market breadth and the top symbols by profit and volume per ten-minute window."""
    return summarise_market(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def top_movers_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three gainers and losers by relative change for each sliding window."""
    return find_top_movers(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-minute, hourly and daily candles for each symbol."""
    return build_candles(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def turnover_and_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's turnover, volume-weighted close and market share per sliding window."""
    return compute_turnover(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )
