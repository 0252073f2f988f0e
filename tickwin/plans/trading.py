"""Backtest of the published trading signals, and risk metrics per symbol.

The transforms take the output of ``filter_positive_price_ticks`` and aggregate it to one row per
symbol and period before any sorting.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    element_at,
    exp,
    lag,
    lit,
    median,
    min_by,
    pmod,
    regr_slope,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickwin.functions.times import (
    MINUTES_PER_DAY,
    floor_time,
    period_number,
    shift_time,
    utc_date,
)
from tickwin.operators.series import (
    in_own_block,
    filter_with_previous,
    assign_blocks_with_time_lookback,
    with_running_max,
    with_running_sum,
)
from tickwin.operators.skew import join_lookup
from tickwin.operators.ticks import (
    TIME_ORDER,
    get_latest_per_key,
    filter_positive_price_ticks,
)
from tickwin.operators.windows import SLIDING, TUMBLING, Windows
from tickwin.plans.indicators import crossovers
from tickwin.sources.tables import read_tick_history
from tickwin.workspace import materialize, releasing_copies

# Minimum range of market returns needed for a meaningful regression slope.
_MIN_SPAN = 1e-9


@releasing_copies
def backtest(ticks: DataFrame, fast: Windows = SLIDING) -> DataFrame:
    """Simulate buying on each upward crossover and selling on the next downward one, without fees.

    A signal is filled at the open of its symbol's next tick. A trade that cannot be closed has a
    null ``sold_at`` and is valued at the last close. ``equity`` compounds the symbol's trades so
    far, and ``hold_equity`` is the buy-and-hold benchmark from its first entry.
    """
    slide_start = floor_time("ts", fast.slide_minutes)
    slides = ticks.groupBy(
        "symbol", (-period_number(slide_start)).alias("countdown")
    ).agg(
        F.min(struct(*TIME_ORDER, "open")).alias("first"),
        F.max(struct(*TIME_ORDER, "close")).alias("last"),
    )
    slides = materialize(slides, "slides")
    signals = materialize(_with_fills(crossovers(ticks, fast), slides), "signals")

    # In reverse time order, the row preceding an entry is its exit.
    is_entry = (col("direction") == "up") & col("fill").isNotNull()
    entries = filter_with_previous(
        signals, ("symbol",), ("countdown",), _countdown_day(), is_entry
    )
    first_entries = (
        signals.filter(is_entry)
        .groupBy("symbol")
        .agg(min_by("fill.open", "crossed_at").alias("first_entry"))
    )
    last_closes = slides.groupBy("symbol").agg(
        F.max("last")["close"].alias("last_close")
    )
    boundary_prices = materialize(first_entries.join(last_closes, "symbol"), "ends")
    trades = join_lookup(entries, boundary_prices, ("symbol",)).selectExpr(
        "symbol",
        "crossed_at",
        "fill.ts AS bought_at",
        "fill.open AS entry_price",
        "previous.fill.ts AS sold_at",
        "coalesce(previous.fill.open, last_close) AS exit_price",
        "ln(exit_price) - ln(entry_price) AS growth",
        "first_entry",
    )
    day = floor_time("crossed_at", MINUTES_PER_DAY)
    return with_running_sum(
        trades, ("symbol",), "crossed_at", day, "growth", "so_far"
    ).select(
        *trades.columns[:-2],
        exp("so_far").alias("equity"),
        (col("exit_price") / col("first_entry")).alias("hold_equity"),
    )


def _countdown_day() -> Column:
    return col("countdown") - pmod("countdown", lit(MINUTES_PER_DAY))


def _with_fills(signals: DataFrame, slides: DataFrame) -> DataFrame:
    """Add ``fill``, the first tick at or after each signal, via an as-of join on reversed time."""
    orders = signals.select("symbol", "crossed_at", "direction")
    timeline = orders.withColumn("countdown", -period_number("crossed_at")).unionByName(
        slides.select(
            "symbol", "countdown", struct("countdown", "first").alias("offer")
        ),
        allowMissingColumns=True,
    )
    timeline = materialize(timeline, "timeline")
    return (
        with_running_max(
            timeline, ("symbol",), "countdown", _countdown_day(), "offer", "nearest"
        )
        .filter(col("direction").isNotNull())
        .select(*orders.columns, "countdown", col("nearest.first").alias("fill"))
    )


@releasing_copies
def daily_risk(
    ticks: DataFrame, minutes: int = TUMBLING.size_minutes, tail_percent: int = 5
) -> DataFrame:
    """Compute risk metrics per symbol and UTC date.

    The metrics use log returns between adjacent windows of ``minutes``. ``volatility`` is the
    square root of the sum of squared returns, ``value_at_risk`` is the loss at the ``tail_percent``
    percentile, and ``beta`` is the regression slope against the median return of all symbols.
    """
    returns = materialize(_compute_returns(ticks, minutes), "returns")
    market_returns = returns.groupBy("window_start").agg(
        median("change").alias("market")
    )
    tail_rank = ceil(count("*") * tail_percent / 100).cast("int")
    market_moved = F.max("market") - F.min("market") >= _MIN_SPAN
    return (
        join_lookup(returns, materialize(market_returns, "market"), ("window_start",))
        .groupBy(utc_date("window_start").alias("trade_date"), "symbol")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(col("change") ** 2)).alias("volatility"),
            (0 - element_at(sort_array(collect_list("change")), tail_rank)).alias(
                "value_at_risk"
            ),
            when(market_moved, regr_slope("change", "market")).alias("beta"),
        )
    )


def _compute_returns(ticks: DataFrame, minutes: int) -> DataFrame:
    windowed = ticks.withColumn("window_start", floor_time("ts", minutes))
    prices = get_latest_per_key(
        windowed, ("symbol", "window_start"), TIME_ORDER, ("close",)
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("window_start")
    is_adjacent = col("previous.window_start") == shift_time("window_start", -minutes)
    return (
        assign_blocks_with_time_lookback(prices, "window_start", minutes)
        .withColumn("previous", lag(struct("window_start", "close")).over(block_window))
        .filter(in_own_block("window_start") & is_adjacent)
        .selectExpr("symbol", "window_start", "ln(close / previous.close) AS change")
    )


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each moving-average crossover trade with its symbol's equity versus buy-and-hold."""
    return backtest(filter_positive_price_ticks(read_tick_history(spark, data_dir)))


def daily_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily volatility, ten-minute value at risk at 95 percent, and beta."""
    return daily_risk(filter_positive_price_ticks(read_tick_history(spark, data_dir)))
