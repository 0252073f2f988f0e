"""Analyses of window leaders: win counts, streaks and next-window returns.

The transforms expect the output of ``filter_positive_price_ticks``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    count_if,
    explode,
    lit,
    when,
)

from tickwin.functions.metrics import (
    relative_return,
    argmax_symbol,
    profit,
    round_metric,
)
from tickwin.functions.times import (
    MINUTES_PER_DAY,
    floor_time,
    period_number,
    shift_time,
    utc_date,
)
from tickwin.operators.series import filter_with_previous
from tickwin.operators.ticks import filter_positive_price_ticks
from tickwin.operators.windows import SLIDING, Windows, compute_window_totals
from tickwin.plans.history import top_profit
from tickwin.sources.tables import read_tick_history
from tickwin.workspace import materialize


def count_daily_wins(ticks: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Count the windows each symbol led by profit, by volume and by both, per UTC date.

    Volume is ranked only in the non-overlapping (tumbling) windows.
    """
    leaders = (
        compute_window_totals(ticks, windows)
        .withColumns({"profit": profit(), "abs_volume": round_metric("abs_volume")})
        .groupBy("window_start")
        .agg(
            argmax_symbol("profit")["symbol"].alias("by_profit"),
            argmax_symbol("abs_volume", among=windows.is_back_to_back())[
                "symbol"
            ].alias("by_volume"),
        )
    )
    leader_symbols = array_distinct(array_compact(array("by_profit", "by_volume")))
    is_profit_leader = col("symbol") == col("by_profit")
    is_volume_leader = col("symbol") == col("by_volume")
    return (
        leaders.withColumn("symbol", explode(leader_symbols))
        .groupBy(utc_date("window_start").alias("trade_date"), "symbol")
        .agg(
            count_if(is_profit_leader).alias("profit_wins"),
            count_if(is_volume_leader).alias("volume_wins"),
            count_if(is_profit_leader & is_volume_leader).alias("double_wins"),
        )
    )


def find_leader_streaks(ticks: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Find streaks of consecutive windows with the same profit leader, and the previous leader.

    A streak runs from one leader change to the next. An empty window has no leader and counts as
    a change.
    """
    slide = windows.slide_minutes
    offset = col("step")
    leader_changes = (
        top_profit(ticks, windows)
        .withColumn("step", explode(lit([0, slide])))
        .groupBy(shift_time("window_start", offset).alias("changed_at"))
        .agg(
            F.max(when(offset == 0, col("symbol"))).alias("incoming"),
            F.max(when(offset == slide, col("symbol"))).alias("outgoing"),
        )
        .filter(~col("incoming").eqNullSafe(col("outgoing")))
    )
    streak_ends = filter_with_previous(
        leader_changes,
        (),
        ("changed_at",),
        floor_time("changed_at", MINUTES_PER_DAY),
        col("outgoing").isNotNull(),
    )
    streak_length = period_number("changed_at", slide) - period_number(
        "previous.changed_at", slide
    )
    return streak_ends.select(
        col("previous.changed_at").alias("first_start"),
        shift_time("changed_at", -slide).alias("last_start"),
        col("outgoing").alias("symbol"),
        streak_length.alias("window_count"),
        col("previous.outgoing").alias("previous_symbol"),
    )


def compute_leader_follow_through(
    ticks: DataFrame, windows: Windows = SLIDING
) -> DataFrame:
    """Compute each profit leader's return and the market's in the next non-overlapping window."""
    join_keys = ["window_start", "symbol"]
    metrics = [profit().alias("profit"), relative_return().alias("gain")]
    returns = materialize(
        compute_window_totals(ticks, windows).select(*join_keys, *metrics), "gains"
    )
    market = returns.groupBy("window_start").agg(
        argmax_symbol("profit").alias("best"), avg("gain").alias("market_gain")
    )
    market = materialize(market, "market")
    leaders = market.select("window_start", "best.symbol", "best.profit")
    previous_start = shift_time("window_start", -windows.size_minutes).alias(
        "window_start"
    )
    next_returns = returns.select(
        previous_start, "symbol", col("gain").alias("next_gain")
    )
    return (
        leaders.join(
            market.select(previous_start, "market_gain"), "window_start", "left"
        )
        # A left join cannot broadcast its left side (the leaders), so prefilter with a semi join.
        .join(
            next_returns.join(leaders, join_keys, "left_semi"), join_keys, "left"
        ).select("window_start", "symbol", "profit", "next_gain", "market_gain")
    )


def daily_leader_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows each symbol led by profit and by volume per day."""
    return count_daily_wins(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def profit_leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each profit leader's streak and the symbol it replaced."""
    return find_leader_streaks(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def leader_next_window_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each profit leader's return with the market average over the next ten minutes."""
    return compute_leader_follow_through(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )
