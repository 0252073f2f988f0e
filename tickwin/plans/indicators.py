"""Technical indicators over each symbol's price and volume time series.

The transforms expect the output of ``filter_positive_price_ticks``. Each pre-aggregates a symbol's
ticks and then partitions them into time blocks (see ``operators.series``), so neither a heavily
traded symbol nor a long history ends up in one task. ``block_minutes`` sets the block size and
does not affect results.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from tickwin.functions.metrics import BARS_PER_WINDOW, RATIO_DECIMALS
from tickwin.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    floor_time,
    minute_start,
    period_number,
    shift_time,
)
from tickwin.operators.clipping import MAX_ARRAY_SIZE, compute_clipped_means
from tickwin.operators.series import (
    assign_blocks_with_row_lookback,
    in_own_block,
    filter_with_previous,
    assign_blocks_with_time_lookback,
    with_exponential_average,
)
from tickwin.operators.ticks import get_minute_closes, filter_positive_price_ticks
from tickwin.operators.windows import SLIDING, TUMBLING, Windows, compute_window_totals
from tickwin.sources.tables import read_tick_history

# Relative tolerance within which two means are treated as equal.
_MEAN_TOLERANCE = 1e-9


def crossovers(
    ticks: DataFrame,
    fast: Windows = SLIDING,
    slow_minutes: int = MINUTES_PER_HOUR,
    block_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Find where a symbol's fast moving average close crosses the slow one, ``up`` or ``down``.

    Both windows end at the same slide boundary. Slides where the fast window is empty or the
    averages are equal are skipped, so a symbol's signals alternate.
    """
    slide = fast.slide_minutes
    if slow_minutes % slide or slow_minutes <= fast.size_minutes:
        raise ValueError(
            "the slow window must be longer than the fast one, in whole slides"
        )

    # Timestamp each slide's sums at its end, then pad with null rows while the fast window covers it.
    offset = col("ahead")
    padded_totals = (
        compute_window_totals(ticks, Windows(slide, slide))
        .withColumn(
            "ahead", explode(lit(list(range(slide, fast.size_minutes + 1, slide))))
        )
        .select(
            "symbol",
            shift_time("window_start", offset).alias("crossed_at"),
            when(offset == slide, col("sum_close")).alias("sum_close"),
            when(offset == slide, col("tick_count")).alias("tick_count"),
        )
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("minute")

    def trailing_mean(minutes: int) -> Column:
        frame = block_window.rangeBetween(slide - minutes, 0)
        return F.sum("sum_close").over(frame) / F.sum("tick_count").over(frame)

    mean_diff = col("fast_mean") - col("slow_mean")
    directions = (
        assign_blocks_with_time_lookback(
            padded_totals, "crossed_at", slow_minutes, block_minutes
        )
        .repartition("symbol", "block")
        .groupBy("symbol", "block", "crossed_at")
        .agg(
            F.sum("sum_close").alias("sum_close"),
            F.sum("tick_count").alias("tick_count"),
        )
        .withColumn("minute", period_number("crossed_at"))
        .withColumns(
            {
                "fast_mean": trailing_mean(fast.size_minutes),
                "slow_mean": trailing_mean(slow_minutes),
            }
        )
        .filter(in_own_block("crossed_at", block_minutes))
        .filter(F.abs(mean_diff) > _MEAN_TOLERANCE * col("slow_mean"))
        .withColumn("direction", when(mean_diff > 0, "up").otherwise("down"))
        .select("symbol", "crossed_at", "direction", "fast_mean", "slow_mean")
    )
    is_crossover = col("direction") != col("previous.direction")
    block = floor_time("crossed_at", block_minutes)
    return filter_with_previous(
        directions, ("symbol",), ("crossed_at",), block, is_crossover
    ).drop("previous")


def gap_filled_average(
    ticks: DataFrame,
    windows: Windows = SLIDING,
    fill_minutes: int = 30,
    block_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Average the forward-filled minute closes per window, dropping windows that still have gaps.

    A minute without ticks uses the symbol's last close if it is at most ``fill_minutes`` old.
    The minute grid is never materialized: each close is weighted by the number of minutes it
    covers in the window.
    """
    size = windows.size_minutes
    slide = windows.slide_minutes
    valid_from = col("since")
    valid_until = col("until")
    start = col("start")
    next_close_minute = lead("since").over(
        Window.partitionBy("symbol", "block").orderBy("since")
    )
    first_start = valid_from - pmod(valid_from, slide) - (size - slide)
    overlap_minutes = least(valid_until, start + size) - greatest(valid_from, start)
    return (
        assign_blocks_with_time_lookback(
            get_minute_closes(ticks), "minute_start", fill_minutes + size, block_minutes
        )
        .withColumn("since", period_number("minute_start"))
        .withColumn("until", least(next_close_minute, valid_from + fill_minutes + 1))
        .withColumn(
            "start", explode(sequence(first_start, valid_until - 1, lit(slide)))
        )
        # Assign each window to the block of its last minute, whose lookback covers the earlier closes.
        .filter(in_own_block(minute_start(start + size - 1), block_minutes))
        .groupBy("symbol", "block", "start")
        .agg(
            F.sum(overlap_minutes).alias("minutes"),
            (F.sum(col("close") * overlap_minutes) / size).alias("avg_close"),
            (size - count_if(valid_from >= start)).cast("int").alias("filled_minutes"),
        )
        .filter(col("minutes") == size)
        .select(
            minute_start(start).alias("window_start"),
            "symbol",
            "avg_close",
            "filled_minutes",
        )
    )


def volatility_bands(
    ticks: DataFrame,
    bars: int = BARS_PER_WINDOW,
    width: float = 2.0,
    block_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Compute Bollinger Bands over each symbol's last ``bars`` minute closes.

    The bands are ``width`` standard deviations either side of the mean. Minutes without ticks are
    skipped, so consecutive bars may be far apart in time.
    """
    closes = get_minute_closes(ticks)
    rolling_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("minute_start")
        .rowsBetween(1 - bars, 0)
    )
    return (
        assign_blocks_with_row_lookback(
            closes, ("symbol",), "minute_start", bars - 1, block_minutes
        )
        .withColumns(
            {
                "bars": count("*").over(rolling_window),
                "mid_band": avg("close").over(rolling_window),
                "reach": width * stddev_pop("close").over(rolling_window),
            }
        )
        .filter(in_own_block("minute_start", block_minutes) & (col("bars") == bars))
        .select(
            "symbol",
            "minute_start",
            "close",
            (col("mid_band") - col("reach")).alias("lower_band"),
            "mid_band",
            (col("mid_band") + col("reach")).alias("upper_band"),
        )
    )


def exponential_average(
    ticks: DataFrame, span: int = BARS_PER_WINDOW, block_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Compute the exponential moving average of minute closes over each symbol's full history."""
    alpha = 2 / (span + 1)
    return with_exponential_average(
        get_minute_closes(ticks),
        ("symbol",),
        "minute_start",
        "close",
        alpha,
        "ema",
        block_minutes,
    )


def unusual_volumes(
    ticks: DataFrame,
    factor: float = 3.0,
    lookback_minutes: int = MINUTES_PER_HOUR,
    min_windows: int = 3,
    block_minutes: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Find ten-minute windows in which a symbol's volume exceeds ``factor`` times its baseline.

    The baseline is the mean volume over the lookback windows in which the symbol has ticks.
    """
    lookback_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("minute")
        .rangeBetween(-lookback_minutes, -1)
    )
    baseline = when(
        count("*").over(lookback_window) >= min_windows,
        avg("abs_volume").over(lookback_window),
    )
    totals = compute_window_totals(ticks, TUMBLING)
    return (
        assign_blocks_with_time_lookback(
            totals, "window_start", lookback_minutes, block_minutes
        )
        .withColumn("minute", period_number("window_start"))
        .withColumn("usual_volume", baseline)
        .withColumn("ratio", try_divide("abs_volume", "usual_volume"))
        .filter(in_own_block("window_start", block_minutes))
        .filter(F.round("ratio", RATIO_DECIMALS) > factor)
        .select("window_start", "symbol", "abs_volume", "usual_volume", "ratio")
    )


def compute_clipped_hourly_close(
    ticks: DataFrame, sigmas: float = 3.0, max_array_size: int = MAX_ARRAY_SIZE
) -> DataFrame:
    """Compute each symbol's hourly mean close before and after sigma clipping of outliers."""
    ticks_with_hour = ticks.withColumn("hour_start", floor_time("ts", MINUTES_PER_HOUR))
    clipped = compute_clipped_means(
        ticks_with_hour, ("hour_start", "symbol"), "close", sigmas, max_array_size
    )
    return clipped.withColumnsRenamed({"raw_count": "tick_count", "passes": "rounds"})


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signals where a symbol's ten-minute mean close crosses its one-hour mean."""
    return crossovers(filter_positive_price_ticks(read_tick_history(spark, data_dir)))


def gap_filled_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute average of forward-filled minute closes, unbiased by tick frequency."""
    return gap_filled_average(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute bands two standard deviations around each symbol's ten-bar average."""
    return volatility_bands(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's exponential moving average close with a span of ten bars."""
    return exponential_average(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows with over three times the symbol's average volume in the preceding hour."""
    return unusual_volumes(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def clipped_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's hourly mean close, iteratively removing outliers until none remain."""
    return compute_clipped_hourly_close(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )
