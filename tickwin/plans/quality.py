"""Data quality audits of the tick history: defects and their impact on the reports."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tickwin.functions.metrics import is_finite, argmax_symbol, profit, round_metric
from tickwin.functions.times import MINUTES_PER_DAY, floor_time, shift_time, utc_date
from tickwin.operators.decode import TOLERANCE_MINUTES
from tickwin.operators.fence import add_optimizer_barrier
from tickwin.operators.series import with_running_max
from tickwin.operators.ticks import (
    AMOUNTS,
    BAR_KEY,
    RECEIPT_ORDER,
    all_not_null,
    filter_positive_price_ticks,
)
from tickwin.operators.windows import (
    SLIDING,
    TUMBLING,
    Windows,
    aggregate_windows,
    compute_window_totals,
)
from tickwin.sources.tables import read_tick_history

_PRICES = ("open", "high", "low", "close")


def count_defects(ticks: DataFrame) -> DataFrame:
    """Count rows with each defect per symbol and UTC arrival date. A row may have several."""
    outside_range = (col("high") < greatest(*_PRICES)) | (col("low") > least(*_PRICES))
    defect_conditions = {
        "no_time": col("ts").isNull(),
        "incomplete": ~all_not_null("open", "close", "volume"),
        "not_finite": reduce(or_, [~is_finite(name) for name in AMOUNTS]),
        "non_positive": reduce(
            or_, [is_finite(name) & (col(name) <= 0) for name in _PRICES]
        ),
        "broken_range": reduce(and_, map(is_finite, _PRICES)) & outside_range,
        "negative_volume": is_finite("volume") & (col("volume") < 0),
    }
    return ticks.groupBy(utc_date("received_at").alias("received_date"), "symbol").agg(
        count("*").alias("row_count"),
        (count("*") - count_distinct("tick_id")).alias("repeated_rows"),
        *[
            count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ],
    )


def compare_arrival_and_event_time(
    ticks: DataFrame, windows: Windows = SLIDING
) -> DataFrame:
    """Compare each window's most profitable symbol by arrival time and by event time."""
    unpivoted = ticks.unpivot(
        ["symbol", "open", "close", "volume"], ["received_at", "ts"], "clock", "time"
    )
    top_symbols = (
        compute_window_totals(unpivoted, windows, time="time", keys=("clock", "symbol"))
        .withColumn("profit", profit())
        .groupBy("window_start")
        .agg(
            argmax_symbol("profit", among=col("clock") == "received_at").alias(
                "arrival"
            ),
            argmax_symbol("profit", among=col("clock") == "ts").alias("event"),
        )
    )
    return top_symbols.select(
        "window_start",
        col("arrival.symbol").alias("arrival_symbol"),
        col("arrival.profit").alias("arrival_profit"),
        col("event.symbol").alias("event_symbol"),
        col("event.profit").alias("event_profit"),
        (col("arrival.symbol") == col("event.symbol"))
        .eqNullSafe(True)
        .alias("same_winner"),
    )


def measure_duplicate_impact(
    ticks: DataFrame, windows: Windows = TUMBLING
) -> DataFrame:
    """Compare tick count, volume and most traded symbol per window before and after deduplication.

    ``raw`` counts every row; ``clean`` counts only the last one received per symbol and event time.
    """
    metrics = ("raw_ticks", "clean_ticks", "raw_volume", "clean_volume")
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    bars = ticks.groupBy(*BAR_KEY).agg(
        count("*").alias("raw_ticks"),
        lit(1).alias("clean_ticks"),
        F.sum(F.abs("volume")).alias("raw_volume"),
        max_by(F.abs("volume"), struct(*RECEIPT_ORDER)).alias("clean_volume"),
    )
    return (
        aggregate_windows(bars, windows, *sum_exprs)
        .withColumns(
            {"raw": round_metric("raw_volume"), "clean": round_metric("clean_volume")}
        )
        .groupBy("window_start")
        .agg(
            *sum_exprs,
            argmax_symbol("raw")["symbol"].alias("raw_symbol"),
            argmax_symbol("clean")["symbol"].alias("clean_symbol"),
        )
    )


def count_watermark_drops(
    ticks: DataFrame, delays: Sequence[int] = (0, 2, 10, 60), windows: Windows = SLIDING
) -> DataFrame:
    """Count the ticks a standard watermark would keep and drop, per window and delay in minutes.

    Assumes one-minute micro-batches. A tick is dropped from a window that ends at or before the
    watermark: the maximum event time of all earlier batches minus the delay. Ticks too far in the
    future are filtered out first, as in the streaming jobs. Windows and delays are whole minutes,
    so the audit runs on counts pre-aggregated by arrival minute and event-time minute.
    """
    counts = add_optimizer_barrier(
        ticks.filter(col("ts") <= shift_time("received_at", TOLERANCE_MINUTES))
        .groupBy(
            floor_time("received_at", 1).alias("batch"),
            floor_time("ts", 1).alias("minute"),
        )
        .count()
    )
    # A batch's event times do not advance the watermark until the next batch.
    watermark_updates = counts.select(
        shift_time("batch", 1).alias("batch"), col("minute").alias("seen")
    )
    timeline = counts.unionByName(watermark_updates, allowMissingColumns=True)
    windowed_counts = (
        with_running_max(
            timeline,
            (),
            "batch",
            floor_time("batch", MINUTES_PER_DAY),
            "seen",
            "newest",
        )
        .filter(col("count").isNotNull())
        .select("count", "newest", windows.of("minute").alias("window"))
        .withColumn("delay_minutes", explode(lit(sorted(set(delays)))))
    )
    is_late = col("window.end") <= shift_time("newest", -col("delay_minutes"))
    return windowed_counts.groupBy(
        "delay_minutes", col("window.start").alias("window_start")
    ).agg(
        F.sum(when(is_late, 0).otherwise(col("count"))).alias("counted"),
        F.sum(when(is_late, col("count")).otherwise(0)).alias("dropped"),
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and invalid ticks per symbol and day."""
    return count_defects(read_tick_history(spark, data_dir))


def arrival_vs_event_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether arrival and event time yield the same most profitable symbol per window."""
    return compare_arrival_and_event_time(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def repeat_effect_on_top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicates and revisions affect each window's volume and most traded symbol."""
    return measure_duplicate_impact(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def watermark_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks each window would drop with a watermark delay of 0, 2, 10 or 60 minutes."""
    return count_watermark_drops(read_tick_history(spark, data_dir))
