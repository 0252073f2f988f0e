"""Event-time streaming jobs, which assign late ticks to their correct windows.

The intake quarantines ticks whose event time is too far from their arrival time. All other ticks
are included, regardless of arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tickwin.functions.metrics import average_close, profit, round_metric
from tickwin.operators.decode import TOLERANCE_MINUTES
from tickwin.operators.ticks import ARRIVAL_ORDER
from tickwin.operators.windows import (
    SLIDING,
    TUMBLING,
    Windows,
    find_window_leaders,
    compute_window_totals,
)
from tickwin.sources.broker import is_heartbeat
from tickwin.streaming.intake import POSITION_COLUMNS, Intake
from tickwin.streaming.job import StreamJob, create_checkpointed_writer
from tickwin.streaming.publish import BatchTransform, create_window_publisher
from tickwin.streaming.replay import replay_query, build_topic_log


def _build_window_job(
    records: DataFrame,
    folder: str,
    name: str,
    transform: BatchTransform,
    windows: Windows,
    tolerance_minutes: int,
) -> StreamJob:
    intake = Intake(records, folder, tolerance_minutes)
    totals_df = compute_window_totals(intake.ticks_by_own_time(), windows)
    writer, table = create_window_publisher(totals_df, transform, folder, name)
    return StreamJob(intake.writer, table.read, [writer])


def moving_average_job(
    records: DataFrame,
    folder: str,
    windows: Windows = SLIDING,
    tolerance_minutes: int = TOLERANCE_MINUTES,
) -> StreamJob:
    """Append each symbol's average close to the ``moving_average`` table as each window closes."""

    def compute_averages(totals_df: DataFrame) -> DataFrame:
        avg_close = average_close(windows.size_minutes).alias("avg_close")
        return totals_df.select("window_start", "symbol", "tick_count", avg_close)

    return _build_window_job(
        records, folder, "moving_average", compute_averages, windows, tolerance_minutes
    )


def top_profit_job(
    records: DataFrame,
    folder: str,
    windows: Windows = SLIDING,
    tolerance_minutes: int = TOLERANCE_MINUTES,
) -> StreamJob:
    """Append the most profitable symbol to the ``top_profit`` table as each window closes."""

    def select_top_profit(totals_df: DataFrame) -> DataFrame:
        return find_window_leaders(totals_df, profit(), "profit")

    return _build_window_job(
        records, folder, "top_profit", select_top_profit, windows, tolerance_minutes
    )


def top_volume_job(
    records: DataFrame,
    folder: str,
    windows: Windows = TUMBLING,
    tolerance_minutes: int = TOLERANCE_MINUTES,
) -> StreamJob:
    """Append the most traded symbol to the ``top_volume`` table as each window closes."""

    def select_top_volume(totals_df: DataFrame) -> DataFrame:
        return find_window_leaders(totals_df, round_metric("abs_volume"), "abs_volume")

    return _build_window_job(
        records, folder, "top_volume", select_top_volume, windows, tolerance_minutes
    )


def dedup_job(
    records: DataFrame, folder: str, tolerance_minutes: int = TOLERANCE_MINUTES
) -> StreamJob:
    """Deduplicate ticks by symbol, event time and amounts, and append them to ``distinct_ticks``.

    A revised open, close or volume counts as a new tick. ``dropDuplicates`` would keep an arbitrary
    duplicate within a batch, so this aggregates to the earliest arrival instead. A tick is written
    and evicted from state once the watermark rules out further duplicates.
    """
    intake = Intake(records, folder, tolerance_minutes)
    amount_cols = ("open", "close", "volume")
    first_arrival = F.min(struct(*ARRIVAL_ORDER, *amount_cols))
    deduped_df = (
        intake.ticks_by_own_time()
        .groupBy("symbol", "ts", *amount_cols)
        .agg(first_arrival.alias("first"))
        .select("symbol", "ts", "first.*")
        .filter(~is_heartbeat())
        .select(*POSITION_COLUMNS, "symbol", "ts", *amount_cols)
    )
    path = f"{folder}/distinct_ticks"
    writer = (
        create_checkpointed_writer(deduped_df, folder, "distinct_ticks")
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        intake.writer,
        lambda spark: spark.read.schema(deduped_df.schema).parquet(path),
        [writer],
    )


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live topic's moving averages by event time, allowing ten minutes of lateness."""
    return replay_query(spark, data_dir, build_topic_log(), moving_average_job)


def stream_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live topic's profit leaders by event time, allowing ten minutes of lateness."""
    return replay_query(spark, data_dir, build_topic_log(), top_profit_job)


def stream_top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live topic's volume leaders by event time, allowing ten minutes of lateness."""
    return replay_query(spark, data_dir, build_topic_log(), top_volume_job)


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live topic's ticks without the duplicates resent by producers."""
    return replay_query(spark, data_dir, build_topic_log(), dedup_job)
