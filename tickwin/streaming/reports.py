"""Reporting jobs that publish the three market analyses as text, windowed by arrival time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwin.operators.analyses import (
    REPORT_SCHEDULE,
    Schedule,
    report_lines,
    compute_report_totals,
)
from tickwin.operators.decode import decode_payloads
from tickwin.sources.broker import Consumer, with_fetch_time
from tickwin.streaming.intake import Intake
from tickwin.streaming.job import StreamJob
from tickwin.streaming.publish import (
    OutputCallback,
    create_batch_publisher,
    create_preview_publisher,
    print_line,
    create_window_publisher,
)
from tickwin.streaming.replay import replay_query, build_topic_log


def report_job(
    records: DataFrame,
    folder: str,
    schedule: Schedule = REPORT_SCHEDULE,
    with_preview: bool = True,
    strict: bool = False,
    grace_seconds: int = 0,
    consumer: Consumer | None = None,
    show: OutputCallback | None = None,
) -> StreamJob:
    """Publish the scheduled analyses to the ``report`` table as their windows close.

    The topic is read and decoded once (see ``intake``), and one stateful query feeds all analyses.
    Ticks are windowed by arrival time, not event time. ``grace_seconds`` keeps windows open for
    sources with slightly out-of-order arrival times. The first ticks of each minute are written to
    ``preview``. If a ``consumer`` is given, its offsets are written to ``offset_commits``.
    """
    intake = Intake(records, folder, strict=strict)
    totals_df = compute_report_totals(intake.ticks_by_arrival(grace_seconds), schedule)
    format_lines = partial(report_lines, schedule=schedule)
    writer, table = create_window_publisher(
        totals_df, format_lines, folder, "report", show
    )
    downstream_writers = [writer]
    if with_preview:
        downstream_writers.append(
            create_preview_publisher(intake.follow(), folder, show)[0]
        )
    if consumer:
        commits_writer, _ = create_batch_publisher(
            intake.follow(), consumer.commits, folder, "offset_commits"
        )
        downstream_writers.append(commits_writer)
    return StreamJob(intake.writer, table.read, downstream_writers)


def wall_clock_report_job(records: DataFrame, folder: str, **options) -> StreamJob:
    """Build a ``report_job`` that windows all ticks, including any backlog, by fetch time."""
    return report_job(with_fetch_time(records), folder, **options)


def preview_job(
    records: DataFrame, folder: str, show: OutputCallback | None = print_line
) -> StreamJob:
    """Preview a topic by emitting the first ticks of each minute and writing them to ``preview``."""
    writer, table = create_preview_publisher(decode_payloads(records), folder, show)
    return StreamJob(writer, table.read)


def _run_single_analysis(
    spark: SparkSession, data_dir: str, analysis: str, metric_name: str
) -> DataFrame:
    build_job = partial(
        report_job, schedule={analysis: REPORT_SCHEDULE[analysis]}, with_preview=False
    )
    report_df = replay_query(spark, data_dir, build_topic_log(), build_job)
    return report_df.drop("analysis").withColumnRenamed("metric", metric_name)


def live_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all report lines published for the live topic."""
    return replay_query(spark, data_dir, build_topic_log(), report_job)


def live_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's average close per ten-minute window, sliding every five minutes."""
    return _run_single_analysis(spark, data_dir, "moving_average", "avg_close")


def live_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most profitable symbol per ten-minute window, sliding every five minutes."""
    return _run_single_analysis(spark, data_dir, "top_profit", "profit")


def live_top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most traded symbol per ten-minute tumbling window."""
    return _run_single_analysis(spark, data_dir, "top_volume", "volume")


def live_tick_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live topic's first ten payloads per minute, printing them on ingestion."""
    return replay_query(spark, data_dir, build_topic_log(), preview_job)


def broker_wall_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report for a consumer receiving the live topic's records now, in several fetches.

    The consumer starts at the latest offsets of an empty source and windows by processing time.
    """
    return replay_query(spark, data_dir, build_topic_log(), wall_clock_report_job)
