"""Take over from a plain consumer group application and produce the same reports.

The job starts at the group's committed offsets, aligns its windows to its own start time, fetches
the backlog immediately, and saves the offsets it reaches.
"""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    map_from_arrays,
    timestamp_micros,
    unix_micros,
    when,
)

from tickwin.functions.times import MICROS_PER_MINUTE, period_number, shift_time
from tickwin.operators.analyses import REPORT_SCHEDULE, Schedule
from tickwin.operators.skew import join_lookup
from tickwin.plans.runs import (
    is_read_by_run,
    resolve_start_positions,
    load_start_positions,
)
from tickwin.plans.topic import PARTITION_KEY
from tickwin.session import derive_session
from tickwin.sinks.versioned import VersionedTable
from tickwin.sources.broker import RECORD_COLUMNS, Consumer
from tickwin.sources.tables import read_offset_commits, read_topic_records
from tickwin.streaming.publish import OutputCallback, print_line
from tickwin.streaming.replay import QUERY_BATCH_MINUTES, replay, build_topic_log
from tickwin.streaming.reports import report_job
from tickwin.workspace import make_unique_path, read_folders

_REPORT_SCHEMA = (
    "run_id bigint, analysis string, reported_at timestamp, symbol string, metric double, "
    "message string"
)

# The Kafka source's sentinel value for a partition's latest offset.
_LATEST_OFFSET = -1

_MAX_CONCURRENT_RUNS = 4


def resolve_starting_offsets(
    spark: SparkSession, data_dir: str, consumer: Consumer
) -> str:
    """Return the Kafka starting offsets for a group resuming now from its stored commits.

    A partition with no committed offset within the retained log starts at the latest offset.
    """
    run_df = spark.range(1).select(
        col("id").alias("run_id"),
        lit(consumer.topic).alias("topic"),
        lit(consumer.group).alias("group_name"),
        current_timestamp().alias("started_at"),
    )
    source_dfs = read_offset_commits(spark, data_dir), read_topic_records(
        spark, data_dir
    )
    offset = when(col("start_from") == "committed", col("start_offset")).otherwise(
        _LATEST_OFFSET
    )
    offsets = dict(
        resolve_start_positions(run_df, *source_dfs)
        .select("partition_id", offset)
        .collect()
    )
    return (
        json.dumps({consumer.topic: offsets}, sort_keys=True) if offsets else "latest"
    )


def get_or_init_start_minute(spark: SparkSession, folder: str) -> int:
    """Return the minute when the job in this folder first started, persisted across restarts."""
    table = VersionedTable(f"{folder}/first_start")
    current_minute_df = spark.range(1).select(
        period_number(current_timestamp()).alias("minute")
    )
    table.write(current_minute_df, version=0)
    return table.read(spark).first().minute


def anchor_schedule(schedule: Schedule, origin_minute: int) -> Schedule:
    """Align the schedule so each analysis is due at every slide interval after ``origin_minute``."""
    return {
        name: replace(windows, origin_minute=origin_minute)
        for name, windows in schedule.items()
    }


def _create_run_session(spark: SparkSession, concurrent_runs: int) -> SparkSession:
    """Create a session with the shuffle partitions divided among the concurrent runs.

    The runs share a cluster, and every state store partition commits on every batch.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.shuffle.partitions": str(
            math.ceil(num_partitions / concurrent_runs)
        ),
        # Most queries are idle at any time, so poll less often to free the driver for the rest.
        "spark.sql.streaming.pollingDelay": "50ms",
    }
    return derive_session(spark, settings)


def take_over_runs(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    schedule: Schedule = REPORT_SCHEDULE,
    batch_minutes: int = 1,
    show: OutputCallback | None = print_line,
) -> DataFrame:
    """Replay the retained log once per stored run, from its start time to its stop time.

    Each run is a separate job under ``folder/run-<id>``, with its own quarantine and commits.
    The source tables are not modified. Returns the report lines of all runs with their due times.
    """
    positions_df = load_start_positions(spark, data_dir)
    window_sizes = [windows.size_minutes for windows in schedule.values()]
    size_by_analysis = map_from_arrays(lit(list(schedule)), lit(window_sizes))
    time_cols = [
        unix_micros(f"{name}_at").alias(name) for name in ("started", "stopped")
    ]
    runs = (
        positions_df.select("run_id", "group_name", "topic", *time_cols)
        .distinct()
        .collect()
    )
    # Schedule the longest runs first to avoid stragglers.
    runs.sort(
        key=lambda run: -math.inf if run.stopped is None else run.started - run.stopped
    )

    def replay_run(run: Row) -> DataFrame:
        def select_run_records(records_df: DataFrame) -> DataFrame:
            joined_df = join_lookup(
                records_df,
                positions_df.filter(col("run_id") == run.run_id),
                PARTITION_KEY,
            )
            fetch_time = greatest("arrived_at", "started_at")
            return (
                joined_df.filter(is_read_by_run())
                .withColumn("arrived_at", fetch_time)
                .select(*RECORD_COLUMNS)
            )

        log = replace(build_topic_log(), select=select_run_records)
        if run.stopped is not None:
            log = replace(log, end=timestamp_micros(lit(run.stopped)))
        build_job = partial(
            report_job,
            schedule=anchor_schedule(schedule, run.started // MICROS_PER_MINUTE),
            with_preview=False,
            consumer=Consumer(run.group_name, run.topic),
            show=show,
        )
        session = _create_run_session(spark, min(len(runs), _MAX_CONCURRENT_RUNS))
        report_df = replay(
            session,
            data_dir,
            log,
            build_job,
            f"{folder}/run-{run.run_id}",
            batch_minutes,
        )
        reported_at = shift_time("window_start", size_by_analysis[col("analysis")])
        return report_df.select(
            lit(run.run_id), "analysis", reported_at, "symbol", "metric", "message"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RUNS) as pool:
        report_dfs = pool.map(replay_run, runs)
        return reduce(
            DataFrame.union, report_dfs, read_folders(spark, [], _REPORT_SCHEMA)
        )


def consumer_group_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report lines of each stored run, resumed from its group's committed offsets."""
    folder = make_unique_path(spark, "takeover")
    return take_over_runs(spark, data_dir, folder, batch_minutes=QUERY_BATCH_MINUTES)
