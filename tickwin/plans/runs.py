"""Reconstruct what past runs of a plain consumer-group application read and reported.

Such an application persists only its group's committed offsets. These jobs reconstruct its runs
from the log, to explain historical reports and to choose starting offsets when migrating from it.
The runs table is small, so joining records to it fans them out by only a small constant factor.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, pmod, when

from tickwin.functions.metrics import average_close
from tickwin.functions.times import period_number, shift_time
from tickwin.operators.analyses import (
    REPORT_SCHEDULE,
    Schedule,
    report_lines,
    compute_report_totals,
)
from tickwin.operators.decode import filter_accepted, decode_payloads
from tickwin.operators.series import filter_with_previous, with_running_max
from tickwin.operators.skew import join_lookup
from tickwin.operators.ticks import get_latest_per_key
from tickwin.operators.windows import SLIDING, Windows, compute_window_totals
from tickwin.plans.topic import COMMIT_ORDER, PARTITION_KEY
from tickwin.sources.tables import (
    LIVE_TOPIC,
    read_app_runs,
    read_offset_commits,
    read_topic_records,
)
from tickwin.workspace import materialize, releasing_copies

_RUN_PARTITION = ["run_id", "partition_id"]


def resolve_start_positions(
    runs: DataFrame, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each run's columns with ``start_from`` and ``start_offset`` per partition it reads.

    A run resumes from its group's last commit (``committed``). If there is none, or that offset is
    no longer retained, it starts at the log end offset as of its start time (``latest``).
    """
    committed_offsets = get_latest_per_key(
        join_lookup(commits, runs, ("group_name", "topic")).filter(
            "committed_at <= started_at"
        ),
        _RUN_PARTITION,
        COMMIT_ORDER,
        ("next_offset",),
    )
    offset_before_start = when(
        col("arrived_at") < col("started_at"), col("record_offset")
    )
    log_bounds = (
        join_lookup(records, runs, ("topic",))
        .groupBy(*_RUN_PARTITION)
        .agg(
            F.min("record_offset").alias("log_start"),
            (F.max(offset_before_start) + 1).alias("log_end"),
        )
    )
    can_resume = col("next_offset") >= col("log_start")
    start_offset = coalesce(
        when(can_resume, col("next_offset")), "log_end", "log_start"
    )
    positions = log_bounds.join(committed_offsets, _RUN_PARTITION, "left").select(
        *_RUN_PARTITION,
        when(can_resume, "committed").otherwise("latest").alias("start_from"),
        start_offset.alias("start_offset"),
    )
    return materialize(positions.join(runs, "run_id"), "start-positions")


def is_read_by_run() -> Column:
    """Return a predicate for whether a run read a record joined to its start position."""
    arrived_before_stop = col("stopped_at").isNull() | (
        col("arrived_at") < col("stopped_at")
    )
    return (col("record_offset") >= col("start_offset")) & arrived_before_stop


def count_records_read(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records read and the backlog at startup, per run and partition."""
    was_read = is_read_by_run()
    return (
        join_lookup(records, positions, PARTITION_KEY)
        .groupBy(*_RUN_PARTITION, "start_from", "start_offset")
        .agg(
            count_if(was_read).alias("records_read"),
            count_if(was_read & (col("arrived_at") < col("started_at"))).alias(
                "backlog"
            ),
        )
    )


@releasing_copies
def delivery_faults(
    positions: DataFrame, records: DataFrame, block_offsets: int = 1 << 17
) -> DataFrame:
    """Find ranges of consecutive skipped or reprocessed records that share the same read count.

    Only records between the first and last offsets a group read are checked, and those read exactly
    once are excluded. Each partition is processed in blocks of ``block_offsets`` offsets.
    """
    keys = ("group_name", *PARTITION_KEY)
    offset = col("record_offset")
    times_read = col("times_read")
    read_counts = materialize(
        join_lookup(
            records.select(*PARTITION_KEY, offset, "arrived_at"),
            positions,
            PARTITION_KEY,
        )
        .groupBy(*keys, offset, "arrived_at")
        .agg(count_if(is_read_by_run()).alias("times_read")),
        "times-read",
    )
    bound_exprs = F.min(offset).alias("lowest"), F.max(offset).alias("highest")
    read_bounds = materialize(
        read_counts.filter(times_read > 0).groupBy(*keys).agg(*bound_exprs),
        "read-spans",
    )
    bounded_counts = join_lookup(read_counts, read_bounds, keys).filter(
        "record_offset BETWEEN lowest AND highest"
    )

    block = offset - pmod(offset, block_offsets)
    is_range_start = (times_read != 1) & ~times_read.eqNullSafe(
        col("previous.times_read")
    )
    range_starts = filter_with_previous(
        bounded_counts, keys, ("record_offset",), block, is_range_start
    )
    range_starts = range_starts.select(*keys, offset, offset.alias("start"))
    faults = materialize(
        bounded_counts.filter(times_read != 1).unionByName(range_starts, True), "faults"
    )
    return (
        with_running_max(faults, keys, "record_offset", block, "start", "first_offset")
        .groupBy(*keys, "first_offset")
        .agg(
            F.max(offset).alias("last_offset"),
            F.max(times_read).alias("times_read"),
            count(times_read).alias("record_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def reconstruct_reported_averages(
    positions: DataFrame, records: DataFrame, windows: Windows = SLIDING
) -> DataFrame:
    """Reconstruct the moving averages that each run published.

    A run's windows are aligned to its start minute and begin empty, and its backlog is fetched all
    at once. Its first reports are therefore too low, or too high after downtime.
    """
    started_minute = period_number("started_at")
    is_at_or_after_start = when(
        col("start_from") == "committed", col("record_offset") >= col("start_offset")
    ).otherwise(col("arrived_at") >= col("started_at"))
    is_running = col("stopped_at").isNull()
    consumed_ticks = (
        join_lookup(filter_accepted(decode_payloads(records)), positions, PARTITION_KEY)
        .filter(
            is_at_or_after_start
            & (is_running | (col("arrived_at") < col("stopped_at")))
        )
        .withColumn(
            "run_time",
            shift_time(greatest("arrived_at", "started_at"), -started_minute),
        )
    )
    keys = ("run_id", "started_at", "stopped_at", "symbol")
    window_end = shift_time("window_start", started_minute + windows.size_minutes)
    avg_close = average_close(windows.size_minutes).alias("avg_close")
    return (
        compute_window_totals(consumed_ticks, windows, time="run_time", keys=keys)
        .withColumn("reported_at", window_end)
        .filter(is_running | (col("reported_at") <= col("stopped_at")))
        .select("run_id", "reported_at", "symbol", "tick_count", avg_close)
    )


def build_uninterrupted_report(
    records: DataFrame, schedule: Schedule = REPORT_SCHEDULE
) -> DataFrame:
    """Build the report lines an uninterrupted run would have published for one topic's records.

    Use this stateless batch job to validate published lines or to backfill after downtime.
    """
    totals = compute_report_totals(filter_accepted(decode_payloads(records)), schedule)
    return report_lines(materialize(totals, "totals"), schedule)


def load_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``resolve_start_positions`` to the runs, commits and records in ``data_dir``."""
    return resolve_start_positions(
        read_app_runs(spark, data_dir),
        read_offset_commits(spark, data_dir),
        read_topic_records(spark, data_dir),
    )


def resume_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start offset and number of records read for each run and partition."""
    return count_records_read(
        load_start_positions(spark, data_dir), read_topic_records(spark, data_dir)
    )


def restart_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that each consumer group skipped or reprocessed across restarts."""
    return delivery_faults(
        load_start_positions(spark, data_dir), read_topic_records(spark, data_dir)
    )


def restarted_runs_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving averages that each run published between its start and stop times."""
    records = read_topic_records(spark, data_dir)
    return reconstruct_reported_averages(load_start_positions(spark, data_dir), records)


def recomputed_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the live topic's report lines from the retained log in one batch job."""
    return build_uninterrupted_report(read_topic_records(spark, data_dir, LIVE_TOPIC))
