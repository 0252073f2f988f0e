"""Topic health metrics: load per batch, offset gaps and consumer lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)

from tickwin.functions.times import (
    MINUTES_PER_DAY,
    floor_time,
    minute_start,
    period_number,
    shift_time,
)
from tickwin.operators.series import filter_with_previous
from tickwin.operators.skew import join_lookup
from tickwin.operators.ticks import get_latest_per_key
from tickwin.sources.tables import read_offset_commits, read_topic_records
from tickwin.workspace import materialize

PARTITION_KEY = ("topic", "partition_id")
COMMIT_ORDER = ("committed_at", "next_offset")


def profile_batches(records: DataFrame) -> DataFrame:
    """Compute size and skew for every one-minute batch from a topic's first arrival to its last.

    Minutes with no records are zero-filled so that stalls are visible.
    """
    batch_keys = ["topic", "minute"]
    grouped_counts = (
        records.withColumns(
            {
                "minute": period_number("arrived_at"),
                "bytes": octet_length("record_value"),
            }
        )
        .groupingSets(
            [[*batch_keys, "partition_id"], [*batch_keys, "record_key"]],
            *batch_keys,
            "partition_id",
            "record_key",
        )
        .agg(count("*").alias("records"), F.sum("bytes").alias("bytes"))
    )
    is_partition_total = col("partition_id").isNotNull()
    metrics = {
        "record_count": F.sum(when(is_partition_total, col("records"))),
        "value_bytes": F.sum(when(is_partition_total, col("bytes"))),
        "partition_count": count("partition_id"),
        "top_partition_records": F.max(when(is_partition_total, col("records"))),
        "top_key_records": F.max(when(col("record_key").isNotNull(), col("records"))),
    }
    batch_stats = grouped_counts.groupBy(*batch_keys).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    batch_stats = materialize(batch_stats, "busy-minutes")
    return (
        _build_minute_spine(batch_stats)
        .join(batch_stats, batch_keys, "left")
        .select("topic", minute_start(col("minute")).alias("batch_start"), *metrics)
        .fillna(0, list(metrics))
    )


def _build_minute_spine(batches: DataFrame) -> DataFrame:
    """Generate every minute in each topic's time range, in daily chunks to limit array size."""
    day = col("day")
    return (
        batches.groupBy("topic")
        .agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
        .withColumn("day", explode(sequence("first", "last", lit(MINUTES_PER_DAY))))
        .select(
            "topic",
            explode(sequence(day, least(day + MINUTES_PER_DAY - 1, "last"))).alias(
                "minute"
            ),
        )
    )


def find_offset_gaps(records: DataFrame, block_offsets: int = 1 << 17) -> DataFrame:
    """Find missing offset ranges per partition, with the arrival times before and after each gap.

    Partitions are processed in blocks of ``block_offsets`` offsets to bound the size of each sort.
    """
    offset = col("record_offset")
    first_missing = col("previous.record_offset") + 1
    records_after_gaps = filter_with_previous(
        records.select(*PARTITION_KEY, offset, "arrived_at"),
        PARTITION_KEY,
        ("record_offset",),
        block=offset - pmod(offset, block_offsets),
        keep=offset > first_missing,
    )
    return records_after_gaps.select(
        *PARTITION_KEY,
        first_missing.alias("first_missing"),
        (offset - first_missing).alias("missing_count"),
        col("previous.arrived_at").alias("before_at"),
        col("arrived_at").alias("after_at"),
    )


def compute_consumer_lag(
    commits: DataFrame, records: DataFrame, window_minutes: int = 10
) -> DataFrame:
    """Compute the lag of the latest commits behind the log end offset, per group, topic and window.

    Commits and arrivals are unioned into one timeline per partition, where the log end offset is a
    running maximum. Regardless of throughput, a timeline has only a few rows per group and window.
    """
    report_keys = ("group_name", "topic", "window_start")
    latest_commits = get_latest_per_key(
        commits.withColumn("window_start", floor_time("committed_at", window_minutes)),
        (*report_keys, "partition_id"),
        COMMIT_ORDER,
        COMMIT_ORDER,
    )
    latest_commits = materialize(
        latest_commits.withColumnRenamed("committed_at", "at"), "commits"
    )
    log_end_offsets = _sample_log_end_offsets(records, latest_commits, window_minutes)
    running_window = Window.partitionBy(*PARTITION_KEY).orderBy("at")
    lag = greatest(col("newest") + 1 - col("next_offset"), lit(0))
    return (
        latest_commits.unionByName(log_end_offsets, allowMissingColumns=True)
        .withColumn("newest", F.max("record_offset").over(running_window))
        .filter(col("group_name").isNotNull() & col("newest").isNotNull())
        .groupBy(*report_keys)
        .agg(
            count("*").alias("partition_count"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def _sample_log_end_offsets(
    records: DataFrame, commits: DataFrame, window_minutes: int
) -> DataFrame:
    """Downsample the log to its highest new offset at each commit time and window end (``at``).

    A window has at most one commit per group, which bounds the array joined to each record.
    """
    join_keys = (*PARTITION_KEY, "window_start")
    commit_times = materialize(
        commits.groupBy(*join_keys).agg(collect_set("at").alias("times")), "times"
    )
    window_start = floor_time("arrived_at", window_minutes).alias("window_start")
    arrivals = records.select(
        *PARTITION_KEY, window_start, "arrived_at", "record_offset"
    )
    next_commit_time = array_min(F.filter("times", lambda ts: ts >= col("arrived_at")))
    sample_time = coalesce(next_commit_time, shift_time("window_start", window_minutes))
    return (
        join_lookup(arrivals, commit_times, join_keys, "left")
        .groupBy(*PARTITION_KEY, sample_time.alias("at"))
        .agg(F.max("record_offset").alias("record_offset"))
    )


def batch_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record count, bytes, and partition and key skew for each one-minute batch."""
    return profile_batches(read_topic_records(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's offset gaps, which may indicate data loss."""
    return find_offset_gaps(read_topic_records(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per topic and ten-minute window."""
    return compute_consumer_lag(
        read_offset_commits(spark, data_dir), read_topic_records(spark, data_dir)
    )
