"""Gap detection for stored history, and reconciliation with sources that could backfill it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
)

from tickwin.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    floor_time,
    minute_start,
    period_number,
    shift_time,
)
from tickwin.operators.decode import filter_accepted, decode_payloads
from tickwin.operators.series import filter_with_previous, with_running_max
from tickwin.operators.ticks import (
    ARRIVAL_ORDER,
    BAR_KEY,
    RECEIPT_ORDER,
    filter_finite_ticks,
)
from tickwin.operators.windows import get_time_bounds
from tickwin.plans.backfill import parse_replay_bars
from tickwin.sources.tables import (
    LIVE_TOPIC,
    read_replay_lines,
    read_tick_history,
    read_topic_records,
)
from tickwin.workspace import materialize, releasing_copies


@releasing_copies
def find_outages(
    history: DataFrame, replayed: DataFrame, min_minutes: int = 5
) -> DataFrame:
    """Find intervals of at least ``min_minutes`` in which the recorder received no on-time ticks.

    A tick is on time if it arrives less than a minute after its event time. Late ticks arrive even
    during an outage, while a quiet market still produces some on-time ticks. An outage still open
    in the last minute with any arrivals has a null ``outage_end`` and is measured through that
    minute.

    ``replay_bars`` counts the ``replayed`` bars timestamped within an outage. ``covered_minutes``
    counts the minutes with at least one such bar; the rest need more files from the feed.
    """
    minute = col("minute")
    gap_start = col("previous.minute") + 1
    is_on_time = (col("received_at") >= col("ts")) & (
        col("received_at") < shift_time("ts", 1)
    )
    by_minute = history.groupBy(period_number("received_at").alias("minute"))
    arrival_minutes = materialize(
        by_minute.agg(bool_or(is_on_time).alias("is_active")), "received"
    )
    end_sentinel = arrival_minutes.agg(
        (F.max(minute) + 1).alias("minute"), lit(False).alias("is_active")
    )
    boundaries = arrival_minutes.filter("is_active").unionByName(end_sentinel)

    day = minute - pmod(minute, MINUTES_PER_DAY)
    gap = struct(
        gap_start.alias("start"), minute.alias("end"), col("is_active").alias("is_over")
    )
    gaps = filter_with_previous(
        boundaries, (), ("minute",), day, minute - gap_start >= min_minutes
    ).select(gap.alias("gap"), gap_start.alias("minute"))
    replay_counts = replayed.groupBy(period_number("ts").alias("minute")).count()
    timeline = materialize(
        gaps.unionByName(replay_counts, allowMissingColumns=True), "timeline"
    )
    outage = col("outage")
    return (
        with_running_max(timeline, (), "minute", day, "gap", "outage")
        .filter(minute < outage.end)
        .groupBy(
            minute_start(outage.start).alias("outage_start"),
            when(outage.is_over, minute_start(outage.end)).alias("outage_end"),
            (outage.end - outage.start).alias("minutes"),
        )
        .agg(
            count("count").alias("covered_minutes"),
            coalesce(F.sum("count"), lit(0)).alias("replay_bars"),
        )
    )


def reconcile(history: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile topic records with the history for each event-time hour with a bar in either.

    Each source's latest finite revision of a bar is compared. Bars match if open, close and volume
    are equal. ``in_history_span`` and ``in_topic_span`` flag whether the whole hour falls between
    that source's first and last arrival; only then does a missing bar indicate data loss.
    """
    hour = col("hour_start")

    def select_revisions(
        ticks: DataFrame, order_cols: tuple[str, ...], name: str
    ) -> DataFrame:
        revision = struct(
            *order_cols, struct("open", "close", "volume").alias("amounts")
        )
        return filter_finite_ticks(ticks).select(*BAR_KEY, revision.alias(name))

    def get_latest_amounts(name: str) -> Column:
        return F.max(name)["amounts"].alias(name)

    def spans_full_hour(df: DataFrame, arrival_col: str) -> Column:
        first, last = get_time_bounds(df, arrival_col)
        return coalesce(
            (first <= hour) & (shift_time(hour, MINUTES_PER_HOUR) <= last), lit(False)
        )

    return (
        select_revisions(history, RECEIPT_ORDER, "stored")
        .unionByName(
            select_revisions(
                filter_accepted(decode_payloads(records)), ARRIVAL_ORDER, "sent"
            ),
            True,
        )
        .groupBy(*BAR_KEY)
        .agg(get_latest_amounts("stored"), get_latest_amounts("sent"))
        .groupBy(floor_time("ts", MINUTES_PER_HOUR).alias("hour_start"))
        .agg(
            count_if(col("stored") == col("sent")).alias("matching"),
            count_if(col("stored") != col("sent")).alias("differing"),
            count_if(col("sent").isNull()).alias("history_only"),
            count_if(col("stored").isNull()).alias("topic_only"),
        )
        .withColumn("in_history_span", spans_full_hour(history, "received_at"))
        .withColumn("in_topic_span", spans_full_hour(records, "arrived_at"))
    )


def recorder_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorder's outages and how much of each the replay files cover."""
    replayed = parse_replay_bars(read_replay_lines(spark, data_dir))
    return find_outages(read_tick_history(spark, data_dir), replayed)


def history_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, differing and missing bars per hour between history and the live topic."""
    records = read_topic_records(spark, data_dir, LIVE_TOPIC)
    return reconcile(read_tick_history(spark, data_dir), records)
