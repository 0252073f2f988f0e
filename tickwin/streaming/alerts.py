"""Alerts on a stream of recorded ticks, which must arrive in ``received_at`` order.

Keying state by symbol would send all ticks of a hot symbol to one task. To avoid that skew, these
jobs pre-aggregate each batch and keep a few state rows per symbol in a table versioned by batch ID.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col

from tickwin.functions.metrics import RATIO_DECIMALS, is_valid_price
from tickwin.functions.times import (
    MINUTES_PER_DAY,
    floor_time,
    period_number,
    shift_time,
)
from tickwin.operators.series import (
    in_own_block,
    filter_with_previous,
    assign_blocks_with_time_lookback,
)
from tickwin.operators.skew import join_lookup
from tickwin.operators.windows import SLIDING, Windows, get_time_bounds
from tickwin.sinks.append import AppendTable
from tickwin.sinks.versioned import VersionedTable
from tickwin.streaming.job import (
    StreamJob,
    create_checkpointed_writer,
    run_writes_concurrently,
)
from tickwin.streaming.replay import build_history_log, replay_query
from tickwin.workspace import stored_copy


def silence_job(ticks: DataFrame, folder: str, quiet_minutes: int = 10) -> StreamJob:
    """Alert when a symbol has had no ticks for more than ``quiet_minutes``.

    A row with a null ``resumed_at`` is appended to ``silence_events`` as soon as the rest of the
    feed advances that far past the symbol's last tick, and a complete row when the symbol resumes.
    The job's result is the latest state of each gap.
    """
    last_seen_table = VersionedTable(
        f"{folder}/last_seen", "symbol string, last_at timestamp, alerted boolean"
    )
    events_table = AppendTable(
        f"{folder}/silence_events",
        "symbol string, silent_from timestamp, resumed_at timestamp",
    )

    has_symbol = col("symbol").isNotNull()
    timeout_at = shift_time("last_at", quiet_minutes)
    state_aggs = F.max("last_at").alias("last_at"), bool_and("alerted").alias("alerted")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = last_seen_table.read(batch.sparkSession, before=batch_id)
        activity = previous_state.unionByName(
            batch.selectExpr("symbol", "received_at AS last_at", "false AS alerted")
        )
        # Ticks with a null symbol still advance stream time.
        _, stream_time = get_time_bounds(activity, "last_at")
        current_state = activity.filter(has_symbol).groupBy("symbol").agg(*state_aggs)
        is_overdue = timeout_at < stream_time

        def write_alerts() -> None:
            spans = _build_active_spans(previous_state, batch, quiet_minutes).filter(
                has_symbol
            )
            new_alerts = current_state.filter(is_overdue & ~col("alerted")).selectExpr(
                "symbol", "last_at AS silent_from", "NULL AS resumed_at"
            )
            events_table.append(
                _find_closed_gaps(spans, quiet_minutes).unionByName(new_alerts),
                batch_id,
            )

        def save_state() -> None:
            last_seen_table.write(
                current_state.withColumn("alerted", col("alerted") | is_overdue),
                batch_id,
            )

        run_writes_concurrently(batch.sparkSession, write_alerts, save_state)

    def read_gaps(spark: SparkSession) -> DataFrame:
        events_by_gap = events_table.read(spark).groupBy("symbol", "silent_from")
        return events_by_gap.agg(F.max("resumed_at").alias("resumed_at"))

    arrivals = ticks.select("symbol", "received_at")
    return StreamJob(
        create_checkpointed_writer(arrivals, folder, "silence").foreachBatch(
            process_batch
        ),
        read_gaps,
    )


def _build_active_spans(
    last_seen: DataFrame, batch: DataFrame, quiet_minutes: int
) -> DataFrame:
    """Build gap-free activity spans from each symbol's last seen tick and the batch's ticks."""
    # A reportable gap cannot fit in a period of this length, so its first and last ticks suffice.
    periods = batch.groupBy("symbol", floor_time("received_at", quiet_minutes)).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    new_spans = periods.selectExpr("symbol", "first_at", "last_at", "false AS alerted")
    return last_seen.withColumn("first_at", col("last_at")).unionByName(new_spans)


def _find_closed_gaps(spans: DataFrame, quiet_minutes: int) -> DataFrame:
    follows_gap = col("first_at") > shift_time("previous.last_at", quiet_minutes)
    day = floor_time("first_at", MINUTES_PER_DAY)
    return filter_with_previous(
        spans, ("symbol",), ("first_at", "last_at"), day, follows_gap
    ).selectExpr("symbol", "previous.last_at AS silent_from", "first_at AS resumed_at")


def deviation_job(
    ticks: DataFrame, folder: str, threshold: float = 0.01, windows: Windows = SLIDING
) -> StreamJob:
    """Alert when a tick's close deviates from its symbol's recent mean by more than ``threshold``.

    The baseline is the mean close in the last ``received_at`` window that had ended when the tick
    arrived. Alerts are written to ``price_alerts`` in the same batch as the tick. The lookup covers
    only slides whose minimum or maximum close breaches the threshold, so it is small when
    volatility is low.
    """
    closes = (
        ticks.filter(col("symbol").isNotNull() & is_valid_price("close"))
        .select("tick_id", "symbol", "received_at", "close")
        .withColumn("slide", floor_time("received_at", windows.slide_minutes))
    )
    # Duplicates share the same received_at, so only a batch's latest ticks can reappear later.
    latest_ids_table = VersionedTable(
        f"{folder}/newest_ids", "tick_id bigint, received_at timestamp"
    )
    totals_table = VersionedTable(
        f"{folder}/recent_closes",
        "symbol string, slide timestamp, total double, ticks bigint",
    )
    alerts_table = AppendTable(
        f"{folder}/price_alerts",
        "tick_id bigint, symbol string, received_at timestamp, close double, "
        "baseline double, deviation double",
    )

    def compute_deviation(price_col: str) -> Column:
        return col(price_col) / col("baseline") - 1

    def exceeds_threshold(price_col: str) -> Column:
        return F.round(F.abs(compute_deviation(price_col)), RATIO_DECIMALS) > threshold

    has_outlier = exceeds_threshold("lowest") | exceeds_threshold("highest")
    is_outlier = exceeds_threshold("close")
    metric_cols = ("close", "baseline", compute_deviation("close").alias("deviation"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen_ids, previous_totals = (
            table.read(spark, before=batch_id)
            for table in (latest_ids_table, totals_table)
        )
        new_ticks = batch.join(seen_ids, seen_ids.columns, "left_anti")

        def write_alerts() -> None:
            slides = _with_baseline(
                _update_slide_totals(previous_totals, new_ticks.distinct()), windows
            )
            outlier_slides = slides.filter(has_outlier).select(
                "symbol", "slide", "baseline"
            )
            with stored_copy(outlier_slides, folder) as baseline_lookup:
                outliers = join_lookup(
                    new_ticks, baseline_lookup, ("symbol", "slide")
                ).filter(is_outlier)
                alerts = outliers.select(
                    "tick_id", "symbol", "received_at", *metric_cols
                )
                alerts_table.append(alerts.distinct(), batch_id)

        def save_state() -> None:
            ids = seen_ids.unionByName(batch.select(*seen_ids.columns))
            _, stream_time = get_time_bounds(ids, "received_at")
            retention_cutoff = shift_time(
                floor_time(stream_time, windows.slide_minutes), -windows.size_minutes
            )
            slides = _update_slide_totals(previous_totals, new_ticks.distinct()).drop(
                "lowest", "highest"
            )
            latest_ids_table.write(
                ids.filter(col("received_at") == stream_time).distinct(), batch_id
            )
            # The filter is pushed below the aggregations, so only recent slides are recomputed.
            totals_table.write(
                slides.filter(col("slide") >= retention_cutoff), batch_id
            )

        run_writes_concurrently(spark, write_alerts, save_state)

    return StreamJob(
        create_checkpointed_writer(closes, folder, "price_alerts").foreachBatch(
            process_batch
        ),
        alerts_table.read,
    )


def _update_slide_totals(previous_totals: DataFrame, batch: DataFrame) -> DataFrame:
    """Update the sum and count of closes per symbol and slide, and add the batch's min and max."""
    closes = batch.selectExpr(
        "symbol", "slide", "close", "close AS total", "1 AS ticks"
    )
    return (
        previous_totals.unionByName(closes, allowMissingColumns=True)
        .groupBy("symbol", "slide")
        .agg(
            F.sum("total").alias("total"),
            F.sum("ticks").alias("ticks"),
            F.min("close").alias("lowest"),
            F.max("close").alias("highest"),
        )
    )


def _with_baseline(slides: DataFrame, windows: Windows) -> DataFrame:
    """Add the mean close of the window ending at the slide's start; null if the window is empty."""
    lookback_minutes = windows.size_minutes
    lookback_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("minute")
        .rangeBetween(-lookback_minutes, -1)
    )
    return (
        assign_blocks_with_time_lookback(slides, "slide", lookback_minutes)
        .withColumn("minute", period_number("slide"))
        .withColumn(
            "baseline",
            F.sum("total").over(lookback_window) / F.sum("ticks").over(lookback_window),
        )
        .filter(in_own_block("slide"))
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap of over ten minutes in a symbol's ticks, whether closed or ongoing."""
    return replay_query(spark, data_dir, build_history_log("symbol"), silence_job)


def stream_price_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded ticks that deviate from their symbol's recent mean by over one percent."""
    return replay_query(
        spark, data_dir, build_history_log("tick_id", "symbol", "close"), deviation_job
    )
