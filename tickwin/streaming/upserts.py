"""Streaming jobs that maintain tables with upserts.

These jobs accept arbitrarily late ticks, so no watermark could evict their state. The target table
holds the state instead: each batch is aggregated and merged into the affected partitions. The batch
ID determines the table version, so reprocessing a batch is idempotent.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickwin.functions.metrics import average_close, profit
from tickwin.functions.times import MINUTES_PER_HOUR, period_number, shift_time
from tickwin.operators.decode import (
    TOLERANCE_MINUTES,
    filter_accepted,
    decode_payloads,
    reject_untimely,
)
from tickwin.operators.ticks import (
    AMOUNTS,
    ARRIVAL_ORDER,
    BAR_KEY,
    filter_finite_ticks,
    get_latest_per_key,
    filter_positive_price_ticks,
)
from tickwin.operators.windows import (
    SLIDING,
    Windows,
    aggregate_windows,
    compute_window_totals,
)
from tickwin.sinks.versioned import VersionedTable
from tickwin.sources.tables import read_tick_history
from tickwin.streaming.job import StreamJob, create_checkpointed_writer
from tickwin.streaming.replay import build_history_log, replay_query, build_topic_log
from tickwin.workspace import stored_copy

_WINDOW_KEY = ("window_start", "symbol")
_QUOTE_ORDER = ("ts", *ARRIVAL_ORDER)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def window_upsert_job(
    ticks: DataFrame,
    folder: str,
    windows: Windows = SLIDING,
    part_minutes: int = MINUTES_PER_HOUR,
) -> StreamJob:
    """Upsert each symbol's metrics per event-time window into the ``window_results`` table.

    ``ticks`` is a stream of historical ticks. The table stores the sums alongside their derived
    metrics and is partitioned into ``part_minutes`` intervals, so a late tick rewrites only the
    partitions it affects.
    """

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        last_received_at = F.max("received_at").alias("last_received_at")
        return compute_window_totals(
            filter_positive_price_ticks(batch_df), windows, last_received_at
        )

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        sums = _sum_columns("tick_count", "sum_close", "sum_change", "abs_volume")
        return (
            totals_df.groupBy(*_WINDOW_KEY)
            .agg(*sums, F.max("last_received_at").alias("last_received_at"))
            .withColumns(
                {"avg_close": average_close(windows.size_minutes), "profit": profit()}
            )
        )

    partition_expr = period_number("window_start", part_minutes)
    table = VersionedTable(
        f"{folder}/window_results",
        merge_totals(compute_totals(ticks)).schema,
        partition_expr,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            compute_totals(batch_df),
            lambda old, new: merge_totals(old.unionByName(new, True)),
            batch_id,
        )

    result_cols = (
        "tick_count",
        "avg_close",
        "profit",
        "abs_volume",
        "last_received_at",
    )
    return StreamJob(
        create_checkpointed_writer(ticks, folder, "window_results").foreachBatch(
            upsert_batch
        ),
        lambda spark: table.read(spark).select(*_WINDOW_KEY, *result_cols),
    )


def latest_quotes_job(
    records: DataFrame, folder: str, tolerance_minutes: int = TOLERANCE_MINUTES
) -> StreamJob:
    """Upsert each symbol's latest bar and tick count into the ``latest_quotes`` table.

    A revision replaces the original bar, and a late tick never overwrites a newer quote. Ticks too
    far in the future are dropped, since one skewed clock could otherwise freeze a symbol's quote
    for hours. The table is unpartitioned because nearly every symbol trades in every batch.
    """
    ticks = (
        filter_finite_ticks(filter_accepted(decode_payloads(records)))
        .filter(col("ts") <= shift_time("arrived_at", tolerance_minutes))
        .select(
            "symbol", *_QUOTE_ORDER, *AMOUNTS, lit(1).cast("long").alias("tick_count")
        )
    )
    table = VersionedTable(f"{folder}/latest_quotes", ticks.schema)

    def merge_latest_quotes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        quote_cols = (*_QUOTE_ORDER, *AMOUNTS)
        combined_df = existing_df.unionByName(updates_df)
        return get_latest_per_key(
            combined_df,
            ("symbol",),
            _QUOTE_ORDER,
            quote_cols,
            *_sum_columns("tick_count"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, merge_latest_quotes, batch_id)

    return StreamJob(
        create_checkpointed_writer(ticks, folder, "latest_quotes").foreachBatch(
            upsert_batch
        ),
        lambda spark: table.read(spark).drop("partition_id", "record_offset"),
    )


def handover_job(
    records: DataFrame,
    folder: str,
    history: DataFrame,
    windows: Windows = SLIDING,
    part_minutes: int = MINUTES_PER_HOUR,
    tolerance_minutes: int = TOLERANCE_MINUTES,
) -> StreamJob:
    """Backfill ``moving_average`` from ``history`` immediately, then update it from the topic.

    The backfill is version 0 of the table, so a restart does not repeat it. A live tick is skipped
    if its symbol and event time already exist in the history. Those keys are written once to
    ``recorded_bars``, partitioned by hour. Each batch reads only the matching partitions, so none
    are read once the stream is past the overlap.
    """
    history = filter_finite_ticks(history)
    measure_cols = ("history_ticks", "live_ticks", "sum_close")
    avg_close = average_close(windows.size_minutes)

    def compute_totals(df: DataFrame) -> DataFrame:
        return aggregate_windows(df, windows, *_sum_columns(*measure_cols)).withColumn(
            "avg_close", avg_close
        )

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        merged_df = (
            existing_df.unionByName(updates_df)
            .groupBy(*_WINDOW_KEY)
            .agg(*_sum_columns(*measure_cols))
        )
        return merged_df.withColumn("avg_close", avg_close)

    history_totals_df = compute_totals(
        history.selectExpr(
            *BAR_KEY, "1 AS history_ticks", "0 AS live_ticks", "close AS sum_close"
        )
    )
    partition_expr = period_number("window_start", part_minutes)
    table = VersionedTable(
        f"{folder}/moving_average", history_totals_df.schema, partition_expr
    )
    table.write(history_totals_df, version=0)
    keys_df = history.select(*BAR_KEY).distinct()
    hour_partition = period_number("ts", MINUTES_PER_HOUR)
    recorded_bars = VersionedTable(
        f"{folder}/recorded_bars", keys_df.schema, hour_partition
    )
    recorded_bars.write(keys_df, version=0)

    live_measures = (
        lit(0).alias("history_ticks"),
        count("*").alias("live_ticks"),
        F.sum("close").alias("sum_close"),
    )
    window_start = windows.of("ts")["start"].alias("window_start")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_copy(
            batch_df.groupBy(*BAR_KEY).agg(*live_measures), folder
        ) as bars_df:
            new_bars_df = bars_df.join(
                recorded_bars.read_parts(bars_df), list(BAR_KEY), "left_anti"
            )
            table.upsert(
                compute_totals(new_bars_df),
                merge_totals,
                batch_id + 1,
                reach=bars_df.select(window_start),
            )

    validated_df = reject_untimely(decode_payloads(records), tolerance_minutes)
    live_df = filter_finite_ticks(filter_accepted(validated_df)).select(
        *BAR_KEY, "close"
    )
    return StreamJob(
        create_checkpointed_writer(live_df, folder, "moving_average").foreachBatch(
            upsert_batch
        ),
        lambda spark: table.read(spark).drop("sum_close"),
    )


def stream_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-symbol window results for the tick history, including arbitrarily late ticks."""
    log = build_history_log("symbol", "ts", "open", "close", "volume")
    return replay_query(spark, data_dir, log, window_upsert_job)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar for each symbol on the live topic."""
    return replay_query(spark, data_dir, build_topic_log(), latest_quotes_job)


def history_to_live_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages across the history and the live topic, counting the overlap once."""
    build_job = partial(handover_job, history=read_tick_history(spark, data_dir))
    return replay_query(spark, data_dir, build_topic_log(), build_job)
