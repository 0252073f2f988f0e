"""Daily heavy-hitter symbols by volume, tracked with a fixed number of counters.

Uses the weighted Misra-Gries summary, merged batch by batch as in Agarwal et al., "Mergeable
Summaries" (PODS 2012). With k counters, a symbol's volume is never overestimated, and is
underestimated by at most 1 / (k + 1) of the day's volume, regardless of tick order.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from tickwin.functions.metrics import is_finite
from tickwin.functions.times import utc_date
from tickwin.sinks.versioned import VersionedTable
from tickwin.streaming.job import StreamJob, create_checkpointed_writer
from tickwin.streaming.replay import build_history_log, replay_query


def heavy_symbols_job(
    ticks: DataFrame, folder: str, min_share: float = 0.02, max_error: float = 0.0025
) -> StreamJob:
    """Track the symbols with at least ``min_share`` of the volume received on a UTC date.

    There are no false negatives, false positives are at most ``max_error`` below ``min_share``, and
    shares are accurate to within ``max_error``. For each date, the ``volume_counters`` table holds
    at most ``1 / max_error`` symbols, plus the exact total in a row with a null symbol.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and below the share looked for")
    num_counters = math.ceil(1 / max_error)
    counters_table = VersionedTable(
        f"{folder}/volume_counters",
        "received_date date, symbol string, volume double",
        part=col("received_date"),
    )
    volume = col("volume")
    is_total = col("symbol").isNull()
    date_window = Window.partitionBy("received_date")

    def merge_counters(existing_counters: DataFrame, batch: DataFrame) -> DataFrame:
        # The total row has rank 1, so this is the rank of the first symbol to be evicted.
        cutoff_rank = num_counters + 2
        rank = row_number().over(
            date_window.orderBy(is_total.desc(), volume.desc(), "symbol")
        )
        decrement = F.max(
            when(col("place") == cutoff_rank, volume).otherwise(0.0)
        ).over(date_window)
        return (
            existing_counters.unionByName(batch)
            .groupBy("received_date", "symbol")
            .agg(F.sum(volume).alias("volume"))
            .withColumn("place", rank)
            .filter(col("place") <= cutoff_rank)
            .withColumn("volume", when(is_total, volume).otherwise(volume - decrement))
            .filter(volume > 0)
            .drop("place")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        keys = ["received_date", "symbol"]
        batch_totals = batch.groupingSets([keys, keys[:1]], *keys).agg(
            F.sum(volume).alias("volume")
        )
        counters_table.upsert(batch_totals, merge_counters, batch_id)

    def read_heavy_hitters(spark: SparkSession) -> DataFrame:
        return (
            counters_table.read(spark)
            .withColumn("day_volume", F.max(when(is_total, volume)).over(date_window))
            .withColumn("share", volume / col("day_volume"))
            .filter(~is_total & (col("share") >= min_share - max_error))
            .select("received_date", "symbol", "share", "day_volume")
        )

    volumes = ticks.filter(col("symbol").isNotNull() & is_finite("volume")).select(
        utc_date("received_at").alias("received_date"),
        "symbol",
        F.abs(volume).alias("volume"),
    )
    writer = create_checkpointed_writer(
        volumes, folder, "volume_counters"
    ).foreachBatch(process_batch)
    return StreamJob(writer, read_heavy_hitters)


def approx_heavy_volume_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which symbols have at least two percent of each day's volume, in bounded space."""
    return replay_query(
        spark, data_dir, build_history_log("symbol", "volume"), heavy_symbols_job
    )
