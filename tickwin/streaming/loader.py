"""Incrementally load JSON Lines files from a folder, each exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, count_if, lit, when

from tickwin.functions.times import utc_date
from tickwin.operators.decode import filter_accepted, decode_payloads, reject_undated
from tickwin.operators.ticks import AMOUNTS
from tickwin.sinks.append import AppendTable
from tickwin.sources.lines import stream_lines
from tickwin.streaming.job import StreamJob, create_checkpointed_writer
from tickwin.workspace import cached

_BLANK = "blank"


def _select_accepted_ticks(judged: DataFrame) -> DataFrame:
    tick_date = utc_date("ts").alias("tick_date")
    return filter_accepted(judged).select(
        "file_name", "symbol", "ts", *AMOUNTS, tick_date
    )


def _select_quarantined_lines(judged: DataFrame) -> DataFrame:
    return judged.filter(col("reason") != _BLANK).select(
        "file_name", "reason", "line_text"
    )


def _build_load_report(judged: DataFrame) -> DataFrame:
    is_loaded = col("reason").isNull()
    return judged.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(col("reason") == _BLANK).alias("blank_count"),
        count_if(is_loaded).alias("loaded_count"),
        count_if(col("reason") != _BLANK).alias("rejected_count"),
        F.min(when(is_loaded, col("ts"))).alias("first_ts"),
        F.max(when(is_loaded, col("ts"))).alias("last_ts"),
    )


def build_load_job(lines_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that loads streamed lines into ``ticks``, ``quarantine`` and ``load_report``.

    Ticks require a parseable timestamp and are partitioned by its UTC date. Blank lines are only
    counted. The job's result is the load report, with one row per file.
    """
    is_blank = btrim("line_text", lit(" \t")) == ""
    validated_df = (
        reject_undated(decode_payloads(lines_df, "line_text"))
        .withColumn("reason", when(is_blank, _BLANK).otherwise(col("reason")))
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .drop("time_text", "well_formed")
    )
    report_table = AppendTable(
        f"{folder}/load_report", _build_load_report(validated_df).schema
    )
    outputs = [
        (
            _select_accepted_ticks,
            AppendTable(
                f"{folder}/ticks",
                _select_accepted_ticks(validated_df).schema,
                ("tick_date",),
            ),
        ),
        (
            _select_quarantined_lines,
            AppendTable(
                f"{folder}/quarantine", _select_quarantined_lines(validated_df).schema
            ),
        ),
        (_build_load_report, report_table),
    ]

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for transform, table in outputs:
                table.append(transform(batch_df), batch_id)

    def aggregate_report_by_file(spark: SparkSession) -> DataFrame:
        # A single file may be split across several batches.
        count_cols = [
            name for name in report_table.schema.names if name.endswith("_count")
        ]
        ts_bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
            "last_ts"
        )
        sums = [F.sum(name).alias(name) for name in count_cols]
        return report_table.read(spark).groupBy("file_name").agg(*sums, *ts_bounds)

    return StreamJob(
        create_checkpointed_writer(validated_df, folder, "load").foreachBatch(
            load_batch
        ),
        aggregate_report_by_file,
    )


def load_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load any new files and return the report for all files loaded so far."""
    job = build_load_job(stream_lines(spark, input_folder), output_folder)
    job.catch_up()
    return job.result(spark)
