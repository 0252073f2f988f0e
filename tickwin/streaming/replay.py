"""Replay a stored log through a streaming job, to rebuild its tables or test it on past data.

The log is staged in one partition per span of arrival time. The job's queries start once, on an
empty source folder, and the spans are moved into it one at a time. This bounds the job's state
regardless of log size. A span defaults to one minute, as in a live run; its length does not affect
any job's result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickwin.functions.times import MINUTES_PER_HOUR, period_number
from tickwin.session import derive_session
from tickwin.sources.broker import RECORD_COLUMNS
from tickwin.sources.tables import (
    LIVE_TOPIC,
    create_file_stream_reader,
    read_table,
    with_amounts,
)
from tickwin.streaming.job import StreamJob
from tickwin.workspace import SharedPath, make_unique_path, write_atomically

JobBuilder = Callable[[DataFrame, str], StreamJob]

# Each micro-batch has about a second of fixed overhead, so the built-in queries use long spans.
QUERY_BATCH_MINUTES = 4 * MINUTES_PER_HOUR

# Each file is read by one task, so split long spans into many files to decode them in parallel.
_ROWS_PER_FILE = 25_000

_MAX_TIMESTAMP = "9999-01-01T00:00:00Z"
_END_SPAN_SENTINEL = 1 << 62
_IMMEDIATE_TRIGGER = "0 seconds"

_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With an isolated class loader, every query would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The next span follows immediately, and its batch emits the windows the previous one closed.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # The source polls many times a second, so file listing must not launch a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000000",
    # Spark regenerates the plan description after every stage, which is slow in verbose modes.
    "spark.sql.ui.explainMode": "simple",
}


@dataclass(frozen=True)
class StoredLog:
    """A replayable table, with a function that selects its records and its arrival time column.

    If ``end`` is set, trailing heartbeats (see ``sources.broker``) advance the stream to that time.
    """

    table: str
    select: Callable[[DataFrame], DataFrame]
    arrival: str
    end: Column | None = None


def build_topic_log(topic: str = LIVE_TOPIC) -> StoredLog:
    """Build a log of a topic's retained records in broker format. Its end closes all windows."""

    def select_records(records_df: DataFrame) -> DataFrame:
        return records_df.filter(col("topic") == topic).select(*RECORD_COLUMNS)

    return StoredLog(
        "topic_records",
        select_records,
        "arrived_at",
        lit(_MAX_TIMESTAMP).cast("timestamp"),
    )


def build_history_log(*columns: str) -> StoredLog:
    """Build a log of historical ticks in order of receipt, with all columns by default."""

    def select_ticks(history_df: DataFrame) -> DataFrame:
        ticks_df = with_amounts(history_df)
        return ticks_df.select("received_at", *columns) if columns else ticks_df

    return StoredLog("tick_history", select_ticks, "received_at")


def replay(
    spark: SparkSession,
    data_dir: str,
    log: StoredLog,
    build_job: JobBuilder,
    folder: str,
    batch_minutes: int = 1,
) -> DataFrame:
    """Replay a log in arrival order through ``build_job(stream_df, folder)`` and return the result.

    An interrupted replay resumes when called again with the same arguments. A completed replay has
    closed its windows permanently, so a live job needs a separate folder.
    """
    session = derive_session(spark, _SETTINGS)
    log_df = log.select(read_table(spark, data_dir, log.table))
    staging_dir = f"{folder}/replay/waiting"
    source_dir = f"{folder}/replay/sent"
    is_first_run = not SharedPath(spark, staging_dir).exists()
    if is_first_run:
        staged_df = _partition_by_span(log_df, log, batch_minutes)
        write_atomically(
            staged_df, staging_dir, ("span",), maxRecordsPerFile=_ROWS_PER_FILE
        )
    names = SharedPath(spark, staging_dir).names()
    spans = sorted(
        int(name.removeprefix("span=")) for name in names if name.startswith("span=")
    )
    target_paths = {span: SharedPath(spark, f"{source_dir}/{span}") for span in spans}

    SharedPath(spark, source_dir).make_folder()
    reader = (
        create_file_stream_reader(session)
        .schema(log_df.schema)
        .option("recursiveFileLookup", True)
    )
    job = build_job(reader.parquet(source_dir), folder)
    with job.running(_IMMEDIATE_TRIGGER, _IMMEDIATE_TRIGGER) as queries:
        for span, target in target_paths.items():
            SharedPath(spark, f"{staging_dir}/span={span}").move_to(target)
            # Downstream queries finish the previous span while the source query ingests this one.
            for query in reversed(queries):
                query.processAllAvailable()
        for query in queries:
            query.processAllAvailable()
    # Clean up last, since deleting a folder while the source is listing it can fail the query.
    if is_first_run:
        for target in target_paths.values():
            target.remove()
    return job.result(spark)


def replay_query(
    spark: SparkSession, data_dir: str, log: StoredLog, build_job: JobBuilder
) -> DataFrame:
    """Replay a log in spans of ``QUERY_BATCH_MINUTES`` into a new folder under the shared root."""
    return replay(
        spark,
        data_dir,
        log,
        build_job,
        make_unique_path(spark, "stream"),
        QUERY_BATCH_MINUTES,
    )


def _partition_by_span(df: DataFrame, log: StoredLog, span_minutes: int) -> DataFrame:
    spans_df = df.withColumn("span", period_number(log.arrival, span_minutes))
    if log.end is not None:
        # The first heartbeat closes the last windows; the second triggers the batch that emits them.
        end_spans_df = df.sparkSession.range(
            _END_SPAN_SENTINEL, _END_SPAN_SENTINEL + 2, 1, 1
        )
        heartbeats_df = end_spans_df.select(
            log.end.alias(log.arrival), col("id").alias("span")
        )
        spans_df = spans_df.unionByName(heartbeats_df, allowMissingColumns=True)
    return spans_df.hint("rebalance", "span")
