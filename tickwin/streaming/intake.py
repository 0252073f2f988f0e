"""Ingestion stage of the topic jobs: read and decode each record once, and persist the result.

The ``intake`` Parquet table is partitioned by ``route`` into ``ticks``, ``quarantine`` and
``pulses`` (heartbeats). Spark's file sink commits all three atomically and exactly once, so each
record lands in exactly one partition. Any number of downstream queries can stream from the table
without rereading from the broker or parsing JSON again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickwin.operators.decode import (
    DECODED_COLUMNS,
    decode_payloads,
    fail_on_rejects,
    reject_unknown_fields,
    reject_untimely,
)
from tickwin.sources.broker import RECORD_COLUMNS, is_heartbeat
from tickwin.sources.tables import stream_table
from tickwin.streaming.job import StreamJob, create_checkpointed_writer
from tickwin.streaming.replay import JobBuilder, build_topic_log
from tickwin.workspace import SharedPath, make_unique_path

POSITION_COLUMNS = ("partition_id", "record_offset", "arrived_at")


class Intake:
    """The streaming writer and the readers for a job's ``intake`` table.

    With ``tolerance_minutes``, ticks are also quarantined if their event time is missing or differs
    from their arrival time by more than the tolerance. With ``strict``, a record that would be
    quarantined or has an unknown field fails the job instead, reporting its partition and offset.
    """

    def __init__(
        self,
        records: DataFrame,
        folder: str,
        tolerance_minutes: int | None = None,
        strict: bool = False,
    ):
        decoded = decode_payloads(records.select(*RECORD_COLUMNS))
        if strict:
            decoded = reject_unknown_fields(decoded)
        if tolerance_minutes is not None:
            decoded = reject_untimely(decoded, tolerance_minutes)
        decoded = decoded.withColumn("reason", when(~is_heartbeat(), col("reason")))
        if strict:
            decoded = fail_on_rejects(decoded)

        is_rejected = col("reason").isNotNull()
        route = (
            when(is_heartbeat(), "pulses")
            .when(is_rejected, "quarantine")
            .otherwise("ticks")
        )
        routed = decoded.withColumns(
            {
                "ts": when(is_heartbeat(), col("arrived_at")).otherwise(col("ts")),
                "record_value": when(is_rejected, col("record_value")),
                "route": route,
            }
        )
        self._spark = records.sparkSession
        self._path = f"{folder}/intake"
        self._schema = routed.schema
        self._tolerance_minutes = tolerance_minutes
        self.writer = (
            create_checkpointed_writer(routed, folder, "intake")
            .format("parquet")
            .partitionBy("route")
            .option("path", self._path)
        )

    def follow(self) -> DataFrame:
        """Stream all ingested rows. Each ingested batch is delivered in full and in order."""
        SharedPath(self._spark, self._path).make_folder()
        return self._spark.readStream.schema(self._schema).parquet(self._path)

    def ticks_by_arrival(self, grace_seconds: int = 0) -> DataFrame:
        """Stream ticks and heartbeats, watermarked on ``arrived_at``.

        The OHLCV columns are null for heartbeats.
        """
        return self._ticks_and_pulses().withWatermark(
            "arrived_at", f"{grace_seconds} seconds"
        )

    def ticks_by_own_time(self) -> DataFrame:
        """Stream ticks and heartbeats with a watermark on ``ts`` that drops no accepted tick.

        One tick's event time may lead arrival time by the full tolerance and the next may lag by as
        much, so the watermark delay is twice the tolerance, plus one minute for broker clock skew.
        """
        if self._tolerance_minutes is None:
            raise ValueError("going by the ticks' own time needs a tolerance")
        delay_minutes = 2 * self._tolerance_minutes + 1
        return self._ticks_and_pulses().withWatermark("ts", f"{delay_minutes} minutes")

    def read_ticks(self, spark: SparkSession) -> DataFrame:
        """Read the decoded ticks ingested so far, with their log positions."""
        return self._read(spark, "ticks").select(*POSITION_COLUMNS, *DECODED_COLUMNS)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Read the records quarantined so far, with their raw payloads and rejection reasons."""
        return self._read(spark, "quarantine").select(
            *POSITION_COLUMNS, "reason", "record_value"
        )

    def _ticks_and_pulses(self) -> DataFrame:
        return self.follow().filter(col("route") != "quarantine")

    def _read(self, spark: SparkSession, route: str) -> DataFrame:
        return (
            spark.read.schema(self._schema)
            .parquet(self._path)
            .filter(col("route") == route)
        )


def decode_job(records: DataFrame, folder: str, strict: bool = False) -> StreamJob:
    """Build a topic ingestion job whose result is the table of decoded ticks."""
    intake = Intake(records, folder, strict=strict)
    return StreamJob(intake.writer, intake.read_ticks)


def quarantine_job(records: DataFrame, folder: str) -> StreamJob:
    """Build a topic ingestion job whose result is the table of rejected records."""
    intake = Intake(records, folder)
    return StreamJob(intake.writer, intake.read_quarantine)


def _run_intake(spark: SparkSession, data_dir: str, build_job: JobBuilder) -> DataFrame:
    """Ingest the stored log. Ingestion is stateless, so a log of any size is streamed in place."""
    records = build_topic_log().select(stream_table(spark, data_dir, "topic_records"))
    job = build_job(records, make_unique_path(spark, "intake"))
    job.catch_up()
    return job.result(spark)


def decode_topic_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the live topic's valid records into a typed tick table."""
    return _run_intake(spark, data_dir, decode_job)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live topic's invalid records with their rejection reasons and raw payloads."""
    return _run_intake(spark, data_dir, quarantine_job)
