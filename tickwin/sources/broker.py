"""Kafka streaming source. Requires Spark's ``spark-sql-kafka-0-10`` package.

Records use the schema of the stored log. A row with a null ``record_offset`` is a *heartbeat*: it
only signals that time has advanced to its ``arrived_at``. A watermark advances only on new rows, so
without heartbeats the last windows before an idle period would not be emitted until data resumes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

# The record columns that jobs read.
RECORD_COLUMNS = ("partition_id", "record_offset", "arrived_at", "record_value")


@dataclass(frozen=True)
class Consumer:
    """A consumer group on a topic."""

    group: str
    topic: str

    def commits(self, records: DataFrame) -> DataFrame:
        """Return the offsets to commit after consuming ``records``, as ``offset_commits`` rows."""
        consumer_cols = lit(self.group).alias("group_name"), lit(self.topic).alias(
            "topic"
        )
        return (
            records.filter(~is_heartbeat())
            .groupBy(*consumer_cols, "partition_id")
            .agg(
                (F.max("record_offset") + 1).alias("next_offset"),
                F.max("arrived_at").alias("committed_at"),
            )
        )


def build_kafka_options(
    servers: str,
    topic: str,
    group: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_batch_records: int | None = None,
) -> dict[str, str]:
    """Build the Kafka source options. ``starting_offsets`` applies only if no checkpoint exists.

    Each batch is read by at least ``min_partitions`` tasks, which splits a hot partition, and is
    capped at ``max_batch_records``, which spreads a backlog over several batches.
    """
    required = {"servers": servers, "topic": topic, "group": group}
    missing = [
        name for name, value in required.items() if not (value and value.strip())
    ]
    if missing:
        raise ValueError(f"cannot consume without: {', '.join(missing)}")
    if "," in topic:
        raise ValueError("a job consumes one topic")
    limits = {
        "minPartitions": min_partitions,
        "maxOffsetsPerTrigger": max_batch_records,
    }
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "kafka.group.id": group,
        "startingOffsets": starting_offsets,
        **{name: str(limit) for name, limit in limits.items() if limit},
    }


def read_broker(
    spark: SparkSession, servers: str, topic: str, group: str, **settings
) -> DataFrame:
    """Stream a topic using ``build_kafka_options``. ``arrived_at`` is the broker timestamp."""
    options = build_kafka_options(servers, topic, group, **settings)
    return to_topic_records(spark.readStream.format("kafka").options(**options).load())


def to_topic_records(kafka_records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match the stored log's schema."""
    return kafka_records.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )


def is_heartbeat() -> Column:
    """Return a predicate matching heartbeat rows, which carry only a timestamp."""
    return col("record_offset").isNull()


def with_heartbeat(records: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add a heartbeat to every micro-batch, at ``timestamp`` or by default the wall-clock time."""
    rate_source = records.sparkSession.readStream.format("rate-micro-batch")
    rate_source = rate_source.options(rowsPerBatch=1, numPartitions=1).load()
    heartbeats = rate_source.select(
        (current_timestamp() if timestamp is None else timestamp).alias("arrived_at")
    )
    return records.unionByName(heartbeats, allowMissingColumns=True)


def with_fetch_time(records: DataFrame) -> DataFrame:
    """Set each record's ``arrived_at`` to the processing time of its micro-batch.

    Spark saves that timestamp in the checkpoint, so a retried batch gets the same value.
    """
    fetched_at = when(is_heartbeat(), col("arrived_at")).otherwise(current_timestamp())
    return records.withColumn("arrived_at", fetched_at)
