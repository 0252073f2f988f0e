"""Readers for the stored tables. Table NAME is the Parquet file or directory ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tickwin.workspace import SharedPath

LIVE_TOPIC = "ticks.live"

SCHEMAS = {
    "tick_history": (
        "tick_id bigint, symbol string, ts timestamp, "
        "price_data struct<close:double, high:double, open:double, low:double, volume:double>, "
        "received_at timestamp"
    ),
    "topic_records": (
        "topic string, partition_id bigint, record_offset bigint, arrived_at timestamp, "
        "record_key binary, record_value binary"
    ),
    "replay_lines": "file_name string, line_no bigint, line_text string",
    "offset_commits": (
        "group_name string, topic string, partition_id bigint, next_offset bigint, "
        "committed_at timestamp"
    ),
    "app_runs": (
        "run_id bigint, topic string, group_name string, started_at timestamp, stopped_at timestamp"
    ),
}


def _path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a stored table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(_path(data_dir, table_name))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of age.

    By default, Spark skips files more than a week older than the latest one.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a stored table's existing files, followed by any files added later."""
    path = _path(data_dir, table_name)
    if not SharedPath(spark, path).is_folder():
        # The file stream source rejects a path to a single file but accepts a glob matching it.
        path = f"{data_dir}/{{{table_name}}}.parquet"
    return create_file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(path)


def with_amounts(history: DataFrame) -> DataFrame:
    """Add the OHLCV fields of ``price_data`` to ``tick_history`` rows as top-level columns."""
    return history.select("*", "price_data.*")


def read_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ticks stored by the recorder, without validation."""
    return with_amounts(read_table(spark, data_dir, "tick_history"))


def stream_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw ticks in ``tick_history`` as the recorder appends files."""
    return with_amounts(stream_table(spark, data_dir, "tick_history"))


def read_topic_records(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Read the broker's retained log, optionally filtered to one topic."""
    records = read_table(spark, data_dir, "topic_records")
    return records if topic is None else records.filter(col("topic") == topic)


def read_replay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the feed's backfill files."""
    return read_table(spark, data_dir, "replay_lines")


def read_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offsets committed by consumer groups."""
    return read_table(spark, data_dir, "offset_commits")


def read_app_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the start and stop times of the reporting application's runs."""
    return read_table(spark, data_dir, "app_runs")
