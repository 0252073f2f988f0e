"""Builders for small test inputs. Times are given in minutes relative to ``MIDNIGHT``."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickwin.sources.tables import SCHEMAS, with_amounts

MIDNIGHT = datetime(2025, 3, 9)

_TIME = pa.timestamp("us", "UTC")
_TEXT, _NUMBER = pa.string(), pa.int64()
_BAR = pa.struct(
    [(name, pa.float64()) for name in ("close", "high", "open", "low", "volume")]
)
COLUMNS = {
    "tick_history": dict(
        tick_id=_NUMBER, symbol=_TEXT, ts=_TIME, price_data=_BAR, received_at=_TIME
    ),
    "topic_records": dict(
        topic=_TEXT,
        partition_id=_NUMBER,
        record_offset=_NUMBER,
        arrived_at=_TIME,
        record_key=pa.binary(),
        record_value=pa.binary(),
    ),
    "replay_lines": dict(file_name=_TEXT, line_no=_NUMBER, line_text=_TEXT),
    "offset_commits": dict(
        group_name=_TEXT,
        topic=_TEXT,
        partition_id=_NUMBER,
        next_offset=_NUMBER,
        committed_at=_TIME,
    ),
    "app_runs": dict(
        run_id=_NUMBER,
        topic=_TEXT,
        group_name=_TEXT,
        started_at=_TIME,
        stopped_at=_TIME,
    ),
}

_ids = count(1)


def at(minutes: float | None) -> datetime | None:
    """Convert a minute offset from ``MIDNIGHT`` to a naive UTC datetime."""
    return None if minutes is None else MIDNIGHT + timedelta(minutes=minutes)


def make_bar(close=1.0, **ohlcv) -> dict:
    return {
        "close": close,
        "high": close,
        "open": close,
        "low": close,
        "volume": 1.0,
    } | ohlcv


def make_tick(symbol, minute, close=1.0, received=None, tick_id=None, **ohlcv) -> dict:
    """Build a ``tick_history`` row. The receive time defaults to the event time."""
    return {
        "tick_id": tick_id or next(_ids),
        "symbol": symbol,
        "ts": at(minute),
        "price_data": make_bar(close, **ohlcv),
        "received_at": at(minute if received is None else received),
    }


def payload(symbol, minute, close=1.0, **ohlcv) -> str:
    ts = None if minute is None else at(minute).replace(tzinfo=UTC).isoformat()
    return json.dumps(
        {"symbol": symbol, "timestamp": ts, "priceData": make_bar(close, **ohlcv)}
    )


def make_record(
    value, arrived, partition=0, offset=None, topic="ticks.live", key=None
) -> dict:
    """Build a ``topic_records`` row. By default, offsets increase in call order."""
    return {
        "topic": topic,
        "partition_id": partition,
        "record_offset": offset or next(_ids),
        "arrived_at": at(arrived),
        "record_key": key,
        "record_value": value.encode() if isinstance(value, str) else value,
    }


def make_tick_record(symbol, minute, close=1.0, arrived=None, **ohlcv) -> dict:
    """Build a topic record with a tick payload. The arrival time defaults to the event time."""
    return make_record(
        payload(symbol, minute, close, **ohlcv), minute if arrived is None else arrived
    )


def make_file_lines(file_name: str, *lines: str) -> list[dict]:
    return [
        dict(file_name=file_name, line_no=n, line_text=line)
        for n, line in enumerate(lines, 1)
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(COLUMNS[table_name]))


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the same schema that the table's reader returns."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows))
    return with_amounts(df) if table_name == "tick_history" else df


def make_ticks_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_table_df(spark, "tick_history", list(rows))


def make_records_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_table_df(spark, "topic_records", list(rows))


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class StreamHarness:
    """Runs a streaming job one batch at a time, restarting from the checkpoint for each batch."""

    def __init__(self, spark: SparkSession, root: Path, table: str, build_job):
        self.spark = spark
        self.table = table
        self.build = build_job
        self.inbox = root / "inbox"
        self.folder = root / "job"
        self.inbox.mkdir()

    def job(self):
        stream_df = self.spark.readStream.schema(SCHEMAS[self.table]).parquet(
            str(self.inbox)
        )
        if self.table == "tick_history":
            stream_df = with_amounts(stream_df)
        return self.build(stream_df, str(self.folder))

    def put(self, *rows: dict) -> None:
        staging_path = self.inbox / "_writing"
        pq.write_table(make_arrow_table(self.table, list(rows)), staging_path)
        staging_path.rename(self.inbox / f"{next(_ids)}.parquet")

    def send(self, *rows: dict) -> DataFrame:
        """Run the job until it has processed these rows, and return its result table."""
        if rows:
            self.put(*rows)
        job = self.job()
        job.catch_up()
        return job.result(self.spark)


def crash_before_commit(job_dir: Path) -> None:
    """Simulate each query crashing after writing its last batch but before committing it."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in [
            commits_dir / str(batch_id),
            *commits_dir.glob(f"{batch_id}.*"),
            *commits_dir.glob(f".{batch_id}.*"),
        ]:
            file.unlink()
