"""Test the CLI, mocking the broker with files that have the Kafka source's columns."""

import os
import time
from datetime import UTC

import pyarrow.parquet as pq
import pytest

from tests.build import (
    make_arrow_table,
    at,
    payload,
    make_tick_record,
    make_tick,
    write_tables,
)
from tests.compare import sorted_rows
from tickwin import cli
from tickwin.catalog import QUERIES
from tickwin.session import DEFAULT_CONFIG, derive_session
from tickwin.sinks.versioned import VersionedTable
from tickwin.sources.broker import to_topic_records, build_kafka_options

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@pytest.fixture
def run(spark, monkeypatch):
    """Return a command runner that uses the CLI's config without modifying the shared session."""
    monkeypatch.setattr(
        cli, "build_session", lambda _: derive_session(spark, DEFAULT_CONFIG)
    )
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """Mock a broker containing one tick and return its servers, topic and consumer group."""
    value = payload("A", 1, 55.0, open=53.0).encode()
    kafka_records = [(None, value, "ticks", 0, 7, at(1).replace(tzinfo=UTC))]
    spark.createDataFrame(kafka_records, KAFKA_SCHEMA).write.parquet(
        str(tmp_path / "broker")
    )

    def mock_read_broker(session, *subscription, **options):
        assert subscription == ("host:9092", "ticks", "desk")
        assert build_kafka_options(*subscription, **options)["minPartitions"] == "3"
        reader = session.readStream.schema(KAFKA_SCHEMA)
        return to_topic_records(reader.parquet(str(tmp_path / "broker")))

    monkeypatch.setattr(cli, "read_broker", mock_read_broker)
    return "host:9092", "ticks", "desk"


def read_stored_rows(spark, path, *columns) -> list[tuple]:
    return sorted_rows(VersionedTable(str(path)).read(spark).select(*columns))


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["host:9092"],
        ["host:9092", "ticks"],
        ["host:9092", " ", "desk"],
        ["", "ticks", "desk"],
    ],
)
def test_report_requires_servers_topic_and_group(arguments, monkeypatch):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        cli.main(["report", *arguments])


def test_new_consumer_starts_at_latest_offsets():
    assert build_kafka_options("a:9092,b:9092", "ticks", "desk") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "ticks",
        "kafka.group.id": "desk",
        "startingOffsets": "latest",
    }
    with pytest.raises(ValueError, match="servers, group"):
        build_kafka_options("", "ticks", None)


def test_kafka_options_set_min_partitions_and_max_offsets_per_trigger():
    options = build_kafka_options(
        "a:9092", "ticks", "desk", min_partitions=64, max_batch_records=900
    )
    assert (options["minPartitions"], options["maxOffsetsPerTrigger"]) == ("64", "900")


def test_report_reads_from_broker(run, broker, capsys):
    options = ["--once", "--clock", "broker", "--slides-from-start"]
    run("report", *broker, *options, "--analyses", "top_profit:10:10")
    lines = sorted(capsys.readouterr().out.splitlines())
    assert (
        lines[0]
        == "Stock with highest profit in last interval is A with a profit of 2.0"
    )
    assert len(lines) == 2 and lines[1].startswith("StockInfo{symbol='A'")


def test_stream_and_handover_read_from_broker(run, spark, broker, tmp_path):
    run("stream", "latest-quotes", *broker, tmp_path / "quotes", "--once")
    assert read_stored_rows(
        spark, tmp_path / "quotes/latest_quotes", "symbol", "close"
    ) == [("A", 55.0)]

    data_dir = write_tables(tmp_path, tick_history=[make_tick("A", 0, 5.0)])
    run("handover", *broker, data_dir, tmp_path / "averages", "--once")
    assert read_stored_rows(
        spark, tmp_path / "averages/moving_average", "avg_close"
    ) == [(6.0,), (6.0,)]


def test_replay_processes_stored_topic_records(run, spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        topic_records=[make_tick_record("A", 1, volume=-3.0), make_tick_record("B", 2)],
    )
    run("replay", "top-volume", data_dir, tmp_path / "out")
    leaders = spark.read.parquet(str(tmp_path / "out" / "top_volume")).drop("batch_id")
    assert sorted_rows(leaders) == [(at(0), "A", 3.0)]


def test_watch_processes_tick_history(run, spark, tmp_path):
    data_dir = write_tables(tmp_path, tick_history=[make_tick("A", 1, 10.0)])
    run("watch", "window-results", data_dir, tmp_path / "out", "--once")
    results = read_stored_rows(
        spark, tmp_path / "out/window_results", "window_start", "avg_close"
    )
    assert results == [(at(-5), 1.0), (at(0), 1.0)]


def test_watch_processes_files_with_old_modification_times(run, spark, tmp_path):
    history_dir = tmp_path / "tick_history.parquet"
    history_dir.mkdir()
    for days_old in (0, 30):
        path = history_dir / f"{days_old}.parquet"
        pq.write_table(make_arrow_table("tick_history", [make_tick("A", 1)]), path)
        os.utime(path, (0, time.time() - days_old * 86_400))
        run("watch", "window-results", tmp_path, tmp_path / "out", "--once")
    assert read_stored_rows(spark, tmp_path / "out/window_results", "tick_count") == [
        (2,),
        (2,),
    ]


def test_compact_backfill_and_merge_commands(run, spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tick_history=[make_tick("A", 1, 10.0), make_tick("A", 1, 20.0)]
    )
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "fix.jsonl").write_text(payload("A", 1, 30.0, volume=-2.0))

    run("compact", data_dir, output_dir)
    assert read_stored_rows(spark, output_dir / "compacted", "close", "versions") == [
        (20.0, 2)
    ]
    run("backfill", input_dir, output_dir)
    assert read_stored_rows(spark, output_dir / "top_volume", "metric") == [(2.0,)]
    run("merge", data_dir, input_dir, output_dir)
    assert read_stored_rows(spark, output_dir / "bars", "close", "outcome") == [
        (30.0, "updated")
    ]


def test_exported_history_can_be_loaded(run, spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tick_history=[make_tick("A", 1, 10.0), make_tick("é", 2, 1e-7)]
    )
    run("export", data_dir, tmp_path / "export")
    with pytest.raises(FileExistsError):
        run("export", data_dir, tmp_path / "export")
    run("load", tmp_path / "export" / "payloads", tmp_path / "out")
    loaded = spark.read.parquet(str(tmp_path / "out" / "ticks")).select(
        "symbol", "ts", "close"
    )
    assert sorted_rows(loaded) == [("A", at(1), 10.0), ("é", at(2), 1e-7)]


def test_queries_can_be_listed_and_written(run, spark, small_tables, tmp_path, capsys):
    run("list")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    run("query", "history_top_profit", small_tables, "--output", tmp_path / "out")
    actual = spark.read.parquet(str(tmp_path / "out"))
    assert sorted_rows(actual) == sorted_rows(
        QUERIES["history_top_profit"](spark, small_tables)
    )
