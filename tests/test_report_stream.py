"""Tests for the streaming report jobs across micro-batches, restarts and crashes."""

import time
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.build import (
    StreamHarness,
    at,
    crash_before_commit,
    payload,
    make_record,
    make_tick_record,
    write_tables,
)
from tests.compare import sorted_rows
from tickwin.operators.windows import TUMBLING, Windows
from tickwin.sources.broker import with_heartbeat
from tickwin.streaming.intake import decode_job
from tickwin.streaming.replay import QUERY_BATCH_MINUTES
from tickwin.streaming.reports import (
    broker_wall_clock_report,
    live_market_report,
    live_tick_preview,
    preview_job,
    report_job,
)

# Synthetic record value that cannot be decoded as a payload.
MALFORMED_PAYLOAD = b"\xff not a tick"


def collect_metrics(report) -> list[tuple]:
    return sorted_rows(report.drop("message"))


def job_folder(report) -> Path:
    return Path(urlparse(report.inputFiles()[0]).path).parents[2]


def test_each_line_is_published_exactly_once_when_its_window_closes(spark, tmp_path):
    output_lines = []
    harness = StreamHarness(
        spark, tmp_path, "topic_records", partial(report_job, show=output_lines.append)
    )

    initial_report = harness.send(
        make_tick_record("A", 1, 10.0, open=8.0, volume=-5.0),
        make_record(MALFORMED_PAYLOAD, 2),
    )
    assert collect_metrics(initial_report) == []
    assert len(output_lines) == 1 and output_lines[0].startswith("StockInfo{symbol='A'")

    harness.send(
        make_tick_record("B", -600, 30.0, arrived=6, volume=3.0),
        make_tick_record("C", 10),
    )
    crash_before_commit(harness.folder)
    report = harness.send()
    assert collect_metrics(report) == [
        ("moving_average", at(-5), "A", 1.0),
        ("moving_average", at(0), "A", 1.0),
        ("moving_average", at(0), "B", 3.0),
        ("top_profit", at(-5), "A", 2.0),
        ("top_profit", at(0), "A", 2.0),
        ("top_volume", at(0), "B", 3.0),
    ]
    previews = spark.read.parquet(str(harness.folder / "preview")).collect()
    assert len(previews) == 3
    assert sorted(output_lines) == sorted(
        row.message for row in report.collect() + previews
    )


def test_heartbeat_closes_windows_when_topic_is_idle(spark, tmp_path):
    def build_live_job(records, job_dir):
        schedule = {"top_volume": TUMBLING}
        return report_job(
            with_heartbeat(records), job_dir, schedule, with_preview=False
        )

    harness = StreamHarness(spark, tmp_path, "topic_records", build_live_job)
    harness.put(make_tick_record("A", 1, volume=4.0))
    job = harness.job()
    deadline = time.monotonic() + 120
    with job.running("1 second") as queries:
        while not collect_metrics(job.result(spark)) and time.monotonic() < deadline:
            assert not any(query.awaitTermination(1) for query in queries)
    assert collect_metrics(job.result(spark)) == [("top_volume", at(0), "A", 4.0)]
    assert spark.streams.active == []


def test_wall_clock_report_windows_backlog_by_processing_time(spark, tmp_path):
    backlog = [
        make_tick_record("A", 0, 10.0, open=12.0, volume=-2.0),
        make_tick_record("A", 5000, 20.0, arrived=50, volume=3.0),
        make_tick_record(None, None, 40.0, arrived=70, open=39.0, volume=-9.0),
        make_record(MALFORMED_PAYLOAD, 80),
    ]
    before = datetime.now(UTC).replace(tzinfo=None)
    report = collect_metrics(
        broker_wall_clock_report(spark, write_tables(tmp_path, topic_records=backlog))
    )
    after = datetime.now(UTC).replace(tzinfo=None)

    assert all(
        before - timedelta(minutes=10) < start <= after for _, start, _, _ in report
    )
    assert [(analysis, symbol, metric) for analysis, _, symbol, metric in report] == [
        *[("moving_average", None, 4.0), ("moving_average", "A", 3.0)] * 2,
        *[("top_profit", None, 1.0)] * 2,
        ("top_volume", "A", 5.0),
    ]


def test_each_record_is_stored_or_quarantined_exactly_once(spark, tmp_path):
    records = [
        make_tick_record("A", 0),
        make_record(MALFORMED_PAYLOAD, 0),
        make_record(None, 1),
        make_tick_record("A", 0),
    ]
    offsets = [row["record_offset"] for row in records]
    harness = StreamHarness(spark, tmp_path, "topic_records", decode_job)
    harness.send(*records[:2])
    crash_before_commit(harness.folder)
    ticks = harness.send(*records[2:])

    assert sorted_rows(ticks.select("record_offset")) == [(offsets[0],), (offsets[3],)]
    quarantine = spark.read.parquet(str(harness.folder / "intake")).filter(
        "route = 'quarantine'"
    )
    assert sorted_rows(
        quarantine.select("record_offset", "reason", "record_value")
    ) == [
        (offsets[1], "not_json_object", MALFORMED_PAYLOAD),
        (offsets[2], "no_value", None),
    ]


def test_strict_job_fails_on_invalid_record_without_committing_batch(spark, tmp_path):
    def build_strict_job(records, job_dir):
        return decode_job(with_heartbeat(records), job_dir, strict=True)

    harness = StreamHarness(spark, tmp_path, "topic_records", build_strict_job)
    harness.send(make_tick_record("A", 0))
    with pytest.raises(StreamingQueryException, match="partition 4, offset 9000"):
        harness.send(
            make_tick_record("B", 1),
            make_record(MALFORMED_PAYLOAD, 1, partition=4, offset=9000),
        )
    assert sorted_rows(harness.job().result(spark).select("symbol")) == [("A",)]


def test_wall_clock_report_reads_long_log_in_multiple_batches(spark, tmp_path):
    records = [make_tick_record("A", minute, 10.0) for minute in (0, 500, 1000)]
    report = broker_wall_clock_report(
        spark, write_tables(tmp_path, topic_records=records)
    )
    assert (
        sum(
            row.metric for row in report.filter("analysis = 'moving_average'").collect()
        )
        == 6.0
    )
    ingested_ticks = spark.read.parquet(str(job_folder(report) / "intake")).filter(
        "route = 'ticks'"
    )
    assert ingested_ticks.select("arrived_at").distinct().count() == 3


def test_live_market_report_writes_window_before_ingestion_completes(spark, tmp_path):
    records = [
        make_tick_record("A", 0),
        *(make_tick_record("A", 30 + i * QUERY_BATCH_MINUTES) for i in range(4)),
    ]
    job_dir = job_folder(
        live_market_report(spark, write_tables(tmp_path, topic_records=records))
    )
    report_mtimes, intake_mtimes = (
        [file.stat().st_mtime_ns for file in job_dir.glob(f"{subdir}/*.parquet")]
        for subdir in ("report/*", "intake/route=ticks")
    )
    assert min(report_mtimes) < max(intake_mtimes)


def test_large_batch_is_shown_in_full_after_crash(spark, tmp_path):
    output_lines, crash_at = [], [3]

    def show(line: str) -> None:
        if len(output_lines) in crash_at:
            raise RuntimeError(f"stopped at line {crash_at.pop()}")
        output_lines.append(line)

    job = partial(
        report_job, schedule={"moving_average": TUMBLING}, with_preview=False, show=show
    )
    harness = StreamHarness(spark, tmp_path, "topic_records", job)
    with pytest.raises(StreamingQueryException, match="stopped at line 3"):
        harness.send(
            *[make_tick_record(f"S{n:04}", 0) for n in range(6_000)],
            make_tick_record("LATER", 10),
        )
    harness.send()
    assert output_lines[3:] == [
        f"Moving Average Closing price of S{n:04} is 0.1" for n in range(6_000)
    ]


def test_preview_limit_of_ten_per_minute_applies_across_batches(spark, tmp_path):
    output_lines = []
    harness = StreamHarness(
        spark, tmp_path, "topic_records", partial(preview_job, show=output_lines.append)
    )
    harness.send(*[make_tick_record(symbol, 0.1) for symbol in "ABCDEFG"])
    assert len(output_lines) == 7
    harness.send(
        *[make_tick_record(symbol, 0.8) for symbol in "HIJKLMN"],
        make_tick_record("Z", 1),
    )
    crash_before_commit(harness.folder)
    stored_rows = sorted_rows(harness.send(make_tick_record("O", 0.9)))
    assert [row[:2] for row in stored_rows] == [
        *((at(0), rank) for rank in range(1, 11)),
        (at(1), 1),
    ]
    assert [line.split("'")[1] for line in output_lines] == list("ABCDEFGHIJZ")


def test_live_tick_preview_prints_lines_to_stdout(spark, tmp_path, capsys):
    records = [
        make_record(payload("B", 0), 0, partition=1),
        make_tick_record("A", 0.5),
        make_tick_record("C", 300),
    ]
    stored_rows = sorted_rows(
        live_tick_preview(spark, write_tables(tmp_path, topic_records=records))
    )
    assert [row[-1].split("'")[1] for row in stored_rows] == list("ABC")
    assert capsys.readouterr().out.splitlines() == [row[-1] for row in stored_rows]


def test_each_analysis_has_its_own_window_slide_and_origin(spark, tmp_path):
    schedule = {
        "moving_average": Windows(4, 2, origin_minute=1),
        "top_profit": Windows(4, 4),
        "top_volume": Windows(6, 6, origin_minute=2),
    }
    job = partial(report_job, schedule=schedule, with_preview=False)
    ticks = (
        make_tick_record("A", 1, 8.0, open=5.0, volume=2.0),
        make_tick_record("B", 3, 4.0, volume=7.0),
        make_tick_record("Z", 20),
    )
    assert collect_metrics(
        StreamHarness(spark, tmp_path, "topic_records", job).send(*ticks)
    ) == [
        ("moving_average", at(-1), "A", 2.0),
        ("moving_average", at(1), "A", 2.0),
        ("moving_average", at(1), "B", 1.0),
        ("moving_average", at(3), "B", 1.0),
        ("top_profit", at(0), "A", 3.0),
        ("top_volume", at(-4), "A", 2.0),
        ("top_volume", at(2), "B", 7.0),
    ]
