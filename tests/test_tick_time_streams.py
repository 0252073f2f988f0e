"""Tests for event-time streams: late data, restarts and state retention."""

from tests.build import (
    StreamHarness,
    at,
    crash_before_commit,
    payload,
    make_record,
    make_tick_record,
)
from tests.compare import sorted_rows
from tickwin.streaming.tick_time import dedup_job, moving_average_job


def read_state_store(harness: StreamHarness, query_name: str):
    return harness.spark.read.format("statestore").load(
        str(harness.folder / "checkpoints" / query_name)
    )


def test_clock_skew_does_not_drop_tick_within_allowed_lateness(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "topic_records", moving_average_job)
    harness.send(
        make_tick_record("FAST", 29.9, arrived=19.9),
        make_tick_record("BROKEN", 330, arrived=19.9),
    )
    harness.send(
        make_tick_record("A", 9.8, 1000.0, arrived=19.9),
        make_tick_record("A", None, arrived=19.9),
    )
    harness.send(
        make_tick_record("A", 9.9, 10.0, arrived=19.9), make_tick_record("LATER", 40)
    )
    crash_before_commit(harness.folder)

    assert sorted_rows(harness.send()) == [(at(0), "A", 1, 1.0), (at(5), "A", 1, 1.0)]
    quarantined_df = spark.read.parquet(str(harness.folder / "intake")).filter(
        "route = 'quarantine'"
    )
    assert sorted_rows(quarantined_df.select("reason")) == [
        ("no_time",),
        ("too_early",),
        ("too_late",),
    ]
    state_symbols_df = (
        read_state_store(harness, "moving_average").select("key.symbol").distinct()
    )
    assert sorted_rows(state_symbols_df) == [("FAST",), ("LATER",)]


def test_deduplicates_across_restart_and_evicts_expired_state(spark, tmp_path):
    original = payload("A", 0, 2.0)
    revision = payload("A", 0, 3.0)
    reformatted = (
        '{"priceData": {"volume": "1", "open": 2e0, "close": 2, "high": 9},'
        ' "timestamp": "2025-03-09 01:00:00+01:00", "symbol": "A"}'
    )
    harness = StreamHarness(spark, tmp_path, "topic_records", dedup_job)
    harness.send(
        make_record(original, 1, partition=2), make_record(original, 1, partition=1)
    )
    deduped_df = harness.send(
        make_record(reformatted, 10),
        make_record(revision, 10),
        make_tick_record("LATER", 60),
    )

    columns = ("partition_id", "arrived_at", "close")
    assert sorted_rows(deduped_df.select(*columns)) == [
        (0, at(10), 3.0),
        (1, at(1), 2.0),
    ]
    assert sorted_rows(
        read_state_store(harness, "distinct_ticks").select("key.symbol")
    ) == [("LATER",)]


def test_deduplicates_signed_zero_and_nan_volumes(spark, tmp_path):
    duplicates = [
        *[make_tick_record("ZERO", 0, volume=zero) for zero in (0.0, -0.0)],
        *[make_tick_record(None, 0, volume="NaN") for _ in range(2)],
    ]
    deduped_df = StreamHarness(spark, tmp_path, "topic_records", dedup_job).send(
        *duplicates, make_tick_record("LATER", 60)
    )
    assert sorted_rows(deduped_df.select("symbol")) == [(None,), ("ZERO",)]
