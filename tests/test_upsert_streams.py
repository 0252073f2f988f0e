"""Tests for streaming upserts, which must be idempotent when a batch is redelivered."""

from functools import partial

from tests.build import (
    StreamHarness,
    at,
    crash_before_commit,
    make_tick_record,
    make_tick,
    make_ticks_df,
    write_tables,
)
from tests.compare import sorted_rows
from tickwin.operators.windows import TUMBLING
from tickwin.sources.tables import read_tick_history
from tickwin.streaming.upserts import handover_job, latest_quotes_job, window_upsert_job


def test_very_late_tick_updates_its_window_exactly_once(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "tick_history", partial(window_upsert_job, windows=TUMBLING)
    )
    harness.send(make_tick("A", 1, 10.0, open=9.0), make_tick("A", 3000, 50.0))
    harness.send(make_tick("A", 2, 20.0, received=3001, volume=-4.0))
    crash_before_commit(harness.folder)
    assert sorted_rows(harness.send()) == [
        (at(0), "A", 2, 3.0, 1.0, 5.0, at(3001)),
        (at(3000), "A", 1, 5.0, 0.0, 1.0, at(3000)),
    ]


def test_latest_quote_is_replaced_by_revisions_but_not_late_or_future_ticks(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "topic_records", latest_quotes_job)
    harness.send(make_tick_record("A", 5, 1.0), make_tick_record("B", 5, 1.0))
    harness.send(
        make_tick_record("A", -900, 2.0, arrived=6),
        make_tick_record("A", 17, 3.0, arrived=6),
        make_tick_record("B", 5, 4.0, 6),
    )
    crash_before_commit(harness.folder)
    quotes_df = harness.send().select("symbol", "ts", "close", "tick_count")
    assert sorted_rows(quotes_df) == [("A", at(5), 1.0, 2), ("B", at(5), 4.0, 2)]


def test_handover_loads_history_once_and_skips_overlapping_live_ticks(spark, tmp_path):
    history_df = make_ticks_df(
        spark, make_tick("A", -100, 70.0), make_tick("A", 1, 10.0)
    )
    job = partial(handover_job, history=history_df, windows=TUMBLING)
    harness = StreamHarness(spark, tmp_path, "topic_records", job)
    assert sorted_rows(harness.send()) == [
        (at(-100), "A", 1, 0, 7.0),
        (at(0), "A", 1, 0, 1.0),
    ]

    harness.send(
        make_tick_record("A", 1, 999.0),
        make_tick_record("A", 2, 20.0),
        make_tick_record("A", 2, 20.0),
    )
    crash_before_commit(harness.folder)
    assert sorted_rows(harness.send(make_tick_record("A", 10, 30.0))) == [
        (at(-100), "A", 1, 0, 7.0),
        (at(0), "A", 1, 2, 5.0),
        (at(10), "A", 0, 1, 3.0),
    ]


def test_batch_after_overlap_does_not_read_history_files(spark, tmp_path):
    history_df = read_tick_history(
        spark, write_tables(tmp_path, tick_history=[make_tick("A", 1, 10.0)])
    )
    job = partial(handover_job, history=history_df, windows=TUMBLING)
    harness = StreamHarness(spark, tmp_path, "topic_records", job)
    harness.send(make_tick_record("A", 1, 999.0))
    # Corrupt the files so that any task reading them fails.
    recorded_key_files = harness.folder.glob("recorded_bars/**/*.parquet")
    for file in [tmp_path / "tick_history.parquet", *recorded_key_files]:
        file.write_bytes(b"unreadable")
    assert sorted_rows(harness.send(make_tick_record("A", 60, 30.0))) == [
        (at(0), "A", 1, 0, 1.0),
        (at(60), "A", 0, 1, 3.0),
    ]
