import json

import pytest

from tests.build import at, payload, make_record, write_tables
from tests.compare import sorted_rows
from tickwin.operators.windows import Windows
from tickwin.plans.runs import restart_delivery_audit
from tickwin.sources.broker import Consumer
from tickwin.streaming.takeover import resolve_starting_offsets, take_over_runs

DESK_CONSUMER = {"group_name": "desk", "topic": "ticks.live"}


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write tables where partition 0 has a valid commit and partition 1's is below the log start."""
    return write_tables(
        tmp_path,
        app_runs=[
            DESK_CONSUMER | {"run_id": 7, "started_at": at(2.5), "stopped_at": at(8.5)}
        ],
        offset_commits=[
            DESK_CONSUMER
            | {"partition_id": 0, "next_offset": 11, "committed_at": at(-40)},
            DESK_CONSUMER
            | {"partition_id": 1, "next_offset": 3, "committed_at": at(-40)},
        ],
        topic_records=[
            make_record(payload("READ BEFORE", -50), -50, offset=10),
            make_record(payload("A", -30, 60.0, volume=-2.0), -30, offset=11),
            make_record(payload("SKIPPED", 1), 1, partition=1, offset=20),
            make_record(payload("A", 5, 30.0, volume=3.0), 5, partition=1, offset=21),
            make_record(payload("NEVER DUE", 8), 8, offset=12),
            make_record(payload("AFTER THE STOP", 9), 9, offset=13),
        ],
    )


def test_starting_offsets_use_commits_and_fall_back_to_latest(spark, data_dir):
    offsets = resolve_starting_offsets(spark, data_dir, Consumer("desk", "ticks.live"))
    assert json.loads(offsets) == {"ticks.live": {"0": 11, "1": -1}}
    assert (
        resolve_starting_offsets(spark, data_dir, Consumer("desk", "unknown"))
        == "latest"
    )


def test_run_anchors_reports_to_its_start_and_commits_offsets(
    spark, data_dir, tmp_path
):
    printed_lines = []
    schedule = {"moving_average": Windows(6, 3), "top_volume": Windows(2, 2)}
    report_df = take_over_runs(
        spark, data_dir, f"{tmp_path}/out", schedule, show=printed_lines.append
    )
    assert sorted_rows(report_df.drop("message")) == [
        (7, "moving_average", at(5), "A", 10.0),
        (7, "moving_average", at(8), "A", 15.0),
        (7, "top_volume", at(4), "A", -2.0),
        (7, "top_volume", at(6), "A", 3.0),
    ]
    assert sorted(printed_lines) == sorted(row.message for row in report_df.collect())
    commits_df = spark.read.parquet(f"{tmp_path}/out/run-7/offset_commits").drop(
        "batch_id"
    )
    assert sorted_rows(commits_df) == [
        ("desk", "ticks.live", 0, 12, at(2.5)),
        ("desk", "ticks.live", 0, 13, at(8)),
        ("desk", "ticks.live", 1, 22, at(5)),
    ]


def test_restart_audit_reports_skipped_and_redelivered_records(spark, tmp_path):
    run_intervals = [(0.5, 2.5), (4.5, 7.5), (8.5, 9.5)]
    data_dir = write_tables(
        tmp_path,
        app_runs=[
            DESK_CONSUMER
            | {"run_id": run_id, "started_at": at(start), "stopped_at": at(stop)}
            for run_id, (start, stop) in enumerate(run_intervals)
        ],
        offset_commits=[
            DESK_CONSUMER
            | {"partition_id": 0, "next_offset": 550_000, "committed_at": at(6)}
        ],
        topic_records=[
            make_record(None, minute, offset=1 + minute * 100_000)
            for minute in range(11)
        ],
    )
    assert sorted_rows(restart_delivery_audit(spark, data_dir)) == [
        ("desk", "ticks.live", 0, 300_001, 400_001, 0, 2, at(3), at(4)),
        ("desk", "ticks.live", 0, 600_001, 700_001, 2, 2, at(6), at(7)),
    ]


def test_runs_split_state_partitions_and_print_every_line(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        app_runs=[
            DESK_CONSUMER | {"run_id": run_id, "started_at": at(0)} for run_id in (1, 2)
        ],
        topic_records=[
            make_record(payload(symbol, 1, 10.0), 1) for symbol in ("A", "É", None)
        ],
    )
    report_df = take_over_runs(
        spark, data_dir, f"{tmp_path}/out", {"moving_average": Windows(5, 5)}
    )
    expected_lines = [
        f"Moving Average Closing price of {symbol} is 2.0"
        for symbol in ("A", "É", "null")
    ]
    assert sorted(row.message for row in report_df.collect()) == sorted(
        expected_lines * 2
    )
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(expected_lines * 2)
    state_partitions = list(
        tmp_path.glob("out/run-*/checkpoints/report/state/0/[0-9]*")
    )
    assert len(state_partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))
