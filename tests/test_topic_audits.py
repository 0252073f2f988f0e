"""Tests for audits of the topic log and past runs, using hand-computed boundary cases."""

from tests.build import (
    at,
    make_table_df,
    payload,
    make_record,
    make_records_df,
    write_tables,
)
from tests.compare import sorted_rows
from tickwin.plans.runs import (
    restarted_runs_moving_average,
    resume_from_committed_offsets,
)
from tickwin.plans.topic import compute_consumer_lag, find_offset_gaps, profile_batches

TOPIC = "ticks.live"


def commit(minute, next_offset, partition=0, group="desk") -> dict:
    position = dict(topic=TOPIC, partition_id=partition, next_offset=next_offset)
    return dict(group_name=group, committed_at=at(minute), **position)


def run(run_id, start, stop, group="desk") -> dict:
    timestamps = dict(started_at=at(start), stopped_at=at(stop))
    return dict(run_id=run_id, topic=TOPIC, group_name=group, **timestamps)


def test_batch_profile_includes_empty_minutes_and_measures_size_in_bytes(spark):
    records_df = make_records_df(
        spark,
        make_record("é", 0, partition=0, key=b"k"),
        make_record(None, 0.5, partition=1, key=b"k"),
        make_record("abc", 0.9, partition=1, key=b"K"),
        make_record("x", 2),
    )
    assert sorted_rows(profile_batches(records_df).drop("topic")) == [
        (at(0), 3, 5, 2, 2, 2),
        (at(1), 0, 0, 0, 0, 0),
        (at(2), 1, 1, 1, 1, 0),
    ]


def test_gap_detection_orders_by_offset_not_arrival_time(spark):
    arrivals = {10: 0, 11: 5, 15: 2, 16: 3}
    records = [
        make_record("", minute, offset=offset) for offset, minute in arrivals.items()
    ]
    other_partition_record = make_record("", 0, partition=1, offset=13)
    gaps_df = find_offset_gaps(make_records_df(spark, *records, other_partition_record))
    assert sorted_rows(gaps_df) == [(TOPIC, 0, 12, 3, at(5), at(2))]


def test_consumer_lag_is_measured_at_last_commit_in_window(spark):
    arrivals = {10: 1, 20: 5, 30: 7, 40: 30}
    records_df = make_records_df(
        spark,
        *[make_record("", minute, offset=offset) for offset, minute in arrivals.items()]
    )
    commits = [
        commit(-5, 1),
        *[commit(2, 19), commit(5, 11), commit(5, 12), commit(6, 1, partition=9)],
        commit(10, 25),
        commit(29, 99),
        commit(30, 31),
    ]
    lag_df = compute_consumer_lag(
        make_table_df(spark, "offset_commits", commits), records_df
    )
    assert sorted_rows(
        lag_df.select("window_start", "partition_count", "total_lag")
    ) == [
        (at(0), 1, 9),
        (at(10), 1, 6),
        (at(20), 1, 0),
        (at(30), 1, 10),
    ]


def test_restart_reads_backlog_in_one_batch_and_anchors_slides_to_run_start(
    spark, tmp_path
):
    closes = {100: (0, 1.0), 101: (1, 10.0), 105: (20, 100.0), 106: (28, 1000.0)}
    data_dir = write_tables(
        tmp_path,
        topic_records=[
            make_record(payload("A", minute, close), minute, offset=offset)
            for offset, (minute, close) in closes.items()
        ],
        offset_commits=[
            commit(0.5, 101),
            commit(23, 106),
            commit(0, 7, group="expired"),
        ],
        app_runs=[
            run(1, 22.5, 32),
            run(2, 22.5, None, "expired"),
            run(3, -9, -8, "new"),
        ],
    )
    assert sorted_rows(resume_from_committed_offsets(spark, data_dir)) == [
        (1, 0, "committed", 101, 3, 2),
        (2, 0, "latest", 106, 1, 0),
        (3, 0, "latest", 100, 0, 0),
    ]
    assert sorted_rows(
        restarted_runs_moving_average(spark, data_dir).drop("symbol")
    ) == [
        (1, at(27), 2, 11.0),
        (1, at(32), 3, 111.0),
        (2, at(32), 1, 100.0),
        (2, at(37), 1, 100.0),
    ]
