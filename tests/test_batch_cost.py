"""Check that small batches use few tasks and files, regardless of the shuffle partition count."""

from functools import partial

import pytest

from tests.build import StreamHarness, at, make_tick_record, make_tick, make_ticks_df
from tests.compare import sorted_rows
from tickwin.session import derive_session
from tickwin.streaming.alerts import deviation_job, silence_job
from tickwin.streaming.job import run_writes_concurrently
from tickwin.streaming.reports import report_job
from tickwin.streaming.upserts import handover_job

NUM_PARTITIONS = 16
SYMBOLS = [f"S{i}" for i in range(200)]


@pytest.fixture
def wide(spark):
    return derive_session(spark, {"spark.sql.shuffle.partitions": str(NUM_PARTITIONS)})


def measure_max_stage_tasks(harness: StreamHarness, *rows: dict) -> int:
    """Run the job on the given rows and return the highest completed task count of any stage."""
    harness.put(*rows)
    with harness.job().running("0 seconds", "0 seconds") as queries:
        for query in queries:
            query.processAllAvailable()
    tracker = harness.spark.sparkContext.statusTracker()
    job_ids = [
        job_id for query in queries for job_id in tracker.getJobIdsForGroup(query.runId)
    ]
    stage_ids = [
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def test_small_report_writes_few_files(wide, tmp_path):
    harness = StreamHarness(wide, tmp_path, "topic_records", report_job)
    report = harness.send(
        *[make_tick_record(symbol, 1) for symbol in SYMBOLS],
        make_tick_record("LATER", 10),
    )
    assert report.count() == 2 * len(SYMBOLS) + 3
    assert len(report.inputFiles()) <= NUM_PARTITIONS // 2
    assert list(harness.folder.glob("_copy-*")) == []


def test_deviation_alerts_use_few_tasks_and_deduplicate_ticks(wide, tmp_path):
    harness = StreamHarness(wide, tmp_path, "tick_history", deviation_job)
    spike_ticks = [make_tick(symbol, 6, 2.0) for symbol in SYMBOLS]
    assert (
        measure_max_stage_tasks(
            harness,
            *[make_tick(symbol, 1) for symbol in SYMBOLS],
            *spike_ticks,
            *spike_ticks,
        )
        < NUM_PARTITIONS
    )
    assert harness.job().result(wide).count() == len(SYMBOLS)


def test_write_failure_propagates_after_other_writes_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_writes_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_report_uses_fewer_tasks_than_state_partitions(wide, tmp_path):
    harness = StreamHarness(wide, tmp_path, "topic_records", report_job)
    assert (
        measure_max_stage_tasks(
            harness,
            *[make_tick_record(symbol, 1) for symbol in SYMBOLS],
            make_tick_record("LATER", 10),
        )
        < NUM_PARTITIONS
    )
    assert harness.send().count() == 2 * len(SYMBOLS) + 3


def test_handover_uses_few_tasks_and_includes_previous_hour(wide, tmp_path):
    job = partial(handover_job, history=make_ticks_df(wide, make_tick("A", 59, 10.0)))
    harness = StreamHarness(wide, tmp_path, "topic_records", job)
    assert (
        measure_max_stage_tasks(harness, make_tick_record("A", 61, 20.0))
        < NUM_PARTITIONS
    )
    assert sorted_rows(harness.job().result(wide)) == [
        (at(50), "A", 1, 0, 1.0),
        (at(55), "A", 1, 1, 3.0),
        (at(60), "A", 0, 1, 2.0),
    ]


def test_silence_alerts_use_few_tasks(wide, tmp_path):
    harness = StreamHarness(wide, tmp_path, "tick_history", silence_job)
    assert (
        measure_max_stage_tasks(
            harness, make_tick("A", 0), make_tick("B", 0), make_tick("A", 11)
        )
        < NUM_PARTITIONS
    )
    assert sorted_rows(harness.job().result(wide)) == [
        ("A", at(0), at(11)),
        ("B", at(0), None),
    ]
