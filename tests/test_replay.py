import pytest
from pyspark.errors import StreamingQueryException

from tests.build import at, make_tick_record, make_tick, write_tables
from tests.compare import sorted_rows
from tickwin.streaming.job import StreamJob, create_checkpointed_writer
from tickwin.streaming.replay import build_history_log, replay, build_topic_log


class RecordingJob:
    """Test job that records each batch's arrival times and optionally fails at a given one."""

    def __init__(self, arrival_col: str, fail_at=None):
        self.arrival = arrival_col
        self.fail_at = fail_at
        self.batches = []
        self.runs = set()

    def __call__(self, stream, job_dir) -> StreamJob:
        writer = create_checkpointed_writer(stream, job_dir, "notes").foreachBatch(
            self.note
        )
        return StreamJob(writer, result=lambda _: None)

    def note(self, batch_df, _batch_id) -> None:
        arrival_times = [
            ts for (ts,) in sorted_rows(batch_df.dropna().select(self.arrival))
        ]
        self.runs.add(
            batch_df.sparkSession.sparkContext.getLocalProperty("spark.jobGroup.id")
        )
        if self.fail_at in arrival_times:
            raise RuntimeError("stopped on purpose")
        if arrival_times:
            self.batches.append(arrival_times)


def test_one_minute_batches_replay_in_order_and_resume_after_failure(spark, tmp_path):
    records = [make_tick_record("A", minute) for minute in (7, 0.9, 1, 0.1)]
    other_topic_record = make_tick_record("A", 1.5) | {"topic": "ticks.test"}
    data_dir = write_tables(tmp_path, topic_records=[*records, other_topic_record])
    job = RecordingJob("arrived_at", fail_at=at(1))

    def run_replay():
        replay(spark, data_dir, build_topic_log(), job, str(tmp_path / "job"))

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_replay()
    job.fail_at = None
    run_replay()
    run_replay()
    assert job.batches == [[at(0.1), at(0.9)], [at(1)], [at(7)]]


def test_replay_batches_by_arrival_time_and_starts_job_once(spark, tmp_path):
    minutes = [-1_000_000, *range(89)]
    data_dir = write_tables(
        tmp_path, tick_history=[make_tick("A", minute) for minute in minutes[::-1]]
    )
    job = RecordingJob("received_at")
    replay(
        spark,
        data_dir,
        build_history_log("symbol"),
        job,
        str(tmp_path / "job"),
        batch_minutes=30,
    )
    assert sum(job.batches, []) == list(map(at, minutes))
    assert list(map(len, job.batches)) == [1, 30, 30, 29]
    assert len(job.runs) == 1 and None not in job.runs
    assert list(tmp_path.glob("job/**/*.parquet")) == []


def test_empty_topic_produces_no_batches(spark, small_tables, tmp_path):
    job = RecordingJob("arrived_at")
    replay(spark, small_tables, build_topic_log("no.such.topic"), job, str(tmp_path))
    assert job.batches == []


def test_large_interval_is_read_as_one_batch_with_multiple_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path, tick_history=[make_tick("A", 0)] * 60_000)
    batches = []

    def record_batch(batch_df, _batch_id) -> None:
        batches.append((batch_df.count(), batch_df.rdd.getNumPartitions() > 1))

    def build_job(stream, job_dir) -> StreamJob:
        return StreamJob(
            create_checkpointed_writer(stream, job_dir, "notes").foreachBatch(
                record_batch
            ),
            lambda _: None,
        )

    replay(
        spark, data_dir, build_history_log("symbol"), build_job, str(tmp_path / "job")
    )
    assert batches == [(60_000, True)]
