from tests.build import StreamHarness, at, crash_before_commit, make_tick
from tests.compare import assert_same_rows, sorted_rows
from tickwin.streaming.alerts import deviation_job, silence_job


def test_silence_alert_opens_immediately_and_stays_open_until_ticks_resume(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "tick_history", silence_job)
    assert (
        sorted_rows(
            harness.send(
                make_tick("QUIET", 0), make_tick("BUSY", 0), make_tick("BUSY", 10)
            )
        )
        == []
    )
    assert sorted_rows(harness.send(make_tick(None, 11))) == [("QUIET", at(0), None)]
    crash_before_commit(harness.folder)
    assert sorted_rows(harness.send(make_tick("BUSY", 20))) == [("QUIET", at(0), None)]
    assert sorted_rows(harness.send(make_tick("QUIET", 25))) == [
        ("QUIET", at(0), at(25))
    ]
    assert spark.read.parquet(str(harness.folder / "silence_events")).count() == 2


def test_deviation_alert_fires_once_using_baseline_restored_after_restart(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "tick_history", deviation_job)
    first_tick = make_tick("A", 1, 90.0)
    spike_tick = make_tick("A", 11, 102.0)
    assert (
        sorted_rows(harness.send(first_tick, first_tick, make_tick("A", 4, 110.0)))
        == []
    )

    alerts = harness.send(
        make_tick("A", 10, 101.0), make_tick("NEW", 10, 5.0), spike_tick
    )
    assert_same_rows(
        sorted_rows(alerts), [(spike_tick["tick_id"], "A", at(11), 102.0, 100.0, 0.02)]
    )

    crash_before_commit(harness.folder)
    alerts = harness.send(spike_tick, make_tick("A", 15, 50.0))
    assert sorted_rows(alerts.select("received_at", "baseline")) == [
        (at(11), 100.0),
        (at(15), 101.5),
    ]
