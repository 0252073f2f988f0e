"""Edge-case tests for the tick history audits, with hand-computed expected results."""

import math

from tests.build import at, make_records_df, make_tick_record, make_tick, make_ticks_df
from tests.compare import sorted_rows
from tickwin.plans.coverage import find_outages, reconcile
from tickwin.plans.quality import count_defects, count_watermark_drops


def test_row_is_counted_in_every_matching_defect_category(spark):
    duplicate_tick = make_tick(None, None, received=0, open=-1.0, volume=-1.0)
    ticks = make_ticks_df(
        spark,
        duplicate_tick,
        duplicate_tick,
        make_tick(None, 1, low=-math.inf, high=0.5, volume=-math.inf),
        make_tick(None, 2) | {"price_data": None},
    )
    assert count_defects(ticks).drop("received_date", "symbol").first().asDict() == {
        "row_count": 4,
        "repeated_rows": 1,
        "no_time": 2,
        "incomplete": 1,
        "not_finite": 1,
        "non_positive": 2,
        "broken_range": 2,
        "negative_volume": 2,
    }


def test_watermark_lags_one_batch_and_applies_per_window(spark):
    ticks = make_ticks_df(
        spark,
        make_tick("BROKEN CLOCK", 300, received=9),
        make_tick("A", 10),
        make_tick("SAME BATCH", 7, received=10.5),
        make_tick("NEXT BATCH", 7, received=11),
    )
    assert sorted_rows(count_watermark_drops(ticks, delays=[0, 2])) == [
        (0, at(0), 1, 1),
        (0, at(5), 3, 0),
        (0, at(10), 1, 0),
        (2, at(0), 2, 0),
        (2, at(5), 3, 0),
        (2, at(10), 1, 0),
    ]


def test_late_tick_does_not_end_outage(spark):
    on_time_ticks = [
        make_tick("A", minute) for minute in (-4, 3, 8, 14) for _ in range(10)
    ]
    history = make_ticks_df(spark, *on_time_ticks, make_tick("A", -20, received=0))
    replayed = make_ticks_df(
        spark, *[make_tick("A", minute) for minute in (-4, -3, 2, 2.9, 3)]
    )
    assert sorted_rows(find_outages(history, replayed)) == [
        (at(-3), at(3), 6, 2, 3),
        (at(9), at(14), 5, 0, 0),
    ]


def test_low_activity_is_not_reported_as_outage(spark):
    peak_ticks = [make_tick("A", minute) for minute in (0, 101) for _ in range(500)]
    history = make_ticks_df(
        spark, *peak_ticks, *[make_tick("A", minute) for minute in range(1, 101)]
    )
    assert sorted_rows(find_outages(history, history.limit(0))) == []


def test_ongoing_outage_has_null_end_time(spark):
    late_ticks = [make_tick("A", 1, received=minute) for minute in (20, 40, 61.5)]
    history = make_ticks_df(spark, make_tick("A", 0), make_tick("A", 1), *late_ticks)
    replayed = make_ticks_df(spark, make_tick("A", 30))
    assert sorted_rows(find_outages(history, replayed)) == [(at(2), None, 60, 1, 1)]


def test_reconciles_latest_revisions_including_hours_without_topic_records(spark):
    first_hour = [
        make_tick("A", 1, 9.0),
        make_tick("A", 1, 2.0),
        make_tick("A", 2),
        make_tick("A", 3),
    ]
    history = make_ticks_df(
        spark, make_tick("A", -1), *first_hour, make_tick("A", 70), make_tick("A", 120)
    )
    records = make_records_df(
        spark,
        make_tick_record("A", 1, 2.0),
        make_tick_record("A", 2, volume=5.0),
        make_tick_record("B", 3),
        make_tick_record("A", 190),
    )
    assert sorted_rows(reconcile(history, records)) == [
        (at(-60), 0, 0, 1, 0, False, False),
        (at(0), 1, 1, 1, 1, True, False),
        (at(60), 0, 0, 1, 0, True, True),
        (at(120), 0, 0, 1, 0, False, True),
        (at(180), 0, 0, 0, 1, False, False),
    ]
