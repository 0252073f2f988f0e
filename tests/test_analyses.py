"""Test the three analyses on small tick datasets with results that can be verified by hand."""

import math

import pytest

from tests.build import at, make_tick, make_ticks_df
from tests.compare import sorted_rows
from tickwin.operators.windows import TUMBLING, Windows
from tickwin.plans.history import moving_average, top_profit, top_volume
from tickwin.plans.leaders import find_leader_streaks


def test_moving_average_equals_mean_for_full_window(spark):
    ticks = make_ticks_df(
        spark, *[make_tick("A", minute, minute + 1.0) for minute in range(10)]
    )
    assert sorted_rows(
        moving_average(ticks).select("window_start", "avg_close", "mean_close")
    ) == [
        (at(-5), 1.5, 3.0),
        (at(0), 5.5, 5.5),
        (at(5), 4.0, 8.0),
    ]


def test_moving_average_divides_by_window_length(spark):
    ticks = make_ticks_df(
        spark,
        make_tick("A", 0, 10.0),
        make_tick("A", 19.9, 20.0),
        make_tick("A", 20, 40.0),
    )
    averages = moving_average(ticks, Windows(20, 20)).select(
        "window_start", "avg_close"
    )
    assert sorted_rows(averages) == [(at(0), 1.5), (at(20), 2.0)]


def test_supports_windowing_by_arrival_time(spark):
    late_ticks = make_ticks_df(spark, make_tick("A", 1, received=31))
    assert sorted_rows(top_profit(late_ticks, TUMBLING, time="received_at")) == [
        (at(30), "A", 0.0)
    ]


def test_top_profit_handles_ties_losses_nans_and_null_symbols(spark):
    ticks = make_ticks_df(
        spark,
        *[
            make_tick("A", 0, 0.1, open=0.0),
            make_tick("A", 1, 0.2, open=0.0),
            make_tick("B", 2, 0.3, open=0.0),
        ],
        *[make_tick("A", 10, 1.0, open=3.0), make_tick("B", 10, 1.0, open=4.0)],
        *[
            make_tick("Z", 20, math.nan),
            make_tick("Z", 21, 99.0, open=1.0),
            make_tick(None, 20),
        ],
        *[make_tick(None, 60), make_tick("", 60)],
        make_tick("A", 70, math.nan),
    )
    assert sorted_rows(top_profit(ticks, TUMBLING)) == [
        (at(0), "B", 0.3),
        (at(10), "A", -2.0),
        (at(20), None, 0.0),
        (at(60), "", 0.0),
    ]


def test_profit_sum_preserves_precision_over_many_ticks(spark):
    ticks = spark.range(1_000_000).selectExpr(
        "'HOT' AS symbol",
        "timestamp_millis(id % 1000) AS ts",
        "4321.12345D + id % 1000 / 7 AS open",
        "4321.12345D + (id + 1) % 1000 / 7 AS close",
        "1.0D AS volume",
    )
    assert top_profit(ticks, TUMBLING).first().profit == 0.0


def test_single_sell_tick_ranks_first_only_by_absolute_volume(spark):
    volumes = [("A", -5.0), ("B", 3.0), ("B", -1.0)]
    ticks = make_ticks_df(
        spark, *[make_tick(symbol, 0, volume=volume) for symbol, volume in volumes]
    )
    assert sorted_rows(top_volume(ticks)) == [
        ("absolute", at(0), "A", 5.0),
        ("lone_signed", at(0), "B", 4.0),
    ]


def test_streak_spans_midnight_but_ends_at_empty_window(spark):
    leaders = {-10: "A", 0: "A", 10: "B", 30: "B"}
    ticks = make_ticks_df(
        spark, *[make_tick(symbol, minute) for minute, symbol in leaders.items()]
    )
    assert sorted_rows(find_leader_streaks(ticks, TUMBLING)) == [
        (at(-10), at(0), "A", 2, None),
        (at(10), at(10), "B", 1, "A"),
        (at(30), at(30), "B", 1, None),
    ]


@pytest.mark.parametrize("size, slide", [(10, 0), (5, 10), (10, 4)])
def test_window_size_must_be_multiple_of_slide(size, slide):
    with pytest.raises(ValueError):
        Windows(size, slide)
