"""Edge-case tests for indicators and candles, with hand-computed expected results."""

import math

from tests.build import at, make_tick, make_ticks_df
from tests.compare import assert_same_rows, sorted_rows
from tickwin.plans import indicators
from tickwin.plans.market import build_candles, find_top_movers
from tickwin.plans.swings import compute_best_gain_and_drawdown


def make_series_df(spark, closes: dict[float, float]):
    return make_ticks_df(
        spark, *[make_tick("A", minute, close) for minute, close in closes.items()]
    )


def test_close_is_forward_filled_for_at_most_thirty_minutes(spark):
    filled = indicators.gap_filled_average(
        make_series_df(spark, {0: 1.0, 4: 5.0, 4.5: 2.0})
    )
    assert sorted_rows(filled.drop("symbol")) == [
        (at(0), 1.6, 8),
        *[(at(start), 2.0, 10) for start in range(5, 30, 5)],
    ]


def test_crossover_signals_alternate_and_skip_equal_averages(spark):
    closes = {0: 10.0, 10: 20.0, 20: 3.0, 3000: 10.0, 3010: 20.0}
    assert sorted_rows(
        indicators.crossovers(make_series_df(spark, closes)).drop("symbol")
    ) == [
        (at(25), "down", 3.0, 11.0),
        (at(3015), "up", 20.0, 15.0),
    ]


def test_volatility_bands_require_ten_bars_regardless_of_gaps(spark):
    closes = {day * 1440: 1.0 + 2 * (day % 2) for day in range(10)}
    bands = indicators.volatility_bands(make_series_df(spark, closes))
    assert_same_rows(sorted_rows(bands), [("A", at(9 * 1440), 3.0, 0.0, 2.0, 4.0)])


def test_volume_spike_requires_three_windows_in_preceding_hour(spark):
    volumes = {
        "SPIKE": {0: 1, 10: -2, 20: 3, 60: -7},
        "EXACTLY THREE TIMES": {0: 1, 10: 2, 20: 3, 60: 6},
        "TOO LONG AGO": {0: 1, 10: 2, 20: 3, 70: 99},
        "NOTHING BEFORE": {0: 0, 10: 0, 20: 0, 30: 99},
    }
    ticks = [
        make_tick(s, m, volume=float(v)) for s in volumes for m, v in volumes[s].items()
    ]
    spikes = indicators.unusual_volumes(make_ticks_df(spark, *ticks))
    assert sorted_rows(spikes) == [(at(60), "SPIKE", 7.0, 2.0, 3.5)]


def test_best_gain_requires_buy_before_sell_on_same_day(spark):
    swings = compute_best_gain_and_drawdown(
        make_series_df(spark, {-4: 10.0, -3: 4.0, -2: 7.0, -1: 1.0, 0: 50.0})
    )
    assert sorted_rows(swings.drop("trade_date", "symbol")) == [
        (1, 0.0, 0.0),
        (4, 3.0, 0.9),
    ]


def test_candle_ignores_invalid_high_low_and_uses_latest_revision_for_close(spark):
    ticks = make_ticks_df(
        spark,
        make_tick("A", 9, 6.0, received=20, high=math.inf, low=None),
        make_tick("A", 9, 8.0, high=2.0, low=9.0, volume=-2.0),
        make_tick("A", 1, 5.0, received=30, open=4.0, high=math.nan, low=3.0),
    )
    assert sorted_rows(build_candles(ticks, [10])) == [
        (10, at(0), "A", 4.0, 8.0, 3.0, 6.0, 4.0, 3)
    ]


def test_movers_are_ranked_by_relative_gain(spark):
    bars = {
        "CHEAP": (1, 2),
        "TWIN": (2, 4),
        "DEAR": (1000, 1100),
        "FLAT": (5, 5),
        "DOWN": (4, 3),
    }
    ticks = [
        make_tick(symbol, 0, float(c), open=float(o)) for symbol, (o, c) in bars.items()
    ]
    top_movers = find_top_movers(make_ticks_df(spark, *ticks), places=2)
    assert sorted_rows(
        top_movers.select("side", "place", "symbol", "gain").distinct()
    ) == [
        ("gainer", 1, "TWIN", 1.0),
        ("gainer", 2, "CHEAP", 1.0),
        ("loser", 1, "DOWN", -0.25),
    ]
