"""Tests for backtest trades and risk metrics against hand-computed results."""

import math

from tests.build import at, make_tick, make_ticks_df
from tests.compare import assert_same_rows, sorted_rows
from tickwin.plans.trading import backtest, daily_risk


def test_backtest_reports_closed_trade_and_open_trade_filled_days_later(spark):
    closes = {-30: 10.0, -20: 8.0, -10: 20.0, 0: 4.0, 10: 30.0}
    ticks = [make_tick("A", minute, close) for minute, close in closes.items()]
    trades_df = backtest(
        make_ticks_df(spark, *ticks, make_tick("A", 5000, 60.0, open=40.0))
    )
    assert_same_rows(
        sorted_rows(trades_df),
        [
            ("A", at(-5), at(0), 4.0, at(10), 30.0, 7.5, 7.5),
            ("A", at(15), at(5000), 40.0, None, 60.0, 11.25, 15.0),
        ],
    )


def test_log_returns_span_midnight_but_not_gaps(spark):
    log_closes_by_symbol = {"A": (0, 1, -1), "B": (0, 3, -3)}
    ticks = [
        make_tick(symbol, minute, math.exp(log_close))
        for symbol, log_closes in log_closes_by_symbol.items()
        for minute, log_close in zip((-10, 0, 10), log_closes)
    ]
    ticks += [
        make_tick("A", 30, 99.0),
        make_tick("C", 50, 2.0),
        make_tick("C", 60, 9.0),
        make_tick("C", 61, 2.0),
    ]
    assert_same_rows(
        sorted_rows(daily_risk(make_ticks_df(spark, *ticks))),
        [
            (at(0).date(), "A", 2, math.sqrt(5), 2.0, 0.5),
            (at(0).date(), "B", 2, math.sqrt(45), 6.0, 1.5),
            (at(0).date(), "C", 1, 0.0, 0.0, None),
        ],
    )
