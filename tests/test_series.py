"""Verify that partitioning a series into blocks does not change results."""

import pytest

from tests.build import make_tick, write_tables
from tests.compare import assert_tables_equal, run_sql
from tickwin.operators.ticks import filter_positive_price_ticks
from tickwin.plans import indicators
from tickwin.plans.swings import compute_best_gain_and_drawdown
from tickwin.plans.topic import find_offset_gaps
from tickwin.sources.tables import read_tick_history, read_topic_records
from tickwin.sql import load_sql

TRANSFORMS = {
    "moving_average_crossovers": indicators.crossovers,
    "gap_filled_moving_average": indicators.gap_filled_average,
    "moving_average_bands": indicators.volatility_bands,
    "exponential_moving_average": indicators.exponential_average,
    "volume_spikes": indicators.unusual_volumes,
}


@pytest.mark.parametrize("sort_limit", [0, 100])
def test_gain_and_drawdown_match_sql_when_days_exceed_sort_limit(
    spark, awkward_tables, sort_limit
):
    ticks = filter_positive_price_ticks(read_tick_history(spark, awkward_tables))
    expected = run_sql(load_sql("daily_best_gain_and_drawdown"), awkward_tables)
    assert_tables_equal(compute_best_gain_and_drawdown(ticks, sort_limit), expected)


def test_detects_offset_gaps_across_block_boundaries(spark, awkward_tables):
    gaps = find_offset_gaps(read_topic_records(spark, awkward_tables), block_offsets=2)
    assert_tables_equal(gaps, run_sql(load_sql("offset_gap_audit"), awkward_tables))


def test_exponential_average_stays_accurate_over_full_days(spark, tmp_path):
    history = [
        make_tick("A", minute, 1e-4 + minute % 97 * 50.0) for minute in range(1500)
    ]
    data_dir = write_tables(tmp_path, tick_history=history)
    ema, expected = 1e-4, []
    for row in history:
        ema += 2 / 11 * (row["price_data"]["close"] - ema)
        expected.append(ema)
    result = indicators.exponential_moving_average(spark, data_dir).orderBy(
        "minute_start"
    )
    assert [row.ema for row in result.collect()] == pytest.approx(expected, rel=1e-11)
