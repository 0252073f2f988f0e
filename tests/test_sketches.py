"""Check that approximate results stay within their stated error bounds of the exact results."""

import math
import random
from collections import Counter
from functools import partial

import pytest

from tests.build import StreamHarness, crash_before_commit, make_tick
from tests.compare import sorted_rows, run_sql
from tickwin.plans import sketches
from tickwin.sinks.versioned import VersionedTable
from tickwin.sql import compose_sql
from tickwin.streaming.heavy_symbols import (
    approx_heavy_volume_symbols,
    heavy_symbols_job,
)


@pytest.fixture(params=["large_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(statement: str, data_dir: str) -> list[tuple]:
    return sorted_rows(
        run_sql(compose_sql(f"-- uses: recorded_ticks\n{statement}"), data_dir)
    )


def assert_quantiles(estimates_df, exact_rows, quantiles, rank_error):
    """Assert that each estimated quantile is within ``rank_error`` of its exact rank.

    Estimated rows hold keys, a count and three estimates; exact rows hold keys and sorted values.
    """
    for (*keys, values), row in zip(exact_rows, sorted_rows(estimates_df), strict=True):
        n = len(values)
        assert list(row[:-3]) == [*keys, n]
        assert list(row[-3:]) == sorted(row[-3:])
        for quantile, estimate in zip(quantiles, row[-3:]):
            min_rank = max(1, math.floor((quantile - rank_error) * n))
            max_rank = min(n, math.ceil((quantile + rank_error) * n) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_arrival_delay_quantiles_are_within_rank_error(spark, data_dir):
    statement = """
        SELECT date_trunc('hour', received_at) AS hour,
               list_sort(list((epoch_us(received_at) - epoch_us(ts)) / 1e6))
        FROM recorded_ticks WHERE ts IS NOT NULL GROUP BY ROLLUP (hour)"""
    estimates_df = sketches.approx_arrival_delay_quantiles(spark, data_dir)
    assert_quantiles(
        estimates_df, run_exact_query(statement, data_dir), (0.5, 0.95, 0.99), 0.002
    )


def test_daily_close_quantiles_are_within_rank_error(spark, data_dir):
    statement = (
        "SELECT ts::DATE, symbol, list_sort(list(close)) FROM sound_ticks GROUP BY ALL"
    )
    estimates_df = sketches.approx_close_quantiles(spark, data_dir)
    assert_quantiles(
        estimates_df, run_exact_query(statement, data_dir), (0.05, 0.5, 0.95), 0.01
    )


def test_distinct_symbol_and_bar_counts_are_within_tolerance(spark, data_dir):
    statement = """
        SELECT grain, start, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, ts))
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                     unnest([date_trunc(part, received_at) FOR part IN ['hour', 'day']]) AS start
              FROM recorded_ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL)
        GROUP BY ALL"""
    estimates = sorted_rows(sketches.approx_active_symbols(spark, data_dir))
    for estimate, exact in zip(
        estimates, run_exact_query(statement, data_dir), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_heavy_hitters_are_found_within_error_bound(spark, data_dir):
    statement = """
        SELECT received_at::DATE AS day, symbol, sum(abs(volume)) AS own,
               sum(own) OVER (PARTITION BY day)
        FROM recorded_ticks WHERE symbol IS NOT NULL AND isfinite(volume) GROUP BY day, symbol"""
    exact = {
        row[:2]: (row[2] / row[3], row[3])
        for row in run_exact_query(statement, data_dir)
    }
    estimates = {
        row[:2]: row[2:]
        for row in sorted_rows(approx_heavy_volume_symbols(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, (share, _) in exact.items() if share >= 0.02
    }
    for key, (share, day_volume) in estimates.items():
        assert exact[key][0] >= 0.015
        assert share == pytest.approx(exact[key][0], abs=0.005)
        assert day_volume == pytest.approx(exact[key][1], rel=1e-9)


def test_counters_stay_bounded_and_detect_slowly_accumulating_heavy_hitter(
    spark, tmp_path
):
    rng, volumes = random.Random(2), Counter()
    job = partial(heavy_symbols_job, min_share=0.1, max_error=0.05)
    harness = StreamHarness(spark, tmp_path, "tick_history", job)
    for batch in range(3):
        long_tail = {f"{batch}-{i}": rng.uniform(1, 9) for i in range(500)}
        trades = long_tail | {"STEADY": 330.0, f"FLASH-{batch}": 350.0}
        volumes.update(trades)
        harness.send(
            *[
                make_tick(symbol, batch, volume=-volume)
                for symbol, volume in trades.items()
            ]
        )
        counters_df = VersionedTable(str(harness.folder / "volume_counters")).read(
            spark
        )
        assert counters_df.filter("symbol IS NOT NULL").count() <= 20
    crash_before_commit(harness.folder)

    [(_, symbol, share, day_volume)] = sorted_rows(harness.send())
    assert (symbol, day_volume) == ("STEADY", pytest.approx(volumes.total()))
    assert 0 <= volumes["STEADY"] / day_volume - share <= 0.05
