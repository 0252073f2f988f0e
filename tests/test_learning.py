"""Evaluate fitted models on held-out data or against synthetic ground truth."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from tests.build import at, make_tick, make_ticks_df, write_tables
from tests.compare import assert_tables_equal, sorted_rows, run_sql
from tickwin.operators.ticks import filter_positive_price_ticks
from tickwin.plans import forecasts, segments
from tickwin.sources.tables import read_tick_history
from tickwin.sql import compose_sql

KEY = ["window_start", "symbol"]
EXAMPLES_SQL = """
-- uses: sound_by_tick_time, window_totals
SELECT now.window_start, now.symbol, ln(1 + now.abs_volume) AS level, now.profit > 0 AS rose,
       ln(1 + past.abs_volume) AS last_level, sign(past.profit) AS last_sign,
       dense_rank() OVER (ORDER BY now.window_start DESC)
           <= count(DISTINCT now.window_start) OVER () // 5 AS held_out
FROM tumbling now JOIN tumbling past
  ON now.symbol = past.symbol AND now.window_start = past.window_start + INTERVAL 10 MINUTE
"""
SYMBOL_FEATURES_SQL = """
-- uses: recorded_ticks
SELECT symbol, ln(count(*)) AS activity, ln(1 + avg(close * abs(volume))) AS trade_size,
       avg(abs(ln(close / open))) AS volatility
FROM sound_ticks GROUP BY symbol HAVING count(*) >= 10
"""


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_tables", "large_tables"])
def ample_dir(request):
    """Provide tables with hundreds of held-out examples; accuracy on only a dozen is too noisy."""
    return request.getfixturevalue(request.param)


def join_and_split_examples(
    forecast_df, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training examples, and the held-out examples joined one-to-one with forecasts."""
    examples = run_sql(compose_sql(EXAMPLES_SQL), data_dir).to_pandas()
    predictions = pd.DataFrame(sorted_rows(forecast_df), columns=forecast_df.columns)
    held_out = examples[examples.held_out].merge(
        predictions, on=KEY, validate="one_to_one"
    )
    assert 0 < len(held_out) == len(predictions) == examples.held_out.sum()
    return examples[~examples.held_out], held_out


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    u_statistic = scores.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    return u_statistic / (labels.sum() * (~labels).sum())


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_volume, forecasts.forecast_direction]
)
def test_forecast_has_no_leakage_from_target_or_later_windows(
    spark, awkward_tables, forecast
):
    ticks = filter_positive_price_ticks(read_tick_history(spark, awkward_tables))
    baseline = forecast(ticks)
    start = timestamp_micros(
        lit(baseline.agg(unix_micros(F.min("window_start"))).first()[0])
    )
    factor = when(col("ts") >= start, 7.0).otherwise(1.0)
    perturbed = forecast(
        ticks.withColumns({n: col(n) * factor for n in ("close", "volume")})
    )

    def select_first_window(df):
        return df.where(col("window_start") == start).select("symbol", df.columns[-1])

    assert_tables_equal(select_first_window(perturbed), select_first_window(baseline))


def test_outlook_returns_distinct_forecasts_for_active_symbols(spark, tmp_path):
    profiles = [
        ("UP", 2.0, 1000.0),
        ("DOWN", 0.5, -10.0),
        ("", 1.0, 0.0),
        (None, 2.0, 1.0),
    ]
    history = [
        *[
            make_tick(s, m, close, open=1.0, volume=v)
            for s, close, v in profiles
            for m in range(200)
        ],
        make_tick("ENDED", 189),
        make_tick("BROKEN", 199, math.nan),
        make_tick("FAST CLOCK", 530, received=200),
        make_tick("DOWN", 201, 99.0, open=1.0, volume=1e9),
    ]
    data_dir = write_tables(tmp_path, tick_history=history)
    pegged, down, up = rows = sorted_rows(
        forecasts.next_window_outlook(spark, data_dir)
    )
    assert [row[:2] for row in rows] == [
        (at(200), ""),
        (at(200), "DOWN"),
        (at(200), "UP"),
    ]
    assert [row[2] for row in rows] == pytest.approx(
        [0, 100, 10_000], rel=0.05, abs=0.05
    )
    assert max(pegged[3], down[3]) < 0.1 and up[3] > 0.9


def test_outlook_is_empty_without_training_examples(spark):
    assert forecasts.forecast_current_window(
        make_ticks_df(spark, make_tick("A", 5), make_tick("A", 10))
    ).isEmpty()


def test_forecasts_handle_constant_price_and_volume(spark):
    ticks = make_ticks_df(
        spark, *[make_tick("PEG", minute) for minute in range(0, 110, 10)]
    )
    assert [row[-1] for row in sorted_rows(forecasts.forecast_direction(ticks))] == [
        0.0,
        0.0,
    ]
    volumes = [row[-1] for row in sorted_rows(forecasts.forecast_volume(ticks))]
    assert volumes == pytest.approx([math.log(2)] * 2)


def test_segments_are_compact_and_non_empty(spark, data_dir):
    result = segments.learn_symbol_segments(spark, data_dir).toArrow()
    assert_tables_equal(
        result.drop_columns("segment"),
        run_sql(compose_sql(SYMBOL_FEATURES_SQL), data_dir),
    )
    symbols = result.to_pandas()
    features = symbols[list(segments.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(symbols.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == symbols.segment).mean() >= 0.9
    assert (
        squared_distances[symbols.index, symbols.segment].sum()
        <= 0.6 * (scaled**2).to_numpy().sum()
    )


def test_symbols_with_identical_features_share_one_segment(spark):
    ticks = make_ticks_df(
        spark, *[make_tick(symbol, minute) for symbol in "AB" for minute in range(10)]
    )
    result = segments.segment_symbols(segments.compute_symbol_features(ticks))
    assert sorted_rows(result.select("symbol", "segment")) == [("A", 0), ("B", 0)]


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write low-volatility ticks with injected anomalies; return the path and causes by tick ID."""
    rng, normal_ticks = random.Random(4), []
    for symbol, price, volatility in [
        ("DEAR", 5000, 0.002),
        ("CHEAP", 0.0007, 0.01),
        ("PEG", 1, 0),
    ]:
        for minute in range(180):
            prev_price = price
            price = price * math.exp(rng.gauss(0, volatility))
            bar_fields = dict(
                open=prev_price, high=max(prev_price, price), low=min(prev_price, price)
            )
            normal_ticks.append(
                make_tick(
                    symbol,
                    minute,
                    price,
                    volume=rng.lognormvariate(4, 0.5),
                    **bar_fields,
                )
            )
    anomalies = {
        "price_level": make_tick("CHEAP", 20, 0.007, volume=50.0),
        "jump": make_tick("PEG", 41, open=0.0001, low=None, volume=50.0),
        "range": make_tick("PEG", 60, high=10.0, volume=50.0),
        "volume": make_tick("PEG", 80, volume=-1e9),
        "broken_range": make_tick("PEG", 100, high=0.9, low=1.1),
        "impossible_amount": make_tick("CHEAP", 121, open=-9999.0),
        "incomplete": make_tick("DEAR", 140, None),
    }
    rows = [
        *normal_ticks,
        *anomalies.values(),
        normal_ticks[0],
        make_tick("NEW", 5),
        make_tick(None, 5),
    ]
    causes = {row["tick_id"]: cause for cause, row in anomalies.items()}
    return write_tables(tmp_path_factory.mktemp("planted"), tick_history=rows), causes
