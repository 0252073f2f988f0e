from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows, sorted_rows
from tickwin.operators.components import connected_components
from tickwin.operators.correlation import (
    MatchCriteria,
    find_correlated_pairs,
    build_correlation_edges,
    replicate_across_tiles,
)


def make_points_df(spark, series: dict[str, dict[int, float]]):
    rows = [
        (name, *point) for name, points in series.items() for point in points.items()
    ]
    return spark.createDataFrame(rows, "series string, period bigint, value double")


def compare_all_pairs(series: dict[str, dict[int, float]]) -> list[tuple]:
    matches = []
    for a, b in combinations(sorted(series), 2):
        shared_periods = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[name][period] for period in shared_periods] for name in (a, b))
        has_min_overlap = len(shared_periods) >= max(
            12, len(series[a]) / 2, len(series[b]) / 2
        )
        if (
            has_min_overlap
            and len(set(x)) > 1
            and len(set(y)) > 1
            and np.corrcoef(x, y)[0, 1] >= 0.7
        ):
            matches.append((a, b, len(shared_periods), float(np.corrcoef(x, y)[0, 1])))
    return matches


def collect_components(components_df) -> set[frozenset]:
    rows = components_df.collect()
    labels = {row.component for row in rows}
    return {
        frozenset(row.node for row in rows if row.component == label)
        for label in labels
    }


def test_tiled_correlation_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    factors = rng.normal(size=(3, 70))
    series = {}
    for i in range(90):
        values = factors[i % 3] + rng.normal(scale=rng.uniform(0.2, 1), size=70)
        periods = np.flatnonzero(rng.random(rng.integers(11, 71)) < 0.9)
        series[f"s{i}"] = {int(period): float(values[period]) for period in periods}
    trend = dict(enumerate(map(float, factors[0])))
    series |= {
        "whole": {period: trend[period] for period in range(32)},
        "exactly half": {period: trend[period] for period in range(16)},
        "under half": {period: trend[period] for period in range(15)},
        "constant": dict.fromkeys(range(32), 0.1),
        "constant where shared": dict.fromkeys(range(32), 0.1) | {100: 5.0},
        "huge where not shared": {period: trend[period] * 1e-6 for period in range(32)}
        | {99: 1e9},
    }
    expected = compare_all_pairs(series)
    assert ("exactly half", "whole") in [row[:2] for row in expected]
    pairs = find_correlated_pairs(
        make_points_df(spark, series), MatchCriteria(), tile_series=7
    )
    assert_same_rows(sorted_rows(pairs), expected)


def test_tiling_prunes_non_overlapping_series(spark):
    def count_replicas(num_time_ranges: int) -> int:
        series = {
            f"s{n}": {
                100 * (n % num_time_ranges) + step: float(step * n % 7 + step)
                for step in range(12)
            }
            for n in range(200)
        }
        return replicate_across_tiles(
            make_points_df(spark, series), MatchCriteria(), tile_series=10
        ).count()

    assert count_replicas(num_time_ranges=1) == 200 * 20
    assert count_replicas(num_time_ranges=10) <= 200 * 4


def test_correlated_cluster_is_connected_without_emitting_all_pairs(spark):
    cluster = {
        f"s{n}": {period: float(period % 5 + n) for period in range(12)}
        for n in range(300)
    }
    edges = build_correlation_edges(make_points_df(spark, cluster), MatchCriteria())
    assert edges.count() < 5 * len(cluster)
    assert collect_components(connected_components(edges)) == {frozenset(cluster)}


@pytest.mark.parametrize("task_edges", [1000, 20, 0])
def test_connected_components_handles_chain_star_and_self_loop(spark, task_edges):
    chain = [(n, n + 1) for n in range(100)]
    star = [(1000, n) for n in range(1001, 1040)] * 2
    edges = spark.createDataFrame([*chain, *star, (500, 500)], "a int, b int")
    expected = {frozenset(range(101)), frozenset(range(1000, 1040))}
    assert collect_components(connected_components(edges, task_edges)) == expected
