import random
import statistics

import pytest

from tests.compare import assert_same_rows, sorted_rows
from tickwin.operators.clipping import MAX_ARRAY_SIZE, compute_clipped_means


def reference_clip(values: list[float]) -> tuple:
    retained, passes = values, 0
    while len(retained) > 1:
        mean = statistics.mean(retained)
        threshold = 3 * statistics.stdev(retained) + 1e-9 * mean
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return (
        len(values),
        statistics.mean(values),
        len(retained),
        statistics.mean(retained),
        passes,
    )


@pytest.mark.parametrize("array_limit", [MAX_ARRAY_SIZE, 25, 0])
def test_array_and_scan_clipping_match_reference(spark, array_limit):
    rng = random.Random(3)
    groups = {
        "single": [4.0],
        "two": [1.0, 1000.0],
        "pegged": [0.1] * 30,
        "pegged with a bad print": [0.1] * 20 + [1e12],
        "peeled one by one": [rng.uniform(1, 2) for _ in range(40)]
        + [100.0**n for n in (1, 2, 3)],
        "both tails": [rng.gauss(100, 1) for _ in range(200)] + [10.0, 190.0, 94.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, close double")
    clipped = compute_clipped_means(df, ["name"], "close", array_limit=array_limit)
    expected = sorted(
        (name, *reference_clip(values)) for name, values in groups.items()
    )
    assert max(row[-1] for row in expected) >= 3
    assert_same_rows(sorted_rows(clipped), expected)


def test_clipping_has_no_iteration_limit(spark):
    values = [1.0] * 30 + [10.0**n for n in range(1, 121)]
    df = spark.createDataFrame(
        [("A", value) for value in values], "name string, close double"
    )
    result = compute_clipped_means(df, ["name"], "close").first()
    assert (result.kept_count, result.clipped_mean, result.passes) == (30, 1.0, 120)
