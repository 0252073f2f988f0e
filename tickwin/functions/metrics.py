"""Metrics derived from per-symbol window aggregates (see ``operators.windows``)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, struct, when

# Floating-point sums vary slightly with summation order. Metrics are rounded to this many decimals
# before comparison, so that identical bars tie regardless of how the data is partitioned.
METRIC_DECIMALS = 6
RATIO_DECIMALS = 9

# The feed sends one bar per minute, so a complete ten-minute window has ten bars.
BARS_PER_WINDOW = 10


def is_finite(name: str) -> Column:
    """True unless the column is NaN or infinite. Uses a range check to allow Parquet pushdown."""
    return (col(name) > -math.inf) & (col(name) < math.inf)


def is_valid_price(name: str) -> Column:
    """True if the column is finite and positive."""
    return (col(name) > 0) & (col(name) < math.inf)


def round_metric(metric: str | Column) -> Column:
    """Round a metric to the precision used for output and comparison."""
    return F.round(metric, METRIC_DECIMALS)


def average_close(expected_bars: int = BARS_PER_WINDOW) -> Column:
    """Divide the sum of close prices by the expected bar count, rather than the actual count."""
    return col("sum_close") / expected_bars


def profit() -> Column:
    """Return the profit from buying one unit at every open and selling it at every close.

    Sums the per-bar changes, since ``sum(close) - sum(open)`` loses precision for active symbols.
    """
    return round_metric("sum_change")


def relative_return() -> Column:
    """Return profit as a fraction of the amount invested. Assumes positive prices."""
    return profit() / col("sum_open")


def lone_signed_volume() -> Column:
    """Return total absolute volume, or signed volume if the symbol has one tick in the window."""
    return when(col("tick_count") == 1, col("net_volume")).otherwise(col("abs_volume"))


def argmax_symbol(metric: str, *extra_cols: str, among: Column | None = None) -> Column:
    """Aggregate to ``struct(metric, symbol, *extra_cols)`` of the row with the highest metric.

    Null and NaN metrics are ignored. Ties go to the greatest symbol, with null sorting lowest.
    ``among`` is an optional row filter. Returns null if no row is eligible.
    """
    is_eligible = col(metric).isNotNull() & ~isnan(metric)
    if among is not None:
        is_eligible &= among
    return F.max(when(is_eligible, struct(metric, "symbol", *extra_cols)))
