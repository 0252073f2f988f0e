"""Filter and deduplicate ticks for analysis.

A tick DataFrame has the columns ``symbol``, ``ts``, ``open``, ``high``, ``low``, ``close`` and
``volume``. Recorded ticks also have the ``RECEIPT_ORDER`` columns, and ticks read from a topic have
the ``ARRIVAL_ORDER`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, struct

from tickwin.functions.metrics import is_finite, is_valid_price
from tickwin.functions.times import floor_time

AMOUNTS = ("open", "high", "low", "close", "volume")

# A bar is identified by its symbol and timestamp; a later tick with the same key revises it.
BAR_KEY = ("symbol", "ts")
RECEIPT_ORDER = ("received_at", "tick_id")
ARRIVAL_ORDER = ("arrived_at", "partition_id", "record_offset")
TIME_ORDER = ("ts", *RECEIPT_ORDER)


def filter_complete_ticks(ticks_df: DataFrame) -> DataFrame:
    """Return ticks with a non-null timestamp, open, close and volume. The symbol may be null."""
    return ticks_df.filter(all_not_null("ts", "open", "close", "volume"))


def filter_finite_ticks(ticks_df: DataFrame) -> DataFrame:
    """Return ticks with a symbol, a timestamp, and a finite open, close and volume."""
    has_finite_amounts = is_finite("open") & is_finite("close") & is_finite("volume")
    return ticks_df.filter(all_not_null(*BAR_KEY) & has_finite_amounts)


def filter_positive_price_ticks(ticks_df: DataFrame) -> DataFrame:
    """Return finite ticks with a positive open and close, so ratios and logarithms are defined."""
    has_valid_amounts = (
        is_valid_price("open") & is_valid_price("close") & is_finite("volume")
    )
    return ticks_df.filter(all_not_null(*BAR_KEY) & has_valid_amounts)


def all_not_null(*columns: str) -> Column:
    """Return true if none of the given columns is null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return ``value_cols`` from each key's latest row by ``order_cols``, plus any ``aggregates``.

    Uses an aggregate rather than a ranking window, so hot keys are reduced before the shuffle.
    """
    latest_row = max_by(struct(*value_cols), struct(*order_cols)).alias("_last")
    aggregated_df = df.groupBy(*keys).agg(latest_row, *aggregates)
    return aggregated_df.select(
        *keys, "_last.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def get_latest_bars(
    ticks_df: DataFrame, order_cols: Sequence[str] = RECEIPT_ORDER
) -> DataFrame:
    """Deduplicate bars by symbol and timestamp, keeping the latest revision by ``order_cols``."""
    return get_latest_per_key(ticks_df, BAR_KEY, order_cols, AMOUNTS)


def get_minute_closes(ticks_df: DataFrame) -> DataFrame:
    """Return each symbol's last close for every minute in which it has a tick.

    The result has at most 1,440 rows per symbol and day, regardless of the number of ticks.
    """
    bucketed_df = ticks_df.withColumn("minute_start", floor_time("ts", 1))
    return get_latest_per_key(
        bucketed_df, ("symbol", "minute_start"), TIME_ORDER, ("close",)
    )
