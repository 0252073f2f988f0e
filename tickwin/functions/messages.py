"""Templates and column expressions for formatting report lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    regexp_replace,
    when,
)

from tickwin.functions.payloads import BAR_FIELDS

# Downstream consumers match on this exact wording, including the space before the comma.
MOVING_AVERAGE_TEMPLATE = "Moving Average Closing price of %s is %s"
TOP_PROFIT_TEMPLATE = (
    "Stock with highest profit in last interval is %s with a profit of %s"
)
TOP_VOLUME_TEMPLATE = (
    "Stock with highest volume trade in last interval is %s , with volume %s"
)
TICK_TEMPLATE = "StockInfo{symbol='%s', timestamp='%s', priceData=%s}"
BAR_TEMPLATE = "PriceData{close=%s, high=%s, open=%s, low=%s, volume=%s}"


def format_double(number: Column) -> Column:
    """Format a double as its shortest round-trip string: ``5.5``, ``5.0E-4``, ``1.25E7``, ``NaN``.

    Equivalent to a string cast, except that Java before 19 emits extra digits for some very large
    and very small numbers (2e23 as ``1.9999999999999998E23``); those are reformatted more compactly.
    """
    text = number.cast("string")
    round_trip_candidates = []
    for precision in (14, 15, 16):
        candidate = format_string(f"%.{precision}E", number)
        round_trip_candidates.append(
            when(candidate.try_cast("double") == number, candidate)
        )
    trimmed = regexp_replace(
        coalesce(*round_trip_candidates, text), r"(\.\d+?)0*E\+?(-?)0*", "$1E$2"
    )
    return when(text.contains("E") & (length(text) > 18), trimmed).otherwise(text)


def format_report_line(template: str, metric: str) -> Column:
    """Format a report line from the row's symbol and metric; a null symbol prints as ``null``."""
    return format_string(template, "symbol", format_double(col(metric)))


def format_tick_line(has_bar: Column) -> Column:
    """Format a decoded payload as text, preserving its original timestamp string."""
    bar_text = format_string(
        BAR_TEMPLATE, *[format_double(col(name)) for name in BAR_FIELDS]
    )
    return format_string(TICK_TEMPLATE, "symbol", "time_text", when(has_bar, bar_text))
