"""The three market analyses, computed from the aggregates of completed windows."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tickwin.functions import messages
from tickwin.functions.metrics import (
    average_close,
    lone_signed_volume,
    profit,
    round_metric,
)
from tickwin.functions.times import floor_time
from tickwin.operators.windows import (
    SLIDING,
    TUMBLING,
    Windows,
    find_window_leaders,
    compute_window_totals,
)

LINE_FORMATS = {
    "moving_average": messages.MOVING_AVERAGE_TEMPLATE,
    "top_profit": messages.TOP_PROFIT_TEMPLATE,
    "top_volume": messages.TOP_VOLUME_TEMPLATE,
}

# Maps each analysis in a report to its window configuration.
Schedule = Mapping[str, Windows]
REPORT_SCHEDULE = {
    "moving_average": SLIDING,
    "top_profit": SLIDING,
    "top_volume": TUMBLING,
}

PREVIEW_TICKS = 10


def run_analyses(totals: DataFrame, windows: Windows = SLIDING) -> dict[str, DataFrame]:
    """Return a DataFrame of ``window_start``, ``symbol`` and ``metric`` for each analysis name.

    - ``moving_average``: each symbol's summed close divided by the window length in minutes.
    - ``top_profit``: the symbol with the greatest summed close minus summed open.
    - ``top_volume``: the symbol with the greatest summed absolute volume, in tumbling windows.

    The tumbling windows are a subset of the sliding ones, so all three share the same totals.
    """
    inputs = dict.fromkeys(LINE_FORMATS, totals) | {
        "top_volume": totals.filter(windows.is_back_to_back())
    }
    return {
        name: _run_analysis(name, inputs[name], windows, col("abs_volume"))
        for name in LINE_FORMATS
    }


def compute_report_totals(
    ticks: DataFrame, schedule: Schedule = REPORT_SCHEDULE
) -> DataFrame:
    """Compute a report's totals by arrival time, with the window length as ``window_minutes``.

    Analyses with the same window length share one aggregation, using a slide that covers them all.
    """
    totals = []
    for size in sorted({windows.size_minutes for windows in schedule.values()}):
        same_size_specs = [
            windows for windows in schedule.values() if windows.size_minutes == size
        ]
        origin = same_size_specs[0].origin_minute
        slides = [
            math.gcd(spec.slide_minutes, spec.origin_minute - origin)
            for spec in same_size_specs
        ]
        shared_totals = compute_window_totals(
            ticks, Windows(size, math.gcd(*slides), origin), time="arrived_at"
        )
        totals.append(shared_totals.withColumn("window_minutes", lit(size)))
    return reduce(DataFrame.unionByName, totals)


def report_lines(totals: DataFrame, schedule: Schedule = REPORT_SCHEDULE) -> DataFrame:
    """Build the report from its totals: each analysis's rows, with a formatted ``message``.

    If a symbol has only one tick in a window, its volume keeps its sign.
    """
    results = {}
    for name, windows in schedule.items():
        is_scheduled = windows.start_every(windows.slide_minutes)
        analysis_totals = totals.filter(
            (col("window_minutes") == windows.size_minutes) & is_scheduled
        )
        result_df = _run_analysis(name, analysis_totals, windows, lone_signed_volume())
        results[name] = result_df.withColumn(
            "message", messages.format_report_line(LINE_FORMATS[name], "metric")
        )
    return union_analyses(results)


def _run_analysis(
    name: str, totals: DataFrame, windows: Windows, volume: Column
) -> DataFrame:
    if name == "moving_average":
        average = round_metric(average_close(windows.size_minutes))
        return totals.select("window_start", "symbol", average.alias("metric"))
    return find_window_leaders(
        totals, profit() if name == "top_profit" else round_metric(volume), "metric"
    )


def union_analyses(results: dict[str, DataFrame]) -> DataFrame:
    """Union the analysis results, identifying each with a leading ``analysis`` column."""
    labelled = [
        df.select(lit(name).alias("analysis"), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def preview_payloads(
    decoded: DataFrame, ticks_per_minute: int = PREVIEW_TICKS
) -> DataFrame:
    """Format the first well-formed payloads per arrival minute, ordered by partition and offset.

    Spark applies the limit within each task before the shuffle, so bursts do not cause skew.
    """
    arrival_window = Window.partitionBy("batch_start").orderBy(
        "partition_id", "record_offset"
    )
    line = messages.format_tick_line(has_bar=~col("reason").eqNullSafe("no_price_data"))
    return (
        decoded.filter("well_formed")
        .withColumn("batch_start", floor_time("arrived_at", 1))
        .withColumn("place", row_number().over(arrival_window))
        .filter(col("place") <= ticks_per_minute)
        .select(
            "batch_start",
            "place",
            "partition_id",
            "record_offset",
            line.alias("message"),
        )
    )
