"""Detection of correlated symbols, which should not be treated as independent winners.

The transforms expect the output of ``filter_positive_price_ticks``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tickwin.functions.metrics import relative_return
from tickwin.functions.times import period_number
from tickwin.operators.components import connected_components
from tickwin.operators.correlation import (
    MatchCriteria,
    find_correlated_pairs,
    build_correlation_edges,
)
from tickwin.operators.skew import join_lookup
from tickwin.operators.ticks import filter_positive_price_ticks
from tickwin.operators.windows import TUMBLING, Windows, compute_window_totals
from tickwin.sources.tables import read_tick_history
from tickwin.workspace import materialize, releasing_copies


def _build_gain_series(ticks: DataFrame, windows: Windows) -> DataFrame:
    return compute_window_totals(ticks, windows).select(
        col("symbol").alias("series"),
        period_number("window_start", windows.slide_minutes).alias("period"),
        relative_return().alias("value"),
    )


@releasing_copies
def correlated_symbols(
    ticks: DataFrame, windows: Windows = TUMBLING, rule: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Find symbol pairs whose returns are correlated over the windows in which both have ticks."""
    pairs = find_correlated_pairs(_build_gain_series(ticks, windows), rule)
    return pairs.toDF("symbol_a", "symbol_b", "shared_windows", "correlation")


@releasing_copies
def symbol_groups(
    ticks: DataFrame, windows: Windows = TUMBLING, rule: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Group symbols by connected component of the correlation graph, labeled by minimum symbol."""
    edges = build_correlation_edges(_build_gain_series(ticks, windows), rule)
    members = connected_components(edges).withColumnRenamed("node", "symbol")
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    group_assignments = join_lookup(
        members, materialize(groups, "groups"), ("component",)
    )
    return (
        ticks.select("symbol")
        .distinct()
        .join(group_assignments, "symbol", "left")
        .select(
            "symbol",
            coalesce("group_symbol", "symbol").alias("group_symbol"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def correlated_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbol pairs whose ten-minute returns have a correlation of at least 0.7."""
    return correlated_symbols(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of symbols connected directly or transitively by correlated returns."""
    return symbol_groups(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )
