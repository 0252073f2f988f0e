"""Optimizer barrier that prevents Catalyst from duplicating expensive work."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def add_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown and column pruning for ``columns`` (default: all).

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a payload once per condition. It also prunes each plan branch independently, so two uses
    of one aggregate no longer match and the input is scanned twice. Neither rule crosses a
    generator, and this one emits exactly one row per input row, leaving the data unchanged.
    """
    barrier_cols = columns or df.columns
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in barrier_cols]
    return df.select(*passthrough_cols, inline(array(struct(*barrier_cols))))
