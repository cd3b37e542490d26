"""Sessionization: merging overlapping or nearby time intervals."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.periods import timestamp_ntz_literal


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart. A single event also counts as an interval.

    Intervals that start in the same time bucket of width `max_gap` always belong to the same session. They are
    pre-aggregated, so the window sees one row per bucket even for a hot key. The `aggregates` are therefore
    applied twice, and each must produce a column with the same name and meaning as its input.
    """
    agg_exprs = (
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *aggregates,
    )
    time_bucket = F.call_function(
        "div", F.col(start_col) - timestamp_ntz_literal(datetime.min), F.lit(max_gap)
    )
    window = Window.partitionBy(*keys).orderBy("_cell")
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, time_bucket.alias("_cell"))
        .agg(*agg_exprs)
        .withColumn(
            "_after_break", F.col(start_col) - previous_max_end > F.lit(max_gap)
        )
        .withColumn("_session", F.count_if("_after_break").over(window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
