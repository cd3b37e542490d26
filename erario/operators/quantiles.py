"""Exact quantiles over groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.logic import all_not_null
from erario.operators.aggregates import with_group_values
from erario.operators.ordered import add_window_measures, running_sum
from erario.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per group with the nearest-rank method, without interpolation.

    For n non-null values, quantile q is the value at sorted position ceil(q * n). Spark's built-in exact
    percentiles are avoided because they hold all of a group's values in one task's memory.
    """

    def value_at_quantile(quantile: Fraction) -> Column:
        reaches_quantile = (
            F.col("_reached") * quantile.denominator
            >= F.col("_size") * quantile.numerator
        )
        return F.min(F.when(reaches_quantile, F.col(value_col)))

    value_counts = materialize(
        df.filter(all_not_null(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    return (
        add_window_measures(
            value_counts, keys, [value_col], {"_reached": running_sum("_count")}
        )
        .transform(with_group_values, keys, source=value_counts, _size=F.sum("_count"))
        .groupBy(*keys)
        .agg(
            *(
                value_at_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )
