"""Group aggregates joined back to each row, and rollups with subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import join_on


def with_group_values(
    rows: DataFrame,
    keys: Sequence[str],
    source: DataFrame | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys are grouped like any other value.

    Equivalent to an unordered window, but computed as an aggregation and a join so that no task has to hold
    a whole group. Pass `source` to aggregate the same rows from an earlier, cheaper stage instead.
    """
    grouped = (rows if source is None else source).groupBy(*keys)
    aggregated = grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_on(rows, aggregated, keys, nulls_match=True)


def distinct_count_over(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add column `name` with the number of distinct non-null values of `column` in the row's group."""
    return with_group_values(rows, keys, source, **{name: F.count_distinct(column)})


def rollup_with_subtotals(
    rows: DataFrame, levels: dict[str, str], *aggregates: Column
) -> DataFrame:
    """Aggregate at every level of a hierarchy. `levels` maps each column to its level name, from the top down.

    The `level` column (`all` for the grand total) distinguishes a subtotal from a group whose key is null.
    """
    level_names = F.array(*map(F.lit, [*reversed(levels.values()), "all"]))
    rolled_up = rows.rollup(*levels).agg(
        F.get(level_names, F.bit_count(F.grouping_id())).alias("level"), *aggregates
    )
    return rolled_up.select(
        "level", *(column for column in rolled_up.columns if column != "level")
    )
