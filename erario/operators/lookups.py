"""Lookup joins that avoid fan-out when the lookup table has duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions import ColumnOrName
from erario.operators.joins import join_on


def has_single_value(column: ColumnOrName) -> Column:
    """Return an aggregate that is true if a group has only one distinct value, counting null as a value."""
    non_null_count = F.count(column)
    return (non_null_count == 0) | (
        (non_null_count == F.count("*")) & (F.min(column) == F.max(column))
    )


def single_value_or_null(column: ColumnOrName) -> Column:
    """Return an aggregate for the group's only distinct value, or null if it has several."""
    return F.when(has_single_value(column), F.min(column))


def lookup_one(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    matches: str = "matches",
) -> DataFrame:
    """Add `values` from the single row of `table` that matches on `keys`, and the match count as `matches`.

    With no match or multiple matches, even identical ones, the values are null; the count distinguishes the cases.
    """
    match_count = F.count("*")
    lookup_df = table.groupBy(*keys).agg(
        match_count.alias(matches),
        *(F.when(match_count == 1, F.max(value)).alias(value) for value in values)
    )
    return join_on(rows, lookup_df, keys).fillna({matches: 0})


def lookup_unique_or_null(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `value_col` from `table` if all rows matching on `keys` have the same value, and null otherwise."""
    return join_on(
        rows,
        table.groupBy(*keys).agg(single_value_or_null(value_col).alias(value_col)),
        keys,
    )


def add_code_description(
    rows: DataFrame, dictionary: DataFrame, catalog: str, code_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the description of `code_col` in the given dictionary catalog, or null for an unknown code."""
    entries = dictionary.filter(F.col("catalogo") == catalog)
    return join_on(
        rows,
        entries.select(
            F.col("codigo").alias(code_col), F.col("descripcion").alias(output_col)
        ),
        [code_col],
    )
