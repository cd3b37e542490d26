"""Predicate, flag and label expressions with explicit null handling."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario import codes
from erario.functions import ColumnOrName, as_column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def holds(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return all_of(as_column(column).isNotNull() for column in columns)


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check for null-safe inequality (SQL `IS DISTINCT FROM`)."""
    return ~as_column(left).eqNullSafe(as_column(right))


def in_ranges(column: ColumnOrName, ranges: Iterable[tuple[int, int]]) -> Column:
    """Check whether the value falls within any of the inclusive ranges."""
    return any_of(as_column(column).between(low, high) for low, high in ranges)


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `default`. A null condition does not match."""
    return F.coalesce(
        *(F.when(rule, label) for label, rule in rules.items()),
        F.lit(default).cast("string")
    )


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules as an array."""
    return F.array_compact(
        F.array(*(F.when(rule, label) for label, rule in rules.items()))
    )


def to_yes_no_flag(condition: Column) -> Column:
    """Convert a condition to a yes/no flag, treating null as no."""
    return F.when(condition, codes.YES).otherwise(codes.NO)


def map_code(
    code: ColumnOrName, labels: Mapping[object, str], default: str | None = None
) -> Column:
    """Map a code to its label. A `None` key matches null, and unmapped codes return `default`."""
    cases = (
        F.when(as_column(code).eqNullSafe(value), label)
        for value, label in labels.items()
    )
    return F.coalesce(*cases, F.lit(default).cast("string"))


def nulls_high_sort_keys(column: ColumnOrName) -> list[Column]:
    """Return sort keys that rank null above every non-null value."""
    return [as_column(column).isNull(), as_column(column)]
