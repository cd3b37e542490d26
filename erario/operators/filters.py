"""Row filtering and routing, with explicit null handling."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.logic import first_matching_label, holds, in_ranges, all_not_null
from erario.functions.periods import timestamp_ntz_literal, extract_period
from erario.functions.text import parse_number


def exclude_codes(
    df: DataFrame, column: str, excluded_codes: Sequence[object]
) -> DataFrame:
    """Drop rows whose code is null or in `excluded_codes`."""
    return df.filter(all_not_null(column) & ~F.col(column).isin(*excluded_codes))


def filter_pending(
    df: DataFrame, column: str, completed_statuses: Sequence[object]
) -> DataFrame:
    """Drop rows whose status is in `completed_statuses`. Rows with a null status are kept."""
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(*completed_statuses))


def filter_after_date(df: DataFrame, column: str, cutoff: date) -> DataFrame:
    """Keep rows strictly after `cutoff`, treating a plain date as midnight. Rows with a null date are dropped."""
    return df.filter(F.col(column) > timestamp_ntz_literal(cutoff))


def filter_form_codes(
    df: DataFrame, column: str, ranges: Iterable[tuple[int, int]]
) -> DataFrame:
    """Keep rows whose string code parses to a number in one of the inclusive ranges."""
    return df.filter(in_ranges(parse_number(column), ranges))


def filter_from_period(df: DataFrame, column: str, start_period: int) -> DataFrame:
    """Keep rows whose period field starts with a numeric period of `start_period` or later."""
    return df.filter(parse_number(extract_period(column)) >= start_period)


def split_by_condition(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into the rows where `condition` is true and those where it is false or null."""
    return df.filter(condition), df.filter(~holds(condition))


def quarantine_rows(
    df: DataFrame, checks: Mapping[str, Column], reason_col: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and quarantined rows, with the label of the first matching error check in `reason_col`."""
    checked_df = df.withColumn(reason_col, first_matching_label(checks))
    valid_df, quarantined_df = split_by_condition(
        checked_df, F.col(reason_col).isNull()
    )
    return valid_df.drop(reason_col), quarantined_df
