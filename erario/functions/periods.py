"""Column expressions for monthly periods (YYYYMM), installments and local timestamps."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions import ColumnOrName, as_column
from erario.functions.logic import map_code
from erario.functions.text import parse_number


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal, independent of the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a local timestamp to a date."""
    return as_column(timestamp).cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start))


def extract_period(text: ColumnOrName) -> Column:
    """Extract the six-character period from a raw period field, ignoring any trailing characters."""
    return F.substring(text, 1, 6)


def is_valid_period(period: ColumnOrName) -> Column:
    """Check whether the string is exactly YYYYMM, with a year of at least 0001 and a month from 01 to 12."""
    return as_column(period).rlike(r"\A(?!0000)[0-9]{4}(0[1-9]|1[0-2])\z")


def period_year(period: ColumnOrName) -> Column:
    """Parse the year from the first four characters of a period; return null if they are not numeric."""
    return parse_number(F.substring(period, 1, 4), "int")


def extract_period_month(period: ColumnOrName) -> Column:
    """Parse the month from the fifth and sixth characters of a period; return null if they are not numeric."""
    return parse_number(F.substring(period, 5, 2), "int")


def period_start(period: ColumnOrName) -> Column:
    """Return the first day of the period, or null if the period is invalid."""
    return F.when(
        is_valid_period(period),
        F.make_date(period_year(period), extract_period_month(period), F.lit(1)),
    )


def opens_year(period: ColumnOrName) -> Column:
    """Check whether the period is the first of its year: January, or too short to contain a month."""
    return F.substring(period, 5, 2).isin("01", "")


def previous_period(period: ColumnOrName) -> Column:
    """Return the numeric period minus one. January does not roll back to the previous December."""
    return parse_number(period) - 1


def timestamp_to_period(timestamp: ColumnOrName) -> Column:
    """Format a local timestamp as a YYYYMM period."""
    return F.date_format(to_calendar_date(timestamp), "yyyyMM")


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Count months since the start of year 0, so that consecutive months differ by one across year boundaries."""
    return as_column(year) * 12 + as_column(month) - 1


def period_to_month_index(period: ColumnOrName) -> Column:
    """Convert a period to its `month_index`."""
    return month_index(period_year(period), extract_period_month(period))


def timestamp_to_month_index(timestamp: ColumnOrName) -> Column:
    """Convert a local timestamp or date to its `month_index`."""
    return month_index(F.year(timestamp), F.month(timestamp))


def month_index_to_period(index: ColumnOrName) -> Column:
    """Convert a `month_index` to a YYYYMM integer."""
    index = as_column(index)
    return (F.floor(index / 12) * 100 + index % 12 + 1).cast("int")


def label_installment(installment: ColumnOrName) -> Column:
    """Return `C0` for installment zero (a lump-sum annual payment) and `RC` for any other value, including null."""
    return map_code(installment, {0: "C0"}, default="RC")


def is_installment_out_of_range(installment: ColumnOrName) -> Column:
    """Check whether an installment is outside 0-99, the range of a period's two-digit suffix."""
    return ~as_column(installment).between(0, 99)


def format_installment(installment: ColumnOrName) -> Column:
    """Zero-pad an installment to two digits; return null if it is out of range."""
    digits = F.lpad(as_column(installment).cast("string"), 2, "0")
    return F.when(~is_installment_out_of_range(installment), digits)


def build_period_key(year: ColumnOrName, installment: ColumnOrName) -> Column:
    """Concatenate the year and two-digit installment into a numeric key, skipping null parts."""
    digits = F.concat_ws(
        "", as_column(year).cast("string"), format_installment(installment)
    )
    return F.when(is_installment_out_of_range(installment), None).otherwise(
        digits.try_cast("bigint")
    )
