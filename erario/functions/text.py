"""String expressions for parsing numbers and formatting names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions import ColumnOrName, as_column


def is_numeric(text: ColumnOrName) -> Column:
    """Check whether the string is non-empty and contains only ASCII digits."""
    return as_column(text).rlike(r"\A[0-9]+\z")


def has_non_digit(text: ColumnOrName) -> Column:
    """Check whether the string contains any character other than an ASCII digit. False for an empty string."""
    return as_column(text).rlike("[^0-9]")


def parse_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a digit string as an integer; return null for signs, spaces, letters or overflow."""
    return F.when(is_numeric(text), as_column(text).try_cast(data_type))


def display_name(
    surname: ColumnOrName = "razon_social", given_name: ColumnOrName = "nombre"
) -> Column:
    """Concatenate the surname and given name with a space. The space is kept even if either part is null."""
    return F.concat_ws("", surname, F.lit(" "), given_name)


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase the name, collapse repeated spaces, and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))
