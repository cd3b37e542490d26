"""Exact decimal arithmetic on monetary amounts."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from erario import codes
from erario.functions import ColumnOrName, as_column
from erario.schemas import GRAND_TOTAL, MONEY_TOTAL


class SignedAmount(NamedTuple):
    """An amount stored in two string columns of a raw record: a sign flag and a magnitude."""

    sign: str
    magnitude: str

    def _text(self) -> Column:
        sign_prefix = F.when(F.col(self.sign) == codes.NEGATIVE_SIGN, "-")
        return F.trim(F.concat_ws("", sign_prefix, self.magnitude))

    def value(self) -> Column:
        """Parse the amount, rounding half away from zero to cents; return null if it is blank or invalid."""
        text = self._text()
        return F.when(
            text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(MONEY_TOTAL)
        )

    def is_invalid(self) -> Column:
        """Check whether a non-blank amount is not a plain decimal number or overflows. Never returns null."""
        return (self._text() != "") & self.value().isNull()


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null decimal amount with zero, preserving its type."""
    return F.coalesce(amount, F.lit(Decimal(0)))


def clamp_non_negative(amount: ColumnOrName) -> Column:
    """Replace a negative or null decimal amount with zero."""
    return F.greatest(amount, F.lit(Decimal(0)))


def total(amount: ColumnOrName, data_type: DecimalType = GRAND_TOTAL) -> Column:
    """Aggregate function: sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(data_type)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning zero if there are no non-null values."""
    return zero_if_null(total(amount))


def fit(amount: ColumnOrName, data_type: DecimalType) -> Column:
    """Cast the amount to a narrower decimal type, returning null on overflow."""
    return as_column(amount).try_cast(data_type)


def overflows_type(amount: ColumnOrName, data_type: DecimalType) -> Column:
    """Check whether the amount is non-null and overflows `data_type`. Never returns null."""
    return as_column(amount).isNotNull() & fit(amount, data_type).isNull()


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Divide two decimals, rounding half away from zero; return null if the denominator is zero.

    Spark may round a high-precision quotient to as few as six decimal places. To avoid double-rounding errors,
    the quotient is first truncated exactly to `scale + 1` places. `scale` must be at most five.
    """
    scaled_numerator = as_column(numerator) * 10 ** (scale + 1)
    integer_quotient = F.try_divide(
        scaled_numerator - F.try_mod(scaled_numerator, denominator), denominator
    )
    return F.round(integer_quotient * Decimal(1).scaleb(-scale - 1), scale).cast(
        DecimalType(38, scale)
    )


def ratio_of_sums(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Aggregate function: return the `rounded_ratio` of two sums, each ignoring nulls independently."""
    return rounded_ratio(F.sum(numerator), F.sum(denominator), scale)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
