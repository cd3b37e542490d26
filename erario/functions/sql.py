"""DuckDB equivalents of the column functions, used in each job's reference SQL."""

from erario.schemas import TABLE_SCHEMAS


def parse_numeric_sql(expr: str) -> str:
    """Build SQL that parses a digit string as an integer and returns null for anything else."""
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS HUGEINT) END)"


def is_valid_period_sql(expr: str) -> str:
    """Build SQL that checks whether a string is a valid YYYYMM period."""
    return f"(length({expr}) = 6 AND {parse_numeric_sql(expr)} > 100 AND {parse_numeric_sql(expr)} % 100 BETWEEN 1 AND 12)"


def _signed_text_sql(sign: str, magnitude: str) -> str:
    return f"trim(concat(CASE WHEN {sign} = '1' THEN '-' END, {magnitude}), ' ')"


def signed_amount_sql(sign: str, magnitude: str) -> str:
    """Build SQL that parses a sign flag and a magnitude into a decimal amount."""
    expr = _signed_text_sql(sign, magnitude)
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({expr} AS DECIMAL(20, 2)) END)"


def is_invalid_signed_amount_sql(sign: str, magnitude: str) -> str:
    """Build SQL that checks whether a signed amount is non-blank and cannot be parsed."""
    return f"({_signed_text_sql(sign, magnitude)} <> '' AND {signed_amount_sql(sign, magnitude)} IS NULL)"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two scale-2 decimals and rounds to two places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend, divisor = (
        f"abs({value} * 100)::HUGEINT" for value in (numerator, denominator)
    )
    hundredths = f"(200 * {dividend} + {divisor}) // nullif(2 * {divisor}, 0) * sign({numerator}) * sign({denominator})"
    return f"(({hundredths})::DECIMAL(34, 0) * 0.01)::DECIMAL(38, 2)"


def order_by_all_desc_sql(table: str) -> str:
    """Build an ORDER BY list that sorts by all of a table's columns, descending with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in TABLE_SCHEMAS[table].names)


def latest(table: str, keys: str) -> str:
    """Build a QUALIFY clause that keeps the highest amendment per key, breaking ties by all columns descending."""
    order_by = f"numero_rectificativa DESC NULLS LAST, {order_by_all_desc_sql(table)}"
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"
