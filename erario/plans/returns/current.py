"""Select and flag the current headers and lines of amended returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import all_not_null, to_yes_no_flag
from erario.functions.periods import is_valid_period
from erario.operators.joins import join_on
from erario.operators.versions import AMENDMENT, get_latest_amendments
from erario.schemas import RETURN_KEY, SERIES_KEY, VERSION_KEY

# Maps each rule for identifying a return's latest version to its output flag column.
LATEST_FLAG_COLUMNS = {"count": "count_flag", "max": "max_flag"}


def get_current_headers(filings: DataFrame, *columns: str) -> DataFrame:
    """Select the key, amendment number and `columns` from the latest header of each return with a valid period."""
    return get_latest_amendments(
        filings.filter(all_not_null("cuit") & is_valid_period("anticipo")),
        RETURN_KEY,
        columns,
    )


def current_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select the latest amendment per series and period, with its key and `columns` (all columns by default).

    Deduplication is per line, so an activity that a later amendment removed is still included.
    """
    return get_latest_amendments(lines, [*SERIES_KEY, "anticipo"], columns or None)


def original_amount(column: str) -> Column:
    """Return a line's amount as originally declared, before any conversion to a monthly amount."""
    return F.coalesce(f"{column}_art8", column)


def join_header_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join lines to headers on the version key. The inputs must not share any other columns."""
    return join_on(lines, headers, VERSION_KEY, "inner")


def is_multi_jurisdiction() -> Column:
    """Check whether a header belongs to a multi-jurisdiction taxpayer."""
    return F.col("tipo_contri") == codes.MULTI_JURISDICTION


def with_latest_flags(
    filings: DataFrame, touched: DataFrame | None = None
) -> DataFrame:
    """Add both latest-version flags to the multi-jurisdiction headers of the `touched` returns (all by default).

    `max_flag` marks the highest amendment. `count_flag` marks the amendment numbered header count minus one, which
    is equivalent only if amendments are numbered 0, 1, 2, ... without gaps. Both flags are null for other headers.
    """
    return_stats = filings.groupBy(*RETURN_KEY).agg(
        F.count("*").alias("_headers"), F.max(AMENDMENT).alias("_highest")
    )
    if touched is not None:
        return_stats = return_stats.join(
            touched.select(*RETURN_KEY).distinct(), list(RETURN_KEY), "left_semi"
        )
    should_flag = all_not_null("_headers") & is_multi_jurisdiction()
    amendment = F.col(AMENDMENT)
    flags = {
        "count_flag": F.when(
            should_flag, to_yes_no_flag(amendment == F.col("_headers") - 1)
        ),
        "max_flag": F.when(should_flag, to_yes_no_flag(amendment == F.col("_highest"))),
    }
    return (
        join_on(filings, return_stats, RETURN_KEY)
        .withColumns(flags)
        .drop("_headers", "_highest")
    )


def flag_latest_filing(
    filings: DataFrame, touched: DataFrame | None = None, rule: str = "count"
) -> DataFrame:
    """Recompute `ultima_presentacion` using the `count` or `max` rule from `with_latest_flags`."""
    updated_flag = F.coalesce(LATEST_FLAG_COLUMNS[rule], "ultima_presentacion")
    return (
        with_latest_flags(filings, touched)
        .withColumn("ultima_presentacion", updated_flag)
        .select(filings.columns)
    )
