"""Intermediate steps of the year-to-date conversion, for tracing how a line's result was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import codes
from erario.functions.periods import opens_year, previous_period
from erario.operators.filters import split_by_condition
from erario.operators.updates import repeat_rows
from erario.operators.versions import AMENDMENT
from erario.plans.conversion.rules import (
    AMOUNTS,
    CONVERTED_COLUMNS,
    INPUTS,
    PRIOR_AMOUNTS,
    convert_lines,
    join_previous_period,
    plan_conversion,
    get_qualifying_headers,
    filter_unconverted,
    with_prior_amendment,
)
from erario.schemas import LINE_KEY, LINE_ITEM_KEY, RETURN_KEY
from erario.sources.tables import scan_table, scan_tables


def unconverted_taxed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unconverted lines with a positive tax base and a nonzero tax."""
    lines = filter_unconverted(scan_table(spark, data_dir, "filing_lines"))
    return lines.filter(
        (F.col("base_imponible") > 0) & (F.col("impuesto") != 0)
    ).select(*LINE_KEY, *AMOUNTS)


def unconverted_lines_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unconverted lines, sorted by taxpayer and then by period, newest first."""
    lines = filter_unconverted(scan_table(spark, data_dir, "filing_lines")).select(
        *LINE_KEY
    )
    # The extra sort keys avoid skew by spreading one tax return's lines, even exact duplicates, across tasks.
    tiebreakers = (AMENDMENT, *LINE_ITEM_KEY, F.spark_partition_id())
    return lines.orderBy(
        F.asc_nulls_last("cuit"), F.desc_nulls_first("anticipo"), *tiebreakers
    )


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines the next conversion would accept, each with its `route`: `subtract` or only `mark`."""
    plan = plan_conversion(*scan_tables(spark, data_dir, *INPUTS))
    lines = repeat_rows(plan.filter(F.col("reason").isNull()), "lines").select(
        *LINE_KEY
    )
    later_months, first_month = split_by_condition(lines, ~opens_year("anticipo"))
    return later_months.withColumn("route", F.lit("subtract")).union(
        first_month.withColumn("route", F.lit("mark"))
    )


def ready_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date headers whose submission makes their lines eligible for conversion."""
    return get_qualifying_headers(
        *scan_tables(spark, data_dir, "filings", "submissions")
    )


def prior_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tax return after the first period of its year, with the prior period used as its baseline."""
    returns = (
        scan_table(spark, data_dir, "filings")
        .filter(~opens_year("anticipo"))
        .select(*RETURN_KEY)
        .distinct()
    )
    return returns.withColumn("prior_period", previous_period("anticipo"))


def prior_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header with the previous month's effective amendment as of the header's filing time."""
    filings = scan_table(spark, data_dir, "filings")
    headers = filings.select(*RETURN_KEY, AMENDMENT, "fecha_presentacion")
    return with_prior_amendment(headers, filings, at="fecha_presentacion").drop(
        "prior_period"
    )


def prior_declared_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with the previous month's declared amounts for the same item, as of the line's filing time."""
    lines, filings = scan_tables(spark, data_dir, "filing_lines", "filings")
    lines_with_prior = with_prior_amendment(lines, filings, at="fecha_presentacion")
    return join_previous_period(lines_with_prior, lines).select(
        *LINE_KEY, "prior_amendment", "prior_lines", *PRIOR_AMOUNTS
    )


def conversion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next conversion and return the lines it would subtract from, with their converted values."""
    lines, filings, submissions = scan_tables(spark, data_dir, *INPUTS)
    converted = convert_lines(
        lines.withColumn("was", F.col("procesado_art8")), filings, submissions
    )
    is_newly_processed = (F.col("was") == codes.NO) & (
        F.col("procesado_art8") == codes.YES
    )
    return converted.filter(is_newly_processed & ~opens_year("anticipo")).select(
        *LINE_KEY, *CONVERTED_COLUMNS
    )
