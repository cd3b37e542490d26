"""Header and line queries that expose individual steps of the tax return jobs for inspection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import fit, overflows_type
from erario.functions.periods import timestamp_ntz_literal, period_start
from erario.functions.text import display_name
from erario.operators.filters import quarantine_rows
from erario.operators.updates import update_by_key
from erario.operators.versions import AMENDMENT, period_deltas, add_previous_values
from erario.plans.returns.checks import line_faults
from erario.plans.returns.current import (
    original_amount,
    get_current_headers,
    current_lines,
    flag_latest_filing,
    join_header_lines,
)
from erario.plans.taxpayers.register import resolve_person_id, with_due_date
from erario.schemas import (
    HEADER_KEY,
    LINE_KEY,
    MONEY,
    RETURN_KEY,
    SERIES_KEY,
    VERSION_KEY,
)
from erario.sources.tables import scan_table, scan_tables


def latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest amendment of each line, with all columns."""
    return current_lines(scan_table(spark, data_dir, "filing_lines"))


def lines_with_previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each current line's amounts, rate and filing time alongside those of its previous filed period."""
    value_columns = (
        "fecha_presentacion",
        "base_imponible",
        "alicuota_declarada",
        "impuesto",
        "base_imponible_art8",
    )
    lines = current_lines(scan_table(spark, data_dir, "filing_lines"), *value_columns)
    return add_previous_values(
        lines,
        SERIES_KEY,
        "anticipo",
        {name: f"{name}_anterior" for name in value_columns},
    )


def return_tax_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each current return's tax and its change from the taxpayer's previous return."""
    headers = get_current_headers(
        scan_table(spark, data_dir, "filings"), "impuesto_determinado"
    )
    return period_deltas(headers, ["cuit"], "anticipo", ["impuesto_determinado"])


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current lines whose declared rate differs from that of their previous filed period."""
    return (
        scan_table(spark, data_dir, "filing_lines")
        .transform(current_lines, "alicuota_declarada")
        .transform(period_deltas, SERIES_KEY, "anticipo", ["alicuota_declarada"])
        .filter(F.col("alicuota_declarada_delta") != 0)
    )


def lines_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each line that has a matching header, with its header count and earliest filing time."""
    lines, filings = scan_tables(spark, data_dir, "filing_lines", "filings")
    header_stats = filings.groupBy(*VERSION_KEY).agg(
        F.count("*").alias("headers"), F.min("fecha_presentacion").alias("filed")
    )
    return join_header_lines(lines, header_stats).select(
        *LINE_KEY, "impuesto", "headers", "filed"
    )


def lines_as_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each line's base and tax as originally declared, before any conversion."""
    return scan_table(spark, data_dir, "filing_lines").select(
        *LINE_KEY,
        original_amount("base_imponible").alias("declared_base"),
        original_amount("impuesto").alias("declared_tax"),
    )


def bases_net_of_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's base minus its tax, flagging overflows caused by placeholder amounts."""
    net_base = F.col("base_imponible") - F.col("impuesto")
    return scan_table(spark, data_dir, "filing_lines").select(
        *LINE_KEY,
        fit(net_base, MONEY).alias("net_base"),
        overflows_type(net_base, MONEY).alias("out_of_range"),
    )


def faulty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines with a missing key, missing amount or malformed period, each with its rejection reason."""
    _, invalid_lines = quarantine_rows(
        scan_table(spark, data_dir, "filing_lines"), line_faults()
    )
    return invalid_lines.select(*LINE_KEY, "reason")


def headers_per_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers of each return."""
    return (
        scan_table(spark, data_dir, "filings")
        .groupBy(*RETURN_KEY)
        .agg(F.count("*").alias("headers"))
    )


def highest_amendments(
    spark: SparkSession, data_dir: str, *, as_of: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """List each return's highest amendment number filed by `as_of`, or null if none had been filed."""
    amendment_as_of = F.when(
        F.col("fecha_presentacion") <= timestamp_ntz_literal(as_of), F.col(AMENDMENT)
    )
    return (
        scan_table(spark, data_dir, "filings")
        .groupBy(*RETURN_KEY)
        .agg(F.max(amendment_as_of).alias(AMENDMENT))
    )


def recomputed_latest_flags(
    spark: SparkSession, data_dir: str, *, rule: str = "count"
) -> DataFrame:
    """List each header with its latest-version flag recomputed using the `count` or `max` rule."""
    return flag_latest_filing(scan_table(spark, data_dir, "filings"), rule=rule).select(
        *HEADER_KEY, "ultima_presentacion"
    )


def header_period_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header's stored period start date alongside the date parsed from its period string."""
    headers = scan_table(spark, data_dir, "filings")
    return headers.select(
        *HEADER_KEY, "anticipo_fecha", period_start("anticipo").alias("period_start")
    )


def header_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header with its filer's person ID, or null if the tax ID matches no person or several."""
    return resolve_person_id(
        *scan_tables(spark, data_dir, "filings", "persons")
    ).select(*HEADER_KEY, "sujeto_id")


def header_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header with its due date from the calendar, or null if the date is missing or ambiguous."""
    filings, persons, due_calendar = scan_tables(
        spark, data_dir, "filings", "persons", "due_calendar"
    )
    return with_due_date(
        resolve_person_id(filings, persons), due_calendar, "due"
    ).select(*HEADER_KEY, "due")


def headers_with_registered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header with its taxpayer's current name, keeping the stored name unless exactly one person matches."""
    filings, persons = scan_tables(spark, data_dir, "filings", "persons")
    registered_names = persons.groupBy("cuit").agg(
        F.count("*").alias("persons"), F.max(display_name()).alias("razon_social")
    )
    updated_headers = update_by_key(
        filings, registered_names.filter("persons = 1"), ["cuit"], ["razon_social"]
    )
    return updated_headers.select(*HEADER_KEY, "razon_social")
