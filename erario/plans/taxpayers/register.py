"""Lookups between tax ids, persons and the due date calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import codes
from erario.operators.joins import join_on
from erario.operators.lookups import lookup_unique_or_null, single_value_or_null
from erario.sources.tables import scan_tables

CALENDAR_KEY = (
    "contribuyente",
    "impuesto",
    "concepto_obligacion",
    "anio",
    "numero_cuota",
)


def resolve_person(
    rows: DataFrame, persons: DataFrame, person_id_col: str = "contribuyente"
) -> DataFrame:
    """Add the tax id and name of the person in `person_id_col`; both are null if there is no match."""
    person_lookup = persons.select(
        F.col("sujeto_id").alias(person_id_col), "cuit", "razon_social"
    )
    return join_on(rows, person_lookup, [person_id_col])


def resolve_person_id(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """Add the `sujeto_id` of each row's `cuit`; null unless exactly one person has that tax id."""
    return lookup_unique_or_null(rows, persons, ["cuit"], "sujeto_id")


def filter_monthly_return(rows: DataFrame) -> DataFrame:
    """Filter calendar entries or ledger movements to the monthly return's tax and concept codes."""
    return rows.filter(
        (F.col("impuesto") == codes.MONTHLY_RETURN_TAX)
        & (F.col("concepto_obligacion") == codes.MONTHLY_RETURN_CONCEPT)
    )


def with_due_date(rows: DataFrame, due_calendar: DataFrame, name: str) -> DataFrame:
    """Add column `name` with the return's due date for each `sujeto_id` and month; null if missing or ambiguous."""
    due_dates = filter_monthly_return(due_calendar).withColumnsRenamed(
        {"contribuyente": "sujeto_id", "fecha_primer_vencimiento": name}
    )
    return lookup_unique_or_null(
        rows, due_dates, ["sujeto_id", "anio", "numero_cuota"], name
    )


def taxpayer_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each obligation in the calendar with its taxpayer and due date.

    `dates` counts the distinct due dates, including null. If they conflict, `due` is null.
    """
    due_calendar, persons = scan_tables(spark, data_dir, "due_calendar", "persons")
    obligations = (
        due_calendar.distinct()
        .groupBy(*CALENDAR_KEY)
        .agg(
            F.count("*").alias("dates"),
            single_value_or_null("fecha_primer_vencimiento").alias("due"),
        )
    )
    return resolve_person(obligations, persons).select(
        *CALENDAR_KEY, "cuit", "razon_social", "dates", "due"
    )
