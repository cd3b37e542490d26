"""Filing compliance: reconcile the monthly returns due with those filed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.logic import first_matching_label, all_not_null
from erario.functions.periods import days_between, month_index, month_index_to_period
from erario.operators.lookups import single_value_or_null
from erario.plans.taxpayers.register import filter_monthly_return, resolve_person
from erario.schemas import RETURN_MONTH_KEY
from erario.sources.tables import scan_tables

INPUTS = ("due_calendar", "persons", "filings")


def get_returns_due(
    due_calendar: DataFrame, persons: DataFrame, filings: DataFrame
) -> DataFrame:
    """Return one row per taxpayer and month due, with the `due` date, `filed` flag and `first_filed` timestamp."""
    returns_due = (
        resolve_person(filter_monthly_return(due_calendar), persons)
        .filter(all_not_null(*RETURN_MONTH_KEY))
        .groupBy(*RETURN_MONTH_KEY)
        .agg(single_value_or_null("fecha_primer_vencimiento").alias("due"))
    )
    returns_filed = filings.groupBy(*RETURN_MONTH_KEY).agg(
        F.lit(True).alias("filed"), F.min("fecha_presentacion").alias("first_filed")
    )
    return returns_due.join(returns_filed, list(RETURN_MONTH_KEY), "left").fillna(
        {"filed": False}
    )


def filing_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each monthly return due as on time, late, missing or unknown. Filing on the due date is on time."""
    delay_days = days_between("due", "first_filed")
    days_late = F.when(delay_days < 0, 0).otherwise(delay_days)
    status = first_matching_label(
        {
            "missing": ~F.col("filed"),
            "unknown": delay_days.isNull(),
            "late": delay_days > 0,
        },
        "on_time",
    )
    return get_returns_due(*scan_tables(spark, data_dir, *INPUTS)).select(
        *RETURN_MONTH_KEY,
        "due",
        "first_filed",
        days_late.alias("days_late"),
        status.alias("status")
    )


def non_filing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each taxpayer's streaks of consecutive months due but not filed, and flag those still ongoing."""
    month = F.col("month")
    taxpayer_window = Window.partitionBy("cuit")
    return (
        get_returns_due(*scan_tables(spark, data_dir, *INPUTS))
        .filter(F.col("anio").between(1, 9999) & F.col("numero_cuota").between(1, 12))
        .withColumn("month", month_index("anio", "numero_cuota"))
        .withColumn("last_owed", F.max(month).over(taxpayer_window))
        .filter(~F.col("filed"))
        # Gaps and islands: the month index minus the row number is constant within a streak.
        .withColumn(
            "spell", month - F.row_number().over(taxpayer_window.orderBy(month))
        )
        .groupBy("cuit", "spell")
        .agg(
            month_index_to_period(F.min(month)).alias("first_period"),
            month_index_to_period(F.max(month)).alias("last_period"),
            F.count("*").cast("int").alias("months"),
            (F.max(month) == F.max("last_owed")).alias("ongoing"),
        )
        .drop("spell")
    )
