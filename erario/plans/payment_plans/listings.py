"""Intermediate results between plan snapshots and ledger credits, for tracing a credit's lineage."""

from pyspark.sql import DataFrame, SparkSession

from erario.functions.periods import format_installment, build_period_key
from erario.operators.updates import append_rows
from erario.plans.payment_plans.postings import (
    INPUTS,
    POSTING_COLUMNS,
    to_ledger_format,
    join_plan_owners,
    get_current_items,
    get_plan_creation_dates,
    build_plan_credits,
    get_plan_members,
    build_plan_postings,
    with_plan_column,
)
from erario.schemas import PLAN_ITEM_KEY
from erario.sources.tables import scan_table, scan_tables


def current_plan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each plan item."""
    return get_current_items(scan_table(spark, data_dir, "plan_snapshots"))


def members_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct members of each plan."""
    return get_plan_members(scan_table(spark, data_dir, "plan_records"))


def creation_dates_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan's creation dates, once each."""
    return get_plan_creation_dates(scan_table(spark, data_dir, "plan_records"))


def plan_item_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current plan item with each member and creation date of its plan."""
    return join_plan_owners(
        current_plan_items(spark, data_dir), scan_table(spark, data_dir, "plan_records")
    )


def plan_item_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan item with its formatted installment number, or null if that does not fit in two digits."""
    return _scan_items(spark, data_dir).withColumn(
        "installment", format_installment("numero_cuota")
    )


def plan_item_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan item with the ledger period it is credited to."""
    return _scan_items(spark, data_dir).withColumn(
        "periodo", build_period_key("anio", "numero_cuota")
    )


def undescribed_plan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan credits without the tax and concept descriptions, which require the code dictionary."""
    credits = build_plan_credits(
        *scan_tables(spark, data_dir, "plan_snapshots", "plan_records")
    )
    return credits.select(
        *(name for name in POSTING_COLUMNS if name in credits.columns)
    )


def ledger_with_plan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ledger with plan credits appended, without writing anything."""
    postings = build_plan_postings(*scan_tables(spark, data_dir, *INPUTS))
    return append_rows(
        with_plan_column(scan_table(spark, data_dir, "ledger")),
        to_ledger_format(postings),
    )


def _scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        scan_table(spark, data_dir, "plan_snapshots").select(*PLAN_ITEM_KEY).distinct()
    )
