"""Intermediate steps of the freight KPIs as standalone reports, from inspection level to checkpoint level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import rounded_ratio
from erario.plans.freight.indicators import (
    CARRIER,
    CHECKPOINT,
    INSPECTED_AT,
    KILOMETRES,
    KILOS,
    efficiency,
    rank_by_recency,
    scan_inspections,
    total_distance,
    total_taxable_freight,
)
from erario.plans.freight.remote import inspection_facts
from erario.sources.tables import scan_table


def local_inspection_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-scope inspection with its product description and taxable freight."""
    return inspection_facts(
        scan_inspections(spark, data_dir),
        scan_table(spark, data_dir, "code_dictionary"),
    )


def inspection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kg per km for each in-scope inspection."""
    kg_per_km = rounded_ratio(KILOS, KILOMETRES).alias("eficiencia_kg_por_km")
    return scan_inspections(spark, data_dir).select(
        CARRIER, CHECKPOINT, INSPECTED_AT, kg_per_km
    )


def freight_by_product_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum distance and taxable freight by carrier, checkpoint, activity and product code (not description)."""
    grouped = scan_inspections(spark, data_dir).groupBy(
        CARRIER, CHECKPOINT, "actividad", "producto"
    )
    return grouped.agg(total_distance(), total_taxable_freight())


def checkpoint_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kg per km by checkpoint and activity."""
    return (
        scan_inspections(spark, data_dir)
        .groupBy(CHECKPOINT, "actividad")
        .agg(efficiency())
    )


def carriers_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the carriers at each checkpoint by their latest inspection there."""
    latest_inspections = (
        scan_inspections(spark, data_dir)
        .groupBy(CHECKPOINT, CARRIER)
        .agg(F.max(INSPECTED_AT).alias("last_seen"))
    )
    return rank_by_recency(
        latest_inspections, [CHECKPOINT], "last_seen", "recency_rank"
    )
