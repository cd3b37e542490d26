"""Freight KPIs: totals and efficiency (kg per km)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from erario import codes
from erario.functions.logic import all_not_null
from erario.functions.money import ratio_of_sums, total
from erario.operators.filters import filter_after_date
from erario.operators.lookups import add_code_description, lookup_one
from erario.operators.ordered import add_window_measures, rank
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table

CARRIER = "cuit_transportista"
CHECKPOINT = "puesto_control"
INSPECTED_AT = "fecha_relevamiento"
KILOS = "kg_base_calculo"
KILOMETRES = "km_recorridos"


def scan_inspections(
    spark: SparkSession, data_dir: str, *, after: datetime = codes.FREIGHT_CUTOFF_DATE
) -> DataFrame:
    """Read the inspections in scope for the freight reports: those strictly after the cutoff."""
    return filter_after_date(
        scan_table(spark, data_dir, "inspections"), INSPECTED_AT, after
    )


def taxable_freight() -> Column:
    """Return an inspection's taxable amount: kilograms times kilometres."""
    return F.col(KILOS) * F.col(KILOMETRES)


def total_distance() -> Column:
    """Sum the distance travelled as `total_km_recorridos`."""
    return total(KILOMETRES).alias("total_km_recorridos")


def total_taxable_freight() -> Column:
    """Sum the taxable freight as `total_monto_imponible`."""
    return total(taxable_freight(), DecimalType(38, 4)).alias("total_monto_imponible")


def efficiency() -> Column:
    """Aggregate kg per km as `eficiencia_kg_por_km`, which is null if the total distance is zero or null."""
    return ratio_of_sums(KILOS, KILOMETRES).alias("eficiencia_kg_por_km")


def add_product_description(
    inspections: DataFrame, code_dictionary: DataFrame
) -> DataFrame:
    """Add `producto_desc` and rename the carrier column to `cuit_consignatario`, as used in the freight reports."""
    enriched = add_code_description(
        inspections, code_dictionary, codes.PRODUCT_CATALOG, "producto", "producto_desc"
    )
    return enriched.withColumnRenamed(CARRIER, "cuit_consignatario")


def rank_by_recency(
    df: DataFrame, partition_keys: Sequence[str], time_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: each row's rank within its partition, newest first. Ties share a rank and leave gaps.

    Avoids a plain window function because there are only a few checkpoints, so each partition would be very large.
    """
    ranked = add_window_measures(
        materialize(df), partition_keys, [time_col], {rank_col: rank()}, descending=True
    )
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def compute_freight_indicators(
    inspections: DataFrame, code_dictionary: DataFrame
) -> DataFrame:
    """Compute totals, efficiency and recency rank per carrier, checkpoint, activity and product description."""
    aggregated = (
        add_product_description(inspections, code_dictionary)
        .groupBy("cuit_consignatario", CHECKPOINT, "actividad", "producto_desc")
        .agg(
            total_distance(),
            total_taxable_freight(),
            efficiency(),
            F.max(INSPECTED_AT).alias("last_seen"),
        )
    )
    return rank_by_recency(
        aggregated, [CHECKPOINT], "last_seen", "ranking_fecha_relevamiento"
    ).drop("last_seen")


def freight_kpis(
    spark: SparkSession, data_dir: str, *, after: datetime = codes.FREIGHT_CUTOFF_DATE
) -> DataFrame:
    """Return distance, taxable freight and kg per km by carrier, checkpoint, activity and product.

    Rows are ranked within each checkpoint by their latest inspection. Products with the same
    description are grouped together, as are all unknown products.
    """
    inspections = scan_inspections(spark, data_dir, after=after)
    return compute_freight_indicators(
        inspections, scan_table(spark, data_dir, "code_dictionary")
    )


def freight_by_carrier(
    spark: SparkSession, data_dir: str, *, after: datetime = codes.FREIGHT_CUTOFF_DATE
) -> DataFrame:
    """Return freight totals per carrier, enriched from `persons` when there is exactly one match."""
    carriers = (
        scan_inspections(spark, data_dir, after=after)
        .groupBy(CARRIER)
        .agg(
            F.count("*").alias("inspections"),
            F.count_distinct(CHECKPOINT).alias("checkpoints"),
            F.max(INSPECTED_AT).alias("last_seen"),
            total_distance(),
            total_taxable_freight(),
        )
    )
    persons = scan_table(spark, data_dir, "persons").withColumnRenamed("cuit", CARRIER)
    enriched = lookup_one(
        carriers, persons, [CARRIER], ["sujeto_id", "razon_social"], "person_matches"
    )
    return enriched.select(
        CARRIER, "person_matches", "sujeto_id", "razon_social", *carriers.columns[1:]
    )


def approx_frequent_carriers(
    spark: SparkSession,
    data_dir: str,
    *,
    after: datetime = codes.FREIGHT_CUTOFF_DATE,
    min_share: float = 0.01
) -> DataFrame:
    """Return the carriers with at least `min_share` of a checkpoint's inspections, with approximate counts.

    Each task shuffles one frequent-items sketch per checkpoint, regardless of carrier cardinality. The
    sketch error is under 10% of `min_share`, and the threshold is lowered by that margin, so there are no
    false negatives and no carrier below 80% of `min_share` is returned.
    """
    top_k = F.lit(round(2 / min_share))
    max_items_tracked = F.lit(round(100 / min_share))
    top_carriers = F.call_function(
        "approx_top_k", F.col(CARRIER), top_k, max_items_tracked
    )
    return (
        scan_inspections(spark, data_dir, after=after)
        .filter(all_not_null(CARRIER))
        .groupBy(CHECKPOINT)
        .agg(
            F.count("*").alias("checkpoint_inspections"), top_carriers.alias("carriers")
        )
        .select(
            CHECKPOINT,
            F.inline("carriers").alias(CARRIER, "inspections"),
            "checkpoint_inspections",
        )
        .filter(
            F.col("inspections") >= F.col("checkpoint_inspections") * (0.9 * min_share)
        )
    )
