"""Withholding reports: taxpayer listing, reconciliation against returns and payment network ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.logic import first_matching_label, all_not_null
from erario.functions.money import zero_if_null, sum_or_zero
from erario.functions.periods import timestamp_to_period
from erario.operators.graph import page_rank
from erario.plans.returns.current import get_current_headers
from erario.schemas import RETURN_KEY
from erario.sources.tables import scan_table, scan_tables


def withholding_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payee's tax id for every withholding record, including duplicates and nulls."""
    return scan_table(spark, data_dir, "withholdings").select("cuit_a")


def withholding_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the withholdings claimed on each current return with those reported by agents for that month.

    Withholding records are deduplicated, so a redelivered record counts once.
    """
    withholdings, filings = scan_tables(spark, data_dir, "withholdings", "filings")
    claimed = get_current_headers(filings, "retenciones").select(
        *RETURN_KEY, zero_if_null("retenciones").alias("claimed")
    )
    reported = (
        withholdings.filter(all_not_null("cuit_a", "fecha_retencion"))
        .distinct()
        .groupBy(
            F.col("cuit_a").alias("cuit"),
            timestamp_to_period("fecha_retencion").alias("anticipo"),
        )
        .agg(sum_or_zero("importe").alias("reported"))
    )
    difference = zero_if_null("claimed") - zero_if_null("reported")
    state = first_matching_label(
        {
            "no_return": F.col("claimed").isNull(),
            "overclaimed": difference > 0,
            "underclaimed": difference < 0,
        },
        default="match",
    )
    return claimed.join(reported, list(RETURN_KEY), "full").withColumns(
        {
            "claimed": zero_if_null("claimed"),
            "reported": zero_if_null("reported"),
            "difference": difference,
            "state": state,
        }
    )


def withholding_network_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each taxpayer's PageRank in the payment graph, whose edges run from withholding agent to payee.

    A high score indicates large direct or indirect payment inflows. The scores sum to 1.
    """
    edges = (
        scan_table(spark, data_dir, "withholdings")
        .filter((F.col("importe") > 0) & (F.col("cuit_agente") != F.col("cuit_a")))
        .distinct()
        .groupBy(F.col("cuit_agente").alias("source"), F.col("cuit_a").alias("target"))
        .agg(F.sum("importe").alias("weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "cuit")
