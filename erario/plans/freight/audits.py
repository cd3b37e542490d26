"""Freight audits: reconciliation against tax returns and load outlier detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.logic import first_matching_label, all_not_null
from erario.functions.periods import timestamp_to_period
from erario.operators.joins import join_on, semi_join
from erario.operators.quantiles import exact_quantiles
from erario.plans.freight.indicators import (
    CARRIER,
    CHECKPOINT,
    INSPECTED_AT,
    KILOS,
    total_taxable_freight,
)
from erario.plans.returns.current import get_current_headers
from erario.schemas import RETURN_KEY
from erario.sources.tables import scan_table, scan_tables


def freight_versus_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's inspected freight per month with the tax it declared for that month.

    Months with no returns from any taxpayer are excluded, since a missing return is then not meaningful.
    """
    inspections, filings = scan_tables(spark, data_dir, "inspections", "filings")
    monthly_freight = (
        inspections.filter(all_not_null(CARRIER, INSPECTED_AT))
        .groupBy(
            F.col(CARRIER).alias("cuit"),
            timestamp_to_period(INSPECTED_AT).alias("anticipo"),
        )
        .agg(F.count("*").alias("inspections"), total_taxable_freight())
    )
    tax = F.col("impuesto_determinado")
    current_returns = get_current_headers(filings, "impuesto_determinado").select(
        *RETURN_KEY,
        tax.alias("declared_tax"),
        first_matching_label({"declared": tax > 0}, "nil_return").alias("state")
    )
    comparison = monthly_freight.join(current_returns, list(RETURN_KEY), "left").fillna(
        {"state": "no_return"}
    )
    return semi_join(comparison, filings, ["anticipo"])


def freight_load_outliers(
    spark: SparkSession, data_dir: str, *, iqr_multiplier: int = 3
) -> DataFrame:
    """Return inspections whose load is more than `iqr_multiplier` IQRs below its product's Q1 or above its Q3."""
    loads = scan_table(spark, data_dir, "inspections").filter(
        all_not_null("producto", KILOS)
    )
    quartiles = exact_quantiles(
        loads, ["producto"], KILOS, {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    side = first_matching_label(
        {
            "low": F.col(KILOS) < F.col("q1") - margin,
            "high": F.col(KILOS) > F.col("q3") + margin,
        }
    )
    return (
        join_on(loads, quartiles, ["producto"], "inner")
        .select(
            CARRIER,
            CHECKPOINT,
            INSPECTED_AT,
            "producto",
            KILOS,
            "q1",
            "q3",
            side.alias("side"),
        )
        .filter(all_not_null("side"))
    )
