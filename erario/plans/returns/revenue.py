"""Aggregations of declared tax base and tax by sector and by taxpayer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.logic import all_not_null
from erario.functions.money import share, sum_or_zero
from erario.functions.periods import period_year
from erario.operators.aggregates import rollup_with_subtotals, with_group_values
from erario.operators.ordered import add_window_measures, rank, running_sum
from erario.plans.returns.current import get_current_headers, current_lines
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table

SECTOR_LEVELS = {"anio": "year", "cod_grupo": "sector", "cod_subgrupo": "subsector"}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sector_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up taxpayer count, base, tax and effective rate of the current lines by year, sector and subsector."""
    lines = current_lines(
        scan_table(spark, data_dir, "filing_lines"),
        "base_imponible",
        "impuesto",
        *SECTOR_LEVELS
    )
    return rollup_with_subtotals(
        lines,
        SECTOR_LEVELS,
        F.count_distinct("cuit").alias("taxpayers"),
        sum_or_zero("base_imponible").alias("base"),
        sum_or_zero("impuesto").alias("tax"),
    ).withColumn("effective_rate", share("tax", "base"))


def approx_sector_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median and upper percentiles of the tax base per year and sector, for use as audit benchmarks.

    Each estimate is an actual declared base, with a relative rank error of at most 1 / `accuracy`.
    """
    group_keys = ("anio", "cod_grupo")
    lines = current_lines(
        scan_table(spark, data_dir, "filing_lines"), "base_imponible", *group_keys
    )
    estimates = F.percentile_approx(
        "base_imponible", list(QUANTILES.values()), accuracy
    )
    return (
        lines.filter(all_not_null("base_imponible"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("lines"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def taxpayer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank taxpayers with positive annual tax in descending order, with their cumulative share of the year's total."""
    annual_tax = materialize(
        get_current_headers(
            scan_table(spark, data_dir, "filings"), "impuesto_determinado"
        )
        .groupBy(period_year("anticipo").alias("anio"), "cuit")
        .agg(sum_or_zero("impuesto_determinado").alias("tax"))
        .filter(F.col("tax") > 0)
    )
    ranked = add_window_measures(
        annual_tax,
        ["anio"],
        ["tax"],
        {"tax_rank": rank(), "held": running_sum("tax")},
        descending=True,
    )
    return with_group_values(
        ranked, ["anio"], source=annual_tax, year_tax=F.sum("tax")
    ).select(
        "anio",
        "cuit",
        "tax",
        "tax_rank",
        share("held", "year_tax").alias("cumulative_share"),
    )
