"""Taxpayer profiles: one row per taxpayer, aggregated across the tax administration's tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import all_not_null
from erario.functions.money import sum_or_zero
from erario.functions.text import display_name
from erario.plans.ledger.movements import movement_amount
from erario.plans.payment_plans.postings import get_plan_members
from erario.sources.tables import scan_table


def taxpayer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the name, returns, balance, plans, withholdings and inspections of every tax id in any table.

    The tables are unioned and aggregated once, which avoids join fan-out inflating the totals.
    Withholdings are deduplicated. The name is null unless exactly one person has the tax id.
    """
    read_table = partial(scan_table, spark, data_dir)
    persons = read_table("persons")
    is_non_technical = ~F.col("concepto_cta_cte").isin(*codes.TECHNICAL_KINDS)
    facts = [
        persons.select("cuit"),
        read_table("filings")
        .groupBy("cuit", "anticipo")
        .agg(F.max("fecha_presentacion").alias("filed")),
        read_table("ledger").select(
            "cuit", F.when(is_non_technical, movement_amount()).alias("amount")
        ),
        get_plan_members(read_table("plan_records")),
        read_table("withholdings")
        .distinct()
        .select(F.col("cuit_a").alias("cuit"), "importe"),
        read_table("inspections").select(
            F.col("cuit_transportista").alias("cuit"), F.lit(1).alias("inspection")
        ),
    ]
    totals = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), facts
        )
        .filter(all_not_null("cuit"))
        .groupBy("cuit")
        .agg(
            F.count("anticipo").alias("periods_filed"),
            F.max("filed").alias("last_filed"),
            sum_or_zero("amount").alias("balance"),
            F.count("plan_facilidad").alias("plans"),
            sum_or_zero("importe").alias("withheld"),
            F.count("inspection").alias("inspections"),
        )
    )
    # Aggregate names separately: a string aggregate would force sort-based aggregation of the whole union.
    names = persons.groupBy("cuit").agg(
        F.when(F.count("*") == 1, F.max(display_name())).alias("display_name")
    )
    return names.join(totals, "cuit", "right")
