"""Data quality checks to run before posting plan credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.logic import first_matching_label, all_not_null
from erario.functions.money import clamp_non_negative, zero_if_null, total, sum_or_zero
from erario.operators.joins import join_on
from erario.plans.ledger.movements import OBLIGATION, scan_movements
from erario.plans.payment_plans.postings import (
    AMOUNT,
    CUTOFF,
    PLAN,
    get_current_items,
    get_plan_creation_dates,
    get_plan_members,
)
from erario.schemas import GRAND_TOTAL
from erario.sources.tables import scan_tables


def with_postings_per_item(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Add each plan's `owners` and `dates` counts, and the resulting number of `postings` per plan item."""
    owners, dates = F.col("owners"), F.col("dates")
    counts = get_plan_members(records).groupBy(PLAN).agg(F.count("*").alias("owners"))
    counts = counts.join(
        get_plan_creation_dates(records).groupBy(PLAN).agg(F.count("*").alias("dates")),
        PLAN,
        "full",
    )
    postings = F.when(owners == 0, 1).otherwise(owners * F.greatest(dates, F.lit(1)))
    return (
        join_on(rows, counts, [PLAN])
        .fillna({"owners": 0, "dates": 0})
        .withColumn("postings", postings)
    )


def plan_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans with missing or multiple owners or creation dates, or with undated current snapshots.

    Multiple owners or creation dates multiply the credited amount.
    """
    snapshots, records = scan_tables(spark, data_dir, "plan_snapshots", "plan_records")
    plans = (
        get_current_items(snapshots.filter(all_not_null(PLAN)))
        .groupBy(PLAN)
        .agg(
            F.count_if(F.col(CUTOFF).isNull()).alias("undated_items"),
            zero_if_null(F.sum(AMOUNT)).alias("amount"),
        )
        .transform(with_postings_per_item, records)
    )
    owners = F.col("owners")
    dates = F.col("dates")
    amount = F.col("amount")
    return plans.filter(
        (owners != 1) | (dates != 1) | (F.col("undated_items") > 0)
    ).select(
        PLAN,
        owners,
        dates,
        "undated_items",
        amount.cast(GRAND_TOTAL),
        (amount * F.col("postings")).cast(GRAND_TOTAL).alias("credited"),
    )


def overfinanced_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return obligations whose plan credits would exceed their open balance, with the `excess` and its likely cause.

    A refinanced obligation also keeps its last snapshot in the earlier plan, so both plans would credit it. A plan
    with multiple owners or creation dates credits its full amount for each one, which is reported as `multiplied`.
    """
    snapshots, records = scan_tables(spark, data_dir, "plan_snapshots", "plan_records")
    financed = (
        with_postings_per_item(
            get_current_items(snapshots.filter(all_not_null(OBLIGATION))), records
        )
        .groupBy(OBLIGATION)
        .agg(
            F.count_distinct(PLAN).alias("plans"),
            sum_or_zero(F.col(AMOUNT) * F.col("postings")).alias("financed"),
            sum_or_zero(AMOUNT).alias("once_each"),
        )
    )
    balances = (
        scan_movements(spark, data_dir)
        .groupBy(OBLIGATION)
        .agg(total("amount").alias("balance"))
    )
    balance = F.col("balance")
    cause = first_matching_label(
        {
            "not_in_ledger": balance.isNull(),
            "settled": balance <= 0,
            "multiplied": F.col("once_each") <= balance,
            "refinanced": F.col("plans") > 1,
        },
        default="above_balance",
    )
    return (
        financed.join(balances, OBLIGATION, "left")
        .withColumns(
            {"excess": F.col("financed") - clamp_non_negative(balance), "cause": cause}
        )
        .filter(F.col("excess") > 0)
        .drop("once_each")
    )
