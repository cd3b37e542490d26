"""Change history of payment plan amounts across snapshot cut-off dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.logic import differs, all_not_null
from erario.functions.money import zero_if_null
from erario.functions.periods import to_calendar_date
from erario.operators.joins import join_on, semi_join
from erario.operators.versions import greatest_per_key
from erario.plans.payment_plans.postings import AMOUNT, CUTOFF, PLAN
from erario.schemas import GRAND_TOTAL, PLAN_ITEM_KEY
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table


def plan_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshot history into validity intervals (SCD Type 2) in which an item's amount is unchanged."""
    item_window = Window.partitionBy(*PLAN_ITEM_KEY)
    cutoff_window = item_window.orderBy(CUTOFF)
    row_num = F.col("place")
    interval_starts = (
        scan_table(spark, data_dir, "plan_snapshots")
        .filter(all_not_null(CUTOFF))
        .groupBy(*PLAN_ITEM_KEY, CUTOFF)
        .agg(F.max(AMOUNT).alias(AMOUNT))
        .withColumns(
            {
                "place": F.row_number().over(cutoff_window),
                "changed": differs(AMOUNT, F.lag(AMOUNT).over(cutoff_window)),
                "past_last": F.count("*").over(item_window) + 1,
            }
        )
        .filter((row_num == 1) | F.col("changed"))
    )
    return interval_starts.select(
        *PLAN_ITEM_KEY,
        F.col(CUTOFF).alias("valid_from"),
        F.lead(CUTOFF).over(cutoff_window).alias("valid_to"),
        AMOUNT,
        (F.coalesce(F.lead(row_num).over(cutoff_window), "past_last") - row_num).alias(
            "cutoffs"
        ),
    )


def plan_portfolio_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count, plan count and total amount per tax as of the end of each month with a cut-off.

    An item's last amount is forward-filled indefinitely. To avoid repeating every item in every later month,
    deltas are aggregated per tax and month, and running totals are computed over that small result.
    """
    snapshots = scan_table(spark, data_dir, "plan_snapshots").filter(
        all_not_null(CUTOFF)
    )
    changes = materialize(
        _monthly_changes(
            snapshots.withColumn("month", F.trunc(to_calendar_date(CUTOFF), "month"))
        )
    )
    tax_window = Window.partitionBy("impuesto").orderBy("month")
    end_month = F.coalesce(
        F.add_months("next_change", -1), changes.agg(F.max("month")).scalar()
    )
    running_totals = changes.select(
        "month",
        "impuesto",
        F.sum("new_items").over(tax_window).alias("plan_items"),
        F.sum("new_plans").over(tax_window).alias("plans"),
        F.sum("change").over(tax_window).cast(GRAND_TOTAL).alias("amount"),
        F.lead("month").over(tax_window).alias("next_change"),
    ).withColumn("until", end_month)
    forward_filled = running_totals.withColumn(
        "month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    )
    return semi_join(forward_filled, changes, ["month"]).drop("next_change", "until")


def _monthly_changes(snapshots: DataFrame) -> DataFrame:
    """Return the counts of new items and plans, and the change in total amount, per tax and month."""
    previous_amount = F.lag(zero_if_null(AMOUNT)).over(
        Window.partitionBy(*PLAN_ITEM_KEY).orderBy("month")
    )
    item_changes = (
        greatest_per_key(snapshots, [*PLAN_ITEM_KEY, "month"], [CUTOFF, AMOUNT])
        .withColumn("previous", previous_amount)
        .groupBy("impuesto", "month")
        .agg(
            F.count_if(F.col("previous").isNull()).alias("new_items"),
            F.sum(zero_if_null(AMOUNT) - zero_if_null("previous")).alias("change"),
        )
    )
    new_plan_counts = (
        snapshots.filter(all_not_null(PLAN))
        .groupBy("impuesto", PLAN)
        .agg(F.min("month").alias("month"))
        .groupBy("impuesto", "month")
        .agg(F.count("*").alias("new_plans"))
    )
    return join_on(
        item_changes, new_plan_counts, ["impuesto", "month"], nulls_match=True
    ).fillna({"new_plans": 0})
