"""Outstanding debt reports: aging, overdue interest and collection curves."""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import all_not_null
from erario.functions.money import share, total, sum_or_zero
from erario.functions.periods import (
    to_calendar_date,
    days_between,
    timestamp_ntz_literal,
)
from erario.plans.ledger.movements import (
    DUE_DATE,
    OBLIGATION,
    POSTED_AT,
    scan_movements,
)
from erario.schemas import GRAND_TOTAL

VALUATION_DATE = codes.DEFAULT_RUN_TIME.date()
LAST_CLOSED_DAY = VALUATION_DATE - timedelta(days=1)
DAILY_RATE = Decimal("0.001")


def debt_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return outstanding debt per taxpayer and tax at the start of `as_of`, bucketed by days overdue.

    Balances are computed per obligation, so an overpayment on one does not offset another.
    """
    debts = (
        scan_movements(spark, data_dir)
        .filter(
            F.col(POSTED_AT).isNull()
            | (F.col(POSTED_AT) < timestamp_ntz_literal(as_of))
        )
        .groupBy("cuit", "impuesto", OBLIGATION)
        .agg(
            F.sum("amount").alias("balance"),
            days_between(F.min(DUE_DATE), timestamp_ntz_literal(as_of)).alias("age"),
        )
        .filter(F.col("balance") > 0)
    )
    age = F.col("age")
    buckets = {
        "not_due": age <= 0,
        "days_1_90": age.between(1, 90),
        "days_91_365": age.between(91, 365),
        "days_over_365": age > 365,
        "undated": age.isNull(),
    }
    return debts.groupBy("cuit", "impuesto").agg(
        F.count("*").alias("open_debts"),
        total("balance").alias("total"),
        *(
            sum_or_zero(F.when(condition, F.col("balance"))).alias(name)
            for name, condition in buckets.items()
        ),
    )


def overdue_interest(
    spark: SparkSession,
    data_dir: str,
    *,
    daily_rate: Decimal = DAILY_RATE,
    last_day: date = LAST_CLOSED_DAY,
) -> DataFrame:
    """Compute simple daily interest on each obligation's overdue balance, through `last_day` inclusive.

    A balance only changes on days with movements, so each such day represents the interval until
    the next one. This avoids generating a row for every calendar day.
    """
    end_exclusive = F.date_add(to_calendar_date(timestamp_ntz_literal(last_day)), 1)
    obligation_window = Window.partitionBy(OBLIGATION)
    daily_window = obligation_window.orderBy("day")
    balances = (
        scan_movements(spark, data_dir)
        .filter(all_not_null(OBLIGATION, POSTED_AT))
        .groupBy(OBLIGATION, to_calendar_date(POSTED_AT).alias("day"))
        .agg(F.sum("amount").alias("change"), F.min(DUE_DATE).alias("due"))
        .withColumns(
            {
                "owed": F.sum("change").over(daily_window),
                "next_day": F.least(F.lead("day").over(daily_window), end_exclusive),
                "due_date": to_calendar_date(F.min("due").over(obligation_window)),
            }
        )
        .filter(all_not_null("due_date") & (F.col("day") < end_exclusive))
    )
    interval_days = F.datediff("next_day", F.greatest("day", F.date_add("due_date", 1)))
    overdue_days = F.when((F.col("owed") > 0) & (interval_days > 0), interval_days)
    # Cast to a lower precision than the sum's so that Spark keeps the full scale when multiplying by the rate.
    balance_days = F.sum(F.col("owed") * overdue_days).cast("decimal(28,2)")
    return (
        balances.groupBy(OBLIGATION, "due_date")
        .agg(
            F.sum(overdue_days).cast("int").alias("overdue_days"),
            F.round(balance_days * daily_rate, 2).cast(GRAND_TOTAL).alias("interest"),
            total("change").alias("balance"),
        )
        .filter(all_not_null("overdue_days"))
    )


def collection_curves(
    spark: SparkSession, data_dir: str, *, days: Sequence[int] = (0, 30, 90, 365)
) -> DataFrame:
    """Return charges per tax and due year, and the share collected by each of `days` after the due date.

    The longer horizons have not fully elapsed for recent cohorts, so those shares may still increase.
    """
    debt_key = ("impuesto", OBLIGATION)
    postings = (
        scan_movements(spark, data_dir)
        .filter(all_not_null(OBLIGATION))
        .groupBy(*debt_key, to_calendar_date(POSTED_AT).alias("day"))
        .agg(
            F.sum("debitos").alias("debitos"),
            F.sum("creditos").alias("creditos"),
            F.min(DUE_DATE).alias("due"),
        )
        .withColumn("due", F.min("due").over(Window.partitionBy(*debt_key)))
        .filter(all_not_null("due"))
    )
    charged = sum_or_zero("debitos")

    def compute_collection_rate(days_after_due: int) -> Column:
        collected = sum_or_zero(
            F.when(days_between("due", "day") <= days_after_due, -F.col("creditos"))
        )
        return share(collected, charged).alias(f"collected_by_day_{days_after_due}")

    cohorts = postings.groupBy("impuesto", F.year("due").alias("year_due"))
    return cohorts.agg(charged.alias("charged"), *map(compute_collection_rate, days))
