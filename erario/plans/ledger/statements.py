"""Account statements with running balances, and FIFO allocation of payments to charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from erario.functions.logic import all_not_null, nulls_high_sort_keys
from erario.functions.money import sum_or_zero
from erario.operators.ordered import add_window_measures, rank, running_max, running_sum
from erario.plans.ledger.movements import (
    ACCOUNT,
    DUE_DATE,
    MOVEMENT_ID,
    POSTED_AT,
    scan_movements,
)
from erario.schemas import GRAND_TOTAL
from erario.sources.scratch import materialize


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's movements, numbered by posting date (nulls last), with the running balance."""
    movements = (
        scan_movements(spark, data_dir)
        .filter(all_not_null(ACCOUNT))
        .select(MOVEMENT_ID, ACCOUNT, POSTED_AT, "amount")
    )
    measures = {"line_number": rank(), "balance": running_sum("amount")}
    statement = add_window_measures(
        movements, [ACCOUNT], [*nulls_high_sort_keys(POSTED_AT), MOVEMENT_ID], measures
    )
    return statement.select(
        MOVEMENT_ID,
        ACCOUNT,
        POSTED_AT,
        "line_number",
        "amount",
        F.col("balance").cast(GRAND_TOTAL),
    )


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each account's payments, in posting order, to its charges, earliest due date first.

    Charges and payments are each mapped to consecutive intervals of their cumulative amount, and a payment
    settles the charges whose intervals it overlaps. At each interval start, the most recently started charge
    and payment define one overlap, so a single ordered pass finds all allocations without a range join.
    Unpaid charge amounts have a null `credit_id`, and unallocated payment amounts have a null `debit_id`.
    """
    is_charge = F.col("is_charge")
    movements = (
        scan_movements(spark, data_dir)
        .filter(all_not_null(ACCOUNT) & (F.col("amount") != 0))
        .withColumn("is_charge", F.col("amount") > 0)
        .withColumn(
            "time", F.when(is_charge, F.col(DUE_DATE)).otherwise(F.col(POSTED_AT))
        )
        .select(ACCOUNT, is_charge, "time", MOVEMENT_ID, F.abs("amount").alias("size"))
    )
    interval = F.struct("start", "end", MOVEMENT_ID)
    latest_intervals = {
        "charge": running_max(F.when(is_charge, interval)),
        "payment": running_max(F.when(~is_charge, interval)),
    }
    overlap = F.least("charge.end", "payment.end") - F.col("start")
    return (
        add_window_measures(
            _build_allocation_intervals(movements),
            [ACCOUNT],
            ["start", is_charge],
            latest_intervals,
        )
        .filter(all_not_null("charge", "payment") & (overlap > 0))
        .select(
            ACCOUNT,
            F.col("charge")[MOVEMENT_ID].alias("debit_id"),
            F.col("payment")[MOVEMENT_ID].alias("credit_id"),
            overlap.cast(DecimalType(16, 2)).alias("amount"),
        )
    )


def _build_allocation_intervals(movements: DataFrame) -> DataFrame:
    """Compute each movement's cumulative amount interval, separately for an account's charges and payments.

    Both sequences end with an open-ended sentinel interval that has a null ID and a null `end`.
    """
    intervals = add_window_measures(
        movements,
        [ACCOUNT, "is_charge"],
        [*nulls_high_sort_keys("time"), MOVEMENT_ID],
        {"end": running_sum("size")},
    ).select(
        ACCOUNT,
        "is_charge",
        MOVEMENT_ID,
        (F.col("end") - F.col("size")).alias("start"),
        "end",
    )
    sentinel_structs = (
        F.struct(
            F.lit(is_charge).alias("is_charge"),
            sum_or_zero(F.when(F.col("is_charge") == is_charge, F.col("size"))).alias(
                "start"
            ),
        )
        for is_charge in (True, False)
    )
    sentinels = (
        movements.groupBy(ACCOUNT)
        .agg(F.array(*sentinel_structs).alias("sides"))
        .select(ACCOUNT, F.inline("sides"))
    )
    return materialize(intervals.unionByName(sentinels, allowMissingColumns=True))
