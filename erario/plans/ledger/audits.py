"""Ledger audits: duplicate postings, shared accounts, reconciliation against returns, and audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import first_matching_label, all_not_null
from erario.functions.money import zero_if_null, total, sum_or_zero
from erario.operators.aggregates import with_group_values
from erario.operators.joins import join_on
from erario.operators.ordered import add_window_measures, running_sum
from erario.operators.versions import get_latest_amendments
from erario.plans.ledger.movements import (
    ACCOUNT,
    MOVEMENT_ID,
    OBLIGATION,
    POSTED_AT,
    movement_amount,
    scan_movements,
)
from erario.plans.taxpayers.register import filter_monthly_return
from erario.schemas import GRAND_TOTAL, RETURN_MONTH_KEY
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table, scan_tables

# Deduplication key: movements that match on all of these columns are the same posting.
POSTING_KEY = (
    "cuit",
    ACCOUNT,
    OBLIGATION,
    "concepto_cta_cte",
    POSTED_AT,
    "debitos",
    "creditos",
)
# Ids are unique, so a block of 2^10 ids contains at most 2^10 movements.
SAMPLE_BLOCK_BITS = 10


def ledger_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movements that duplicate one with a lower id. Removing them deduplicates the ledger."""
    movements = scan_table(spark, data_dir, "ledger").withColumns(
        {"debitos": zero_if_null("debitos"), "creditos": zero_if_null("creditos")}
    )
    duplicate_keys = (
        movements.groupBy(*POSTING_KEY)
        .agg(F.min(MOVEMENT_ID).alias("original_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_duplicate = F.col(MOVEMENT_ID) != F.col("original_id")
    return join_on(
        movements,
        duplicate_keys,
        POSTING_KEY,
        "inner",
        nulls_match=True,
        where=is_duplicate,
    ).select(
        MOVEMENT_ID,
        "original_id",
        "copies",
        "cuit",
        ACCOUNT,
        movement_amount().alias("amount"),
    )


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with multiple taxpayers, with each taxpayer's first and last posting time and balance.

    The due-date check groups by account and year, so on these accounts one taxpayer's billing affects another's.
    """
    account_holders = (
        scan_movements(spark, data_dir)
        .filter(all_not_null(ACCOUNT, "cuit"))
        .groupBy(ACCOUNT, "cuit")
        .agg(
            F.min(POSTED_AT).alias("first_posted"),
            F.max(POSTED_AT).alias("last_posted"),
            total("amount").alias("balance"),
        )
    )
    return with_group_values(account_holders, [ACCOUNT], taxpayers=F.count("*")).filter(
        F.col("taxpayers") > 1
    )


def declared_versus_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tax in each taxpayer's current return against the ledger charges for that month."""
    filings, ledger = scan_tables(spark, data_dir, "filings", "ledger")
    current_returns = get_latest_amendments(
        filings.filter(all_not_null(*RETURN_MONTH_KEY)),
        RETURN_MONTH_KEY,
        ["impuesto_determinado"],
    )
    declared = current_returns.select(
        *RETURN_MONTH_KEY, zero_if_null("impuesto_determinado").alias("declared")
    )
    posted = (
        filter_monthly_return(ledger)
        .filter(
            all_not_null(*RETURN_MONTH_KEY)
            & F.col("concepto_cta_cte").isin(*codes.ASSESSMENT_KINDS)
        )
        .groupBy(*RETURN_MONTH_KEY)
        .agg(sum_or_zero("debitos").alias("posted"))
    )
    difference = zero_if_null("declared") - zero_if_null("posted")
    state = first_matching_label(
        {
            "not_posted": F.col("posted").isNull(),
            "not_declared": F.col("declared").isNull(),
            "match": difference == 0,
        },
        default="mismatch",
    )
    return declared.join(posted, list(RETURN_MONTH_KEY), "full").withColumns(
        {
            "declared": zero_if_null("declared"),
            "posted": zero_if_null("posted"),
            "difference": difference,
            "state": state,
        }
    )


def ledger_audit_sample(
    spark: SparkSession, data_dir: str, *, points: int = 200
) -> DataFrame:
    """Draw a monetary-unit sample of debits, using `points` evenly spaced points on each tax's running total.

    The sample is deterministic and includes every debit at least as large as the sampling interval. The running
    total is first computed over blocks of ids, so only debits in the few blocks with a sampling point are sorted.
    """
    debits = scan_movements(spark, data_dir).filter("debitos > 0")
    debits = debits.withColumn("block", F.shiftright(MOVEMENT_ID, SAMPLE_BLOCK_BITS))
    block_key = ["impuesto", "block"]
    tax_total = F.col("tax_total")

    def count_sample_points(amount_col: str, cumulative_col: str) -> Column:
        # Sampling point k is at (k - 1/2) * total / points. Integer division keeps the count exact.
        start_count, end_count = (
            F.call_function("div", amount * (2 * points) + tax_total, tax_total * 2)
            for amount in (
                F.col(cumulative_col) - F.col(amount_col),
                F.col(cumulative_col),
            )
        )
        return (end_count - start_count).cast("int")

    block_totals = materialize(
        debits.groupBy(*block_key).agg(F.sum("debitos").alias("block_size"))
    )
    sampled_blocks = materialize(
        add_window_measures(
            block_totals,
            ["impuesto"],
            ["block"],
            {"block_end": running_sum("block_size")},
        )
        .transform(
            with_group_values,
            ["impuesto"],
            source=block_totals,
            tax_total=F.sum("block_size"),
        )
        .filter(count_sample_points("block_size", "block_end") > 0)
    )
    block_running_sum = F.sum("debitos").over(
        Window.partitionBy(*block_key).orderBy(MOVEMENT_ID)
    )
    return (
        join_on(debits, sampled_blocks, block_key, "inner", nulls_match=True)
        .withColumn(
            "cumulative",
            (F.col("block_end") - F.col("block_size") + block_running_sum).cast(
                GRAND_TOTAL
            ),
        )
        .withColumn("hits", count_sample_points("debitos", "cumulative"))
        .filter(F.col("hits") > 0)
        .select(MOVEMENT_ID, "impuesto", "cuit", "debitos", "cumulative", "hits")
    )
