"""Due date consistency checks and installment zero rules.

An annual tax can be billed in two ways: as installment zero, a lump sum for the whole year, and as
regular installments. Only one of the two may count as debt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import holds, to_yes_no_flag
from erario.functions.money import total, sum_or_zero
from erario.functions.periods import label_installment
from erario.operators.aggregates import distinct_count_over, with_group_values
from erario.operators.joins import join_on
from erario.plans.ledger.movements import (
    ACCOUNT,
    DUE_DATE,
    MOVEMENT_ID,
    movement_amount,
    filter_non_technical_movements,
)
from erario.plans.payment_plans.postings import to_ledger_format, build_plan_credits
from erario.schemas import ACCOUNT_YEAR_KEY, GRAND_TOTAL
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table, scan_tables

# Installment balances are aggregated across all years; billing years across all owners of an account.
INSTALLMENT_KEY = ("cuit", "numero_cuota", ACCOUNT)
BILLING_YEAR_KEY = ("anio", ACCOUNT)
BILL_KEY = (*INSTALLMENT_KEY, "anio", DUE_DATE)


def filter_movements_in_scope(
    ledger: DataFrame,
    after_year: int = codes.LEDGER_CUTOFF_YEAR,
    excluded_kinds: Sequence[int] = codes.TECHNICAL_KINDS,
) -> DataFrame:
    """Return non-technical movements for fiscal years after `after_year`, adding `tipo_cuota`."""
    recent_movements = filter_non_technical_movements(ledger, excluded_kinds).filter(
        F.col("anio") > after_year
    )
    return recent_movements.withColumn("tipo_cuota", label_installment("numero_cuota"))


def add_installment_balance(movements: DataFrame) -> DataFrame:
    """Add `diferencia`, the total balance per taxpayer, installment and account."""
    return with_group_values(
        movements, INSTALLMENT_KEY, diferencia=total(movement_amount())
    )


def rank_due_dates(movements: DataFrame) -> DataFrame:
    """Rank the due dates within each account and year, and count the installment types billed that year.

    Returns one row per account, year and due date. The windows run over distinct due dates, so their
    partition size does not depend on how many movements an account has.
    """
    is_zero_installment = F.col("numero_cuota").eqNullSafe(0)
    due_dates = movements.groupBy(*BILLING_YEAR_KEY, DUE_DATE).agg(
        F.bool_or(is_zero_installment).alias("has_zero"),
        F.bool_or(~is_zero_installment).alias("has_other"),
    )
    year_window = Window.partitionBy(*BILLING_YEAR_KEY)
    type_count = F.max("has_zero").over(year_window).cast("int") + F.max(
        "has_other"
    ).over(year_window).cast("int")
    due_date_rank = F.dense_rank().over(year_window.orderBy(F.asc_nulls_last(DUE_DATE)))
    return due_dates.select(
        *BILLING_YEAR_KEY,
        DUE_DATE,
        type_count.alias("cant_liquid"),
        due_date_rank.alias("orden_vencimiento"),
    )


def last_zero_installment_due() -> Column:
    """Return an aggregate expression for the latest installment zero due date, or null if there is none."""
    return F.max(F.when(F.col("numero_cuota") == 0, F.col(DUE_DATE)))


def flag_applicable(
    movements: DataFrame, concept: int = codes.YEARLY_CONCEPT
) -> DataFrame:
    """Add `corresponde`, set to `N` for installment zero if it is unpaid or regular installments were also billed.

    The rule applies only to movements with the yearly `concept` or a null concept.
    """
    is_yearly = ~holds(F.col("concepto_obligacion") != concept)
    is_inapplicable = (F.col("numero_cuota") == 0) & (
        (F.col("diferencia") > 0) | (F.col("cant_liquid") > 1)
    )
    return movements.withColumn(
        "corresponde", to_yes_no_flag(~holds(is_yearly & is_inapplicable))
    )


def check_due_consistency(
    movements: DataFrame, concept: int = codes.YEARLY_CONCEPT
) -> DataFrame:
    """Add `diferencia`, `cant_liquid`, `orden_vencimiento` and `corresponde` to every movement.

    The metrics are computed on a narrow per-bill aggregate, so the wide movement rows are shuffled only once.
    An installment has one bill per year and due date, which bounds the window partition size.
    """
    bills = movements.groupBy(*BILL_KEY).agg(F.sum(movement_amount()).alias("amount"))
    balance = (
        F.sum("amount").over(Window.partitionBy(*INSTALLMENT_KEY)).cast(GRAND_TOTAL)
    )
    balances = bills.select(*BILL_KEY, balance.alias("diferencia"))
    bill_metrics = join_on(
        balances, rank_due_dates(bills), [*BILLING_YEAR_KEY, DUE_DATE], nulls_match=True
    )
    return flag_applicable(
        join_on(movements, bill_metrics, BILL_KEY, nulls_match=True), concept
    )


def ledger_due_consistency(
    spark: SparkSession,
    data_dir: str,
    *,
    after_year: int = codes.LEDGER_CUTOFF_YEAR,
    excluded_kinds: Sequence[int] = codes.TECHNICAL_KINDS,
    concept: int = codes.YEARLY_CONCEPT,
) -> DataFrame:
    """Rank each account's due dates within the year and flag inapplicable installment zero movements."""
    movements = filter_movements_in_scope(
        scan_table(spark, data_dir, "ledger"), after_year, excluded_kinds
    )
    return check_due_consistency(movements, concept)


def ledger_last_due_dates(
    spark: SparkSession, data_dir: str, *, after_year: int = codes.LEDGER_CUTOFF_YEAR
) -> DataFrame:
    """Return each movement with the latest due dates for its taxpayer, account and year.

    `max_fe_ven` is the overall latest; `max_fe_ven_c0` is the latest for installment zero of the same concept.
    """
    movements = filter_movements_in_scope(
        scan_table(spark, data_dir, "ledger"), after_year
    )
    keys = [*ACCOUNT_YEAR_KEY, "concepto_obligacion"]
    last_due_dates = (
        movements.groupBy(*keys)
        .agg(
            F.max(DUE_DATE).alias("last"),
            last_zero_installment_due().alias("max_fe_ven_c0"),
        )
        .select(
            *keys,
            F.max("last")
            .over(Window.partitionBy(*ACCOUNT_YEAR_KEY))
            .alias("max_fe_ven"),
            "max_fe_ven_c0",
        )
    )
    return join_on(
        movements.select(MOVEMENT_ID, *keys), last_due_dates, keys, nulls_match=True
    )


def accrued_debt_by_period(
    spark: SparkSession, data_dir: str, *, after_year: int = codes.LEDGER_CUTOFF_YEAR
) -> DataFrame:
    """Aggregate accrued, collected, plan-financed and outstanding amounts per tax, year and installment.

    Plan credits are unioned with the ledger first, so they affect which installment zero movements are excluded.
    """
    ledger, snapshots, records = scan_tables(
        spark, data_dir, "ledger", "plan_snapshots", "plan_records"
    )
    combined = ledger.unionByName(
        to_ledger_format(build_plan_credits(snapshots, records)),
        allowMissingColumns=True,
    )
    is_plan_credit = F.col("concepto_cta_cte") == codes.PLAN_CREDIT_KIND
    # Movements with the same grouping keys get the same `corresponde` flag, so pre-aggregate before flagging.
    pre_aggregated = materialize(
        filter_movements_in_scope(combined, after_year)
        .groupBy(
            *INSTALLMENT_KEY,
            "anio",
            "impuesto",
            "concepto_obligacion",
            "tipo_cuota",
            is_plan_credit.alias("from_plan"),
        )
        .agg(
            F.count("*").alias("movements"),
            F.sum("debitos").alias("debitos"),
            F.sum("creditos").alias("creditos"),
        )
    )
    is_applicable = F.col("corresponde") == codes.YES
    return (
        add_installment_balance(pre_aggregated)
        .transform(
            distinct_count_over,
            BILLING_YEAR_KEY,
            "tipo_cuota",
            "cant_liquid",
            source=pre_aggregated,
        )
        .transform(flag_applicable)
        .groupBy("impuesto", "anio", "numero_cuota")
        .agg(
            F.sum(F.when(is_applicable, 0).otherwise(F.col("movements"))).alias(
                "excluded_movements"
            ),
            sum_or_zero(F.when(is_applicable, F.col("debitos"))).alias("accrued"),
            sum_or_zero(
                F.when(is_applicable & ~F.col("from_plan"), -F.col("creditos"))
            ).alias("collected"),
            sum_or_zero(
                F.when(is_applicable & F.col("from_plan"), -F.col("creditos"))
            ).alias("financed"),
        )
        .withColumn(
            "outstanding", F.col("accrued") - F.col("collected") - F.col("financed")
        )
    )
