"""Movement listings: the full ledger and the intermediate steps of the due date consistency check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import codes
from erario.functions.money import total
from erario.operators.aggregates import distinct_count_over, with_group_values
from erario.plans.ledger.due_dates import (
    BILLING_YEAR_KEY,
    INSTALLMENT_KEY,
    check_due_consistency,
    rank_due_dates,
    add_installment_balance,
    last_zero_installment_due,
    filter_movements_in_scope,
)
from erario.plans.ledger.movements import DUE_DATE, MOVEMENT_ID, movement_amount
from erario.schemas import ACCOUNT_YEAR_KEY
from erario.sources.tables import scan_table
from erario.sources.warehouse import FISCAL_YEAR_PARTITIONING, Warehouse


def whole_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ledger movements, validated against the declared schema."""
    return scan_table(spark, data_dir, "ledger")


def store_ledger_by_year(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the source ledger partitioned by fiscal year, so reports on recent years can prune partitions."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    ledger_table = warehouse.table("ledger", FISCAL_YEAR_PARTITIONING)
    ledger_table.overwrite(warehouse.extract("ledger"))
    return ledger_table.read()


def balances_by_installment_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movement count and balance per tax, year and installment type (zero or regular)."""
    grouped = _scan_in_scope(spark, data_dir).groupBy("impuesto", "anio", "tipo_cuota")
    return grouped.agg(
        F.count("*").alias("movements"), total(movement_amount()).alias("balance")
    )


def installment_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement with the balance of its taxpayer, installment and account across all in-scope years."""
    return add_installment_balance(_scan_in_scope(spark, data_dir)).select(
        MOVEMENT_ID, *INSTALLMENT_KEY, "diferencia"
    )


def installment_kinds_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement with the number of distinct installment types billed to its account that year."""
    movements = _scan_in_scope(spark, data_dir).select(
        MOVEMENT_ID, *BILLING_YEAR_KEY, "tipo_cuota"
    )
    return distinct_count_over(movements, BILLING_YEAR_KEY, "tipo_cuota", "cant_liquid")


def account_due_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct due dates per account and year, ranked in ascending order."""
    return rank_due_dates(_scan_in_scope(spark, data_dir)).drop("cant_liquid")


def inapplicable_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inapplicable installment zero movements with the balance and type count that determine the flag."""
    inapplicable = check_due_consistency(_scan_in_scope(spark, data_dir)).filter(
        F.col("corresponde") == codes.NO
    )
    return inapplicable.select(
        MOVEMENT_ID, *ACCOUNT_YEAR_KEY, "diferencia", "cant_liquid"
    )


def account_last_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement's due date along with the latest due date for its taxpayer, account and year."""
    movements = _scan_in_scope(spark, data_dir).select(
        MOVEMENT_ID, *ACCOUNT_YEAR_KEY, DUE_DATE
    )
    return with_group_values(movements, ACCOUNT_YEAR_KEY, max_fe_ven=F.max(DUE_DATE))


def zero_installment_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lump-sum payment deadline per taxpayer, account, year and concept, or null if none was offered."""
    grouped = _scan_in_scope(spark, data_dir).groupBy(
        *ACCOUNT_YEAR_KEY, "concepto_obligacion"
    )
    return grouped.agg(last_zero_installment_due().alias("max_fe_ven_c0"))


def _scan_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_movements_in_scope(scan_table(spark, data_dir, "ledger"))
