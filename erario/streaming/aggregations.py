"""Stateful streaming aggregations: Spark maintains per-group state, and updated groups are written to stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import (
    first_matching_label,
    all_not_null,
    nulls_high_sort_keys,
)
from erario.functions.money import total, sum_or_zero
from erario.functions.periods import to_calendar_date
from erario.operators.filters import filter_after_date
from erario.plans.freight.indicators import (
    CHECKPOINT,
    INSPECTED_AT,
    KILOMETRES,
    KILOS,
    efficiency,
)
from erario.plans.ledger.movements import (
    POSTED_AT,
    movement_amount,
    filter_non_technical_movements,
)
from erario.plans.loading.records import TRANSACTION, is_amounts_record_of
from erario.plans.payment_plans.postings import CUTOFF, SNAPSHOT_TIEBREAK
from erario.schemas import ACCOUNT_YEAR_KEY, PLAN_ITEM_KEY
from erario.sources.stored import Partitioning
from erario.sources.warehouse import FISCAL_YEAR_PARTITIONING, Warehouse
from erario.streaming.runner import REPLAY_SOURCE, Feed

# Transaction IDs are assigned in arrival order, so a batch spans only a few ID blocks. Blocks are assigned
# round-robin to a fixed number of partitions, regardless of how sparse the IDs are.
TRANSACTIONS_PER_BLOCK = 10_000_000
TRANSACTION_PARTITIONS = 256


def ledger_balances_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Maintain `ledger_balances`: debits, credits and balance per account and fiscal year."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    table = warehouse.table("ledger_balances", FISCAL_YEAR_PARTITIONING)
    balances_df = (
        filter_non_technical_movements(feed.read(warehouse, "ledger", table))
        .groupBy(*ACCOUNT_YEAR_KEY)
        .agg(
            F.count("*").alias("movements"),
            sum_or_zero("debitos").alias("debits"),
            sum_or_zero("creditos").alias("credits"),
            total(movement_amount()).alias("balance"),
            F.max(POSTED_AT).alias("last_movement"),
        )
    )
    return feed.maintain_log(balances_df, table, ACCOUNT_YEAR_KEY)


def plan_snapshots_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Maintain `current_plan_items`: the latest snapshot of each plan item. A null cutoff date sorts as latest."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    table = warehouse.table("current_plan_items", FISCAL_YEAR_PARTITIONING)
    latest_snapshot = F.max(F.struct(*nulls_high_sort_keys(CUTOFF), *SNAPSHOT_TIEBREAK))
    items_df = (
        feed.read(warehouse, "plan_snapshots", table)
        .groupBy(*PLAN_ITEM_KEY)
        .agg(
            *(
                latest_snapshot[name].alias(name)
                for name in (CUTOFF, *SNAPSHOT_TIEBREAK)
            )
        )
    )
    return feed.maintain_log(items_df, table, PLAN_ITEM_KEY)


def checkpoint_traffic_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feed: Feed = REPLAY_SOURCE,
    after: datetime = codes.FREIGHT_CUTOFF_DATE,
) -> DataFrame:
    """Maintain `checkpoint_traffic`: daily freight totals and kilos per kilometre for each inspection checkpoint."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    table = warehouse.table("checkpoint_traffic")
    daily_traffic_df = (
        filter_after_date(
            feed.read(warehouse, "inspections", table), INSPECTED_AT, after
        )
        .groupBy(CHECKPOINT, to_calendar_date(INSPECTED_AT).alias("day"))
        .agg(
            F.count("*").alias("inspections"),
            total(KILOMETRES).alias("total_km"),
            total(KILOS).alias("total_kg"),
            efficiency(),
        )
    )
    return feed.maintain(daily_traffic_df, table, [CHECKPOINT, "day"])


def submission_completeness_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feed: Feed = REPLAY_SOURCE,
    jurisdiction: int = codes.HOME_JURISDICTION,
) -> DataFrame:
    """Maintain `submission_completeness`: whether each transaction has the records required to load it.

    The two streams are unioned and aggregated, which needs only a few counters per transaction. A stream-stream
    join would keep every raw record in state indefinitely, since either side can arrive arbitrarily late.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    block = F.pmod(
        F.floor(F.col(TRANSACTION) / TRANSACTIONS_PER_BLOCK),
        F.lit(TRANSACTION_PARTITIONS),
    )
    table = warehouse.table("submission_completeness", Partitioning("block", block))
    submissions_df, records_df = (
        feed.read(warehouse, name, table)
        for name in ("submissions", "submission_records")
    )
    record_type = F.col("tipo_registro")
    n_covers = F.count_if(record_type == codes.COVER_RECORD)
    n_amounts = F.count_if(is_amounts_record_of(jurisdiction))
    status = first_matching_label(
        {
            "no_submission": F.count("submitted") == 0,
            "no_records": F.count(record_type) == 0,
            "incomplete": (n_covers == 0) | (n_amounts == 0),
        },
        default="complete",
    )
    transactions_df = (
        submissions_df.withColumn("submitted", F.lit(True))
        .unionByName(records_df, allowMissingColumns=True)
        .filter(all_not_null(TRANSACTION))
        .groupBy(TRANSACTION)
        .agg(
            F.max("fecha_registro").alias("fecha_registro"),
            n_covers.alias("covers"),
            F.count_if(record_type == codes.REGIME_RECORD).alias("regimes"),
            F.count_if(record_type == codes.TOTALS_RECORD).alias("totals"),
            n_amounts.alias("own_amounts"),
            status.alias("state"),
        )
    )
    return feed.maintain(transactions_df, table, [TRANSACTION])
