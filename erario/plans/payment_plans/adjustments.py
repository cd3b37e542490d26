"""Reconcile the ledger's plan credits with the latest snapshots using append-only adjustment entries."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from erario.functions.logic import first_matching_label
from erario.operators.updates import align_to_schema
from erario.plans.ledger.movements import MOVEMENT_ID, POSTED_AT
from erario.plans.payment_plans.postings import (
    add_ledger_credit_columns,
    add_posting_descriptions,
    build_plan_credits,
    with_plan_column,
)
from erario.schemas import INT, PLAN_ITEM_KEY
from erario.sources.jdbc import Database, scan_remote
from erario.sources.scratch import materialize
from erario.sources.tables import scan_tables
from erario.sources.warehouse import FISCAL_YEAR_PARTITIONING, Warehouse

POSTING_KEY = (*PLAN_ITEM_KEY, "cuit", POSTED_AT, "clave_imponible")
# The difference between two amounts may need one more digit of precision than either operand.
DIFFERENCE_TYPE = DecimalType(16, 2)


def compute_adjustments(credits: DataFrame, posted_entries: DataFrame) -> DataFrame:
    """Return a correcting entry for each posting key whose `posted_entries` do not sum to its negated `credits`."""
    targets = credits.select(*POSTING_KEY, (-F.col("creditos")).alias("target"))
    combined = targets.unionByName(
        posted_entries.select(*POSTING_KEY, "creditos"), allowMissingColumns=True
    )
    target = F.zeroifnull(F.sum("target"))
    posted_total = F.zeroifnull(F.sum("creditos"))
    kind = first_matching_label(
        {"new": F.count("creditos") == 0, "reversal": target == 0}, default="adjustment"
    )
    deltas = combined.groupBy(*POSTING_KEY).agg(
        kind.alias("kind"),
        (target - posted_total).cast(DIFFERENCE_TYPE).alias("creditos"),
    )
    return deltas.filter(F.col("creditos") != 0)


def post_plan_adjustments(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    undated_wins: bool = True,
    dictionary_url: str | None = None,
    properties: Mapping[str, str] = MappingProxyType({}),
) -> DataFrame:
    """Append entries to `adjusted_ledger` that bring each plan credit to its latest amount, and return them.

    Each entry is `new`, an `adjustment`, or a `reversal` of a credit that no longer has an amount or whose owner, date
    or account has changed. Existing postings are read only from that table, so reruns are idempotent. If
    `dictionary_url` is set, the code dictionary is read over JDBC using the connection `properties`.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    schema_overrides = {
        "creditos": F.col("creditos").cast(DIFFERENCE_TYPE),
        "numero_rectificativa": F.lit(None).cast(INT),
    }
    movements = with_plan_column(
        warehouse.extract("ledger", undeclared=True)
    ).withColumns(schema_overrides)
    ledger = warehouse.table("adjusted_ledger", FISCAL_YEAR_PARTITIONING)
    ledger.append_missing(movements, [MOVEMENT_ID])
    if dictionary_url:
        dictionary = scan_remote(
            spark, Database(dictionary_url, properties, 1), "code_dictionary", "codigo"
        )
    else:
        dictionary = warehouse.extract("code_dictionary")

    credits = build_plan_credits(
        *scan_tables(spark, data_dir, "plan_snapshots", "plan_records"), undated_wins
    )
    adjustments = compute_adjustments(
        credits, ledger.read().filter(F.col(MOVEMENT_ID).isNull())
    )
    entries = materialize(
        add_posting_descriptions(adjustments, dictionary).select(
            *adjustments.columns, "concepto_descr", "imp_descr"
        )
    )
    ledger_entries = add_ledger_credit_columns(
        entries.drop("kind"), "creditos", POSTED_AT
    )
    ledger.append(
        align_to_schema(
            ledger_entries.withColumn("periodo", F.col("periodo").try_cast(INT)),
            movements,
        )
    )
    return entries
