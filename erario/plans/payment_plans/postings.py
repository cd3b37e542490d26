"""Build ledger credits from payment plans and post them."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import all_not_null
from erario.functions.money import sum_or_zero
from erario.functions.periods import is_installment_out_of_range, build_period_key
from erario.operators.joins import anti_join, join_on, semi_join
from erario.operators.lookups import add_code_description
from erario.operators.updates import align_to_schema
from erario.operators.versions import get_latest_snapshots
from erario.plans.ledger.movements import (
    MOVEMENT_ID,
    movement_amount,
    filter_non_technical_movements,
)
from erario.schemas import ACCOUNT_YEAR_KEY, ID, INT, MONEY, PLAN_ITEM_KEY
from erario.sources.scratch import materialize
from erario.sources.stored import StoredTable
from erario.sources.tables import scan_tables
from erario.sources.warehouse import FISCAL_YEAR_PARTITIONING, Warehouse

PLAN = "plan_facilidad"
CUTOFF = "fecha_corte"
AMOUNT = "importe_plan_facilidad"
SNAPSHOT_TIEBREAK = (AMOUNT, "clave_imponible")
INPUTS = ("plan_snapshots", "plan_records", "code_dictionary")

POSTING_COLUMNS = (
    "fecha_movimiento",
    "fecha_movimiento_pago",
    "anio",
    "periodo",
    "concepto_obligacion",
    "concepto_descr",
    "concepto_cta_cte",
    "cto_cta_descr",
    "subconcepto_cta_cte",
    "subconcepto_descr",
    "numero_asiento",
    "creditos",
    "debitos",
    "impuesto",
    "imp_descr",
    "numero_cuota",
    "plan_facilidad",
    "cuit",
    "fecha_presentacion",
    "clave_imponible",
)
# Plan item key columns that are not in POSTING_COLUMNS, mapped to their names in the posted ledger.
ITEM_COLUMNS = {
    "numero_obligacion_impuesto": "plan_obligacion",
    "numero_rectificativa": "plan_rectificativa",
}
# A posted credit is identified by its plan item, owner and creation date. Only postings have a null movement ID, so
# other movements never match. Amount and account are excluded so a new snapshot does not credit the obligation again.
POSTED_ITEM_KEY = (
    MOVEMENT_ID,
    *(ITEM_COLUMNS.get(name, name) for name in PLAN_ITEM_KEY),
)
POSTING_KEY = (*POSTED_ITEM_KEY, "cuit", "fecha_movimiento")


def get_current_items(snapshots: DataFrame, undated_wins: bool = True) -> DataFrame:
    """Return the latest snapshot of each plan item. By default, undated snapshots rank newer than dated ones."""
    return get_latest_snapshots(
        snapshots, PLAN_ITEM_KEY, CUTOFF, SNAPSHOT_TIEBREAK, undated_wins
    )


def get_plan_members(records: DataFrame) -> DataFrame:
    """Return the distinct members of each plan."""
    return (
        records.filter(F.col("registro") == codes.PLAN_DETAIL)
        .select(PLAN, "cuit")
        .distinct()
    )


def get_plan_creation_dates(records: DataFrame) -> DataFrame:
    """The distinct creation dates of each plan."""
    return (
        records.filter(F.col("registro") == codes.PLAN_HEADER)
        .select(PLAN, "fecha_generacion")
        .distinct()
    )


def join_plan_owners(df: DataFrame, records: DataFrame) -> DataFrame:
    """Repeat each row for every member and creation date of its plan. Without members it gets neither.

    A plan may have very many rows or very many members. Spark can split either side of an inner join,
    but only one side of a left join, so the rows without members are added separately.
    """
    members = get_plan_members(records.filter(all_not_null(PLAN)))
    # `members` has no null plan keys to match, and leaving `df` unfiltered lets both joins reuse its shuffle.
    matched = join_on(
        df,
        members.join(get_plan_creation_dates(records), PLAN, "left"),
        [PLAN],
        "inner",
        nulls_match=True,
    )
    return matched.unionByName(
        anti_join(df, members, [PLAN], nulls_match=True), allowMissingColumns=True
    )


def add_ledger_credit_columns(
    df: DataFrame,
    amount_col: str,
    timestamp_col: str,
    kind: int = codes.PLAN_CREDIT_KIND,
    label: str = codes.PLAN_CREDIT_LABEL,
) -> DataFrame:
    """Add the ledger columns for a credit of `kind`, using `timestamp_col` as the posting, payment and filing date."""
    return df.withColumns(
        {
            **dict.fromkeys(
                ("fecha_movimiento", "fecha_movimiento_pago", "fecha_presentacion"),
                F.col(timestamp_col),
            ),
            **dict.fromkeys(("concepto_cta_cte", "subconcepto_cta_cte"), F.lit(kind)),
            **dict.fromkeys(("cto_cta_descr", "subconcepto_descr"), F.lit(label)),
            "periodo": build_period_key("anio", "numero_cuota"),
            "numero_asiento": F.lit(0).cast(ID),
            "creditos": F.col(amount_col),
            "debitos": F.lit(Decimal(0)).cast(MONEY),
        }
    )


def build_plan_credits(
    snapshots: DataFrame, records: DataFrame, undated_wins: bool = True
) -> DataFrame:
    """One credit per current plan item, owner and creation date, each for the full amount."""
    items_with_owners = join_plan_owners(
        get_current_items(snapshots, undated_wins), records
    )
    return add_ledger_credit_columns(items_with_owners, AMOUNT, "fecha_generacion")


def build_plan_postings(
    snapshots: DataFrame,
    records: DataFrame,
    dictionary: DataFrame,
    undated_wins: bool = True,
    whole_item: bool = False,
) -> DataFrame:
    """Build plan credits with tax and concept descriptions. Include `ITEM_COLUMNS` if `whole_item` is true."""
    enriched = add_posting_descriptions(
        build_plan_credits(snapshots, records, undated_wins), dictionary
    )
    return enriched.select(
        *POSTING_COLUMNS, *(ITEM_COLUMNS if whole_item else ())
    ).withColumnsRenamed(ITEM_COLUMNS)


def add_posting_descriptions(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add concept and tax descriptions from the code dictionary."""
    df = add_code_description(
        df, dictionary, codes.CONCEPT_CATALOG, "concepto_obligacion", "concepto_descr"
    )
    return add_code_description(
        df, dictionary, codes.TAX_CATALOG, "impuesto", "imp_descr"
    )


def to_ledger_format(postings: DataFrame) -> DataFrame:
    """Convert postings to the ledger's conventions: negate credits and cast the period to `int`."""
    return postings.withColumns(
        {"creditos": -F.col("creditos"), "periodo": F.col("periodo").try_cast(INT)}
    )


def with_plan_column(ledger: DataFrame) -> DataFrame:
    """Add a null plan ID column to the ledger so that credits can reference their source plan."""
    return ledger.withColumn(PLAN, F.lit(None).cast(ID))


def payment_plan_postings(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    undated_wins: bool = True
) -> DataFrame:
    """Return a ledger credit, with descriptions, per plan owner for the latest snapshot of each plan obligation.

    Undated snapshots take precedence over dated ones unless `undated_wins` is false. Items with an installment
    outside 0-99 get a null period and are written to `unprintable_installments`.
    """
    snapshots, records, dictionary = scan_tables(spark, data_dir, *INPUTS)
    report = Warehouse(spark, data_dir, store_dir).table("unprintable_installments")
    report.overwrite(
        snapshots.filter(is_installment_out_of_range("numero_cuota"))
        .select(*PLAN_ITEM_KEY)
        .distinct()
    )
    return build_plan_postings(snapshots, records, dictionary, undated_wins)


def post_credits(ledger: StoredTable, credits: DataFrame) -> None:
    """Append credits that are not yet in the ledger, in a single commit.

    A credit posted with a null owner or date is replaced once its plan has that value.
    """
    posted = ledger.read(near=credits).filter(
        F.col(MOVEMENT_ID).isNull() & F.lit(ledger.exists())
    )
    provisional = semi_join(
        posted.filter(~all_not_null("cuit", "fecha_movimiento")),
        credits,
        POSTED_ITEM_KEY,
        nulls_match=True,
    )
    superseded = anti_join(provisional, credits, POSTING_KEY, nulls_match=True)
    ledger.replace(
        superseded,
        POSTING_KEY,
        anti_join(credits, posted, POSTING_KEY, nulls_match=True),
    )


def post_plans_to_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    undated_wins: bool = True
) -> DataFrame:
    """Append missing plan credits to `posted_ledger`, and return balances before and after them per account and year.

    All source ledger movements are also copied to that table. Other reports continue to read the source ledger.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    postings = build_plan_postings(
        *scan_tables(spark, data_dir, *INPUTS), undated_wins, whole_item=True
    )
    null_columns = {
        name: F.lit(None).cast(postings.schema[name].dataType)
        for name in ITEM_COLUMNS.values()
    }
    movements = with_plan_column(
        warehouse.extract("ledger", undeclared=True)
    ).withColumns(null_columns)
    ledger = warehouse.table(
        "posted_ledger", FISCAL_YEAR_PARTITIONING, initial=movements
    )
    if ledger.exists():
        ledger.append_missing(movements, [MOVEMENT_ID])
    post_credits(
        ledger, materialize(align_to_schema(to_ledger_format(postings), movements))
    )

    is_posting = F.col(MOVEMENT_ID).isNull()
    return (
        filter_non_technical_movements(ledger.read())
        .groupBy(*ACCOUNT_YEAR_KEY)
        .agg(
            F.count_if(~is_posting).alias("movements"),
            sum_or_zero(F.when(~is_posting, movement_amount())).alias("balance_before"),
            F.count_if(is_posting).alias("postings"),
            sum_or_zero(F.when(is_posting, movement_amount())).alias("plan_credit"),
        )
        .withColumn("balance_after", F.col("balance_before") + F.col("plan_credit"))
    )
