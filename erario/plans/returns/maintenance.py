"""Repair, backfill and upsert jobs for the stored headers and the `current_returns` table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.logic import (
    any_of,
    differs,
    first_matching_label,
    holds,
    all_not_null,
)
from erario.functions.periods import timestamp_ntz_literal, period_year
from erario.operators.filters import split_by_condition
from erario.operators.joins import join_on
from erario.operators.updates import update_by_key
from erario.operators.versions import (
    AMENDMENT,
    get_amendment_sort_columns,
    get_latest_amendments,
)
from erario.plans.loading.records import (
    COUNTRY_TOTALS,
    TRANSACTION,
    regimes,
    aggregate_signed_totals,
)
from erario.plans.returns.current import is_multi_jurisdiction, with_latest_flags
from erario.plans.taxpayers.register import resolve_person_id, with_due_date
from erario.schemas import HEADER_KEY, RETURN_KEY, RETURN_MONTH_KEY
from erario.sources.scratch import materialize
from erario.sources.stored import Partitioning, StoredTable
from erario.sources.tables import conform_to_schema
from erario.sources.warehouse import Warehouse


def repair_latest_flags(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Recompute the latest-version flag of the stored multi-jurisdiction headers using the `max` rule.

    Returns the headers whose flag changed, and those where the load job's `count` rule gives a different result.
    """
    filings_table = Warehouse(spark, data_dir, store_dir).take_in("filings").filings
    mismatches = materialize(
        with_latest_flags(filings_table.read())
        .withColumnsRenamed({"ultima_presentacion": "old_flag", "max_flag": "new_flag"})
        .filter(
            all_not_null("new_flag")
            & (differs("old_flag", "new_flag") | differs("count_flag", "new_flag"))
        )
        .select(
            *RETURN_KEY,
            AMENDMENT,
            "transaccion_afip",
            "old_flag",
            "new_flag",
            "count_flag"
        )
    )
    stale_headers = mismatches.filter(differs("old_flag", "new_flag"))
    _update_header_column(
        filings_table,
        stale_headers,
        [*RETURN_KEY, AMENDMENT],
        "ultima_presentacion",
        "new_flag",
    )
    return mismatches


def backfill_due_dates(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill the due dates of the stored multi-jurisdiction headers from the calendar, and return the changes.

    As in the load job, the due date is set to null if the person or the date is missing or ambiguous.
    """
    warehouse = Warehouse(spark, data_dir, store_dir).take_in("filings")
    headers = conform_to_schema(warehouse.filings.read(), "filings").filter(
        is_multi_jurisdiction()
    )
    headers = resolve_person_id(headers, warehouse.extract("persons"))
    changes = materialize(
        with_due_date(headers, warehouse.extract("due_calendar"), "new_due")
        .withColumnRenamed("fecha_vencimiento", "old_due")
        .filter(differs("old_due", "new_due"))
        .select(
            *RETURN_KEY,
            AMENDMENT,
            "transaccion_afip",
            "old_due",
            "new_due",
            "anio",
            "numero_cuota"
        )
    )
    _update_header_column(
        warehouse.filings, changes, RETURN_MONTH_KEY, "fecha_vencimiento", "new_due"
    )
    return changes.drop("anio", "numero_cuota")


def complete_partial_headers(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill null country-wide totals and year-to-date flags in the stored headers from their raw records.

    Returns the headers that were `filled`, and those that `failed` because their records are invalid or ambiguous.
    Existing non-null values are never overwritten.
    """
    warehouse = Warehouse(spark, data_dir, store_dir).take_in("filings")
    columns = (*COUNTRY_TOTALS, "cm04")
    records = warehouse.extract("submission_records")
    is_invalid = holds("bad_total") | holds(F.col("regimes") > 1)
    source_values = aggregate_signed_totals(records).join(
        regimes(records), TRANSACTION, "full"
    )
    source_values = source_values.select(
        TRANSACTION,
        is_invalid.alias("_failed"),
        F.when(~is_invalid, F.struct(*columns)).alias("_source"),
    )
    coalesced_columns = {
        name: F.coalesce(name, F.col("_source")[name]) for name in columns
    }
    outcome = first_matching_label(
        {
            "failed": F.col("_failed"),
            "filled": any_of(map(differs, columns, coalesced_columns.values())),
        }
    )

    incomplete_headers = (
        warehouse.filings.read()
        .select(*HEADER_KEY, *columns)
        .filter(~all_not_null(*columns))
    )
    results = join_on(
        incomplete_headers, source_values, [TRANSACTION], "inner"
    ).withColumn("outcome", outcome)
    results = materialize(results.filter(all_not_null("outcome")))
    filled_headers = results.filter(F.col("outcome") == "filled")
    updates = filled_headers.select(TRANSACTION, "_source").distinct()
    warehouse.filings.rewrite(
        filled_headers,
        lambda existing: join_on(existing, updates, [TRANSACTION])
        .withColumns(coalesced_columns)
        .drop("_source"),
    )
    return results.withColumns(coalesced_columns).select(
        *HEADER_KEY, *columns, "outcome"
    )


def _update_header_column(
    table: StoredTable,
    changes: DataFrame,
    keys: Sequence[str],
    target_column: str,
    source_column: str,
) -> None:
    """Set `target_column` from `source_column` (one value per key), rewriting only the affected month partitions."""
    updates = changes.select(
        *keys, F.col(source_column).alias(target_column)
    ).distinct()
    table.rewrite(
        changes,
        lambda existing: update_by_key(
            existing,
            updates,
            keys,
            [target_column],
            where=is_multi_jurisdiction(),
            nulls_match=True,
        ),
    )


def merge_current_returns(table: StoredTable, headers: DataFrame) -> DataFrame:
    """Upsert each return's latest header into `table`, and list the returns `inserted` or `updated`.

    A header replaces the stored one only if it ranks higher, so the merge is idempotent and independent of batch order.
    """
    sort_key = F.struct(
        *get_amendment_sort_columns(headers, RETURN_KEY, headers.columns)
    )
    existing = table.read(near=headers).select(*RETURN_KEY, sort_key.alias("stored"))
    action = first_matching_label(
        {"inserted": F.col("stored").isNull(), "updated": sort_key > F.col("stored")}
    )
    changes = materialize(
        get_latest_amendments(headers.filter(all_not_null(*RETURN_KEY)), RETURN_KEY)
        .join(existing, list(RETURN_KEY), "left")
        .select(*headers.columns, action.alias("action"))
        .filter(all_not_null("action"))
    )
    table.upsert(changes.drop("action"), RETURN_KEY)
    return changes.select(*RETURN_KEY, "action")


def upsert_current_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    since: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Upsert the headers filed on or after `since` into `current_returns`, and report the action for each return.

    If the table does not exist, it is first initialized from all the other headers. Otherwise those are merged as
    well, to handle late-arriving headers and headers without a filing date.
    """
    warehouse = Warehouse(spark, data_dir, store_dir).take_in("filings")
    table = warehouse.table(
        "current_returns", Partitioning("period_year", period_year("anticipo"))
    )
    headers = conform_to_schema(warehouse.filings.read(), "filings")
    if not table.exists():
        headers, initial_headers = split_by_condition(
            headers, F.col("fecha_presentacion") >= timestamp_ntz_literal(since)
        )
        table.overwrite(
            get_latest_amendments(
                initial_headers.filter(all_not_null(*RETURN_KEY)), RETURN_KEY
            )
        )
    actions = merge_current_returns(table, headers)
    return (
        table.read()
        .select(
            *RETURN_KEY,
            AMENDMENT,
            "fecha_presentacion",
            "transaccion_afip",
            "impuesto_determinado"
        )
        .join(actions, list(RETURN_KEY), "left")
        .fillna({"action": "kept"})
    )
