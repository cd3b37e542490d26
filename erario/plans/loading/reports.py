"""Submission reports: pending loads, reconciliation, load latency and declared tax by jurisdiction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import first_matching_label, holds, all_not_null
from erario.functions.money import share, sum_or_zero
from erario.functions.periods import days_between, is_valid_period, timestamp_to_period
from erario.operators.filters import filter_form_codes
from erario.operators.joins import join_on
from erario.operators.versions import greatest_per_key
from erario.plans.loading.records import (
    SIGNED_AMOUNTS,
    TRANSACTION,
    covers,
    filter_by_layout,
)
from erario.plans.loading.rules import (
    DEFAULT_SCOPE,
    STATUS,
    STATUS_TIME,
    LoadScope,
    is_done,
    get_load_candidates,
)
from erario.schemas import RETURN_KEY
from erario.sources.tables import scan_table, scan_tables


def pending_submissions(
    spark: SparkSession, data_dir: str, *, scope: LoadScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the in-scope submissions for the next header load, flagging retries and those already loaded."""
    tables = scan_tables(
        spark, data_dir, "submissions", "submission_records", "filings"
    )
    return (
        get_load_candidates(*tables, scope.jurisdiction)
        .filter(scope.includes_cover())
        .select(
            TRANSACTION,
            *RETURN_KEY,
            "codigo_rectificativa",
            F.col("fecha_registro").alias("fecha_presentacion"),
            holds(F.col(STATUS) == codes.STATUS_FAILED).alias("retry"),
            "already_loaded",
        )
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the status table with the header table and return the transactions with discrepancies."""
    submissions, filings = scan_tables(spark, data_dir, "submissions", "filings")
    statuses = submissions.select(TRANSACTION, STATUS, F.lit(True).alias("submitted"))
    header_counts = (
        filings.filter(all_not_null(TRANSACTION))
        .groupBy(TRANSACTION)
        .agg(F.count("*").alias("headers"))
    )
    is_completed = is_done()
    num_headers = F.col("headers")
    discrepancy = first_matching_label(
        {
            "unknown_transaction": F.col("submitted").isNull(),
            "header_missing": is_completed & (num_headers == 0),
            "status_behind": ~is_completed & (num_headers > 0),
            "several_headers": is_completed & (num_headers > 1),
        }
    )
    return (
        statuses.join(header_counts, TRANSACTION, "full")
        .fillna({"headers": 0})
        .select(TRANSACTION, STATUS, "headers", discrepancy.alias("finding"))
        .filter(all_not_null("finding"))
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed, failed and unattempted submission counts and load latency in days per month received."""
    is_completed = is_done()
    is_failed = holds(F.col(STATUS) == codes.STATUS_FAILED)
    latency_days = F.when(is_completed, days_between("fecha_registro", STATUS_TIME))
    return (
        scan_table(spark, data_dir, "submissions")
        .groupBy(timestamp_to_period("fecha_registro").alias("received"))
        .agg(
            F.count_if(is_completed).alias("done"),
            F.count_if(is_failed).alias("failed"),
            F.count_if(~is_completed & ~is_failed).alias("untried"),
            F.avg(latency_days).alias("mean_days"),
            F.max(latency_days).alias("max_days"),
        )
    )


def jurisdiction_tax_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each jurisdiction's share of the tax per period, using the latest raw submission of each return."""
    submissions, records = scan_tables(
        spark, data_dir, "submissions", "submission_records"
    )
    returns = (
        filter_form_codes(covers(records), "formulario", codes.RETURN_FORM_RANGES)
        .filter(all_not_null("cuit") & is_valid_period("anticipo"))
        .join(submissions.filter(F.col("procesado") == codes.YES), TRANSACTION)
    )
    latest_submissions = greatest_per_key(
        returns, RETURN_KEY, ["codigo_rectificativa", "fecha_registro", TRANSACTION]
    )
    tax = SIGNED_AMOUNTS["impuesto_determinado"]
    declared_taxes = filter_by_layout(records, codes.AMOUNTS_RECORD).select(
        TRANSACTION,
        "jurisdiccion",
        tax.value().alias("tax"),
        tax.is_invalid().alias("invalid"),
    )
    return (
        join_on(
            declared_taxes,
            latest_submissions.select(TRANSACTION, *RETURN_KEY),
            [TRANSACTION],
            "inner",
        )
        .groupBy("anticipo", "jurisdiccion")
        .agg(
            F.count_distinct("cuit").alias("taxpayers"),
            sum_or_zero("tax").alias("tax"),
            F.count_if("invalid").alias("invalid_records"),
        )
        .withColumn(
            "share", share("tax", F.sum("tax").over(Window.partitionBy("anticipo")))
        )
    )
