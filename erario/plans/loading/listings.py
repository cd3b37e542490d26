"""Intermediate steps of the header load, for debugging a submission's outcome."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import codes
from erario.functions.periods import extract_period_month, period_year
from erario.functions.text import has_non_digit, parse_number
from erario.operators.filters import filter_form_codes, filter_from_period
from erario.operators.lookups import lookup_one
from erario.operators.updates import split_new_existing
from erario.plans.loading.records import (
    TRANSACTION,
    covers,
    declared_amounts,
    join_submission_records,
    filter_by_layout,
    aggregate_signed_totals,
    year_to_date_flag,
)
from erario.plans.loading.rules import (
    DEFAULT_SCOPE,
    STATUS,
    LoadScope,
    update_submission_status,
    validate_submissions,
    filter_awaiting_load,
    add_processing_timestamp,
)
from erario.sources.tables import scan_table, scan_tables


def waiting_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions that are processed upstream but not yet loaded, regardless of the load scope."""
    return filter_awaiting_load(scan_table(spark, data_dir, "submissions"))


def submissions_by_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's status and whether its transaction exists in the header table."""
    submissions, filings = scan_tables(spark, data_dir, "submissions", "filings")
    new, existing = split_new_existing(
        submissions.select(TRANSACTION, STATUS), filings, [TRANSACTION]
    )
    return new.withColumn("has_header", F.lit(False)).union(
        existing.withColumn("has_header", F.lit(True))
    )


def covers_on_return_forms(
    spark: SparkSession, data_dir: str, *, scope: LoadScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the cover records whose form is in the load scope."""
    return filter_form_codes(_scan_covers(spark, data_dir), "formulario", scope.forms)


def covers_from_first_period(
    spark: SparkSession, data_dir: str, *, scope: LoadScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the cover records whose period is in the load scope."""
    return filter_from_period(
        _scan_covers(spark, data_dir), "anticipo", scope.first_period
    )


def cover_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the period, year and month from each cover record."""
    year = period_year("anticipo").alias("anio")
    month = extract_period_month("anticipo").alias("numero_cuota")
    return _scan_covers(spark, data_dir).select(TRANSACTION, "anticipo", year, month)


def cover_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the form number from each cover record and flag unparsable values."""
    form_number = parse_number("formulario").alias("form")
    is_unparsable = has_non_digit("formulario").alias("unparsable")
    return _scan_covers(spark, data_dir).select(
        TRANSACTION, "formulario", form_number, is_unparsable
    )


def regime_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regime record with its derived year-to-date flag."""
    records = filter_by_layout(
        scan_table(spark, data_dir, "submission_records"), codes.REGIME_RECORD
    )
    return records.select(TRANSACTION, "articulo8", year_to_date_flag().alias("cm04"))


def submission_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's regime record count, and the `cm04` flag if there is exactly one record."""
    submissions = scan_table(spark, data_dir, "submissions").select(TRANSACTION)
    return lookup_one(
        submissions, regime_flags(spark, data_dir), [TRANSACTION], ["cm04"], "regimes"
    )


def decoded_amounts(
    spark: SparkSession, data_dir: str, *, jurisdiction: int = codes.HOME_JURISDICTION
) -> DataFrame:
    """Decode the jurisdiction's amounts records to decimals and flag records with an invalid amount."""
    return declared_amounts(
        scan_table(spark, data_dir, "submission_records"), jurisdiction
    )


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-wide tax base and tax per transaction, flagging invalid totals."""
    return aggregate_signed_totals(scan_table(spark, data_dir, "submission_records"))


def submitted_taxes(
    spark: SparkSession, data_dir: str, *, jurisdiction: int = codes.HOME_JURISDICTION
) -> DataFrame:
    """Return the tax each submission declares for the jurisdiction, with its taxpayer, period and timestamp."""
    submissions, records = scan_tables(
        spark, data_dir, "submissions", "submission_records"
    )
    joined = join_submission_records(
        submissions.join(covers(records), TRANSACTION), records, jurisdiction
    )
    return joined.select(
        TRANSACTION, "cuit", "anticipo", "fecha_registro", "impuesto_determinado"
    )


def load_outcomes(
    spark: SparkSession, data_dir: str, *, run_time: datetime = codes.DEFAULT_RUN_TIME
) -> DataFrame:
    """Dry-run the next load and return the status and timestamp it would assign to each submission it processes."""
    tables = scan_tables(
        spark, data_dir, "submissions", "submission_records", "filings", "persons"
    )
    return add_processing_timestamp(validate_submissions(*tables), run_time)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions by their current status and the status they would have after the next load."""
    submissions = scan_table(spark, data_dir, "submissions").withColumn(
        "old_status", F.col(STATUS)
    )
    updated = update_submission_status(submissions, load_outcomes(spark, data_dir))
    return updated.groupBy("old_status", F.col(STATUS).alias("new_status")).agg(
        F.count("*").alias("submissions")
    )


def _scan_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    return covers(scan_table(spark, data_dir, "submission_records"))
