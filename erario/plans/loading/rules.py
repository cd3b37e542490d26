"""Validation and business rules for the header load, as DataFrame transformations.

Validation errors are recorded in a column rather than raised, so one invalid submission cannot block the
others. All record types are reduced to one row per transaction in a single aggregation before any join.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import (
    all_matching_labels,
    first_matching_label,
    holds,
    in_ranges,
)
from erario.functions.periods import (
    is_valid_period,
    timestamp_ntz_literal,
    extract_period_month,
    period_start,
    period_year,
)
from erario.functions.text import display_name, has_non_digit, parse_number
from erario.operators.filters import filter_pending
from erario.operators.lookups import lookup_one
from erario.operators.updates import append_rows, update_by_key
from erario.plans.loading.records import (
    COUNTRY_TOTALS,
    TRANSACTION,
    join_submission_records,
    summarize_records,
)
from erario.plans.returns.current import flag_latest_filing
from erario.plans.taxpayers.register import with_due_date

STATUS = "procesado_analitic"
STATUS_TIME = "fecha_proceso_analitic"


@dataclass(frozen=True)
class LoadScope:
    """Filter criteria for the submissions a load processes. `forms` holds inclusive ranges of form numbers."""

    jurisdiction: int = codes.HOME_JURISDICTION
    first_period: int = codes.FIRST_LOAD_PERIOD
    forms: tuple[tuple[int, int], ...] = codes.RETURN_FORM_RANGES

    def includes_cover(self) -> Column:
        """Return a predicate that matches cover records whose period and form are in scope."""
        return (parse_number("anticipo") >= self.first_period) & in_ranges(
            parse_number("formulario"), self.forms
        )


DEFAULT_SCOPE = LoadScope()


def is_done() -> Column:
    """Return a predicate that matches submissions with a terminal status. It never evaluates to null."""
    return holds(F.col(STATUS).isin(*codes.DONE_STATUSES))


def filter_awaiting_load(submissions: DataFrame) -> DataFrame:
    """Return submissions that are processed upstream but not yet loaded, including previous failures."""
    return filter_pending(
        submissions.filter(F.col("procesado") == codes.YES), STATUS, codes.DONE_STATUSES
    )


def get_load_candidates(
    submissions: DataFrame, records: DataFrame, filings: DataFrame, jurisdiction: int
) -> DataFrame:
    """Return pending submissions that have a cover record and amounts for the jurisdiction, adding `already_loaded`."""
    loaded_transactions = filings.groupBy(TRANSACTION).agg(
        F.lit(True).alias("already_loaded")
    )
    return (
        filter_awaiting_load(submissions)
        .join(summarize_records(records, jurisdiction), TRANSACTION)
        .join(loaded_transactions, TRANSACTION, "left")
        .fillna({"already_loaded": False})
    )


def validate_submissions(
    submissions: DataFrame,
    records: DataFrame,
    filings: DataFrame,
    persons: DataFrame,
    scope: LoadScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return one row per submission the load processes, with its `outcome`, failure `reasons` and header fields."""
    return validate_candidates(
        get_load_candidates(submissions, records, filings, scope.jurisdiction),
        persons,
        scope,
    )


def validate_candidates(
    candidates: DataFrame, persons: DataFrame, scope: LoadScope
) -> DataFrame:
    """Validate the output of `get_load_candidates`.

    An unparsable cover record fails validation, because there is no way to determine whether it is in scope.
    """
    is_unparsable = has_non_digit("anticipo") | has_non_digit("formulario")
    person_lookup = persons.select(
        "cuit", "sujeto_id", display_name().alias("razon_social")
    )
    enriched = (
        candidates.filter(is_unparsable | scope.includes_cover())
        .withColumn("unparsable", holds(is_unparsable))
        .transform(
            lookup_one,
            person_lookup,
            ["cuit"],
            ["sujeto_id", "razon_social"],
            "persons",
        )
    )
    is_new = ~F.col("unparsable") & ~F.col("already_loaded")
    failure_reasons = all_matching_labels(
        {
            "unparsable": F.col("unparsable"),
            "bad_month": is_new & ~is_valid_period("anticipo"),
            "bad_amount": is_new & F.col("bad_amount"),
            "bad_total": is_new & F.col("bad_total"),
            "several_persons": is_new & (F.col("persons") > 1),
            "several_regimes": is_new & (F.col("regimes") > 1),
        }
    )
    outcome = first_matching_label(
        {codes.STATUS_FAILED: F.size("reasons") > 0, codes.STATUS_LOADED: is_new},
        default=codes.STATUS_ALREADY_LOADED,
    )
    header_fields = (
        "cuit",
        "anticipo",
        "codigo_rectificativa",
        "fecha_registro",
        "sujeto_id",
        "razon_social",
        "cm04",
    )
    return enriched.withColumn("reasons", failure_reasons).select(
        TRANSACTION,
        outcome.alias("outcome"),
        "reasons",
        *header_fields,
        *COUNTRY_TOTALS
    )


def build_headers(
    validation_results: DataFrame,
    records: DataFrame,
    due_calendar: DataFrame,
    jurisdiction: int,
) -> DataFrame:
    """Build one header per amounts record of each new, valid submission. The latest-filing flag is not set yet."""
    valid_submissions = (
        validation_results.filter(F.col("outcome") == codes.STATUS_LOADED)
        .withColumnsRenamed(
            {
                "codigo_rectificativa": "numero_rectificativa",
                "fecha_registro": "fecha_presentacion",
            }
        )
        .withColumns(
            {
                "tipo_contri": F.lit(codes.MULTI_JURISDICTION),
                "anticipo_fecha": period_start("anticipo"),
                "anio": period_year("anticipo"),
                "numero_cuota": extract_period_month("anticipo"),
            }
        )
        .transform(with_due_date, due_calendar, "fecha_vencimiento")
        .drop("outcome", "reasons", "sujeto_id")
    )
    return join_submission_records(valid_submissions, records, jurisdiction)


def insert_headers(
    filings: DataFrame, new_headers: DataFrame, latest_rule: str = "count"
) -> DataFrame:
    """Append the new headers and recompute the latest-filing flag for the affected returns."""
    return flag_latest_filing(
        append_rows(filings, new_headers), touched=new_headers, rule=latest_rule
    )


def add_processing_timestamp(
    validation_results: DataFrame, run_time: datetime
) -> DataFrame:
    """Map each outcome to the status table's columns, using `run_time` as the processing timestamp."""
    return validation_results.select(
        TRANSACTION,
        F.col("outcome").alias(STATUS),
        timestamp_ntz_literal(run_time).alias(STATUS_TIME),
    )


def update_submission_status(submissions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update each submission's status and timestamp from `outcomes`, leaving rows with a terminal status unchanged."""
    return update_by_key(
        submissions, outcomes, [TRANSACTION], [STATUS, STATUS_TIME], where=~is_done()
    )


def get_load_errors(validation_results: DataFrame) -> DataFrame:
    """Return one row per failed transaction and failure reason."""
    return validation_results.select(
        TRANSACTION, F.explode("reasons").alias("reason"), "cuit", "anticipo"
    )
