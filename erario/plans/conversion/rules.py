"""Convert year-to-date filing lines to monthly amounts.

A month's amount is its year-to-date amount minus that of the previous month, taken from the amendment in
effect when the return was filed. The subtraction always uses declared values, never converted ones, so
all months convert in a single pass, and converting them incrementally gives the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import any_of, first_matching_label, all_not_null
from erario.functions.money import fit, zero_if_null, overflows_type
from erario.functions.periods import opens_year, previous_period
from erario.functions.text import has_non_digit, parse_number
from erario.operators.joins import (
    flag_matches,
    join_on,
    build_key_prefilter,
    force_shuffle_if_large,
)
from erario.operators.lookups import has_single_value, lookup_one
from erario.operators.versions import AMENDMENT, add_asof_amendment
from erario.plans.returns.checks import repeated_line_keys
from erario.plans.returns.current import original_amount, join_header_lines
from erario.schemas import LINE_KEY, LINE_ITEM_KEY, MONEY, VERSION_KEY
from erario.sources.scratch import materialize

INPUTS = ("filing_lines", "filings", "submissions")
AMOUNTS = ("base_imponible", "impuesto")
PRIOR_AMOUNTS = tuple(f"prior_{amount}" for amount in AMOUNTS)
READY_STATUSES = (codes.STATUS_ALREADY_LOADED,)
# A line's period string may disagree with its year and month columns. Both are used, so the key includes both.
WORK_KEY = (*LINE_KEY, "anio", "numero_cuota")
# Columns that a conversion may update, and columns included in conversion reports.
CONVERTED_COLUMNS = (*AMOUNTS, "base_imponible_art8", "impuesto_art8", "procesado_art8")
REPORTED_COLUMNS = (
    "cuit",
    "anticipo",
    AMENDMENT,
    "actividad",
    "tipo_contrib",
    "tratamiento",
    "regimen",
)


def filter_unconverted(lines: DataFrame) -> DataFrame:
    """Return the lines not yet processed by a conversion run."""
    return lines.filter(F.col("procesado_art8") == codes.NO)


def year_to_date(filings: DataFrame) -> DataFrame:
    """Return the headers whose lines were declared as year-to-date amounts."""
    return filings.filter(F.col("cm04") == codes.YES)


def semi_join_status(
    rows: DataFrame,
    submissions: DataFrame,
    ready_statuses: Sequence[str] = READY_STATUSES,
) -> DataFrame:
    """Return the rows whose submission was processed upstream and has a load status in `ready_statuses`."""
    ready_submissions = submissions.filter(
        (F.col("procesado") == codes.YES)
        & F.col("procesado_analitic").isin(*ready_statuses)
    )
    # Force a sort-merge join: nearly every header has a submission, but the ids compress so well that Spark would broadcast them.
    return join_on(
        rows,
        ready_submissions.select("transaccion_afip").hint("merge"),
        ["transaccion_afip"],
        "left_semi",
    )


def get_qualifying_headers(
    filings: DataFrame,
    submissions: DataFrame,
    ready_statuses: Sequence[str] = READY_STATUSES,
) -> DataFrame:
    """Return the version key and filing time (`presentacion_fecha`) of each ready year-to-date header."""
    headers = semi_join_status(year_to_date(filings), submissions, ready_statuses)
    return headers.select(
        *VERSION_KEY, F.col("fecha_presentacion").alias("presentacion_fecha")
    )


def with_prior_amendment(
    rows: DataFrame, filings: DataFrame, at: str = "presentacion_fecha"
) -> DataFrame:
    """Add `prior_period` and `prior_amendment`: the previous month and its amendment as of timestamp column `at`."""
    return add_asof_amendment(
        rows.withColumn("prior_period", previous_period("anticipo")),
        filings.withColumn("prior_period", parse_number("anticipo")),
        keys=["cuit", "prior_period"],
        at=at,
        name="prior_amendment",
    )


def join_previous_period(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `prior_<amount>`: the amounts declared for the same line item in `prior_period` and `prior_amendment`.

    `prior_lines` is the match count. The amounts are zero if there is no match and null if there are several.
    """
    declared_amounts = lines.select(
        "cuit",
        *LINE_ITEM_KEY,
        parse_number("anticipo").alias("prior_period"),
        F.col(AMENDMENT).alias("prior_amendment"),
        *(
            original_amount(amount).alias(prior)
            for amount, prior in zip(AMOUNTS, PRIOR_AMOUNTS)
        ),
    )
    join_keys = ["cuit", "prior_period", "prior_amendment", *LINE_ITEM_KEY]
    is_unmatched = F.col("prior_lines") == 0
    return lookup_one(
        rows, declared_amounts, join_keys, PRIOR_AMOUNTS, "prior_lines"
    ).withColumns(
        {
            prior: F.when(is_unmatched, zero_if_null(prior)).otherwise(F.col(prior))
            for prior in PRIOR_AMOUNTS
        }
    )


def build_conversion_worklist(
    lines: DataFrame,
    filings: DataFrame,
    submissions: DataFrame,
    ready_statuses: Sequence[str] = READY_STATUSES,
) -> DataFrame:
    """Return each `WORK_KEY` ready for conversion, with its headers' filing time and whether they agree on it.

    Also includes the line count (`lines`) and the amounts, which are only meaningful when the count is one.
    """
    headers = (
        get_qualifying_headers(filings, submissions, ready_statuses)
        .groupBy(*VERSION_KEY)
        .agg(
            F.min("presentacion_fecha").alias("presentacion_fecha"),
            has_single_value("presentacion_fecha").alias("one_filing_time"),
        )
    )
    return (
        join_header_lines(
            filter_unconverted(lines).select(*WORK_KEY, *AMOUNTS), headers
        )
        .groupBy(*WORK_KEY, "presentacion_fecha", "one_filing_time")
        .agg(
            F.count("*").alias("lines"),
            *(F.max(amount).alias(amount) for amount in AMOUNTS),
        )
    )


def plan_conversion(
    lines: DataFrame,
    filings: DataFrame,
    submissions: DataFrame,
    ready_statuses: Sequence[str] = READY_STATUSES,
) -> DataFrame:
    """Return the amounts to subtract, or a rejection `reason`, for each row of `build_conversion_worklist`.

    Most taxpayers never declare year-to-date amounts, so their rows are filtered out before any aggregation.
    The plan is materialized eagerly so its size is known: a small plan can be joined without shuffling the lines.
    """
    filter_ytd_taxpayers = build_key_prefilter(
        materialize(year_to_date(filings).select("cuit").distinct()), "cuit"
    )
    lines = materialize(
        filter_ytd_taxpayers(lines.select(*WORK_KEY, *CONVERTED_COLUMNS))
    )
    filings = filter_ytd_taxpayers(filings)
    lines = force_shuffle_if_large(lines)
    worklist = (
        materialize(
            build_conversion_worklist(lines, filings, submissions, ready_statuses)
        )
        .transform(with_prior_amendment, filings)
        .transform(join_previous_period, lines)
        .transform(flag_matches, repeated_line_keys(lines), LINE_KEY, "repeated")
    )
    needs_subtraction = ~opens_year("anticipo")
    reason = first_matching_label(
        {
            "null_key": ~all_not_null("anticipo", *LINE_ITEM_KEY),
            "bad_period": needs_subtraction & has_non_digit("anticipo"),
            "repeated_line": needs_subtraction & F.col("repeated"),
            "ambiguous_header": needs_subtraction & ~F.col("one_filing_time"),
            "several_prior_lines": needs_subtraction & (F.col("prior_lines") > 1),
            "overflow": needs_subtraction
            & any_of(
                overflows_type(value, MONEY) for value in _monthly_amounts().values()
            ),
        }
    )
    outcome_columns = (needs_subtraction.alias("subtracts"), reason.alias("reason"))
    return materialize(
        worklist.select(*WORK_KEY, "lines", *PRIOR_AMOUNTS, *outcome_columns)
    )


def _monthly_amounts() -> dict[str, Column]:
    return {
        amount: F.col(amount) - F.col(prior)
        for amount, prior in zip(AMOUNTS, PRIOR_AMOUNTS)
    }


def cumulative_to_periodic(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the output of `plan_conversion` to all lines, adding a `reason` column for rejected ones.

    Converted lines keep their declared amounts in the `_art8` columns. The first month of a year is
    already monthly, so it is only marked as processed. Rejected lines are left unchanged.
    """
    plan = force_shuffle_if_large(plan)
    lines_with_plan = join_on(
        lines,
        plan,
        WORK_KEY,
        nulls_match=True,
        where=F.col("procesado_art8") == codes.NO,
    )
    is_accepted = all_not_null("subtracts") & F.col("reason").isNull()
    should_subtract = is_accepted & F.col("subtracts")
    updates = {
        "procesado_art8": F.when(is_accepted, codes.YES).otherwise(
            F.col("procesado_art8")
        )
    }
    for amount, value in _monthly_amounts().items():
        updates[amount] = F.when(should_subtract, fit(value, MONEY)).otherwise(
            F.col(amount)
        )
        updates[f"{amount}_art8"] = F.when(should_subtract, F.col(amount)).otherwise(
            F.col(f"{amount}_art8")
        )
    return lines_with_plan.withColumns(updates).select(*lines.columns, "reason")


def convert_lines(
    lines: DataFrame,
    filings: DataFrame,
    submissions: DataFrame,
    ready_statuses: Sequence[str] = READY_STATUSES,
) -> DataFrame:
    """Run one conversion and return all lines, with a `reason` on the rejected ones."""
    return cumulative_to_periodic(
        lines, plan_conversion(lines, filings, submissions, ready_statuses)
    )


def get_rejected_lines(converted_lines: DataFrame) -> DataFrame:
    """Return the key and rejection reason of each line rejected by a conversion."""
    return converted_lines.filter(all_not_null("reason")).select(*LINE_KEY, "reason")
