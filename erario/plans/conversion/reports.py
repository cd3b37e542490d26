"""Reports before and after the conversion of year-to-date lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import (
    differs,
    first_matching_label,
    holds,
    all_not_null,
    nulls_high_sort_keys,
)
from erario.functions.money import sum_or_zero
from erario.functions.periods import is_valid_period, opens_year, previous_period
from erario.functions.text import parse_number
from erario.operators.joins import join_on
from erario.operators.ordered import dense_rank, add_window_measures
from erario.operators.updates import repeat_rows
from erario.operators.versions import AMENDMENT, period_deltas
from erario.plans.conversion.rules import (
    AMOUNTS,
    INPUTS,
    convert_lines,
    cumulative_to_periodic,
    join_previous_period,
    plan_conversion,
    get_qualifying_headers,
    filter_unconverted,
    with_prior_amendment,
)
from erario.plans.returns.current import current_lines, join_header_lines
from erario.plans.returns.variations import comparison_columns
from erario.schemas import LINE_KEY, SERIES_KEY, VERSION_KEY
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table, scan_tables


def decumulation_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unconverted lines to their qualifying headers, adding the previous month's amendment as of filing time.

    `work_order` ranks the tax returns by taxpayer, newest period first. The rank and prior amendment are computed once
    per version and filing time; the fan-out to lines and duplicate headers is deferred to the final step.
    """
    lines, filings, submissions = scan_tables(spark, data_dir, *INPUTS)
    lines = filter_unconverted(lines)
    join_keys = [*VERSION_KEY, "anticipo"]
    headers = (
        get_qualifying_headers(filings, submissions)
        .groupBy(*VERSION_KEY, "presentacion_fecha")
        .count()
    )
    pending_versions = materialize(
        join_header_lines(lines.select(*join_keys).distinct(), headers)
    )
    worklist = materialize(
        with_prior_amendment(pending_versions, filings).drop("prior_period")
    )
    # All sort keys are descending, so take the bitwise complement of the tax id to sort it ascending.
    order_by = [F.bitwise_not("cuit"), *nulls_high_sort_keys("anticipo")]
    worklist = add_window_measures(
        worklist, [], order_by, {"work_order": dense_rank()}, descending=True
    )
    line_header_pairs = repeat_rows(
        join_on(lines, worklist, join_keys, "inner", nulls_match=True), "count"
    )
    return line_header_pairs.select(
        "work_order", *LINE_KEY, "presentacion_fecha", "prior_amendment"
    )


def conversion_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that may still contain year-to-date amounts, by fiscal year and blocking reason.

    `obstacle` is `no_header`, `submission_not_ready`, a rejection reason, or `none` for lines that the
    next run will convert. Any total over these lines is overstated until they are converted.
    """
    lines, filings, submissions = scan_tables(spark, data_dir, *INPUTS)
    ytd_flags = filings.groupBy(*VERSION_KEY).agg(
        F.bool_or(holds(F.col("cm04") == codes.YES)).alias("year_to_date")
    )
    pending_lines = filter_unconverted(lines).withColumn(
        "declared_tax", F.col("impuesto")
    )
    conversion_results = cumulative_to_periodic(
        pending_lines, plan_conversion(lines, filings, submissions)
    )
    fallback_reason = first_matching_label(
        {
            "none": F.col("procesado_art8") == codes.YES,
            "no_header": F.col("year_to_date").isNull(),
            "submission_not_ready": F.col("year_to_date"),
        }
    )
    return (
        join_on(conversion_results, ytd_flags, VERSION_KEY)
        .groupBy("anio", F.coalesce("reason", fallback_reason).alias("obstacle"))
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero("declared_tax").alias("declared_tax"),
        )
        .filter(all_not_null("obstacle"))
    )


def monthly_close_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current line's period-over-period change, after converting year-to-date lines to monthly amounts."""
    converted = convert_lines(*scan_tables(spark, data_dir, *INPUTS))
    deltas = period_deltas(
        current_lines(converted, *AMOUNTS, "procesado_art8"),
        SERIES_KEY,
        "anticipo",
        AMOUNTS,
    )
    return deltas.select(
        *SERIES_KEY,
        "anticipo",
        AMENDMENT,
        "procesado_art8",
        *comparison_columns(*AMOUNTS),
    )


def restate_converted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converted lines that are inconsistent with the previous month's latest amendment, with corrected amounts.

    Lines are converted only once, so an amendment filed after the conversion leaves the following month stale.
    """
    lines = scan_table(spark, data_dir, "filing_lines").filter(
        is_valid_period("anticipo")
    )
    latest_versions = (
        scan_table(spark, data_dir, "filings")
        .filter(is_valid_period("anticipo"))
        .groupBy("cuit", parse_number("anticipo").alias("prior_period"))
        .agg(F.max(AMENDMENT).alias("prior_amendment"))
    )
    converted = lines.filter(
        (F.col("procesado_art8") == codes.YES)
        & all_not_null("base_imponible_art8")
        & ~opens_year("anticipo")
    ).withColumn("prior_period", previous_period("anticipo"))
    return (
        join_previous_period(
            join_on(converted, latest_versions, ["cuit", "prior_period"]), lines
        )
        .filter(F.col("prior_lines") <= 1)
        .select(
            *LINE_KEY,
            "prior_amendment",
            *AMOUNTS,
            (F.col("base_imponible_art8") - F.col("prior_base_imponible")).alias(
                "restated_base"
            ),
            (F.col("impuesto_art8") - F.col("prior_impuesto")).alias("restated_tax"),
        )
        .filter(
            differs("restated_base", "base_imponible")
            | differs("restated_tax", "impuesto")
        )
    )
