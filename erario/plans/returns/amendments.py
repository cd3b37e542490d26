"""Amendment analysis and point-in-time views of tax returns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.logic import any_of, differs, first_matching_label, all_not_null
from erario.functions.money import zero_if_null, total, sum_or_zero
from erario.functions.periods import (
    days_between,
    is_valid_period,
    timestamp_ntz_literal,
    period_to_month_index,
    timestamp_to_month_index,
)
from erario.operators.joins import join_on
from erario.operators.versions import (
    AMENDMENT,
    get_amendment_sort_columns,
    first_per_key,
    greatest_per_key,
    get_latest_amendments,
    add_valid_to,
)
from erario.plans.returns.current import original_amount
from erario.schemas import LINE_ITEM_KEY, RETURN_KEY, RETURN_MONTH_KEY, VERSION_KEY
from erario.sources.tables import scan_table, scan_tables

FILED_AT = "fecha_presentacion"
TAX = "impuesto_determinado"


def amendment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tax change and days elapsed between the lowest and highest version of each amended return."""
    headers = scan_table(spark, data_dir, "filings").filter(
        all_not_null(*RETURN_KEY, AMENDMENT)
    )
    return (
        get_latest_amendments(headers, [*RETURN_KEY, AMENDMENT], [FILED_AT, TAX])
        .groupBy(*RETURN_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min(AMENDMENT).alias("first_amendment"),
            F.max(AMENDMENT).alias("last_amendment"),
            F.min_by(TAX, AMENDMENT).alias("first_tax"),
            F.max_by(TAX, AMENDMENT).alias("last_tax"),
            (F.max_by(TAX, AMENDMENT) - F.min_by(TAX, AMENDMENT)).alias("tax_change"),
            days_between(
                F.min_by(FILED_AT, AMENDMENT), F.max_by(FILED_AT, AMENDMENT)
            ).alias("days_between"),
        )
        .filter(F.col("versions") > 1)
    )


def amendment_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line items added, removed or changed between consecutive versions of each return."""
    lines = scan_table(spark, data_dir, "filing_lines").filter(
        all_not_null(*RETURN_KEY, AMENDMENT)
    )
    amendment_window = Window.partitionBy(*RETURN_KEY).orderBy(AMENDMENT)
    adjacent_versions = (
        lines.select(*RETURN_KEY, AMENDMENT)
        .distinct()
        .withColumns(
            {
                "below": F.lag(AMENDMENT).over(amendment_window),
                "above": F.lead(AMENDMENT).over(amendment_window),
            }
        )
        .filter(all_not_null("below") | all_not_null("above"))
    )
    # Each line is the new side of the diff with the previous version and the old side of the diff with the next.
    version_pairs = F.array(
        F.struct(
            F.col("below").alias("lower"),
            F.col(AMENDMENT).alias("higher"),
            F.lit("new").alias("side"),
        ),
        F.struct(
            F.col(AMENDMENT).alias("lower"),
            F.col("above").alias("higher"),
            F.lit("old").alias("side"),
        ),
    )
    totals = {
        f"{side}_{measure}": total(
            F.when(F.col("side") == side, zero_if_null(original_amount(amount)))
        )
        for measure, amount in (("base", "base_imponible"), ("tax", "impuesto"))
        for side in ("old", "new")
    }
    change_type = first_matching_label(
        {
            "added": F.col("old_base").isNull(),
            "removed": F.col("new_base").isNull(),
            "changed": differs("old_base", "new_base") | differs("old_tax", "new_tax"),
        }
    )
    return (
        join_on(lines, adjacent_versions, [*RETURN_KEY, AMENDMENT], "inner")
        .select("*", F.inline(version_pairs))
        .filter(all_not_null("lower", "higher"))
        .groupBy(
            *RETURN_KEY,
            F.col("higher").alias(AMENDMENT),
            *LINE_ITEM_KEY,
            F.col("lower").alias("previous_amendment"),
        )
        .agg(*(amount.alias(name) for name, amount in totals.items()))
        .select(
            *RETURN_KEY,
            AMENDMENT,
            *LINE_ITEM_KEY,
            "previous_amendment",
            change_type.alias("change"),
            *totals,
        )
        .filter(all_not_null("change"))
    )


def amendment_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns whose versions are not numbered 0, 1, 2, ... in filing order, making the latest flag unreliable."""
    amendment_number = F.col("number")
    headers = (
        scan_table(spark, data_dir, "filings")
        .filter(all_not_null(*RETURN_KEY))
        .select(
            *RETURN_KEY,
            F.when(F.col(AMENDMENT) >= 0, F.col(AMENDMENT))
            .cast("bigint")
            .alias("number"),
            FILED_AT,
        )
    )
    amendment_window = Window.partitionBy(*RETURN_KEY).orderBy(amendment_number)
    ranked_amendments = (
        headers.filter(all_not_null(amendment_number))
        .groupBy(*RETURN_KEY, amendment_number)
        .agg(F.max(FILED_AT).alias("last_filed"))
        .select(
            *RETURN_KEY,
            amendment_number,
            F.row_number().over(amendment_window).alias("place"),
            F.max("last_filed")
            .over(amendment_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("lower_filed"),
        )
    )
    distinct_amendment_count = F.zeroifnull(F.max("place"))
    violation_counts = {
        "unnumbered": F.count_if(amendment_number.isNull()),
        "missing": F.zeroifnull(F.max(amendment_number) + 1) - distinct_amendment_count,
        "repeated": F.count(amendment_number) - distinct_amendment_count,
        "out_of_order": F.count_if(F.col(FILED_AT) < F.col("lower_filed")),
    }
    return (
        join_on(headers, ranked_amendments, [*RETURN_KEY, "number"])
        .groupBy(*RETURN_KEY)
        .agg(
            F.count("*").alias("headers"),
            *(count.alias(name) for name, count in violation_counts.items()),
        )
        .filter(any_of(F.col(name) > 0 for name in violation_counts))
    )


def filing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each return, with the validity interval and tax of each amendment."""
    headers = scan_table(spark, data_dir, "filings").filter(
        all_not_null(*RETURN_KEY, AMENDMENT, FILED_AT)
    )
    earliest_headers = first_per_key(
        headers, [*RETURN_KEY, AMENDMENT], [F.asc(FILED_AT), F.desc_nulls_last(TAX)]
    )
    history = add_valid_to(
        earliest_headers.withColumnRenamed(FILED_AT, "valid_from"), RETURN_KEY
    )
    return history.select(*RETURN_KEY, AMENDMENT, "valid_from", "valid_to", TAX)


def returns_as_of_date(
    spark: SparkSession, data_dir: str, *, as_of: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Build a point-in-time snapshot of each return: the highest amendment filed by `as_of` and its line totals."""
    filings, lines = scan_tables(spark, data_dir, "filings", "filing_lines")
    filings_as_of = filings.filter(
        all_not_null(*VERSION_KEY) & (F.col(FILED_AT) <= timestamp_ntz_literal(as_of))
    )
    versions = first_per_key(
        filings_as_of, RETURN_MONTH_KEY, [F.desc(AMENDMENT), F.asc(FILED_AT)]
    ).select(*VERSION_KEY, FILED_AT)
    line_totals = lines.groupBy(*VERSION_KEY).agg(
        F.count("*").alias("lines"),
        total(original_amount("base_imponible")).alias("declared_base"),
        total(original_amount("impuesto")).alias("declared_tax"),
    )
    return versions.join(line_totals, list(VERSION_KEY), "left").fillna({"lines": 0})


def declared_tax_vintages(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Compute each period's declared tax as of 1 to `months` months later, from the headers filed by then."""
    filings = scan_table(spark, data_dir, "filings").filter(
        all_not_null("cuit", FILED_AT) & is_valid_period("anticipo")
    )
    sort_columns = get_amendment_sort_columns(filings, RETURN_KEY, [TAX])
    first_age = F.greatest(
        timestamp_to_month_index(FILED_AT) - period_to_month_index("anticipo"), F.lit(1)
    )
    headers = filings.select(
        *RETURN_KEY, first_age.alias("first_age"), *sort_columns
    ).filter(F.col("first_age") <= months)

    # Forward-fill the highest-ranked header so far until the age at which the return's next header is filed.
    age_window = Window.partitionBy(*RETURN_KEY).orderBy("first_age")
    ages = F.sequence(
        "first_age", F.lead("first_age", default=months + 1).over(age_window) - 1
    )
    return (
        greatest_per_key(headers, [*RETURN_KEY, "first_age"], sort_columns)
        .select(
            "anticipo",
            ages.alias("ages"),
            F.max(F.struct(*sort_columns)).over(age_window).alias("best"),
        )
        .select("anticipo", F.explode("ages").alias("age"), "best.*")
        .groupBy("anticipo", "age")
        .agg(
            F.count("*").alias("returns"),
            F.count_if(F.col(AMENDMENT) > 0).alias("amended"),
            sum_or_zero(TAX).alias("declared_tax"),
        )
    )
