"""Anomaly scores for return lines, relative to the typical period-over-period change in each series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import differs, first_matching_label, all_not_null
from erario.functions.periods import is_valid_period, extract_period_month, period_year
from erario.models.learning import clip, smoothed_mean
from erario.operators.joins import flag_matches
from erario.operators.versions import AMENDMENT
from erario.plans.conversion.rules import CONVERTED_COLUMNS, year_to_date
from erario.plans.returns.current import original_amount, current_lines
from erario.schemas import SERIES_KEY
from erario.sources.scratch import materialize
from erario.sources.tables import scan_tables

# The scored metrics, each with a floor on the standard deviation of its changes. Base and tax changes are on a
# log scale; the rate uses a plain difference and rarely changes.
MIN_STDDEV = {"base": 0.05, "rate": 0.002, "tax": 0.05}
# Amounts below this fraction of a series' typical magnitude are all treated as close to zero.
NEGLIGIBLE_SHARE = 0.5
# Per-series statistics are shrunk towards the global prior, which counts as this many observations.
PRIOR_WEIGHT = 6.0
# When estimating statistics, clip changes to this many standard deviations so that an outlier cannot mask itself.
WINSORIZE_LIMIT = 3.0
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
MAD_TO_STDDEV = 1.4826


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every current line from its change since the series' previous period.

    `<metric>_z` is the z-score of the change in base, rate or tax within its series. `score` is the largest
    of the three in absolute value, and `main_factor` names that metric. A line with nothing to compare
    against, such as the first in a series, scores 0.
    """
    changes = materialize(
        _compute_period_changes(
            *scan_tables(spark, data_dir, "filing_lines", "filings")
        )
    )
    medians = changes.agg(
        *(F.percentile_approx(F.abs(f"{metric}_change"), 0.5) for metric in MIN_STDDEV)
    ).first()
    scored = changes.withColumns(
        {
            f"{metric}_z": _leave_one_out_z_score(
                F.col(f"{metric}_change"),
                max(min_stddev, MAD_TO_STDDEV * (median or 0.0)),
            )
            for (metric, min_stddev), median in zip(MIN_STDDEV.items(), medians)
        }
    )
    abs_z_scores = {metric: F.abs(f"{metric}_z") for metric in MIN_STDDEV}
    score = F.greatest(*abs_z_scores.values(), F.lit(0.0))
    main_factor = first_matching_label(
        {
            metric: (abs_z == score) & (abs_z > 0)
            for metric, abs_z in abs_z_scores.items()
        }
    )
    return scored.withColumns({"score": score, "main_factor": main_factor})


def _compute_period_changes(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Compute each current line's monthly base, rate and monthly tax, and their changes since the previous period.

    Unconverted year-to-date lines would appear to drop every January, so they are first converted to monthly
    amounts: the increase since the year's previous line, divided by the months elapsed. They are identified
    by taxpayer and year, because a line often arrives before its own header.
    """
    current = current_lines(lines, "alicuota_declarada", *CONVERTED_COLUMNS, "anio")
    flagged = flag_matches(
        current, year_to_date(filings), ["cuit", "anio"], "year_to_date"
    )
    is_cumulative = F.col("year_to_date") & differs("procesado_art8", F.lit(codes.YES))
    is_comparable = all_not_null("cuit") & is_valid_period("anticipo")
    series_window = Window.partitionBy(*SERIES_KEY, is_comparable).orderBy("anticipo")
    year = period_year("anticipo")
    month = extract_period_month("anticipo")
    is_same_year = F.lag(year).over(series_window) == year

    def to_monthly_amount(amount_col: str) -> Column:
        declared = original_amount(amount_col).cast("double")
        increase = declared - F.when(
            is_same_year, F.lag(declared).over(series_window)
        ).otherwise(0)
        months_elapsed = month - F.when(
            is_same_year, F.lag(month).over(series_window)
        ).otherwise(0)
        return F.when(is_cumulative, F.try_divide(increase, months_elapsed)).otherwise(
            F.col(amount_col).cast("double")
        )

    def to_log_scale(amount_col: str) -> Column:
        # asinh is logarithmic for large values and linear near zero, so a drop to zero gives a finite change.
        # The sign is applied separately because Spark's asinh of a large negative number is infinite.
        geometric_mean = F.exp(
            F.avg(F.log(F.abs(amount_col))).over(
                Window.partitionBy(*SERIES_KEY, is_comparable)
            )
        )
        return F.signum(amount_col) * F.asinh(
            F.try_divide(F.abs(amount_col), geometric_mean * NEGLIGIBLE_SHARE)
        )

    def compute_change(value: Column) -> Column:
        # Use the smaller difference: reverting to the level of two periods ago only undoes the previous anomaly.
        lag1_diff = value - F.lag(value).over(series_window)
        lag2_diff = value - F.lag(value, 2).over(series_window)
        return F.when(
            is_comparable,
            F.when(F.abs(lag2_diff) < F.abs(lag1_diff), lag2_diff).otherwise(lag1_diff),
        )

    rate = F.col("alicuota_declarada")
    return (
        flagged.withColumns(
            {
                "monthly_base": to_monthly_amount("base_imponible"),
                "monthly_tax": to_monthly_amount("impuesto"),
            }
        )
        .withColumns(
            {"base": to_log_scale("monthly_base"), "tax": to_log_scale("monthly_tax")}
        )
        .withColumn("rate", rate.cast("double"))
        .select(
            *SERIES_KEY,
            "anticipo",
            AMENDMENT,
            "monthly_base",
            rate,
            "monthly_tax",
            *(
                compute_change(F.col(metric)).alias(f"{metric}_change")
                for metric in MIN_STDDEV
            ),
        )
    )


def _leave_one_out_z_score(change: Column, global_stddev: float) -> Column:
    """Return the z-score of a change relative to the other changes in its series."""
    series_window = Window.partitionBy(*SERIES_KEY)
    clipped = clip(change, WINSORIZE_LIMIT * global_stddev)
    other_count = F.count(clipped).over(series_window) - 1
    mean = smoothed_mean(
        F.sum(clipped).over(series_window) - clipped, other_count, 0.0, PRIOR_WEIGHT
    )
    variance = smoothed_mean(
        F.sum(clipped**2).over(series_window) - clipped**2,
        other_count,
        global_stddev**2,
        PRIOR_WEIGHT,
    )
    return (change - mean) / F.sqrt(variance)
