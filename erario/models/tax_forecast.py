"""Forecast each taxpayer's monthly tax."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.logic import all_not_null
from erario.functions.periods import month_index_to_period, period_to_month_index
from erario.models.learning import clip, smoothed_mean
from erario.plans.returns.current import get_current_headers
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table

# Clip month-over-month log changes to this size so that data entry errors do not distort the seasonal pattern.
MAX_STEP = 1.0
# Each calendar month's mean change is shrunk towards zero, with a prior that counts as this many observations.
STEP_PRIOR_WEIGHT = 5


def declared_tax_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    last_period: int = 202412,
    months: int = 6,
    level_months: int = 12
) -> DataFrame:
    """Forecast tax for each of the `months` after `last_period`, for every taxpayer who declared tax in that period.

    Individual series are short and noisy, so seasonality and trend are pooled across all taxpayers. Only the
    level is estimated per taxpayer: the median of their last `level_months`, adjusted for seasonality and trend.
    Later periods are held out from training; `actual` is the tax declared for them.
    """
    year, month = divmod(last_period, 100)
    origin = year * 12 + month - 1
    taxes = materialize(
        get_current_headers(
            scan_table(spark, data_dir, "filings"), "impuesto_determinado"
        )
        .select(
            "cuit",
            period_to_month_index("anticipo").alias("month"),
            F.col("impuesto_determinado").alias("tax"),
        )
        .filter(all_not_null("tax"))
    )
    history = taxes.filter(F.col("month") <= origin)
    seasonal_trend = _seasonal_trend_factor(history, origin)
    levels = (
        history.filter(F.col("month") > origin - level_months)
        .groupBy("cuit")
        .agg(
            F.max(F.when(F.col("month") == origin, F.col("tax"))).alias("last_tax"),
            F.median(F.col("tax") / seasonal_trend).alias("level"),
        )
        .filter(all_not_null("last_tax"))
    )
    return (
        levels.withColumn(
            "month", F.explode(F.sequence(F.lit(origin + 1), F.lit(origin + months)))
        )
        .join(taxes.filter(F.col("month") > origin), ["cuit", "month"], "left")
        .select(
            "cuit",
            F.format_string("%06d", month_index_to_period("month")).alias("anticipo"),
            "last_tax",
            F.col("tax").alias("actual"),
            (F.col("level") * seasonal_trend).alias("forecast"),
        )
    )


def _seasonal_trend_factor(history: DataFrame, origin: int) -> Column:
    """Return the ratio of a typical taxpayer's tax in `month` to their tax at the forecast origin.

    It accumulates the mean log change for each of the twelve calendar months; their sum is the annual growth.
    """
    month = F.col("month")
    log_tax = F.log(F.col("tax"))
    taxpayer_window = Window.partitionBy("cuit").orderBy(month)
    log_change = F.when(
        F.lag(month).over(taxpayer_window) == month - 1,
        log_tax - F.lag(log_tax).over(taxpayer_window),
    )
    mean_change = smoothed_mean(
        F.sum(clip(F.col("step"), MAX_STEP)), F.count("step"), 0.0, STEP_PRIOR_WEIGHT
    )
    change_by_month = dict(
        history.withColumn("step", log_change)
        .groupBy(month % 12)
        .agg(mean_change)
        .collect()
    )
    cumulative_changes = list(
        accumulate(
            change_by_month.get(calendar_month, 0.0) for calendar_month in range(12)
        )
    )
    years_ahead = F.floor(month / 12) - origin // 12
    return F.exp(
        years_ahead * cumulative_changes[-1]
        + F.get(F.lit(cumulative_changes), month % 12)
        - cumulative_changes[origin % 12]
    )
