"""Predict the probability that a newly filed return will be amended."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import holds, all_not_null
from erario.functions.periods import days_between, timestamp_ntz_literal
from erario.models.learning import (
    fit_logistic_regression,
    indicator,
    log_odds,
    smoothed_mean,
)
from erario.operators.aggregates import with_group_values
from erario.operators.versions import AMENDMENT
from erario.schemas import RETURN_KEY
from erario.sources.scratch import materialize
from erario.sources.tables import scan_table

PREDICTION_HORIZON = timedelta(days=180)
FEATURES = ("amendment_odds", "late_share", "late", "year_to_date", "starts_amended")
# Smoothing prior: the rate assumed for a taxpayer with no history, and its weight as a number of returns.
PRIOR_RATE = 0.15
PRIOR_WEIGHT = 4.0


def amendment_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 7, 1),
    until: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the probability of an amendment within 180 days for each return first filed in [`cutoff`, `until`).

    The model trains on returns whose 180-day horizon had elapsed by the cutoff. Features come from the return's
    first header and the taxpayer's history as of that filing. `amended` is the observed outcome.
    """
    returns = materialize(
        _add_taxpayer_history(
            _summarize_returns(scan_table(spark, data_dir, "filings"))
        )
    )
    first_filed = F.col("first_filed")
    probability = fit_logistic_regression(
        returns.filter(
            first_filed < timestamp_ntz_literal(cutoff - PREDICTION_HORIZON)
        ),
        FEATURES,
        "amended",
    )
    scoring_df = returns.filter(
        (first_filed >= timestamp_ntz_literal(cutoff))
        & (first_filed < timestamp_ntz_literal(until))
    )
    return scoring_df.select(
        *RETURN_KEY, first_filed, "amended", probability.alias("probability")
    )


def _summarize_returns(filings: DataFrame) -> DataFrame:
    """Aggregate to one row per return: its first filing time, that filing's features, and its first amendment time."""
    filed_at = F.col("fecha_presentacion")
    headers = filings.filter(all_not_null(*RETURN_KEY, filed_at))
    is_first = filed_at == F.col("first_filed")
    feature_flags = {
        "late": days_between("fecha_vencimiento", filed_at) > 0,
        "year_to_date": F.col("cm04") == codes.YES,
        "starts_amended": F.col(AMENDMENT) > 0,
    }
    return (
        with_group_values(headers, RETURN_KEY, first_filed=F.min(filed_at))
        .groupBy(*RETURN_KEY, "first_filed")
        .agg(
            F.min(F.when(~is_first, filed_at)).alias("amended_at"),
            *(
                F.max(indicator(is_first & flag)).alias(name)
                for name, flag in feature_flags.items()
            ),
        )
        .withColumn(
            "amended",
            holds(
                F.col("amended_at") - F.col("first_filed") <= F.lit(PREDICTION_HORIZON)
            ),
        )
    )


def _add_taxpayer_history(returns: DataFrame) -> DataFrame:
    """Add point-in-time taxpayer features as of each first filing. An amendment counts only once it has been filed."""
    events = F.array(
        F.struct(F.col("first_filed").alias("time"), F.lit(True).alias("is_filing")),
        F.struct(
            F.when(F.col("amended"), F.col("amended_at")).alias("time"),
            F.lit(False).alias("is_filing"),
        ),
    )
    history_window = Window.partitionBy("cuit").orderBy("time")
    is_filing = F.col("is_filing")
    filing_count = F.count_if(is_filing).over(history_window)
    amendment_count = F.count_if(~is_filing).over(history_window)
    late_count = F.sum(F.when(is_filing, F.col("late"))).over(history_window)
    history_features = {
        "amendment_odds": log_odds(
            smoothed_mean(amendment_count, filing_count, PRIOR_RATE, PRIOR_WEIGHT)
        ),
        "late_share": smoothed_mean(late_count, filing_count, PRIOR_RATE, PRIOR_WEIGHT),
    }
    timeline = returns.select("*", F.inline(events)).filter(all_not_null("time"))
    return (
        timeline.withColumns(history_features)
        .filter(is_filing)
        .select(*RETURN_KEY, "first_filed", "amended", *FEATURES)
    )
