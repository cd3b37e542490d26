"""Predict the probability of default on a debt."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.logic import holds, all_not_null
from erario.functions.periods import (
    to_calendar_date,
    label_installment,
    timestamp_ntz_literal,
)
from erario.models.learning import (
    fit_logistic_regression,
    indicator,
    log_odds,
    smoothed_mean,
)
from erario.operators.joins import join_on
from erario.plans.ledger.movements import (
    DUE_DATE,
    OBLIGATION,
    POSTED_AT,
    scan_movements,
)
from erario.sources.scratch import materialize

GRACE_DAYS = 90
DEBT_KEY = ("cuit", OBLIGATION)
DEBT_ATTRIBUTES = ("impuesto", "concepto_obligacion", "numero_cuota")
DEBT_KIND_KEY = ("impuesto", "concepto_obligacion", "tipo_cuota")
FEATURES = ("kind_odds", "taxpayer_excess")
# Weight of the neutral prior, as a number of debts, when smoothing the rates per debt kind and per taxpayer.
PRIOR_WEIGHT = 8.0


def debt_default_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2025, 1, 1),
    until: date = date(2025, 7, 1),
    learning_days: int = 365,
) -> DataFrame:
    """Predict the probability that each debt due in [`cutoff`, `until`) is still unpaid 90 days later.

    The features are the default rate for the debt's kind and the taxpayer's excess default rate over it. The model
    trains on the latest `learning_days` of debts whose outcomes were known at the cutoff, with features computed
    from all history before that window. The window defaults to a full year because some kinds of debt are
    seasonal. `unpaid` is the observed outcome.
    """
    movements = scan_movements(spark, data_dir).filter(
        all_not_null(*DEBT_KEY, POSTED_AT)
    )
    history = materialize(
        _summarize_debts(
            movements.filter(F.col(POSTED_AT) < timestamp_ntz_literal(cutoff))
        )
    )
    training_end = cutoff - timedelta(days=GRACE_DAYS)
    training_df = materialize(
        _build_features(
            history, history, training_end - timedelta(days=learning_days), training_end
        )
    )
    probability = fit_logistic_regression(training_df, FEATURES, "unpaid")
    scoring_df = _build_features(_summarize_debts(movements), history, cutoff, until)
    return scoring_df.select(
        *DEBT_KEY, "due_date", "unpaid", probability.alias("probability")
    )


def _summarize_debts(movements: DataFrame) -> DataFrame:
    """Aggregate to one row per debt: due date, attributes when first posted, and `unpaid` after the grace period."""
    daily_totals = (
        movements.groupBy(*DEBT_KEY, to_calendar_date(POSTED_AT).alias("day"))
        .agg(
            F.sum("amount").alias("amount"),
            F.min(DUE_DATE).alias("due"),
            *(F.min(name).alias(name) for name in DEBT_ATTRIBUTES),
        )
        .withColumn(
            "due_date",
            to_calendar_date(F.min("due").over(Window.partitionBy(*DEBT_KEY))),
        )
    )
    is_within_grace = F.datediff("day", "due_date") <= GRACE_DAYS
    return (
        daily_totals.groupBy(*DEBT_KEY, "due_date")
        .agg(
            holds(F.sum(F.when(is_within_grace, F.col("amount"))) > 0).alias("unpaid"),
            *(F.min_by(name, "day").alias(name) for name in DEBT_ATTRIBUTES),
        )
        .withColumn("tipo_cuota", label_installment("numero_cuota"))
    )


def _build_features(
    debts: DataFrame, history: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the debts due in [`start`, `end`), with debt-kind and taxpayer default features as of `start`."""
    matured_debts = history.filter(F.date_add("due_date", GRACE_DAYS) < start)
    kind_rates = matured_debts.groupBy(*DEBT_KIND_KEY).agg(
        smoothed_mean(F.count_if("unpaid"), F.count("*"), 0.5, PRIOR_WEIGHT).alias(
            "rate"
        )
    )
    excess_rate = smoothed_mean(
        F.sum(indicator("unpaid") - F.col("rate")), F.count("*"), 0.0, PRIOR_WEIGHT
    )
    taxpayer_rates = (
        join_on(matured_debts, kind_rates, DEBT_KIND_KEY, nulls_match=True)
        .groupBy("cuit")
        .agg(excess_rate.alias("taxpayer_excess"))
    )
    return (
        debts.filter((F.col("due_date") >= start) & (F.col("due_date") < end))
        .transform(join_on, kind_rates, DEBT_KIND_KEY, nulls_match=True)
        .transform(join_on, taxpayer_rates, ["cuit"])
        .fillna({"rate": 0.5, "taxpayer_excess": 0.0})
        .withColumn("kind_odds", log_odds(F.col("rate")))
    )
