"""Test model accuracy on held-out data and check for data leakage from after the cutoff dates."""

import math
import random
from datetime import datetime

import numpy as np
import pytest

from erario.models.amendment_risk import amendment_risk_model
from erario.models.anomalies import filing_anomaly_scores
from erario.models.debt_default import debt_default_model
from erario.models.freight_weight import freight_weight_model
from erario.models.segments import FEATURES, taxpayer_segments
from erario.models.tax_forecast import declared_tax_forecast
from erario.plans.ledger.sql import SCAN_MOVEMENTS
from erario.plans.returns.sql import CURRENT_HEADERS, CURRENT_LINES, SERIES_KEY
from tests.support.brute_force import area_under_roc
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted,
)
from tests.support.returns import header, line
from tests.support.tables import read_rows

# Maps each model to its prediction column and the reference SQL for its leading, non-predicted columns.
MODEL_REFERENCE_QUERIES = {
    amendment_risk_model: (
        "probability",
        """SELECT cuit, anticipo, first_filed,
                  coalesce(bool_or(filed > first_filed AND filed <= first_filed + INTERVAL 180 DAY), false) AS amended
           FROM (SELECT cuit, anticipo, fecha_presentacion AS filed,
                        min(filed) OVER (PARTITION BY cuit, anticipo) AS first_filed FROM filings)
           WHERE cuit IS NOT NULL AND anticipo IS NOT NULL AND first_filed::DATE BETWEEN '2024-07-01' AND '2024-12-31'
           GROUP BY ALL""",
    ),
    debt_default_model: (
        "probability",
        f"""SELECT cuit, numero_obligacion_impuesto, due_date,
                   sum(if(fecha_movimiento::DATE <= due_date + 90, amount, 0)) > 0 AS unpaid
            FROM (SELECT *,
                         min(fecha_vencimiento::DATE) OVER (PARTITION BY cuit, numero_obligacion_impuesto) AS due_date
                  FROM ({SCAN_MOVEMENTS})
                  WHERE cuit IS NOT NULL AND numero_obligacion_impuesto IS NOT NULL AND fecha_movimiento IS NOT NULL)
            WHERE due_date BETWEEN '2025-01-01' AND '2025-06-30' GROUP BY ALL""",
    ),
    declared_tax_forecast: (
        "forecast",
        f"""SELECT cuit, anticipo, last_tax, impuesto_determinado AS actual
            FROM (SELECT cuit, unnest(range(202501, 202507))::TEXT AS anticipo, impuesto_determinado AS last_tax
                  FROM ({CURRENT_HEADERS}) h WHERE h.anticipo = '202412' AND last_tax IS NOT NULL)
            LEFT JOIN ({CURRENT_HEADERS}) USING (cuit, anticipo)""",
    ),
    freight_weight_model: (
        "predicted_kg",
        """SELECT cuit_transportista, puesto_control, fecha_relevamiento, producto, kg_base_calculo FROM inspections
           WHERE kg_base_calculo IS NULL OR fecha_relevamiento >= '2025-01-01'""",
    ),
    taxpayer_segments: (
        "segment",
        """SELECT cuit, count(DISTINCT anticipo) AS periods, avg(if(numero_rectificativa > 0, 1, 0)) AS amended_share,
                  avg(if(fecha_presentacion::DATE > fecha_vencimiento::DATE, 1, 0)) AS late_share,
                  ln(1 + greatest(avg(impuesto_determinado), 0)) AS log_tax
           FROM filings WHERE cuit IS NOT NULL GROUP BY cuit""",
    ),
    filing_anomaly_scores: (
        "score",
        f"SELECT {SERIES_KEY}, anticipo, numero_rectificativa FROM ({CURRENT_LINES})",
    ),
}


@pytest.mark.parametrize(
    "model", MODEL_REFERENCE_QUERIES, ids=lambda model: model.__name__
)
def test_scores_all_expected_rows_on_edge_cases(spark, awkward_dir, model):
    prediction_col, sql = MODEL_REFERENCE_QUERIES[model]
    result = model(spark, awkward_dir)
    assert_matches_sql(
        result.select(connect(awkward_dir).sql(sql).columns), sql, awkward_dir
    )
    values = [value for (value,) in result.select(prediction_col).collect()]
    assert values and all(math.isfinite(value) for value in values)


@pytest.mark.parametrize(
    "model, outcome, least_area, largest_bias",
    [
        (amendment_risk_model, "amended", 0.68, 0.05),
        (debt_default_model, "unpaid", 0.66, 0.08),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, large_dir, model, outcome, least_area, largest_bias
):
    predictions = model(spark, large_dir).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert area_under_roc(predictions[outcome], predictions.probability) >= least_area
    assert (
        abs(predictions.probability.mean() - predictions[outcome].mean())
        <= largest_bias
    )


def test_forecast_beats_last_month_baseline(spark, large_dir):
    rows = declared_tax_forecast(spark, large_dir).toPandas().dropna().astype(float)
    assert (rows.forecast - rows.actual).abs().sum() < 0.85 * (
        rows.last_tax - rows.actual
    ).abs().sum()


def test_forecast_level_months_is_configurable(spark, sample_dir):
    rows = (
        declared_tax_forecast(spark, sample_dir, months=1, level_months=1)
        .where("last_tax > 0")
        .toPandas()
    )
    assert (rows.forecast / rows.last_tax.astype(float)).std() == pytest.approx(
        0, abs=1e-9
    )


def test_debt_default_training_window_is_configurable(spark, sample_dir):
    year, quarter = (
        collect_sorted(debt_default_model(spark, sample_dir, learning_days=days))
        for days in (365, 90)
    )
    assert year != quarter and [row[:-1] for row in year] == [
        row[:-1] for row in quarter
    ]


def test_freight_weight_model_beats_median_baseline(spark, large_dir):
    rows = (
        freight_weight_model(spark, large_dir)
        .select("kg_base_calculo", "predicted_kg")
        .toPandas()
    )
    actual, predicted = rows.dropna().astype(float).to_numpy().T
    assert np.median(abs(predicted - actual)) <= 0.5 * np.median(
        abs(np.median(actual) - actual)
    )


def test_segment_clusters_are_compact_and_converged(spark, large_dir):
    taxpayers = taxpayer_segments(spark, large_dir).toPandas()
    features = taxpayers[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(taxpayers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert distances[taxpayers.index, taxpayers.segment].sum() <= 0.5 * scaled.size
    assert (distances.argmin(axis=1) == taxpayers.segment).mean() >= 0.95


def is_on_or_after(timestamp, cutoff):
    return timestamp is not None and timestamp >= datetime.fromisoformat(cutoff)


@pytest.mark.parametrize(
    "model, table, is_future, tampering, scored, compared",
    [
        (
            amendment_risk_model,
            "filings",
            lambda row: is_on_or_after(row["fecha_presentacion"], "2024-09-01"),
            {"fecha_presentacion": "2030-01-01", "cm04": "S"},
            "first_filed < '2024-09-01'",
            ["cuit", "anticipo", "probability"],
        ),
        (
            debt_default_model,
            "ledger",
            lambda row: is_on_or_after(row["fecha_movimiento"], "2025-01-01"),
            {"debitos": 1, "creditos": 0},
            "true",
            ["cuit", "numero_obligacion_impuesto", "probability"],
        ),
        (
            declared_tax_forecast,
            "filings",
            lambda row: (row["anticipo"] or "") > "202412",
            {"impuesto_determinado": 1},
            "true",
            ["cuit", "anticipo", "forecast"],
        ),
        (
            freight_weight_model,
            "inspections",
            lambda row: is_on_or_after(row["fecha_relevamiento"], "2025-01-01"),
            {"kg_base_calculo": 1},
            "true",
            ["cuit_transportista", "producto", "predicted_kg"],
        ),
    ],
    ids=["amendments", "defaults", "forecast", "loads"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_dir, extract, model, table, is_future, tampering, scored, compared
):
    rows = [
        row | tampering if is_future(row) else row
        for row in read_rows(sample_dir, table)
    ]
    modified_dir = extract(**{table: rows})
    expected, actual = (
        model(spark, path).where(scored).select(compared)
        for path in (sample_dir, modified_dir)
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_injected_anomalies_rank_above_noise_ytd_resets_and_recoveries(spark, extract):
    # Synthetic series: every third reports year-to-date totals, every second is noisy, and three have an anomalous month.
    rng = random.Random(2)
    anomalies = {(1, "202405"): "base", (3, "202408"): "tax", (5, "202403"): "rate"}
    filings, lines = [], []
    for cuit in range(30):
        for year in (2023, 2024):
            base = tax = 0
            for month in range(1, 13):
                period = f"{year}{month:02d}"
                anomaly = anomalies.get((cuit, period))
                monthly_base = 1000 * math.exp(
                    rng.uniform(-1, 1) * (0.05 if cuit % 2 else 0.3)
                )
                is_cumulative = cuit % 3 == 0
                base = is_cumulative * base + round(
                    monthly_base * (10 if anomaly == "base" else 1)
                )
                tax = is_cumulative * tax + round(
                    monthly_base * (0 if anomaly == "tax" else 0.3)
                )
                rate = "0.01" if anomaly == "rate" else "0.03"
                filings.append(
                    header(period, cuit=cuit, cm04="S" if is_cumulative else "N")
                )
                lines.append(
                    line(
                        period,
                        cuit=cuit,
                        base=base,
                        impuesto=tax,
                        alicuota_declarada=rate,
                    )
                )
    loaded_filings = [filing for filing in filings if filing["anticipo"] < "202411"]
    scores = filing_anomaly_scores(
        spark, extract(filings=loaded_filings, filing_lines=lines)
    )
    top_rows = scores.orderBy("score", ascending=False).take(len(anomalies))
    assert {(row.cuit, row.anticipo): row.main_factor for row in top_rows} == anomalies
