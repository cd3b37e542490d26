"""DuckDB reference queries for each streaming job's expected output after all input is processed."""

from erario.plans.conversion.sql import CONVERSION_COLUMNS, DECUMULATE_FILINGS
from erario.plans.freight.sql import EFFICIENCY, SCAN_INSPECTIONS
from erario.plans.ledger.sql import SCAN_MOVEMENTS
from erario.plans.loading.sql import LOAD_FILING_HEADERS
from erario.plans.payment_plans.sql import CURRENT_PLAN_ITEMS
from erario.plans.returns.sql import FILING_VARIATIONS, SERIES_KEY

LOAD_HEADERS_STREAM = f"""
SELECT cuit, anticipo, numero_rectificativa, fecha_presentacion, transaccion_afip, tipo_contri, razon_social,
       impuesto_determinado, base_imponible_pais, impuesto_pais, fecha_vencimiento, cm04, ultima_presentacion
FROM ({LOAD_FILING_HEADERS})
"""

FILING_VARIATIONS_STREAM = f"""
SELECT {SERIES_KEY}, anticipo, numero_rectificativa, base_imponible, base_imponible_anterior, base_imponible_delta,
       impuesto, impuesto_anterior, impuesto_delta
FROM ({FILING_VARIATIONS})
"""

DECUMULATE_STREAM = f"SELECT {CONVERSION_COLUMNS} FROM ({DECUMULATE_FILINGS})"

PLAN_SNAPSHOTS_STREAM = CURRENT_PLAN_ITEMS

LEDGER_BALANCES_STREAM = f"""
SELECT cuit, clave_imponible, anio, count(*) AS movements, sum(coalesce(debitos, 0)) AS debits,
       sum(coalesce(creditos, 0)) AS credits, debits + credits AS balance, max(fecha_movimiento) AS last_movement
FROM ({SCAN_MOVEMENTS}) GROUP BY 1, 2, 3
"""

CHECKPOINT_TRAFFIC_STREAM = f"""
SELECT puesto_control, fecha_relevamiento::DATE AS day, count(*) AS inspections, sum(km_recorridos) AS total_km,
       sum(kg_base_calculo) AS total_kg, {EFFICIENCY}
FROM ({SCAN_INSPECTIONS}) GROUP BY 1, 2
"""

CARRIER_TRIPS_STREAM = """
WITH paused AS (
    SELECT *, fecha_relevamiento > lag(fecha_relevamiento) OVER carrier + INTERVAL 6 HOUR AS starts
    FROM inspections WHERE cuit_transportista IS NOT NULL AND fecha_relevamiento IS NOT NULL
    WINDOW carrier AS (PARTITION BY cuit_transportista ORDER BY fecha_relevamiento)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cuit_transportista ORDER BY fecha_relevamiento) AS trip
    FROM paused
)
SELECT cuit_transportista, min(fecha_relevamiento) AS trip_start, max(fecha_relevamiento) AS trip_end,
       count(*) AS inspections, count(DISTINCT puesto_control) AS checkpoints, max(kg_base_calculo) AS max_kg
FROM numbered GROUP BY cuit_transportista, trip
"""

SUBMISSION_COMPLETENESS_STREAM = """
SELECT transaccion_afip, fecha_registro, count(*) FILTER (tipo_registro = 1) AS covers,
       count(*) FILTER (tipo_registro = 2) AS regimes, count(*) FILTER (tipo_registro = 6) AS totals,
       count(*) FILTER (tipo_registro = 15 AND jurisdiccion = 905) AS own_amounts,
       CASE WHEN count(s.transaccion_afip) = 0 THEN 'no_submission' WHEN count(r.transaccion_afip) = 0 THEN 'no_records'
            WHEN covers = 0 OR own_amounts = 0 THEN 'incomplete' ELSE 'complete' END AS state
FROM submissions s FULL JOIN submission_records r USING (transaccion_afip) WHERE transaccion_afip IS NOT NULL
GROUP BY 1, 2
"""

WITHHOLDING_INTAKE_STREAM = """
SELECT DISTINCT *, strftime(fecha_retencion, '%Y%m') AS anticipo,
       EXISTS (SELECT 1 FROM persons WHERE cuit = cuit_a) AS registered
FROM withholdings WHERE COLUMNS(*) IS NOT NULL
"""
