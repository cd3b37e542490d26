"""DuckDB reference queries for the freight reports."""

from erario.functions.sql import latest, rounded_ratio_sql

TAXABLE = "(kg_base_calculo::DECIMAL(20, 2) * km_recorridos)::DECIMAL(31, 4)"
EFFICIENCY = f"{rounded_ratio_sql('sum(kg_base_calculo)', 'sum(km_recorridos)')} AS eficiencia_kg_por_km"
_TOTALS = f"sum(km_recorridos) AS total_km_recorridos, sum({TAXABLE}) AS total_monto_imponible"
_WITH_PRODUCTS = (
    "LEFT JOIN code_dictionary ON catalogo = 'producto' AND codigo = producto"
)

SCAN_INSPECTIONS = (
    "SELECT * FROM inspections WHERE fecha_relevamiento > TIMESTAMP '2014-12-31'"
)

FREIGHT_KPIS = f"""
SELECT cuit_transportista AS cuit_consignatario, puesto_control, actividad, descripcion AS producto_desc,
       {_TOTALS}, {EFFICIENCY}, (rank() OVER newest_first)::INT AS ranking_fecha_relevamiento
FROM ({SCAN_INSPECTIONS}) {_WITH_PRODUCTS} GROUP BY 1, 2, 3, 4
WINDOW newest_first AS (PARTITION BY puesto_control ORDER BY max(fecha_relevamiento) DESC)
"""

FREIGHT_BY_CARRIER = f"""
WITH carriers AS (
    SELECT cuit_transportista, count(*) AS inspections, count(DISTINCT puesto_control) AS checkpoints,
           max(fecha_relevamiento) AS last_seen, {_TOTALS},
           (SELECT count(*) FROM persons WHERE cuit = cuit_transportista) AS person_matches
    FROM ({SCAN_INSPECTIONS}) GROUP BY cuit_transportista
)
SELECT cuit_transportista, person_matches, sujeto_id, razon_social, c.* EXCLUDE (cuit_transportista, person_matches)
FROM carriers c LEFT JOIN persons ON cuit = if(person_matches = 1, cuit_transportista, NULL)
"""

FREIGHT_VERSUS_RETURNS = f"""
WITH hauled AS (
    SELECT cuit_transportista AS cuit, strftime(fecha_relevamiento, '%Y%m') AS anticipo, count(*) AS inspections,
           sum({TAXABLE}) AS total_monto_imponible
    FROM inspections WHERE cuit_transportista IS NOT NULL GROUP BY ALL
)
SELECT h.*, impuesto_determinado AS declared_tax,
       CASE WHEN f.cuit IS NULL THEN 'no_return' WHEN declared_tax > 0 THEN 'declared' ELSE 'nil_return' END AS state
FROM hauled h LEFT JOIN (SELECT * FROM filings {latest("filings", "cuit, anticipo")}) f USING (cuit, anticipo)
WHERE h.anticipo IN (SELECT anticipo FROM filings)
"""

FREIGHT_LOAD_OUTLIERS = """
WITH loads AS (
    SELECT producto, list_sort(list(kg_base_calculo)) AS kilos FROM inspections
    WHERE kg_base_calculo IS NOT NULL GROUP BY producto
), quartiles AS (
    SELECT producto, kilos[ceil(len(kilos) / 4)::INT] AS q1, kilos[ceil(3 * len(kilos) / 4)::INT] AS q3 FROM loads
)
SELECT cuit_transportista, puesto_control, fecha_relevamiento, producto, kg_base_calculo, q1, q3,
       if(kg_base_calculo < q1, 'low', 'high') AS side
FROM inspections JOIN quartiles USING (producto)
WHERE kg_base_calculo NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""

LOCAL_INSPECTION_FACTS = f"""
SELECT cuit_transportista AS cuit_consignatario, puesto_control, fecha_relevamiento, actividad, producto,
       descripcion AS producto_desc, km_recorridos, km_base_calculo, kg_base_calculo, fecha_ticket,
       {TAXABLE} AS monto_imponible_km_recorridos
FROM ({SCAN_INSPECTIONS}) {_WITH_PRODUCTS}
"""

INSPECTION_EFFICIENCY = f"""
SELECT cuit_transportista, puesto_control, fecha_relevamiento,
       {rounded_ratio_sql("kg_base_calculo", "km_recorridos")} AS eficiencia_kg_por_km
FROM ({SCAN_INSPECTIONS})
"""

FREIGHT_BY_PRODUCT_CODE = f"""
SELECT cuit_transportista, puesto_control, actividad, producto, {_TOTALS} FROM ({SCAN_INSPECTIONS}) GROUP BY ALL
"""

CHECKPOINT_EFFICIENCY = f"SELECT puesto_control, actividad, {EFFICIENCY} FROM ({SCAN_INSPECTIONS}) GROUP BY ALL"

CARRIERS_BY_RECENCY = f"""
SELECT puesto_control, cuit_transportista, max(fecha_relevamiento) AS last_seen,
       rank() OVER (PARTITION BY puesto_control ORDER BY last_seen DESC)::INT AS recency_rank
FROM ({SCAN_INSPECTIONS}) GROUP BY 1, 2
"""
