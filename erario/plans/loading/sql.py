"""DuckDB SQL reference queries for the filing header load and its reports."""

from erario.functions.sql import (
    order_by_all_desc_sql,
    is_invalid_signed_amount_sql,
    parse_numeric_sql,
    signed_amount_sql,
    is_valid_period_sql,
)
from erario.plans.returns.sql import HEADER_DUE_DATE_SUBQUERY

_TAX = ("signo_impuesto", "impuesto_determinado")
_SIGNED = (
    _TAX,
    ("signo_percepciones_soportadas", "percepciones_soportadas"),
    ("signo_percepciones_deducir", "percepciones_deducir"),
    ("signo_retenciones_banc", "retenciones_bancarias"),
    ("signo_retenciones", "retenciones"),
)
_BASE_TOTAL = ("signo_base_imponible_total", "base_imponible_total")
_TAX_TOTAL = ("signo_impuesto_total", "impuesto_total")
_RETURN_FORM_FILTER = f"""({parse_numeric_sql("formulario")} BETWEEN 5800 AND 5824
    OR {parse_numeric_sql("formulario")} IN (5850, 5851, 5852, 5862, 5863, 5866, 5867))"""

COVERS = f"""
SELECT transaccion_afip, cuit, anticipo[:6] AS anticipo, formulario, codigo_rectificativa
FROM (
    SELECT * FROM submission_records WHERE tipo_registro = 1
    QUALIFY row_number() OVER (PARTITION BY transaccion_afip ORDER BY {order_by_all_desc_sql("submission_records")}) = 1
)
"""

DECLARED_AMOUNTS = f"""
SELECT transaccion_afip, {signed_amount_sql(*_SIGNED[0])} AS impuesto_determinado, saldo_favor,
       {signed_amount_sql(*_SIGNED[1])} AS percepciones_soportadas, compensacion_percepcion,
       {signed_amount_sql(*_SIGNED[2])} AS percepciones_deducir, {signed_amount_sql(*_SIGNED[3])} AS retenciones_bancarias,
       {signed_amount_sql(*_SIGNED[4])} AS retenciones, percepciones_aduaneras, recargo_intereses, otros_debitos,
       creditos_anticipo, pagos_no_bancarios, otros_creditos, diferencia_favor_fisco, diferencia_favor_contri,
       deposita_importe, {" OR ".join(is_invalid_signed_amount_sql(*pair) for pair in _SIGNED)} AS bad_amount
FROM submission_records WHERE tipo_registro = 15 AND jurisdiccion = 905
"""

COUNTRY_TOTALS = f"""
SELECT transaccion_afip, TRY_CAST(base AS DECIMAL(20, 2)) AS base_imponible_pais,
       TRY_CAST(tax AS DECIMAL(20, 2)) AS impuesto_pais,
       invalid OR greatest(abs(base), abs(tax), 0) >= 1000000000000000000 AS bad_total
FROM (
    SELECT transaccion_afip, sum({signed_amount_sql(*_BASE_TOTAL)}) AS base, sum({signed_amount_sql(*_TAX_TOTAL)}) AS tax,
           bool_or({is_invalid_signed_amount_sql(*_BASE_TOTAL)} OR {is_invalid_signed_amount_sql(*_TAX_TOTAL)}) AS invalid
    FROM submission_records WHERE tipo_registro = 6 GROUP BY transaccion_afip
)
"""

_CANDIDATES = f"""
SELECT *, regexp_matches(concat(anticipo, formulario), '[^0-9]') AS unparsable,
       coalesce({parse_numeric_sql("anticipo")} >= 202501 AND {_RETURN_FORM_FILTER}, false) AS in_scope,
       EXISTS (SELECT 1 FROM filings f WHERE f.transaccion_afip = s.transaccion_afip) AS already_loaded
FROM submissions s JOIN ({COVERS}) USING (transaccion_afip) SEMI JOIN ({DECLARED_AMOUNTS}) USING (transaccion_afip)
WHERE procesado = 'S' AND coalesce(procesado_analitic, '') NOT IN ('C', 'S')
"""

PENDING_SUBMISSIONS = f"""
SELECT transaccion_afip, cuit, anticipo, codigo_rectificativa, fecha_registro AS fecha_presentacion,
       procesado_analitic IS NOT DISTINCT FROM 'X' AS retry, already_loaded
FROM ({_CANDIDATES}) WHERE in_scope
"""

LOAD_ERROR_LOG = f"""
WITH candidates AS ({_CANDIDATES}), fresh AS (SELECT * FROM candidates WHERE in_scope AND NOT already_loaded)
SELECT transaccion_afip, reason, cuit, anticipo
FROM (
    SELECT *, 'unparsable' AS reason FROM candidates WHERE unparsable
    UNION ALL SELECT *, 'bad_month' FROM fresh WHERE anticipo[5:] NOT BETWEEN '01' AND '12'
    UNION ALL SELECT *, 'bad_amount' FROM fresh
        WHERE transaccion_afip IN (SELECT transaccion_afip FROM ({DECLARED_AMOUNTS}) WHERE bad_amount)
    UNION ALL SELECT *, 'bad_total' FROM fresh
        WHERE transaccion_afip IN (SELECT transaccion_afip FROM ({COUNTRY_TOTALS}) WHERE bad_total)
    UNION ALL SELECT *, 'several_persons' FROM fresh
        WHERE cuit IN (SELECT cuit FROM persons GROUP BY cuit HAVING count(*) > 1)
    UNION ALL SELECT *, 'several_regimes' FROM fresh
        WHERE transaccion_afip IN (SELECT transaccion_afip FROM submission_records WHERE tipo_registro = 2
                                   GROUP BY transaccion_afip HAVING count(*) > 1)
)
"""

LOAD_OUTCOMES = f"""
SELECT transaccion_afip,
       CASE WHEN transaccion_afip IN (SELECT transaccion_afip FROM ({LOAD_ERROR_LOG})) THEN 'X'
            WHEN already_loaded THEN 'S' ELSE 'C' END AS procesado_analitic,
       TIMESTAMP '2026-02-01' AS fecha_proceso_analitic
FROM ({_CANDIDATES}) WHERE unparsable OR in_scope
"""

ADVANCE_SUBMISSION_STATUS = f"""
SELECT s.* REPLACE (coalesce(o.procesado_analitic, s.procesado_analitic) AS procesado_analitic,
                    coalesce(o.fecha_proceso_analitic, s.fecha_proceso_analitic) AS fecha_proceso_analitic)
FROM submissions s LEFT JOIN ({LOAD_OUTCOMES}) o USING (transaccion_afip)
"""

LOAD_FILING_HEADERS = f"""
WITH passed AS (
    SELECT transaccion_afip, cuit, anticipo, codigo_rectificativa AS numero_rectificativa,
           fecha_registro AS fecha_presentacion, 'Convenio' AS tipo_contri,
           try_strptime(anticipo || '01', '%Y%m%d')::DATE AS anticipo_fecha,
           year(anticipo_fecha)::INT AS anio, month(anticipo_fecha)::INT AS numero_cuota
    FROM submissions JOIN ({COVERS}) USING (transaccion_afip)
    WHERE transaccion_afip IN (SELECT transaccion_afip FROM ({LOAD_OUTCOMES}) WHERE procesado_analitic = 'C')
), added AS (
    SELECT * EXCLUDE (bad_amount, bad_total), true AS is_new, {HEADER_DUE_DATE_SUBQUERY} AS fecha_vencimiento,
           (SELECT min(concat(p.razon_social, ' ', p.nombre)) FROM persons p WHERE p.cuit = f.cuit) AS razon_social,
           (SELECT min(if(articulo8 = 0, 'N', 'S')) FROM submission_records r
            WHERE tipo_registro = 2 AND r.transaccion_afip = f.transaccion_afip) AS cm04
    FROM passed f
    JOIN ({DECLARED_AMOUNTS}) USING (transaccion_afip) LEFT JOIN ({COUNTRY_TOTALS}) USING (transaccion_afip)
)
SELECT * EXCLUDE (is_new) REPLACE (
    CASE WHEN cuit IS NOT NULL AND tipo_contri = 'Convenio' AND bool_or(is_new) OVER versions
         THEN if(numero_rectificativa = count(*) OVER versions - 1, 'S', 'N')
         ELSE ultima_presentacion END AS ultima_presentacion)
FROM (SELECT * FROM filings UNION ALL BY NAME SELECT * FROM added) WINDOW versions AS (PARTITION BY cuit, anticipo)
"""

LOAD_RECONCILIATION = """
SELECT transaccion_afip, procesado_analitic, count(f.transaccion_afip) AS headers,
       CASE WHEN count(s.transaccion_afip) = 0 THEN 'unknown_transaction'
            WHEN procesado_analitic IN ('C', 'S')
                THEN CASE WHEN headers = 0 THEN 'header_missing' WHEN headers > 1 THEN 'several_headers' END
            WHEN headers > 0 THEN 'status_behind' END AS finding
FROM submissions s FULL JOIN filings f USING (transaccion_afip) WHERE transaccion_afip IS NOT NULL
GROUP BY 1, 2 HAVING finding IS NOT NULL
"""

LOAD_LATENCY = """
SELECT strftime(fecha_registro, '%Y%m') AS received, count(*) FILTER (is_done) AS done,
       count(*) FILTER (procesado_analitic = 'X') AS failed, count(*) - done - failed AS untried,
       avg(days) FILTER (is_done) AS mean_days, max(days) FILTER (is_done) AS max_days
FROM (
    SELECT *, procesado_analitic IN ('C', 'S') AS is_done,
           (fecha_proceso_analitic::DATE - fecha_registro::DATE)::INT AS days
    FROM submissions
) GROUP BY 1
"""

JURISDICTION_TAX_SHARES = f"""
WITH kept AS (
    SELECT transaccion_afip, cuit, anticipo FROM submissions JOIN ({COVERS}) USING (transaccion_afip)
    WHERE procesado = 'S' AND cuit IS NOT NULL AND {is_valid_period_sql("anticipo")} AND {_RETURN_FORM_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY cuit, anticipo
        ORDER BY codigo_rectificativa DESC NULLS LAST, fecha_registro DESC NULLS LAST, transaccion_afip DESC) = 1
)
SELECT k.anticipo, jurisdiccion, count(DISTINCT k.cuit) AS taxpayers, sum(coalesce({signed_amount_sql(*_TAX)}, 0)) AS tax,
       count(*) FILTER ({is_invalid_signed_amount_sql(*_TAX)}) AS invalid_records,
       tax / nullif(sum(tax) OVER (PARTITION BY k.anticipo), 0) AS share
FROM kept k JOIN submission_records USING (transaccion_afip) WHERE tipo_registro = 15 GROUP BY 1, 2
"""

WAITING_SUBMISSIONS = """
SELECT * FROM submissions WHERE procesado = 'S' AND coalesce(procesado_analitic, '') NOT IN ('C', 'S')
"""

SUBMISSIONS_BY_PRESENCE = """
SELECT transaccion_afip, procesado_analitic,
       EXISTS (SELECT 1 FROM filings f WHERE f.transaccion_afip = s.transaccion_afip) AS has_header
FROM submissions s
"""

COVERS_ON_RETURN_FORMS = f"SELECT * FROM ({COVERS}) WHERE {_RETURN_FORM_FILTER}"

COVERS_FROM_FIRST_PERIOD = (
    f"SELECT * FROM ({COVERS}) WHERE {parse_numeric_sql('anticipo')} >= 202501"
)

COVER_PERIODS = f"""
SELECT transaccion_afip, anticipo, {parse_numeric_sql("anticipo[:4]")}::INT AS anio,
       {parse_numeric_sql("anticipo[5:]")}::INT AS numero_cuota
FROM ({COVERS})
"""

COVER_FORMS = f"""
SELECT transaccion_afip, formulario, TRY_CAST({parse_numeric_sql("formulario")} AS BIGINT) AS form,
       regexp_matches(formulario, '[^0-9]') AS unparsable
FROM ({COVERS})
"""

REGIME_FLAGS = """
SELECT transaccion_afip, articulo8, if(articulo8 = 0, 'N', 'S') AS cm04 FROM submission_records WHERE tipo_registro = 2
"""

SUBMISSION_REGIMES = f"""
SELECT transaccion_afip, count(cm04) AS regimes, if(regimes = 1, min(cm04), NULL) AS cm04
FROM submissions LEFT JOIN ({REGIME_FLAGS}) USING (transaccion_afip) GROUP BY transaccion_afip
"""

DECODED_AMOUNTS = DECLARED_AMOUNTS

SUBMITTED_TAXES = f"""
SELECT transaccion_afip, cuit, anticipo, fecha_registro, impuesto_determinado
FROM submissions JOIN ({COVERS}) USING (transaccion_afip) JOIN ({DECLARED_AMOUNTS}) USING (transaccion_afip)
"""

STATUS_TRANSITIONS = f"""
SELECT o.procesado_analitic AS old_status, n.procesado_analitic AS new_status, count(*) AS submissions
FROM submissions o JOIN ({ADVANCE_SUBMISSION_STATUS}) n USING (transaccion_afip) GROUP BY ALL
"""
