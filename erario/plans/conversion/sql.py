"""DuckDB reference queries for the year-to-date conversion and its reports."""

from erario.functions.sql import latest, parse_numeric_sql, is_valid_period_sql
from erario.plans.loading.sql import ADVANCE_SUBMISSION_STATUS, LOAD_FILING_HEADERS
from erario.plans.returns.sql import LINE_KEY, SERIES_KEY, SERIES_WINDOW, VERSION_KEY

CONVERSION_COLUMNS = """cuit, anticipo, numero_rectificativa, actividad, tipo_contrib, tratamiento, regimen,
    base_imponible, impuesto, base_imponible_art8, impuesto_art8, procesado_art8"""

# Count and declared amounts of the lines matching line `l` in the previous month's `prior_amendment`.
_PRIOR_LINES = f"""LATERAL (
    SELECT count(*) AS prior_lines, min(coalesce(p.base_imponible_art8, p.base_imponible)) AS prior_base,
           min(coalesce(p.impuesto_art8, p.impuesto)) AS prior_tax
    FROM filing_lines p
    WHERE p.cuit = l.cuit AND p.numero_rectificativa = l.prior_amendment
      AND {parse_numeric_sql("p.anticipo")} + 1 = {parse_numeric_sql("l.anticipo")}
      AND p.actividad = l.actividad AND p.tratamiento = l.tratamiento AND p.regimen = l.regimen
)"""


def _prior_amendment_sql(headers_table: str, as_of_column: str) -> str:
    return f"""(
        SELECT max(h.numero_rectificativa) FROM {headers_table} h
        WHERE h.cuit = l.cuit AND {parse_numeric_sql("h.anticipo")} + 1 = {parse_numeric_sql("l.anticipo")}
          AND h.fecha_presentacion <= {as_of_column}
    )"""


def build_conversion_sql(
    filings_sql: str = "FROM filings",
    submissions_sql: str = "FROM submissions",
    ready_statuses: str = "'S'",
) -> str:
    """Build a query returning all lines after conversion, with `eligible`, `reason` and `subtracted` columns."""
    return f"""
    WITH headers AS ({filings_sql}), statuses AS ({submissions_sql}), ready AS (
        SELECT {VERSION_KEY}, min(fecha_presentacion) AS filed, count(DISTINCT [fecha_presentacion]) AS filing_times
        FROM headers JOIN statuses USING (transaccion_afip)
        WHERE cm04 = 'S' AND procesado = 'S' AND procesado_analitic IN ({ready_statuses}) GROUP BY ALL
    ), located AS (
        SELECT l.*, filing_times, procesado_art8 = 'N' AND filing_times IS NOT NULL AS eligible,
               anticipo[5:6] NOT IN ('01', '') AS subtracts, count(*) OVER (PARTITION BY {LINE_KEY}) AS copies,
               {_prior_amendment_sql("headers", "filed")} AS prior_amendment
        FROM filing_lines l LEFT JOIN ready USING ({VERSION_KEY})
    ), decided AS (
        SELECT l.*, base_imponible - if(prior_lines = 0, 0, prior_base) AS base,
               impuesto - if(prior_lines = 0, 0, prior_tax) AS tax,
               CASE WHEN eligible IS NOT TRUE THEN NULL
                    WHEN actividad IS NULL OR anticipo IS NULL OR regimen IS NULL OR tratamiento IS NULL THEN 'null_key'
                    WHEN NOT subtracts THEN NULL
                    WHEN regexp_matches(anticipo, '[^0-9]') THEN 'bad_period'
                    WHEN copies > 1 THEN 'repeated_line'
                    WHEN filing_times > 1 THEN 'ambiguous_header'
                    WHEN prior_lines > 1 THEN 'several_prior_lines'
                    WHEN greatest(abs(base), abs(tax)) >= 10000000000000 THEN 'overflow' END AS reason,
               eligible AND subtracts AND reason IS NULL AS subtracted
        FROM located l LEFT JOIN {_PRIOR_LINES} ON true
    )
    SELECT * EXCLUDE (filing_times, subtracts, copies, prior_amendment, base, tax) REPLACE (
        if(subtracted, TRY_CAST(base AS DECIMAL(15, 2)), base_imponible) AS base_imponible,
        if(subtracted, TRY_CAST(tax AS DECIMAL(15, 2)), impuesto) AS impuesto,
        if(subtracted, base_imponible, base_imponible_art8) AS base_imponible_art8,
        if(subtracted, impuesto, impuesto_art8) AS impuesto_art8,
        if(eligible AND reason IS NULL, 'S', procesado_art8) AS procesado_art8)
    FROM decided
    """


DECUMULATE_FILINGS = (
    f"SELECT * EXCLUDE (eligible, reason, subtracted) FROM ({build_conversion_sql()})"
)

DECUMULATION_REJECTS = f"SELECT {LINE_KEY}, reason FROM ({build_conversion_sql()}) WHERE reason IS NOT NULL"

LOAD_THEN_DECUMULATE = f"""
SELECT {CONVERSION_COLUMNS} FROM ({build_conversion_sql(LOAD_FILING_HEADERS, ADVANCE_SUBMISSION_STATUS, "'C', 'S'")})
"""

DECUMULATION_WORKLIST = f"""
WITH ready AS (
    SELECT {VERSION_KEY}, fecha_presentacion AS presentacion_fecha FROM filings JOIN submissions USING (transaccion_afip)
    WHERE cm04 = 'S' AND procesado = 'S' AND procesado_analitic = 'S'
)
SELECT dense_rank() OVER (ORDER BY cuit, anticipo DESC NULLS FIRST) AS work_order, {LINE_KEY}, presentacion_fecha,
       {_prior_amendment_sql("filings", "presentacion_fecha")} AS prior_amendment
FROM filing_lines l JOIN ready USING ({VERSION_KEY}) WHERE procesado_art8 = 'N'
"""

CONVERSION_BACKLOG = f"""
WITH regimes AS (SELECT {VERSION_KEY}, count(*) FILTER (cm04 = 'S') AS year_to_date FROM filings GROUP BY ALL)
SELECT anio,
       CASE WHEN eligible THEN coalesce(reason, 'none') WHEN year_to_date IS NULL THEN 'no_header'
            ELSE 'submission_not_ready' END AS obstacle,
       count(*) AS lines, sum(coalesce(if(subtracted, impuesto_art8, impuesto), 0)) AS declared_tax
FROM ({build_conversion_sql()}) LEFT JOIN regimes USING ({VERSION_KEY})
WHERE eligible OR (procesado_art8 = 'N' AND year_to_date IS DISTINCT FROM 0) GROUP BY ALL
"""

MONTHLY_CLOSE_VARIATIONS = f"""
WITH kept AS (SELECT * FROM ({DECUMULATE_FILINGS}) {latest("filing_lines", f"{SERIES_KEY}, anticipo")})
SELECT {SERIES_KEY}, anticipo, numero_rectificativa, procesado_art8,
       base_imponible, lag(base_imponible) OVER series AS base_imponible_anterior,
       base_imponible - base_imponible_anterior AS base_imponible_delta,
       impuesto, lag(impuesto) OVER series AS impuesto_anterior, impuesto - impuesto_anterior AS impuesto_delta
FROM kept {SERIES_WINDOW}
"""

RESTATE_CONVERTED_LINES = f"""
WITH checked AS (
    SELECT *, (SELECT max(h.numero_rectificativa) FROM filings h
               WHERE h.cuit = l.cuit AND h.anticipo = l.month_before) AS prior_amendment
    FROM (SELECT *, lpad(({parse_numeric_sql("anticipo")} - 1)::TEXT, 6, '0') AS month_before FROM filing_lines) l
    WHERE procesado_art8 = 'S' AND base_imponible_art8 IS NOT NULL
      AND {is_valid_period_sql("anticipo")} AND anticipo[5:] <> '01'
)
SELECT {LINE_KEY}, prior_amendment, base_imponible, impuesto,
       base_imponible_art8 - if(prior_lines = 0, 0, prior_base) AS restated_base,
       impuesto_art8 - if(prior_lines = 0, 0, prior_tax) AS restated_tax
FROM checked
LEFT JOIN (
    SELECT cuit, anticipo AS month_before, numero_rectificativa AS prior_amendment, actividad, tratamiento, regimen,
           count(*) AS found, min(coalesce(base_imponible_art8, base_imponible)) AS prior_base,
           min(coalesce(impuesto_art8, impuesto)) AS prior_tax
    FROM filing_lines GROUP BY ALL
) USING (cuit, month_before, prior_amendment, actividad, tratamiento, regimen)
LEFT JOIN LATERAL (SELECT coalesce(found, 0) AS prior_lines) ON true
WHERE prior_lines <= 1 AND (restated_base IS DISTINCT FROM base_imponible OR restated_tax IS DISTINCT FROM impuesto)
"""

UNCONVERTED_TAXED_LINES = f"""
SELECT {LINE_KEY}, base_imponible, impuesto FROM filing_lines
WHERE procesado_art8 = 'N' AND base_imponible > 0 AND impuesto <> 0
"""

UNCONVERTED_LINES_IN_ORDER = f"""
SELECT {LINE_KEY} FROM filing_lines WHERE procesado_art8 = 'N' ORDER BY cuit NULLS LAST, anticipo DESC NULLS FIRST
"""

CONVERSION_ROUTES = f"""
SELECT {LINE_KEY}, if(subtracted, 'subtract', 'mark') AS route FROM ({build_conversion_sql()}) WHERE eligible AND reason IS NULL
"""

READY_HEADERS = f"""
SELECT {VERSION_KEY}, fecha_presentacion AS presentacion_fecha FROM filings JOIN submissions USING (transaccion_afip)
WHERE cm04 = 'S' AND procesado = 'S' AND procesado_analitic = 'S'
"""

PRIOR_PERIODS = f"""
SELECT DISTINCT cuit, anticipo, ({parse_numeric_sql("anticipo")} - 1)::BIGINT AS prior_period
FROM filings WHERE anticipo[5:6] NOT IN ('01', '')
"""

PRIOR_AMENDMENTS = f"""
SELECT cuit, anticipo, numero_rectificativa, fecha_presentacion,
       {_prior_amendment_sql("filings", "l.fecha_presentacion")} AS prior_amendment
FROM filings l
"""

PRIOR_DECLARED_AMOUNTS = f"""
SELECT {LINE_KEY}, prior_amendment, prior_lines,
       CASE prior_lines WHEN 0 THEN 0 WHEN 1 THEN prior_base END AS prior_base_imponible,
       CASE prior_lines WHEN 0 THEN 0 WHEN 1 THEN prior_tax END AS prior_impuesto
FROM (SELECT *, {_prior_amendment_sql("filings", "l.fecha_presentacion")} AS prior_amendment FROM filing_lines l) l
LEFT JOIN {_PRIOR_LINES} ON true
"""

CONVERSION_PREVIEW = f"""
SELECT {LINE_KEY}, base_imponible, impuesto, base_imponible_art8, impuesto_art8, procesado_art8
FROM ({build_conversion_sql()}) WHERE subtracted
"""
