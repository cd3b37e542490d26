"""DuckDB SQL reference queries for the tax return jobs."""

from erario.functions.sql import (
    is_invalid_signed_amount_sql,
    latest,
    signed_amount_sql,
    is_valid_period_sql,
)

SERIES_KEY = "cuit, actividad, tipo_contrib, tratamiento, regimen"
LINE_KEY = "cuit, anticipo, numero_rectificativa, actividad, tratamiento, regimen"
VERSION_KEY = "cuit, anio, numero_cuota, numero_rectificativa"
SERIES_WINDOW = (
    f"WINDOW series AS (PARTITION BY {SERIES_KEY} ORDER BY anticipo NULLS LAST)"
)

CURRENT_LINES = (
    f"SELECT * FROM filing_lines {latest('filing_lines', f'{SERIES_KEY}, anticipo')}"
)

CURRENT_HEADERS = f"""
SELECT * FROM filings WHERE cuit IS NOT NULL AND {is_valid_period_sql("anticipo")} {latest("filings", "cuit, anticipo")}
"""

FILING_VARIATIONS = f"""
SELECT {SERIES_KEY}, anticipo, numero_rectificativa, anticipo_fecha, anio, numero_cuota,
       cod_grupo, desc_grupo, cod_subgrupo, desc_subgrupo,
       base_imponible, lag(base_imponible) OVER series AS base_imponible_anterior,
       base_imponible - base_imponible_anterior AS base_imponible_delta,
       alicuota_declarada, lag(alicuota_declarada) OVER series AS alicuota_declarada_anterior,
       alicuota_declarada - alicuota_declarada_anterior AS alicuota_declarada_delta,
       impuesto, lag(impuesto) OVER series AS impuesto_anterior, impuesto - impuesto_anterior AS impuesto_delta,
       fecha_presentacion, lag(fecha_presentacion) OVER series AS fecha_pres_anterior
FROM ({CURRENT_LINES}) {SERIES_WINDOW}
"""

LARGEST_TAX_DROPS = f"""
SELECT {SERIES_KEY}, anticipo, cod_grupo, impuesto, impuesto_anterior, impuesto_delta,
       rank() OVER (PARTITION BY anticipo, cod_grupo ORDER BY impuesto_delta)::INT AS drop_rank
FROM ({FILING_VARIATIONS}) WHERE impuesto_delta < 0 QUALIFY drop_rank <= 10
"""

CUMULATIVE_BASE_VARIATIONS = f"""
SELECT {SERIES_KEY}, anticipo, base_imponible_art8,
       lag(base_imponible_art8) OVER series AS base_imponible_art8_anterior,
       lag(anticipo) OVER series AS anticipo_anterior,
       coalesce(base_imponible_art8 < base_imponible_art8_anterior
                AND left(anticipo, 4) = left(anticipo_anterior, 4), false) AS falls
FROM ({CURRENT_LINES}) {SERIES_WINDOW} QUALIFY base_imponible_art8 IS NOT NULL
"""

AMENDMENT_IMPACT = f"""
WITH kept AS (
    SELECT * FROM filings WHERE cuit IS NOT NULL AND anticipo IS NOT NULL AND numero_rectificativa IS NOT NULL
    {latest("filings", "cuit, anticipo, numero_rectificativa")}
), amended AS (
    SELECT cuit, anticipo, count(*) AS versions,
           min(numero_rectificativa) AS first_amendment, max(numero_rectificativa) AS last_amendment
    FROM kept GROUP BY ALL HAVING versions > 1
)
SELECT r.*, a.impuesto_determinado AS first_tax, z.impuesto_determinado AS last_tax, last_tax - first_tax AS tax_change,
       (z.fecha_presentacion::DATE - a.fecha_presentacion::DATE)::INT AS days_between
FROM amended r
JOIN kept a ON a.cuit = r.cuit AND a.anticipo = r.anticipo AND a.numero_rectificativa = first_amendment
JOIN kept z ON z.cuit = r.cuit AND z.anticipo = r.anticipo AND z.numero_rectificativa = last_amendment
"""

AMENDMENT_LINE_CHANGES = """
WITH items AS (
    SELECT cuit, anticipo, numero_rectificativa AS version, struct_pack(actividad, tratamiento, regimen) AS item,
           sum(coalesce(base_imponible_art8, base_imponible, 0)) AS base,
           sum(coalesce(impuesto_art8, impuesto, 0)) AS tax
    FROM filing_lines WHERE cuit IS NOT NULL AND anticipo IS NOT NULL AND numero_rectificativa IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT cuit, anticipo, a.version AS higher, max(b.version) AS lower
    FROM items a JOIN items b USING (cuit, anticipo) WHERE b.version < a.version GROUP BY ALL
), compared AS (
    SELECT * FROM steps JOIN (SELECT DISTINCT cuit, anticipo, item FROM items) USING (cuit, anticipo)
)
SELECT c.cuit, c.anticipo, higher AS numero_rectificativa, c.item.actividad, c.item.tratamiento, c.item.regimen,
       lower AS previous_amendment,
       CASE WHEN o.base IS NULL THEN 'added' WHEN n.base IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.base AS old_base, n.base AS new_base, o.tax AS old_tax, n.tax AS new_tax
FROM compared c
LEFT JOIN items o ON (o.cuit, o.anticipo, o.version, o.item) IS NOT DISTINCT FROM (c.cuit, c.anticipo, lower, c.item)
LEFT JOIN items n ON (n.cuit, n.anticipo, n.version, n.item) IS NOT DISTINCT FROM (c.cuit, c.anticipo, higher, c.item)
WHERE o.base IS DISTINCT FROM n.base OR o.tax IS DISTINCT FROM n.tax
"""

AMENDMENT_SEQUENCE_AUDIT = """
WITH marked AS (
    SELECT cuit, anticipo, CASE WHEN numero_rectificativa >= 0 THEN numero_rectificativa::BIGINT END AS number,
           EXISTS (SELECT 1 FROM filings o
                   WHERE o.cuit = f.cuit AND o.anticipo = f.anticipo AND o.fecha_presentacion > f.fecha_presentacion
                     AND o.numero_rectificativa >= 0 AND o.numero_rectificativa < f.numero_rectificativa) AS early
    FROM filings f WHERE cuit IS NOT NULL AND anticipo IS NOT NULL
)
SELECT cuit, anticipo, count(*) AS headers, count(*) - count(number) AS unnumbered,
       coalesce(max(number) + 1 - count(DISTINCT number), 0) AS missing,
       count(number) - count(DISTINCT number) AS repeated, count(*) FILTER (early) AS out_of_order
FROM marked GROUP BY cuit, anticipo HAVING unnumbered + missing + repeated + out_of_order > 0
"""

FILING_VERSION_HISTORY = """
WITH dated AS (
    SELECT * FROM filings
    WHERE cuit IS NOT NULL AND anticipo IS NOT NULL AND numero_rectificativa IS NOT NULL
      AND fecha_presentacion IS NOT NULL
    QUALIFY numero_rectificativa
            = max(numero_rectificativa) OVER (PARTITION BY cuit, anticipo ORDER BY fecha_presentacion)
        AND fecha_presentacion = min(fecha_presentacion) OVER (PARTITION BY cuit, anticipo, numero_rectificativa)
)
SELECT cuit, anticipo, numero_rectificativa, fecha_presentacion AS valid_from,
       lead(fecha_presentacion) OVER (PARTITION BY cuit, anticipo ORDER BY fecha_presentacion) AS valid_to,
       max(impuesto_determinado) AS impuesto_determinado
FROM dated GROUP BY cuit, anticipo, numero_rectificativa, fecha_presentacion
"""

RETURNS_AS_OF_DATE = f"""
WITH known AS (
    SELECT {VERSION_KEY}, min(fecha_presentacion) AS fecha_presentacion FROM filings
    WHERE cuit IS NOT NULL AND anio IS NOT NULL AND numero_cuota IS NOT NULL
      AND fecha_presentacion <= TIMESTAMP '2025-01-01'
    GROUP BY {VERSION_KEY}
    QUALIFY numero_rectificativa = max(numero_rectificativa) OVER (PARTITION BY cuit, anio, numero_cuota)
)
SELECT k.*, count(l.cuit) AS lines, sum(coalesce(base_imponible_art8, base_imponible)) AS declared_base,
       sum(coalesce(impuesto_art8, impuesto)) AS declared_tax
FROM known k LEFT JOIN filing_lines l USING ({VERSION_KEY}) GROUP BY ALL
"""

DECLARED_TAX_VINTAGES = f"""
WITH aged AS (
    SELECT *, unnest(range(1, 13))::INT AS age FROM filings WHERE cuit IS NOT NULL AND {is_valid_period_sql("anticipo")}
), known AS (
    SELECT * FROM aged
    WHERE date_diff('month', try_strptime(anticipo || '01', '%Y%m%d'), fecha_presentacion) <= age
    {latest("filings", "cuit, anticipo, age")}
)
SELECT anticipo, age, count(*) AS returns, count(*) FILTER (numero_rectificativa > 0) AS amended,
       sum(coalesce(impuesto_determinado, 0)) AS declared_tax
FROM known GROUP BY ALL
"""

LINE_REJECT_REASON = f"""
CASE WHEN cuit IS NULL OR anticipo IS NULL OR numero_rectificativa IS NULL
          OR actividad IS NULL OR tratamiento IS NULL OR regimen IS NULL THEN 'missing_key'
     WHEN {is_valid_period_sql("anticipo")} IS NOT TRUE THEN 'bad_period'
     WHEN anio IS DISTINCT FROM TRY_CAST(anticipo[:4] AS INT)
          OR numero_cuota IS DISTINCT FROM TRY_CAST(anticipo[5:] AS INT) THEN 'period_mismatch'
     WHEN base_imponible IS NULL OR impuesto IS NULL THEN 'missing_amount' END
"""

VALIDATE_FILING_LINES = f"""
WITH verdicts AS (
    SELECT anio, impuesto,
           coalesce({LINE_REJECT_REASON}, if(count(*) OVER (PARTITION BY {LINE_KEY}) > 1, 'repeated_key', 'ok')) AS verdict
    FROM filing_lines
)
SELECT anio, verdict, count(*) AS lines, sum(impuesto) AS impuesto FROM verdicts GROUP BY ALL
"""

TAX_CALCULATION_CHECK = f"""
SELECT {SERIES_KEY}, anticipo, numero_rectificativa, coalesce(base_imponible_art8, base_imponible) AS declared_base,
       alicuota_declarada, coalesce(impuesto_art8, impuesto) AS declared_tax,
       round(declared_base::DECIMAL(30, 2) * alicuota_declarada, 2)::DECIMAL(20, 2) AS expected_tax,
       (expected_tax - declared_tax)::DECIMAL(20, 2) AS shortfall
FROM ({CURRENT_LINES}) WHERE base_imponible IS NOT NULL AND impuesto IS NOT NULL AND abs(shortfall) > 0.01
"""

RATE_OUTLIERS = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY actividad, tratamiento, regimen, anticipo, alicuota_declarada) AS alike
    FROM ({CURRENT_LINES})
    WHERE actividad IS NOT NULL AND anticipo IS NOT NULL AND tratamiento IS NOT NULL AND regimen IS NOT NULL
      AND alicuota_declarada IS NOT NULL
)
SELECT {SERIES_KEY}, anticipo, alicuota_declarada,
       first_value(alicuota_declarada) OVER (peer_group ORDER BY alike DESC, alicuota_declarada) AS usual_rate,
       count(*) OVER peer_group AS peers,
       round(base_imponible::DECIMAL(30, 2) * (usual_rate - alicuota_declarada), 2)::DECIMAL(20, 2) AS tax_gap
FROM counted WINDOW peer_group AS (PARTITION BY actividad, tratamiento, regimen, anticipo)
QUALIFY alicuota_declarada < usual_rate
"""

HEADER_LINE_RECONCILIATION = f"""
WITH stacked AS (
    SELECT {VERSION_KEY}, true AS is_header, impuesto_determinado, cm04 FROM filings
    UNION ALL BY NAME
    SELECT {VERSION_KEY}, false AS is_header, impuesto, procesado_art8 IS DISTINCT FROM 'S' AS waiting FROM filing_lines
)
SELECT {VERSION_KEY}, count(*) FILTER (is_header) AS headers, count(*) FILTER (NOT is_header) AS lines,
       max(impuesto_determinado) AS header_tax, sum(impuesto) AS line_tax, header_tax - line_tax AS difference,
       CASE WHEN headers = 0 THEN 'no_header' WHEN lines = 0 THEN 'no_lines' WHEN headers > 1 THEN 'several_headers'
            WHEN max(cm04) = 'S' AND bool_or(waiting) THEN 'awaiting_conversion'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS state
FROM stacked
WHERE cuit IS NOT NULL AND anio IS NOT NULL AND numero_cuota IS NOT NULL AND numero_rectificativa IS NOT NULL
GROUP BY {VERSION_KEY}
"""

FILING_COMPLIANCE = """
WITH dates AS (
    SELECT DISTINCT cuit, anio, numero_cuota, fecha_primer_vencimiento AS due
    FROM due_calendar JOIN persons ON contribuyente = sujeto_id
    WHERE impuesto = 35 AND concepto_obligacion = 15
      AND cuit IS NOT NULL AND anio IS NOT NULL AND numero_cuota IS NOT NULL
), owed AS (
    SELECT cuit, anio, numero_cuota, CASE WHEN count(*) = 1 THEN min(due) END AS due FROM dates GROUP BY ALL
)
SELECT o.*, min(fecha_presentacion) AS first_filed,
       (CASE WHEN first_filed < due THEN 0 ELSE first_filed::DATE - due::DATE END)::INT AS days_late,
       CASE WHEN count(f.cuit) = 0 THEN 'missing' WHEN days_late IS NULL THEN 'unknown'
            WHEN days_late > 0 THEN 'late' ELSE 'on_time' END AS status
FROM owed o LEFT JOIN filings f USING (cuit, anio, numero_cuota) GROUP BY o.cuit, o.anio, o.numero_cuota, due
"""

NON_FILING_SPELLS = f"""
WITH owed AS (
    SELECT cuit, anio * 100 + numero_cuota AS period, anio * 12 + numero_cuota AS month, status = 'missing' AS missed
    FROM ({FILING_COMPLIANCE}) WHERE anio BETWEEN 1 AND 9999 AND numero_cuota BETWEEN 1 AND 12
), edges AS (
    SELECT *, max(period) OVER (PARTITION BY cuit) AS last_owed,
           (lag(missed) OVER months AND lag(month) OVER months = month - 1) IS NOT TRUE AS opens
    FROM owed WINDOW months AS (PARTITION BY cuit ORDER BY month)
), spells AS (
    SELECT *, max(period) FILTER (opens) OVER (PARTITION BY cuit ORDER BY month) AS first_period FROM edges WHERE missed
)
SELECT cuit, first_period, max(period) AS last_period, count(*)::INT AS months, bool_or(period = last_owed) AS ongoing
FROM spells GROUP BY ALL
"""

CREDIT_CARRY_CHECK = f"""
WITH checked AS (
    SELECT *, strftime(try_strptime(anticipo || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') AS month_before
    FROM ({CURRENT_HEADERS})
), known AS (
    SELECT * FROM filings f
    WHERE {is_valid_period_sql("anticipo")}
      AND EXISTS (SELECT 1 FROM checked c WHERE c.cuit = f.cuit AND c.month_before = f.anticipo
                                            AND f.fecha_presentacion <= c.fecha_presentacion)
    {latest("filings", "cuit, anticipo")}
)
SELECT c.cuit, c.anticipo, c.numero_rectificativa, p.numero_rectificativa AS prior_amendment, c.saldo_favor,
       coalesce(p.diferencia_favor_contri, 0) AS available, c.saldo_favor - available AS excess
FROM checked c LEFT JOIN known p ON p.cuit = c.cuit AND p.anticipo = c.month_before WHERE excess > 0
"""

CREDIT_ROLL_FORWARD = f"""
WITH RECURSIVE months AS (
    SELECT cuit, anticipo, row_number() OVER (PARTITION BY cuit ORDER BY anticipo) AS step,
           (coalesce(diferencia_favor_fisco, 0) - coalesce(diferencia_favor_contri, 0)
            + coalesce(saldo_favor, 0))::DECIMAL(38, 2) AS net
    FROM ({CURRENT_HEADERS})
), chain AS (
    SELECT *, 0::DECIMAL(38, 2) AS credit_in FROM months WHERE step = 1
    UNION ALL
    SELECT m.*, greatest(c.credit_in - c.net, 0) FROM chain c JOIN months m ON m.cuit = c.cuit AND m.step = c.step + 1
)
SELECT cuit, anticipo, net, credit_in, greatest(net - credit_in, 0) AS payable,
       greatest(credit_in - net, 0) AS credit_out
FROM chain
"""

SECTOR_REVENUE_ROLLUP = f"""
SELECT CASE grouping(anio, cod_grupo, cod_subgrupo)
           WHEN 0 THEN 'subsector' WHEN 1 THEN 'sector' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       anio, cod_grupo, cod_subgrupo, count(DISTINCT cuit) AS taxpayers, sum(coalesce(base_imponible, 0)) AS base,
       sum(coalesce(impuesto, 0)) AS tax, tax::DOUBLE / nullif(base, 0)::DOUBLE AS effective_rate
FROM ({CURRENT_LINES}) GROUP BY ROLLUP (anio, cod_grupo, cod_subgrupo) HAVING count(*) > 0
"""

TAXPAYER_CONCENTRATION = f"""
WITH yearly AS (
    SELECT TRY_CAST(anticipo[:4] AS INT) AS year, cuit, sum(impuesto_determinado) AS tax
    FROM ({CURRENT_HEADERS}) GROUP BY ALL HAVING tax > 0
)
SELECT year AS anio, cuit, tax, rank() OVER largest_first AS tax_rank,
       sum(tax) OVER largest_first / sum(tax) OVER (PARTITION BY year) AS cumulative_share
FROM yearly WINDOW largest_first AS (PARTITION BY year ORDER BY tax DESC)
"""

REPAIR_LATEST_FLAGS = """
SELECT cuit, anticipo, numero_rectificativa, transaccion_afip, ultima_presentacion AS old_flag,
       if(numero_rectificativa = max(numero_rectificativa) OVER versions, 'S', 'N') AS new_flag,
       if(numero_rectificativa = count(*) OVER versions - 1, 'S', 'N') AS count_flag
FROM filings WHERE cuit IS NOT NULL AND anticipo IS NOT NULL WINDOW versions AS (PARTITION BY cuit, anticipo)
QUALIFY tipo_contri = 'Convenio' AND (old_flag IS DISTINCT FROM new_flag OR count_flag <> new_flag)
"""

# Due date of header `f`; null unless its tax id matches one person with one distinct due date for the month.
HEADER_DUE_DATE_SUBQUERY = """(
    SELECT CASE WHEN count(DISTINCT [fecha_primer_vencimiento]) = 1 THEN min(fecha_primer_vencimiento) END
    FROM due_calendar d
    JOIN (SELECT cuit, min(sujeto_id) AS contribuyente FROM persons GROUP BY cuit HAVING count(*) = 1) p
        USING (contribuyente)
    WHERE d.impuesto = 35 AND d.concepto_obligacion = 15
      AND p.cuit = f.cuit AND d.anio = f.anio AND d.numero_cuota = f.numero_cuota
)"""

BACKFILL_DUE_DATES = f"""
SELECT * FROM (
    SELECT cuit, anticipo, numero_rectificativa, transaccion_afip, fecha_vencimiento AS old_due,
           {HEADER_DUE_DATE_SUBQUERY} AS new_due
    FROM filings f WHERE tipo_contri = 'Convenio'
) WHERE new_due IS DISTINCT FROM old_due
"""

COMPLETE_PARTIAL_HEADERS = f"""
WITH totals AS (
    SELECT transaccion_afip, sum({signed_amount_sql("signo_base_imponible_total", "base_imponible_total")}) AS base,
           sum({signed_amount_sql("signo_impuesto_total", "impuesto_total")}) AS tax,
           bool_or({is_invalid_signed_amount_sql("signo_base_imponible_total", "base_imponible_total")}
                   OR {is_invalid_signed_amount_sql("signo_impuesto_total", "impuesto_total")}) AS invalid
    FROM submission_records WHERE tipo_registro = 6 GROUP BY transaccion_afip
), flags AS (
    SELECT transaccion_afip, count(*) AS regimes, if(min(articulo8) = 0, 'N', 'S') AS flag
    FROM submission_records WHERE tipo_registro = 2 GROUP BY transaccion_afip
), judged AS (
    SELECT *, coalesce(invalid OR regimes > 1 OR greatest(abs(base), abs(tax)) >= 1000000000000000000, false) AS failed
    FROM filings LEFT JOIN totals USING (transaccion_afip) LEFT JOIN flags USING (transaccion_afip)
    WHERE base_imponible_pais IS NULL OR impuesto_pais IS NULL OR cm04 IS NULL
)
SELECT cuit, anticipo, numero_rectificativa, transaccion_afip,
       coalesce(base_imponible_pais, if(failed, NULL, base)::DECIMAL(20, 2)) AS base_imponible_pais,
       coalesce(impuesto_pais, if(failed, NULL, tax)::DECIMAL(20, 2)) AS impuesto_pais,
       coalesce(cm04, if(failed, NULL, flag)) AS cm04, if(failed, 'failed', 'filled') AS outcome
FROM judged j
WHERE failed OR j.base_imponible_pais IS NULL AND base IS NOT NULL OR j.impuesto_pais IS NULL AND tax IS NOT NULL
   OR j.cm04 IS NULL AND flag IS NOT NULL
"""

BASE_APPORTIONMENT = f"""
WITH taken AS (
    SELECT * FROM filings WHERE numero_rectificativa IS NOT NULL {latest("filings", "cuit, anio, numero_cuota")}
), own AS (
    SELECT {VERSION_KEY}, sum(coalesce(base_imponible_art8, base_imponible)) AS own_base FROM filing_lines GROUP BY ALL
), shares AS (
    SELECT {VERSION_KEY}, own_base, base_imponible_pais, own_base::DOUBLE / base_imponible_pais::DOUBLE AS share
    FROM taken JOIN own USING ({VERSION_KEY})
    WHERE tipo_contri = 'Convenio' AND base_imponible_pais > 0 AND own_base IS NOT NULL
)
SELECT *, count(*) OVER same_year AS months,
       list_sort(list(share) OVER same_year)[(count(*) OVER same_year + 1) // 2] AS usual_share
FROM shares WINDOW same_year AS (PARTITION BY cuit, anio)
"""

UPSERT_CURRENT_RETURNS = f"""
WITH merged AS (
    SELECT * FROM filings WHERE cuit IS NOT NULL AND anticipo IS NOT NULL {latest("filings", "cuit, anticipo")}
), earlier AS (
    SELECT * FROM filings WHERE fecha_presentacion IS NULL OR fecha_presentacion < TIMESTAMP '2025-01-01'
    {latest("filings", "cuit, anticipo")}
)
SELECT cuit, anticipo, m.numero_rectificativa, m.fecha_presentacion, m.transaccion_afip, m.impuesto_determinado,
       CASE WHEN e.cuit IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM e THEN 'updated' ELSE 'kept' END AS action
FROM merged m LEFT JOIN earlier e USING (cuit, anticipo)
"""

_HEADER_KEY = "cuit, anticipo, numero_rectificativa, transaccion_afip"

LATEST_LINES = CURRENT_LINES

LINES_WITH_PREVIOUS_VALUES = f"""
SELECT {SERIES_KEY}, anticipo, numero_rectificativa,
       fecha_presentacion, base_imponible, alicuota_declarada, impuesto, base_imponible_art8,
       lag(fecha_presentacion) OVER series AS fecha_presentacion_anterior,
       lag(base_imponible) OVER series AS base_imponible_anterior,
       lag(alicuota_declarada) OVER series AS alicuota_declarada_anterior,
       lag(impuesto) OVER series AS impuesto_anterior,
       lag(base_imponible_art8) OVER series AS base_imponible_art8_anterior
FROM ({CURRENT_LINES}) {SERIES_WINDOW}
"""

RETURN_TAX_CHANGES = f"""
SELECT cuit, anticipo, numero_rectificativa, impuesto_determinado,
       lag(impuesto_determinado) OVER (PARTITION BY cuit ORDER BY anticipo) AS impuesto_determinado_anterior,
       impuesto_determinado - impuesto_determinado_anterior AS impuesto_determinado_delta
FROM ({CURRENT_HEADERS})
"""

RATE_CHANGES = f"""
SELECT {SERIES_KEY}, anticipo, numero_rectificativa,
       alicuota_declarada, alicuota_declarada_anterior, alicuota_declarada_delta
FROM ({FILING_VARIATIONS}) WHERE alicuota_declarada <> alicuota_declarada_anterior
"""

LINES_WITH_HEADERS = f"""
SELECT {LINE_KEY}, impuesto, headers, filed
FROM filing_lines
JOIN (SELECT {VERSION_KEY}, count(*) AS headers, min(fecha_presentacion) AS filed FROM filings GROUP BY ALL)
    USING ({VERSION_KEY})
"""

LINES_AS_DECLARED = f"""
SELECT {LINE_KEY}, coalesce(base_imponible_art8, base_imponible) AS declared_base,
       coalesce(impuesto_art8, impuesto) AS declared_tax
FROM filing_lines
"""

BASES_NET_OF_TAX = f"""
SELECT {LINE_KEY}, TRY_CAST(base_imponible - impuesto AS DECIMAL(15, 2)) AS net_base,
       coalesce(abs(base_imponible - impuesto) >= 10000000000000, false) AS out_of_range
FROM filing_lines
"""

FAULTY_LINES = f"SELECT {LINE_KEY}, {LINE_REJECT_REASON} AS reason FROM filing_lines WHERE reason IS NOT NULL"

HEADERS_PER_RETURN = (
    "SELECT cuit, anticipo, count(*) AS headers FROM filings GROUP BY ALL"
)

HIGHEST_AMENDMENTS = """
SELECT cuit, anticipo,
       max(numero_rectificativa) FILTER (fecha_presentacion <= TIMESTAMP '2025-01-01') AS numero_rectificativa
FROM filings GROUP BY cuit, anticipo
"""

RECOMPUTED_LATEST_FLAGS = f"""
SELECT {_HEADER_KEY},
       CASE WHEN cuit IS NOT NULL AND anticipo IS NOT NULL AND tipo_contri = 'Convenio'
            THEN if(numero_rectificativa = count(*) OVER (PARTITION BY cuit, anticipo) - 1, 'S', 'N')
            ELSE ultima_presentacion END AS ultima_presentacion
FROM filings
"""

HEADER_PERIOD_STARTS = f"""
SELECT {_HEADER_KEY}, anticipo_fecha,
       CASE WHEN {is_valid_period_sql("anticipo")} THEN try_strptime(anticipo || '01', '%Y%m%d')::DATE END AS period_start
FROM filings
"""

HEADER_PERSON_IDS = f"""
SELECT {_HEADER_KEY}, (SELECT if(count(*) = 1, min(sujeto_id), NULL) FROM persons p WHERE p.cuit = f.cuit) AS sujeto_id
FROM filings f
"""

HEADER_DUE_DATES = (
    f"SELECT {_HEADER_KEY}, {HEADER_DUE_DATE_SUBQUERY} AS due FROM filings f"
)

HEADERS_WITH_REGISTERED_NAMES = f"""
SELECT {_HEADER_KEY},
       coalesce((SELECT if(count(*) = 1, min(concat(p.razon_social, ' ', p.nombre)), NULL) FROM persons p
                 WHERE p.cuit = f.cuit), razon_social) AS razon_social
FROM filings f
"""
