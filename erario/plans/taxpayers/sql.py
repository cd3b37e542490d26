"""DuckDB SQL reference queries for the taxpayer reports."""

TAXPAYER_DUE_DATES = """
SELECT contribuyente, impuesto, concepto_obligacion, anio, numero_cuota, cuit, razon_social,
       count(DISTINCT [fecha_primer_vencimiento]) AS dates, if(dates = 1, max(fecha_primer_vencimiento), NULL) AS due
FROM due_calendar LEFT JOIN persons ON sujeto_id = contribuyente GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

TAXPAYER_PROFILE = """
WITH members AS (SELECT * FROM plan_records WHERE registro = 'detalle'), known AS (
    SELECT cuit FROM persons UNION SELECT cuit FROM filings UNION SELECT cuit FROM ledger UNION SELECT cuit FROM members
    UNION SELECT cuit_a FROM withholdings UNION SELECT cuit_transportista FROM inspections
)
SELECT cuit,
       (SELECT if(count(*) = 1, min(concat(razon_social, ' ', nombre)), NULL) FROM persons
        WHERE cuit = t.cuit) AS display_name,
       (SELECT count(DISTINCT anticipo) FROM filings WHERE cuit = t.cuit) AS periods_filed,
       (SELECT max(fecha_presentacion) FROM filings WHERE cuit = t.cuit) AS last_filed,
       (SELECT coalesce(sum(debitos), 0) + coalesce(sum(creditos), 0) FROM ledger
        WHERE cuit = t.cuit AND concepto_cta_cte NOT IN (9998, 9999)) AS balance,
       (SELECT count(DISTINCT plan_facilidad) FROM members WHERE cuit = t.cuit) AS plans,
       (SELECT coalesce(sum(importe), 0) FROM (SELECT DISTINCT * FROM withholdings) WHERE cuit_a = t.cuit) AS withheld,
       (SELECT count(*) FROM inspections WHERE cuit_transportista = t.cuit) AS inspections
FROM known t WHERE cuit IS NOT NULL
"""

PERSON_NAMES = "SELECT sujeto_id, cuit, concat(razon_social, ' ', nombre) AS display_name FROM persons"

CALENDAR_WITH_TAXPAYERS = """
SELECT d.*, cuit, razon_social FROM due_calendar d LEFT JOIN persons ON sujeto_id = contribuyente
"""

CALENDAR_WITH_DESCRIPTIONS = """
SELECT d.*, t.descripcion AS imp_descr, c.descripcion AS concepto_descr
FROM due_calendar d
LEFT JOIN code_dictionary t ON t.catalogo = 'impuesto' AND t.codigo = impuesto
LEFT JOIN code_dictionary c ON c.catalogo = 'concepto' AND c.codigo = concepto_obligacion
"""
