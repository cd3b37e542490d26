"""DuckDB SQL reference queries for the withholding reports."""

from erario.plans.returns.sql import CURRENT_HEADERS

WITHHOLDING_TAXPAYERS = "SELECT cuit_a FROM withholdings"

WITHHOLDING_RECONCILIATION = f"""
WITH stacked AS (
    SELECT cuit, anticipo, true AS is_return, retenciones FROM ({CURRENT_HEADERS})
    UNION ALL BY NAME
    SELECT cuit_a AS cuit, strftime(fecha_retencion, '%Y%m') AS anticipo, false AS is_return, importe
    FROM (SELECT DISTINCT * FROM withholdings) WHERE cuit_a IS NOT NULL AND fecha_retencion IS NOT NULL
)
SELECT cuit, anticipo, coalesce(max(retenciones), 0) AS claimed, coalesce(sum(importe), 0) AS reported,
       claimed - reported AS difference,
       CASE WHEN NOT bool_or(is_return) THEN 'no_return' WHEN difference > 0 THEN 'overclaimed'
            WHEN difference < 0 THEN 'underclaimed' ELSE 'match' END AS state
FROM stacked GROUP BY cuit, anticipo
"""
