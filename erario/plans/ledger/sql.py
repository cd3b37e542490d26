"""DuckDB SQL reference queries for the ledger reports."""

from erario.functions.sql import latest
from erario.plans.payment_plans.sql import LEDGER_WITH_PLAN_CREDITS

_NON_TECHNICAL_FILTER = "concepto_cta_cte NOT IN (9998, 9999)"
_AMOUNT = "coalesce(debitos, 0) + coalesce(creditos, 0)"

SCAN_MOVEMENTS = (
    f"SELECT *, {_AMOUNT} AS amount FROM ledger WHERE {_NON_TECHNICAL_FILTER}"
)


def _due_consistency_sql(ledger: str) -> str:
    return f"""
    WITH scoped AS (
        SELECT *, if(numero_cuota = 0, 'C0', 'RC') AS tipo_cuota FROM {ledger} WHERE anio > 2020 AND {_NON_TECHNICAL_FILTER}
    )
    SELECT *, sum({_AMOUNT}) OVER installment AS diferencia,
           if(min(tipo_cuota) OVER billed = max(tipo_cuota) OVER billed, 1, 2) AS cant_liquid,
           dense_rank() OVER (billed ORDER BY fecha_vencimiento NULLS LAST)::INT AS orden_vencimiento,
           if(coalesce(concepto_obligacion, 10) = 10 AND tipo_cuota = 'C0' AND (diferencia > 0 OR cant_liquid = 2),
              'N', 'S') AS corresponde
    FROM scoped
    WINDOW installment AS (PARTITION BY cuit, clave_imponible, numero_cuota),
           billed AS (PARTITION BY clave_imponible, anio)
    """


LEDGER_DUE_CONSISTENCY = _due_consistency_sql("ledger")

LEDGER_LAST_DUE_DATES = f"""
SELECT cta_cte_id, cuit, clave_imponible, anio, concepto_obligacion,
       max(fecha_vencimiento) OVER account_year AS max_fe_ven,
       max(fecha_vencimiento) FILTER (numero_cuota = 0) OVER concept AS max_fe_ven_c0
FROM ledger WHERE anio > 2020 AND {_NON_TECHNICAL_FILTER}
WINDOW account_year AS (PARTITION BY cuit, clave_imponible, anio),
       concept AS (PARTITION BY cuit, clave_imponible, anio, concepto_obligacion)
"""

ACCRUED_DEBT_BY_PERIOD = f"""
SELECT impuesto, anio, numero_cuota, count(*) FILTER (corresponde = 'N') AS excluded_movements,
       coalesce(sum(debitos) FILTER (corresponde = 'S'), 0) AS accrued,
       coalesce(-sum(creditos) FILTER (corresponde = 'S' AND concepto_cta_cte <> 3333), 0) AS collected,
       coalesce(-sum(creditos) FILTER (corresponde = 'S' AND concepto_cta_cte = 3333), 0) AS financed,
       accrued - collected - financed AS outstanding
FROM ({_due_consistency_sql(f"({LEDGER_WITH_PLAN_CREDITS})")}) GROUP BY impuesto, anio, numero_cuota
"""

ACCOUNT_STATEMENTS = f"""
SELECT cta_cte_id, clave_imponible, fecha_movimiento, row_number() OVER account AS line_number, amount,
       sum(amount) OVER account AS balance
FROM ({SCAN_MOVEMENTS}) WHERE clave_imponible IS NOT NULL
WINDOW account AS (PARTITION BY clave_imponible ORDER BY fecha_movimiento NULLS LAST, cta_cte_id)
"""

PAYMENT_ALLOCATION = f"""
WITH queued AS (
    SELECT clave_imponible, cta_cte_id AS id, amount > 0 AS is_charge, abs(amount) AS size,
           sum(size) OVER (PARTITION BY clave_imponible, is_charge
                           ORDER BY if(is_charge, fecha_vencimiento, fecha_movimiento) NULLS LAST, id) AS through
    FROM ({SCAN_MOVEMENTS}) WHERE clave_imponible IS NOT NULL AND amount <> 0
), applied AS (
    SELECT clave_imponible, c.id AS debit_id, p.id AS credit_id,
           least(c.through, p.through) - greatest(c.through - c.size, p.through - p.size) AS amount
    FROM queued c JOIN queued p USING (clave_imponible) WHERE c.is_charge AND NOT p.is_charge AND amount > 0
), used AS (
    SELECT id, sum(amount) AS amount FROM (SELECT unnest([debit_id, credit_id]) AS id, amount FROM applied) GROUP BY id
)
SELECT * REPLACE (amount::DECIMAL(16, 2) AS amount)
FROM (
    SELECT * FROM applied
    UNION ALL
    SELECT clave_imponible, if(is_charge, id, NULL), if(is_charge, NULL, id), size - coalesce(amount, 0)
    FROM queued LEFT JOIN used USING (id)
) WHERE amount > 0
"""

DEBT_AGING = f"""
WITH debts AS (
    SELECT cuit, impuesto, sum(amount) AS balance, DATE '2026-02-01' - min(fecha_vencimiento)::DATE AS age
    FROM ({SCAN_MOVEMENTS}) WHERE fecha_movimiento IS NULL OR fecha_movimiento < TIMESTAMP '2026-02-01'
    GROUP BY cuit, impuesto, numero_obligacion_impuesto HAVING balance > 0
)
SELECT cuit, impuesto, count(*) AS open_debts, sum(balance) AS total, sum(if(age <= 0, balance, 0)) AS not_due,
       sum(if(age > 0 AND age <= 90, balance, 0)) AS days_1_90,
       sum(if(age > 90 AND age <= 365, balance, 0)) AS days_91_365,
       sum(if(age > 365, balance, 0)) AS days_over_365, sum(if(age IS NULL, balance, 0)) AS undated
FROM debts GROUP BY ALL
"""

OVERDUE_INTEREST = f"""
WITH movements AS (
    SELECT numero_obligacion_impuesto, fecha_movimiento::DATE AS day, sum(amount) AS amount,
           min(fecha_vencimiento)::DATE AS due
    FROM ({SCAN_MOVEMENTS}) WHERE numero_obligacion_impuesto IS NOT NULL AND fecha_movimiento IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT numero_obligacion_impuesto, min(due) AS due_date,
           unnest(generate_series(min(day), DATE '2026-01-31', INTERVAL 1 DAY))::DATE AS day
    FROM movements GROUP BY numero_obligacion_impuesto
), daily AS (
    SELECT *, sum(amount) OVER (PARTITION BY numero_obligacion_impuesto ORDER BY day) AS owed,
           day > due_date AND owed > 0 AS counts
    FROM calendar LEFT JOIN movements USING (numero_obligacion_impuesto, day)
)
SELECT numero_obligacion_impuesto, due_date, (count(*) FILTER (counts))::INT AS overdue_days,
       round(sum(owed) FILTER (counts) * 0.001, 2) AS interest, arg_max(owed, day) AS balance
FROM daily GROUP BY ALL HAVING overdue_days > 0
"""

COLLECTION_CURVES = f"""
WITH dated AS (
    SELECT *, min(fecha_vencimiento::DATE) OVER (PARTITION BY impuesto, numero_obligacion_impuesto) AS due,
           fecha_movimiento::DATE - due AS delay, -coalesce(creditos, 0) AS paid
    FROM ledger WHERE {_NON_TECHNICAL_FILTER} AND numero_obligacion_impuesto IS NOT NULL
)
SELECT impuesto, year(due)::INT AS year_due, sum(coalesce(debitos, 0)) AS charged,
       sum(if(delay <= 0, paid, 0)) / nullif(charged, 0) AS collected_by_day_0,
       sum(if(delay <= 30, paid, 0)) / nullif(charged, 0) AS collected_by_day_30,
       sum(if(delay <= 90, paid, 0)) / nullif(charged, 0) AS collected_by_day_90,
       sum(if(delay <= 365, paid, 0)) / nullif(charged, 0) AS collected_by_day_365
FROM dated WHERE due IS NOT NULL GROUP BY 1, 2
"""

SHARED_ACCOUNTS = f"""
SELECT clave_imponible, cuit, min(fecha_movimiento) AS first_posted, max(fecha_movimiento) AS last_posted,
       sum(amount) AS balance, count(*) OVER (PARTITION BY clave_imponible) AS taxpayers
FROM ({SCAN_MOVEMENTS}) WHERE clave_imponible IS NOT NULL AND cuit IS NOT NULL GROUP BY 1, 2 QUALIFY taxpayers > 1
"""

LEDGER_DOUBLE_POSTINGS = f"""
SELECT cta_cte_id, min(cta_cte_id) OVER alike AS original_id, count(*) OVER alike AS copies, cuit, clave_imponible,
       {_AMOUNT} AS amount
FROM ledger
WINDOW alike AS (PARTITION BY cuit, clave_imponible, numero_obligacion_impuesto, concepto_cta_cte, fecha_movimiento,
                              coalesce(debitos, 0), coalesce(creditos, 0))
QUALIFY cta_cte_id > original_id
"""

DECLARED_VERSUS_POSTED = f"""
WITH stacked AS (
    SELECT cuit, anio, numero_cuota, true AS is_return, impuesto_determinado
    FROM filings {latest("filings", "cuit, anio, numero_cuota")}
    UNION ALL BY NAME
    SELECT cuit, anio, numero_cuota, false AS is_return, debitos
    FROM ledger WHERE impuesto = 35 AND concepto_obligacion = 15 AND concepto_cta_cte IN (100, 110)
)
SELECT cuit, anio, numero_cuota, coalesce(max(impuesto_determinado), 0) AS declared,
       coalesce(sum(debitos), 0) AS posted, declared - posted AS difference,
       CASE WHEN bool_and(is_return) THEN 'not_posted' WHEN NOT bool_or(is_return) THEN 'not_declared'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS state
FROM stacked WHERE cuit IS NOT NULL AND anio IS NOT NULL AND numero_cuota IS NOT NULL GROUP BY cuit, anio, numero_cuota
"""

LEDGER_AUDIT_SAMPLE = f"""
WITH debits AS (
    SELECT cta_cte_id, impuesto, cuit, debitos, sum(debitos) OVER (tax ORDER BY cta_cte_id) AS cumulative,
           sum(debitos) OVER tax AS total
    FROM ledger WHERE {_NON_TECHNICAL_FILTER} AND debitos > 0 WINDOW tax AS (PARTITION BY impuesto)
)
SELECT cta_cte_id, impuesto, cuit, debitos, cumulative, count(*)::INT AS hits
FROM (SELECT *, unnest(range(1, 400, 2)) * total AS mark FROM debits)
WHERE mark > 400 * (cumulative - debitos) AND mark <= 400 * cumulative GROUP BY ALL
"""

WHOLE_LEDGER = "SELECT * FROM ledger"

STORE_LEDGER_BY_YEAR = WHOLE_LEDGER

BALANCES_BY_INSTALLMENT_KIND = f"""
SELECT impuesto, anio, tipo_cuota, count(*) AS movements, sum({_AMOUNT}) AS balance
FROM ({LEDGER_DUE_CONSISTENCY}) GROUP BY ALL
"""

INSTALLMENT_BALANCES = f"""
SELECT cta_cte_id, cuit, numero_cuota, clave_imponible, diferencia FROM ({LEDGER_DUE_CONSISTENCY})
"""

INSTALLMENT_KINDS_BILLED = f"""
SELECT cta_cte_id, anio, clave_imponible, tipo_cuota, cant_liquid::BIGINT AS cant_liquid FROM ({LEDGER_DUE_CONSISTENCY})
"""

ACCOUNT_DUE_SCHEDULES = f"""
SELECT DISTINCT anio, clave_imponible, fecha_vencimiento, orden_vencimiento FROM ({LEDGER_DUE_CONSISTENCY})
"""

INAPPLICABLE_MOVEMENTS = f"""
SELECT cta_cte_id, cuit, clave_imponible, anio, diferencia, cant_liquid
FROM ({LEDGER_DUE_CONSISTENCY}) WHERE corresponde = 'N'
"""

ACCOUNT_LAST_DUE_DATES = f"""
SELECT cta_cte_id, cuit, clave_imponible, anio, fecha_vencimiento,
       max(fecha_vencimiento) OVER (PARTITION BY cuit, clave_imponible, anio) AS max_fe_ven
FROM ledger WHERE anio > 2020 AND {_NON_TECHNICAL_FILTER}
"""

ZERO_INSTALLMENT_DEADLINES = f"""
SELECT DISTINCT cuit, clave_imponible, anio, concepto_obligacion, max_fe_ven_c0 FROM ({LEDGER_LAST_DUE_DATES})
"""
