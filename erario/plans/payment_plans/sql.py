"""DuckDB SQL reference queries for the payment plan jobs."""

ITEM_KEY = """plan_facilidad, numero_obligacion_impuesto, anio, numero_cuota, impuesto, concepto_obligacion,
    numero_rectificativa"""

_PERIOD_KEY = """CASE WHEN numero_cuota IS NULL THEN anio::BIGINT
    WHEN numero_cuota BETWEEN 0 AND 99 THEN concat(anio, printf('%02d', numero_cuota))::BIGINT END"""

CURRENT_PLAN_ITEMS = f"""
SELECT DISTINCT ON ({ITEM_KEY}) * FROM plan_snapshots
ORDER BY fecha_corte DESC NULLS FIRST, importe_plan_facilidad DESC NULLS LAST, clave_imponible DESC NULLS LAST
"""

MEMBERS_BY_PLAN = (
    "SELECT DISTINCT plan_facilidad, cuit FROM plan_records WHERE registro = 'detalle'"
)

CREATION_DATES_BY_PLAN = """
SELECT DISTINCT plan_facilidad, fecha_generacion FROM plan_records WHERE registro = 'cabecera'
"""

PLAN_ITEM_OWNERS = f"""
WITH owners AS (SELECT * FROM ({MEMBERS_BY_PLAN}) LEFT JOIN ({CREATION_DATES_BY_PLAN}) USING (plan_facilidad))
SELECT * FROM ({CURRENT_PLAN_ITEMS}) LEFT JOIN owners USING (plan_facilidad)
"""

PAYMENT_PLAN_POSTINGS = f"""
SELECT fecha_generacion AS fecha_movimiento, fecha_movimiento AS fecha_movimiento_pago, anio,
       {_PERIOD_KEY} AS periodo, concepto_obligacion,
       (SELECT descripcion FROM code_dictionary
        WHERE catalogo = 'concepto' AND codigo = concepto_obligacion) AS concepto_descr,
       3333 AS concepto_cta_cte, 'Acogimiento plan de pago' AS cto_cta_descr,
       concepto_cta_cte AS subconcepto_cta_cte, cto_cta_descr AS subconcepto_descr,
       0::BIGINT AS numero_asiento, importe_plan_facilidad AS creditos, 0::DECIMAL(15, 2) AS debitos, impuesto,
       (SELECT descripcion FROM code_dictionary WHERE catalogo = 'impuesto' AND codigo = impuesto) AS imp_descr,
       numero_cuota, plan_facilidad, cuit, fecha_movimiento AS fecha_presentacion, clave_imponible
FROM ({PLAN_ITEM_OWNERS})
"""

LEDGER_WITH_PLAN_CREDITS = f"""
SELECT * FROM ledger
UNION ALL BY NAME
SELECT * REPLACE (-creditos AS creditos, TRY_CAST(periodo AS INT) AS periodo) FROM ({PAYMENT_PLAN_POSTINGS})
"""

POST_PLANS_TO_LEDGER = f"""
SELECT cuit, clave_imponible, anio,
       count(cta_cte_id) AS movements, sum(if(cta_cte_id IS NULL, 0, amount)) AS balance_before,
       count(*) - movements AS postings, sum(amount) - balance_before AS plan_credit, sum(amount) AS balance_after
FROM (SELECT *, coalesce(debitos, 0) + coalesce(creditos, 0) AS amount FROM ({LEDGER_WITH_PLAN_CREDITS}))
WHERE concepto_cta_cte NOT IN (9998, 9999) GROUP BY cuit, clave_imponible, anio
"""

PLAN_CREDIT_AUDIT = f"""
SELECT * FROM (
    SELECT plan_facilidad,
           (SELECT count(*) FROM ({MEMBERS_BY_PLAN}) m WHERE m.plan_facilidad = i.plan_facilidad) AS owners,
           (SELECT count(*) FROM ({CREATION_DATES_BY_PLAN}) d WHERE d.plan_facilidad = i.plan_facilidad) AS dates,
           count(*) - count(fecha_corte) AS undated_items, sum(coalesce(importe_plan_facilidad, 0)) AS amount,
           (SELECT sum(coalesce(creditos, 0)) FROM ({PAYMENT_PLAN_POSTINGS}) p
            WHERE p.plan_facilidad = i.plan_facilidad) AS credited
    FROM ({CURRENT_PLAN_ITEMS}) i WHERE plan_facilidad IS NOT NULL GROUP BY plan_facilidad
) WHERE owners <> 1 OR dates <> 1 OR undated_items > 0
"""

OVERFINANCED_OBLIGATIONS = f"""
WITH financed AS (
    SELECT numero_obligacion_impuesto, count(DISTINCT plan_facilidad) AS plans, sum(importe_plan_facilidad) AS financed,
           (SELECT sum(coalesce(debitos, 0) + coalesce(creditos, 0)) FROM ledger l
            WHERE l.numero_obligacion_impuesto = i.numero_obligacion_impuesto
              AND concepto_cta_cte NOT IN (9998, 9999)) AS balance,
           (SELECT sum(importe_plan_facilidad) FROM ({CURRENT_PLAN_ITEMS}) c
            WHERE c.numero_obligacion_impuesto = i.numero_obligacion_impuesto) AS once_each
    FROM ({PLAN_ITEM_OWNERS}) i WHERE numero_obligacion_impuesto IS NOT NULL GROUP BY 1
)
SELECT * EXCLUDE (once_each), financed - greatest(balance, 0) AS excess,
       CASE WHEN balance IS NULL THEN 'not_in_ledger' WHEN balance <= 0 THEN 'settled'
            WHEN once_each <= balance THEN 'multiplied'
            WHEN plans > 1 THEN 'refinanced' ELSE 'above_balance' END AS cause
FROM financed WHERE excess > 0
"""

PLAN_SNAPSHOT_CHANGES = f"""
WITH amounts AS (
    SELECT {ITEM_KEY}, fecha_corte, max(importe_plan_facilidad) AS amount
    FROM plan_snapshots WHERE fecha_corte IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY {ITEM_KEY} ORDER BY fecha_corte)
              - row_number() OVER (PARTITION BY {ITEM_KEY}, amount ORDER BY fecha_corte) AS island
    FROM amounts
)
SELECT {ITEM_KEY}, min(fecha_corte) AS valid_from,
       lead(valid_from) OVER (PARTITION BY {ITEM_KEY} ORDER BY valid_from) AS valid_to,
       amount AS importe_plan_facilidad, count(*) AS cutoffs
FROM islands GROUP BY {ITEM_KEY}, amount, island
"""

PLAN_PORTFOLIO_BY_MONTH = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', fecha_corte)::DATE AS month FROM plan_snapshots), known AS (
    SELECT DISTINCT ON (month, {ITEM_KEY}) * FROM months JOIN plan_snapshots ON fecha_corte < month + INTERVAL 1 MONTH
    ORDER BY fecha_corte DESC, importe_plan_facilidad DESC NULLS LAST
)
SELECT month, impuesto, count(*) AS plan_items, count(DISTINCT plan_facilidad) AS plans,
       sum(coalesce(importe_plan_facilidad, 0)) AS amount
FROM known GROUP BY ALL
"""

PLAN_OWNER_GROUPS = f"""
WITH RECURSIVE members AS (
    SELECT * FROM ({MEMBERS_BY_PLAN}) WHERE plan_facilidad IS NOT NULL AND cuit IS NOT NULL
), partners AS (
    SELECT DISTINCT a.cuit, b.cuit AS partner FROM members a JOIN members b USING (plan_facilidad)
), reached AS (
    SELECT * FROM partners
    UNION
    SELECT r.cuit, p.partner FROM reached r JOIN partners p ON p.cuit = r.partner
)
SELECT r.cuit, min(partner) AS group_id, count(DISTINCT partner) AS group_size,
       count(DISTINCT plan_facilidad) AS group_plans
FROM reached r JOIN members m ON m.cuit = r.partner GROUP BY r.cuit
"""

PLAN_REFINANCING_CHAINS = """
WITH RECURSIVE plans AS (
    SELECT plan_facilidad, row_number() OVER (ORDER BY min(fecha_corte) NULLS LAST, plan_facilidad) AS place
    FROM plan_snapshots WHERE plan_facilidad IS NOT NULL GROUP BY plan_facilidad
), covered AS (
    SELECT DISTINCT plan_facilidad, place, numero_obligacion_impuesto AS obligation
    FROM plan_snapshots JOIN plans USING (plan_facilidad)
), links AS (
    SELECT a.plan_facilidad, arg_max(b.plan_facilidad, b.place) AS previous_plan
    FROM covered a LEFT JOIN covered b ON b.obligation = a.obligation AND b.place < a.place GROUP BY a.plan_facilidad
), chains AS (
    SELECT *, plan_facilidad AS root_plan, 0 AS depth FROM links WHERE previous_plan IS NULL
    UNION ALL
    SELECT l.*, root_plan, depth + 1 FROM chains c JOIN links l ON l.previous_plan = c.plan_facilidad
)
SELECT * FROM chains
"""

PLAN_ITEM_INSTALLMENTS = f"""
SELECT DISTINCT {ITEM_KEY}, CASE WHEN numero_cuota BETWEEN 0 AND 99 THEN printf('%02d', numero_cuota) END AS installment
FROM plan_snapshots
"""

PLAN_ITEM_PERIODS = (
    f"SELECT DISTINCT {ITEM_KEY}, {_PERIOD_KEY} AS periodo FROM plan_snapshots"
)

UNDESCRIBED_PLAN_CREDITS = (
    f"SELECT * EXCLUDE (concepto_descr, imp_descr) FROM ({PAYMENT_PLAN_POSTINGS})"
)
