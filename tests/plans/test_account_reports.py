"""Tests for ledger, payment plan, taxpayer and freight reports, using results hand-computed from their requirements."""

from datetime import datetime

from erario.plans.freight import audits as freight_audits
from erario.plans.freight import indicators
from erario.plans.ledger import audits, debts, due_dates, statements
from erario.plans.payment_plans import adjustments, history
from erario.plans.payment_plans import audits as plan_audits
from erario.plans.taxpayers import profile, register
from erario.plans.withholdings import reports as withholdings
from erario.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.returns import header

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    datetime(2025, month, 1) for month in range(1, 6)
)


def ledger(*movements):
    """Build ledger rows for one annual obligation from (amount, overrides) pairs, with IDs starting at 0."""
    obligation = {
        "cuit": 1,
        "clave_imponible": 7,
        "numero_obligacion_impuesto": 1,
        "impuesto": 11,
        "anio": 2025,
    }
    defaults = {
        **obligation,
        "numero_cuota": 1,
        "concepto_obligacion": 10,
        "concepto_cta_cte": 100,
    }
    return [
        {
            "cta_cte_id": movement_id,
            **defaults,
            "creditos" if (amount or 0) < 0 else "debitos": amount,
            **overrides,
        }
        for movement_id, (amount, overrides) in enumerate(movements)
    ]


def snapshot(amount, cutoff=JANUARY, plan=1, obligation=1):
    item = {
        "plan_facilidad": plan,
        "numero_obligacion_impuesto": obligation,
        "anio": 2025,
        "numero_cuota": 1,
    }
    account = {"impuesto": 11, "concepto_obligacion": 10, "clave_imponible": 7}
    return {**item, **account, "fecha_corte": cutoff, "importe_plan_facilidad": amount}


def plan_records(plan, owners=(), dates=()):
    members = [
        {"plan_facilidad": plan, "registro": "detalle", "cuit": owner}
        for owner in owners
    ]
    return members + [
        {"plan_facilidad": plan, "registro": "cabecera", "fecha_generacion": day}
        for day in dates
    ]


def inspection(carrier, day, km=10, kg=5, checkpoint=1):
    details = {"km_recorridos": km, "kg_base_calculo": kg, "puesto_control": checkpoint}
    return {"cuit_transportista": carrier, "fecha_relevamiento": day, **details}


def test_accrued_debt_by_period(spark, extract):
    lump_sum = {"numero_cuota": 0}
    other_account = {"numero_cuota": 0, "clave_imponible": 8}
    installments = [
        (100, {}),
        (100, {}),
        (-30, {}),
        (None, {}),
        (999, {"concepto_cta_cte": None}),
        (999, {"anio": 2020}),
    ]
    data_dir = extract(
        ledger=ledger(
            (900, lump_sum), *installments, (500, other_account), (-500, other_account)
        ),
        plan_snapshots=[snapshot(40), snapshot(50)],
        plan_records=plan_records(1, owners=[1, 1]),
    )
    accrued = due_dates.accrued_debt_by_period(spark, data_dir)
    assert collect_sorted(accrued) == [
        (11, 2025, 0, 1, 500, 500, 0, 0),
        (11, 2025, 1, 0, 200, 30, 50, 120),
    ]


def test_account_statements(spark, extract):
    postings = [
        (5, None),
        (-30, FEBRUARY),
        (100, JANUARY),
        (100, JANUARY),
        (None, FEBRUARY),
    ]
    movements = ledger(
        *((amount, {"fecha_movimiento": day}) for amount, day in postings),
        (9, {"clave_imponible": None})
    )
    lines = collect_sorted(
        statements.account_statements(spark, extract(ledger=movements)),
        "line_number",
        "cta_cte_id",
        "balance",
    )
    assert lines == [(1, 2, 100), (2, 3, 200), (3, 1, 170), (4, 4, 170), (5, 0, 175)]


def test_debt_aging(spark, extract):
    amounts_due = [
        (1, "2026-02-01"),
        (2, "2025-11-03"),
        (4, "2025-11-02"),
        (8, "2025-01-31"),
        (-99, "2025-01-31"),
    ]
    with_due_date = [
        (amount, {"numero_obligacion_impuesto": amount, "fecha_vencimiento": due_date})
        for amount, due_date in amounts_due
    ]
    without_due_date = [
        *[(16, {"numero_obligacion_impuesto": None})] * 2,
        (-1, {"fecha_movimiento": "2026-02-01"}),
    ]
    assert collect_sorted(
        debts.debt_aging(
            spark, extract(ledger=ledger(*with_due_date, *without_due_date))
        )
    ) == [(1, 11, 5, 47, 1, 2, 4, 8, 32)]


def test_ledger_double_postings(spark, extract):
    movements = ledger(
        (5, {}),
        (6, {}),
        (5, {"anio": 2019}),
        (5, {"creditos": 0}),
        *[(None, {"cuit": None})] * 2
    )
    duplicates = audits.ledger_double_postings(spark, extract(ledger=movements))
    assert collect_sorted(duplicates) == [
        (2, 0, 3, 1, 7, 5),
        (3, 0, 3, 1, 7, 5),
        (5, 4, 2, None, 7, 0),
    ]


def test_declared_versus_posted(spark, extract):
    postings = [
        (1, 5, 100),
        (1, 5, 100),
        (1, 99, 300),
        (2, 7, 110),
        (3, 4, 100),
        (None, 9, 100),
    ]
    monthly_tax = {"impuesto": 35, "concepto_obligacion": 15}
    declared = [("202501", 8), ("202501", 10), ("202502", None), ("202504", 3)]
    data_dir = extract(
        ledger=ledger(
            *(
                (
                    amount,
                    {
                        **monthly_tax,
                        "numero_cuota": month,
                        "concepto_cta_cte": movement_type,
                    },
                )
                for month, amount, movement_type in postings
            )
        ),
        filings=[header(period, impuesto_determinado=tax) for period, tax in declared],
    )
    assert [
        row[2:]
        for row in collect_sorted(audits.declared_versus_posted(spark, data_dir))
    ] == [
        (1, 10, 10, 0, "match"),
        (2, 0, 7, -7, "mismatch"),
        (3, 0, 4, -4, "not_declared"),
        (4, 3, 0, 3, "not_posted"),
    ]


def test_shared_accounts(spark, extract):
    postings = [
        (7, 1, JANUARY),
        (7, 1, JANUARY),
        (7, 1, MARCH),
        (7, 2, None),
        (8, 1, MAY),
        (8, None, MAY),
    ]
    movements = ledger(
        *(
            (5, dict(zip(("clave_imponible", "cuit", "fecha_movimiento"), row)))
            for row in postings
        )
    )
    shared = audits.shared_accounts(spark, extract(ledger=movements))
    assert collect_sorted(shared) == [
        (7, 1, JANUARY, MARCH, 15, 2),
        (7, 2, None, None, 5, 2),
    ]


def test_collection_curves(spark, extract):
    payments = [
        (-10, "2025-01-01T18:00"),
        (-20, "2025-01-31"),
        (-20, "2025-01-31"),
        (-25, FEBRUARY),
        (-5, None),
    ]
    undated_debit = (999, {"numero_obligacion_impuesto": 2})
    movements = ledger(
        (100, {"fecha_vencimiento": JANUARY}),
        undated_debit,
        *((amount, {"fecha_movimiento": day}) for amount, day in payments)
    )
    assert_same_rows(
        debts.collection_curves(spark, extract(ledger=movements)).collect(),
        [(11, 2025, 100, 0.1, 0.5, 0.75, 0.75)],
    )


def test_plan_snapshot_changes(spark, extract):
    amounts = [
        (10, JANUARY),
        (10, JANUARY),
        (7, FEBRUARY),
        (10, FEBRUARY),
        (None, MARCH),
        (10, MAY),
        (99, None),
    ]
    intervals = history.plan_snapshot_changes(
        spark, extract(plan_snapshots=[snapshot(*row) for row in amounts])
    )
    assert [row[7:] for row in collect_sorted(intervals)] == [
        (JANUARY, MARCH, 10, 2),
        (MARCH, MAY, None, 1),
        (MAY, None, 10, 1),
    ]


def test_plan_credit_audit(spark, extract):
    tied = [snapshot(8, plan=2), snapshot(10, plan=2)]
    undated = [snapshot(10, plan=3), snapshot(4, None, plan=3)]
    data_dir = extract(
        plan_snapshots=[snapshot(10), *tied, *undated, snapshot(1, plan=None)],
        plan_records=plan_records(1, [5, 5], [JANUARY])
        + plan_records(2, [5, None], [JANUARY, APRIL]),
    )
    assert collect_sorted(plan_audits.plan_credit_audit(spark, data_dir)) == [
        (2, 2, 2, 0, 10, 40),
        (3, 0, 0, 1, 4, 4),
    ]


def test_overfinanced_obligations(spark, extract):
    balances = [(1, 100), (2, 100), (3, 100), (4, 100), (4, -100), (6, 100)]
    financed = [
        (100, 1, 1),
        (100, 2, 2),
        (100, 2, 2),
        (60, 2, 3),
        (60, 3, 3),
        (5, 2, 4),
        (5, None, 5),
        (101, 2, 6),
    ]
    data_dir = extract(
        ledger=ledger(
            *(
                (amount, {"numero_obligacion_impuesto": obligation})
                for obligation, amount in balances
            )
        ),
        plan_snapshots=[
            snapshot(amount, JANUARY, plan, obligation)
            for amount, plan, obligation in financed
        ],
        plan_records=plan_records(1, [5, 6], [JANUARY]) + plan_records(2, [5, 5]),
    )
    overfinanced = plan_audits.overfinanced_obligations(spark, data_dir)
    assert collect_sorted(
        overfinanced, "numero_obligacion_impuesto", "financed", "excess", "cause"
    ) == [
        (1, 200, 100, "multiplied"),
        (3, 120, 20, "refinanced"),
        (4, 5, 5, "settled"),
        (5, 5, 5, "not_in_ledger"),
        (6, 101, 1, "above_balance"),
    ]


def test_plan_adjustments_sum_to_latest_amounts(spark, extract, store_dir):
    initial_snapshots = [snapshot(10), snapshot(20, plan=2), snapshot(None, plan=3)]
    initial_dir = extract(ledger=ledger((99, {})), plan_snapshots=initial_snapshots)
    updated_dir = extract(
        ledger=ledger((99, {})),
        plan_snapshots=[*initial_snapshots, snapshot(7, MAY)],
        plan_records=plan_records(2, [5]),
    )
    runs = [
        adjustments.post_plan_adjustments(spark, data_dir, store_dir=store_dir)
        for data_dir in (initial_dir, updated_dir, updated_dir)
    ]
    assert [
        collect_sorted(entries, "plan_facilidad", "cuit", "kind", "creditos")
        for entries in runs
    ] == [
        [(1, None, "new", -10), (2, None, "new", -20)],
        [(1, None, "adjustment", 3), (2, None, "reversal", 20), (2, 5, "new", -20)],
        [],
    ]
    adjusted_ledger = (
        Warehouse(spark, updated_dir, store_dir).table("adjusted_ledger").read()
    )
    assert collect_sorted(
        adjusted_ledger.groupBy("concepto_cta_cte").sum("debitos", "creditos")
    ) == [(100, 99, None), (3333, 0, -27)]


def test_taxpayer_due_dates(spark, extract):
    calendar_rows = [
        (8, 1, JANUARY),
        (8, 1, JANUARY),
        (8, 2, MARCH),
        (8, 2, None),
        (9, 1, MAY),
        (None, 1, None),
    ]
    data_dir = extract(
        due_calendar=[
            dict(
                zip(("contribuyente", "numero_cuota", "fecha_primer_vencimiento"), row)
            )
            for row in calendar_rows
        ],
        persons=[{"sujeto_id": 8, "cuit": 1}],
    )
    actual = collect_sorted(
        register.taxpayer_due_dates(spark, data_dir),
        "contribuyente",
        "numero_cuota",
        "cuit",
        "dates",
        "due",
    )
    assert actual == [
        (None, 1, None, 1, None),
        (8, 1, 1, 1, JANUARY),
        (8, 2, 1, 2, None),
        (9, 1, None, 1, MAY),
    ]


def test_taxpayer_profile(spark, extract):
    data_dir = extract(
        persons=[
            {"sujeto_id": person_id, "cuit": cuit, "razon_social": "Ceibo"}
            for person_id, cuit in enumerate((1, 2, 2, None))
        ],
        filings=[
            header("202501", 0, MARCH),
            header("202501", 1, MARCH),
            header("202502", 0, None),
        ],
        ledger=ledger(
            (100, {}), (100, {}), (-30, {}), (9, {"cuit": 3, "concepto_cta_cte": 9999})
        ),
        plan_records=plan_records(1, [1, 1]) + plan_records(None, [1]),
        withholdings=[{"cuit_a": 1, "importe": amount} for amount in (4, 4, 5, None)],
        inspections=[inspection(1, None)] * 2,
    )
    empty_profile = (None, 0, None, 0, 0, 0, 0)
    assert collect_sorted(profile.taxpayer_profile(spark, data_dir)) == [
        (1, "Ceibo ", 2, MARCH, 170, 1, 9, 2),
        (2, *empty_profile),
        (3, *empty_profile),
    ]


def test_withholding_reconciliation(spark, extract):
    reported = [
        (JANUARY, 10),
        (JANUARY, 10),
        (JANUARY, -3),
        (FEBRUARY, 5),
        (APRIL, 2),
        (None, 99),
    ]
    claimed = [("202501", 6), ("202501", 7), ("202502", None), ("202503", 4)]
    data_dir = extract(
        withholdings=[
            {"cuit_a": 1, "fecha_retencion": day, "importe": amount}
            for day, amount in reported
        ],
        filings=[header(period, retenciones=amount) for period, amount in claimed],
    )
    assert [
        row[1:]
        for row in collect_sorted(
            withholdings.withholding_reconciliation(spark, data_dir)
        )
    ] == [
        ("202501", 7, 7, 0, "match"),
        ("202502", 0, 5, -5, "underclaimed"),
        ("202503", 4, 0, 4, "overclaimed"),
        ("202504", 0, 2, -2, "no_return"),
    ]


def test_freight_by_carrier(spark, extract):
    first_carrier_rows = [
        inspection(1, MAY),
        inspection(1, MAY),
        inspection(1, MARCH, 3, None, None),
        inspection(1, "2014-12-31"),
    ]
    data_dir = extract(
        inspections=[
            *first_carrier_rows,
            inspection(2, APRIL),
            inspection(None, APRIL, None),
        ],
        persons=[
            {"sujeto_id": person_id, "cuit": cuit, "razon_social": "Ceibo"}
            for person_id, cuit in enumerate((1, 2, 2, None))
        ],
    )
    assert collect_sorted(indicators.freight_by_carrier(spark, data_dir)) == [
        (None, 0, None, None, 1, 1, APRIL, None, None),
        (1, 1, 0, "Ceibo", 3, 1, MAY, 23, 100),
        (2, 2, None, None, 1, 1, APRIL, 10, 50),
    ]


def test_freight_versus_returns(spark, extract):
    inspections = [
        *[inspection(1, JANUARY)] * 2,
        inspection(1, FEBRUARY, None),
        inspection(2, JANUARY),
        inspection(1, MAY),
    ]
    declared = [("202501", 0), ("202501", 6), ("202502", None)]
    data_dir = extract(
        inspections=inspections,
        filings=[header(period, impuesto_determinado=tax) for period, tax in declared],
    )
    assert collect_sorted(freight_audits.freight_versus_returns(spark, data_dir)) == [
        (1, "202501", 2, 100, 6, "declared"),
        (1, "202502", 1, None, None, "nil_return"),
        (2, "202501", 1, 50, None, "no_return"),
    ]
