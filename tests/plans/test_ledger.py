from datetime import date
from decimal import Decimal

import pytest

from erario.plans.ledger import activity, audits, debts, due_dates, statements
from erario.plans.ledger.sql import LEDGER_AUDIT_SAMPLE, SCAN_MOVEMENTS
from tests.support.compare import assert_matches_sql, connect, collect_sorted
from tests.support.tables import frame, read_rows


def ledger(*movements):
    account = {
        "cuit": 1,
        "clave_imponible": 7,
        "numero_obligacion_impuesto": 3,
        "anio": 2025,
        "concepto_cta_cte": 100,
    }
    return [
        {"cta_cte_id": movement_id, **account, **movement}
        for movement_id, movement in enumerate(movements, start=1)
    ]


def test_installment_zero_applicability(spark):
    cases = [
        (15, 0, 50, 2, "S"),
        (10, 0, 50, 1, "N"),
        (10, 0, 0, 1, "S"),
        (10, 0, 0, 2, "N"),
        (10, 3, 50, 2, "S"),
        (None, 0, 50, 1, "N"),
        (10, None, 50, 2, "S"),
    ]
    movements = frame(
        spark,
        "concepto_obligacion int, numero_cuota int, diferencia int, cant_liquid int",
        cases,
    )
    assert list(map(tuple, due_dates.flag_applicable(movements).collect())) == cases


def test_balance_is_summed_across_years_and_due_dates_are_ranked_across_owners(
    spark, extract
):
    movements = ledger(
        {"numero_cuota": 0, "debitos": 80, "fecha_vencimiento": "2025-03-01"},
        {"numero_cuota": 0, "creditos": -80, "anio": 2024},
        {"numero_cuota": 1, "debitos": 5, "fecha_vencimiento": "2025-02-01", "cuit": 2},
        {"numero_cuota": 1},
        {"numero_cuota": 0, "debitos": 999, "concepto_cta_cte": 9999},
        {"numero_cuota": 0, "debitos": 999, "anio": 2020},
    )
    report = due_dates.ledger_due_consistency(spark, extract(ledger=movements))
    assert [row[-5:] for row in collect_sorted(report)] == [
        ("C0", 0, 2, 2, "N"),
        ("C0", 0, 1, 1, "S"),
        ("RC", 5, 2, 1, "S"),
        ("RC", 0, 2, 3, "S"),
    ]


@pytest.mark.parametrize(
    "second_payment, rest",
    [
        (-40, [(1, None, 40), (1, 4, 40)]),
        (-80, [(1, 4, 80)]),
        (-90, [(None, 4, 10), (1, 4, 80)]),
    ],
    ids=["underpaid", "settled", "overpaid"],
)
def test_payments_are_allocated_in_due_date_order(spark, extract, second_payment, rest):
    movements = ledger(
        {"debitos": 100},
        {"debitos": 50, "fecha_vencimiento": "2025-01-01"},
        {"creditos": -70, "fecha_movimiento": "2024-01-01"},
        {"creditos": second_payment},
    )
    allocation = statements.payment_allocation(spark, extract(ledger=movements))
    assert set(collect_sorted(allocation, "debit_id", "credit_id", "amount")) == {
        (2, 3, 50),
        (1, 3, 20),
        *rest,
    }


def test_interest_accrues_on_outstanding_balance(spark, extract):
    movements = ledger(
        {
            "debitos": 1000,
            "fecha_movimiento": "2025-01-01",
            "fecha_vencimiento": "2025-01-10",
        },
        {"creditos": -600, "fecha_movimiento": "2025-01-16T18:00"},
        {"creditos": -400, "fecha_movimiento": "2025-01-21"},
    )
    accrued = debts.overdue_interest(
        spark, extract(ledger=movements), last_day=date(2025, 1, 20)
    )
    assert collect_sorted(accrued) == [(3, date(2025, 1, 10), 10, Decimal("7.00"), 400)]


def test_audit_sample_intervals_include_upper_bound(spark, extract):
    movements = ledger(*({"debitos": amount} for amount in (25, 10, 65)))
    sample = audits.ledger_audit_sample(spark, extract(ledger=movements), points=2)
    assert collect_sorted(sample, "cta_cte_id", "hits") == [(1, 1), (3, 1)]


def test_audit_sample_matches_sql_with_sparse_ids(spark, awkward_dir, extract):
    movements = [
        {**row, "cta_cte_id": row["cta_cte_id"] ** 3}
        for row in read_rows(awkward_dir, "ledger")
    ]
    data_dir = extract(ledger=movements)
    assert_matches_sql(
        audits.ledger_audit_sample(spark, data_dir), LEDGER_AUDIT_SAMPLE, data_dir
    )


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_dir, large_dir):
    exact_counts_sql = f"""
        SELECT ['tax_year', 'tax', NULL, 'all'][grouping(impuesto, anio) + 1], impuesto, anio,
               count(*), count(DISTINCT cuit), count(DISTINCT clave_imponible)
        FROM ({SCAN_MOVEMENTS}) GROUP BY ROLLUP (impuesto, anio)"""
    for data_dir in (awkward_dir, large_dir):
        expected = {
            row[:4]: pytest.approx(row[4:], rel=0.05)
            for row in connect(data_dir).sql(exact_counts_sql).fetchall()
        }
        assert {
            row[:4]: row[4:]
            for row in activity.approx_active_taxpayers(spark, data_dir).collect()
        } == expected
