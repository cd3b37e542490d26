from datetime import date, datetime

import pytest

from erario.plans.payment_plans import history, networks, postings
from erario.plans.payment_plans.sql import LEDGER_WITH_PLAN_CREDITS
from erario.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, collect_sorted

CREATED_AT = datetime(2023, 1, 5)
PLAN_HEADER = {
    "plan_facilidad": 1,
    "registro": "cabecera",
    "fecha_generacion": CREATED_AT,
}


def snapshot(cutoff, amount=10, **overrides):
    item = {"plan_facilidad": 1, "anio": 2023, "numero_cuota": 3, "impuesto": 11}
    return {
        **item,
        "fecha_corte": cutoff,
        "importe_plan_facilidad": amount,
        **overrides,
    }


def plan_member(cuit, plan=1):
    return {"plan_facilidad": plan, "registro": "detalle", "cuit": cuit}


@pytest.mark.parametrize(
    "more_snapshots, records, expected",
    [
        ([], [PLAN_HEADER, plan_member(5), plan_member(5)], [(20, 5, CREATED_AT)]),
        ([snapshot(None, 30)], [plan_member(5)], [(30, 5, None)]),
        (
            [],
            [PLAN_HEADER, plan_member(5), plan_member(6)],
            [(20, 5, CREATED_AT), (20, 6, CREATED_AT)],
        ),
        ([], [PLAN_HEADER], [(20, None, None)]),
    ],
    ids=["newest wins", "undated wins", "each owner in full", "no member, no date"],
)
def test_credits_each_owner_with_latest_snapshot_amount(
    spark, extract, more_snapshots, records, expected
):
    snapshots = [
        snapshot("2023-01-31", 10),
        snapshot("2023-02-28", 20),
        *more_snapshots,
    ]
    credits = postings.payment_plan_postings(
        spark, extract(plan_snapshots=snapshots, plan_records=records)
    )
    assert collect_sorted(credits, "creditos", "cuit", "fecha_movimiento") == expected


def test_installment_above_99_is_posted_with_null_period_and_reported(
    spark, extract, store_dir
):
    data_dir = extract(
        plan_snapshots=[snapshot(None), snapshot(None, numero_cuota=100)]
    )
    credits = postings.payment_plan_postings(spark, data_dir, store_dir=store_dir)
    assert collect_sorted(credits, "numero_cuota", "periodo") == [
        (3, 202303),
        (100, None),
    ]
    reported = (
        Warehouse(spark, data_dir, store_dir).table("unprintable_installments").read()
    )
    assert collect_sorted(reported, "numero_cuota") == [(100,)]


def test_posting_is_idempotent(spark, awkward_dir, store_dir):
    for _ in range(2):
        postings.post_plans_to_ledger(spark, awkward_dir, store_dir=store_dir)
    posted_ledger = Warehouse(spark, awkward_dir, store_dir).table("posted_ledger")
    assert_matches_sql(
        posted_ledger.read().drop(*postings.ITEM_COLUMNS.values()),
        LEDGER_WITH_PLAN_CREDITS,
        awkward_dir,
    )


def test_incremental_run_posts_new_plans_and_skips_new_snapshots_of_posted_plans(
    spark, extract, store_dir
):
    january = [snapshot("2023-01-31", 10)]
    february = [
        *january,
        snapshot("2023-02-28", 8),
        snapshot("2023-02-28", 500, plan_facilidad=2),
    ]
    debits = [
        {
            "cta_cte_id": movement_id,
            "anio": 2023,
            "concepto_cta_cte": 100,
            "debitos": 300,
        }
        for movement_id in (1, 2)
    ]
    for snapshots, ledger in ((january, debits[:1]), (february, debits)):
        data_dir = extract(plan_snapshots=snapshots, ledger=ledger)
        balances = postings.post_plans_to_ledger(spark, data_dir, store_dir=store_dir)
    assert [row[3:] for row in collect_sorted(balances)] == [(2, 600, 2, -510, 90)]


def test_portfolio_forward_fills_amounts_across_snapshot_months(spark, extract):
    snapshots = [snapshot("2023-01-31", 10), snapshot("2023-04-30", 7, impuesto=22)]
    portfolio = history.plan_portfolio_by_month(
        spark, extract(plan_snapshots=snapshots)
    )
    january = date(2023, 1, 1)
    april = date(2023, 4, 1)
    assert collect_sorted(portfolio, "month", "impuesto", "amount") == [
        (january, 11, 10),
        (april, 11, 10),
        (april, 22, 7),
    ]


def test_plan_owners_are_grouped_transitively(spark, extract):
    records = [
        plan_member(cuit, plan)
        for plan, owners in enumerate([(3, 2), (2, 9), (9,), (4,)])
        for cuit in owners
    ]
    groups = networks.plan_owner_groups(spark, extract(plan_records=records))
    assert collect_sorted(groups) == [
        (2, 2, 3, 3),
        (3, 2, 3, 3),
        (4, 4, 1, 1),
        (9, 2, 3, 3),
    ]


def test_refinancing_chain_includes_plans_sharing_no_obligation_with_root(
    spark, extract
):
    plan_obligations = [
        (3, "2021-01-31", 70),
        (2, "2022-01-31", 70),
        (2, "2022-01-31", 71),
        (1, None, 71),
    ]
    snapshots = [
        snapshot(cutoff, plan_facilidad=plan, numero_obligacion_impuesto=obligation)
        for plan, cutoff, obligation in plan_obligations
    ]
    chains = networks.plan_refinancing_chains(spark, extract(plan_snapshots=snapshots))
    assert collect_sorted(chains) == [(1, 2, 3, 2), (2, 3, 3, 1), (3, None, 3, 0)]


@pytest.mark.parametrize(
    "changes, records, expected",
    [
        ({"numero_obligacion_impuesto": 2}, [], (2, -510)),
        ({"numero_rectificativa": 1}, [], (2, -510)),
        ({}, [{**PLAN_HEADER, "fecha_generacion": "2023-02-01"}], (2, -510)),
        ({}, [plan_member(6)], (2, -510)),
        ({"clave_imponible": 9}, [], (1, -10)),
    ],
    ids=["obligation", "amendment", "creation date", "owner", "only a snapshot"],
)
def test_additions_to_posted_plan_are_posted_once(
    spark, extract, store_dir, changes, records, expected
):
    initial_rows = {
        "plan_snapshots": [snapshot("2023-01-31", 10)],
        "plan_records": [PLAN_HEADER, plan_member(5)],
    }
    new_rows = {
        "plan_snapshots": [snapshot("2023-02-28", 500, **changes)],
        "plan_records": records,
    }
    updated_dir = extract(
        **{
            table_name: initial_rows[table_name] + new_rows[table_name]
            for table_name in initial_rows
        }
    )
    for data_dir in (extract(**initial_rows), updated_dir, updated_dir):
        balances = postings.post_plans_to_ledger(spark, data_dir, store_dir=store_dir)
    assert tuple(balances.groupBy().sum("postings", "plan_credit").first()) == expected


def test_late_arriving_owner_replaces_credit_with_null_owner(spark, extract, store_dir):
    for records in ([], [PLAN_HEADER, plan_member(5)]):
        data_dir = extract(
            plan_snapshots=[snapshot("2023-01-31")], plan_records=records
        )
        balances = postings.post_plans_to_ledger(spark, data_dir, store_dir=store_dir)
    assert collect_sorted(balances, "cuit", "postings", "plan_credit") == [(5, 1, -10)]


def test_dated_snapshots_take_precedence_when_configured(spark, extract):
    data_dir = extract(plan_snapshots=[snapshot("2023-01-31", 10), snapshot(None, 30)])
    assert collect_sorted(
        postings.payment_plan_postings(spark, data_dir, undated_wins=False), "creditos"
    ) == [(10,)]
    assert collect_sorted(
        postings.post_plans_to_ledger(spark, data_dir, undated_wins=False),
        "plan_credit",
    ) == [(-10,)]
