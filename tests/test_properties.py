"""Test invariants that the main jobs must satisfy for any input."""

import random
from collections import Counter
from datetime import date

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from erario.catalog import discover_jobs
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, get_reference_sql
from tests.support.tables import write_table

JOBS = discover_jobs()
few_examples = hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.mark.parametrize(
    "name",
    [
        "filing_variations",
        "payment_plan_postings",
        "freight_kpis",
        "ledger_due_consistency",
    ],
)
def test_result_is_independent_of_row_order_partitioning_and_join_strategy(
    spark, settings, extract, tmp_path, name
):
    settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.ansi.enabled": "false",
        }
    )
    tables = generate_edge_case_tables(seed=2)
    for table, rows in tables.items():
        shuffled = random.Random(0).sample(rows, len(rows))
        for part in range(4):
            write_table(
                tmp_path / f"{table}.parquet/{part}.parquet", table, shuffled[part::4]
            )
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path)),
        get_reference_sql(JOBS[name]),
        extract(**tables),
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(-20, 20)), min_size=40, max_size=80
    )
)
def test_allocations_sum_to_movement_amount(spark, extract, movements):
    ledger = [
        {
            "cta_cte_id": movement_id,
            "clave_imponible": account,
            "debitos": amount,
            "concepto_cta_cte": 100,
        }
        for movement_id, (account, amount) in enumerate(movements)
    ]
    allocated = Counter()
    for _, debit_id, credit_id, amount in JOBS["payment_allocation"](
        spark, extract(ledger=ledger)
    ).collect():
        allocated[debit_id] += amount
        allocated[credit_id] -= amount
    assert [allocated[movement_id] for movement_id in range(len(movements))] == [
        amount for _, amount in movements
    ]
