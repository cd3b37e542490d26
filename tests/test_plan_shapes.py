"""Check that physical plans avoid Python UDFs and Cartesian or nested-loop joins, prune scans, and limit shuffles."""

import inspect
import re

import pytest

from erario.catalog import discover_jobs
from erario.operators.ordered import MIN_SLICE_ROWS_CONF_KEY
from erario.plans.ledger.listings import store_ledger_by_year
from tests.support.plans import physical_plan

JOBS = discover_jobs()
SELF_CONTAINED_JOBS = [
    name
    for name, job in JOBS.items()
    if "database" not in inspect.signature(job).parameters
]


@pytest.mark.parametrize("name", SELF_CONTAINED_JOBS)
def test_job_avoids_python_udfs_and_cross_joins_and_handles_empty_input(
    spark, empty_dir, written_plans, name
):
    result = JOBS[name](spark, empty_dir)
    for plan in (*written_plans, physical_plan(result)):
        assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert result.collect() == []


@pytest.mark.parametrize(
    "name", ["account_statements", "taxpayer_concentration", "decumulation_worklist"]
)
def test_windows_over_large_groups_are_partitioned_by_slice(
    spark, settings, sample_dir, written_plans, name
):
    settings({MIN_SLICE_ROWS_CONF_KEY: "5"})
    plan = physical_plan(JOBS[name](spark, sample_dir))
    assert re.search(r"hashpartitioning\(.*_slice#\d+, _spread", plan)
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop", "".join([*written_plans, plan])
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(JOBS["ledger_last_due_dates"](spark, sample_dir))
    assert (
        "GreaterThan(anio,2020)" in plan
        and "Not(In(concepto_cta_cte, [9998,9999]))" in plan
    )
    assert "debitos" not in plan and "razon_social" not in plan


def test_tiebreakers_skip_columns_after_last_selected_column(spark, sample_dir):
    plan = physical_plan(JOBS["return_tax_changes"](spark, sample_dir))
    assert "impuesto_determinado" in plan and "saldo_favor" not in plan


def test_stored_ledger_scan_prunes_year_partitions(spark, extract):
    data_dir = extract(
        ledger=[{"cta_cte_id": year, "anio": year} for year in (2019, 2025)]
    )
    store_ledger_by_year(spark, data_dir, store_dir=data_dir)
    plan = physical_plan(JOBS["ledger_due_consistency"](spark, f"stored:{data_dir}"))
    assert re.search(r"PartitionFilters: .*anio#\d+ > 2020", plan)


def test_superseded_versions_are_dropped_before_the_shuffle(spark, sample_dir):
    plan = physical_plan(JOBS["filing_variations"](spark, sample_dir), "simple")
    assert plan.count("Exchange") == 2
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_table_is_broadcast_only_below_threshold(spark, settings, sample_dir):
    job = JOBS["calendar_with_descriptions"]
    assert "BroadcastHashJoin" in physical_plan(job(spark, sample_dir))
    settings({"spark.sql.autoBroadcastJoinThreshold": "10"})
    assert "Broadcast" not in physical_plan(job(spark, sample_dir))
