import math
from datetime import datetime

from erario.plans.returns import (
    amendments,
    compliance,
    credits,
    maintenance,
    revenue,
    variations,
)
from erario.plans.returns.sql import CURRENT_LINES, HEADER_DUE_DATE_SUBQUERY
from erario.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, connect, collect_sorted
from tests.support.returns import header, line


def test_filing_variations_use_latest_version_of_previous_filed_period(spark, extract):
    bases = [
        ("202412", 0, 100),
        ("202412", None, 999),
        ("202412", 1, 120),
        ("202503", 0, 150),
    ]
    data_dir = extract(
        filing_lines=[
            line(period, amendment, base=base) for period, amendment, base in bases
        ]
    )
    variations_df = variations.filing_variations(spark, data_dir)
    assert collect_sorted(
        variations_df, "anticipo", *variations.comparison_columns("base_imponible")
    ) == [
        ("202412", 120, None, None),
        ("202503", 150, 120, 30),
    ]


def test_largest_tax_drops_include_ties_at_cutoff(spark, extract):
    drops = {1: 50, 2: 30, 3: 30, 4: 10}
    lines = [
        line(p, base=b, cuit=cuit)
        for cuit, drop in drops.items()
        for p, b in (("202501", drop), ("202502", 0))
    ]
    result_df = variations.largest_tax_drops(spark, extract(filing_lines=lines), top=2)
    assert collect_sorted(result_df, "cuit", "drop_rank") == [(1, 1), (2, 2), (3, 2)]


def test_out_of_order_amendment_never_becomes_current(spark, extract):
    versions = [(0, "2025-04-01"), (3, "2025-05-01"), (1, "2025-06-01")]
    data_dir = extract(filings=[header("202503", *version) for version in versions])
    april = datetime(2025, 4, 1)
    may = datetime(2025, 5, 1)
    history_df = amendments.filing_version_history(spark, data_dir)
    assert collect_sorted(
        history_df, "numero_rectificativa", "valid_from", "valid_to"
    ) == [(0, april, may), (3, may, None)]
    assert collect_sorted(
        amendments.amendment_sequence_audit(spark, data_dir), "missing", "out_of_order"
    ) == [(1, 1)]


def test_non_filing_spell_spans_year_end_and_ends_at_filed_or_not_due_month(
    spark, extract
):
    due_periods = [(2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 3), (2025, 5)]
    defaults = {"contribuyente": 8, "impuesto": 35, "concepto_obligacion": 15}
    data_dir = extract(
        due_calendar=[
            {**defaults, "anio": year, "numero_cuota": month}
            for year, month in due_periods
        ],
        persons=[{"sujeto_id": 8, "cuit": 1}],
        filings=[header("202502")],
    )
    assert collect_sorted(compliance.non_filing_spells(spark, data_dir)) == [
        (1, 202411, 202501, 3, False),
        (1, 202503, 202503, 1, False),
        (1, 202505, 202505, 1, True),
    ]


def test_credit_balance_is_applied_before_tax_is_payable(spark, extract):
    net_tax = {"202501": 20, "202502": -100, "202503": 30, "202505": 90}
    data_dir = extract(
        filings=[
            header(period, diferencia_favor_fisco=net)
            for period, net in net_tax.items()
        ]
    )
    balances = [
        row[3:] for row in collect_sorted(credits.credit_roll_forward(spark, data_dir))
    ]
    assert balances == [(0, 20, 0), (0, 0, 100), (100, 0, 70), (70, 20, 0)]


def test_approx_quantiles_are_declared_bases_within_rank_tolerance(
    spark, awkward_dir, large_dir
):
    sorted_bases_sql = f"""SELECT anio, cod_grupo, list_sort(list(base_imponible)) FROM ({CURRENT_LINES})
                WHERE base_imponible IS NOT NULL GROUP BY ALL"""
    for data_dir in (awkward_dir, large_dir):
        bases = {
            (year, sector): values
            for year, sector, values in connect(data_dir)
            .sql(sorted_bases_sql)
            .fetchall()
        }
        for year, sector, count, *estimates in revenue.approx_sector_quantiles(
            spark, data_dir
        ).collect():
            values = bases.pop((year, sector))
            assert count == len(values)
            for estimate, quantile in zip(estimates, revenue.QUANTILES.values()):
                min_rank = math.floor((quantile - 0.005) * count)
                max_rank = math.ceil((quantile + 0.005) * count)
                assert estimate in values[max(min_rank - 1, 0) : max_rank]
        assert not bases


def test_repairs_update_only_target_columns_and_are_idempotent(
    spark, awkward_dir, store_dir
):
    for _ in range(2):
        flags_df = maintenance.repair_latest_flags(
            spark, awkward_dir, store_dir=store_dir
        )
        due_dates_df = maintenance.backfill_due_dates(
            spark, awkward_dir, store_dir=store_dir
        )
    assert (
        due_dates_df.isEmpty()
        and flags_df.filter("NOT old_flag <=> new_flag").isEmpty()
    )
    expected_sql = f"""
        SELECT * REPLACE (
            if(tipo_contri = 'Convenio', {HEADER_DUE_DATE_SUBQUERY}, fecha_vencimiento) AS fecha_vencimiento,
            if(tipo_contri = 'Convenio' AND cuit IS NOT NULL AND anticipo IS NOT NULL,
               if(numero_rectificativa = max(numero_rectificativa) OVER (PARTITION BY cuit, anticipo), 'S', 'N'),
               ultima_presentacion) AS ultima_presentacion)
        FROM filings f"""
    assert_matches_sql(
        Warehouse(spark, awkward_dir, store_dir).filings.read(),
        expected_sql,
        awkward_dir,
    )


def test_upsert_skips_unchanged_year_partitions_and_is_idempotent(
    spark, extract, store_dir
):
    existing = [
        header("202301", 0, "2023-02-01"),
        header("202401", 1, "2024-02-01"),
        header("202402", 0, None),
    ]
    incoming = [header("202401", 0), header("202402", 1), header("202501", 0)]
    data_dir = extract(filings=existing + incoming)
    first_run_df = maintenance.upsert_current_returns(
        spark, data_dir, store_dir=store_dir
    )
    assert collect_sorted(
        first_run_df, "anticipo", "numero_rectificativa", "action"
    ) == [
        ("202301", 0, "kept"),
        ("202401", 1, "kept"),
        ("202402", 1, "updated"),
        ("202501", 0, "inserted"),
    ]
    table = Warehouse(spark, data_dir, store_dir).table("current_returns")
    folders = table.current_folders()
    assert len({folder.rpartition("/")[0] for folder in folders}) == 2

    second_run_df = maintenance.upsert_current_returns(
        spark, data_dir, store_dir=store_dir
    )
    assert collect_sorted(second_run_df) == [
        (*row[:-1], "kept") for row in collect_sorted(first_run_df)
    ]
    assert sorted(table.current_folders()) == sorted(folders)
