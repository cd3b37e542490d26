"""Test submission, header and line reports against expected rows calculated by hand from each report's requirements."""

from datetime import datetime

from erario.plans.conversion import listings
from erario.plans.conversion import reports as conversion
from erario.plans.loading import reports as loading
from erario.plans.returns import (
    amendments,
    apportionment,
    compliance,
    credits,
    maintenance,
    revenue,
    variations,
)
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.returns import amounts, cover, header, line, record, submission

READY_SUBMISSIONS = [submission(status="S")]


def header_with_tax(period, amendment, filed_at, tax, cuit=1, **changes):
    return header(
        period, amendment, filed_at, cuit, impuesto_determinado=tax, **changes
    )


def test_pending_submissions(spark, extract):
    records = [
        cover(1),
        cover(1, cuit=2),
        cover(2, cuit=None),
        cover(3),
        cover(4, formulario=None),
        cover(5),
    ]
    data_dir = extract(
        submissions=[
            submission(1),
            submission(2, "X"),
            submission(3, "C"),
            submission(4),
            submission(5),
        ],
        submission_records=[*records, *(amounts(txn_id) for txn_id in (1, 1, 2, 3, 4))],
        filings=[header("202503")] * 2,
    )
    pending_df = loading.pending_submissions(spark, data_dir)
    expected = [(1, 2, "202503", False, True), (2, None, "202503", True, False)]
    assert (
        collect_sorted(
            pending_df,
            "transaccion_afip",
            "cuit",
            "anticipo",
            "retry",
            "already_loaded",
        )
        == expected
    )


def test_load_reconciliation(spark, extract):
    data_dir = extract(
        submissions=[
            submission(txn_id, status)
            for txn_id, status in enumerate(["C", "S", "C", None, "s", "X"])
        ],
        filings=[
            header("202503", transaccion_afip=txn_id)
            for txn_id in (0, 1, 1, 3, 4, 4, 9, None)
        ],
    )
    assert collect_sorted(loading.load_reconciliation(spark, data_dir)) == [
        (1, "S", 2, "several_headers"),
        (2, "C", 0, "header_missing"),
        (3, None, 1, "status_behind"),
        (4, "s", 2, "status_behind"),
        (9, None, 1, "unknown_transaction"),
    ]


def test_load_latency(spark, extract):
    processed = [
        ("C", "2025-04-11"),
        ("S", "2025-04-11"),
        ("C", "2025-04-17"),
        ("C", None),
        ("X", "2025-12-01"),
    ]
    rows = [
        submission(txn_id, status, fecha_proceso_analitic=day)
        for txn_id, (status, day) in enumerate(processed)
    ]
    latency_df = loading.load_latency(
        spark,
        extract(submissions=[*rows, submission(8), submission(9, fecha_registro=None)]),
    )
    assert collect_sorted(latency_df) == [
        (None, 0, 0, 1, None, None),
        ("202504", 4, 1, 1, 3.0, 7),
    ]


def test_jurisdiction_tax_shares(spark, extract):
    # The unparseable amount is synthetic test data.
    latest_amounts = [amounts(2), amounts(2), amounts(2, impuesto_determinado="?")]
    null_jurisdiction = amounts(2, jurisdiccion=None, impuesto_determinado="60")
    records = [
        cover(1),
        amounts(1, impuesto_determinado="999"),
        cover(2),
        *latest_amounts,
        null_jurisdiction,
    ]
    data_dir = extract(
        submissions=[submission(1), submission(2)], submission_records=records
    )
    shares_df = loading.jurisdiction_tax_shares(spark, data_dir)
    assert collect_sorted(shares_df) == [
        ("202503", None, 1, 60, 0, 0.75),
        ("202503", 905, 1, 20, 1, 0.25),
    ]


def test_decumulation_worklist_does_not_materialize_line_header_fanout(
    spark, extract, monkeypatch
):
    february = [
        header("202502", 0, "2025-03-10"),
        header("202502", 1, "2025-04-10"),
        header("202502", 2, "2025-04-11"),
    ]
    march = [line("202503", base=1)] * 4
    data_dir = extract(
        filings=[*february, *[header("202503", 0, "2025-04-10")] * 3],
        filing_lines=[
            *march,
            line("202503", base=1, anticipo=None),
            line("202502", base=1),
            line("202504", base=1),
        ],
        submissions=READY_SUBMISSIONS,
    )
    materialized = []
    materialize = conversion.materialize
    monkeypatch.setattr(
        conversion,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    rows = collect_sorted(
        conversion.decumulation_worklist(spark, data_dir),
        "work_order",
        "anticipo",
        "prior_amendment",
    )
    assert rows == [
        *[(1, None, None)] * 3,
        *[(2, "202503", 1)] * 12,
        (3, "202502", None),
    ]
    assert {df.count() for df in materialized} == {3}


def test_conversion_routes_and_backlog(spark, extract):
    headers = [
        *map(header, ("202501", "202502", "202503")),
        header("202504", transaccion_afip=2),
    ]
    lines = [line(f"20250{month}", base=month) for month in (2, 3, 3, 4, 5, 6)]
    data_dir = extract(
        filings=[*headers, header("202505", cm04="N")],
        filing_lines=[
            *lines,
            *[line("202501", base=1, actividad=11)] * 2,
            line("202502", base=None, anticipo=None),
        ],
        submissions=READY_SUBMISSIONS,
    )
    routes = collect_sorted(
        listings.conversion_routes(spark, data_dir), "anticipo", "route"
    )
    assert routes == [("202501", "mark"), ("202501", "mark"), ("202502", "subtract")]
    assert collect_sorted(
        conversion.conversion_backlog(spark, data_dir),
        "obstacle",
        "lines",
        "declared_tax",
    ) == [
        ("no_header", 1, 6),
        ("none", 3, 4),
        ("null_key", 1, 0),
        ("repeated_line", 2, 6),
        ("submission_not_ready", 1, 4),
    ]


def test_monthly_close_variations(spark, extract):
    declared = [
        ("202501", 100),
        ("202502", 250),
        ("202503", 400),
        ("202503", 300),
        ("202504", None),
    ]
    data_dir = extract(
        filings=[header(period) for period, _ in declared],
        filing_lines=[line(period, base=base) for period, base in declared],
        submissions=READY_SUBMISSIONS,
    )
    actual = collect_sorted(
        conversion.monthly_close_variations(spark, data_dir),
        "procesado_art8",
        "impuesto",
        "impuesto_delta",
    )
    assert actual == [
        ("N", None, None),
        ("N", 400, 250),
        ("S", 100, None),
        ("S", 150, 50),
    ]


def test_cumulative_base_variations(spark, extract):
    bases = [
        ("202412", 900),
        ("202501", 100),
        ("202502", 70),
        ("202502", 90),
        ("202503", None),
        *[("202504", 5)] * 2,
    ]
    data_dir = extract(
        filing_lines=[
            line(period, base=1, base_imponible_art8=base) for period, base in bases
        ]
    )
    assert [
        row[5:]
        for row in collect_sorted(
            variations.cumulative_base_variations(spark, data_dir)
        )
    ] == [
        ("202412", 900, None, None, False),
        ("202501", 100, 900, "202412", False),
        ("202502", 90, 100, "202501", True),
        ("202504", 5, None, "202503", False),
    ]


def test_returns_as_of_date(spark, extract):
    versions = [
        (1, "2024-11-01"),
        (1, "2024-11-05"),
        (0, "2024-12-01"),
        (2, "2025-01-02"),
        (3, None),
    ]
    lines = [
        *[line("202410", 1, base=10)] * 2,
        line("202410", 1, base=None, base_imponible_art8=5),
        line("202410", base=99),
    ]
    headers = [
        *(header("202410", *version) for version in versions),
        header("202411", 0, "2025-01-01"),
    ]
    assert collect_sorted(
        amendments.returns_as_of_date(
            spark, extract(filings=headers, filing_lines=lines)
        )
    ) == [
        (1, 2024, 10, 1, datetime(2024, 11, 1), 3, 25, 20),
        (1, 2024, 11, 0, datetime(2025, 1, 1), 0, None, None),
    ]


def test_amendment_impact(spark, extract):
    january = [
        (0, "2025-02-20T01:00", 100),
        (2, "2025-02-18T23:00", 70),
        (2, "2025-02-18T23:00", 60),
        (None, None, 1),
    ]
    others = [
        header_with_tax("202502", 0, None, None),
        header_with_tax("202502", 1, "2025-03-01", 5),
        *[header_with_tax("202503", 0, None, 1)] * 2,
    ]
    data_dir = extract(
        filings=[*(header_with_tax("202501", *version) for version in january), *others]
    )
    assert collect_sorted(amendments.amendment_impact(spark, data_dir)) == [
        (1, "202501", 2, 0, 2, 100, 70, -30, -2),
        (1, "202502", 2, 0, 1, None, 5, None, None),
    ]


def test_amendment_line_changes(spark, extract):
    declared = [
        (0, 1, 10),
        (0, 2, 20),
        (0, None, 30),
        (2, 1, 5),
        (2, 1, 5),
        (2, None, None),
        (2, 3, 7),
        (None, 4, 1),
    ]
    data_dir = extract(
        filing_lines=[
            line("202501", amendment, base=base, actividad=code)
            for amendment, code, base in declared
        ]
    )
    changes_df = amendments.amendment_line_changes(spark, data_dir)
    assert collect_sorted(
        changes_df, "actividad", "previous_amendment", "change", "old_base", "new_tax"
    ) == [
        (None, 0, "changed", 30, 0),
        (2, 0, "removed", 20, None),
        (3, 0, "added", None, 7),
    ]


def test_declared_tax_vintages(spark, extract):
    versions = [
        (0, "2024-02-29T23:59", 100),
        (1, "2024-04-01", 70),
        (1, "2024-04-01", 80),
        (2, None, 1),
    ]
    headers = [
        *(header_with_tax("202401", *version) for version in versions),
        *[header_with_tax("202401", 0, "2024-03-01", None, 2)] * 2,
    ]
    vintages = collect_sorted(
        amendments.declared_tax_vintages(spark, extract(filings=headers))
    )
    assert [row[1:] for row in vintages] == [
        (1, 1, 0, 100),
        (2, 2, 0, 100),
        *((age, 2, 1, 80) for age in range(3, 13)),
    ]


def test_filing_compliance(spark, extract):
    entries = [(8, 1, "2025-02-15"), (9, 1, "2025-02-15"), (8, 2, "2025-03-15")]
    entries += [(8, 3, "2025-04-15"), (8, 3, None), (9, 4, None)]
    defaults = {"impuesto": 35, "concepto_obligacion": 15, "anio": 2025}
    versions = [
        ("202501", 0, "2025-02-15T23:00"),
        ("202502", 0, "2025-03-30"),
        ("202502", 1, "2025-03-17"),
        ("202503",),
    ]
    data_dir = extract(
        due_calendar=[
            defaults
            | dict(
                zip(("contribuyente", "numero_cuota", "fecha_primer_vencimiento"), row)
            )
            for row in entries
        ],
        persons=[{"sujeto_id": person_id, "cuit": 1} for person_id in (8, 9)],
        filings=[header(*version) for version in versions],
    )
    expected = [
        (1, 0, "on_time"),
        (2, 2, "late"),
        (3, None, "unknown"),
        (4, None, "missing"),
    ]
    assert (
        collect_sorted(
            compliance.filing_compliance(spark, data_dir),
            "numero_cuota",
            "days_late",
            "status",
        )
        == expected
    )


def test_credit_carry_check(spark, extract):
    versions = [
        (0, "2025-01-10", 90),
        (1, "2025-02-10", 30),
        (1, "2025-02-10", 40),
        (2, "2025-02-11", 500),
    ]
    headers = [
        *(
            header("202412", amendment, day, diferencia_favor_contri=credit)
            for amendment, day, credit in versions
        ),
        *[header("202501", 0, "2025-02-10", saldo_favor=50, diferencia_favor_contri=9)]
        * 2,
        header("202502", 0, None, saldo_favor=9),
        header("202503", saldo_favor=None),
    ]
    result_df = credits.credit_carry_check(spark, extract(filings=headers))
    assert collect_sorted(result_df) == [
        (1, "202501", 0, 1, 50, 40, 10),
        (1, "202502", 0, None, 9, 0, 9),
    ]


def test_sector_revenue_rollup(spark, extract):
    declared = [
        (1, 71, 100, 5),
        (1, 71, 100, 5),
        (1, 71, 90, 9),
        (2, 71, 100, 15),
        (None, None, None, 4),
    ]
    lines = [
        line(
            "202501",
            cuit=cuit,
            base=base,
            impuesto=tax,
            cod_grupo=7,
            cod_subgrupo=subsector,
        )
        for cuit, subsector, base, tax in declared
    ]
    metrics = (2, 200, 24, 0.12)
    subsectors = [
        ("subsector", 2025, 7, None, 0, 0, 4, None),
        ("subsector", 2025, 7, 71, 2, 200, 20, 0.1),
    ]
    totals = [
        ("all", None, None, None, *metrics),
        ("year", 2025, None, None, *metrics),
        ("sector", 2025, 7, None, *metrics),
    ]
    assert_same_rows(
        revenue.sector_revenue_rollup(spark, extract(filing_lines=lines)).collect(),
        subsectors + totals,
    )


def test_taxpayer_concentration(spark, extract):
    taxes = [
        (1, "202501", 20),
        (1, "202501", 20),
        (1, "202502", 30),
        (2, "202501", 20),
        (3, "202501", 20),
    ]
    others = [
        (4, "202501", 10),
        (5, "202501", None),
        (None, "202501", 99),
        (4, "202513", 99),
    ]
    data_dir = extract(
        filings=[
            header_with_tax(period, 0, None, tax, cuit)
            for cuit, period, tax in taxes + others
        ]
    )
    expected = [
        (2025, 1, 50, 1, 0.5),
        (2025, 2, 20, 2, 0.9),
        (2025, 3, 20, 2, 0.9),
        (2025, 4, 10, 4, 1.0),
    ]
    assert_same_rows(
        revenue.taxpayer_concentration(spark, data_dir).collect(), expected
    )


def test_base_apportionment(spark, extract):
    headers = [
        header(f"20250{month}", base_imponible_pais=100)
        for month in (1, 1, 2, 3, 4, 5, 6)
    ]
    bases = [(1, 20), (1, 20), (2, 10), (3, 150), (4, 30), (5, None), (6, 50)]
    data_dir = extract(
        filings=[*headers, header("202506", 1, base_imponible_pais=0)],
        filing_lines=[line(f"20250{month}", base=base) for month, base in bases],
    )
    shares = collect_sorted(
        apportionment.base_apportionment(spark, data_dir),
        "numero_cuota",
        "share",
        "months",
        "usual_share",
    )
    assert_same_rows(
        shares,
        [
            (month, share, 4, 0.3)
            for month, share in ((1, 0.4), (2, 0.1), (3, 1.5), (4, 0.3))
        ],
    )


def test_complete_partial_headers(spark, extract, store_dir):
    totals = [
        record(6, txn_id, base_imponible_total="7", impuesto_total="1")
        for txn_id in (1, 1, 2)
    ]
    data_dir = extract(
        filings=[
            header("202503", transaccion_afip=txn_id, cm04=None, impuesto_pais=5)
            for txn_id in (1, 1, 2, 3, None)
        ],
        submission_records=[
            *totals,
            record(2, 1, articulo8=0),
            record(2, 2),
            record(2, 2),
            record(2, None),
        ],
    )
    filled = [(1, 14, 5, "N", "filled")] * 2
    failed = [(2, None, 5, None, "failed")]
    for expected in (filled + failed, failed):
        result_df = maintenance.complete_partial_headers(
            spark, data_dir, store_dir=store_dir
        )
        assert [row[3:] for row in collect_sorted(result_df)] == expected
