from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from erario.plans.conversion.listings import unconverted_lines_in_order
from erario.plans.conversion.reports import restate_converted_lines
from erario.plans.conversion.rules import convert_lines
from erario.plans.conversion.sql import DECUMULATE_FILINGS
from erario.sources.scratch import materialize
from erario.sources.tables import scan_tables
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.returns import header, line, submission

MAX_MONEY = Decimal("9999999999999.99")
READY_SUBMISSIONS = [submission(status="S")]
INPUT_TABLES = ("filing_lines", "filings", "submissions")


@pytest.mark.parametrize(
    "march, other_lines, other_headers, expected",
    [
        ({}, [line("202502", base=9, base_imponible_art8=30)], [], (70, None)),
        ({}, [line("202502", base=130)], [], (-30, None)),
        ({}, [line("202502", base=None)], [], (None, None)),
        ({}, [line("202502", base=30)], [header("202502", 1, cm04="N")], (100, None)),
        ({}, [line("202502", base=30)], [header("202503")], (70, None)),
        ({"actividad": None}, [], [], (100, "null_key")),
        ({"anticipo": "202503 "}, [], [], (100, "bad_period")),
        ({}, [line("202503", base=1, numero_cuota=4)], [], (100, "repeated_line")),
        ({}, [], [header("202503", 0, None)], (100, "ambiguous_header")),
        ({}, [line("202502", base=30)] * 2, [], (100, "several_prior_lines")),
        ({}, [line("202502", base=-MAX_MONEY)], [], (100, "overflow")),
    ],
    ids=[
        "prior already converted",
        "negative result",
        "prior without amount",
        "activity dropped by the prior amendment",
        "repeated header",
        "null key",
        "bad period",
        "repeated line",
        "ambiguous header",
        "several prior lines",
        "overflow",
    ],
)
def test_convert_lines_returns_monthly_base_or_rejection_reason(
    spark, extract, march, other_lines, other_headers, expected
):
    data_dir = extract(
        filings=[header("202502"), header("202503"), *other_headers],
        filing_lines=[line("202503", base=100, **march), *other_lines],
        submissions=READY_SUBMISSIONS,
    )
    converted = convert_lines(*scan_tables(spark, data_dir, *INPUT_TABLES))
    assert collect_sorted(
        converted.filter("numero_cuota = 3"), "base_imponible", "reason"
    ) == [expected]


def test_incremental_conversion_matches_full_conversion(spark, awkward_dir):
    lines, filings, submissions = scan_tables(spark, awkward_dir, *INPUT_TABLES)
    for last_month in (1, 2, 11, 13):
        ready_filings = filings.withColumn(
            "cm04", F.when(F.col("numero_cuota") <= last_month, F.col("cm04"))
        )
        lines = materialize(
            convert_lines(lines, ready_filings, submissions).drop("reason")
        )
    assert_matches_sql(lines, DECUMULATE_FILINGS, awkward_dir)


def test_late_amendment_triggers_restatement_of_next_month(spark, extract):
    converted = line(
        "202503",
        base=150,
        base_imponible_art8=400,
        impuesto_art8=400,
        procesado_art8="S",
    )
    data_dir = extract(
        filings=[header("202502", 1)],
        filing_lines=[converted, line("202502", 1, base=260)],
    )
    assert collect_sorted(
        restate_converted_lines(spark, data_dir), "prior_amendment", "restated_base"
    ) == [(1, 140)]


def test_unconverted_lines_are_sorted_by_taxpayer_then_period_descending(
    spark, extract
):
    expected = [
        (1, None),
        (1, "202503"),
        (1, "202502"),
        (2, "202504"),
        (None, "202505"),
    ]
    lines = [
        {"cuit": cuit, "anticipo": period, "procesado_art8": "N"}
        for cuit, period in reversed(expected)
    ]
    assert [
        row[:2]
        for row in unconverted_lines_in_order(
            spark, extract(filing_lines=lines)
        ).collect()
    ] == expected
