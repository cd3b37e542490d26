from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erario.functions import logic, money, periods, text
from erario.schemas import MONEY
from tests.support.tables import frame


def evaluate(spark, schema, rows, *expressions):
    results = frame(spark, schema, rows).select(*expressions).collect()
    return [tuple(row) if len(expressions) > 1 else row[0] for row in results]


def assert_evaluates_to(spark, schema, cases, *expressions):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert dict(zip(cases, evaluate(spark, schema, rows, *expressions))) == cases


# The malformed strings in this file are synthetic test data.
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_and_validates_signed_amounts(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    blank, invalid = (None, False), (None, True)
    cases = {
        ("1", "12.50"): (Decimal("-12.50"), False),
        ("0", " 007.125 "): (Decimal("7.13"), False),
        ("1", "7.125 "): (Decimal("-7.13"), False),
        (None, "-3"): (Decimal("-3"), False),
        ("0", "999999999999999999.994"): (Decimal("999999999999999999.99"), False),
        ("0", "0" * 50 + "1." + "0" * 50 + "1"): (Decimal("1"), False),
        ("0", None): blank,
        ("0", "  "): blank,
        ("1", None): invalid,
        ("1", "-3"): invalid,
        ("1", " 3"): invalid,
        ("0", "999999999999999999.995"): invalid,
        ("0", "9" * 60): invalid,
        **{
            ("0", malformed): invalid
            for malformed in ("1e3", ".5", "5.", "+5", "1,5", "5\n", "\t5", "٣")
        },
    }
    amount = money.SignedAmount("sign", "magnitude")
    assert_evaluates_to(
        spark,
        "sign string, magnitude string",
        cases,
        amount.value(),
        amount.is_invalid(),
    )


def test_parse_number_accepts_only_ascii_digits(spark):
    cases = {
        "0058": (58, False),
        "": (None, False),
        None: (None, None),
        "9" * 25: (None, False),
        **{
            malformed: (None, True)
            for malformed in (" 58", "58\n", "-58", "5.8", "５８")
        },
    }
    assert_evaluates_to(
        spark,
        "value string",
        cases,
        text.parse_number("value"),
        text.has_non_digit("value"),
    )


def test_builds_and_normalizes_display_names(spark):
    cases = {
        ("Ñu  SA", "IO "): ("Ñu  SA IO ", "ñu sa io"),
        ("Ñu", None): ("Ñu ", "ñu"),
        (None, None): (" ", ""),
    }
    name = text.display_name()
    assert_evaluates_to(
        spark,
        "razon_social string, nombre string",
        cases,
        name,
        text.normalize_name(name),
    )


def test_period_functions(spark):
    cases = {
        "202503": (True, date(2025, 3, 1), False, 202502),
        "202501": (True, date(2025, 1, 1), True, 202500),
        "202513": (False, None, False, 202512),
        "000012": (False, None, False, 11),
        "2025": (False, None, True, 2024),
        "202503 ": (False, None, False, None),
        "": (False, None, True, None),
        None: (None, None, None, None),
    }
    functions = (
        periods.is_valid_period,
        periods.period_start,
        periods.opens_year,
        periods.previous_period,
    )
    assert_evaluates_to(
        spark, "period string", cases, *(function("period") for function in functions)
    )


def test_month_index_crosses_year_boundaries(spark):
    cases = {"202412": 202501, "202501": 202502, "000112": 201}
    assert_evaluates_to(
        spark,
        "period string",
        cases,
        periods.month_index_to_period(periods.period_to_month_index("period") + 1),
    )


def test_period_keys_and_installment_labels(spark):
    cases = {
        (2023, 3): (202303, "RC"),
        (2023, 0): (202300, "C0"),
        (2023, None): (2023, "RC"),
        (None, 3): (3, "RC"),
        (None, None): (None, "RC"),
        (2023, 100): (None, "RC"),
        (2023, -1): (None, "RC"),
    }
    assert_evaluates_to(
        spark,
        "year int, n int",
        cases,
        periods.build_period_key("year", "n"),
        periods.label_installment("n"),
    )


def test_timestamp_ntz_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Santiago"})
    dst_gap_time = datetime(2024, 9, 8, 0, 30)
    timestamp = periods.timestamp_ntz_literal(dst_gap_time)
    assert tuple(
        spark.range(1).select(timestamp, periods.timestamp_to_period(timestamp)).first()
    ) == (dst_gap_time, "202409")


def test_rules_skip_null_conditions(spark):
    rules = {"negative": F.col("n") < 0, "small": F.col("n") < 10}
    cases = {
        -1: ("negative", ["negative", "small"]),
        5: ("small", ["small"]),
        None: ("other", []),
    }
    assert_evaluates_to(
        spark,
        "n int",
        cases,
        logic.first_matching_label(rules, "other"),
        logic.all_matching_labels(rules),
    )


def test_map_code_supports_null_keys(spark):
    assert_evaluates_to(
        spark,
        "n int",
        {0: "zero", None: "none", 4: "?"},
        logic.map_code("n", {0: "zero", None: "none"}, "?"),
    )


def test_distinguishes_overflow_from_null(spark):
    max_amount = Decimal("9999999999999.99")
    cases = {
        max_amount: (max_amount, False),
        max_amount + Decimal("0.01"): (None, True),
        None: (None, False),
    }
    assert_evaluates_to(
        spark,
        "n decimal(16,2)",
        cases,
        money.fit("n", MONEY),
        money.overflows_type("n", MONEY),
    )


CENTS = st.integers(-(10**24), 10**24) | st.integers(-1000, 1000)


@hypothesis_settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=30, max_size=60))
@example([(20100, 20000), (-20100, 20000), (5, 0), (1005 * 10**20 - 1, 10**23)])
def test_rounded_ratio_is_exact(spark, cents):
    rows = [
        (Decimal(num).scaleb(-2), Decimal(denom).scaleb(-2)) for num, denom in cents
    ]
    with localcontext(prec=80):
        expected = [
            (num / denom).quantize(Decimal("0.01"), ROUND_HALF_UP) if denom else None
            for num, denom in rows
        ]
    assert (
        evaluate(
            spark,
            "a decimal(25,2), b decimal(25,2)",
            rows,
            money.rounded_ratio("a", "b"),
        )
        == expected
    )
