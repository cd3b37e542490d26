from collections import Counter
from decimal import Decimal

from erario.plans.freight import audits, indicators
from tests.support.compare import collect_sorted


def inspection(carrier, time="2020-05-05", kilos=1, kilometres=1, **overrides):
    base_row = {
        "cuit_transportista": carrier,
        "puesto_control": 1,
        "fecha_relevamiento": time,
        "producto": 10,
    }
    return {
        **base_row,
        "kg_base_calculo": kilos,
        "km_recorridos": kilometres,
        **overrides,
    }


def test_freight_kpis_compute_totals_efficiency_and_recency(spark, extract):
    inspections = [
        inspection(1, "2020-05-05", 100, 120),
        inspection(1, "2014-12-31T08:00", 101, 80),
        inspection(1, "2014-12-31T00:00", 999, 999),
        inspection(2, "2020-05-05", 50, 0),
        inspection(3, "2020-05-01", None, 5),
    ]
    assert [
        row[4:]
        for row in collect_sorted(
            indicators.freight_kpis(spark, extract(inspections=inspections))
        )
    ] == [
        (200, 20080, Decimal("1.01"), 1),
        (0, 0, None, 1),
        (5, None, None, 3),
    ]


def test_load_at_iqr_threshold_is_not_an_outlier(spark, extract):
    loads = [69, 70, 100, 100, 100, 100, 110, 110, 110, 110, 140, 141]
    outliers = audits.freight_load_outliers(
        spark, extract(inspections=[inspection(1, kilos=kg) for kg in loads])
    )
    assert collect_sorted(outliers, "kg_base_calculo", "q1", "q3", "side") == [
        (69, 100, 110, "low"),
        (141, 100, 110, "high"),
    ]


def test_finds_frequent_carriers_when_cardinality_exceeds_sketch_capacity(
    spark, extract
):
    counts = Counter(
        {1: 20_000, 2: 600, 3: 470, **dict.fromkeys(range(100, 39_030), 1)}
    )
    assert counts.total() == 60_000
    inspections = [
        inspection(carrier, puesto_control=None) for carrier in counts.elements()
    ]
    inspections += [inspection(None), inspection(4), inspection(5, time=None)]
    actual = collect_sorted(
        indicators.approx_frequent_carriers(spark, extract(inspections=inspections))
    )
    assert [(row[0], row[1], row[3]) for row in actual] == [
        (None, 1, 60_000),
        (None, 2, 60_000),
        (1, 4, 1),
    ]
    assert all(
        abs(estimate - counts[carrier]) <= 0.001 * total
        for _, carrier, estimate, total in actual[:2]
    )
