from datetime import date, datetime

import pytest
from erario.plans.loading.rules import update_submission_status
from erario.plans.returns.listings import recomputed_latest_flags
from erario.sources.tables import scan_table
from erario.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted
from tests.support.returns import header, record, submission
from tests.support.tables import frame

MONDAY = datetime(2026, 2, 2)
TUESDAY = datetime(2026, 2, 3)


def read_load_statuses(spark, data_dir, store_dir):
    return collect_sorted(
        Warehouse(spark, data_dir, store_dir).submissions.read(),
        "transaccion_afip",
        "procesado_analitic",
    )


def due(taxpayer_id, due_date):
    installment = {
        "impuesto": 35,
        "concepto_obligacion": 15,
        "anio": 2025,
        "numero_cuota": 3,
    }
    return {
        "contribuyente": taxpayer_id,
        **installment,
        "fecha_primer_vencimiento": due_date,
    }


@pytest.mark.parametrize(
    "amendments, by_count, by_max",
    [((0, 1), "NS", "NS"), ((0, 2), "NN", "NS"), ((1, 2), "SN", "NS")],
)
def test_recomputes_latest_flag_with_count_and_max_rules(
    spark, extract, amendments, by_count, by_max
):
    data_dir = extract(
        filings=[header("202503", amendment) for amendment in amendments]
    )
    for rule, expected in (("count", by_count), ("max", by_max)):
        assert (
            "".join(
                row[-1]
                for row in collect_sorted(
                    recomputed_latest_flags(spark, data_dir, rule=rule)
                )
            )
            == expected
        )


def test_terminal_status_is_not_overwritten(spark, extract):
    submissions = [
        submission(1, "C"),
        submission(2, "S"),
        submission(3, "s"),
        submission(4),
    ]
    schema = "transaccion_afip long, procesado_analitic string, fecha_proceso_analitic timestamp_ntz"
    status_updates = frame(
        spark,
        schema,
        [(transaction_id, "X", MONDAY) for transaction_id in (1, 2, 3, 4)],
    )
    updated = update_submission_status(
        scan_table(spark, extract(submissions=submissions), "submissions"),
        status_updates,
    )
    assert [row[-2:] for row in collect_sorted(updated)] == [
        ("C", None),
        ("S", None),
        ("X", MONDAY),
        ("X", MONDAY),
    ]
