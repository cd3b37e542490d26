"""Test incremental loads into the same store: each row is stored or reported once, and none is converted twice."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from erario.plans.returns.maintenance import (
    backfill_due_dates,
    repair_latest_flags,
    upsert_current_returns,
)
from tests.support.compare import collect_sorted
from tests.support.returns import header, line, submission
from tests.support.tables import write_table

READY_SUBMISSIONS = [submission(status="S")]
HEADERS = [header("202502"), header("202503")]
FEBRUARY = line("202502", base=30)
MARCH = line("202503", base=100)
OUTCOME_COLUMNS = ("anticipo", "base_imponible", "procesado_art8")


def test_upsert_current_returns_includes_late_arriving_and_undated_amendments(
    spark, extract, store_dir
):
    existing = [header("202410", 0, "2024-11-10"), header("202411", 0, "2024-12-10")]
    for filings in (
        existing,
        [*existing, header("202411", 1, "2024-12-20"), header("202412", 0, None)],
    ):
        current_df = upsert_current_returns(
            spark, extract(filings=filings), store_dir=store_dir
        )
    expected = [
        ("202410", 0, "kept"),
        ("202411", 1, "updated"),
        ("202412", 0, "inserted"),
    ]
    assert (
        collect_sorted(current_df, "anticipo", "numero_rectificativa", "action")
        == expected
    )
