"""Streams end in the batch result, however they are cut, stopped and replayed."""

import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from erario.operators import joins
from erario.plans.conversion.sql import DECUMULATION_REJECTS
from erario.plans.loading.sql import ADVANCE_SUBMISSION_STATUS
from erario.schemas import TABLE_SCHEMAS
from erario.sources.folders import Folder
from erario.sources.scratch import get_checkpoint_dir
from erario.sources.stored import StoredTable
from erario.sources.warehouse import Warehouse
from erario.streaming import aggregations, latest, returns, trips, withholdings
from erario.streaming.runner import Feed
from tests.support.compare import assert_matches_sql, collect_sorted, get_reference_sql
from tests.support.returns import amounts, cover, header, line, submission
from tests.support.tables import read_rows, write_table

# Each streaming job with the tables that it reads as streams.
STREAMS = {
    aggregations.ledger_balances_stream: ["ledger"],
    aggregations.plan_snapshots_stream: ["plan_snapshots"],
    aggregations.checkpoint_traffic_stream: ["inspections"],
    aggregations.submission_completeness_stream: ["submissions", "submission_records"],
    returns.load_headers_stream: ["submissions"],
    returns.filing_variations_stream: ["filing_lines"],
    returns.decumulate_stream: ["filing_lines"],
    trips.carrier_trips_stream: ["inspections"],
    withholdings.withholding_intake_stream: ["withholdings"],
}
# What some of them store besides their result: the table, and the SQL of its leading columns.
SIDE_TABLES = {
    returns.decumulate_stream: ("monthly_line_rejects", 7, DECUMULATION_REJECTS),
    withholdings.withholding_intake_stream: (
        "quarantined_withholdings",
        4,
        "FROM withholdings EXCEPT ALL FROM withholdings WHERE COLUMNS(*) IS NOT NULL",
    ),
}


@pytest.fixture
def inbox(tmp_path):
    return Feed(inbox=str(tmp_path / "inbox"), files_per_batch=1)


def write_to_inbox(feed, name, rows):
    """Put a file into the inbox, where it appears all at once."""
    folder = Path(feed.inbox, name)
    write_table(folder / "_incomplete", name, rows)
    (folder / "_incomplete").rename(
        folder / f"{len(list(folder.glob('*.parquet')))}.parquet"
    )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stop_right_after_a_commit_doubles_nothing(
    spark, awkward_dir, store_dir, inbox, monkeypatch, job
):
    shuffled = {name: read_rows(awkward_dir, name) for name in STREAMS[job]}
    for name, rows in shuffled.items():
        random.Random(0).shuffle(rows)
        write_to_inbox(inbox, name, rows[::2])
    job(spark, awkward_dir, store_dir=store_dir, feed=inbox)
    for name, rows in shuffled.items():
        write_to_inbox(inbox, name, rows[1::2])

    # The job is stopped once after each table that it commits to, until it gets through.
    publish, stopped_after = Folder.publish, set()

    def publish_and_stop(folder, *args):
        publish(folder, *args)
        if folder.path not in stopped_after:
            stopped_after.add(folder.path)
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Folder, "publish", publish_and_stop)
    while True:
        try:
            result = job(spark, awkward_dir, store_dir=store_dir, feed=inbox)
            break
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)

    assert stopped_after
    assert_matches_sql(result, get_reference_sql(job), awkward_dir)
    if job in SIDE_TABLES:
        name, columns, sql = SIDE_TABLES[job]
        stored = Warehouse(spark, awkward_dir, store_dir).table(name).read()
        assert_matches_sql(stored.select(stored.columns[:columns]), sql, awkward_dir)
    if job is returns.load_headers_stream:
        # The interrupted batch finds its own headers on the restart, and records them as already loaded.
        interrupted = [row["transaccion_afip"] for row in shuffled["submissions"][1::2]]
        expected = f"""
            SELECT transaccion_afip,
                   if(transaccion_afip IN {interrupted} AND fecha_proceso_analitic = '2026-02-01',
                      replace(procesado_analitic, 'C', 'S'), procesado_analitic) AS procesado_analitic
            FROM ({ADVANCE_SUBMISSION_STATUS})"""
        statuses = Warehouse(spark, awkward_dir, store_dir).submissions.read()
        assert_matches_sql(
            statuses.select("transaccion_afip", "procesado_analitic"),
            expected,
            awkward_dir,
        )


def test_a_replay_runs_in_several_batches_only_once_and_leaves_no_scratch(
    spark, awkward_dir, store_dir
):
    job = aggregations.ledger_balances_stream
    scratch = Folder(spark, get_checkpoint_dir(spark))
    before = scratch.names()
    for _ in range(2):
        balances = job(spark, awkward_dir, store_dir=store_dir, feed=Feed(batches=4))
    assert len(Folder(spark, f"{store_dir}/ledger_balances/commits").names()) == 4
    assert scratch.names() == before
    assert_matches_sql(balances, get_reference_sql(job), awkward_dir)


def movement(number):
    return {"cta_cte_id": number, "concepto_cta_cte": 100, "debitos": 10}


@pytest.mark.parametrize("files", [(1, 2), (2, 4), (3, 4)], ids=str)
def test_the_files_that_an_extract_gains_are_fed_once(
    spark, store_dir, tmp_path, files
):
    for start, stop in pairwise((0, *files)):
        for part in range(start, stop):
            write_table(
                tmp_path / f"ledger.parquet/{part}.parquet",
                "ledger",
                [movement(part)] * 3,
            )
        balances = aggregations.ledger_balances_stream(
            spark, str(tmp_path), store_dir=store_dir
        )
        assert collect_sorted(balances, "movements") == [(3 * stop,)]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_replaced_file_with_more_rows_gives_the_table_of_a_fresh_run(
    spark, awkward_dir, extract, store_dir, job
):
    tables = {name: read_rows(awkward_dir, name) for name in TABLE_SCHEMAS}
    growing = (
        [*STREAMS[job], "filings", "submissions"]
        if job is returns.decumulate_stream
        else STREAMS[job]
    )
    data_dir = extract(
        **{
            name: rows[::2] if name in growing else rows
            for name, rows in tables.items()
        }
    )
    job(spark, data_dir, store_dir=store_dir, feed=Feed(batches=1))
    for name in growing:
        write_table(Path(data_dir, f"{name}.parquet"), name, tables[name])
    assert_matches_sql(
        job(spark, data_dir, store_dir=store_dir, feed=Feed(batches=1)),
        get_reference_sql(job),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "job, name, table, column, expected",
    [
        (
            returns.filing_variations_stream,
            "filing_lines",
            "line_variations",
            "impuesto_delta",
            [None, 10, 10, 60],
        ),
        (
            returns.decumulate_stream,
            "filing_lines",
            "monthly_lines",
            "impuesto",
            [10, 10, 10, 80],
        ),
        (
            trips.carrier_trips_stream,
            "inspections",
            "carrier_trips",
            "inspections",
            [1] * 4,
        ),
        (
            aggregations.ledger_balances_stream,
            "ledger",
            "ledger_balances",
            "movements",
            [4],
        ),
        (
            aggregations.plan_snapshots_stream,
            "plan_snapshots",
            "current_plan_items",
            "clave_imponible",
            [9],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_a_september_batch_neither_reads_nor_rewrites_the_spring(
    spark, extract, store_dir, inbox, monkeypatch, job, name, table, column, expected
):
    def row(month):
        return {
            "filing_lines": line(f"2025{month:02d}", base=10 * month),
            "inspections": {
                "cuit_transportista": 1,
                "fecha_relevamiento": datetime(2025, month, 15),
            },
            "ledger": movement(month),
            "plan_snapshots": {
                "fecha_corte": datetime(2025, month, 15),
                "clave_imponible": month,
            },
        }[name]

    data_dir = extract(
        filings=[header(f"2025{month:02d}") for month in (1, 2, 8, 9)],
        submissions=[submission(status="S")],
    )
    stored = Warehouse(spark, data_dir, store_dir).table(table)
    write_to_inbox(inbox, name, [row(1), row(2)])
    job(spark, data_dir, store_dir=store_dir, feed=inbox)
    spring = set(stored.current_folders())
    scanned = []
    scan = StoredTable._scan

    def note_and_scan(self, head, folders):
        scanned.append({f"{self.path}/data/{folder}" for folder in folders})
        return scan(self, head, folders)

    monkeypatch.setattr(StoredTable, "_scan", note_and_scan)
    write_to_inbox(inbox, name, [row(8)])
    write_to_inbox(inbox, name, [row(9)])
    result = job(spark, data_dir, store_dir=store_dir, feed=inbox)
    assert collect_sorted(result, column) == [(value,) for value in expected]
    assert spring <= scanned[-1] and not any(
        spring & folders for folders in scanned[:-1]
    )


@pytest.mark.parametrize(
    "job",
    [returns.filing_variations_stream, returns.decumulate_stream],
    ids=["varied", "monthly"],
)
def test_batches_of_a_few_periods_in_any_order_and_compactions(
    spark, awkward_dir, store_dir, inbox, monkeypatch, job
):
    monkeypatch.setattr(latest, "BATCHES_PER_COMPACTION", 2)
    rows = sorted(
        read_rows(awkward_dir, "filing_lines"),
        key=lambda row: (row["anticipo"] is None, row["anticipo"]),
    )
    for part in (0, 3, 1, 4, 2):
        write_to_inbox(
            inbox,
            "filing_lines",
            rows[part * len(rows) // 5 : (part + 1) * len(rows) // 5],
        )
    assert_matches_sql(
        job(spark, awkward_dir, store_dir=store_dir, feed=inbox),
        get_reference_sql(job),
        awkward_dir,
    )


def test_a_file_counts_however_old_it_is_when_it_arrives(
    spark, extract, store_dir, inbox
):
    write_to_inbox(inbox, "ledger", [movement(1)])
    aggregations.ledger_balances_stream(
        spark, extract(), store_dir=store_dir, feed=inbox
    )
    write_to_inbox(inbox, "ledger", [movement(2)])
    a_year_ago = time.time() - 365 * 86_400
    os.utime(Path(inbox.inbox, "ledger/1.parquet"), (a_year_ago, a_year_ago))
    balances = aggregations.ledger_balances_stream(
        spark, extract(), store_dir=store_dir, feed=inbox
    )
    assert collect_sorted(balances, "movements") == [(2,)]


def test_an_inbox_goes_on_from_a_replay(spark, extract, store_dir, inbox):
    data_dir = extract(ledger=[movement(number) for number in range(3)])
    aggregations.ledger_balances_stream(spark, data_dir, store_dir=store_dir)
    write_to_inbox(inbox, "ledger", [movement(3)])
    balances = aggregations.ledger_balances_stream(
        spark, data_dir, store_dir=store_dir, feed=inbox
    )
    assert collect_sorted(balances, "movements") == [(4,)]


def test_with_an_interval_the_job_runs_until_it_is_stopped(
    spark, extract, store_dir, inbox
):
    write_to_inbox(inbox, "ledger", [movement(1)])
    feed = replace(inbox, interval="100 milliseconds")
    with ThreadPoolExecutor() as threads:
        job = threads.submit(
            aggregations.ledger_balances_stream,
            spark,
            extract(),
            store_dir=store_dir,
            feed=feed,
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_to_inbox(inbox, "ledger", [movement(2)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted(job.result(), "movements") == [(2,)]


def test_a_converted_line_is_corrected_and_then_restored(
    spark, extract, store_dir, inbox
):
    data_dir = extract(
        filings=[header("202502"), header("202503")],
        submissions=[submission(status="S")],
    )
    february = line("202502", base=30)
    steps = [
        (line("202503", base=100, base_imponible_art8=1), (100, 100, "S")),
        (february, (70, 100, "S")),
    ]
    for arriving, expected in [*steps, (february, (100, 1, "N"))]:
        write_to_inbox(inbox, "filing_lines", [arriving])
        march = returns.decumulate_stream(
            spark, data_dir, store_dir=store_dir, feed=inbox
        ).filter("anticipo = '202503'")
        assert collect_sorted(
            march, "base_imponible", "base_imponible_art8", "procesado_art8"
        ) == [expected]


def test_a_large_batch_of_lines_broadcasts_nothing_but_taxpayer_ids(
    spark, extract, store_dir, inbox, monkeypatch, written_plans
):
    monkeypatch.setattr(joins, "MAX_UNSHUFFLED_ROWS", 0, raising=False)
    data_dir = extract(
        filings=[header("202502"), header("202503")],
        submissions=[submission(status="S")],
    )
    write_to_inbox(inbox, "filing_lines", [line("202503", base=30)])
    write_to_inbox(inbox, "filing_lines", [line("202502", base=20)])
    result = returns.decumulate_stream(spark, data_dir, store_dir=store_dir, feed=inbox)
    assert collect_sorted(result, "anticipo", "base_imponible") == [
        ("202502", 20),
        ("202503", 10),
    ]
    broadcast = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", "".join(written_plans)
    )
    assert {re.sub(r"_other_|#\w+", "", columns) for columns in broadcast} == {"cuit"}


def test_a_late_inspection_joins_two_trips_across_a_year_end(
    spark, extract, store_dir, inbox
):
    def seen(moment, checkpoint):
        return {
            "cuit_transportista": 1,
            "fecha_relevamiento": moment,
            "puesto_control": checkpoint,
        }

    evening = datetime(2024, 12, 31, 20)
    morning = datetime(2025, 1, 1, 8)
    write_to_inbox(inbox, "inspections", [seen(evening, 1), seen(morning, 2)])
    assert (
        trips.carrier_trips_stream(
            spark, extract(), store_dir=store_dir, feed=inbox
        ).count()
        == 2
    )
    write_to_inbox(inbox, "inspections", [seen("2025-01-01T02:00", 1)])
    joined = trips.carrier_trips_stream(
        spark, extract(), store_dir=store_dir, feed=inbox
    )
    assert collect_sorted(joined) == [(1, evening, morning, 3, 2, None)]


def test_a_failed_submission_is_tried_again_with_the_next_batch(
    spark, extract, store_dir, inbox
):
    for number, magnitude, loaded in ((1, "?", []), (2, "5", [(1, 5)])):
        write_to_inbox(inbox, "submissions", [submission(number)])
        data_dir = extract(
            submission_records=[cover(1), amounts(1, impuesto_determinado=magnitude)]
        )
        headers = returns.load_headers_stream(
            spark, data_dir, store_dir=store_dir, feed=inbox
        )
        assert (
            collect_sorted(headers, "transaccion_afip", "impuesto_determinado")
            == loaded
        )


def test_a_submission_that_is_delivered_again_is_loaded_once(
    spark, extract, store_dir, inbox
):
    data_dir = extract(submission_records=[cover(1), amounts(1)])
    write_to_inbox(
        inbox,
        "submissions",
        [submission(1, procesado="s"), submission(1), submission(1)],
    )
    write_to_inbox(inbox, "submissions", [submission(1)])
    assert (
        returns.load_headers_stream(
            spark, data_dir, store_dir=store_dir, feed=inbox
        ).count()
        == 1
    )
    assert collect_sorted(
        Warehouse(spark, data_dir, store_dir).submissions.read(), "procesado_analitic"
    ) == [("C",)]
