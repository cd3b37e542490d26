import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from erario.sources import stored
from erario.sources.folders import Folder
from erario.sources.stored import Partitioning, StoredTable
from tests.support.compare import collect_sorted
from tests.support.tables import frame

SCHEMA = "k int, part string, v string"
ROWS = [(None, "0001", "n"), (1, "0001", "a"), (2, "b=/ %", "b"), (3, None, "c")]


@pytest.fixture
def table(spark, store_dir):
    table = StoredTable(spark, store_dir, Partitioning("part"))
    table.overwrite(frame(spark, SCHEMA, ROWS))
    return table


def test_partitioned_round_trip_preserves_rows_and_schema(spark, table, store_dir):
    reloaded_df = StoredTable(spark, store_dir).read()
    assert reloaded_df.dtypes == [("k", "int"), ("part", "string"), ("v", "string")]
    assert collect_sorted(reloaded_df) == ROWS


def test_upsert_rewrites_only_affected_partitions(spark, table):
    before = set(table.current_folders())
    table.upsert(
        frame(
            spark, SCHEMA, [(None, "0001", None), (2, "b=/ %", "B"), (4, "new", "d")]
        ),
        ["k"],
    )
    assert collect_sorted(table.read()) == [
        (None, "0001", None),
        ROWS[1],
        (2, "b=/ %", "B"),
        ROWS[3],
        (4, "new", "d"),
    ]
    assert [
        folder.rpartition("=")[2] for folder in before & set(table.current_folders())
    ] == ["__HIVE_DEFAULT_PARTITION__"]


def test_moving_row_rewrites_only_source_partition(spark, table):
    before = set(table.current_folders())
    table.replace(
        table.read().filter("k = 3"), ["k"], frame(spark, SCHEMA, [(3, "0001", "c")])
    )
    assert len(before - set(table.current_folders())) == 1
    assert collect_sorted(table.read().filter("k = 3")) == [(3, "0001", "c")]


def test_append_missing_is_idempotent(spark, table):
    for _ in range(2):
        table.append_missing(
            frame(spark, SCHEMA, [(None, "0001", "x"), (5, None, "e"), (5, None, "e")]),
            ["k"],
        )
    assert collect_sorted(table.read()) == [*ROWS, (5, None, "e"), (5, None, "e")]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "v", F.when(F.col("k") == 3, F.raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(failing_df)
    assert collect_sorted(table.read()) == ROWS


def test_reader_keeps_snapshot_after_overwrite(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("k > 9"))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (ROWS, [])
    assert table.read().dtypes == snapshot_df.dtypes


def test_first_write_persists_initial_rows(spark, store_dir):
    table = StoredTable(
        spark,
        store_dir,
        Partitioning("half", F.col("k") % 2),
        initial=frame(spark, SCHEMA, ROWS),
    )
    assert not table.exists()
    table.rewrite(table.read().filter("k = 1"), lambda df: df.filter("NOT k <=> 1"))
    assert collect_sorted(StoredTable(spark, store_dir).read()) == [ROWS[0], *ROWS[2:]]


def test_last_batch_id_is_preserved_across_commits(table):
    table.append(table.read(), batch_id=0)
    table.append(table.read())
    assert table.includes_batch(0) and not table.includes_batch(1)


def test_append_rejects_incompatible_schema(table):
    with pytest.raises(ValueError, match="holds"):
        table.append(table.read().withColumn("k", F.col("k").cast("string")))


def test_reading_missing_table_raises(spark, store_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, store_dir).read()


def test_two_writers_cannot_publish_the_same_commit(spark, store_dir):
    folder = Folder(spark, store_dir)
    folder.publish("1.json", b"first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", b"second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")


def test_writer_expires_own_superseded_folders_and_lists_those_of_other_writers(
    spark, table, store_dir, monkeypatch
):
    monkeypatch.setattr(stored, "KEPT_VERSIONS", 2)
    second_writer = StoredTable(spark, store_dir, Partitioning("part"))
    versions = []
    for value in "wxyz":
        versions += [
            folder
            for folder in second_writer.current_folders()
            if folder.endswith("=0001")
        ]
        second_writer.upsert(frame(spark, SCHEMA, [(1, "0001", value)]), ["k"])
    assert sorted(second_writer.superseded_folders()) == sorted(
        [versions[0], versions[-1]]
    )
    assert collect_sorted(second_writer.read()) == [
        ROWS[0],
        (1, "0001", "z"),
        *ROWS[2:],
    ]


def test_added_column_is_null_for_existing_rows(spark, table):
    table.append(frame(spark, "k int, part string, note string", [(4, "0001", "new")]))
    assert collect_sorted(table.read().filter("part = '0001'"), "v", "note") == [
        (None, "new"),
        ("a", None),
        ("n", None),
    ]
