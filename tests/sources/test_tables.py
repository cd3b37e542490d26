import os
from types import SimpleNamespace

import pytest

from erario.schemas import WITHHOLDINGS
from erario.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from erario.sources.tables import SchemaError, conform_to_schema, scan_table
from erario.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted
from tests.support.tables import frame


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark):
    df = frame(
        spark, "cuit_a string, fecha_retencion timestamp_ntz, importe decimal(15,4)", []
    )
    with pytest.raises(SchemaError) as exc_info:
        conform_to_schema(df, "withholdings")
    assert str(exc_info.value) == (
        "Table withholdings: cuit_a is string, not bigint; cuit_agente is missing; "
        "importe is decimal(15,4), not decimal(15,2)"
    )


def test_conform_to_schema_handles_order_case_narrower_types_and_extra_columns(spark):
    schema = "IMPORTE decimal(9,1), note string, fecha_retencion timestamp_ntz, cuit_agente int, cuit_a decimal(11,0)"
    assert (
        conform_to_schema(frame(spark, schema, []), "withholdings").schema
        == WITHHOLDINGS
    )


def test_scan_table_reads_job_output_only_with_stored_prefix(spark, extract):
    data_dir = extract(filings=[{"cuit": 1}, {"cuit": 2}])
    filings = Warehouse(spark, data_dir, store_dir=data_dir).filings
    filings.overwrite(filings.read().filter("cuit = 2"))
    assert collect_sorted(
        scan_table(spark, f"stored:{data_dir}", "filings"), "cuit"
    ) == [(2,)]
    assert collect_sorted(scan_table(spark, data_dir, "filings"), "cuit") == [
        (1,),
        (2,),
    ]
    assert scan_table(spark, f"stored:{data_dir}", "persons").isEmpty()


def test_scan_table_reads_from_catalog(spark, extract):
    scan_table(
        spark, extract(persons=[{"sujeto_id": 4}]), "persons"
    ).createOrReplaceGlobalTempView("persons")
    assert collect_sorted(scan_table(spark, "catalog:global_temp", "persons")) == [
        (4, None, None, None)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(1))
    before = set(os.listdir(get_checkpoint_dir(spark)))
    with pytest.raises(InterruptedError), scratch_scope():
        outer_df = materialize(spark.range(2))
        with scratch_scope():
            materialize(spark.range(3))
        assert len(set(os.listdir(get_checkpoint_dir(spark))) - before) == 1
        assert materialize(outer_df).count() == 2
        raise InterruptedError
    assert set(os.listdir(get_checkpoint_dir(spark))) == before
    assert unscoped_df.count() == 1


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_temporary_warehouse(spark, extract):
    before = set(os.listdir(get_checkpoint_dir(spark)))
    with scratch_scope():
        Warehouse(spark, extract()).table("trial").overwrite(spark.range(1))
    assert set(os.listdir(get_checkpoint_dir(spark))) == before
