"""Streaming ingestion of agents' withholding reports."""

from pyspark.sql import DataFrame, SparkSession

from erario.functions.logic import all_not_null
from erario.functions.periods import timestamp_to_period
from erario.operators.filters import quarantine_rows
from erario.operators.joins import flag_matches
from erario.schemas import WITHHOLDINGS
from erario.sources.stored import Partitioning
from erario.sources.warehouse import Warehouse
from erario.streaming.runner import REPLAY_SOURCE, Feed


def withholding_intake_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Append new reports to `accepted_withholdings` and incomplete ones to `quarantined_withholdings`.

    A report may be redelivered arbitrarily late. It is deduplicated against its month's partition of the
    stored table, so the stream does not need to keep every row in state.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    accepted = warehouse.table("accepted_withholdings", Partitioning("anticipo"))
    quarantine = warehouse.table("quarantined_withholdings")

    def ingest_batch(reports: DataFrame, batch_id: int) -> None:
        null_checks = {
            f"missing_{name}": ~all_not_null(name) for name in WITHHOLDINGS.names
        }
        complete, incomplete = quarantine_rows(reports, null_checks)
        if not quarantine.includes_batch(batch_id):
            quarantine.append(incomplete, batch_id)
        with_period = complete.distinct().withColumn(
            "anticipo", timestamp_to_period("fecha_retencion")
        )
        persons = warehouse.extract("persons").withColumnRenamed("cuit", "cuit_a")
        accepted.append_missing(
            flag_matches(with_period, persons, ["cuit_a"], "registered"),
            WITHHOLDINGS.names,
        )

    feed.run(feed.read(warehouse, "withholdings", accepted), accepted, ingest_batch)
    return accepted.read()
