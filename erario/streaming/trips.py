"""Sessionize each carrier's inspections into trips, so that a load inspected at several checkpoints counts once."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.logic import all_not_null
from erario.functions.periods import timestamp_to_month_index
from erario.operators.joins import anti_join, join_on
from erario.operators.sessions import merge_intervals
from erario.plans.freight.indicators import CARRIER, CHECKPOINT, INSPECTED_AT, KILOS
from erario.sources.scratch import materialize
from erario.sources.stored import Partitioning, StoredTable
from erario.sources.warehouse import Warehouse
from erario.streaming.runner import REPLAY_SOURCE, Feed

TRIP_KEY = (CARRIER, "trip_start")
MAX_TRIP_GAP = timedelta(hours=6)


def revise_trips(
    table: StoredTable,
    inspections: DataFrame,
    batch_id: int | None = None,
    pause: timedelta = MAX_TRIP_GAP,
) -> None:
    """Merge inspections into the stored trips. An inspection may start a trip, extend one, or merge two.

    Each trip stores its small set of checkpoints in `passed`, so trips can be merged without rereading their
    inspections. Partitions before the month of the batch's earliest inspection minus `pause` are pruned.
    """
    incoming = inspections.filter(all_not_null(CARRIER, INSPECTED_AT)).select(
        CARRIER,
        F.col(INSPECTED_AT).alias("trip_start"),
        F.col(INSPECTED_AT).alias("trip_end"),
        F.lit(1).alias("inspections"),
        F.array_compact(F.array(CHECKPOINT)).alias("passed"),
        F.col(KILOS).alias("max_kg"),
        F.lit(True).alias("changed"),
    )
    if not table.exists():
        table.append(_merge_trips(incoming, pause).drop("changed"), batch_id)
        return
    time_bounds = incoming.groupBy(CARRIER).agg(
        (F.min("trip_start") - pause).alias("earliest"),
        (F.max("trip_end") + pause).alias("latest"),
    )
    overlaps_bounds = (F.col("trip_end") >= F.col("earliest")) & (
        F.col("trip_start") <= F.col("latest")
    )
    (min_month,) = incoming.agg(
        F.min(timestamp_to_month_index(F.col("trip_start") - pause))
    ).first()
    recent = table.read_partitions(
        lambda month: min_month is not None and int(month) >= min_month
    )
    candidates = join_on(
        recent, time_bounds, [CARRIER], "left_semi", where=overlaps_bounds
    )
    trips = materialize(
        _merge_trips(
            incoming.unionByName(candidates.withColumn("changed", F.lit(False))), pause
        )
    )
    superseded = anti_join(candidates, trips.filter(~F.col("changed")), TRIP_KEY)
    table.replace(
        superseded, TRIP_KEY, trips.filter("changed").drop("changed"), batch_id
    )


def _merge_trips(segments: DataFrame, pause: timedelta) -> DataFrame:
    aggregations = [
        F.sum("inspections").alias("inspections"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("passed")))).alias(
            "passed"
        ),
        F.max("max_kg").alias("max_kg"),
        F.bool_or("changed").alias("changed"),
    ]
    return merge_intervals(
        segments, [CARRIER], "trip_start", "trip_end", pause, aggregations
    )


def carrier_trips_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feed: Feed = REPLAY_SOURCE
) -> DataFrame:
    """Incrementally update `carrier_trips`. A gap of more than six hours between inspections ends a trip."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    table = warehouse.table(
        "carrier_trips", Partitioning("end_month", timestamp_to_month_index("trip_end"))
    )
    feed.run(
        feed.read(warehouse, "inspections", table), table, partial(revise_trips, table)
    )
    checkpoint_count = F.size("passed").cast("bigint").alias("checkpoints")
    return table.read().select(
        *TRIP_KEY, "trip_end", "inspections", checkpoint_count, "max_kg"
    )
