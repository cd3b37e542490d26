"""Test that sliced windows match native Spark windows exactly and distribute a skewed key across tasks."""

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from erario.operators import ordered
from erario.operators.quantiles import exact_quantiles
from erario.operators.sessions import merge_intervals
from tests.support.compare import collect_sorted
from tests.support.tables import frame


@pytest.fixture(scope="module")
def values():
    rng = random.Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", None, None, f"rare{row_id // 20}"]),
            rng.choice([None, 0, 0, 0, rng.randrange(60)]),
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for row_id in range(900)
    ]


@pytest.fixture
def rows(spark, values):
    return frame(spark, "id int, k string, position int, v int", values)


@pytest.mark.parametrize("keys", [["k"], []], ids=["keyed", "global"])
@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slice_rows", ["1", "100", "5000"])
def test_measures_match_native_windows(rows, settings, keys, descending, slice_rows):
    settings({ordered.MIN_SLICE_ROWS_CONF_KEY: slice_rows})
    measures = {
        "sum": ordered.running_sum("v"),
        "max": ordered.running_max("v"),
        "rank": ordered.rank(),
        "dense": ordered.dense_rank(),
    }
    window = Window.partitionBy(*keys).orderBy(
        F.desc("position") if descending else F.asc("position")
    )
    expected_df = rows.select(
        "*",
        *(
            expr.over(window)
            for expr in (F.sum("v"), F.max("v"), F.rank(), F.dense_rank())
        ),
    )
    assert collect_sorted(
        ordered.add_window_measures(rows, keys, ["position"], measures, descending)
    ) == collect_sorted(expected_df)


def test_preceding_max_carries_across_slice_boundaries(rows, settings):
    settings({ordered.MIN_SLICE_ROWS_CONF_KEY: "1"})
    actual_df = ordered.add_window_measures(
        rows, ["k"], ["id"], {"before": ordered.preceding_max("id")}
    )
    assert collect_sorted(actual_df) == collect_sorted(
        rows.select("*", F.lag("id").over(Window.partitionBy("k").orderBy("id")))
    )


@pytest.mark.parametrize(
    "position",
    [
        "TIMESTAMP_NTZ '0001-01-01' + make_dt_interval(position * 90000, 0, 0, v / 1000000)",
        "CAST(v AS DECIMAL(38, 2)) + 1e30BD",
        "concat(repeat('😀', position % 3), chr(position))",
        "if(v = 0, double('nan'), v / 7)",
    ],
    ids=["times", "decimals", "texts", "doubles"],
)
def test_slice_boundaries_preserve_exact_values_across_data_types(
    rows, settings, position
):
    settings(
        {ordered.MIN_SLICE_ROWS_CONF_KEY: "1", "spark.sql.shuffle.partitions": "100"}
    )
    rows = rows.withColumn("position", F.expr(position))
    expected_df = rows.select(
        "id", F.rank().over(Window.partitionBy("k").orderBy("position"))
    )
    actual_df = ordered.add_window_measures(
        rows, ["k"], ["position"], {"rank": ordered.rank()}
    )
    assert collect_sorted(actual_df, "id", "rank") == collect_sorted(expected_df)


@pytest.mark.parametrize("position", ["id", "0"], ids=["distinct", "all tied"])
def test_skewed_key_is_distributed_across_partitions(spark, settings, position):
    settings(
        {
            ordered.MIN_SLICE_ROWS_CONF_KEY: "100",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS k", f"{position} AS position"
    )
    ranked_df = ordered.add_window_measures(
        skewed_df, ["k"], ["position"], {"rank": ordered.rank()}
    )
    partition_stats = (
        ranked_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max("rank"))
        .collect()
    )
    assert len(partition_stats) == 32
    assert max(stats[1] for stats in partition_stats) < 90_000 / 12


def test_exact_quantiles_match_sorted_reference(rows, values, settings):
    settings({ordered.MIN_SLICE_ROWS_CONF_KEY: "1"})
    quantiles = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "top": Fraction(1)}
    groups = {}
    for _, key, _, value in values:
        if value is not None:
            groups.setdefault(key, []).append(value)
    expected = {
        key: [
            sorted(group)[math.ceil(quantile * len(group)) - 1]
            for quantile in quantiles.values()
        ]
        for key, group in groups.items()
    }
    assert {
        key: actual
        for key, *actual in exact_quantiles(rows, ["k"], "v", quantiles).collect()
    } == expected


def test_merges_nested_intervals_and_intervals_exactly_max_gap_apart(spark):
    def make_ts(hours, **kwargs):
        return datetime(1969, 12, 31) + timedelta(hours=hours, **kwargs)

    intervals = [
        (make_ts(0), make_ts(0)),
        (make_ts(6), make_ts(40)),
        (make_ts(20), make_ts(21)),
        (make_ts(46), make_ts(46)),
        (make_ts(52, microseconds=1), make_ts(53)),
    ]
    intervals_df = frame(
        spark,
        "k int, start timestamp_ntz, end timestamp_ntz, n bigint",
        [(1, *interval, 1) for interval in intervals],
    )
    merged_df = merge_intervals(
        intervals_df, ["k"], "start", "end", timedelta(hours=6), [F.sum("n").alias("n")]
    )
    assert collect_sorted(merged_df) == [
        (1, make_ts(0), make_ts(46), 4),
        (1, make_ts(52, microseconds=1), make_ts(53), 1),
    ]
