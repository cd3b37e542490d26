"""Tests for joins, lookups, filters, updates and versioning, focusing on null and duplicate handling."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from erario.operators import aggregates, filters, joins, lookups, updates, versions
from tests.support.compare import collect_sorted
from tests.support.plans import physical_plan
from tests.support.tables import frame


@pytest.fixture
def keys(spark):
    return frame(spark, "k int", [(None,), (0,), (1,), (2,), (3,), (4,)])


@pytest.fixture
def table(spark):
    return frame(
        spark,
        "k int, v string",
        [(None, "n"), (1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, None)],
    )


def test_null_safe_join_is_opt_in_and_does_not_match_null_to_zero(keys, table):
    null_key_df = table.filter("k IS NULL")
    assert collect_sorted(joins.join_on(keys, null_key_df, ["k"], "inner")) == []
    assert collect_sorted(
        joins.join_on(keys, null_key_df, ["k"], "inner", nulls_match=True)
    ) == [(None, "n")]


def test_existence_checks_do_not_duplicate_rows(keys, table):
    new_df, existing_df = updates.split_new_existing(keys, table, ["k"])
    assert (collect_sorted(new_df), collect_sorted(existing_df)) == (
        [(None,), (0,), (4,)],
        [(1,), (2,), (3,)],
    )
    flags = [
        is_matched
        for _, is_matched in collect_sorted(
            joins.flag_matches(keys, table, ["k"], "found")
        )
    ]
    assert flags == [False, False, True, True, True, False]


def test_key_prefilter_is_skipped_above_broadcast_limit(keys, table):
    filter_keys = keys.filter("k IN (0, 1)")
    assert collect_sorted(
        joins.build_key_prefilter(filter_keys, "k", limit=2)(table.select("v", "k"))
    ) == [("a", 1)]
    assert joins.build_key_prefilter(filter_keys, "k", limit=1)(table) is table


def test_join_to_own_aggregate_uses_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 1, F.col("id"))
    df = spark.range(0, 60_000, 1, 8).select(
        skewed_key.alias("k"), F.xxhash64("id").alias("payload")
    )
    result_df = (
        aggregates.with_group_values(df, ["k"], n=F.count("*"))
        .groupBy("k")
        .agg(F.max("n"), F.max("payload"))
    )
    result_df.collect()
    assert "SortMergeJoin(skew=true)" in physical_plan(result_df)


def test_lookup_one_returns_null_for_multiple_matches_even_if_identical(keys, table):
    actual = collect_sorted(lookups.lookup_one(keys, table, ["k"], ["v"]))
    assert actual == [
        (None, 0, None),
        (0, 0, None),
        (1, 1, "a"),
        (2, 2, None),
        (3, 2, None),
        (4, 0, None),
    ]


def test_unique_lookup_allows_duplicates_but_treats_null_as_distinct(keys, table):
    actual = collect_sorted(lookups.lookup_unique_or_null(keys, table, ["k"], "v"))
    assert actual == [(None, None), (0, None), (1, "a"), (2, "b"), (3, None), (4, None)]


def test_distinct_count_groups_null_keys_and_ignores_null_values(table):
    counts_df = aggregates.distinct_count_over(table, ["k"], "v", "n")
    assert collect_sorted(counts_df, "k", "n") == [
        (None, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
        (3, 1),
    ]


def test_rollup_distinguishes_null_group_from_grand_total(table):
    totals_df = aggregates.rollup_with_subtotals(
        table.filter("k IS NULL OR k = 2"), {"k": "key"}, F.count("*")
    )
    assert collect_sorted(totals_df) == [
        ("all", None, 3),
        ("key", None, 1),
        ("key", 2, 2),
    ]


def test_exclude_codes_drops_nulls_and_filter_pending_keeps_them(keys):
    assert collect_sorted(filters.exclude_codes(keys, "k", [1, 2, 3])) == [(0,), (4,)]
    assert collect_sorted(filters.filter_pending(keys, "k", [1, 2, 3])) == [
        (None,),
        (0,),
        (4,),
    ]
    assert filters.exclude_codes(keys, "k", []).count() == 5


def test_filter_after_date_keeps_timestamps_after_midnight_on_cutoff_date(spark):
    df = frame(
        spark,
        "t timestamp_ntz",
        [(datetime(2014, 12, 31),), (datetime(2014, 12, 31, 8),), (None,)],
    )
    assert collect_sorted(filters.filter_after_date(df, "t", date(2014, 12, 31))) == [
        (datetime(2014, 12, 31, 8),)
    ]


def test_split_and_quarantine_preserve_all_rows(keys):
    matched_df, unmatched_df = filters.split_by_condition(keys, F.col("k") > 2)
    assert (collect_sorted(matched_df), collect_sorted(unmatched_df)) == (
        [(3,), (4,)],
        [(None,), (0,), (1,), (2,)],
    )
    valid_df, quarantined_df = filters.quarantine_rows(
        keys, {"huge": F.col("k") > 3, "large": F.col("k") > 2}
    )
    assert (collect_sorted(valid_df), collect_sorted(quarantined_df)) == (
        collect_sorted(unmatched_df),
        [(3, "large"), (4, "huge")],
    )


def test_update_by_key_writes_null_values_and_skips_null_keys(spark, table):
    changes_df = frame(spark, "k int, v string", [(None, "x"), (1, None), (2, "y")])
    updated_df = updates.update_by_key(table, changes_df, ["k"], ["v"])
    assert collect_sorted(updated_df) == [
        (None, "n"),
        (1, None),
        (2, "y"),
        (2, "y"),
        (3, None),
        (3, "c"),
    ]


def test_append_rows_fills_missing_columns_and_rejects_unknown_columns(keys, table):
    assert collect_sorted(
        updates.append_rows(table.filter("k = 1"), keys.filter("k = 4"))
    ) == [(1, "a"), (4, None)]
    with pytest.raises(ValueError, match="no column v"):
        updates.append_rows(keys, table)


def test_null_version_ranks_last_and_null_cutoff_ranks_first_by_default(spark):
    df = frame(
        spark,
        "k int, version int, a int, b int",
        [(1, None, 9, 9), (1, 2, None, 8), (1, 2, 0, 1)],
    )
    assert collect_sorted(
        versions.get_latest_amendments(df, ["k"], version="version")
    ) == [(1, 2, 0, 1)]
    assert collect_sorted(
        versions.get_latest_amendments(df, ["k"], ["b"], version="version")
    ) == [(1, 2, 1)]
    assert collect_sorted(
        versions.get_latest_snapshots(df, ["k"], "version", ["b"])
    ) == [(1, None, 9, 9)]
    assert collect_sorted(
        versions.get_latest_snapshots(df, ["k"], "version", ["b"], undated_wins=False)
    ) == [(1, 2, None, 8)]


def test_asof_lookup_returns_highest_version_not_most_recently_filed(spark):
    history_rows = [
        (1, 0, 10),
        (1, 2, 20),
        (1, 2, 25),
        (1, 1, 30),
        (1, None, 5),
        (1, 7, None),
        (1, 3, 40),
        (1, 4, 40),
    ]
    history_df = frame(spark, "k int, version int, filed int", history_rows)
    query_df = frame(
        spark, "k int, at int", [(1, time) for time in (None, 9, 10, 20, 35, 40)]
    )
    result_df = versions.add_asof_amendment(
        query_df, history_df, ["k"], "at", "found", filed="filed", version="version"
    )
    assert collect_sorted(result_df, "at", "found") == [
        (None, None),
        (9, None),
        (10, 0),
        (20, 2),
        (35, 2),
        (40, 4),
    ]
