"""Skew-tolerant running totals and ranks over groups of any size.

A Spark window sorts each group in a single task. Here, oversized groups are range-partitioned into
slices by their sort key. The window is evaluated per slice and then combined with an offset aggregated
from the preceding slices. Slice boundaries are sampled, but they affect only how the work is distributed:
the result is exact for any choice of boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from erario.functions import ColumnOrName, as_column
from erario.functions.logic import holds
from erario.operators.joins import join_on

# Groups with fewer rows than this are never sliced. Set this session config key to override the default.
MIN_SLICE_ROWS_CONF_KEY = "spark.erario.minSliceRows"
MIN_SLICE_ROWS = 20_000
SLICES_PER_TASK = 4
# Limits the size of the boundaries collected to the driver and of the broadcast slice offsets.
MAX_BOUNDARIES = 32_768
SAMPLES_PER_SLICE = 32

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


class WindowMeasure(NamedTuple):
    """A window function that can be computed slice by slice."""

    # Builds the window expression evaluated within a single slice.
    in_slice: Callable[[WindowSpec], Column]
    # Aggregate over a whole slice, used to compute the offsets of later slices.
    of_slice: Column
    # Whether slice aggregates are combined by sum (True) or by max (False).
    additive: bool
    # Whether rows tied with the current row on the sort key contribute to its value.
    counts_ties: bool


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row, including ties."""
    return WindowMeasure(
        F.sum(value).over, F.sum(value), additive=True, counts_ties=True
    )


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative maximum through the current row, including ties."""
    return WindowMeasure(
        F.max(value).over, F.max(value), additive=False, counts_ties=True
    )


def preceding_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum over the preceding rows. The sort order must have no ties."""

    def max_over_preceding(window: WindowSpec) -> Column:
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowMeasure(
        max_over_preceding, F.max(value), additive=False, counts_ties=False
    )


def rank() -> WindowMeasure:
    """Return a measure for the 1-based rank, which equals the row number if there are no ties."""
    return WindowMeasure(
        lambda window: F.rank().over(window).cast("bigint"), F.count("*"), True, False
    )


def dense_rank() -> WindowMeasure:
    """Return a measure for the dense rank: one plus the number of distinct preceding sort keys."""
    return WindowMeasure(
        lambda window: F.dense_rank().over(window).cast("bigint"),
        F.count_distinct("_point"),
        True,
        False,
    )


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
    descending: bool = False,
) -> DataFrame:
    """Add a column per measure, partitioned by `keys` and sorted by `order_by`. Empty `keys` means a global window.

    Nulls sort lowest, and null keys are grouped together. The input is counted and sampled eagerly and
    read again later, so pass a scan or a materialized result rather than an expensive plan.
    """
    order_by = [as_column(column) for column in order_by]
    direction = F.desc if descending else F.asc
    # A hash collision only makes groups share their slice boundaries, which is harmless.
    group_hash = F.xxhash64(*keys, F.lit(0))
    sort_key = F.struct(
        group_hash.alias("group"),
        *(column.alias(f"order_{index}") for index, column in enumerate(order_by)),
    )
    keyed_df = df.withColumns({"_group": group_hash, "_point": sort_key})
    boundaries = _find_slice_boundaries(keyed_df.select("_group", "_point"))
    if boundaries is None:
        # All groups are known to be small, so a plain window is safe even without partition keys.
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return df.withColumns(
            {name: measure.in_slice(window) for name, measure in measures.items()}
        )

    offsets = _compute_slice_offsets(
        _assign_slices(keyed_df.filter(boundaries.affect_row), boundaries),
        keys,
        measures,
        direction,
    )
    # Rows on a boundary all tie, so they need no shared window partition and can be salted to avoid skew.
    # The input partition id separates exact duplicates and is stable across task retries.
    salt = F.when(F.col("_on_cut"), F.xxhash64(*df.columns, F.spark_partition_id()))
    window = Window.partitionBy(*keys, "_slice", "_spread").orderBy(
        *map(direction, order_by)
    )
    return (
        join_on(
            _assign_slices(keyed_df, boundaries),
            F.broadcast(offsets),
            [*keys, "_slice", "_on_cut"],
            nulls_match=True,
        )
        .withColumn("_spread", salt)
        .withColumns(
            {
                name: _apply_slice_offset(measure, F.col(f"_carried_{name}"), window)
                for name, measure in measures.items()
            }
        )
        .select(*dict.fromkeys([*df.columns, *measures]))
    )


class _SliceBoundaries(NamedTuple):
    # The boundaries as a binary search tree: one array literal per level, from the root down.
    levels: list[Column]
    affect_row: Column


def _find_slice_boundaries(sort_keys_df: DataFrame) -> _SliceBoundaries | None:
    """Sample evenly spaced boundaries for the groups larger than one slice. Return None if there are none."""
    conf = sort_keys_df.sparkSession.conf
    num_slices = min(
        MAX_BOUNDARIES, SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    )
    row_count = sort_keys_df.count()
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_ROWS_CONF_KEY, str(MIN_SLICE_ROWS))),
        row_count // num_slices,
    )
    if row_count <= rows_per_slice:
        return None
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sort_keys_json = F.transform(
        F.sort_array(F.collect_set("_point")),
        lambda sort_key: F.to_json(sort_key, _JSON_OPTIONS),
    )
    boundaries, group_hashes = (
        sort_keys_df.sample(fraction=stride / rows_per_slice, seed=0)
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy("_group").orderBy("_point")),
        )
        .filter(F.col("_place") % stride == 0)
        .agg(sort_keys_json, F.collect_set("_group"))
        .first()
    )
    if not boundaries:
        return None
    # JSON packs thousands of boundaries into one literal, whereas `lit` would need a JVM call per field.
    array_type = ArrayType(sort_keys_df.schema["_point"].dataType)
    levels = (
        boundaries[2**height - 1 :: 2 ** (height + 1)]
        for height in reversed(range(len(boundaries).bit_length()))
    )
    literals = [
        F.from_json(F.lit(f"[{','.join(level)}]"), array_type, _JSON_OPTIONS)
        for level in levels
    ]
    return _SliceBoundaries(literals, F.col("_group").isin(group_hashes))


def _assign_slices(df: DataFrame, boundaries: _SliceBoundaries) -> DataFrame:
    """Add `_slice` (number of boundaries below the row) and `_on_cut` (row equals a boundary) by binary search."""
    sort_key = F.col("_point")
    boundary = F.col("_cut")
    search_step = {
        "_slice": F.col("_slice") * 2 + holds(boundary < sort_key).cast("int"),
        "_on_cut": F.col("_on_cut") | holds(boundary == sort_key),
    }
    df = df.withColumns(
        {"_slice": F.when(boundaries.affect_row, 0), "_on_cut": F.lit(False)}
    )
    for level in boundaries.levels:
        df = df.withColumn("_cut", F.get(level, "_slice")).withColumns(search_step)
    return df


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    direction: Callable[[str], Column],
) -> DataFrame:
    """Compute each measure's starting offset for every slice. The result has at most three rows per boundary."""
    slice_totals = sliced_df.groupBy(*keys, "_slice", "_on_cut").agg(
        *(
            measure.of_slice.alias(f"_carried_{name}")
            for name, measure in measures.items()
        )
    )
    inclusive_window = Window.partitionBy(*keys).orderBy(
        direction("_slice"), direction("_on_cut")
    )
    exclusive_window = inclusive_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {}
    for name, measure in measures.items():
        agg = (F.sum if measure.additive else F.max)(f"_carried_{name}")
        is_inclusive = F.col("_on_cut") & F.lit(measure.counts_ties)
        offsets[f"_carried_{name}"] = F.when(
            is_inclusive, agg.over(inclusive_window)
        ).otherwise(agg.over(exclusive_window))
    return slice_totals.withColumns(offsets)


def _apply_slice_offset(
    measure: WindowMeasure, offset: Column, window: WindowSpec
) -> Column:
    local_value = measure.in_slice(window)
    combined = (
        F.coalesce(offset + local_value, offset, local_value)
        if measure.additive
        else F.greatest(offset, local_value)
    )
    return F.when(F.col("_on_cut") & F.lit(measure.counts_ties), offset).otherwise(
        combined
    )
