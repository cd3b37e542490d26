"""Operators for versioned rows: latest-version deduplication, as-of lookups and period-over-period deltas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions import ColumnOrName, as_column
from erario.functions.logic import all_not_null, nulls_high_sort_keys
from erario.operators.ordered import add_window_measures, running_max

AMENDMENT = "numero_rectificativa"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], sort_orders: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to `sort_orders`. Null keys are grouped together.

    Spark also applies the limit before the shuffle, so each task emits only one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*sort_orders)
    return (
        rows.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest."""
    return first_per_key(
        rows, keys, [as_column(column).desc_nulls_last() for column in order_by]
    )


def get_amendment_sort_columns(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    version: str = AMENDMENT,
) -> list[str]:
    """Return the columns that rank a key's rows: the version, then the others in schema order as tiebreakers.

    Tiebreakers after the last of the requested `columns` cannot affect the result, so they are omitted and not read.
    """
    tiebreakers = [
        name for name in rows.columns if name != version and name not in keys
    ]
    while tiebreakers and tiebreakers[-1] not in columns:
        tiebreakers.pop()
    return [version, *tiebreakers]


def get_latest_amendments(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    version: str = AMENDMENT,
) -> DataFrame:
    """Return the highest-version row per key. If `columns` is given, select only those, the keys and the version.

    Null versions rank lowest. Ties go to the row with the greatest values, so the result is independent of input order.
    """
    output_columns = (
        rows.columns
        if columns is None
        else list(dict.fromkeys([*keys, version, *columns]))
    )
    return greatest_per_key(
        rows, keys, get_amendment_sort_columns(rows, keys, output_columns, version)
    ).select(*output_columns)


def get_latest_snapshots(
    rows: DataFrame,
    keys: Sequence[str],
    cutoff_col: str,
    tiebreakers: Sequence[str],
    undated_wins: bool = True,
) -> DataFrame:
    """Return the row with the latest cutoff for each key, breaking ties by the greatest `tiebreakers`."""
    return greatest_per_key(
        rows,
        keys,
        [
            *(nulls_high_sort_keys(cutoff_col) if undated_wins else [cutoff_col]),
            *tiebreakers,
        ],
    )


def add_previous_values(
    rows: DataFrame,
    keys: Sequence[str],
    period: str,
    output_names: Mapping[str, str],
    defaults: Column | None = None,
) -> DataFrame:
    """Add the previous period's value of each column in `output_names`, under the name it maps to.

    The previous period is the preceding row, regardless of gaps; null periods sort last. Pass one row per
    key and period, so that the number of periods bounds the window partition size. A key's first row gets
    nulls, or the fields of the `defaults` struct that match the output names.
    """
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(period))
    lagged = {name: F.lag(column).over(window) for column, name in output_names.items()}
    if defaults is not None:
        is_first = F.row_number().over(window) == 1
        lagged = {
            name: F.when(is_first, defaults[name]).otherwise(value)
            for name, value in lagged.items()
        }
    return rows.withColumns(lagged)


def period_deltas(
    rows: DataFrame, keys: Sequence[str], period: str, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_anterior`, the previous period's value, and `<column>_delta`, the difference from it."""
    with_previous = add_previous_values(
        rows, keys, period, {column: f"{column}_anterior" for column in columns}
    )
    return with_previous.withColumns(
        {f"{name}_delta": F.col(name) - F.col(f"{name}_anterior") for name in columns}
    )


def add_valid_to(
    versions: DataFrame, keys: Sequence[str], version: str = AMENDMENT
) -> DataFrame:
    """Add an exclusive `valid_to`. The input must have one row per key and version, each with a `valid_from`.

    The effective version is the highest received so far, so a version that arrives with or after a higher
    one never takes effect and is dropped. The last interval is open-ended: its `valid_to` is null.
    """
    higher_versions = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(version))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = versions.withColumn(
        "valid_to", F.min("valid_from").over(higher_versions)
    )
    return intervals.filter(
        F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    )


def add_asof_amendment(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    name: str,
    filed: str = "fecha_presentacion",
    version: str = AMENDMENT,
) -> DataFrame:
    """Add column `name`: the highest version in `history` for the row's keys, filed at or before its time `at`.

    This is the highest version, not the most recently filed, or null if there is none. Rows and versions are
    unioned into one timeline and resolved with a running max, which avoids a range join. As with
    `add_window_measures`, pass a scan or a materialized result.
    """
    version_events = history.filter(all_not_null(*keys, version, filed)).select(
        *keys, F.col(filed).alias(at), F.col(version).alias("_arriving")
    )
    timeline = rows.unionByName(version_events, allowMissingColumns=True)
    with_max_version = add_window_measures(
        timeline, keys, [at], {name: running_max("_arriving")}
    )
    return with_max_version.filter(F.col("_arriving").isNull()).drop("_arriving")
