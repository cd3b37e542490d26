"""Inserts and updates as DataFrame transformations that return the resulting table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import anti_join, join_on, semi_join


def align_to_schema(df: DataFrame, target: DataFrame) -> DataFrame:
    """Cast `df` to the target's schema, matching columns by name and filling missing columns with null."""
    unknown_columns = set(df.columns) - set(target.columns)
    if unknown_columns:
        raise ValueError(
            f"The target has no column {', '.join(sorted(unknown_columns))}"
        )
    return df.to(target.schema.toNullable())


def append_rows(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return `target` with `new_rows` appended."""
    return target.union(align_to_schema(new_rows, target))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Rows with a count of zero are removed."""
    return df.withColumn(
        count_col, F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))
    ).drop(count_col)


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Overwrite `columns` in the target rows that match `updates` on `keys` and satisfy `where`, if given.

    `updates` must have at most one row per key. Nulls in `updates` also overwrite existing values.
    """
    update_structs = updates.select(*keys, F.struct(*columns).alias("_change"))
    joined = join_on(target, update_structs, keys, where=where, nulls_match=nulls_match)
    new_values = F.col("_change")
    updated_columns = {
        name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
        for name in columns
    }
    return joined.withColumns(updated_columns).drop("_change")


def split_new_existing(
    incoming: DataFrame, target: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `incoming` into (new, existing) rows by whether their key is already in `target`."""
    return anti_join(incoming, target, keys), semi_join(incoming, target, keys)
