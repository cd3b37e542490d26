"""Skew-tolerant equi-joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.logic import all_not_null

# Maximum number of ids that `build_key_prefilter` broadcasts; this many take about 100 MB per executor.
MAX_PREFILTER_IDS = 2_000_000
# Maximum row count for which `force_shuffle_if_large` still lets Spark choose a broadcast join.
MAX_UNSHUFFLED_ROWS = 50_000


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join the possibly skewed `rows` to `other` on `keys`, with an optional extra join condition.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A plain join to an aggregate on the same keys
    reuses the aggregate's shuffle, so it is never split. Null-safe keys hash differently, which gives the join
    its own shuffles; that is why they are used even when nulls must not match. Two consecutive calls on the
    same keys would share a shuffle again, so make one of them a plain join.

    No broadcast hint is set: Spark broadcasts `other` if it estimates it to be small enough.
    """
    if not nulls_match:
        other = other.filter(all_not_null(*keys))
        if how in ("inner", "left_semi"):
            rows = rows.filter(all_not_null(*keys))
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in `other`, deduplicating its keys before the join."""
    return join_on(
        rows, other.select(*keys).distinct(), keys, "left_semi", nulls_match=nulls_match
    )


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in `other`, deduplicating its keys before the join."""
    return join_on(
        rows, other.select(*keys).distinct(), keys, "left_anti", nulls_match=nulls_match
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` that is true if the row's key exists in `other`. Null keys never match."""
    flagged_keys = other.select(*keys).distinct().withColumn(name, F.lit(True))
    return join_on(rows, flagged_keys, keys).withColumn(name, F.col(name).isNotNull())


def force_shuffle_if_large(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if `rows` is large. This triggers a count, so the input should be cheap to read.

    The hint applies to the next join of any DataFrame derived from `rows`. Spark chooses a broadcast join by
    compressed size, and keys compress so well that a table under the threshold can take hundreds of megabytes
    once collected.
    """
    return rows.hint("merge") if rows.count() > MAX_UNSHUFFLED_ROWS else rows


def build_key_prefilter(
    keys_df: DataFrame,
    key: str,
    limit: int = MAX_PREFILTER_IDS,
    count_upper_bound: int | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that keeps only rows whose `key` is in `keys_df`, via a broadcast semi join at the scan.

    `keys_df` is counted eagerly unless `count_upper_bound` is given. If it has too many rows to broadcast, the
    transformation is a no-op, so use it only as an optimization, to skip rows that would be discarded anyway.
    """
    if (keys_df.count() if count_upper_bound is None else count_upper_bound) > limit:
        return lambda rows: rows
    return lambda rows: rows.join(
        F.broadcast(keys_df.select(key)), key, "left_semi"
    ).select(rows.columns)
