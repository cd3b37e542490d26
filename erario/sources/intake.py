"""Idempotent incremental ingestion: each new row in an extract is loaded exactly once, even across retries.

Extracts may contain duplicate keys and duplicate rows, so rows are compared as multisets of their source values.
The comparison is skipped when file metadata shows that the extract is unchanged or has only been appended to.
"""

import json
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import differs, holds, all_not_null
from erario.functions.periods import opens_year
from erario.operators.joins import join_on, semi_join
from erario.operators.updates import repeat_rows
from erario.schemas import FILING_LINES, FILINGS, HEADER_KEY, LINE_KEY
from erario.sources.folders import Folder
from erario.sources.scratch import materialize
from erario.sources.stored import StoredTable

# Submission columns owned by the load job; the upstream system owns the rest.
_LOAD_STATUS_COLUMNS = ("procesado_analitic", "fecha_proceso_analitic")
_SUBMISSION_KEY = ("transaccion_afip",)


class IngestionLog:
    """A log under `path` that records a fingerprint of the source files of `rows` for each ingestion."""

    def __init__(self, rows: DataFrame, path: str, from_files: bool):
        self._rows = rows
        self._log = Folder(rows.sparkSession, path)
        self._from_files = from_files

    def unchanged(self) -> bool:
        """Return whether the extract is known to be unchanged since the last ingestion."""
        return self._last is not None and self._last == self._current

    def only_added(self, target_df: DataFrame) -> DataFrame | None:
        """Return the rows of newly added files, or None unless the change is append-only.

        Previously ingested files must be unchanged, and their row count must match that of `target_df`.
        """
        if self._last is None or self._stamp(self._last["newest"]) != self._last:
            return None
        appended_df = self._rows.filter(
            F.unix_micros("_metadata.file_modification_time") > self._last["newest"]
        )
        return (
            appended_df
            if target_df.count() + appended_df.count() == self._rows.count()
            else None
        )

    def record(self) -> None:
        """Mark the current extract as ingested."""
        if self._from_files:
            self._log.publish(
                f"{len(self._log.names()):010d}.json",
                json.dumps(self._current).encode(),
            )

    @cached_property
    def _last(self) -> dict | None:
        names = self._log.names() if self._from_files else []
        return json.loads(self._log.read_text(names[-1])) if names else None

    @cached_property
    def _current(self) -> dict:
        return self._stamp()

    def _stamp(self, max_mtime: int = 2**63 - 1) -> dict:
        """Return a digest of the paths, sizes and mtimes of files modified up to `max_mtime`, and the latest mtime."""
        files_df = self._rows.sparkSession.read.format("binaryFile").load(
            self._rows.inputFiles()
        )
        mtime = F.unix_micros("modificationTime")
        digest = F.bit_xor(F.xxhash64("path", "length", mtime)).alias("digest")
        return (
            files_df.filter(mtime <= max_mtime)
            .agg(digest, F.max(mtime).alias("newest"))
            .first()
            .asDict()
        )


class MergeSpec(NamedTuple):
    """Rules for matching and comparing source and target rows in a merge."""

    keys: Sequence[str]
    # Values used for change detection: the schema's columns, ignoring any modifications made by jobs.
    values: Sequence[Column]
    # Matches rows that jobs may still update, and that a correction may therefore replace.
    is_open: Column


def header_merge_spec() -> MergeSpec:
    """Build the merge spec for headers, excluding the columns that jobs update.

    Load and repair jobs set the latest flag and due date, and fill in the totals and regime.
    """
    mutable_columns = (
        "ultima_presentacion",
        "fecha_vencimiento",
        "base_imponible_pais",
        "impuesto_pais",
        "cm04",
    )
    return MergeSpec(
        HEADER_KEY,
        [F.col(name) for name in FILINGS.names if name not in mutable_columns],
        F.lit(True),
    )


def line_merge_spec() -> MergeSpec:
    """Build the merge spec for lines, comparing the amounts as originally declared.

    Conversion flags a line and moves its amounts to the `_art8` columns, except in the year's opening periods.
    """
    status = F.col("procesado_art8")
    amount_columns = ("base_imponible", "impuesto")
    amounts_moved = (status == codes.YES) & ~opens_year("anticipo")
    declared_amounts = [
        F.coalesce(F.when(amounts_moved, F.col(f"{name}_art8")), name)
        for name in amount_columns
    ]
    others = [
        F.col(name)
        for name in FILING_LINES.names
        if name not in amount_columns and not name.endswith("_art8")
    ]
    return MergeSpec(LINE_KEY, [*others, *declared_amounts], holds(status == codes.NO))


def merge_extract(
    table: StoredTable,
    source_df: DataFrame,
    spec: MergeSpec,
    history_table: StoredTable,
) -> None:
    """Insert the source rows missing from the table in a single commit.

    A target row missing from the source is retained, unless it is open and a new row has the same key. That counts as
    a correction, and the old row moves to `history_table`. For unchanged rows, only keys and hashes are shuffled.
    """
    match_keys = [*spec.keys, "_fingerprint"]
    hash_column = {"_fingerprint": _null_safe_hash(spec.values)}
    source_df = source_df.withColumns(hash_column)
    target_df = table.read().withColumns(hash_column)
    counts_df = source_df.select(*match_keys, F.lit(1).alias("_copies")).union(
        target_df.select(*match_keys, F.lit(-1))
    )
    diff_df = materialize(
        counts_df.groupBy(*match_keys)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies <> 0")
    )
    added_keys_df = diff_df.filter("_copies > 0")
    if added_keys_df.isEmpty():
        return
    target_df = table.read(near=added_keys_df).withColumns(hash_column)
    inserts_df = _select_surplus_rows(
        source_df, target_df, added_keys_df, match_keys, spec.is_open
    )
    stale_keys_df = semi_join(
        diff_df.filter("_copies < 0"), added_keys_df, spec.keys, nulls_match=True
    )
    if stale_keys_df.isEmpty():
        table.append(inserts_df)
        return
    stale_df = _select_surplus_rows(
        target_df.filter(spec.is_open),
        source_df,
        stale_keys_df,
        match_keys,
        spec.is_open,
    )
    history_table.append(stale_df)
    table.rewrite(
        stale_df,
        lambda df: df.exceptAll(stale_df).unionByName(
            inserts_df, allowMissingColumns=True
        ),
    )


def merge_submissions(table: StoredTable, source_df: DataFrame) -> None:
    """Upsert submissions that are new or have changed upstream.

    An existing submission keeps its load status unless the source status ranks higher. Final statuses take
    precedence, followed by the later processing time.
    """
    if not table.exists():
        table.overwrite(source_df)
        return
    status, processed_at = map(F.col, _LOAD_STATUS_COLUMNS)
    progress = F.struct(
        holds(status.isin(*codes.DONE_STATUSES)).alias("final"), processed_at, status
    )
    upstream = F.struct("fecha_registro", "procesado")
    target_df = table.read().select(
        *_SUBMISSION_KEY, progress.alias("_progress"), upstream.alias("_upstream")
    )
    changes_df = join_on(source_df, target_df, _SUBMISSION_KEY)
    changes_df = changes_df.filter(
        differs(upstream, "_upstream") | (progress > F.col("_progress"))
    )
    max_progress = F.greatest(progress, "_progress")
    changes_df = materialize(
        changes_df.withColumns(
            {name: max_progress[name] for name in _LOAD_STATUS_COLUMNS}
        )
    )
    stale_df = changes_df.filter(all_not_null("_upstream")).select(
        *_SUBMISSION_KEY, "_upstream.*"
    )
    table.replace(stale_df, _SUBMISSION_KEY, changes_df.drop("_progress", "_upstream"))


def _null_safe_hash(columns: Iterable[Column]) -> Column:
    """Hash the columns together with their null indicators, since `xxhash64` skips nulls."""
    return F.xxhash64(
        *(part for column in columns for part in (column.isNull(), column))
    )


def _select_surplus_rows(
    rows: DataFrame,
    other_rows: DataFrame,
    diff_df: DataFrame,
    match_keys: Sequence[str],
    is_open: Column,
) -> DataFrame:
    """For each match key, select as many of `rows` as the absolute row count difference in `diff_df`.

    Only rows without an exact match in `other_rows` qualify. Open rows are selected last, because their
    counterparts may have been modified.
    """
    row_hash = _null_safe_hash(
        F.col(name)
        for name in rows.columns
        if name in (*FILINGS.names, *FILING_LINES.names)
    )
    rows, other_rows = (
        join_on(
            df.select(*match_keys, row_hash.alias("_exact"), *cols),
            diff_df,
            match_keys,
            "inner",
            nulls_match=True,
        )
        for df, cols in (
            (rows, [is_open.alias("_open"), F.struct("*").alias("_row")]),
            (other_rows, []),
        )
    )
    variants_df = (
        rows.groupBy(*match_keys, "_exact", "_open", "_copies")
        .agg(F.count("*").alias("_own"), F.first("_row").alias("_row"))
        .join(other_rows.groupBy("_exact").count(), "_exact", "left")
    )
    surplus = F.greatest(F.col("_own") - F.zeroifnull("count"), F.lit(0))
    preceding_surplus = (
        F.sum(surplus).over(Window.partitionBy(*match_keys).orderBy("_open", "_exact"))
        - surplus
    )
    selected_df = variants_df.select(
        "_row", F.least(surplus, F.abs("_copies") - preceding_surplus).alias("taken")
    )
    return materialize(
        repeat_rows(selected_df, "taken").select("_row.*").drop("_fingerprint")
    )
