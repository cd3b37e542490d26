"""Streaming jobs for filing headers and lines.

State is kept in the stored table. Each micro-batch is combined with the stored rows that it can affect and
goes through the same transformation as in the batch job. Only changed rows are written back.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import codes
from erario.functions.logic import differs, all_not_null, nulls_high_sort_keys
from erario.functions.text import parse_number
from erario.operators.joins import anti_join, join_on, semi_join, force_shuffle_if_large
from erario.operators.versions import AMENDMENT, first_per_key, greatest_per_key
from erario.plans.conversion.rules import (
    AMOUNTS,
    CONVERTED_COLUMNS,
    REPORTED_COLUMNS,
    convert_lines,
    get_qualifying_headers,
    get_rejected_lines,
)
from erario.plans.loading.jobs import HeaderLoad
from erario.plans.loading.records import TRANSACTION
from erario.plans.loading.rules import DEFAULT_SCOPE, LoadScope
from erario.plans.returns.variations import (
    PREVIOUS_COLUMNS,
    comparison_columns,
    line_variations,
)
from erario.schemas import LINE_KEY, LINE_ITEM_KEY, SERIES_KEY, VERSION_KEY
from erario.sources.intake import merge_submissions
from erario.sources.scratch import materialize, scratch_scope
from erario.sources.warehouse import Warehouse, period_partitioning
from erario.streaming.latest import LatestRowStore
from erario.streaming.runner import REPLAY_SOURCE, Feed

HEADER_SUMMARY_COLUMNS = (
    "cuit",
    "anticipo",
    "numero_rectificativa",
    "fecha_presentacion",
    "transaccion_afip",
    "tipo_contri",
    "razon_social",
    "impuesto_determinado",
    "base_imponible_pais",
    "impuesto_pais",
    "fecha_vencimiento",
    "cm04",
    "ultima_presentacion",
)
_STATUS_COLUMNS = (TRANSACTION, "procesado", "procesado_analitic")


def load_headers_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feed: Feed = REPLAY_SOURCE,
    scope: LoadScope = DEFAULT_SCOPE,
    latest_rule: str = "count",
) -> DataFrame:
    """Run the header load on each micro-batch of submissions and return a summary of all headers.

    Each batch gets its own load timestamp and retries earlier failures. The load is idempotent,
    so replayed batches need no special handling.
    """
    warehouse = Warehouse(spark, data_dir, store_dir).take_in("filings")
    processed_batch_ids = []

    def load_batch(submissions: DataFrame, batch_id: int) -> None:
        # A submission may be redelivered after it is processed upstream, even within the same batch.
        dedup_order = [F.col("procesado") == codes.YES, *submissions.columns]
        merge_submissions(
            warehouse.submissions,
            greatest_per_key(submissions, [TRANSACTION], dedup_order),
        )
        HeaderLoad(warehouse, datetime.now(), scope, latest_rule).run()
        processed_batch_ids.append(batch_id)

    feed.run(
        feed.read(warehouse, "submissions", warehouse.submissions),
        warehouse.submissions,
        load_batch,
    )
    if not processed_batch_ids and warehouse.submissions.exists():
        # Even with no new submissions, records may have arrived for a pending one.
        HeaderLoad(warehouse, datetime.now(), scope, latest_rule).run()
    return warehouse.filings.read().select(*HEADER_SUMMARY_COLUMNS)


class VariationTracker:
    """Incrementally maintains `line_variations` to match a full recomputation over all lines received so far.

    A batch skips partitions before its earliest month. The preceding values of a series come from its next stored
    line, which includes its previous values, or else from `series_ends`, which holds each series' latest values.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("line_variations", period_partitioning())
        self.ends = LatestRowStore(
            warehouse.table("series_ends"),
            SERIES_KEY,
            [*nulls_high_sort_keys("anticipo"), "batch"],
        )

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert a batch. `series_ends` is written first because the main table's commit marks the batch as done."""
        changed = materialize(
            self._changes(lines, batch_id)
            if self.table.exists()
            else line_variations(lines)
        )
        if not self.ends.table.includes_batch(batch_id):
            series_ends = changed.select(
                *SERIES_KEY,
                "anticipo",
                *PREVIOUS_COLUMNS,
                F.lit(batch_id).cast("long").alias("batch"),
            )
            self.ends.add(
                greatest_per_key(
                    series_ends, SERIES_KEY, nulls_high_sort_keys("anticipo")
                ),
                batch_id,
            )
        self.table.upsert(changed, [*SERIES_KEY, "anticipo"], batch_id=batch_id)

    def _changes(self, lines: DataFrame, batch_id: int) -> DataFrame:
        (min_period,) = lines.agg(F.min("anticipo")).first()
        recent = self.table.read_partitions(
            lambda period: min_period is not None and period >= min_period
        )
        recent = recent.filter(
            F.col("anticipo").isNull() | (F.col("anticipo") >= min_period)
        )
        stored = materialize(semi_join(recent, lines, SERIES_KEY, nulls_match=True))

        previous_ends = (
            self.ends.table.read()
            .filter(F.col("batch") < batch_id)
            .withColumnsRenamed(PREVIOUS_COLUMNS)
        )
        series_ends = self.ends.latest(
            semi_join(previous_ends, lines, SERIES_KEY, nulls_match=True)
        )
        candidates = (
            stored.withColumn("batch", F.lit(None))
            .select(series_ends.columns)
            .union(series_ends)
        )
        baseline = first_per_key(
            candidates,
            SERIES_KEY,
            [F.asc_nulls_first("batch"), F.asc_nulls_last("anticipo")],
        )
        baseline = baseline.select(
            *SERIES_KEY, F.struct(*PREVIOUS_COLUMNS.values()).alias("leading")
        )

        # An incoming line has a null `before`, so it counts as a change only if it supersedes the stored line.
        comparison = F.struct(
            *(name for name in stored.columns if name not in lines.columns)
        )
        stored = stored.select(*lines.columns, comparison.alias("before"))
        combined = stored.unionByName(lines, allowMissingColumns=True)
        recomputed = line_variations(
            join_on(combined, baseline, SERIES_KEY, nulls_match=True), F.col("leading")
        )
        return recomputed.filter(differs("before", comparison)).drop(
            "before", "leading"
        )


def filing_variations_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Incrementally update `line_variations`, which compares each current line with its previous filed period."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    tracker = VariationTracker(warehouse)
    feed.run(
        feed.read(warehouse, "filing_lines", tracker.table), tracker.table, tracker.add
    )
    return tracker.table.read().select(
        *SERIES_KEY, "anticipo", AMENDMENT, *comparison_columns(*AMOUNTS)
    )


class LineConverter:
    """Maintains `monthly_lines` and `monthly_line_rejects` to match a full conversion of all lines received so far.

    A late-arriving line can change the following month or make a converted line ambiguous. Every stored line
    therefore keeps its original values in `received` and is always converted from those. A batch reads only its own
    months and the adjacent ones.
    """

    def __init__(self, warehouse: Warehouse):
        self.lines = warehouse.table("monthly_lines", period_partitioning())
        self.rejects = warehouse.table("monthly_line_rejects", period_partitioning())
        self._headers = warehouse.table("monthly_line_headers")

    @scratch_scope()
    def use_headers(self, filings: DataFrame, submissions: DataFrame) -> None:
        """Snapshot the header and status columns that batches need, and reconvert taxpayers whose snapshot changed.

        Most taxpayers never declare year-to-date. Their headers are excluded and their lines are stored unchanged.
        """
        headers = semi_join(
            filings, get_qualifying_headers(filings, submissions), ["cuit"]
        )
        headers = headers.select(
            *VERSION_KEY, "anticipo", "fecha_presentacion", "cm04", TRANSACTION
        )
        statuses = force_shuffle_if_large(submissions.select(*_STATUS_COLUMNS))
        headers = materialize(join_on(headers, statuses, [TRANSACTION]).distinct())
        if self.lines.exists():
            previous = self._headers.read()
            changed_taxpayers = materialize(
                headers.subtract(previous)
                .union(previous.subtract(headers))
                .select("cuit")
                .distinct()
            )
            if changed_taxpayers.isEmpty():
                return
            self._store(
                self._convert(
                    _restore_original_values(
                        semi_join(self.lines.read(), changed_taxpayers, ["cuit"])
                    ),
                    headers,
                )
            )
        self._headers.overwrite(headers)

    def add(self, incoming: DataFrame, batch_id: int) -> None:
        """Convert a batch and reconvert the stored lines for the same items in the same and following month."""
        incoming = incoming.withColumns(
            {
                "received": F.struct(*CONVERTED_COLUMNS),
                "reason": F.lit(None).cast("string"),
            }
        )
        headers = self._headers.read()
        convertible = materialize(semi_join(incoming, headers, ["cuit"]))
        lookup_keys = _get_items_at_month_offsets(convertible, -1, 0, 1)
        stored = (
            self.lines.read(near=lookup_keys)
            if self.lines.exists()
            else incoming.filter(F.lit(False))
        )
        lines = _restore_original_values(
            _filter_lines_by_items(stored, lookup_keys)
        ).unionByName(convertible, allowMissingColumns=True)
        results = _filter_lines_by_items(
            self._convert(lines, headers),
            _get_items_at_month_offsets(convertible, 0, 1),
        )
        self._store(results, anti_join(incoming, headers, ["cuit"]), batch_id)

    @staticmethod
    def _convert(lines: DataFrame, headers: DataFrame) -> DataFrame:
        lines = materialize(lines.drop("reason"))
        headers = materialize(semi_join(headers, lines, ["cuit"]))
        return convert_lines(lines, headers, headers.select(*_STATUS_COLUMNS))

    def _store(
        self,
        results: DataFrame,
        passthrough: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Write rejects before lines, because the lines table's commit marks the batch as done."""
        # Lines have no unique id, so all lines that share a key with a changed line are replaced together.
        changed = results.filter(differs("before", _outcome_struct())).hint("merge")
        affected = materialize(semi_join(results, changed, LINE_KEY, nulls_match=True))
        self.rejects.replace(affected, LINE_KEY, get_rejected_lines(affected))
        inserts = (
            affected.drop("before").unionByName(passthrough)
            if passthrough
            else affected.drop("before")
        )
        self.lines.replace(
            affected.filter(all_not_null("before")), LINE_KEY, inserts, batch_id
        )


def _get_items_at_month_offsets(lines: DataFrame, *offsets: int) -> DataFrame:
    """Return each line's item key at each `month` offset, once per `anticipo` partition (zero-padded and null)."""
    month = F.explode(
        F.array(
            *(F.try_add(parse_number("anticipo"), F.lit(offset)) for offset in offsets)
        )
    ).alias("month")
    partition_values = F.explode(F.array(F.format_string("%06d", "month"), F.lit(None)))
    return lines.select("cuit", *LINE_ITEM_KEY, month).withColumn(
        "anticipo", partition_values
    )


def _filter_lines_by_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    with_month = lines.withColumn("month", parse_number("anticipo"))
    return semi_join(
        with_month,
        force_shuffle_if_large(items),
        ["cuit", *LINE_ITEM_KEY, "month"],
        nulls_match=True,
    ).drop("month")


def _restore_original_values(stored: DataFrame) -> DataFrame:
    """Reset stored lines to their `received` values, saving the previous conversion outcome in `before`."""
    return stored.withColumns(
        {
            **{name: F.col("received")[name] for name in CONVERTED_COLUMNS},
            "before": _outcome_struct(),
        }
    )


def _outcome_struct() -> Column:
    return F.struct(*CONVERTED_COLUMNS, "reason")


def decumulate_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Convert incoming year-to-date lines to monthly values, recomputing a month when its prior line arrives late."""
    warehouse = Warehouse(spark, data_dir, store_dir).take_in("filings", "submissions")
    converter = LineConverter(warehouse)
    converter.use_headers(warehouse.filings.read(), warehouse.submissions.read())
    feed.run(
        feed.read(warehouse, "filing_lines", converter.lines),
        converter.lines,
        converter.add,
    )
    return converter.lines.read().select(*REPORTED_COLUMNS, *CONVERTED_COLUMNS)
