"""The warehouse directory containing the tables that jobs write to."""

import logging
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.periods import is_valid_period, timestamp_to_period
from erario.sources import intake
from erario.sources.scratch import create_scratch_folder, scratch_scope
from erario.sources.stored import Partitioning, StoredTable
from erario.sources.tables import extract_path, read_extract

log = logging.getLogger(__name__)

FISCAL_YEAR_PARTITIONING = Partitioning("anio")


def period_partitioning() -> Partitioning:
    """Partition by month to colocate all versions of a tax return. Malformed periods go to the null partition."""
    return Partitioning(
        "period", F.when(is_valid_period("anticipo"), F.col("anticipo"))
    )


class Warehouse:
    """Stored tables under `store_dir`, built from the read-only extract in `data_dir`.

    Headers, statuses and lines are seeded from their extracts, including undeclared columns. After its first commit, a
    stored table is the source of truth, and jobs refresh it with `take_in` before reading it. Without `store_dir`,
    the warehouse uses a scratch folder, so the job is a dry run that persists nothing.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.store_dir = store_dir or create_scratch_folder(spark).path
        self._is_trial = not store_dir
        self._deliveries: dict[str, DataFrame] = {}
        log.info("Tables are stored under %s", self.store_dir)

    def extract(self, name: str, undeclared: bool = False) -> DataFrame:
        """Read the current extract of an input table."""
        return read_extract(self.spark, self.data_dir, name, undeclared)

    def table(
        self,
        name: str,
        partitioning: Partitioning | None = None,
        initial: DataFrame | None = None,
    ) -> StoredTable:
        """Return the stored table with the given name."""
        return StoredTable(
            self.spark, f"{self.store_dir}/{name}", partitioning, initial
        )

    @cached_property
    def filings(self) -> StoredTable:
        """Tax return headers."""
        return self.table("filings", period_partitioning(), self._delivery("filings"))

    @cached_property
    def submissions(self) -> StoredTable:
        """Submissions with their load statuses."""
        by_month_received = Partitioning(
            "month_received", timestamp_to_period("fecha_registro")
        )
        return self.table(
            "submissions", by_month_received, self._delivery("submissions")
        )

    @cached_property
    def filing_lines(self) -> StoredTable:
        """Tax return lines."""
        return self.table(
            "filing_lines", period_partitioning(), self._delivery("filing_lines")
        )

    @scratch_scope()
    def take_in(self, *names: str) -> Self:
        """Incrementally ingest the current extract into `filings`, `submissions` or `filing_lines`.

        Headers and lines replaced by a correction are archived in the table `superseded_<name>`.
        """
        for name in names:
            table = getattr(self, name)
            source_df = self._delivery(name)
            ingestion_log = self.receipts(name, source_df, table)
            if ingestion_log.unchanged():
                continue
            if table.exists():
                if name == "submissions":
                    intake.merge_submissions(table, source_df)
                elif appended_df := ingestion_log.only_added(table.read()):
                    table.append(appended_df)
                else:
                    spec = (
                        intake.header_merge_spec()
                        if name == "filings"
                        else intake.line_merge_spec()
                    )
                    intake.merge_extract(
                        table, source_df, spec, self.table(f"superseded_{name}")
                    )
            ingestion_log.record()
        return self

    def receipts(
        self, name: str, source_df: DataFrame, table: StoredTable
    ) -> intake.IngestionLog:
        """Return the ingestion log of `table` for the extract `name`.

        File tracking is disabled for catalog sources (no files to compare) and dry runs (no subsequent run).
        """
        from_files = (
            extract_path(self.data_dir, name) is not None and not self._is_trial
        )
        return intake.IngestionLog(
            source_df, f"{table.path}/receipts/{name}", from_files
        )

    def _delivery(self, name: str) -> DataFrame:
        """Return the memoized extract, so that a table and its ingestion log share the same file listing."""
        if name not in self._deliveries:
            self._deliveries[name] = self.extract(name, undeclared=True)
        return self._deliveries[name]
