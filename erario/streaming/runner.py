"""Read a streaming job's input and write its micro-batches to a stored table."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.schemas import TABLE_SCHEMAS
from erario.sources.folders import Folder
from erario.sources.scratch import materialize, scratch_scope
from erario.sources.stored import StoredTable
from erario.sources.warehouse import Warehouse
from erario.streaming.latest import LatestRowStore

BatchHandler = Callable[[DataFrame, int], None]
# By default Spark ignores a file that is a week older than the newest one that it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """The input source of a streaming job.

    If `inbox` is set, the job reads the Parquet files that arrive in `<inbox>/<table>`. Otherwise, each run streams
    the extract rows that no earlier run has ingested, in about `batches` micro-batches. A job can then switch to an
    inbox, but later extracts must not repeat the inbox's rows. If a trigger `interval` such as "5 minutes" is set,
    the job keeps running; otherwise it stops after processing all available data.
    """

    inbox: str | None = None
    batches: int = 3
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, warehouse: Warehouse, name: str, table: StoredTable) -> DataFrame:
        """Read input table `name` as a stream with its declared schema, for the job that writes to `table`."""
        if self.inbox:
            input_dir = f"{self.inbox}/{name}"
            max_files = self.files_per_batch
        else:
            input_dir, max_files = self._receive_extract(warehouse, name, table)
        reader = warehouse.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE
        )
        # With a glob pattern, unlike a directory path, Spark accepts a checkpoint that lists files from another path.
        return reader.parquet(f"{input_dir}/*.parquet").select(
            *TABLE_SCHEMAS[name].names
        )

    def run(
        self,
        stream: DataFrame,
        table: StoredTable,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch to `handler`, resuming from the checkpoint stored with the table.

        Spark replays the last batch on restart. The batch is skipped if the table's last commit already records it.
        """

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Even a skipped batch must be evaluated so that Spark saves its state. Reading it back through
            # the job's own session restores adaptive query execution, which stateful streams disable.
            materialized_df = materialize(batch_df, table.spark)
            if not table.includes_batch(batch_id):
                handler(materialized_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", f"{table.path}/checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(
        self, aggregation: DataFrame, table: StoredTable, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the groups that each batch changes in a streaming aggregation, and return the table."""
        self.run(
            aggregation,
            table,
            lambda batch_df, batch_id: table.upsert(batch_df, keys, batch_id=batch_id),
            "update",
        )
        return table.read()

    def maintain_log(
        self, aggregation: DataFrame, table: StoredTable, keys: Sequence[str]
    ) -> DataFrame:
        """Like `maintain`, but write a changelog versioned by `batch`, for updates scattered across the table."""
        latest_store = LatestRowStore(table, keys, ["batch"])

        def add_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_store.add(
                batch_df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
            )

        self.run(aggregation, table, add_batch, "update")
        return latest_store.read().drop("batch")

    @scratch_scope()
    def _receive_extract(
        self, warehouse: Warehouse, name: str, table: StoredTable
    ) -> tuple[str, int]:
        """Append the extract's new rows to the staging directory. Return its path and the number of files per batch.

        A stream tracks files only by name, so it cannot read directly from the extract, whose files may be replaced.
        """
        incoming = warehouse.extract(name)
        staging_dir = Folder(warehouse.spark, f"{table.path}/received/{name}")
        receipts = warehouse.receipts(name, incoming, table)
        staged_file_count = len(staging_dir.names())
        if not receipts.unchanged():
            if staged_file_count:
                staged = warehouse.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                    staging_dir.path
                )
                incoming = receipts.only_added(staged) or materialize(
                    incoming.exceptAll(staged)
                )
            if (row_count := incoming.count()) or not staged_file_count:
                writer = incoming.write.option(
                    "maxRecordsPerFile", math.ceil(row_count / self.batches)
                )
                writer.mode("append").parquet(staging_dir.path)
            receipts.record()
        return staging_dir.path, math.ceil(
            (len(staging_dir.names()) - staged_file_count or staged_file_count)
            / self.batches
        )


REPLAY_SOURCE = Feed()
