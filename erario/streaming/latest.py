"""Merge-on-read storage for keyed updates that span all partitions, avoiding a full table rewrite on every batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from erario.functions import ColumnOrName
from erario.operators.versions import greatest_per_key
from erario.sources.stored import StoredTable

BATCHES_PER_COMPACTION = 48


class LatestRowStore:
    """Tracks the latest row per key (the greatest by `order`), using append-only writes and periodic compaction."""

    def __init__(
        self, table: StoredTable, keys: Sequence[str], order: Sequence[ColumnOrName]
    ):
        self.table = table
        self._keys = keys
        self._order = order

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch without reading or rewriting existing rows, unless a compaction is due."""
        if batch_id % BATCHES_PER_COMPACTION == 0 and self.table.exists():
            self.table.overwrite(self.read())
        self.table.append(rows, batch_id)

    def read(self) -> DataFrame:
        """Read the latest row per key."""
        return self.latest(self.table.read())

    def latest(self, rows: DataFrame) -> DataFrame:
        """Deduplicate a subset of the table's rows, keeping the latest per key."""
        return greatest_per_key(rows, self._keys, self._order)
