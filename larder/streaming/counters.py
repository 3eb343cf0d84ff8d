"""Persistent counters that apply each micro-batch exactly once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from larder.scale.workspace import checkpoint
from larder.sources.keyed_table import KeyedTable

INITIAL_BATCH_ID = -1
_LAST_BATCH = "last_batch"


class CounterTable:
    """A table of counts by key. ``keys`` maps each key column to its SQL type.

    Each row stores the ID of the last batch applied to it, so retrying a batch after a restart is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Mapping[str, str],
        counts: Sequence[str],
    ) -> None:
        column_types = {**keys, **dict.fromkeys([*counts, _LAST_BATCH], "long")}
        self.table = KeyedTable(
            spark, path, list(keys), ", ".join(map(" ".join, column_types.items()))
        )
        self.counts = counts

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Apply a batch of deltas, which may contain duplicate keys. Only the affected rows are written."""
        combined = deltas.withColumn(_LAST_BATCH, lit(None).cast("long"))
        if self.table.exists():
            combined = checkpoint(combined)
            combined = combined.unionByName(
                self.table.read(combined.select(*self.table.keys))
            )
        totals = combined.groupBy(*self.table.keys).agg(
            *(F.sum(name).alias(name) for name in self.counts),
            F.max(_LAST_BATCH).alias(_LAST_BATCH)
        )
        is_new_batch = coalesce(col(_LAST_BATCH) < batch_id, lit(True))
        self.table.upsert(
            totals.filter(is_new_batch).withColumn(
                _LAST_BATCH, lit(batch_id).cast("long")
            )
        )
        self.table.compact_if_scattered()

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current keys and counts; see :meth:`KeyedTable.read`."""
        return self.table.read(keys_df).drop(_LAST_BATCH)
