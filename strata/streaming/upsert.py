"""Keyed tables that streams only add to.

A micro-batch writes its own rows and nothing else; readers pick the winning
row of each key. A batch that is replayed after a stop adds rows that are
there already, which changes no winner. ``AppendedTable.replace`` compacts a
table to its winners now and then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.files import TableStore


class AppendedTable:
    """One table of a store, with a declared schema, so that it can be read before any row has arrived."""

    def __init__(self, store: TableStore, name: str, schema: StructType | str, partition_by: Sequence[str] = ()):
        self.store, self.name, self.schema, self.partition_by = store, name, schema, list(partition_by)

    def add(self, rows: DataFrame) -> None:
        target = self.store.path(self.name) or f"{self.store.root}/{self.name}/v=1"
        rows.write.mode("append").partitionBy(*self.partition_by).parquet(target)

    def read(self) -> DataFrame:
        path = self.store.path(self.name)
        if path is None:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(path)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the table's next version. No stream may add to the table meanwhile."""
        self.store.write(self.name, rows, self.partition_by)


def replace_batch_partition(rows: DataFrame, target: str, batch_id: int) -> None:
    """Write a batch's side output under ``batch_id=<n>``, replacing that batch's rows on a replay."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has arrived, then stop; progress is kept in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
