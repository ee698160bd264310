"""Exactly-once micro-batch output for streaming jobs.

Streaming aggregations run in ``update`` mode and hand each micro-batch's
changed rows to :func:`changelog_writer`, which writes them, tagged with the
batch id, into ``<path>/batch=<id>``.  A batch that is replayed after a
failure or restart overwrites its own folder, so no row is ever written
twice.  :func:`latest_rows` reads the current table back: for every key, the
row of the latest batch that changed it.

Each batch writes only the keys it changed, so the cost of a batch follows
the batch, not the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.operators.ranking import best_per_group, order_key
from salesmart.warehouse.store import holds_no_data

BATCH = "batch"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`changelog_writer`, with their ``batch`` column."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not holds_no_data(error):
            raise
        with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.IntegerType())])
        return spark.createDataFrame([], with_batch)


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """For each key, the row written by the latest batch that changed it."""
    rows = read_batches(spark, path, schema)
    payload = [f.name for f in schema.fields if f.name not in keys]
    return best_per_group(rows, keys, [order_key(BATCH, descending=True)], payload)


def all_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row written by any batch, without the batch column."""
    return read_batches(spark, path, schema).select(*schema.fieldNames())


def run_until_done(writer) -> None:
    """Start a streaming write, process everything available, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


__all__ = [
    "all_rows",
    "batch_folder",
    "changelog_writer",
    "latest_rows",
    "read_batches",
    "run_until_done",
]
