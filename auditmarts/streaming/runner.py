"""Shared streaming utilities: landing directory reads, checkpointing and idempotent batch writes."""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditmarts.session import where_unset
from auditmarts.sources.inputs import SCHEMAS
from auditmarts.sources.published import Table
from auditmarts.sources.storage import Location, temporary_folder
from auditmarts.sources.warehouse import Warehouse

# Store state on executor disks rather than on the JVM heap, and checkpoint only the changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_FILES_PER_BATCH = 1000

_QUERY, _LAST_BATCH = "query", "last_batch"


class BatchId(NamedTuple):
    """A micro-batch identifier: the query ID from the checkpoint and the batch number within that query."""

    query: str
    number: int


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the input schema for ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    ).parquet(str(folder))


def start(
    name: str,
    stream_df: DataFrame,
    output_mode: str,
    handle_batch: Callable[[DataFrame, BatchId], None],
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``handle_batch`` on each micro-batch, triggering every ``interval`` or, if unset, with ``availableNow``.

    The checkpoint is stored in the warehouse alongside the target tables, so a restarted job resumes
    where it stopped. Spark replays the interrupted batch, so ``handle_batch`` must be idempotent.

    Each batch is first materialized to shared storage. This lets the handler read it repeatedly
    without accessing the state store again, and lets its joins use adaptive query execution, which
    Spark disables in stateful queries.
    """
    checkpoint = Location(warehouse.spark, f"{warehouse.root}/checkpoints/{name}")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId(
            json.loads((checkpoint / "metadata").read_text())["id"], batch_number
        )
        with temporary_folder(warehouse.spark, name) as folder:
            batch_df.write.parquet(folder)
            handle_batch(
                warehouse.spark.read.schema(batch_df.schema).parquet(folder), batch_id
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with where_unset(stream_df.sparkSession, STATE_STORE_DEFAULTS):
        return writer.start(checkpointLocation=checkpoint.uri)


def is_new_batch(table: Table, batch_id: BatchId) -> bool:
    """Return whether this batch is newer than the last ``batch_metadata`` committed to ``table``.

    A new checkpoint restarts batch numbers at 0 and reprocesses all input, so it cannot resume an existing table.
    """
    metadata = table.version().notes
    if metadata.get(_QUERY, batch_id.query) != batch_id.query:
        raise RuntimeError(
            f"{table.path} was filled under another checkpoint: restore that, or start a new warehouse"
        )
    return batch_id.number > metadata.get(_LAST_BATCH, -1)


def batch_metadata(batch_id: BatchId) -> dict:
    return {_QUERY: batch_id.query, _LAST_BATCH: batch_id.number}


def append_once(table: Table, df: DataFrame, batch_id: BatchId) -> None:
    """Append a batch unless it is already committed. The rows and batch number are published atomically."""
    if is_new_batch(table, batch_id):
        table.append(df, batch_metadata(batch_id))
