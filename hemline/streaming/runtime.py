"""Helpers for reading file streams and starting queries that incrementally update tables.

Each job stores its checkpoint and tables under one directory and resumes from there. By default it
processes the available data and stops; with ``every`` set to a trigger interval such as
``"1 minute"``, it keeps running.

No job sets a watermark, because purchases can arrive weeks late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hemline.sources.batch_store import BatchStore, Upsert

# State never expires, so store it off-heap in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``folder``, leaving the session config unchanged."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_commit_stream(
    changes: DataFrame,
    folder: str,
    commit_batch: Callable[[BatchStore, int, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Pass each batch's changed rows to ``commit_batch``, skipping already committed batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch_df.sparkSession, folder)
        if store.has(batch_id):
            # Force evaluation: Spark only commits a batch's state when its rows are consumed.
            batch_df.write.save(format="noop", mode="append")
        else:
            commit_batch(store, batch_id, batch_df)

    writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(changes.sparkSession, writer, folder, every)


def start_upsert_stream(
    totals: DataFrame,
    folder: str,
    table_name: str,
    keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a stored table. Each batch writes only changed rows."""

    def commit_batch(store: BatchStore, batch_id: int, batch_df: DataFrame) -> None:
        store.commit(batch_id, **{table_name: Upsert(batch_df, keys)})

    return start_commit_stream(totals, folder, commit_batch, every)


def read_stored_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a job's table as of its last committed batch."""
    df = BatchStore(spark, folder).read(table)
    if df is None:
        raise FileNotFoundError(f"no batch has written {table} under {folder} yet")
    return df
