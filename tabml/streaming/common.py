"""Sources, triggers and sinks shared by the streaming jobs.

Every job stores its table and its `checkpoint` under one output directory, and returns the running query. With a
trigger `interval` such as "1 minute" it runs until stopped; without one it processes the available data and terminates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabml.schemas import Schema, to_ddl
from tabml.sources.filesystem import exists
from tabml.sources.tables import empty_table

_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    pattern = parent + separator + "{" + name + "}"
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint under `output`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_update_stream(
    aggregates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's changed aggregates to `process_batch`.

    The state can exceed executor memory, so RocksDB is used unless the session configures another state store.
    """
    conf = aggregates.sparkSession.conf
    defaults = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in _STATE_STORE_CONFIG.items()
    }
    missing_keys = [key for key in defaults if conf.get(key, None) is None]
    for key in missing_keys:
        conf.set(key, defaults[key])
    try:
        return start(
            aggregates.writeStream.outputMode("update").foreachBatch(process_batch),
            output,
            interval,
        )
    finally:
        for key in missing_keys:
            conf.unset(key)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to a Parquet table as its own partition. A replay overwrites it, so the write is idempotent."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read all batches written so far."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)
