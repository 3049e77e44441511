"""Intermediate tables materialized in shared storage so that they survive executor loss."""

import logging
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tabml.sources.filesystem import resolve_hadoop_path
from tabml.sources.tables import read_with_spark, save_table

log = logging.getLogger(__name__)

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabml-"))
    return sc.getCheckpointDir()


def new_persistent_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder that is not cleaned up automatically."""
    path = _generate_unique_path(spark, prefix)
    log.info("%s goes to %s", prefix, path)
    return path


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, deleted when the `scratch_scope` or the application exits."""
    parent = _generate_unique_path(spark, prefix)
    fs, hadoop_path = resolve_hadoop_path(spark, parent)
    fs.mkdirs(hadoop_path)
    if (cleanup := _cleanup.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup.callback(fs.delete, hadoop_path, True)
    return f"{parent}/data"


def materialize(table: DataFrame, compact: bool = False) -> DataFrame:
    """Compute a table once, write it to a path from `new_scratch_folder` and return the stored copy.

    Downstream plans get accurate size statistics and column pruning. `compact` uses stronger compression, which is
    worthwhile for text-heavy tables.
    """
    path = new_scratch_folder(table.sparkSession, "intermediate")
    (table.write.option("compression", "zstd") if compact else table.write).parquet(
        path
    )
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables that `build` materialized."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the `with` block on exit. Long-running streams need this cleanup."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def checkpoint_table(
    table: DataFrame, base_path: str | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Write a table to a new persistent `dfCp...` folder under `base_path` and return the stored copy.

    Any format other than `json` is treated as Parquet. The copy is read with the original schema, without inference.
    """
    spark = table.sparkSession
    file_format = "json" if file_format == "json" else "parquet"
    path = f"{base_path or get_checkpoint_folder(spark)}/dfCp{time.time_ns() // 1_000_000}-{uuid.uuid4().hex[:8]}"
    save_table(table, path, file_format, max_files=0, mode="errorifexists")
    return read_with_spark(spark, path, file_format, schema=table.schema)
