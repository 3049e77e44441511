"""SparkSession factory with defaults tuned for the jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job has a single session. With an isolated class loader, codegen makes a remote call per class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Folds, iterations and micro-batches reuse their plans, which together exceed the default 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "tabml", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Cluster, memory and `spark.checkpoint.dir` are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
