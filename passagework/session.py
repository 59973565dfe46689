"""Spark session defaults tuned for this library. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Multi-step jobs generate more classes than the default codegen cache of 100 entries holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# In local mode, Unix domain sockets reduce Python worker latency, and parallel GC is faster for batch jobs.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is left to `spark-submit`."""
    builder = SparkSession.builder.appName("passagework").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already sets a limit.

    Files, full texts and large vectors fill the default 64 MiB batch, and each worker uses several times
    the batch size in memory. Spark reads the setting at execution time, so it is not reset afterwards.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
