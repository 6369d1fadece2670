"""SparkSession setup with this library's default configuration, and concurrent execution of Spark actions."""

import socket
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches repeat many small query plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Tally aggregations have far more groups than fit in the first-level hash map, which hashes long keys bytewise.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Recording a Python call site for every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
LOCAL_DEFAULTS = {
    # A single JVM runs all tasks, so favour throughput over short GC pauses or a small initial footprint.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m",
    # TCP adds a fixed overhead of about 50 ms to every Python task.
    "spark.python.unix.domain.socket.enabled": str(hasattr(socket, "AF_UNIX")).lower(),
}
# PySpark looks up one of these JVM classes and its method for every expression, taking a third of plan build time.
_HELPER_CLASSES = (
    "org.apache.spark.sql.functions",
    "functions",
    "PythonUtils",
    "PythonSQLUtils",
)


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    local_config = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tallymap").config(
        map={**DEFAULTS, **local_config, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for name in _HELPER_CLASSES:
        if name not in vars(spark._jvm):
            setattr(spark._jvm, name, _CachedJvmClass(getattr(spark._jvm, name)))
    return spark


class _CachedJvmClass:
    """Proxy for a JVM class that caches method lookups."""

    def __init__(self, java_class):
        self._java_class = java_class

    def __getattr__(self, name: str):
        setattr(self, name, method := getattr(self._java_class, name))
        return method


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently, so one job can start while another's last tasks finish.

    Returns results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for stages that are expensive relative to their shuffle size.

    Without an explicit count, adaptive query execution would coalesce such a stage into too few partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
