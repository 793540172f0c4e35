"""SparkSession configuration and runtime utilities for jobs."""

import gc
import logging
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which defeats skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Cache generated code to avoid recompiling it for every micro-batch and iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("listenlab")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL config overrides, leaving the original session unchanged."""
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose input size understates its cost."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action within the context finishes.

    Otherwise an iterative job accumulates shuffle files until the next garbage collection.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def release_finished_jobs(spark: SparkSession) -> None:
    """Release the resources of finished jobs so they do not build up across iterative algorithms.

    Spark retains their broadcasts and shuffle files until the driver runs garbage collection,
    which it only forces every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
    _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    """Return the driver's freed native memory to the OS, if the JVM supports it.

    Compiling a long series of jobs leaves a growing amount of freed memory in the C allocator.
    Garbage collection cannot reclaim it, but it counts towards the container's memory limit.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    # The MBean server's class is private, so look up the method on its public interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServerConnection"
    ).getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_args = new_array(jvm.java.lang.Object, invoke_method.getParameterCount())
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    try:
        result = invoke_method.invoke(mbean_server, invoke_args)
    except Py4JJavaError as error:
        result = error.java_exception.getCause().toString()
    logger.debug("trimming the driver's native heap: %s", result)


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], max_workers: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions run at once unless ``max_workers`` limits the concurrency.
    """
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
