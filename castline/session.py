"""Helpers for creating the CLI's Spark session and sharing a session between jobs."""

import gc
import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyspark
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

T = TypeVar("T")

KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # A stream that checkpoints a DataFrame in every micro-batch would otherwise fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile longer methods, so very wide tables run faster without whole-stage codegen.
    _METHOD_LIMIT: "8000",
}


def build_session(
    app_name: str,
    settings: Mapping[str, str],
    with_kafka: bool = False,
    log_level: str = "WARN",
) -> SparkSession:
    """Get or create a session with `settings`. Master and memory come from `spark-submit` unless overridden."""
    kafka_settings = {"spark.jars.packages": KAFKA_CONNECTOR} if with_kafka else {}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **kafka_settings, **settings})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel(log_level)
    return spark


def release_memory(spark: SparkSession) -> None:
    """Free JVM objects that Python no longer references. A full GC is needed to also shrink the heap."""
    gc.collect()
    # Py4J notifies the JVM of released references once per second.
    time.sleep(1.5)
    spark._jvm.System.gc()
    trim_native_memory(spark)


def trim_native_memory(spark: SparkSession) -> bool:
    """Release the JVM's freed native memory to the OS, like `jcmd System.trim_native_heap`, if supported.

    The C allocator retains freed memory per thread, which accumulates over hundreds of small jobs.
    """
    java_lang = spark._jvm.java.lang
    arguments = spark.sparkContext._gateway.new_array(java_lang.Object, 4)
    arguments[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot resolve methods on a class that its Java module does not export, so look this one up on the interface.
    methods = java_lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            java_lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JError:
        return False
    return True


def apply_codegen_method_limit(spark: SparkSession) -> None:
    """Apply the default codegen method size limit to an externally created session, unless one is already set."""
    if spark.conf.get(_METHOD_LIMIT, None) is None:
        spark.conf.set(_METHOD_LIMIT, DEFAULT_SETTINGS[_METHOD_LIMIT])


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 6
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Iterative training leaves executors idle between passes, so other jobs can use that capacity.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(pyspark.inheritable_thread_target(spark)(job)) for job in jobs
        ]
        return [future.result() for future in futures]
