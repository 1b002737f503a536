"""Spark session configuration tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These can only be set at session startup.
STARTUP_SETTINGS = {
    # The jobs share most of their generated code; caching it avoids recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression triples the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

RUNTIME_DEFAULTS = {
    # A cube row takes two or three bytes in Parquet, so Spark's minimum split size of 4 MB holds
    # over a million rows. A lower minimum lets a mid-sized cube use every core.
    "spark.sql.files.openCostInBytes": "256k",
    # Sums are small but CPU-intensive (cleaning, exact division), so avoid coalescing small shuffles into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM never JIT-compiles larger methods; such stages run many times faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late rows, so their state is unbounded and should be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target shuffle bytes per task for labels and sums. They expand roughly 20x in the task's hash tables.
SMALL_TASK_BYTES = 4 << 20


def build_session(
    name: str = "panelkit", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration and ``settings`` take precedence over the runtime defaults."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in RUNTIME_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings within a block. Other threads see them too, so they must not affect query results."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_tasks(spark: SparkSession, min_partitions: int) -> AbstractContextManager:
    """Use at least ``min_partitions`` shuffle partitions in a block, coalescing only up to :data:`SMALL_TASK_BYTES`."""
    n_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    overrides = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
    }
    return temporary_settings(spark, overrides)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
