"""SparkSession setup and partition sizing helpers for the library's jobs.

Every job also runs on a caller-provided session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Unlike legacy INT96, these timestamps have statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keeps streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every load reuses the same few hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` and the cluster configuration override the defaults."""
    overrides = list((settings or {}).items())
    # The cluster configuration is only available once the JVM is attached.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(name, value)
    if master is not None:
        conf.setMaster(master)
    return SparkSession.builder.appName("spreadhouse").config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``; for a scan, the total input file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_splits(df: DataFrame) -> float:
    """Estimate the number of full-size input splits for ``df``; unknown sizes count as 0."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    known_bytes = sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
    return known_bytes / sql_conf.filesMaxPartitionBytes()


def estimate_heavy_task_count(df: DataFrame, *, growth: int = 1) -> int:
    """Estimate the task count for a shuffle of small, costly rows that Spark would over-coalesce.

    Uses one task per core, or more if each task would otherwise get more than one input split.
    When rows expand by a factor of ``growth`` within a task, each gets ``1 / growth`` of a split.
    """
    tasks_by_size = int(growth * estimate_input_splits(df))
    return max(df.sparkSession.sparkContext.defaultParallelism, tasks_by_size)


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
