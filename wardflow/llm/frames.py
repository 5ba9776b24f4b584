"""Helpers for materializing intermediate DataFrames and minimizing shuffle in large joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.joins import bloom_filter_by_keys, bloom_exclude_by_keys
from wardflow.session import work_folder

# Maximum number of 64-bit ids to broadcast (8 MB of values).
MAX_BROADCAST_IDS = 1_000_000

# Each task holds two copies of its batch outside the JVM heap, so jobs use smaller Arrow batches
# than Spark's 64 MB default, unless the session already sets a size.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "4m"

# Small shuffles that feed compute-heavy stages set an explicit partition count to avoid coalescing.
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet in shared storage and read it back.

    Small row groups limit writer and reader memory usage when rows are large.
    """
    spark = df.sparkSession
    path = path or work_folder(spark, "corpus")
    df.write.option("parquet.block.size", 8 << 20).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def clone_session_with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that deletes shuffle files as soon as each query finishes.

    Spark otherwise keeps them until the driver runs garbage collection, so a job with many
    materialized steps needs disk for all their shuffles at once. The original session is unchanged.
    """
    cloned_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(name, value)
    cloned_session.conf.set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    return cloned_session


def trigger_executor_gc(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors to release unused heap to the OS.

    A JVM otherwise retains its peak heap from earlier jobs, leaving less memory for the next job's
    Python workers. Only one task is launched per core, so a busy executor may be missed.
    """
    num_cores = spark.sparkContext.defaultParallelism
    gc_df = spark.range(num_cores).select(
        F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    )
    gc_df.write.format("noop").mode("append").save()


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return a DataFrame with the same plan, bound to another session in the same application."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def split_by_ids(df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match an id in the materialized ``ids_df`` and rows that do not.

    Small id sets are broadcast. For larger sets, a Bloom filter of bounded size is broadcast
    instead, and only the rows that pass it are shuffled.
    """
    join_keys = ids_df.columns
    if ids_df.count() <= MAX_BROADCAST_IDS:
        return df.join(F.broadcast(ids_df), join_keys, "semi"), df.join(
            F.broadcast(ids_df), join_keys, "anti"
        )
    candidates_df = bloom_filter_by_keys(df, ids_df, join_keys)
    unmatched_df = bloom_exclude_by_keys(df, ids_df, join_keys)
    return candidates_df.join(ids_df, join_keys, "semi"), unmatched_df.unionByName(
        candidates_df.join(ids_df, join_keys, "anti")
    )


def num_partitions_for(total: int | None, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed for ``total``, at least one."""
    return max(1, -(-(total or 0) // partition_size))
