"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.files import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Allows duplicate keys in a JSON object; the last value is kept.
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    DUPLICATE_KEYS_SETTING: "true",
    # Recording the Python call site of every operator makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes partitions by compressed bytes, and readings expand about 20x during a sort.
TARGET_PARTITION_BYTES = 16 * 2**20
ROWS_PER_PARTITION = 500_000

_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(
    app_name: str = "wardflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wardflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    parent = _scratch_dir.get() or f"{get_shared_folder(spark)}/wardflow"
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written within this context on exit."""
    scratch_folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/wardflow")
    token = _scratch_dir.set(scratch_folder.uri)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        scratch_folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    The result survives executor loss, and downstream joins are planned from its actual size.
    """
    spark = df.sparkSession
    staging_dir = work_folder(spark, "stage")
    df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def small_tasks(spark: SparkSession, shuffled_rows: int = 0) -> Iterator[None]:
    """Limit partitions to about ``TARGET_PARTITION_BYTES`` for jobs run within this context.

    AQE coalesces small shuffle partitions but does not split uniformly large ones. Pass
    ``shuffled_rows``, the row count of the largest shuffle, to start with enough partitions.

    Spark has no per-read or per-write option for this, so the session config is overridden until
    the context exits. Settings that already yield smaller partitions are left unchanged.
    """
    sizes = {
        name: _parse_byte_size(spark.conf.get(name)) for name in _TASK_SIZE_SETTINGS
    }
    overrides = {
        name: TARGET_PARTITION_BYTES
        for name, size in sizes.items()
        if size > TARGET_PARTITION_BYTES
    }
    current_partitions = spark.conf.get(
        _PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if (required_partitions := math.ceil(shuffled_rows / ROWS_PER_PARTITION)) > int(
        current_partitions
    ):
        overrides[_PARTITIONS_SETTING] = required_partitions
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string such as "4096", "4096b", "16m" or "256MB" into bytes."""
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
