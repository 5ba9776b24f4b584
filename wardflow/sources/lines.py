"""Read text files with line numbers, without shuffling the lines.

A first pass counts the lines in each input split. Only those counts are sorted, and the resulting
per-split offsets are then used to number the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.session import materialize

# Maximum number of offsets to broadcast (32 bytes each). Covers 256 TB of text with Spark defaults.
MAX_BROADCAST_SPLITS = 2_000_000


def read_numbered_lines(
    spark: SparkSession, location: str, **options: str
) -> DataFrame:
    """Read each line's ``file`` and ``body``. The body keeps the carriage return of a CRLF.

    ``line_id`` is 1-based across all files in path order, and ``line_no`` is 1-based per file.
    ``is_head`` marks a file's first non-empty line. ``options`` are passed to the reader.
    """
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    lines_df = _with_fixed_splits(
        spark.read.options(**options)
        .text(location, lineSep="\n")
        .select(
            file_path.cast("binary").alias("file"),
            block_start.alias("start"),
            F.xxhash64(file_path, block_start).alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").cast("binary").alias("body"),
        )
    )
    offsets_df = materialize(_compute_split_offsets(lines_df))
    if offsets_df.count() <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    line_id = F.col("serial") + F.col("offset")
    return lines_df.join(offsets_df, "split").select(
        F.col("file").cast("string"),
        line_id.alias("line_id"),
        (line_id - F.col("before_file")).alias("line_no"),
        line_id.eqNullSafe(F.col("head")).alias("is_head"),
        F.col("body").cast("string"),
    )


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan to one JVM RDD, which is re-read on every use but always with the same splits.

    Otherwise Spark replans file splits for each query, based on the cores available at the time.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's ``serial``-to-line-ID offset and its file's start and header line."""
    is_non_empty = ~F.col("body").cast("string").isin("", "\r")
    splits_df = lines_df.groupBy("split", "file", "start").agg(
        F.count("*").alias("lines"),
        F.min("serial").alias("first"),
        F.min(F.when(is_non_empty, F.col("serial"))).alias("first_filled"),
    )
    preceding_lines = F.sum("lines").over(Window.orderBy("file", "start")) - F.col(
        "lines"
    )
    offset = F.col("before") + 1 - F.col("first")
    file_window = Window.partitionBy("file")
    return splits_df.withColumn("before", preceding_lines).select(
        "split",
        offset.alias("offset"),
        F.min("before").over(file_window).alias("before_file"),
        F.min(F.col("first_filled") + offset).over(file_window).alias("head"),
    )
