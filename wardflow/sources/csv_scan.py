"""A splittable CSV reader that parallelizes even a single file with multiline cells.

Spark reads a multiline CSV file in one task, because a split cannot tell whether it starts inside a
quoted cell. This reader splits files at any line and evaluates whether each line ends inside quotes
for both starting states: outside and inside. Most lines leave the quote state unchanged. The state
is propagated through the remaining lines, across partitions, to find the first and last line of
every multiline record. Only the lines of those records need to be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.joins import (
    join_lookup,
    bloom_filter_by_keys,
    bloom_exclude_by_keys,
)
from wardflow.operators.patients import deduplicate_column_names
from wardflow.operators.sequences import KeyWindows, apply_with_skew_handling
from wardflow.session import materialize
from wardflow.sources.csv_files import (
    cells_of,
    column_names,
    ends_inside_quotes,
    extract_named_cells,
    find_header_positions,
)
from wardflow.sources.lines import read_numbered_lines

_LINE_POSITION_COLUMNS = ("file", "line_id", "line_no")


def read_csv(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Read one or more CSV files, with a string column for every name in any header.

    Each file is parsed against its own header. Empty cells, cells missing from a short record and
    columns absent from a file are null; extra cells and empty lines are ignored. Unnamed columns
    are named by position (``_c0``, ``_c1``, ...) and duplicates get a suffix (``.1``, ``.2``, ...).
    An unclosed quoted cell raises ``ValueError``, as it would consume the rest of its file.
    """
    lines_df = read_numbered_lines(spark, location, **options)
    transitions_df = materialize(_find_quote_transitions(lines_df))
    headers_df = transitions_df.filter(F.col("is_head") & ~F.col("if_outside")).select(
        "file", "body"
    )
    records_df = lines_df.select("file", "is_head", "body")
    if not transitions_df.filter(F.col("if_outside")).isEmpty():
        merged_df, single_line_df = _merge_multiline_records(
            lines_df, _find_multiline_spans(transitions_df)
        )
        headers_df = headers_df.union(
            merged_df.filter(F.col("is_head")).select("file", "body")
        )
        records_df = merged_df.unionByName(single_line_df)

    file_columns_df = materialize(
        headers_df.select("file", _header_names().alias("names"))
    )
    first_seen_df = (
        file_columns_df.select("file", F.posexplode("names").alias("place", "name"))
        .groupBy("name")
        .agg(F.min(F.struct("file", "place")).alias("first"))
    )
    names = [
        row.name for row in sorted(first_seen_df.collect(), key=lambda row: row.first)
    ]
    positions_df = file_columns_df.select(
        "file", find_header_positions(F.col("names"), names).alias("places")
    )
    data_df = records_df.filter(~F.col("is_head") & ~F.col("body").isin("", "\r"))
    parsed_df = join_lookup(data_df, positions_df, ["file"], "inner").withColumn(
        "cells", cells_of(_record_text())
    )
    return parsed_df.select(extract_named_cells(deduplicate_column_names(names)))


def read_csv_folder(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read all ``*.csv`` files under a directory with :func:`read_csv`."""
    return read_csv(spark, location, recursiveFileLookup="true", pathGlobFilter="*.csv")


def _record_text() -> Column:
    body = F.col("body")
    return F.when(body.endswith("\r"), F.left(body, F.length(body) - 1)).otherwise(body)


def _header_names() -> Column:
    def fill_empty_name(name: Column, position: Column) -> Column:
        return F.when(
            name == "", F.concat(F.lit("_c"), position.cast("string"))
        ).otherwise(name)

    return column_names(F.transform(cells_of(_record_text()), fill_empty_name))


def _find_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Return lines that may change the quote state, plus headers, which start outside quotes."""
    body, is_header = F.col("body"), F.col("is_head")
    open_if_outside = ends_inside_quotes(body)
    open_if_inside = ends_inside_quotes(
        F.when(is_header, body).otherwise(F.concat(F.lit('"'), body))
    )
    candidates_df = lines_df.filter(is_header | body.contains('"')).select(
        *_LINE_POSITION_COLUMNS,
        is_header,
        F.when(is_header, body).alias("body"),
        open_if_outside.alias("if_outside"),
        open_if_inside.alias("if_inside"),
    )
    return candidates_df.filter(is_header | F.col("if_outside") | ~F.col("if_inside"))


def _find_multiline_spans(transitions_df: DataFrame) -> DataFrame:
    """Return the first line's position and the ``last`` line ID of each multiline record.

    A transition either toggles the quote state or sets it to a fixed value. Setting it is a state
    change unless the previous set and the toggles since then already produced that value. State
    changes alternate between opening and closing a span.
    """
    open_if_outside = F.col("if_outside")
    is_odd = F.col("running") % 2 == 1
    is_toggle = open_if_outside & ~F.col("if_inside")

    def compute_spans(df: DataFrame, windows: KeyWindows) -> DataFrame:
        df = df.withColumn("swaps", is_toggle.cast("int"))
        toggle_counts_df = windows.with_running_total(df, ["line_id"], "swaps")
        resets_df = toggle_counts_df.filter(~is_toggle).select(
            *_LINE_POSITION_COLUMNS, (open_if_outside != is_odd).alias("phase")
        )
        lagged_df = windows.with_lags(resets_df, "line_id", "phase", {"previous": 1})
        phase_changes_df = lagged_df.filter(
            F.col("phase") != F.col("previous").eqNullSafe(True)
        )
        changes_df = phase_changes_df.select(*_LINE_POSITION_COLUMNS).union(
            df.filter(is_toggle).select(*_LINE_POSITION_COLUMNS)
        )
        paired_df = windows.with_lags(changes_df, "line_id", "line_id", {"last": -1})
        return (
            windows.with_running_total(paired_df, ["line_id"])
            .filter(is_odd)
            .select(*_LINE_POSITION_COLUMNS, "last")
        )

    spans_df = materialize(
        apply_with_skew_handling(transitions_df.drop("body"), ["file"], compute_spans)
    )
    if unclosed := spans_df.filter(F.col("last").isNull()).first():
        raise ValueError(
            f"a quote in line {unclosed.line_no} of {unclosed.file} never ends"
        )
    return spans_df


def _merge_multiline_records(
    lines_df: DataFrame, spans_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return merged multiline records (plus Bloom filter false positives) and the other lines."""
    line_ids = F.explode(F.sequence("line_id", "last")).alias("line_id")
    span_lines_df = spans_df.select(F.col("line_id").alias("first"), line_ids)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "body")))["body"]
    merged_df = (
        bloom_filter_by_keys(lines_df, span_lines_df, ["line_id"])
        .join(span_lines_df, "line_id", "left")
        .groupBy("file", F.coalesce("first", "line_id").alias("first"))
        .agg(
            F.bool_or("is_head").alias("is_head"),
            F.array_join(sorted_lines, "\n").alias("body"),
        )
        .drop("first")
    )
    return materialize(merged_df), bloom_exclude_by_keys(
        lines_df, span_lines_df, ["line_id"]
    ).select(merged_df.columns)
