"""Parsing for collections of manually maintained CSV files with differing headers.

A collection is a DataFrame with one row per file: ``file_path`` and ``csv_text``. Spark's CSV
reader applies one schema to every file in a scan, and ``from_csv`` parses a single record, so
records and cells are parsed with column expressions that use each file's own header. Lines end in
LF or CRLF, and a quoted cell may contain commas, escaped (doubled) quotes and line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.values import let, regex_full_match
from wardflow.schemas import HISTORY_SCHEMA, COHORT_BED_KEY, READING_KEY, STAY_KEY
from wardflow.sources.formats import cast_to_schema

# Optional columns that desks and studies add to the required ones.
HISTORY_EXTRA_COLUMNS = ("reviewNote",)
COHORT_EXTRA_COLUMNS = ("study_arm", "enrolled_on", "name", "remarks")

LARGE_FILE_BYTES = 4 * 2**20

_FLAG_EDIT_COLUMNS = (*READING_KEY, "isChosenForExperiment")

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'

# Matches one record, skipping any leading byte-order mark and empty lines.
_RECORD_PATTERN = (
    rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
)

# Matches complete cells, then an unclosed quoted cell. Quoting can only begin at a cell's start.
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}'
)


def read_csv_collection(spark: SparkSession, location: str) -> DataFrame:
    """Read ``*.csv`` files recursively, one row per file. Use ``read_csv`` for large files."""
    files = spark.read.text(
        location, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files.select("_metadata.file_path", F.col("value").alias("csv_text"))


def cells_of(record: Column) -> Column:
    """Split a CSV record into an array of unquoted, untrimmed cells."""

    def unquote(cell: Column) -> Column:
        content = F.regexp_replace(cell, f'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )
    unquoted_cells = F.transform(raw_cells, unquote)
    return F.when(record.contains('"'), unquoted_cells).otherwise(F.split(record, ","))


def quoted(cell: Column) -> Column:
    """Format a string as a CSV cell, quoting it if needed. Null becomes an empty cell."""
    escaped = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(r'[",\r\n]'), escaped).otherwise(
        F.coalesce(cell, F.lit(""))
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    return regex_full_match(line, _UNCLOSED_QUOTE_PATTERN)


def column_names(header: Column) -> Column:
    """Return a header's names, giving duplicates the first unused suffix (``.1``, ``.2``, ...)."""

    def append_name(names: Column, name: Column) -> Column:
        suffixes = F.sequence(F.lit(1), F.size(names))
        candidates = F.transform(
            suffixes, lambda suffix: F.concat_ws(".", name, suffix)
        )
        is_duplicate = (name != "") & F.array_contains(names, name)
        unique_name = F.when(
            is_duplicate, F.get(F.array_except(candidates, names), 0)
        ).otherwise(name)
        return F.concat(names, F.array(unique_name))

    return F.aggregate(header, F.array().cast("array<string>"), append_name)


def header_names() -> Column:
    """Return the :func:`column_names` of the header in a collection's ``csv_text``."""
    return column_names(_parse_header())


def _parse_header() -> Column:
    return let(F.regexp_extract("csv_text", _RECORD_PATTERN, 1), cells_of)


def find_header_positions(header: Column, names: Sequence[str]) -> Column:
    """Return the 0-based index of each name's first occurrence in a header, or -1 if absent."""
    requested_names = F.lit(list(names)).cast("array<string>")
    return let(
        header,
        lambda cells: F.transform(
            requested_names, lambda name: F.array_position(cells, name).cast("int") - 1
        ),
    )


def extract_named_cells(names: Sequence[str]) -> list[Column]:
    """Extract ``cells`` at the indexes in ``places`` as columns ``names``. Empty cells are null."""
    cells = (F.get("cells", F.col("places")[index]) for index in range(len(names)))
    return [F.nullif(cell, F.lit("")).alias(name) for cell, name in zip(cells, names)]


def parse_csv_records(
    files: DataFrame, names: Sequence[str], whole: bool = False
) -> DataFrame:
    """Return one row per data record, numbered from 1 per file, with ``names`` as string columns.

    Columns are matched by exact header name. Empty cells, cells missing from a short record and
    absent columns are null. Other columns are ignored unless ``whole`` is set, which adds the full
    ``cells`` array. A single task must find a file's record boundaries, but records from large
    files are then rebalanced across tasks for the more expensive cell parsing.
    """
    indexed_df = files.select(
        "file_path",
        "csv_text",
        find_header_positions(_parse_header(), names).alias("places"),
    )
    record_array = F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 1)
    record_cols = (
        "file_path",
        "places",
        F.posexplode(record_array).alias("record_no", "record"),
    )
    is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
    rebalanced_df = indexed_df.filter(is_large).select(*record_cols).hint("rebalance")
    records = indexed_df.filter(~is_large).select(*record_cols).union(rebalanced_df)
    parsed_df = records.filter(F.col("record_no") > 0).withColumn(
        "cells", cells_of(F.col("record"))
    )
    return parsed_df.select(
        "file_path", "record_no", *extract_named_cells(names), *["cells"] * whole
    )


def parse_history_records(
    files: DataFrame, extra_columns: Sequence[str] = HISTORY_EXTRA_COLUMNS
) -> DataFrame:
    """Parse history files into the typed history columns, followed by ``extra_columns``."""
    return cast_to_schema(
        parse_csv_records(files, [*HISTORY_SCHEMA.names, *extra_columns]),
        HISTORY_SCHEMA,
    )


def parse_flag_edits(files: DataFrame) -> DataFrame:
    """Parse a collection of history files and apply :func:`extract_explicit_flags`."""
    return extract_explicit_flags(parse_csv_records(files, _FLAG_EDIT_COLUMNS))


def extract_explicit_flags(records: DataFrame) -> DataFrame:
    """Return typed readings for string records with a stay key and a true/false experiment flag."""
    source_cols = (
        F.col(name) if name in records.columns else F.lit(None)
        for name in _FLAG_EDIT_COLUMNS
    )
    edits_df = records.select(
        [
            cell.cast("string").alias(name)
            for cell, name in zip(source_cols, _FLAG_EDIT_COLUMNS)
        ]
    )
    has_explicit_flag = regex_full_match(
        F.col("isChosenForExperiment"), "(?i)true|false"
    )
    return cast_to_schema(
        edits_df.dropna(subset=list(STAY_KEY)).filter(has_explicit_flag), HISTORY_SCHEMA
    )


def check_cohort_files(files: DataFrame) -> DataFrame:
    """Add ``missing_columns``, listing the bed key columns absent from each file's header."""
    header = _parse_header()
    return files.withColumn(
        "missing_columns", F.array_except(F.lit(list(COHORT_BED_KEY)), header)
    )


def get_rejected_cohort_files(files: DataFrame) -> DataFrame:
    """Return the path and missing required columns of each invalid cohort file."""
    rejected_df = check_cohort_files(files).filter(F.size("missing_columns") > 0)
    return rejected_df.select("file_path", "missing_columns")


def get_valid_cohort_files(files: DataFrame) -> DataFrame:
    """Return the cohort files that have all three bed key columns."""
    return (
        check_cohort_files(files)
        .filter(F.size("missing_columns") == 0)
        .drop("missing_columns")
    )


def parse_cohort_records(
    files: DataFrame, extra_columns: Sequence[str] = COHORT_EXTRA_COLUMNS
) -> DataFrame:
    """Parse valid cohort files into untrimmed string columns."""
    return parse_csv_records(
        get_valid_cohort_files(files), [*COHORT_BED_KEY, *extra_columns]
    )


def parse_full_cohort_records(files: DataFrame) -> DataFrame:
    """Parse valid cohort files into the bed key columns and all ``cells`` in header order."""
    return parse_csv_records(get_valid_cohort_files(files), COHORT_BED_KEY, whole=True)
