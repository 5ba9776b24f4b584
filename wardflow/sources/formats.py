"""File format handling: the CSV dialect and type casting for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from wardflow.functions.values import (
    decimal_number,
    identifier,
    iso_time,
    regex_full_match,
)
from wardflow.schemas import BOOLEAN, TIMESTAMP, DOUBLE, leaves

_ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_JSON_CELL_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _ISO_TIMESTAMP_FORMAT,
    "ignoreNullFields": "false",
}

# Standard CSV. Spark's defaults would trim cells, escape with a backslash, end a record at a
# quoted line break and match columns by position regardless of the header.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": _ISO_TIMESTAMP_FORMAT,
}
_READ_OPTIONS = {"csv": _CSV_OPTIONS, "json": {"timeZone": "UTC"}}

# Multiline CSV is not splittable, so each file must be small enough for a single task.
_MAX_CSV_RECORDS = 1_000_000
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "maxRecordsPerFile": str(_MAX_CSV_RECORDS),
    },
    "json": {"timeZone": "UTC", "timestampFormat": _ISO_TIMESTAMP_FORMAT},
}


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Create a reader for any Spark data source, using the library's format options."""
    return spark.read.format(file_format).options(**_READ_OPTIONS.get(file_format, {}))


def create_strict_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Create a reader for :func:`write_table` output that fails on malformed records.

    In its CSV output, an unquoted empty cell is null and a quoted one is an empty string. Setting
    ``nullValue`` to a sentinel that never occurs prevents Spark from reading both as null.
    """
    return create_reader(spark, file_format).options(
        mode="FAILFAST", nullValue="\0null\0"
    )


def write_table(
    df: DataFrame,
    location: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> None:
    """Write a table to a directory that must not exist, with at most ``rows_per_file`` per file.

    CSV output has a header, dotted names for struct fields, ISO timestamps and arrays as JSON.
    """
    if file_format == "csv":
        df = flatten_for_csv(df)
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS.get(file_format, {}))
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy(*partition_by).save(location)


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Flatten structs into dotted columns and serialize arrays, maps and variants as JSON."""
    return df.select(_csv_cells(df.schema))


def to_csv_line(df: DataFrame) -> Column:
    """Serialize a row as CSV in the :func:`write_table` format, without a line terminator."""
    return F.to_csv(F.struct(_csv_cells(df.schema)), _CSV_OPTIONS)


def _csv_cells(schema: StructType) -> list[Column]:
    columns = {}
    for path, data_type in leaves(schema):
        value = F.col(identifier(*path))
        is_nested = isinstance(data_type, (ArrayType, MapType, VariantType))
        columns[".".join(path)] = (
            F.to_json(value, _JSON_CELL_OPTIONS) if is_nested else value
        )
    return [column.alias(name) for name, column in columns.items()]


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their types in ``schema``, leaving other columns unchanged.

    Invalid numbers and timestamps become null. Booleans are true for "true" (case-insensitive)
    and false otherwise.
    """
    parsers = {
        DOUBLE: decimal_number,
        TIMESTAMP: iso_time,
        BOOLEAN: lambda column: F.coalesce(
            regex_full_match(column, "(?i)true"), F.lit(False)
        ),
    }
    typed_cols = {
        field.name: parsers[field.dataType](F.col(identifier(field.name)))
        for field in schema
        if field.name in df.columns and field.dataType in parsers
    }
    return df.withColumns(typed_cols)
