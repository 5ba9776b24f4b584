"""Readers for job inputs. Schemas are declared explicitly, never inferred from values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from wardflow.functions.values import identifier
from wardflow.functions.variants import as_text
from wardflow.operators.documents import get_current_documents
from wardflow.schemas import (
    EXPORT_LINE_SCHEMA,
    HISTORY_SCHEMA,
    RETAINED_FIELDS,
    COHORT_BED_KEY,
    PATIENT_SCHEMA,
    TEXT,
    WHOLE_DOCUMENT_COLUMN,
    record,
)
from wardflow.sources.csv_scan import read_csv
from wardflow.sources.formats import create_reader, cast_to_schema
from wardflow.sources.lines import read_numbered_lines
from wardflow.sources.stored import StoredTable

JSON_LINES = "jsonl"

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")


def read_table(
    spark: SparkSession, location: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read unversioned files with an explicit schema. Missing columns are read as null."""
    return create_reader(spark, file_format).schema(schema).load(location)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    nulls = [
        F.lit(None).cast(field.dataType.simpleString()).alias(field.name)
        for field in schema
    ]
    return spark.range(0).select(nulls).limit(0)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan if too few splits would leave most cores idle during expensive parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_patients(
    spark: SparkSession,
    location: str | None = None,
    file_format: str = "parquet",
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read the patient collection from a stored table, plain files or any installed connector.

    The default ``schema`` is the declared patient columns followed by the other retained fields.
    Those keep their source types, including nested fields, or are read as strings if the source has
    no schema. ``options`` are passed to the reader. JSON Lines input is returned as ingestion would
    store it: the latest version of each document, as typed columns plus the full document. To
    inspect rejected lines, ingest the input instead.
    """
    if location and (table := StoredTable(spark, location)).exists():
        schema = schema or _with_retained_fields(table.read().schema)
        return (
            create_reader(spark, table.file_format).schema(schema).load(table.paths())
        )
    if file_format in ("json", JSON_LINES):
        extra_names = [
            name for name in RETAINED_FIELDS if name not in PATIENT_SCHEMA.names
        ]
        string_columns = {
            name: as_text(WHOLE_DOCUMENT_COLUMN, name) for name in extra_names
        }
        documents = get_current_documents(read_export(spark, location))
        documents = documents.drop("line_id").withColumns(string_columns)
        return documents.to(schema) if schema else documents
    reader = create_reader(spark, file_format).options(**options)
    if schema is None and file_format in _SELF_DESCRIBING_FORMATS:
        schema = _with_retained_fields(reader.load(location).schema)
    elif schema is None:
        schema = _with_retained_fields(record(**dict.fromkeys(RETAINED_FIELDS, TEXT)))
    return reader.schema(schema).load(location)


def _with_retained_fields(source_schema: StructType) -> StructType:
    retained = [
        field
        for field in source_schema
        if field.name in (*RETAINED_FIELDS, WHOLE_DOCUMENT_COLUMN)
    ]
    return _widen_type(PATIENT_SCHEMA, StructType(retained))


def _widen_type(declared: DataType, actual: DataType | None) -> DataType:
    """Recursively extend the declared type with any extra fields in ``actual``."""
    if type(declared) is not type(actual):
        return declared
    if isinstance(declared, ArrayType):
        return ArrayType(_widen_type(declared.elementType, actual.elementType))
    if isinstance(declared, MapType):
        return MapType(
            declared.keyType, _widen_type(declared.valueType, actual.valueType)
        )
    if not isinstance(declared, StructType):
        return declared
    extra_fields = {field.name: field.dataType for field in actual}
    widened = {
        f.name: _widen_type(f.dataType, extra_fields.pop(f.name, None))
        for f in declared
    }
    return record(**widened, **extra_fields)


def read_history(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an unversioned table of readings with the history schema, keeping any extra columns.

    A CSV file of any size is split across tasks, unless it is in a partitioned directory. All
    errors propagate, because a history mistaken for empty would be overwritten by the next
    run.
    """
    if file_format == "csv" and spark.read.text(location).columns == ["value"]:
        source_df = read_csv(spark, location)
    else:
        source_df = create_reader(spark, file_format).load(location)
    if not source_df.columns:
        raise ValueError(f"{location} holds no table")
    if file_format == "csv":
        return cast_to_schema(source_df, HISTORY_SCHEMA)
    extra_fields = [
        field for field in source_df.schema if field.name not in HISTORY_SCHEMA.names
    ]
    return read_table(
        spark, location, StructType([*HISTORY_SCHEMA, *extra_fields]), file_format
    )


def read_cohort(
    spark: SparkSession, location: str, file_format: str = "csv"
) -> DataFrame:
    """Read a bed list with all columns as strings, so beds ``01`` and ``1`` remain distinct."""
    cohort = require_bed_columns(create_reader(spark, file_format).load(location))
    string_columns = [
        F.col(identifier(name)).cast("string").alias(name) for name in cohort.columns
    ]
    return cohort.select(string_columns)


def require_bed_columns(cohort: DataFrame) -> DataFrame:
    """Validate that the cohort has all three bed key columns (case-sensitive)."""
    missing = [name for name in COHORT_BED_KEY if name not in cohort.columns]
    if missing:
        raise ValueError(f"the bed list has no column {', '.join(missing)}")
    return cohort


def read_export(
    spark: SparkSession, location: str, file_format: str = JSON_LINES
) -> DataFrame:
    """Read export lines (``line_id``, ``body``) from JSON Lines files or a table of lines.

    Lines from files are numbered from 1, ordered by file name and then position, without being
    shuffled.
    """
    if file_format != JSON_LINES:
        return ensure_min_parallelism(
            read_table(spark, location, EXPORT_LINE_SCHEMA, file_format)
        )
    return read_numbered_lines(spark, location).select("line_id", "body")
