"""Jobs that profile a raw JSON export, ingest it or upsert it into a patient table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.keywords import NOTE_HEADINGS, KeywordRule
from wardflow.functions.values import let
from wardflow.functions.variants import (
    flatten_nodes,
    as_object,
    as_text,
    instant,
    leaf_nodes,
    list_length,
    get_variant_field,
    only_text,
)
from wardflow.jobs.flags import explode_orders
from wardflow.operators.distress import FLAG_COLUMNS, with_distress_flags
from wardflow.operators.documents import (
    DOCUMENT_PATH,
    REJECTION_COLUMN,
    REJECTION_REASONS,
    parse_valid_documents,
    get_latest_versions,
    get_line_metadata_columns,
    parse_lines,
    to_portable_documents,
    get_rejected_lines,
    validate_lines,
    split_rejections,
    to_typed_patients,
    to_full_patients,
)
from wardflow.operators.joins import semi_join_by_keys
from wardflow.operators.patients import (
    apply_upserts,
    deduplicate_column_names,
    get_document_upserts,
    to_wide_table,
    with_note_values,
)
from wardflow.operators.rules import apply_rules_to_any_field
from wardflow.schemas import (
    BED_KEY,
    INT,
    KEYWORD_RULE_SCHEMA,
    PATIENT_SCHEMA,
    TEXT,
    WHOLE_DOCUMENT_COLUMN,
    prune_patient_schema,
    record,
)
from wardflow.session import (
    DUPLICATE_KEYS_SETTING,
    materialize,
    scratch_space,
    work_folder,
)
from wardflow.sources.readers import read_export
from wardflow.sources.stored import (
    PARTITION_COLUMN,
    StoredTable,
    export_csv,
    month_partition,
    get_folder_partition,
)

logger = logging.getLogger(__name__)

_ADMISSION_COLUMNS = ("CPMRN", "encounters", *BED_KEY, "isCurrentlyAdmitted")

# Example rules that target arrays and nested fields.
EXAMPLE_RULES = {
    "free_text": KeywordRule(["inj"], ["orders.active.medications[freeText]"]),
    "district": KeywordRule(["z1"], ["address.area.code"]),
    "imaging": KeywordRule(["film"], ["documents[label]"]),
}

# Documents change while the patient is in care, so an export touches few admission-month partitions.
_PARTITION_TIME_COLUMN = "ICUAdmitDate"

# Staging partition for lines rejected during ingestion. No table version references it.
_REJECTED_PARTITION = "rejected"


@dataclass(frozen=True)
class LineCounts:
    """Counts of the lines read and quarantined from an export."""

    lines_read: int
    lines_quarantined: int

    @property
    def documents_read(self) -> int:
        return self.lines_read - self.lines_quarantined

    def require_documents(self) -> None:
        """Raise if the export has lines but no valid documents, as it is corrupt, not empty."""
        if self.lines_read and not self.documents_read:
            raise ValueError(
                f"none of the export's {self.lines_read} lines is a patient document"
            )


@dataclass(frozen=True)
class IngestReport(LineCounts):
    documents_written: int


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that are not valid patient documents, with rejection reasons."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    return get_rejected_lines(lines)


def build_file_report(lines: DataFrame) -> DataFrame:
    """Build a data quality report per export ``file`` from the output of ``read_numbered_lines``.

    Counts lines, valid documents and rejections by reason. ``first_line_id`` maps a quarantined
    line's id back to its file, and ``first_rejected_line`` is a line number within the file.
    ``ends_cut_off`` is true if the last line is invalid JSON, e.g. after an interrupted transfer.
    Empty files produce no row. Only aggregates are shuffled, regardless of file size.
    """
    reason = F.col("reason")
    return (
        parse_lines(lines)
        .groupBy("file")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count("*").alias("lines"),
            F.count("_id").alias("documents"),
            *(F.count_if(reason == name).alias(name) for name in REJECTION_REASONS),
            F.min(F.when(reason.isNotNull(), F.col("line_no"))).alias(
                "first_rejected_line"
            ),
            F.max_by(reason.eqNullSafe("not_json"), "line_no").alias("ends_cut_off"),
        )
    )


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document's Extended JSON ids and dates to plain strings."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    return to_portable_documents(parse_valid_documents(lines))


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document into dotted paths with typed values."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    return explode_document_leaves(parse_valid_documents(lines))


def explode_document_leaves(documents: DataFrame) -> DataFrame:
    """Return each line's leaf fields as rows of path and typed value. Arrays are not expanded."""
    leaves = leaf_nodes(as_object(*DOCUMENT_PATH), F.col("body"))

    def to_typed_struct(leaf: Column) -> Column:
        kind, value = leaf["kind"], leaf["value"]
        object_id = only_text(get_variant_field(value, "$oid"))
        text = F.when(kind == "id", object_id).when(
            kind.isin("text", "boolean"), as_text(value)
        )
        return F.struct(
            leaf["path"].alias("path"),
            kind.alias("kind"),
            text.alias("text_value"),
            F.when(kind == "number", get_variant_field(value, as_type="double")).alias(
                "number_value"
            ),
            F.when(kind == "date", instant(value)).alias("time_value"),
            list_length(value).alias("items"),
        )

    return documents.select("line_id", F.inline(F.transform(leaves, to_typed_struct)))


def export_field_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the collection's observed schema: each field's value types and their frequencies."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    return profile_field_shapes(parse_valid_documents(lines))


def profile_field_shapes(documents: DataFrame) -> DataFrame:
    """Return the occurrence count, document count and first line id per path and value type.

    Each line also emits its distinct shapes, so lines are counted without shuffling their ids.
    """
    nodes = flatten_nodes(as_object(*DOCUMENT_PATH), F.col("body"), open_lists=True)
    tagged_shapes = let(
        F.transform(
            nodes, lambda node: F.concat(node["kind"], F.lit(" "), node["path"])
        ),
        lambda shapes: F.create_map(
            F.lit(False), shapes, F.lit(True), F.array_distinct(shapes)
        ),
    )
    counts = (
        documents.select(
            "line_id", F.explode(tagged_shapes).alias("per_line", "shapes")
        )
        .select("line_id", "per_line", F.explode("shapes").alias("shape"))
        .groupBy("shape")
        .agg(
            F.count_if(~F.col("per_line")).alias("occurrences"),
            F.count_if("per_line").alias("documents"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    shape_parts = F.split("shape", " ", 2)
    return counts.select(
        shape_parts[1].alias("path"), shape_parts[0].alias("kind"), "*"
    ).drop("shape")


def export_wide_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide base table to CSV and return it with underscores for dots in column names."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    wide_table = write_wide_base_table(lines, work_folder(spark, "base"))
    return wide_table.toDF(
        *deduplicate_column_names(name.replace(".", "_") for name in wide_table.columns)
    )


def write_wide_base_table(lines: DataFrame, location: str) -> DataFrame:
    """Write one CSV row per exported document with all retained fields, and return the table."""
    wide_table = build_wide_base_table(parse_valid_documents(lines))
    rows_written = export_csv(wide_table, location)
    logger.info(
        "wrote %d rows of %d columns to %s",
        rows_written,
        len(wide_table.columns),
        location,
    )
    return wide_table


def build_wide_base_table(documents: DataFrame) -> DataFrame:
    """Build one row per line, with notes and a string column per retained field in any document."""
    with_notes = with_note_values(
        to_full_patients(documents, prune_patient_schema("notes"))
    )
    return to_wide_table(
        with_notes.select("line_id", "_id", WHOLE_DOCUMENT_COLUMN, *NOTE_HEADINGS)
    )


def note_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the diagnosis and summary values from each document's notes."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    patients = to_typed_patients(
        parse_valid_documents(lines), prune_patient_schema("notes")
    )
    return with_note_values(patients).select("line_id", "_id", *NOTE_HEADINGS)


def order_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the searchable text of every order in each document."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    patients = to_typed_patients(
        parse_valid_documents(lines), prune_patient_schema("orders")
    )
    return explode_orders(patients, "line_id")


def export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven distress flags for each document and quarantine invalid lines."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    flags, _ = stage_documents(
        lines, version_flags, work_folder(spark, "export-features")
    )
    return flags.select("line_id", "_id", *FLAG_COLUMNS)


def stage_documents(
    lines: DataFrame, transform: Callable[[DataFrame], DataFrame], location: str
) -> tuple[DataFrame, LineCounts]:
    """Validate the lines, materialize the result of ``transform`` and quarantine rejected lines.

    Each line is parsed once. Returns the transformed documents and the line counts.
    """
    documents, rejected = split_rejections(
        materialize(transform(validate_lines(lines)))
    )
    return documents, _quarantine(lines, rejected, location)


def _quarantine(lines: DataFrame, rejected: DataFrame, location: str) -> LineCounts:
    """Store each ``rejected`` line's number, reason and text, skipping those already stored."""
    table = rejected_table(lines.sparkSession, location)
    if table.exists():
        quarantined_count = rejected.count()
        table.append(rejected.subtract(table.read()))
    else:
        quarantined_count = table.append(rejected)
    counts = LineCounts(lines.count(), quarantined_count)
    logger.info("checked the export: %s", counts)
    return counts


def rejected_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the quarantine table for the job that writes to ``location``."""
    return StoredTable(spark, f"{location}/quarantine/lines")


def compute_line_flags(lines: DataFrame) -> DataFrame:
    """Compute the seven distress flags for every line that is a valid document."""
    return version_flags(parse_valid_documents(lines))


def version_flags(documents: DataFrame) -> DataFrame:
    """Return each parsed line's id, update time and seven flags. Rejected lines pass through."""
    flagged = with_distress_flags(to_typed_patients(documents))
    return flagged.select(
        "_id", *get_line_metadata_columns(documents), "updatedAt", *FLAG_COLUMNS
    )


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export into a typed patient table and summarize each stored document."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    table = StoredTable(spark, work_folder(spark, "patients"))
    ingest_export(lines, table)
    return table.read().select(
        "_id",
        "line_id",
        *_ADMISSION_COLUMNS,
        "ICUAdmitDate",
        "updatedAt",
        _count_non_null("vitals").alias("vitals_entries"),
        _count_non_null("documents").alias("lab_reports"),
        _count_non_null("notes.finalNotes").alias("final_notes"),
    )


def ingest_export(lines: DataFrame, table: StoredTable) -> IngestReport:
    """Overwrite a patient table with the latest version of each document in an export.

    Each line is parsed once, and a single write stages both documents and rejected lines.
    """
    rows = _get_latest_full_documents(validate_lines(lines))
    partition = F.when(F.col("_id").isNull(), _REJECTED_PARTITION).otherwise(
        month_partition(_PARTITION_TIME_COLUMN)
    )
    staged = table.stage_parts(rows.withColumn(PARTITION_COLUMN, partition))
    folders = {
        name: size
        for name, size in staged.items()
        if get_folder_partition(name) != _REJECTED_PARTITION
    }
    staged_rejections = table.spark.read.schema(rows.schema).parquet(
        *table.paths(staged.keys() - folders)
    )
    _, rejected = split_rejections(staged_rejections)
    counts = _quarantine(lines, rejected, table.location)
    counts.require_documents()
    table.publish(folders, rows.drop(REJECTION_COLUMN))
    rows_written = sum(folders.values())
    report = IngestReport(counts.lines_read, counts.lines_quarantined, rows_written)
    logger.info("ingested into %s: %s", table.location, report)
    return report


def _get_latest_full_documents(documents: DataFrame) -> DataFrame:
    return get_latest_versions(to_full_patients(documents))


def _store_documents(
    table: StoredTable, documents: DataFrame, kept: dict[str, int]
) -> int:
    folders = kept | table.stage_parts(
        documents.withColumn(PARTITION_COLUMN, month_partition(_PARTITION_TIME_COLUMN))
    )
    table.publish(folders, documents)
    return sum(folders.values())


def _count_non_null(array_col: str) -> Column:
    """Count the non-null elements of an array, returning 0 if the array is null."""
    return F.coalesce(F.array_size(F.array_compact(array_col)), F.lit(0))


def any_field_rule_flags(
    spark: SparkSession,
    data_dir: str,
    own_rules: Mapping[str, KeywordRule] = EXAMPLE_RULES,
) -> DataFrame:
    """Ingest the export and apply stored keyword rules and ``own_rules`` to any retained field."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    table = StoredTable(spark, work_folder(spark, "patients"))
    ingest_export(lines, table)
    stored_rules = spark.read.schema(KEYWORD_RULE_SCHEMA).parquet(
        f"{data_dir}/keyword_rules.parquet"
    )
    return apply_rules_to_any_field(table.read(), stored_rules, own_rules)


def export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the patient table and report the action taken on each document."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    existing = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    table = StoredTable(spark, work_folder(spark, "patients"))
    return upsert_export(lines, table, existing).select(
        "_id",
        "action",
        *_ADMISSION_COLUMNS,
        "updatedAt",
        _count_non_null("vitals").alias("vitals_entries"),
    )


def upsert_export(
    lines: DataFrame, table: StoredTable, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert new and updated documents into a patient table. Documents are never deleted.

    ``initial`` seeds the table if it does not exist yet. Only the admission-month partitions that
    hold the old or new version of a changed document are rewritten. Returns the updated table with
    the ``action`` taken on each document.
    """
    incoming, _ = stage_documents(lines, _get_latest_full_documents, table.location)
    existing = table.read() if table.exists() else initial
    if existing is None:
        existing = incoming.limit(0)
    upserts = materialize(get_document_upserts(existing, incoming))
    unchanged_partitions = _get_unchanged_partitions(table, upserts)
    affected = (
        table.read(table.folders.keys() - unchanged_partitions)
        if table.exists()
        else existing
    )
    total_rows = _store_documents(
        table, apply_upserts(affected, upserts).drop("action"), unchanged_partitions
    )
    logger.info("%s now holds %d documents", table.location, total_rows)
    return apply_upserts(existing, upserts)


def _get_unchanged_partitions(table: StoredTable, upserts: DataFrame) -> dict[str, int]:
    if not table.exists():
        return {}
    replaced = semi_join_by_keys(table.read(), upserts.select("_id"), ["_id"])
    partition = month_partition(_PARTITION_TIME_COLUMN).alias(PARTITION_COLUMN)
    partitions = replaced.select(partition).union(upserts.select(partition))
    affected_partitions = {
        "",
        *(row[PARTITION_COLUMN] for row in partitions.distinct().collect()),
    }
    return {
        name: size
        for name, size in table.folders.items()
        if get_folder_partition(name) not in affected_partitions
    }


def append_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the patient collection with the exported documents, which have additional fields."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    lines = read_export(spark, f"{data_dir}/patient_export.parquet", "parquet")
    extended_schema = StructType(
        [*PATIENT_SCHEMA, *record(apacheScore=INT, address=record(town=TEXT))]
    )
    exported = to_typed_patients(parse_valid_documents(lines), extended_schema)
    return patients.unionByName(exported, allowMissingColumns=True).select(
        "_id",
        "line_id",
        "CPMRN",
        "bedNo",
        F.col("age.year").alias("age_year"),
        "apacheScore",
        F.col("address.town").alias("address_town"),
    )
