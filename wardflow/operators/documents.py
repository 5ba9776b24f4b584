"""Parse raw export lines into typed patient documents.

Irregular structures are normalized once, here, so rules and vitals jobs can run the same code on
exports and the typed collection. An invalid value never invalidates its parent array or document.
Typed columns contain only declared fields; :func:`to_full_patients` also preserves the rest.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wardflow.functions import variants
from wardflow.functions.values import (
    decimal_number,
    format_iso_timestamp,
    let,
    regex_full_match,
)
from wardflow.functions.variants import (
    as_text,
    is_object,
    get_variant_field,
    object_keys,
    ensure_array,
)
from wardflow.schemas import (
    BOOLEAN,
    TIMESTAMP,
    INT,
    RETAINED_FIELDS,
    DOUBLE,
    ORDER_KINDS,
    ORDER_STATUSES,
    PATIENT_SCHEMA,
    TEXT,
    TEXT_ARRAY,
    WHOLE_DOCUMENT_COLUMN,
)
from wardflow.session import DUPLICATE_KEYS_SETTING

# Path to the document in a parsed line. Spark's parser ignores content after the first value, so
# to detect it each line is wrapped in an array whose second element must be the line's own hash.
DOCUMENT_PATH = ("parsed", 0)

# Free-text fields that are typed as strings but may be exported as arrays of lines.
_FREE_TEXT_FIELDS = ("chiefComplaint", "otherComplications", "onSet")

# Reasons for rejecting a line, in order of precedence.
REJECTION_REASONS = ("blank", "not_json", "not_object", "no_id")

# Column holding the rejection reason and raw text of a line that fails validation.
REJECTION_COLUMN = "rejection"

_PARSE_LIMIT_MESSAGE = (
    " is valid JSON that Spark cannot hold: it exceeds 128 MB, has a key of over 50,000 characters"
    f" or a number of over 100,000 digits, or repeats a key while {DUPLICATE_KEYS_SETTING} is off"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding ``parsed``, ``_id`` and a rejection ``reason`` (null if valid).

    Lines that Spark fails to parse are checked against the JSON grammar. Well-formed lines, which
    are just too large or too deeply nested, are retried with :func:`variants.parse_oversized`.
    Valid JSON that cannot be stored as a variant fails the job rather than being marked malformed.
    """
    checksum = F.xxhash64("body").cast("string")
    is_single_value = as_text("parsed", 1).eqNullSafe(checksum)
    _id = F.when(
        is_single_value, variants.object_id(get_variant_field(*DOCUMENT_PATH, "_id"))
    )
    reason = (
        F.when(F.col("_id").isNotNull(), None)
        .when(regex_full_match(F.coalesce("body", F.lit("")), r"[ \t\r\n]*+"), "blank")
        .when(~is_single_value, "not_json")
        .when(~is_object(*DOCUMENT_PATH), "not_object")
        .otherwise("no_id")
    )
    # The explode blocks predicate pushdown, which would make downstream filters repeat the parse.
    parsed = lines.withColumn("parsed", F.explode(F.array(_parse_line())))
    return parsed.withColumn("_id", _id).withColumn("reason", reason)


@cache
def _parse_line() -> Column:
    body = F.col("body")
    wrapped = F.concat(
        F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")
    )
    message = F.concat(
        F.lit("export line "),
        F.col("line_id").cast("string"),
        F.lit(_PARSE_LIMIT_MESSAGE),
    )
    fallback = F.coalesce(
        let(wrapped, variants.parse_oversized), F.raise_error(message)
    )
    return F.coalesce(
        F.try_parse_json(wrapped), F.when(variants.is_well_formed(body), fallback)
    )


def parse_valid_documents(lines: DataFrame) -> DataFrame:
    """Return ``line_id, body, parsed, _id`` for lines containing one JSON object with an ID."""
    return parse_lines(lines).filter(F.col("_id").isNotNull()).drop("reason")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their rejection reason: blank, not_json, not_object or no_id."""
    return (
        parse_lines(lines)
        .filter(F.col("_id").isNull())
        .select("line_id", "reason", "body")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return valid documents and rejected lines in one DataFrame to avoid parsing twice.

    Rejected rows populate only ``line_id`` and ``REJECTION_COLUMN``. They pass through type
    conversion and deduplication, and can be separated afterwards with :func:`split_rejections`.
    """
    is_valid = F.col("_id").isNotNull()
    return parse_lines(lines).select(
        "line_id",
        "_id",
        F.when(~is_valid, F.struct("reason", "body")).alias(REJECTION_COLUMN),
        *(F.when(is_valid, F.col(name)).alias(name) for name in ("body", "parsed")),
    )


def split_rejections(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows derived from :func:`validate_lines` into valid documents and rejected lines.

    The rejected lines have the same schema as the output of :func:`get_rejected_lines`.
    """
    is_valid = F.col("_id").isNotNull()
    rejected = validated.filter(~is_valid).select("line_id", f"{REJECTION_COLUMN}.*")
    return validated.filter(is_valid).drop(REJECTION_COLUMN), rejected


def get_line_metadata_columns(documents: DataFrame) -> list[str]:
    """Return the names of columns that describe the source line rather than the patient."""
    return [name for name in ("line_id", REJECTION_COLUMN) if name in documents.columns]


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``_id``, keeping the row with the latest ``updatedAt``.

    Null timestamps count as oldest, and the highest ``line_id`` breaks ties. Spark keeps only each
    task's top row per ID before the shuffle. Each rejected line gets its own window partition, so
    all are preserved and distributed across tasks.
    """
    partition_keys = [F.col("_id")]
    if REJECTION_COLUMN in versions.columns:
        partition_keys.append(F.when(F.col("_id").isNull(), F.col("line_id")))
    window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("updatedAt"), F.desc("line_id")
    )
    ranked = versions.withColumn("_rank", F.row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def to_portable_documents(documents: DataFrame) -> DataFrame:
    """Serialize each document to JSON with IDs and dates unwrapped, and count the conversions."""
    portable = F.inline(F.array(_portable_json_expr())).alias(
        "document", "ids_converted", "dates_converted"
    )
    return documents.select("line_id", "_id", portable)


@cache
def _portable_json_expr() -> Column:
    return variants.normalize_extended_json(
        variants.compact_json(as_text(*DOCUMENT_PATH), F.col("body"))
    )


@cache
def _parse_top_level_field(name: str, data_type: DataType) -> Column:
    """Build the expression for a top-level field. Cached because these expressions are large."""
    custom_parsers = {
        "documents": _parse_lab_reports,
        "notes": _parse_notes,
        "orders": _parse_orders,
        "vitals": _parse_vitals,
    }
    if name == "_id":
        return F.col("_id")
    if name in custom_parsers:
        return custom_parsers[name]().alias(name)
    if name in _FREE_TEXT_FIELDS:
        return F.array_join(
            let(get_variant_field(*DOCUMENT_PATH, name), variants.texts), "\n"
        ).alias(name)
    return _parse_typed_field((name,), data_type).alias(name)


def to_typed_patients(
    documents: DataFrame, schema: StructType = PATIENT_SCHEMA
) -> DataFrame:
    """Convert parsed lines to ``line_id`` and the ``schema`` columns, without deduplicating."""
    typed_columns = [
        _parse_top_level_field(field.name, field.dataType) for field in schema
    ]
    return documents.select(*get_line_metadata_columns(documents), *typed_columns)


def to_full_patients(
    documents: DataFrame, schema: StructType = PATIENT_SCHEMA
) -> DataFrame:
    """Return the typed columns, all retained fields as one unwrapped variant, and ``line_id``."""
    typed_columns = [
        _parse_top_level_field(field.name, field.dataType) for field in schema
    ]
    full_document = _full_document_expr().alias(WHOLE_DOCUMENT_COLUMN)
    return documents.select(
        *typed_columns, full_document, *get_line_metadata_columns(documents)
    )


@cache
def _full_document_expr() -> Column:
    def parse_json(text: Column) -> Column:
        return F.coalesce(F.try_parse_json(text), variants.parse_oversized(text))

    fields = variants.as_object(let(_portable_json_expr()["text"], parse_json))
    return F.to_variant_object(
        F.map_filter(fields, lambda key, _: key.isin(*RETAINED_FIELDS))
    )


def get_current_documents(lines: DataFrame) -> DataFrame:
    """Return each exported document's latest version, with typed columns and the full document."""
    return get_latest_versions(to_full_patients(parse_valid_documents(lines)))


def _parse_typed_field(path: tuple[str, ...], data_type: DataType) -> Column:
    """Parse a regular field strictly according to its declared type."""
    if isinstance(data_type, StructType):
        fields = (
            _parse_typed_field((*path, field.name), field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(is_object(*DOCUMENT_PATH, *path), F.struct(*fields))
    parsers = {
        TEXT: lambda value: variants.extract_key_text(value, F.col("body"), *path),
        TEXT_ARRAY: variants.texts,
        TIMESTAMP: variants.instant,
        BOOLEAN: variants.only_boolean,
        INT: variants.whole_number,
        DOUBLE: lambda value: decimal_number(as_text(value)),
    }
    if data_type not in parsers:
        return get_variant_field(
            *DOCUMENT_PATH, *path, as_type=data_type.simpleString()
        )
    return let(get_variant_field(*DOCUMENT_PATH, *path), parsers[data_type])


def _parse_object_array(value: Column | str, *path: str | int, fields: str) -> Column:
    """Parse the objects in an array as structs of ``fields``, returning null for non-arrays."""
    return F.array_compact(
        get_variant_field(value, *path, as_type=f"array<struct<{fields}>>")
    )


def _parse_vitals() -> Column:
    fields = "timestamp: variant, isVerified: variant, daysHR: string, daysRR: string"
    return F.transform(
        _parse_object_array(*DOCUMENT_PATH, "vitals", fields=fields),
        lambda entry: F.struct(
            variants.instant(entry["timestamp"]).alias("timestamp"),
            variants.is_truthy(entry["isVerified"]).alias("isVerified"),
            decimal_number(entry["daysHR"]).alias("daysHR"),
            decimal_number(entry["daysRR"]).alias("daysRR"),
        ),
    )


def _parse_lab_reports() -> Column:
    """Parse lab reports, keeping ``reportedAt`` as a string.

    Unparseable timestamps must be preserved because they affect which report is the latest. Falsy
    attributes (false, 0, empty) become null; truthy ones without fields get a null value and unit.
    """
    result_type = "struct<value: string, unit: string>"
    empty_result = F.struct(F.lit(None), F.lit(None)).cast(result_type)

    def parse_attribute(_: Column, raw: Column) -> Column:
        has_fields = F.array_size(object_keys(raw)) > 0
        return F.when(has_fields, get_variant_field(raw, as_type=result_type)).when(
            variants.is_truthy(raw), empty_result
        )

    def parse_report(report: Column) -> Column:
        reported_at = report["reportedAt"]
        iso_timestamp = F.when(
            is_object(reported_at), format_iso_timestamp(variants.instant(reported_at))
        )
        return F.struct(
            report["label"].alias("label"),
            F.coalesce(
                iso_timestamp, as_text(variants.unwrap_value(reported_at, "$date"))
            ).alias("reportedAt"),
            F.transform_values(report["attributes"], parse_attribute).alias(
                "attributes"
            ),
        )

    fields = "label: string, reportedAt: variant, attributes: map<string, variant>"
    return F.transform(
        _parse_object_array(*DOCUMENT_PATH, "documents", fields=fields), parse_report
    )


def _parse_notes() -> Column:
    """Parse notes. Invalid ``content`` items keep their position because only the first is used."""
    notes = _parse_object_array(
        *DOCUMENT_PATH, "notes", "finalNotes", fields="content: variant"
    )

    def parse_content_item(item: Column) -> Column:
        components = ensure_array(
            item["components"], "struct<displayName: string, value: string>"
        )
        return F.struct(F.array_compact(components).alias("components"))

    def parse_note(note: Column) -> Column:
        items = ensure_array(note["content"], "struct<components: variant>")
        return F.struct(F.transform(items, parse_content_item).alias("content"))

    return F.struct(F.transform(notes, parse_note).alias("finalNotes"))


def _parse_orders() -> Column:
    """Parse orders, expanding text arrays to one order per item and dropping orders without text.

    All three statuses share one lambda, which reduces the query plan to a third of the size.
    """
    raw_orders = F.array(
        *(
            get_variant_field(*DOCUMENT_PATH, "orders", status)
            for status in ORDER_STATUSES
        )
    )

    def parse_order_list(status_orders: Column, kind: str, field: str) -> Column:
        orders = _parse_object_array(status_orders, kind, fields=f"{field}: variant")
        texts_per_order = F.transform(
            orders[field], lambda value: ensure_array(value, "string")
        )
        texts = F.array_compact(F.flatten(F.array_compact(texts_per_order)))
        return F.transform(texts, lambda text: F.struct(text.alias(field))).alias(kind)

    def build_kind_struct(status_orders: Column) -> Column:
        return F.struct(
            *(
                parse_order_list(status_orders, kind, field)
                for kind, field in ORDER_KINDS.items()
            )
        )

    def build_status_struct(parsed_orders: Column) -> Column:
        return F.struct(
            *(parsed_orders[i].alias(status) for i, status in enumerate(ORDER_STATUSES))
        )

    return let(F.transform(raw_orders, build_kind_struct), build_status_struct)
