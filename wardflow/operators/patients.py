"""Operations on the typed patient collection: selecting, flattening and upserting documents."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardflow.functions.keywords import NOTE_HEADINGS, extract_heading_values
from wardflow.functions.values import identifier, let
from wardflow.functions.variants import (
    as_object,
    as_text,
    leaf_nodes,
    document_as_variant,
)
from wardflow.operators.joins import bloom_filter_by_keys, bloom_exclude_by_keys
from wardflow.schemas import (
    BED_KEY,
    INT,
    RETAINED_FIELDS,
    TEXT_ARRAY,
    WHOLE_DOCUMENT_COLUMN,
    leaves,
    record,
)
from wardflow.session import materialize


def admitted(patients: DataFrame) -> DataFrame:
    """Return the documents of currently admitted patients."""
    return patients.filter(F.col("isCurrentlyAdmitted"))


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten nested structs into one column per field, named by its path. Arrays are unchanged."""
    fields = {separator.join(path): identifier(*path) for path, _ in leaves(df.schema)}
    return df.select([F.col(field).alias(name) for name, field in fields.items()])


def with_note_values(
    patients: DataFrame, headings: Mapping[str, str] = NOTE_HEADINGS
) -> DataFrame:
    """Add an array column of note values per heading. ``headings`` maps column name to heading."""
    return patients.withColumns(
        {
            name: extract_heading_values(patients.schema, heading)
            for name, heading in headings.items()
        }
    )


def base_table(patients: DataFrame) -> DataFrame:
    """Build the feature input table: flattened documents with diagnosis and summary notes.

    Ingested documents also get a string column for each retained field outside the typed schema.
    Their typed arrays of structs, which the rules read, contain only the declared fields, so each
    gets an additional column with the full items as JSON, such as ``vitals.whole`` for ``vitals``.
    """
    flat_df = flatten(with_note_values(patients))
    return (
        with_untyped_fields(flat_df)
        if WHOLE_DOCUMENT_COLUMN in flat_df.columns
        else flat_df
    )


def as_written(patients: DataFrame) -> DataFrame:
    """Format documents for job output, one column per field. Ingested ones keep full arrays."""
    return (
        to_wide_table(patients)
        if WHOLE_DOCUMENT_COLUMN in patients.columns
        else flatten(patients)
    )


def _priority_order() -> list[Column]:
    """Return the sort keys that select the preferred document for a bed or stay.

    Admitted patients come first, then the latest admission (nulls last), then the lowest ID.
    """
    return [
        ~F.col("isCurrentlyAdmitted").eqNullSafe(True),
        F.col("ICUAdmitDate").isNull(),
        -F.unix_micros("ICUAdmitDate"),
        F.col("_id"),
    ]


def preferred_document_agg(*fields: str) -> Column:
    """Return an aggregate for the ``_id`` and ``fields`` of a group's preferred document."""
    return F.min(F.struct(*_priority_order(), *fields))


def get_preferred_ids(patients: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the preferred document's ``_id`` per key, ignoring rows with a null in ``keys``.

    Only a few narrow columns are read, and each task shuffles one row per key.
    """
    for key in keys:
        patients = patients.filter(F.col(key).isNotNull())
    return patients.groupBy(*keys).agg(preferred_document_agg()["_id"].alias("_id"))


def patient_in_bed(
    patients: DataFrame, hospital: str, unit: str, bed: str | int
) -> DataFrame:
    """Return the document of a bed's current occupant, or else its most recent one, if any."""
    for key, value in zip(BED_KEY, (hospital, unit, str(bed))):
        patients = patients.filter(F.col(key) == value)
    return patients.orderBy(*_priority_order()).limit(1)


def append_patients(base_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union by name, including nested fields. Missing fields are null and duplicates are kept."""
    return base_df.unionByName(incoming_df, allowMissingColumns=True)


def get_document_upserts(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming documents to upsert, with ``action`` set to "inserted" or "updated".

    Both inputs must have one row per ``_id``. A document replaces the stored one only if its
    ``updatedAt`` is strictly later. Null counts as earlier than any timestamp.
    """
    candidates_df = bloom_filter_by_keys(stored_df, incoming_df, ["_id"])
    updated_at = F.col("updatedAt")
    stored_timestamps = candidates_df.select(
        "_id", F.lit(True).alias("_stored"), updated_at.alias("_stored_at")
    )
    is_newer = F.coalesce(updated_at > F.col("_stored_at"), updated_at.isNotNull())
    action = F.when(F.col("_stored").isNull(), "inserted").when(is_newer, "updated")
    joined_df = incoming_df.join(stored_timestamps, "_id", "left").withColumn(
        "action", action
    )
    return joined_df.filter(F.col("action").isNotNull()).drop("_stored", "_stored_at")


def apply_upserts(stored_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Apply the output of :func:`get_document_upserts`. Unchanged rows get ``action`` "kept"."""
    false_positives_df = bloom_filter_by_keys(stored_df, upserts_df, ["_id"]).join(
        upserts_df.select("_id"), "_id", "left_anti"
    )
    unchanged_df = bloom_exclude_by_keys(stored_df, upserts_df, ["_id"]).unionByName(
        false_positives_df
    )
    return unchanged_df.withColumn("action", F.lit("kept")).unionByName(
        upserts_df, allowMissingColumns=True
    )


def to_wide_table(patients: DataFrame) -> DataFrame:
    """Replace the document columns with one string column per dotted path found in any document.

    Arrays are serialized as JSON. ``line_id`` comes first and other non-document columns last.
    """
    extra_cols = [
        name
        for name in patients.columns
        if name not in (*RETAINED_FIELDS, WHOLE_DOCUMENT_COLUMN)
    ]
    indexed_df, path_cols = _extract_path_columns(patients, extra_cols)
    leading_cols = [name for name in extra_cols if name == "line_id"]
    trailing_cols = [identifier(name) for name in extra_cols if name != "line_id"]
    return indexed_df.select(
        *leading_cols, *_alias_uniquely(path_cols, extra_cols), *trailing_cols
    )


def with_untyped_fields(flat_df: DataFrame) -> DataFrame:
    """Add a string column for each document path that the flattened table does not fully cover."""
    indexed_df, path_cols = _extract_path_columns(flat_df, flat_df.columns)
    untyped_cols = {
        path: column
        for path, column in path_cols.items()
        if path not in flat_df.columns
    }
    for (name,), data_type in leaves(flat_df.schema):
        if (
            name in path_cols
            and isinstance(data_type, ArrayType)
            and data_type != TEXT_ARRAY
        ):
            untyped_cols.setdefault(f"{name}.whole", path_cols[name])
    return indexed_df.select(
        *map(identifier, flat_df.columns),
        *_alias_uniquely(untyped_cols, flat_df.columns),
    )


def deduplicate_column_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Add a numeric suffix to duplicate names, ignoring case as Spark's column resolution does."""
    seen = {name.lower() for name in reserved_names}
    unique_names = []
    for name in names:
        candidates = (f"{name}#{suffix}" if suffix > 1 else name for suffix in count(1))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


def _extract_path_columns(
    patients: DataFrame, passthrough_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a DataFrame with ``passthrough_cols`` and a string expression on it per document path."""
    leaf_entries = let(
        document_as_variant(patients.schema),
        lambda document: F.transform(
            leaf_nodes(as_object(document), F.to_json(document)),
            lambda leaf: F.struct(
                leaf["path"].alias("path"), as_text(leaf["value"]).alias("text")
            ),
        ),
    )
    leaves_df = materialize(
        patients.select(
            *map(identifier, passthrough_cols), leaf_entries.alias("_cells")
        )
    )
    path_rows = (
        leaves_df.select(F.explode("_cells.path").alias("path")).distinct().collect()
    )
    paths = ["_id", *sorted(row.path for row in path_rows if row.path != "_id")]
    index_cols = [f"_place_{i}" for i in range(len(paths))]
    indexed_df = leaves_df.select(
        "*", F.inline(F.array(_build_path_index(paths))).alias(*index_cols)
    )
    return indexed_df, {
        path: F.get("_cells", index_col)["text"]
        for path, index_col in zip(paths, index_cols)
    }


def _build_path_index(paths: Sequence[str]) -> Column:
    """Build a struct that maps each of ``paths`` to its index in the row's ``_cells`` array.

    Spark searches arrays and maps linearly, which would cost O(columns * entries) per row. Its
    JSON parser looks fields up by hash, so parsing ``{path: index}`` visits each entry once. If a
    path is duplicated, the first occurrence is used.
    """
    json_members = F.transform(
        "_cells",
        lambda leaf, index: F.btrim(
            F.to_json(F.create_map(leaf["path"], index)), F.lit("{}")
        ),
    )
    index_json = F.concat(
        F.lit("{"), F.array_join(F.reverse(json_members), ","), F.lit("}")
    )
    return F.from_json(
        index_json, record(**dict.fromkeys(paths, INT)), {"mode": "FAILFAST"}
    )


def _alias_uniquely(
    columns: Mapping[str, Column], reserved_names: Sequence[str]
) -> list[Column]:
    return [
        column.alias(name)
        for column, name in zip(
            columns.values(), deduplicate_column_names(columns, reserved_names)
        )
    ]
