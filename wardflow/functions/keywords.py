"""Keyword rules: literal, case-insensitive substring search over a patient's fields and notes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from wardflow.functions import variants
from wardflow.functions.matcher import match_keyword_labels
from wardflow.functions.values import any_of, identifier, let
from wardflow.functions.variants import get_by_dotted_path
from wardflow.schemas import (
    RETAINED_FIELDS,
    ORDER_KINDS,
    ORDER_STATUSES,
    TEXT,
    TEXT_ARRAY,
    WHOLE_DOCUMENT_COLUMN,
    leaves,
)

# Rule targets for the text field of every order status and kind.
ORDER_TEXT_TARGETS = frozenset(
    f"orders.{status}.{kind}[{field}]"
    for status in ORDER_STATUSES
    for kind, field in ORDER_KINDS.items()
)

# Maps each note column in the base table to the heading it is extracted from.
NOTE_HEADINGS = {"notesDiagnoses": "Diagnosis", "notesSummary": "Summary"}


@dataclass(frozen=True)
class KeywordRule:
    """A rule that matches if any target string contains any keyword, after lowercasing both.

    A target is a column, a dotted path into nested structs, ``notesDiagnoses`` or
    ``notesSummary``, or ``column[field]`` for one field of each record in an array. For ingested
    documents, any retained field or array element key can be a target. The target ``*`` selects
    every string in the typed columns, at any depth. Targets missing from the table are skipped,
    as are null and empty keywords. Wildcards, word boundaries and negation are not supported:
    the keyword "chest pain" matches "no chest pain".
    """

    keywords: Sequence[str | None]
    targets: Sequence[str | None]

    @property
    def terms(self) -> list[str]:
        """The non-empty keywords, lowercased and deduplicated."""
        return list(
            dict.fromkeys(keyword.lower() for keyword in self.keywords if keyword)
        )

    def texts(self, schema: StructType) -> dict[str, Column]:
        """Return a string array column for each target present in the schema."""
        texts_by_target = {
            target: extract_target_texts(schema, target)
            for target in self.targets
            if target
        }
        return {
            target: texts
            for target, texts in texts_by_target.items()
            if texts is not None
        }

    def search_text(self, schema: StructType) -> Column:
        """Concatenate and lowercase all target strings so each keyword needs only one scan.

        The separator does not occur in any keyword, so a match cannot span two strings.
        """
        keyword_chars = set("".join(self.terms))
        separator_code = next(
            code for code in count(1) if chr(code) not in keyword_chars
        )
        return F.lower(F.concat_ws(chr(separator_code), *self.texts(schema).values()))

    def found_in(self, lowercase_text: Column) -> Column:
        """Check whether already lowercased text contains any keyword."""
        return any_of(lowercase_text.contains(term) for term in self.terms)

    def column(self, schema: StructType) -> Column:
        """Return the rule as a non-null boolean column for the given schema."""
        return let(self.search_text(schema), self.found_in)


def matching_rule_indexes(rules: Sequence[KeywordRule], schema: StructType) -> Column:
    """Return the distinct zero-based indexes of the ``rules`` that match a row.

    Each target is read, lowercased and searched once for the keywords of all rules that use it.
    Targets used by the same set of rules are concatenated and searched together.
    """
    rules_by_target = defaultdict(list)
    targets_by_rule_set = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        for target in dict.fromkeys(rule.targets) if rule.terms else ():
            rules_by_target[target].append(rule_index)
    for target, rule_indexes in rules_by_target.items():
        targets_by_rule_set[tuple(rule_indexes)].append(target)
    matches = [F.array().cast("array<int>")]
    for rule_indexes, targets in targets_by_rule_set.items():
        labels = defaultdict(list)
        for rule_index in rule_indexes:
            for term in rules[rule_index].terms:
                labels[term].append(rule_index)
        matches.append(
            match_keyword_labels(
                KeywordRule(list(labels), targets).search_text(schema), labels
            )
        )
    return F.array_distinct(F.concat(*matches))


def extract_target_texts(schema: StructType, target: str) -> Column | None:
    """Resolve a target to an ``array<string>`` column, or None if it is not in the schema."""
    if target == "*":
        return _concat_arrays(
            [
                _extract_nested_texts(F.col(identifier(f.name)), f.dataType)
                for f in schema
            ]
        )
    typed_texts = _extract_typed_texts(schema, target)
    array_columns = {field.name for field in schema if field.dataType == TEXT_ARRAY}
    is_fully_typed = typed_texts is not None and target in {
        *array_columns,
        *ORDER_TEXT_TARGETS,
        *NOTE_HEADINGS,
    }
    if is_fully_typed or WHOLE_DOCUMENT_COLUMN not in schema.names:
        return typed_texts
    if target.partition(".")[0].partition("[")[0] not in RETAINED_FIELDS:
        return typed_texts
    return F.when(F.col(WHOLE_DOCUMENT_COLUMN).isNull(), typed_texts).otherwise(
        _extract_variant_texts(target)
    )


def _extract_variant_texts(target: str) -> Column:
    texts = let(get_by_dotted_path(WHOLE_DOCUMENT_COLUMN, target), variants.texts)
    array_path, _, key = target.removesuffix("]").rpartition("[")
    if not (target.endswith("]") and array_path):
        return texts
    items = variants.as_list(get_by_dotted_path(WHOLE_DOCUMENT_COLUMN, array_path))
    return F.coalesce(_extract_field_texts(items, ArrayType(VariantType()), key), texts)


def _extract_nested_texts(value: Column, data_type: DataType) -> Column | None:
    """Recursively extract all strings from a typed value, or return None if its type has none."""
    if not _contains_string_type(data_type):
        return None
    if isinstance(data_type, StructType):
        return _concat_arrays(
            [
                _extract_nested_texts(value[field.name], field.dataType)
                for field in data_type
            ]
        )
    if isinstance(data_type, MapType):
        return _extract_nested_texts(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType) and data_type != TEXT_ARRAY:
        texts_per_item = F.transform(
            value, lambda item: _extract_nested_texts(item, data_type.elementType)
        )
        return F.flatten(F.array_compact(texts_per_item))
    return _texts(value, data_type)


def _contains_string_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_string_type(field.dataType) for field in data_type)
    if isinstance(data_type, MapType):
        return _contains_string_type(data_type.valueType)
    if isinstance(data_type, ArrayType):
        return _contains_string_type(data_type.elementType)
    return data_type == TEXT


def _concat_arrays(arrays: Sequence[Column | None]) -> Column | None:
    columns = [array for array in arrays if array is not None]
    return F.flatten(F.array_compact(F.array(*columns))) if columns else None


def _extract_typed_texts(schema: StructType, target: str) -> Column | None:
    fields = {
        ".".join(path): (identifier(*path), leaf_type)
        for path, leaf_type in leaves(schema)
    }
    if target in fields:
        quoted_path, data_type = fields[target]
        return _texts(F.col(quoted_path), data_type)
    if target in NOTE_HEADINGS:
        return extract_heading_values(schema, NOTE_HEADINGS[target])
    array_path, _, key = target.removesuffix("]").rpartition("[")
    if target.endswith("]") and array_path in fields:
        quoted_path, data_type = fields[array_path]
        return _extract_field_texts(F.col(quoted_path), data_type, key)
    return None


def _texts(value: Column, data_type: DataType) -> Column | None:
    """Convert a scalar or array to ``array<string>``, serialising nested elements as JSON."""
    if data_type == TEXT_ARRAY:
        return value
    if isinstance(data_type, VariantType):
        return variants.texts(value)
    if isinstance(data_type, (MapType, StructType)):
        return None
    if not isinstance(data_type, ArrayType):
        return F.array(value.cast("string"))
    is_nested = isinstance(data_type.elementType, (ArrayType, MapType, StructType))
    return F.transform(
        value, lambda item: F.to_json(item) if is_nested else item.cast("string")
    )


def _extract_field_texts(
    records: Column, data_type: DataType, key: str
) -> Column | None:
    """Extract the strings under ``key`` from each record in an array, flattening array values."""
    item_type = data_type.elementType if isinstance(data_type, ArrayType) else None
    if isinstance(item_type, VariantType):
        texts_per_record = F.transform(
            records,
            lambda record: variants.ensure_array(
                variants.get_variant_field(record, key), "string"
            ),
        )
        return F.flatten(F.array_compact(texts_per_record))
    if isinstance(item_type, StructType) and key in item_type.names:
        value_type = item_type[key].dataType
        if value_type == TEXT:
            return records[key]
    elif isinstance(item_type, MapType):
        value_type = item_type.valueType
    else:
        return None
    if isinstance(value_type, (MapType, StructType)):
        return None
    texts_per_record = F.transform(
        records, lambda record: _texts(record[key], value_type)
    )
    return F.flatten(F.array_compact(texts_per_record))


def extract_heading_values(schema: StructType, heading: str) -> Column:
    """Extract a heading's non-null values from ``notes.finalNotes``, keeping order and duplicates.

    The heading must match exactly, and only the first content item of each note is read. Returns
    an empty array, never null, if there are no values or the notes column is missing.
    """
    path = next(
        (path for path, _ in leaves(schema) if ".".join(path) == "notes.finalNotes"),
        None,
    )
    empty_array = F.array().cast("array<string>")
    if path is None:
        return empty_array

    def has_heading_value(component: Column) -> Column:
        return (component["displayName"] == heading) & component["value"].isNotNull()

    components_per_note = F.transform(
        identifier(*path),
        lambda note: F.filter(
            F.get(note["content"], 0)["components"], has_heading_value
        ),
    )
    return F.coalesce(
        F.flatten(F.array_compact(components_per_note))["value"], empty_array
    )
