"""Accessors and parsers for semi-structured JSON stored as ``VARIANT``.

A type mismatch yields null. Exports use Extended JSON, wrapping ids as ``{"$oid": text}`` and
dates as ``{"$date": ISO text}`` or ``{"$date": {"$numberLong": epoch milliseconds}}``.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.values import (
    identifier,
    format_iso_timestamp,
    iso_time,
    let,
    regex_full_match,
)
from wardflow.schemas import RETAINED_FIELDS, WHOLE_DOCUMENT_COLUMN

# Falsy JSON values, as serialized by Spark.
_FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Epoch millisecond bounds for the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NO_BRACKETS = rf'(?:{_JSON_STRING}|[^"\[\]{{}}]++)++'
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'

# Quotes inside JSON strings are escaped, so in compact JSON these only match actual objects.
_WRAPPED_ID = rf'\{{"\$oid":({_JSON_STRING})\}}'
_WRAPPED_DATE = r'\{"\$date":(?:"[^"\\]*+"|\{"\$numberLong":"?-?\d++"?\})\}'

# JSON grammar: strings, other scalars, and arrays or objects containing only placeholders.
_STRICT_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_STRICT_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_INNERMOST_CONTAINER = (
    r'\[(?:(?:0|"")(?:,(?:0|""))*+)?\]|\{(?:"":(?:0|"")(?:,"":(?:0|""))*+)?\}'
)

# ``parse_json`` is limited to 1,000 levels, 1,000 digits and strings of 20 million characters. The
# last two limits can be raised for ``from_json``. Depth cannot, because traversal is recursive.
_RELAXED_PARSER_LIMITS = {"maxStringLen": str(2**31 - 1), "maxNumLen": "100000"}
MAX_NESTING_DEPTH = 100

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_NODE_ARRAY_TYPE = "array<struct<path: string, kind: string, value: variant>>"


def get_variant_field(
    value: Column | str, *path: str | int, as_type: str = "variant"
) -> Column:
    """Extract the value at a path of object keys and array indexes, cast to ``as_type``.

    In an array or struct, only the elements that fail the cast become null. Extracting a value as
    ``variant`` re-encodes it, so prefer casting large values directly to their target type.
    """
    json_path = "$"
    for segment in path:
        if isinstance(segment, int):
            json_path += f"[{segment}]"
        elif '"' in segment:
            value = F.try_variant_get(value, json_path, "map<string,variant>")[segment]
            json_path = "$"
        else:
            json_path += f'["{segment}"]'
    return F.try_variant_get(value, json_path, as_type)


def as_text(value: Column | str, *path: str | int) -> Column:
    """Return strings and nulls unchanged, and other values as compact JSON with sorted keys.

    Numbers lose their trailing zeros: ``37.0`` becomes ``37`` and ``7.250`` becomes ``7.25``.
    """
    return get_variant_field(value, *path, as_type="string")


def as_list(value: Column | str, *path: str | int) -> Column:
    """Extract a JSON array as an array of variants."""
    return get_variant_field(value, *path, as_type="array<variant>")


def as_object(value: Column | str, *path: str | int) -> Column:
    """Extract a JSON object as a map."""
    return get_variant_field(value, *path, as_type="map<string,variant>")


def is_object(value: Column | str, *path: str | int) -> Column:
    """Check whether a value is an object without reading its contents."""
    return get_variant_field(value, *path, as_type="struct<>").isNotNull()


def object_keys(value: Column | str, *path: str | int) -> Column:
    """Return an object's keys without reading its values."""
    return F.map_keys(get_variant_field(value, *path, as_type="map<string, struct<> >"))


def list_length(value: Column | str, *path: str | int) -> Column:
    """Return an array's length without reading its elements."""
    return F.array_size(get_variant_field(value, *path, as_type="array<struct<> >"))


def ensure_array(value: Column, element_type: str) -> Column:
    """Cast a value to an array, wrapping a single value in a one-element array."""
    element = get_variant_field(value, as_type=element_type)
    singleton = let(element, lambda x: F.when(x.isNotNull(), F.array(x)))
    return F.coalesce(
        get_variant_field(value, as_type=f"array<{element_type}>"), singleton
    )


def texts(value: Column) -> Column:
    """Extract the searchable strings from a scalar or array. Returns null for an object."""
    return F.when(~is_object(value), ensure_array(value, "string"))


def only_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def only_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null (even for ``1`` or ``"true"``)."""
    json_text = F.to_json(value)
    return F.when(json_text == "true", True).when(json_text == "false", False)


def whole_number(value: Column) -> Column:
    """Return the value if it is an integral JSON number that fits an ``int``, otherwise null."""
    return F.when(
        regex_full_match(F.to_json(value), r"-?\d+(?:\.0)?"),
        get_variant_field(value, as_type="int"),
    )


def is_truthy(value: Column) -> Column:
    """Check that a value is not missing, null, false, zero, or an empty string, array or object."""
    return F.coalesce(~F.to_json(value).isin(*_FALSY_JSON_VALUES), F.lit(False))


def extract_key_text(value: Column, source: Column, *keys: str) -> Column:
    """Extract an identifier: a string unchanged, or a number as written at ``keys`` in ``source``.

    Parsing loses the original format of numbers such as ``1.50``, ``1e2`` and ``-0``. Only in
    those cases is the source reparsed with its numbers quoted, unless it exceeds parser limits.
    """
    quoted_document = F.try_parse_json(
        F.regexp_replace(source, _STRING_OR_NUMBER, '"$1$2"')
    )
    parsed = as_text(value)

    def get_original_text(dtype: Column) -> Column:
        is_lossless = (dtype == "STRING") | ((dtype == "BIGINT") & (parsed != "0"))
        is_number = (
            (dtype == "BIGINT") | (dtype == "DOUBLE") | dtype.startswith("DECIMAL")
        )
        return F.when(is_lossless, parsed).when(
            is_number, F.coalesce(as_text(quoted_document, *keys), parsed)
        )

    return let(F.schema_of_variant(value), get_original_text)


def unwrap_value(value: Column, wrapper_key: str) -> Column:
    """Unwrap an object whose only key is ``wrapper_key``, leaving other values unchanged."""
    is_wrapped = object_keys(value) == F.lit([wrapper_key])
    return F.when(is_wrapped, get_variant_field(value, wrapper_key)).otherwise(value)


def object_id(value: Column) -> Column:
    """Extract an id from a plain string or an ``$oid`` wrapper."""
    return let(let(value, lambda raw_id: unwrap_value(raw_id, "$oid")), only_text)


def instant(value: Column) -> Column:
    """Parse a timestamp from an ISO string or a ``$date`` wrapper."""
    from_millis = let(
        as_text(value, "$date", "$numberLong").try_cast("long"),
        lambda millis: F.when(
            millis.between(*_MILLIS_RANGE), F.timestamp_millis(millis)
        ),
    )
    iso_text = F.coalesce(as_text(value, "$date"), as_text(value))
    return (
        F.when(F.array_size(object_keys(value)) > 1, None)
        .when(F.array_size(object_keys(value, "$date")) == 1, from_millis)
        .otherwise(let(iso_text, iso_time))
    )


def nesting_depth(source: Column) -> Column:
    """Return the maximum nesting depth of arrays and objects in a JSON string."""
    brackets = F.split(F.regexp_replace(source, _NO_BRACKETS, ""), "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["now"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(
            depth.alias("now"), F.greatest(acc["most"], acc["now"]).alias("most")
        )

    initial_state = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.aggregate(brackets, initial_state, update_depth, lambda acc: acc["most"])


def is_well_formed(source: Column) -> Column:
    """Check whether a string is exactly one JSON value of any size or depth. Slower than parsing.

    Replaces scalars with ``0`` or ``""``, then repeatedly collapses the innermost containers.
    """
    reduced = source
    for pattern, placeholder in (
        (_STRICT_STRING, '""'),
        (_STRICT_SCALAR, "0"),
        (r"[ \t\r\n]++", ""),
    ):
        reduced = F.regexp_replace(reduced, pattern, placeholder)

    def is_single_value(structure: Column) -> Column:
        open_count = F.regexp_count(structure, F.lit(r"[\[{]"))
        close_count = F.regexp_count(structure, F.lit(r"[\]}]"))
        collapsed = F.aggregate(
            F.sequence(F.lit(0), nesting_depth(structure)),
            structure,
            lambda acc, _: F.regexp_replace(acc, _INNERMOST_CONTAINER, "0"),
        )
        return (open_count == close_count) & collapsed.isin("0", '""')

    return let(reduced, is_single_value)


def parse_oversized(source: Column) -> Column:
    """Parse well-formed JSON that exceeds the ``parse_json`` limits into a variant.

    Long strings are read in full. If the source is nested too deeply, each array or object beyond
    ``MAX_NESTING_DEPTH`` levels is stored as a JSON string, so no data is lost. Returns null only
    for values that a variant cannot represent.
    """

    def parse_relaxed(text: Column) -> Column:
        array_json = F.concat(F.lit("["), text, F.lit("]"))
        return F.get(
            F.from_json(array_json, "array<variant>", _RELAXED_PARSER_LIMITS), 0
        )

    tokens = F.regexp_extract_all(source, F.lit(rf"[\[\]{{}}]|{_NO_BRACKETS}"), 0)
    return F.coalesce(
        parse_relaxed(source), parse_relaxed(let(tokens, _stringify_deep_values))
    )


def _stringify_deep_values(tokens: Column) -> Column:
    """Rebuild JSON from tokens, stringifying values nested beyond ``MAX_NESTING_DEPTH`` levels.

    Tokens are brackets and the text between them. They are split into segments wherever they
    cross the depth limit, and every second segment is quoted.
    """

    def make_state(position: Column, depth: Column, splits: Column) -> Column:
        return F.struct(
            position.alias("place"), depth.alias("depth"), splits.alias("cuts")
        )

    def scan_token(acc: Column, token: Column) -> Column:
        position = acc["place"]
        depth = acc["depth"]
        splits = acc["cuts"]
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        return make_state(
            position + 1,
            depth + is_opening.cast("int") - is_closing.cast("int"),
            F.when(
                is_opening & (depth == MAX_NESTING_DEPTH),
                F.array_append(splits, position),
            )
            .when(
                is_closing & (depth == MAX_NESTING_DEPTH + 1),
                F.array_append(splits, position + 1),
            )
            .otherwise(splits),
        )

    def join_segments(state: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(state["cuts"], index + 1), state["place"])
            text = F.array_join(F.slice(tokens, start, end - start), "")
            return F.when(index % 2 == 1, F.to_json(text.cast("variant"))).otherwise(
                text
            )

        return F.array_join(F.transform(state["cuts"], render_segment), "")

    return F.aggregate(
        tokens, make_state(F.lit(1), F.lit(0), F.lit([1])), scan_token, join_segments
    )


def compact_json(value: Column, source: Column) -> Column:
    """Return a value as a compact JSON string.

    A number that overflows a double would be serialized as "Infinity". If the value appears to
    contain one, fall back to the ``source`` text with the whitespace between tokens removed.
    """
    minified = F.regexp_replace(source, rf"({_JSON_STRING})|[ \t\r\n]++", "$1")
    return let(
        value, lambda text: F.when(text.contains('Infinity"'), minified).otherwise(text)
    )


def normalize_extended_json(json_text: Column) -> Column:
    """Replace ``$oid`` and ``$date`` wrappers at any depth in compact JSON with plain strings.

    Returns ``struct<text, ids, dates>``, including the replacement count for each wrapper type.
    Compact JSON has no newlines, so they can delimit segments, with every second segment a date.
    A wrapper that only forms as the result of a nested replacement is left unchanged.
    """
    delimited = F.regexp_replace(json_text, _WRAPPED_DATE, "\n$0\n")

    def parse_segment(segment: Column, index: Column) -> Column:
        date = F.concat(
            F.lit('"'),
            format_iso_timestamp(let(F.parse_json(segment), instant)),
            F.lit('"'),
        )
        return F.struct(
            segment.alias("source"), F.when(index % 2 == 1, date).alias("date")
        )

    def build_result(text: Column, segments: Column) -> Column:
        normalized = F.transform(
            segments, lambda segment: F.coalesce(segment["date"], segment["source"])
        )
        return F.struct(
            F.array_join(normalized, "").alias("text"),
            F.regexp_count(text, F.lit(_WRAPPED_ID)).alias("ids"),
            F.array_size(F.array_compact(segments["date"])).alias("dates"),
        )

    def unwrap(text: Column) -> Column:
        segments = F.split(F.regexp_replace(text, _WRAPPED_ID, "$1"), "\n")
        return let(
            F.transform(segments, parse_segment),
            lambda parsed: build_result(text, parsed),
        )

    return let(delimited, unwrap)


def _value_kind(value: Column) -> Column:
    scalar_kind = let(
        F.schema_of_variant(value),
        lambda dtype: F.when(dtype == "STRING", "text")
        .when(dtype == "BOOLEAN", "boolean")
        .when(dtype == "VOID", "null")
        .otherwise("number"),
    )
    return let(
        object_keys(value),
        lambda keys: F.when(keys == F.lit(["$oid"]), "id")
        .when(keys == F.lit(["$date"]), "date")
        .when(keys.isNotNull(), "object")
        .when(list_length(value).isNotNull(), "list")
        .otherwise(scalar_kind),
    )


def _make_node(path: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"), _value_kind(value).alias("kind"), value.alias("value")
    )


def flatten_nodes(fields: Column, source: Column, open_lists: bool) -> Column:
    """Flatten a map of top-level ``fields`` into an array of (path, kind, value) nodes.

    Runs a breadth-first traversal within each row, with one step per nesting level of ``source``.
    """
    expandable_kinds = ["object", "list"] if open_lists else ["object"]

    def get_children(node: Column) -> Column:
        path, value = node["path"], node["value"]
        object_children = F.transform(
            F.map_entries(as_object(value)),
            lambda entry: _make_node(
                F.concat(path, F.lit("."), entry["key"]), entry["value"]
            ),
        )
        array_children = F.transform(
            as_list(value), lambda item: _make_node(F.concat(path, F.lit("[]")), item)
        )
        return F.when(node["kind"] == "object", object_children).otherwise(
            array_children
        )

    def expand_level(acc: Column, _: Column) -> Column:
        parents = F.filter(
            acc["level"], lambda node: node["kind"].isin(expandable_kinds)
        )
        next_state = F.struct(
            F.concat(acc["seen"], acc["level"]).alias("seen"),
            F.flatten(F.transform(parents, get_children)).alias("level"),
        )
        return F.when(F.size(acc["level"]) == 0, acc).otherwise(next_state)

    root_nodes = F.transform(
        F.map_entries(fields), lambda entry: _make_node(entry["key"], entry["value"])
    )
    initial_state = F.struct(
        F.array().cast(_NODE_ARRAY_TYPE).alias("seen"), root_nodes.alias("level")
    )
    levels = F.sequence(F.lit(1), nesting_depth(source))
    return F.aggregate(levels, initial_state, expand_level, lambda acc: acc["seen"])


def leaf_nodes(fields: Column, source: Column) -> Column:
    """Return all non-object nodes, without expanding arrays."""
    nodes = flatten_nodes(fields, source, open_lists=False)
    return F.filter(nodes, lambda node: node["kind"] != "object")


def get_by_dotted_path(document: str, path: str) -> Column:
    """Extract the value at a dotted path. One key in the path may itself contain dots."""
    keys = path.split(".")
    alternative_paths = (
        [*keys[:first], ".".join(keys[first : last + 1]), *keys[last + 1 :]]
        for first, last in combinations(range(len(keys)), 2)
    )
    return F.coalesce(
        *(
            get_variant_field(document, *segments)
            for segments in (keys, *alternative_paths)
        )
    )


@cache
def cell_at(document: str, path: str) -> Column:
    """Extract a path as a wide-table cell: strings unchanged, arrays as JSON, objects as null."""
    wrapper_keys = F.lit(["$oid"]), F.lit(["$date"])

    def format_cell(cell: Column) -> Column:
        is_plain_object = ~object_keys(cell).isin(*wrapper_keys)
        return F.when(is_plain_object, None).otherwise(as_text(cell))

    return let(get_by_dotted_path(document, path), format_cell)


def document_as_variant(schema: StructType) -> Column:
    """Return a row's full document, built from its typed columns if it was never ingested."""
    retained_columns = [
        identifier(name)
        for name in schema.names
        if name.partition(".")[0] in RETAINED_FIELDS
    ]
    json_text = F.to_json(
        F.struct(*retained_columns),
        {"timeZone": "UTC", "timestampFormat": _TIMESTAMP_FORMAT},
    )
    return F.coalesce(WHOLE_DOCUMENT_COLUMN, F.parse_json(json_text))
