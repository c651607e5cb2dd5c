"""Strict parsing of JSON objects.

On its own, `from_json` accepts single quotes and NaN, ignores trailing content, and returns the same all-null
struct for malformed input as for `{}`. Parsing here returns null unless the input is exactly one JSON object.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
SENTINEL_FIELD = "lakewright_end_of_text"
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches numeric field values that Spark would normalize: those with a fraction or exponent, and negative zero.
NORMALIZABLE_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}])"
)


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def preserve_number_literals(text: Column) -> Column:
    """Quote JSON values matching NORMALIZABLE_NUMBER_PATTERN, so that 12.50 parsed as a string stays 12.50."""
    pattern = rf'\G((?:"{STRING_BODY_PATTERN}"|[^":]++|:(?!\s*+{NORMALIZABLE_NUMBER_PATTERN}))*+:\s*+)({NORMALIZABLE_NUMBER_PATTERN})'
    return when(
        text.rlike(rf":\s*+{NORMALIZABLE_NUMBER_PATTERN}"),
        regexp_replace(text, pattern, '$1"$2"'),
    ).otherwise(text)


def _parse_with_sentinel(text: Column, schema: str) -> Column:
    """Parse `[text, sentinel]`. The sentinel is the second element only if the text is one complete JSON value."""
    wrapped = concat(lit('{"items":['), text, lit(f',{{"{SENTINEL_FIELD}":true}}]}}'))
    element_schema = ", ".join(filter(None, [schema, f"{SENTINEL_FIELD} boolean"]))
    return from_json(
        wrapped,
        f"items array<struct<{element_schema}>>, flawed string",
        STRICT_JSON_OPTIONS,
    )


def _is_complete(parsed: Column) -> Column:
    return (size(parsed["items"]) == 2) & get(parsed["items"], 1)[SENTINEL_FIELD]


def parse_object(text: Column, schema: str = "") -> Column:
    """Parse a JSON object with a DDL `schema`. Mistyped fields become null; duplicate keys keep the last value.

    Supports strings, integers, booleans, and structs and arrays of them. Numbers parsed as strings keep their digits.
    Spark flags both type mismatches and syntax errors as corrupt, so the few flagged rows are reparsed with no fields.
    """

    def extract_if_valid(parsed: Column) -> Column:
        is_well_formed = (
            parsed["flawed"].isNull()
            | _parse_with_sentinel(text, "")["flawed"].isNull()
        )
        return when(_is_complete(parsed) & is_well_formed, get(parsed["items"], 0))

    parsed = _parse_with_sentinel(
        preserve_number_literals(text) if schema else text, schema
    )
    return get(transform(array(parsed), extract_if_valid), 0)


def normalize_object_values(object_text: Column) -> Column:
    """Empty the string values and truncate the numbers in a valid JSON object, leaving keys unchanged.

    Objects with the same fields collapse to a few distinct strings, so they can be counted before being parsed.
    """
    key_pattern = rf'("{STRING_BODY_PATTERN}"\s*+:)'
    string_pattern = f'("){STRING_BODY_PATTERN}"'
    digits_pattern = r"(\d)\d*+"
    return regexp_replace(
        object_text, f"{key_pattern}|{string_pattern}|{digits_pattern}", "$1$2$2$3"
    )


def field_types(object_text: Column) -> Column:
    """Return a valid JSON object's top-level fields as an array of (field_name, json_type), deduplicated by name.

    Spark returns every value as a string, so values are normalized before parsing to distinguish "12" from 12.
    """
    fields = from_json(
        normalize_object_values(object_text), "map<string,string>", STRICT_JSON_OPTIONS
    )

    def infer_type(field: Column) -> Column:
        first_char = field["value"].substr(1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(field["key"].alias("field_name"), json_type.alias("json_type"))

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda field, index: array_position(entries["key"], field["key"])
            == index + 1,
        )

    return transform(
        get(transform(array(reverse(map_entries(fields))), deduplicate_keys), 0),
        infer_type,
    )


def encode_object(*fields: str) -> Column:
    """Serialize the columns as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
