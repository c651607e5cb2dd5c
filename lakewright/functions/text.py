"""Identifier helpers and strict parsers for numeric and date strings. Unparseable input returns null."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    replace,
    sha1,
    substring_index,
    translate,
    trim,
    url_decode,
    when,
)

UUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string for comparing names and addresses."""
    return lower(trim(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def percent_decode(text: Column) -> Column:
    """Decode the %XX escapes in a path, treating plus signs literally."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def canonical_uuid(text: Column) -> Column:
    """Lowercase a UUID in 8-4-4-4-12 hex format. Returns null for any other input."""
    return when(text.rlike(UUID_PATTERN), lower(text))


def uuid_v5(namespace: uuid.UUID, name: Column) -> Column:
    """Generate the version 5 UUID for a name. Unlike a random UUID, it is stable across task and job retries."""
    digest = sha1(concat(lit(namespace.bytes), name.cast("string").cast("binary")))
    version = concat(lit("5"), digest.substr(14, 3))
    variant = concat(
        translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4),
        digest.substr(18, 3),
    )
    return concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        version,
        variant,
        digest.substr(21, 12),
    )


def read_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))


def read_amount(text: Column) -> Column:
    """Parse a plain decimal that fits decimal(18,2) without loss of precision."""
    return when(
        text.rlike(r"^[+-]?(?=\.?\d)\d*(\.\d{0,2}0*)?\z"),
        text.try_cast("decimal(18,2)"),
    )


def read_double(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a finite double."""
    number = text.try_cast("double")
    return when(
        text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z")
        & (F.abs(number) < float("inf")),
        number,
    )


def read_us_date(text: Column) -> Column:
    """Parse a valid month/day/year date, with or without zero padding."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    reordered = concat(substring_index(text, "/", -1), lit("-"), month_and_day)
    return when(text.rlike(r"^\d\d?/\d\d?/(?!0000)\d{4}\z"), reordered.try_cast("date"))
