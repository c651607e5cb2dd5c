"""Literal columns for fitted model parameters and other Python values."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: Any, schema: str) -> Column:
    """Build a single literal from nested lists and dicts. `lit` would make several JVM calls per element."""
    return from_json(lit(json.dumps(value)), schema)


def doubles(values: Sequence[float]) -> Column:
    """Build an `array<double>` literal."""
    return nested_literal(list(values), "array<double>")
