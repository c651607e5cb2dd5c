"""Compare column expressions with their Python equivalents. Malformed inputs are synthetic."""

import csv
import io
import json
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from lakewright.functions import json_text, money, text, times
from lakewright.sources.tables import create_local_df


@pytest.fixture
def apply(spark):
    def evaluate(expression, inputs, data_type="string"):
        df = create_local_df(
            spark, [(value,) for value in inputs], f"value {data_type}"
        )
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return evaluate


def corrupt_text(original: str, rng: Random) -> str:
    position = rng.randrange(len(original) + 1)
    insertion = rng.choice(["", *"{}[]\",:'\\ 1\t", "NaN", "null", ',"k":1', "{}"])
    return (
        original[:position]
        + insertion
        + original[position + rng.choice([0, 1, 1, 3, 500]) :]
    )


def is_json_object(candidate: str) -> bool:
    try:
        return isinstance(json.loads(candidate, parse_constant=int), dict)
    except ValueError:
        return False


def test_parse_object_accepts_only_valid_json_objects(apply):
    rng = Random(1)
    original = '{"a":{"b":12,"c":"x\\"y"},"list":[{"b":1},{"b":2}],"skipped":[1,{"z":null}],"s":"é"}'
    payloads = [corrupt_text(original, rng) for _ in range(1500)]
    payloads += [corrupt_text(payload, rng) for payload in payloads]
    schema = "a struct<b: bigint, c: string>, list array<struct<b: bigint>>, s string"
    accepted = apply(
        lambda value: json_text.parse_object(value, schema).isNotNull(), payloads
    )
    assert [
        payload
        for payload, is_accepted in zip(payloads, accepted)
        if is_accepted != is_json_object(payload)
    ] == []
    assert 100 < sum(accepted) < 2900


def test_parse_object_nulls_type_mismatches_and_keeps_last_duplicate_key(apply):
    payloads = [
        '{"n": "12", "s": 12}',
        '{"n": 1.5, "s": "a", "s": "b"}',
        '{"n": 1, "n": null}',
    ]
    parsed = apply(
        lambda value: json_text.parse_object(value, "n bigint, s string"), payloads
    )
    assert [(row.n, row.s) for row in parsed] == [
        (None, "12"),
        (None, "b"),
        (None, None),
    ]


def test_field_types(apply):
    payload = '{"a": 1, "b": "1", "c": "{\\"", "d": {"x": 1, "x": 2}, "": [], "f": false, "\\u0061": null, "g": -1e3}'
    (actual,) = apply(json_text.field_types, [payload])
    expected = {
        "a": "null",
        "b": "string",
        "c": "string",
        "d": "object",
        "": "array",
        "f": "boolean",
        "g": "number",
    }
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_encoded_object_keeps_null_fields(apply):
    encoded = apply(lambda _: json_text.encode_object("value"), ['ü"\n', None])
    assert [json.loads(value) for value in encoded] == [
        {"value": 'ü"\n'},
        {"value": None},
    ]


def test_to_cents_matches_decimal_half_up_rounding(apply):
    amounts = [i / 1000 for i in range(-3000, 3000)] + [1e15 + 0.25, 123456789.125]
    expected = [
        int((Decimal(repr(amount)) * 100).quantize(Decimal(1), ROUND_HALF_UP))
        for amount in amounts
    ]
    assert apply(lambda _: money.to_cents("value"), amounts, "double") == expected


def test_durations_ignore_daylight_saving_time(apply):
    start = datetime(2025, 3, 9, 2, 30)
    durations = [
        timedelta(hours=1),
        timedelta(microseconds=-1),
        timedelta(200_000, 0, 7),
        -timedelta(240, 1, 5),
    ]
    end_times = [start + duration for duration in durations]
    micros = apply(
        lambda end: times.micros_between(times.timestamp_ntz_literal(start), end),
        end_times,
        "timestamp_ntz",
    )
    assert micros == [duration // timedelta(microseconds=1) for duration in durations]


def test_minutes_round_half_away_from_zero(apply):
    micros = [299_999, 300_000, -300_000, -299_999, 8_700_000, None]
    assert apply(times.rounded_minutes, micros, "bigint") == [
        0.0,
        0.01,
        -0.01,
        0.0,
        0.15,
        None,
    ]


def test_age_in_years(apply):
    now = datetime(2001, 3, 1, tzinfo=UTC)
    birth_dates = [
        "2000-03-01T00:00:00Z",
        "1960-02-29T23:00:00.25-08:00",
        "2003-01-01T00:00:00Z",
        "2001-03-01T00:00:01Z",
    ]

    def make_age_expr(calendar):
        return lambda dob: times.age_in_years(
            times.parse_instant_micros(dob), times.micros_literal(now), calendar
        )

    assert apply(make_age_expr(calendar=False), birth_dates) == [0, 40, -1, 0]
    assert apply(make_age_expr(calendar=True), birth_dates) == [1, 41, -1, 0]
    assert (
        apply(
            make_age_expr(calendar=False),
            ["2000-03-01", "2000-03-01T00:00:00", "2001-02-29T00:00:00Z"],
        )
        == [None] * 3
    )


def test_uuid_v5_matches_standard_library(apply):
    names = [f"näme {i}" for i in range(100)]
    actual = apply(lambda name: text.uuid_v5(uuid.NAMESPACE_URL, name), names)
    assert actual == [str(uuid.uuid5(uuid.NAMESPACE_URL, name)) for name in names]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_parsers_return_null_for_invalid_input(apply, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    assert apply(text.read_integer, ["-7", "7.0", " 7", str(2**63), "7\n"]) == [
        -7,
        None,
        None,
        None,
        None,
    ]
    assert apply(text.read_amount, ["1.5", "1.555", "1e1", "9" * 17]) == [
        Decimal("1.50"),
        None,
        None,
        None,
    ]
    assert apply(text.read_double, ["-1e-1", "1e999", "Infinity", "1f"]) == [
        -0.1,
        None,
        None,
        None,
    ]
    assert apply(text.read_us_date, ["2/29/2024", "02/29/2023", "2/3/24"]) == [
        date(2024, 2, 29),
        None,
        None,
    ]
