"""Small source tables covering edge cases. All people, orders and corrupted texts here are synthetic test data."""

import copy
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakewright.plans.changes.feed import CDC_MESSAGES, STUDENT_TOPIC
from lakewright.plans.inflation.warehouse import COUNTRY_INFLATION
from lakewright.sources.tables import SourceTable

JUNE = datetime(2025, 6, 1)
ABSENT = object()


def write_table(path: Path, table: SourceTable, rows: Sequence[dict | tuple]) -> None:
    """Write the rows to a single Parquet file. Columns missing from a dict row are written as null."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(table.schema.names, row, strict=True))
        )
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def make_trip(
    pickup: str | None = "2025-04-10 08:00", seconds: float | None = 600, **overrides
) -> dict:
    start = datetime.fromisoformat(pickup) if pickup else None
    defaults = {
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": (
            None
            if start is None or seconds is None
            else start + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "month": 4,
        "year": 2025,
    }
    return defaults | overrides


def trips() -> list[dict]:
    return [
        *[make_trip()] * 6,
        *[
            make_trip(fare_amount=fare)
            for fare in (
                20.0,
                20.01,
                50.0,
                50.01,
                0.0,
                -0.0,
                None,
                0.145,
                1.005,
                15.0,
                15.01,
            )
        ],
        *[make_trip(fare_amount=-10.0)] * 2,
        make_trip(fare_amount=-0.145, tip_amount=-0.005),
        make_trip(fare_amount=-0.004),
        make_trip(None, fare_amount=-7.0, vendorid=None),
        *[make_trip(trip_distance=miles) for miles in (0.0, -1.0, None, 90_000.0)],
        *[
            make_trip(seconds=seconds)
            for seconds in (0, -0.3, 0.3, 0.299999, 8.7, -90, None, 86_400, 86_401, 4e8)
        ],
        *[
            make_trip(passenger_count=count, tip_amount=None, payment_type=None)
            for count in (0, None)
        ],
        make_trip(pulocationid=None, dolocationid=None, vendorid=None),
        make_trip(vendorid=2),
        make_trip(vendorid=None),
        make_trip(None),
        {"month": 4, "year": 2025},
        make_trip("2025-04-10 08:10"),
        make_trip("2025-04-11 23:50"),
        make_trip("2025-04-13 23:55"),
        make_trip("2025-04-14 00:00"),
        make_trip("2025-04-20 00:00", 86_400),
        make_trip("1969-12-31 23:45:00.5", 1200),
        # Local times that are nonexistent or ambiguous in time zones with daylight saving time.
        make_trip("2025-03-09 02:30", 3600, month=3),
        make_trip(
            "2024-11-03 00:50",
            5400,
            month=11,
            year=2024,
            airport_fee=1.755,
            cbd_congestion_fee=9.0,
        ),
        make_trip("2024-12-31 23:59", month=12, year=2024),
        make_trip("2024-12-31 23:59", month=1, cbd_congestion_fee=0.75),
        make_trip(month=5),
        make_trip("2025-05-02 10:00", month=5, pulocationid=20, dolocationid=30),
        make_trip("2025-05-01 00:05"),
        make_trip(month=7, year=2024, fare_amount=None),
    ]


def lake_objects() -> list[tuple]:
    def make_object_key(year_month: str) -> str:
        return f"yellow_tripdata/year={year_month[:4]}/month={year_month[5:]}/yellow_tripdata_{year_month}.parquet"

    objects = [
        ("lake", make_object_key("2024-11"), 5),
        ("lake", make_object_key("2025-03"), 0),
        ("lake", make_object_key("2025-03") + ".tmp", 5),
        ("lake", "yellow_tripdata/yellow_tripdata_2025-05.parquet", 0),
        ("lake", "backup/" + make_object_key("2025-04"), 5),
        ("ahead", make_object_key("2025-06"), 5),
        ("both", make_object_key("2025-04"), 5),
        ("both", make_object_key("2026-01"), 5),
        ("bad", make_object_key("2025-13"), 5),
        ("bad", make_object_key("2025-00"), 0),
        ("bad", make_object_key("2025-01").upper(), 5),
        (
            "twice",
            "yellow_tripdata/yellow_tripdata_2025-13.parquet/yellow_tripdata_2025-02.parquet",
            5,
        ),
        ("logs", "logs/run.log", 5),
    ]
    return [(*row, JUNE) for row in objects]


def country_inflation() -> list[tuple]:
    def make_row(
        code, year, value, name="Aland", region="North", indicator="CPI.ALL"
    ) -> tuple:
        return code, name, region, "", None, indicator, "Prices", year, value

    return [
        *[
            make_row("AL", *pair)
            for pair in [(2015, 2.0), (2016, 3.0), (2016, 3.0), (2017, 0.0)]
        ],
        *[
            make_row("AL", *pair)
            for pair in [(2018, None), (2019, -1.0), (2020, 4.0), (2020, 4.5)]
        ],
        *[
            make_row("AL", *pair)
            for pair in [(2021, -100.0), (2022, 900.0), (2024, 1.0), (2025, 9.0)]
        ],
        *[make_row("AL", None, 1.0)] * 2,
        make_row("AL", 2015, 7.0, indicator="PPI.ALL", name=" ALAND "),
        make_row("AL", 2019, 7.0, indicator=None, name=None),
        make_row("al", 2015, 2.0),
        make_row("BE", 2015, 1.0, name="Émber"),
        make_row("BE", 2023, -150.0, name="Émber"),
        make_row("CO", 2015, -3.0, name="Corin"),
        make_row("DU", 2015, 5.0, name="Dune", region=""),
        make_row("EL", 2015, 6.0, name="Elm", region=None),
        *[
            make_row(code, 2015, 5.0, name=name)
            for code in ("", None)
            for name in ("", None)
        ],
    ]


def number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def inflation_csv() -> list[tuple]:
    def make_line(year: str, rate: str, code: str = "AL") -> str:
        return f'{code}," Al, ""the"" land",North,,"",CPI.ALL,Prices,{year},{rate}'

    header = ",".join(COUNTRY_INFLATION.schema.names)
    return number_lines(
        {
            "a.csv": [
                header,
                *[make_line("2015", rate) for rate in ("1", "+.5", "5.", "-2E-1")],
                *[
                    make_line("2015", rate)
                    for rate in ('"3,5"', "1e999", "NaN", "1d", " 1", "..")
                ],
                *[
                    make_line(year, "1")
                    for year in (
                        "0",
                        "65535",
                        "65536",
                        "0000000000002017",
                        "-1",
                        "",
                        "9" * 30,
                        "٢٠",
                    )
                ],
                make_line("2016", "8"),
                "",
                make_line("2018", "1") + ",more",
                make_line("2018", '"1'),
                make_line("2018", "1", code=""),
                header,
            ],
            "b.csv": [
                header,
                make_line("2016", "3.0"),
                make_line("2016", ""),
                make_line("2016", "0"),
                make_line("2030", "2", code="NEW"),
            ],
            "c.csv": [header],
        }
    )


def make_user_document(**overrides) -> dict:
    """Build a complete user document. An override such as location__city=None sets a nested field; ABSENT removes it."""
    document = {
        "name": {"first": "Ona", "last": "Väri"},
        "gender": "female",
        "location": {
            "street": {"number": 7, "name": "Elm Row"},
            "city": "Ashby",
            "state": "Nor",
            "country": "Aland",
            "postcode": 4711,
        },
        "email": "ona@example.com",
        "login": {"username": "ona7"},
        "dob": {"date": "1990-01-31T08:15:00.5Z"},
        "registered": {"date": "2020-12-31T20:00:00-08:00"},
        "phone": "+999-1",
        "picture": {"medium": "https://img.example/7.jpg"},
    }
    for path, value in overrides.items():
        *parents, name = path.split("__")
        node = document
        for parent in parents:
            node = node[parent]
        if value is ABSENT:
            del node[name]
        else:
            node[name] = copy.deepcopy(value)
    return document


BIRTH_DATES = (
    "2024-07-15T00:00:00Z",
    "2021-07-15T00:00:00.000001Z",
    "2021-07-15T02:00:00+02:00",
    "2027-01-01T00:00:00Z",
    "2025-07-15T00:00:01Z",
    "1990-02-30T00:00:00Z",
    "1990-01-31T24:00:00Z",
    "1990-01-31T08:15:00",
    "1990-01-31T08:15:00Z\n",
    " 1990-01-31T08:15:00Z",
    "",
)


def user_responses() -> list[tuple]:
    def make_response(*users, **json_options) -> str:
        return json.dumps({"results": list(users), "info": {"page": 1}}, **json_options)

    valid_body = make_response(make_user_document())
    bodies = [
        valid_body,
        valid_body,
        make_response(
            make_user_document(location__postcode="0A 1", email=" ONA@example.com "),
            indent=2,
            ensure_ascii=False,
        ),
        make_response(make_user_document(email="", gender="")),
        *[
            make_response(make_user_document(dob__date=birth_date))
            for birth_date in BIRTH_DATES
        ],
        make_response(
            make_user_document(location__city=None, phone=ABSENT), make_user_document()
        ),
        make_response(make_user_document(location="nowhere")),
        make_response(make_user_document(gender=ABSENT)),
        make_response(make_user_document(), 5, None, [1]),
        make_response(None, make_user_document()),
        make_response(),
        *[
            '{"error": "busy"}',
            '{"results": {"a": 1}, "error": "odd"}',
            '{"results": "none"}',
            "{}",
        ],
        *[None, "", "<html>502</html>", "null", f"[{valid_body}]"],
        *[
            valid_body[:-1],
            valid_body + "}",
            valid_body + valid_body,
            "{'results': []}",
        ],
    ]
    return [
        (2**40 + index, JUNE + timedelta(minutes=index), body)
        for index, body in enumerate(bodies)
    ]


def user_uuid(user_number: int) -> str:
    return f"{user_number:08x}-abcd-4000-8000-000000000000"


def make_user_payload(user_number: int, **overrides) -> bytes:
    defaults = {
        "id": user_uuid(user_number),
        "first_name": "Ona",
        "last_name": f"Väri{user_number}",
        "gender": "female",
        "address": "7 Elm Row",
        "post_code": 4711,
        "email": f"user{user_number}@example.com",
        "username": "ona",
        "dob": "1990-01-31T08:15:00Z",
        "registered_date": "2020-01-01T00:00:00Z",
        "phone": f"+999 {user_number}",
        "picture": "",
    }
    return json.dumps(
        {
            name: value
            for name, value in (defaults | overrides).items()
            if value is not ABSENT
        }
    ).encode()


def user_messages() -> list[tuple]:
    values = [
        *[make_user_payload(1)] * 3,
        make_user_payload(2, id=user_uuid(2).upper(), email=None),
        make_user_payload(2, first_name="Una"),
        make_user_payload(
            3, gender=ABSENT, picture=None, postCode="1", email=" USER1@example.com "
        ),
        make_user_payload(
            4,
            tags=["a"],
            client={"x": "1"},
            score=1.5,
            ok=True,
            note='"12',
            phone="9-9-9-2",
        ),
        make_user_payload(5, last_name=None),
        make_user_payload(6),
        *[
            make_user_payload(10 + index, dob=birth_date)
            for index, birth_date in enumerate(BIRTH_DATES)
        ],
        *[
            make_user_payload(7, id=invalid_id)
            for invalid_id in (user_uuid(7) + "\n", " " + user_uuid(7), "", 7, None)
        ],
        *[
            None,
            None,
            b"",
            b"{}",
            b"[]",
            b"42",
            b"null",
            make_user_payload(8)[:-1],
            make_user_payload(8) + b" x",
            b'{"id": "\xff"}',
        ],
        b"[" + make_user_payload(8) + b"]",
        b" \n" + make_user_payload(9) + b"\n",
    ]
    seconds = [
        0,
        0,
        300,
        600.000001,
        5000,
        1200,
        4400,
        4399.999999,
        86_400 * 12,
        86_400 * 25,
        30,
    ]
    return [
        (
            index % 2,
            2**33 + index + index // 7 * 5,
            JUNE + timedelta(seconds=seconds[index % len(seconds)]),
            value,
        )
        for index, value in enumerate(values)
    ] + [(9, 0, datetime(2025, 3, 9, 2, 30), None)]


def stored_users() -> list[tuple]:
    return [
        (
            user_uuid(1),
            "Ona",
            "Väri1",
            "female",
            "user1@example.com",
            35,
            "1990-01-31T08:15:00Z",
            None,
        ),
        (
            user_uuid(5),
            "Old",
            "Kept",
            None,
            None,
            None,
            None,
            "2024-01-01T00:00:00+00:00",
        ),
        (user_uuid(99), None, None, None, None, None, None, None),
        *[
            (user_uuid(100 + index), "A", "B", "", "", 3, birth_date, "")
            for index, birth_date in enumerate(BIRTH_DATES)
        ],
    ]


def make_cdc_envelope(
    op: str,
    student_id: int,
    lsn: object,
    name: str | None = "Ana",
    old: str | None = "Ana",
    day: object = 2,
) -> str:
    commit_ts_ms = (
        None
        if day is None
        else int(datetime(2025, 6, day, tzinfo=UTC).timestamp() * 1000)
    )
    return json.dumps(
        {
            "before": {"id": student_id, "name": old} if op in "ud" else None,
            "after": None if op == "d" else {"id": student_id, "name": name},
            "source": {
                "schema": "public",
                "table": "student",
                "lsn": lsn,
                "ts_ms": commit_ts_ms,
            },
            "op": op,
        }
    )


def cdc_messages() -> list[tuple]:
    def make_key_change(old: int, new: int, lsn: int) -> list[str]:
        return [
            make_cdc_envelope("d", old, lsn, day=20),
            make_cdc_envelope("c", new, lsn, day=20),
        ]

    values = [
        *[make_cdc_envelope("r", student_id, 1) for student_id in (1, 2, 50)],
        make_cdc_envelope("u", 1, 30, "Cy", "Bo", day=15),
        make_cdc_envelope("u", 1, 20, "Bo", day=8),
        make_cdc_envelope("u", 1, 30, "Sent again", "Bo", day=15),
        make_cdc_envelope("u", 1, 40, "Cy", "Cy", day=7),
        make_cdc_envelope("u", 1, 50, None, "Lost", day=None),
        make_cdc_envelope("u", 1, 60, None, None, day=16),
        make_cdc_envelope("d", 2, 21),
        make_cdc_envelope("d", 2, 22),
        make_cdc_envelope("c", 2, 23, day=16),
        make_cdc_envelope("c", 2, 24, ""),
        make_cdc_envelope("d", 3, 25, old=None),
        make_cdc_envelope("u", 2**40, 2**50),
        make_cdc_envelope("d", 7, 26),
        *make_key_change(10, 11, 100),
        *make_key_change(11, 12, 101),
        *make_key_change(12, 10, 102),
        *make_key_change(10, 13, 103),
        *make_key_change(20, 11, 99),
        *make_key_change(30, 31, 110),
        make_cdc_envelope("u", 32, 110),
        *[make_cdc_envelope("u", 8, lsn) for lsn in (None, "5", 5.5, 2**70)],
        make_cdc_envelope("t", 8, 27),
        make_cdc_envelope("u", "8", 28),
        make_cdc_envelope("u", 8, 29)[:-1],
        make_cdc_envelope("u", 8, 29) + "]",
        make_cdc_envelope("u", 9, 31).replace(
            '"before": {"id": 9, "name": "Ana"}', '"before": "gone"'
        ),
        *[None, "", "[]", '{"op": "c"}'],
    ]
    other_table_event = make_cdc_envelope("u", 1, 70).replace(
        '"student"', '"student_note"'
    )
    rows = [(STUDENT_TOPIC, value) for value in values] + [
        (f"{STUDENT_TOPIC}_note", other_table_event),
        ("beat", '{"ts_ms": 1}'),
    ]
    return [
        (
            topic,
            index % 3,
            index,
            datetime(2025, 6, 21, microsecond=999),
            '{"id": 1}',
            value,
        )
        for index, (topic, value) in enumerate(rows)
    ]


def sales_orders() -> list[dict]:
    def make_order(order_id: int | None, **overrides) -> dict:
        defaults = {
            "order_id": order_id,
            "region": "North",
            "country": "Aland",
            "item_type": "Tea",
            "sales_channel": "Online",
            "order_priority": "H",
            "order_date": date(2019, 1, 2),
            "ship_date": date(2019, 1, 5),
            "units_sold": 2,
        }
        amounts = {
            "unit_price": "1.50",
            "unit_cost": "1",
            "total_revenue": "3",
            "total_cost": "2",
            "total_profit": "1",
        }
        return (
            defaults
            | {name: Decimal(amount) for name, amount in amounts.items()}
            | overrides
        )

    return [
        *[make_order(1)] * 2,
        *[make_order(2, ship_date=date(2019, 1, day)) for day in (1, 2, 9)],
        *[make_order(None, ship_date=None)] * 2,
        {},
        make_order(
            5,
            region="#1",
            country=" ÉMBER ",
            item_type='Pipes, 2" bore',
            sales_channel="",
            total_profit=Decimal("1.01"),
        ),
        make_order(
            6,
            region="",
            country="Nowhere",
            item_type="two\nlines",
            ship_date=date(2018, 1, 1),
            total_revenue=Decimal(0),
        ),
        make_order(
            7,
            item_type="back\\slash\r",
            units_sold=-2,
            order_date=date(2026, 12, 31),
            total_cost=Decimal("-0.05"),
        ),
    ]
