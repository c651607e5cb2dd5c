"""Inserts, upserts and age refreshes for the users table, whose unique key is `id`."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from lakewright.errors import DuplicateKeyError
from lakewright.functions.times import (
    age_in_years,
    as_utc,
    parse_instant_micros,
    micros_literal,
)
from lakewright.operators.joins import lookup_join
from lakewright.operators.keyed import last_per_key
from lakewright.operators.quarantine import (
    filter_accepted,
    parsed_once,
    filter_rejected,
)
from lakewright.plans.users.messages import MESSAGE_ORDER, extract_user_messages, decode
from lakewright.plans.users.responses import (
    extract_first_users,
    get_rejected_responses,
    user_id,
)
from lakewright.sinks import Sink
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.tables import SourceTable
from lakewright.workspace import store

STORED_USERS = SourceTable(
    "stored_users",
    """
    id string, first_name string, last_name string, gender string, email string,
    age int, dob string, created_at string
    """,
)
MESSAGE_FIELDS = ("first_name", "last_name", "gender", "email", "dob")


def _age(as_of: datetime, calendar: bool = False) -> Column:
    return age_in_years(
        parse_instant_micros(col("dob")), micros_literal(as_of), calendar
    )


def _enrichment_columns(run_time: datetime | None) -> dict[str, Column]:
    run_time = as_utc(run_time or datetime.now(UTC))
    return {"age": _age(run_time), "created_at": lit(run_time.isoformat())}


def save_fetched_users(
    responses_df: DataFrame,
    users: SnapshotTable,
    quarantine_sink: Sink,
    load_id: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Insert the first user of each response, with their age. Returns the saved users with their `response_id`.

    The id is derived from the response, so users saved by an earlier run are skipped regardless of `load_id`.
    """
    values = struct(*STORED_USERS.schema.names[1:])
    existing_df = (
        users.create(STORED_USERS.schema).read().select("id", values.alias("old"))
    )
    with parsed_once(
        extract_first_users(responses_df, need_birth_date=True), "body"
    ) as validated_df:
        quarantine_sink.append(get_rejected_responses(validated_df), load_id)
        enriched_df = (
            filter_accepted(validated_df)
            .withColumns({"id": user_id(), **_enrichment_columns(run_time)})
            .join(existing_df, "id", "left")
        )
        result_columns = col("old").isNull().alias("is_new"), coalesce(
            "old", values
        ).alias("user")
        saved_df = store(
            enriched_df.select("response_id", "id", *result_columns)
            .select("*", "user.*")
            .drop("user")
        ).rows
    was_appended = users.append(saved_df.filter("is_new"), load_id)
    return saved_df.filter(lit(was_appended) | ~col("is_new")).drop("is_new")


def _validate_candidates(
    messages_df: DataFrame, run_time: datetime | None
) -> DataFrame:
    """Decode messages into the users table's columns, adding a rejection `reason` for an invalid id or birth date."""
    decoded_df = (
        decode(messages_df, MESSAGE_FIELDS)
        .drop("document")
        .withColumns(_enrichment_columns(run_time))
    )
    return decoded_df.withColumn(
        "reason", when(col("id").isNull(), "no_id").when(col("age").isNull(), "bad_dob")
    )


def _with_insert_outcome(candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add the `outcome` of inserting each candidate in message order under a primary key constraint."""
    sort_key = struct(*MESSAGE_ORDER)
    existing_ids_df = existing_df.select("id", lit(True).alias("is_known"))
    id_stats_df = candidates_df.groupBy("id").agg(
        F.min(sort_key).alias("first_sent"), count("*").alias("times_sent")
    )
    # Most ids are new and appear only once. Excluding them keeps the lookup small.
    conflicts_df = id_stats_df.join(existing_ids_df, "id", "left").filter(
        "is_known OR times_sent > 1"
    )
    outcome = (
        when(col("is_known"), "exists")
        .when(sort_key > col("first_sent"), "repeated")
        .otherwise("inserted")
    )
    return lookup_join(candidates_df, conflicts_df, ["id"], "left").select(
        *candidates_df.columns, outcome.alias("outcome")
    )


def insert_users(
    messages_df: DataFrame,
    users: SnapshotTable,
    duplicates_sink: Sink,
    invalid_sink: Sink,
    load_id: str,
    run_time: datetime | None = None,
    fail_on_duplicate: bool = False,
) -> DataFrame:
    """Insert users from a batch of messages, enforcing the primary key, and return each candidate's `outcome`.

    A candidate is a message with a valid id and a parseable birth date. Its outcome is 'exists' if the id is already
    in the table, 'repeated' if an earlier candidate has the same id, and 'inserted' otherwise. With
    `fail_on_duplicate`, either kind of duplicate raises `DuplicateKeyError` before any table is written.
    """
    is_duplicate = col("outcome") != "inserted"
    with parsed_once(
        _validate_candidates(messages_df, run_time), "msg_value"
    ) as validated_df:
        candidates_df = filter_accepted(validated_df).drop("msg_value", "reason")
        outcomes = store(
            _with_insert_outcome(candidates_df, users.read()),
            duplicates=count_if(is_duplicate),
        )
        if fail_on_duplicate and outcomes.measures["duplicates"]:
            raise DuplicateKeyError(
                f"{outcomes.measures['duplicates']} messages have an id that exists or comes twice"
            )
        invalid_sink.append(
            filter_rejected(validated_df).select(*messages_df.columns, "reason"),
            load_id,
        )
    duplicates_sink.append(outcomes.rows.filter(is_duplicate), load_id)
    users.append(outcomes.rows.filter(~is_duplicate), load_id)
    return outcomes.rows.select("msg_partition", "msg_offset", "id", "age", "outcome")


def upsert_users(
    messages_df: DataFrame, users: SnapshotTable, run_time: datetime | None = None
) -> DataFrame:
    """Upsert each user's latest message and return the table with the `action` applied to each row.

    Fields missing from the message keep their stored values. Ages are updated separately by `refresh_ages`.
    """
    latest_df = last_per_key(
        extract_user_messages(messages_df, MESSAGE_FIELDS), ["id"], MESSAGE_ORDER
    )
    existing_df = users.read().select(
        "id", struct(*STORED_USERS.schema.names[1:]).alias("old")
    )
    old_row = col("old")
    is_new = col("old").isNull()
    merged_columns = {name: coalesce(name, old_row[name]) for name in MESSAGE_FIELDS}
    is_unchanged = array(*merged_columns.values()) == array(
        *[old_row[name] for name in MESSAGE_FIELDS]
    )
    merged_df = existing_df.join(latest_df, "id", "full").withColumns(
        {
            **merged_columns,
            "age": old_row["age"],
            "created_at": when(
                is_new, _enrichment_columns(run_time)["created_at"]
            ).otherwise(old_row["created_at"]),
            "action": when(is_new, "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated"),
        }
    )
    return users.replace(
        merged_df.select(*STORED_USERS.schema.names, "action"), hidden=["action"]
    )


def refresh_ages(
    users: SnapshotTable, as_of: datetime, calendar: bool = False
) -> DataFrame:
    """Recompute stored ages at `as_of` and return the users whose age changed. See `age_in_years` for `calendar`."""
    existing_df = users.read()
    age = _age(as_of, calendar)
    users.replace(existing_df.withColumn("age", age))
    ages_df = existing_df.select(
        "id", "dob", col("age").alias("old_age"), age.alias("new_age")
    )
    return ages_df.filter("old_age IS DISTINCT FROM new_age")
