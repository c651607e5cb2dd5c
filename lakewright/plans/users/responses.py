"""Parse raw user service responses and flatten them into user records."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    when,
    year,
    zip_with,
)

from lakewright.functions.json_text import (
    normalize_object_values,
    parse_object,
    preserve_number_literals,
)
from lakewright.functions.text import normalize_text, uuid_v5, null_if_empty
from lakewright.functions.times import (
    age_in_years,
    to_epoch_micros,
    parse_instant_micros,
    utc_date,
)
from lakewright.operators.layout import with_column_evaluated_once
from lakewright.operators.quarantine import filter_rejected
from lakewright.sources.tables import SourceTable

USER_RESPONSES = SourceTable(
    "user_responses", "response_id bigint, fetched_at timestamp_ntz, body string"
)

# Schema of the service's user document. Numeric fields are declared as strings to preserve their exact digits.
USER_DOCUMENT_SCHEMA = """
    name struct<first: string, last: string>, gender string,
    location struct<
        street: struct<number: string, name: string>, city: string, state: string, country: string, postcode: string
    >,
    email string, login struct<username: string>, dob struct<date: string>, registered struct<date: string>,
    phone string, picture struct<medium: string>
"""
RESPONSE_BODY_SCHEMA = f"results array<struct<{USER_DOCUMENT_SCHEMA}>>, error string"
REQUIRED_PATHS = (
    "name.first",
    "name.last",
    "gender",
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.state",
    "location.country",
    "location.postcode",
    "email",
    "login.username",
    "dob.date",
    "registered.date",
    "phone",
    "picture.medium",
)
USER_ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_OID, "lakewright.users")


def flat_fields() -> dict[str, Column]:
    """Return the expressions that flatten the `user` struct column. The address is null if any component is null."""
    location = col("user.location")
    comma = lit(", ")
    street = concat(location["street"]["number"], lit(" "), location["street"]["name"])
    return {
        "first_name": col("user.name.first"),
        "last_name": col("user.name.last"),
        "gender": col("user.gender"),
        "address": concat(
            street,
            comma,
            location["city"],
            comma,
            location["state"],
            comma,
            location["country"],
        ),
        "post_code": location["postcode"],
        "email": col("user.email"),
        "username": col("user.login.username"),
        "dob": col("user.dob.date"),
        "registered_date": col("user.registered.date"),
        "phone": col("user.phone"),
        "picture": col("user.picture.medium"),
    }


def user_id() -> Column:
    """Return a deterministic user ID for a response, unique per fetch and stable across reruns."""
    return uuid_v5(
        USER_ID_NAMESPACE,
        concat_ws("/", "response_id", to_epoch_micros(col("fetched_at"))),
    )


def with_parsed_response(responses: DataFrame) -> DataFrame:
    """Add the parsed body as `answer` (null unless it is a JSON object) and its results array as `users`.

    Spark nulls the whole array if any element is not an object, so the fallback parses each element separately.
    The normalized body is needed to distinguish a real object from a string containing a serialized object.
    """
    body = col("body")
    parsed_df = with_column_evaluated_once(
        responses, "answer", parse_object(body, RESPONSE_BODY_SCHEMA)
    )
    body_variants = preserve_number_literals(body), normalize_object_values(body)
    elements, shapes = (
        from_json(variant, "results array<string>")["results"]
        for variant in body_variants
    )
    fallback_users = zip_with(
        elements,
        shapes,
        lambda element, shape: when(
            shape.startswith("{"), from_json(element, USER_DOCUMENT_SCHEMA)
        ),
    )
    return parsed_df.withColumn(
        "users",
        when(col("answer").isNotNull(), coalesce("answer.results", fallback_users)),
    )


def extract_first_users(responses: DataFrame, need_birth_date: bool) -> DataFrame:
    """Add the flattened fields of each response's first user, plus a rejection `reason` and `detail` if invalid."""
    first_missing_path = coalesce(
        *[when(col(f"user.{path}").isNull(), path) for path in REQUIRED_PATHS]
    )
    has_invalid_dob = lit(need_birth_date) & parse_instant_micros(col("dob")).isNull()

    def build_rejection(reason: str, detail: Column) -> Column:
        return struct(
            lit(reason).alias("reason"), detail.cast("string").alias("detail")
        )

    rejection = (
        when(col("answer").isNull(), build_rejection("malformed", lit(None)))
        .when(
            coalesce(array_size("users"), lit(0)) == 0,
            build_rejection("no_results", col("answer.error")),
        )
        .when(
            col("missing").isNotNull(), build_rejection("missing_field", col("missing"))
        )
        .when(has_invalid_dob, build_rejection("bad_dob", col("dob")))
    )
    fields = flat_fields()
    users_df = (
        with_parsed_response(responses)
        .withColumn("user", get("users", 0))
        .withColumns({**fields, "missing": first_missing_path})
    )
    return with_column_evaluated_once(users_df, "rejection", rejection).select(
        *responses.columns, *fields, "rejection.*"
    )


def get_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the rejected responses, with their raw bodies, from the output of `extract_first_users`."""
    return filter_rejected(validated_df).select(
        "response_id", "fetched_at", "body", "reason", "detail"
    )


def _explode_users(responses: DataFrame) -> DataFrame:
    return with_parsed_response(responses).select(
        "response_id", posexplode("users").alias("result_index", "user")
    )


def flatten_users(responses: DataFrame) -> DataFrame:
    """Return one flat record per user in each response. Incomplete users are kept, with nulls for missing fields."""
    return _explode_users(responses).withColumns(flat_fields()).drop("user")


def build_signup_cohorts(responses: DataFrame) -> DataFrame:
    """Aggregate user count, distinct emails and average signup age by country, signup year and gender."""
    birth_micros = col("times.born")
    signup_micros = col("times.registered")
    timestamps = struct(
        parse_instant_micros(col("user.dob.date")).alias("born"),
        parse_instant_micros(col("user.registered.date")).alias("registered"),
    )
    users_df = with_column_evaluated_once(
        _explode_users(responses), "times", timestamps
    ).filter(birth_micros.isNotNull() & signup_micros.isNotNull())
    return users_df.groupBy(
        "user.location.country",
        year(utc_date(signup_micros)).alias("signup_year"),
        "user.gender",
    ).agg(
        count("*").alias("user_count"),
        count_distinct(null_if_empty(normalize_text(col("user.email")))).alias(
            "distinct_emails"
        ),
        avg(age_in_years(birth_micros, signup_micros)).alias("avg_signup_age"),
    )
