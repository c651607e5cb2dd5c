"""DuckDB reference queries over the source tables, used to verify the user jobs' results in tests."""

from lakewright.plans.sql import json_object
from lakewright.plans.users.responses import USER_ID_NAMESPACE

_READER_FIELDS = """['id', 'first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username',
    'registered_date', 'phone', 'picture']"""
_REQUIRED_PATHS = """['name.first', 'name.last', 'gender', 'location.street.number', 'location.street.name',
    'location.city', 'location.state', 'location.country', 'location.postcode', 'email', 'login.username', 'dob.date',
    'registered.date', 'phone', 'picture.medium']"""
_RUN_MICROS = "epoch_us(TIMESTAMP '2025-07-15')"
_CREATED_AT = "'2025-07-15T00:00:00+00:00'"
_MESSAGE_ORDER = "msg_ts, msg_partition, msg_offset"
_MESSAGE_ORDER_DESC = "msg_ts DESC, msg_partition DESC, msg_offset DESC"


def _to_epoch_micros(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN epoch_us(try_cast({expr} AS TIMESTAMPTZ)) END"


def _age(birth_micros: str, as_of_micros: str = _RUN_MICROS) -> str:
    return f"trunc(floor(({as_of_micros} - {birth_micros}) / 86400e6) / 365.25)::INT"


MESSAGES_CTE = f"""
messages AS (
    SELECT *, CASE WHEN regexp_full_match(doc ->> 'id', '[[:xdigit:]]{{8}}(-[[:xdigit:]]{{4}}){{3}}-[[:xdigit:]]{{12}}')
                   THEN lower(doc ->> 'id') END AS id
    FROM (SELECT *, {json_object("try(decode(msg_value))")} AS doc FROM user_messages)
)"""

PARSED_RESPONSES_CTE = f"""
answers AS (
    SELECT *, if(json_type(doc, '$.results') = 'ARRAY', json_extract(doc, '$.results[*]'), []) AS results
    FROM (SELECT *, {json_object("body")} AS doc FROM user_responses)
), documents AS (
    SELECT response_id, generate_subscripts(results, 1)::INT - 1 AS result_index, unnest(results) AS u FROM answers
)"""

FLAT_USERS = f"""
WITH {PARSED_RESPONSES_CTE}
SELECT response_id, result_index, u ->> '$.name.first' AS first_name, u ->> '$.name.last' AS last_name,
       u ->> '$.gender' AS gender,
       format('{{}} {{}}, {{}}, {{}}, {{}}', u ->> '$.location.street.number', u ->> '$.location.street.name',
              u ->> '$.location.city', u ->> '$.location.state', u ->> '$.location.country') AS address,
       u ->> '$.location.postcode' AS post_code, u ->> '$.email' AS email, u ->> '$.login.username' AS username,
       u ->> '$.dob.date' AS dob, u ->> '$.registered.date' AS registered_date, u ->> '$.phone' AS phone,
       u ->> '$.picture.medium' AS picture
FROM documents
"""

_USER_IDS = f"""
SELECT response_id, concat_ws(
    '-', digest[1:8], digest[9:12], '5' || digest[14:16],
    '89ab'[('0x' || digest[17])::INT % 4 + 1] || digest[18:20], digest[21:32]
) AS id
FROM (
    SELECT *, sha1(unhex('{USER_ID_NAMESPACE.hex}') || encode(response_id || '/' || epoch_us(fetched_at))) AS digest
    FROM user_responses
)"""

PUBLISHED_USERS = f"""
SELECT * EXCLUDE (result_index)
FROM ({_USER_IDS}) JOIN ({FLAT_USERS}) USING (response_id)
WHERE result_index = 0 AND COLUMNS(*) IS NOT NULL
"""

FETCHED_AND_CREATED_USERS = (
    f"SELECT * EXCLUDE (response_id, dob) FROM ({PUBLISHED_USERS})"
)

SAVED_USERS = f"""
SELECT response_id, id, first_name, last_name, gender, email, {_age(_to_epoch_micros("dob"))} AS age, dob,
       {_CREATED_AT} AS created_at
FROM ({PUBLISHED_USERS}) WHERE age IS NOT NULL
"""

REJECTED_RESPONSES = f"""
WITH {PARSED_RESPONSES_CTE}, examined AS (
    SELECT *, results[1] ->> '$.dob.date' AS dob,
           list_filter({_REQUIRED_PATHS}, lambda path: (results[1] ->> ('$.' || path)) IS NULL)[1] AS missing
    FROM answers
)
SELECT response_id, fetched_at,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN len(results) = 0 THEN 'no_results'
            WHEN missing IS NOT NULL THEN 'missing_field' WHEN {_to_epoch_micros("dob")} IS NULL THEN 'bad_dob' END AS reason,
       CASE reason WHEN 'no_results' THEN doc ->> 'error' WHEN 'missing_field' THEN missing WHEN 'bad_dob' THEN dob END
           AS detail
FROM examined WHERE reason IS NOT NULL
"""

SIGNUP_COHORTS = f"""
WITH {PARSED_RESPONSES_CTE}
SELECT u ->> '$.location.country' AS country, year(make_timestamp(registered))::INT AS signup_year,
       u ->> '$.gender' AS gender, count(*) AS user_count,
       count(DISTINCT nullif(lower(trim(u ->> '$.email', ' ')), '')) AS distinct_emails,
       avg({_age("born", "registered")}) AS avg_signup_age
FROM (
    SELECT u, {_to_epoch_micros("(u ->> '$.dob.date')")} AS born, {_to_epoch_micros("(u ->> '$.registered.date')")} AS registered
    FROM documents
)
WHERE born IS NOT NULL AND registered IS NOT NULL
GROUP BY ALL
"""

_VALIDATED_MESSAGES_CTE = f"""
{MESSAGES_CTE}, judged AS (
    SELECT *, list_filter({_READER_FIELDS}, lambda name: (doc ->> name) IS NULL) AS absent,
           CASE WHEN msg_value IS NULL THEN 'no_value' WHEN doc IS NULL THEN 'malformed'
                WHEN len(absent) > 0 THEN 'missing_field' WHEN id IS NULL THEN 'bad_id' END AS reason
    FROM messages
)"""

CREATED_USERS = f"""
WITH {_VALIDATED_MESSAGES_CTE}
SELECT id, doc ->> 'first_name' AS first_name, doc ->> 'last_name' AS last_name, doc ->> 'gender' AS gender,
       doc ->> 'address' AS address, doc ->> 'post_code' AS post_code, doc ->> 'email' AS email,
       doc ->> 'username' AS username, doc ->> 'registered_date' AS registered_date, doc ->> 'phone' AS phone,
       doc ->> 'picture' AS picture
FROM judged WHERE reason IS NULL
"""

INVALID_MESSAGES = f"""
WITH {_VALIDATED_MESSAGES_CTE}
SELECT msg_partition, msg_offset, reason,
       if(reason = 'missing_field', array_to_string(absent, ','), NULL) AS missing_fields,
       octet_length(msg_value) AS value_bytes
FROM judged WHERE reason IS NOT NULL
"""

SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE}
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS message_count, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       list_contains({_READER_FIELDS}, field_name) AS in_reader_schema
FROM (SELECT msg_ts, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind FROM messages)
GROUP BY ALL
"""

INSERT_OUTCOMES = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, id, {_age(_to_epoch_micros("(doc ->> 'dob')"))} AS age,
       CASE WHEN id IN (SELECT id FROM stored_users) THEN 'exists'
            WHEN row_number() OVER (PARTITION BY id ORDER BY {_MESSAGE_ORDER}) = 1 THEN 'inserted'
            ELSE 'repeated' END AS outcome
FROM messages WHERE id IS NOT NULL AND age IS NOT NULL
"""

UPSERTED_USERS = f"""
WITH {MESSAGES_CTE}, latest AS (
    SELECT id, first(doc ORDER BY {_MESSAGE_ORDER_DESC}) AS doc FROM messages WHERE id IS NOT NULL GROUP BY id
), merged AS (
    SELECT id, s.id IS NULL AS is_new, s.created_at, [first_name, last_name, gender, email, dob] AS before,
           list_transform(['first_name', 'last_name', 'gender', 'email', 'dob'],
                          lambda name, place: coalesce(doc ->> name, before[place])) AS after
    FROM stored_users s FULL JOIN latest USING (id)
)
SELECT id, after[1] AS first_name, after[2] AS last_name, after[3] AS gender, after[4] AS email, after[5] AS dob,
       if(is_new, {_CREATED_AT}, created_at) AS created_at,
       CASE WHEN is_new THEN 'inserted' WHEN after IS DISTINCT FROM before THEN 'updated' ELSE 'unchanged' END AS action
FROM merged
"""

STALE_AGES = f"""
SELECT id, dob, age AS old_age, {_age(_to_epoch_micros("dob"))} AS new_age FROM stored_users WHERE new_age IS DISTINCT FROM age
"""

FIRST_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT id, doc ->> 'first_name' AS first_name, doc ->> 'last_name' AS last_name, doc ->> 'email' AS email,
       msg_ts AS first_seen, max(msg_ts) OVER (PARTITION BY id) AS last_seen,
       count(*) OVER (PARTITION BY id) AS message_count
FROM messages WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_MESSAGE_ORDER}) = 1
"""

SESSIONS = f"""
WITH {MESSAGES_CTE}, marked AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_ts) + INTERVAL 5 MINUTE AS after_gap
    FROM messages
)
SELECT msg_partition, min(msg_ts) AS session_start, max(msg_ts) AS session_end, count(*) AS message_count,
       count(*) - count(doc) AS unreadable
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY msg_partition ORDER BY msg_ts) AS burst FROM marked)
GROUP BY msg_partition, burst
"""

HOURLY_KNOWN_COUNTS = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', msg_ts) AS hour_start, count(*) AS message_count, count(s.id) AS known_count,
       count(m.id) - count(s.id) AS new_count, count(*) - count(m.id) AS unusable_count
FROM messages m LEFT JOIN stored_users s ON s.id = m.id
GROUP BY ALL
"""

OFFSET_AUDIT = f"""
SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gap_count,
       count(*) FILTER (msg_ts < latest - INTERVAL 10 MINUTE) AS late_messages,
       count(msg_value) FILTER (sending > 1) AS resent_messages
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER arrival - 1 AS skipped,
           max(msg_ts) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest,
           row_number() OVER (PARTITION BY msg_value ORDER BY {_MESSAGE_ORDER}) AS sending
    FROM user_messages WINDOW arrival AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY msg_partition
"""

USERS_AFTER_ERASURE = f"""
WITH both_tables AS (
    SELECT 'users' AS table_name, id, first_name, last_name, email FROM stored_users
    UNION ALL SELECT 'created_users', id, first_name, last_name, email FROM ({CREATED_USERS})
)
SELECT * FROM both_tables
ANTI JOIN (SELECT id FROM both_tables WHERE lower(trim(email, ' ')) = 'noreply@example.com') USING (id)
"""
