"""DuckDB reference queries over the source tables, used to verify the CDC jobs' results in tests."""

from lakewright.plans.sql import json_object


def _json_integer(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') LIKE '%BIGINT' THEN try_cast(doc ->> '$.{path}' AS BIGINT) END"


_ENVELOPES = f"envelopes AS (SELECT *, {json_object('msg_value')} AS doc, doc ->> 'op' AS op FROM cdc_messages)"

_DELIVERED = f"""
{_ENVELOPES}, typed AS (
    SELECT *, if(op = 'd', {_json_integer("before.id")}, {_json_integer("after.id")}) AS id, {_json_integer("source.lsn")} AS lsn,
           doc ->> '$.before.name' AS old_name, doc ->> '$.after.name' AS new_name,
           make_timestamp({_json_integer("source.ts_ms")} * 1000) AS committed_at
    FROM envelopes WHERE topic = 'dbserver1.public.student' AND msg_value IS NOT NULL
), delivered AS (
    SELECT * FROM typed WHERE op IN ('c', 'u', 'd', 'r') AND id IS NOT NULL AND lsn IS NOT NULL
)"""

CHANGES = f"""
{_DELIVERED}, changes AS (
    SELECT id, lsn, op, old_name, new_name, committed_at, count(*) OVER (PARTITION BY id, lsn) AS deliveries
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY msg_partition, msg_offset) = 1
), last_changes AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS change_count FROM changes QUALIFY lsn = max(lsn) OVER (PARTITION BY id)
)"""

INVALID_MESSAGES = f"""
WITH {_DELIVERED}
SELECT msg_partition, msg_offset, msg_ts, msg_value,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN coalesce(op, '') NOT IN ('c', 'u', 'd', 'r') THEN 'unknown_op'
            WHEN lsn IS NULL THEN 'no_lsn' ELSE 'no_id' END AS reason
FROM typed ANTI JOIN delivered USING (msg_partition, msg_offset)
"""

REPLAYED_STUDENTS = f"""
WITH {_DELIVERED}
SELECT id, new_name AS name, op AS last_op, lsn AS last_lsn, count(*) OVER (PARTITION BY id) AS landed_events
FROM delivered
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, op DESC, new_name DESC NULLS LAST) = 1 AND op <> 'd'
"""

RAW_CHANGES = """
SELECT msg_value AS raw FROM cdc_messages WHERE topic = 'dbserver1.public.student' AND msg_value IS NOT NULL
"""

FORWARDED_EVENTS = f"""
WITH {_ENVELOPES}
SELECT *, source_table = 'public.student' AS allowed, if(allowed, event_count, 0) AS forwarded
FROM (
    SELECT (doc ->> '$.source.schema') || '.' || (doc ->> '$.source.table') AS source_table, op, count(*) AS event_count
    FROM envelopes WHERE op IN ('c', 'u', 'd', 'r') AND source_table IS NOT NULL GROUP BY ALL
)
"""

FEED_REPLICAS = f"""
WITH {_ENVELOPES}, typed AS (
    SELECT *, (doc ->> '$.source.schema') || '.' || (doc ->> '$.source.table') AS source_table,
           if(op = 'd', {_json_integer("before.id")}, {_json_integer("after.id")}) AS id, {_json_integer("source.lsn")} AS last_lsn
    FROM envelopes WHERE op IN ('c', 'u', 'd', 'r')
)
SELECT source_table, id, if(op = 'd', NULL, doc ->> '$.after.name') AS name, op = 'd' AS is_deleted, last_lsn,
       count(*) OVER (PARTITION BY source_table, id) AS deliveries
FROM typed WHERE source_table IS NOT NULL AND id IS NOT NULL AND last_lsn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY last_lsn DESC, topic, msg_partition, msg_offset) = 1
"""

CHANGE_LOG = f"WITH {CHANGES} SELECT * FROM changes"

CURRENT_STATE = f"""
WITH {CHANGES}
SELECT id, new_name AS name, op AS last_op, lsn AS last_lsn, change_count FROM last_changes WHERE op <> 'd'
"""

MERGED_STUDENTS = f"""
WITH {CHANGES}
SELECT id, if(lsn IS NULL, b.name, new_name) AS name,
       CASE WHEN lsn IS NULL THEN 'untouched' WHEN b.id IS NULL THEN 'inserted'
            WHEN b.name IS DISTINCT FROM new_name THEN 'updated' ELSE 'unchanged' END AS action,
       lsn AS last_lsn
FROM student_base b FULL JOIN last_changes USING (id)
WHERE op IS DISTINCT FROM 'd'
"""

STATES_AS_OF = f"""
WITH {CHANGES}, moments AS (
    SELECT unnest(['2025-06-08', '2025-06-15', '2025-06-29']::TIMESTAMP[]) AS as_of
), deciding AS (
    SELECT * FROM moments JOIN changes ON committed_at <= as_of QUALIFY lsn = max(lsn) OVER (PARTITION BY as_of, id)
)
SELECT as_of, id, if(lsn IS NULL, name, new_name) AS name, lsn AS last_lsn
FROM (SELECT *, unnest((SELECT list(as_of) FROM moments)) AS as_of FROM student_base)
FULL JOIN deciding USING (as_of, id)
WHERE op IS DISTINCT FROM 'd'
"""

VERSION_HISTORY = f"""
WITH {CHANGES}, turning_points AS (
    SELECT * FROM changes WINDOW log AS (PARTITION BY id ORDER BY lsn)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER log = 'd' OR lag(new_name) OVER log IS DISTINCT FROM new_name
)
SELECT id, count(*) FILTER (op <> 'd') OVER log AS version_no, new_name AS name, lsn AS from_lsn,
       lead(lsn) OVER log AS to_lsn, committed_at AS valid_from, lead(committed_at) OVER log AS valid_to,
       lead(lsn) OVER log IS NULL AS is_current
FROM turning_points WINDOW log AS (PARTITION BY id ORDER BY lsn)
QUALIFY op <> 'd'
"""

IMAGE_AUDIT = f"""
WITH {CHANGES}, compared AS (
    SELECT id, lsn, op, coalesce(lag(op) OVER log <> 'd', b.id IS NOT NULL) AS was_present,
           CASE WHEN lag(op) OVER log IS NULL THEN b.name WHEN lag(op) OVER log <> 'd' THEN lag(new_name) OVER log END
               AS expected_name,
           CASE WHEN op = 'r' THEN new_name WHEN op <> 'c' THEN old_name END AS seen_name
    FROM changes LEFT JOIN student_base b USING (id) WINDOW log AS (PARTITION BY id ORDER BY lsn)
)
SELECT id, lsn, op,
       CASE WHEN op = 'c' AND was_present THEN 'already_present' WHEN op <> 'c' AND NOT was_present THEN 'not_present'
            WHEN op <> 'c' AND expected_name IS DISTINCT FROM seen_name THEN 'name_mismatch' END AS problem,
       expected_name, seen_name
FROM compared WHERE problem IS NOT NULL
"""

DAILY_HEADCOUNT = f"""
WITH {CHANGES}, steps AS (
    SELECT committed_at::DATE AS commit_date,
           (op <> 'd')::INT
               - coalesce(lag(op) OVER (PARTITION BY id ORDER BY lsn) <> 'd', b.id IS NOT NULL)::INT AS step
    FROM changes LEFT JOIN student_base b USING (id) WHERE committed_at IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(commit_date), max(commit_date), INTERVAL 1 DAY))::DATE AS commit_date FROM steps
)
SELECT commit_date, count(step) AS change_count, count(*) FILTER (step = 1) AS joiners,
       count(*) FILTER (step = -1) AS leavers,
       ((SELECT count(*) FROM student_base) + sum(sum(step)) OVER (ORDER BY commit_date))::BIGINT AS headcount
FROM calendar LEFT JOIN steps USING (commit_date)
GROUP BY commit_date
"""

ID_LINEAGE = f"""
WITH RECURSIVE {CHANGES}, moves AS (
    SELECT lsn, arg_max(id, op) AS old_id, arg_min(id, op) AS new_id
    FROM changes GROUP BY lsn HAVING count(*) = 2 AND min(op) = 'c' AND max(op) = 'd'
), linked AS (
    SELECT m.*, later.lsn AS successor
    FROM moves m ASOF LEFT JOIN moves later ON later.old_id = m.new_id AND m.lsn < later.lsn
), ways AS (
    SELECT lsn, old_id, new_id, new_id AS final_id, 1::BIGINT AS move_count FROM linked WHERE successor IS NULL
    UNION ALL
    SELECT l.lsn, l.old_id, l.new_id, final_id, move_count + 1 FROM linked l JOIN ways ON ways.lsn = l.successor
)
SELECT * FROM ways
"""
