"""DuckDB reference queries over the source tables, used to verify the warehouse jobs' results in tests."""

from lakewright.plans.changes.sql import RAW_CHANGES
from lakewright.plans.users.sql import CREATED_USERS

PUBLISHED_ROW_COUNTS = f"""
SELECT reading, model_name, kind, row_count
FROM (VALUES (1, 4), (2, 5)) readings(reading, built), LATERAL (
    WITH bronze AS (SELECT * FROM taxi_trips WHERE year = 2025 AND month = built),
         silver AS (SELECT * FROM bronze WHERE trip_distance > 0 AND fare_amount > 0)
    SELECT 'bronze_trips' AS model_name, 'table' AS kind, count(*) AS row_count FROM bronze
    UNION ALL SELECT 'silver_trips', 'table', count(*) FROM silver
    UNION ALL SELECT 'gold_trips', 'view', count(DISTINCT (vendorid, pulocationid, payment_type)) FROM silver
    UNION ALL SELECT 'created_users', 'table', count(*) FROM ({CREATED_USERS})
    UNION ALL SELECT 'raw_cdc_student', 'table', count(*) FROM ({RAW_CHANGES})
    UNION ALL SELECT unnest(['stg_inflation', 'dwh_inflation']), 'view', count(*)
              FROM country_inflation WHERE inflation_rate <> 0
    UNION ALL SELECT unnest(['stg_countries', 'dwh_countries']), 'view', count(DISTINCT (country_code, country_name))
              FROM country_inflation
)
"""

SOURCE_FRESHNESS = """
WITH dated(source, part, moment, days) AS (
    SELECT 'taxi_trips', NULL, tpep_pickup_datetime, 93 FROM taxi_trips
    UNION ALL SELECT 'sales_orders', NULL, order_date, 31 FROM sales_orders
    UNION ALL SELECT 'user_responses', NULL, fetched_at, 2 FROM user_responses
    UNION ALL SELECT 'user_messages', unnest([NULL, msg_partition::VARCHAR]), msg_ts, 2 FROM user_messages
    UNION ALL SELECT 'cdc_messages', unnest([NULL, topic]), msg_ts, 1 FROM cdc_messages
)
SELECT source, part, max(moment) FILTER (moment <= today) AS newest,
       (epoch_us(today) - epoch_us(newest)) // 3600000000 AS age_hours, count(*) FILTER (moment > today) AS future_rows,
       coalesce(newest >= today - to_days(days), false) AS passed
FROM dated, (SELECT TIMESTAMP '2025-07-15' AS today)
GROUP BY source, part, days, today
"""
