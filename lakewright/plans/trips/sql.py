"""DuckDB reference queries over the source tables, used in tests to verify the results of the trip jobs."""

_SILVER = """
silver AS (
    SELECT *,
           epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros,
           CASE WHEN fare_amount <= 20 THEN 'Low' WHEN fare_amount <= 50 THEN 'Medium' ELSE 'High' END AS fare_category,
           CAST(tpep_pickup_datetime AS DATE) AS trip_date
    FROM taxi_trips
    WHERE trip_distance > 0 AND fare_amount > 0
)"""

_GOLD_MEASURES = """
    count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
    sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip"""

_MONTH_FILES = r"""
month_files AS (
    SELECT bucket_name, CAST(stamp[1:4] AS INT) * 12 + CAST(stamp[6:7] AS INT) - 1 AS number
    FROM (
        SELECT bucket_name,
               nullif(regexp_extract(object_key, 'yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.parquet', 1), '') AS stamp
        FROM lake_objects
        WHERE starts_with(object_key, 'yellow_tripdata/')
    )
    WHERE stamp IS NOT NULL
)"""

_FOLDER = "printf('yellow_tripdata/year=%04d/month=%02d', year, month)"


def round_to_cents(column: str) -> str:
    """Build a SQL expression that rounds an amount to the nearest cent based on its decimal representation."""
    return f"CAST(CAST({column} AS VARCHAR) AS DECIMAL(18, 2))"


def sum_rounded_amounts(column: str) -> str:
    """Build a SQL expression that sums amounts after rounding each to the nearest cent."""
    return f"CAST(sum({round_to_cents(column)}) AS DECIMAL(28, 2))"


MONTH_INGEST = f"""
WITH runs AS (
    SELECT run_date, year(run_date - INTERVAL 2 MONTH)::INT AS year, month(run_date - INTERVAL 2 MONTH)::INT AS month
    FROM (SELECT unnest(['2025-01-15', '2025-06-15', '2025-07-15', '2025-07-20', '2025-08-15']::DATE[]) AS run_date)
), decided AS (
    SELECT run_date, year, month, published,
           CASE WHEN published IS NULL THEN 'not_published'
                WHEN run_date = min(run_date) OVER (PARTITION BY year, month) THEN 'loaded'
                ELSE 'up_to_date' END AS action
    FROM runs LEFT JOIN (SELECT year, month, count(*) AS published FROM taxi_trips GROUP BY ALL) USING (year, month)
)
SELECT run_date, year, month, action, {_FOLDER} AS folder,
       if(action = 'loaded', published, 0) AS rows_written,
       (sum(rows_written) OVER (ORDER BY run_date))::BIGINT AS lake_rows
FROM decided
"""

BACKFILL = f"""
WITH {_MONTH_FILES}
SELECT year, month, if(number IS NULL, 'backfilled', 'present') AS action,
       {_FOLDER} AS folder, source_rows, if(number IS NULL, source_rows, 0) AS rows_written
FROM (SELECT year, month, count(*) AS source_rows FROM taxi_trips GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT number FROM month_files WHERE bucket_name = 'lake') ON number = year * 12 + month - 1
"""

BRONZE_MONTH = "SELECT * FROM taxi_trips WHERE year = 2025 AND month = 5"

SILVER_TRIPS = f"""
WITH {_SILVER}
SELECT * EXCLUDE (micros, fare_category, trip_date),
       sign(micros) * ((abs(micros) + 300000) // 600000) / 100 AS trip_duration_minutes, fare_category, trip_date
FROM silver
"""

MONTHLY_GOLD = f"""
WITH {_SILVER}
SELECT year, month, vendorid, pulocationid, payment_type, {_GOLD_MEASURES} FROM silver GROUP BY ALL
"""

DEFAULT_MONTH_GOLD = f"SELECT * EXCLUDE (year, month) FROM ({MONTHLY_GOLD}) WHERE year = 2025 AND month = 4"

REFRESHED_GOLD = f"""
SELECT * FROM ({MONTHLY_GOLD})
WHERE year = 2025 AND month = (SELECT max(month) FROM taxi_trips WHERE year = 2025 AND month IN (4, 5))
"""

RANKED_GOLD = f"""
WITH {_SILVER}
SELECT row_number() OVER (ORDER BY total_fare DESC, vendorid, pulocationid, payment_type) AS fare_rank, *
FROM (
    SELECT vendorid, pulocationid, payment_type, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
           {sum_rounded_amounts("fare_amount")} AS total_fare, {sum_rounded_amounts("tip_amount")} AS total_tip
    FROM silver GROUP BY ALL
)
"""

DAILY_MART = f"""
WITH {_SILVER}
SELECT trip_date, pulocationid, {_GOLD_MEASURES}, count(DISTINCT (year, month)) AS source_months
FROM silver GROUP BY ALL
"""

ZONE_WINDOWS = f"""
WITH {_SILVER}
SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS trip_count, sum(fare_amount) AS total_fare
FROM (
    SELECT pulocationid, fare_amount,
           time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime) - to_minutes(unnest([0, 30])) AS window_start
    FROM silver WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
)
GROUP BY ALL
"""

REPARTITIONED_TRIPS = """
SELECT year, month, pickup_year, pickup_month,
       CASE WHEN year = pickup_year AND month = pickup_month THEN 'on_time'
            WHEN pickup_year * 12 + pickup_month IN (SELECT year * 12 + month FROM taxi_trips) THEN 'moved'
            ELSE 'set_aside' END AS status,
       (year - pickup_year) * 12 + month - pickup_month AS months_late, row_count
FROM (
    SELECT year, month, year(tpep_pickup_datetime)::INT AS pickup_year,
           month(tpep_pickup_datetime)::INT AS pickup_month, count(*) AS row_count
    FROM taxi_trips GROUP BY ALL
)
"""

CHECK_REPORT = """
WITH verdicts AS (
    SELECT year, month, trip_distance > 0 AND fare_amount > 0 AS in_silver,
           unnest(['fare_positive', 'distance_positive', 'passengers_positive', 'dropoff_not_before_pickup'])
               AS check_name,
           unnest([fare_amount > 0, trip_distance > 0, passenger_count > 0,
                   tpep_dropoff_datetime >= tpep_pickup_datetime]) AS holds
    FROM taxi_trips
), layers AS (
    SELECT *, unnest(['bronze', 'silver']) AS layer, unnest([true, in_silver]) AS counted FROM verdicts
)
SELECT year, month, layer, check_name, count(*) FILTER (counted) AS rows_checked,
       count(*) FILTER (counted AND NOT holds) AS failures, count(*) FILTER (counted AND holds IS NULL) AS undecided,
       failures = 0 AS passed
FROM layers GROUP BY year, month, layer, check_name
"""

FAILING_TRIPS = """
SELECT year, month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, passenger_count,
       trip_distance, fare_amount,
       concat_ws(',', if(trip_distance > 0, NULL, 'distance'), if(fare_amount > 0, NULL, 'fare'),
                 if(passenger_count <= 0, 'passengers', NULL),
                 if(tpep_dropoff_datetime < tpep_pickup_datetime, 'time_order', NULL)) AS reasons,
       coalesce(trip_distance > 0 AND fare_amount > 0, false) AS in_silver
FROM taxi_trips WHERE reasons <> ''
"""

LAYER_RECONCILIATION = f"""
SELECT year, month, count(*) AS bronze_rows, count(*) - count(DISTINCT trip) AS repeated_rows,
       count(*) FILTER (coalesce(trip_distance, 0) <= 0) AS dropped_distance,
       count(*) FILTER (trip_distance > 0 AND coalesce(fare_amount, 0) <= 0) AS dropped_fare,
       count(*) FILTER (kept) AS silver_rows,
       count(DISTINCT (vendorid, pulocationid, payment_type)) FILTER (kept) AS gold_rows,
       coalesce({sum_rounded_amounts("fare_amount")}, 0) AS bronze_fare,
       coalesce({sum_rounded_amounts("if(kept, fare_amount, NULL)")}, 0) AS gold_fare
FROM (SELECT *, t AS trip, trip_distance > 0 AND fare_amount > 0 AS kept FROM taxi_trips t)
GROUP BY year, month
"""

COLUMN_PROFILE = """
SELECT year, month, column_name, count(*) AS row_count, count(*) - count(amount) AS null_count,
       count(*) FILTER (amount = 0) AS zero_count, count(*) FILTER (amount < 0) AS negative_count,
       count(DISTINCT amount) AS distinct_count, min(amount) AS min_value, max(amount) AS max_value,
       avg(amount) AS mean_value
FROM (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM taxi_trips)
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
))
GROUP BY ALL
"""

MONTH_DRIFT = f"""
WITH {_SILVER}, counts AS (
    SELECT number, feature, value, count(*) AS trips
    FROM (
        SELECT year * 12 + month AS number,
               unnest(['payment_type', 'pulocationid', 'pickup_hour', 'fare_category']) AS feature,
               concat('=', unnest([payment_type::VARCHAR, pulocationid::VARCHAR,
                                   hour(tpep_pickup_datetime)::VARCHAR, fare_category])) AS value
        FROM silver
    )
    GROUP BY ALL
), sizes AS (
    SELECT year, month, year * 12 + month AS number, count(*) AS trip_count FROM silver GROUP BY ALL
)
SELECT year, month, feature, trip_count, previous_count,
       sum(abs(coalesce(trips, 0) / trip_count - coalesce(earlier, 0) / previous_count)) / 2 AS drift,
       count(*) FILTER (earlier IS NULL) AS new_values
FROM counts
FULL JOIN (SELECT number + 1 AS number, feature, value, trips AS earlier FROM counts) USING (number, feature, value)
JOIN sizes USING (number)
JOIN (SELECT number + 1 AS number, trip_count AS previous_count FROM sizes) USING (number)
GROUP BY year, month, feature, trip_count, previous_count
"""

LOAD_PLAN = f"""
WITH {_MONTH_FILES}
SELECT bucket_name, count(number) AS month_files,
       max(number) // 12 AS latest_year, max(number) % 12 + 1 AS latest_month,
       if(max(number) = 2025 * 12 + 4, 'skip', 'load') AS action,
       if(action = 'load', 'yellow_tripdata/year=2025/month=05/yellow_tripdata_2025-05.parquet', NULL) AS target_key
FROM (SELECT DISTINCT bucket_name FROM lake_objects) LEFT JOIN month_files USING (bucket_name)
GROUP BY bucket_name
"""

MISSING_MONTHS = f"""
WITH {_MONTH_FILES}
SELECT bucket_name, (number // 12)::INT AS year, (number % 12 + 1)::INT AS month,
       {_FOLDER} || printf('/yellow_tripdata_%04d-%02d.parquet', year, month) AS target_key
FROM (
    SELECT bucket_name, unnest(range(min(number), 2025 * 12 + 5)) AS number FROM month_files GROUP BY bucket_name
    EXCEPT
    SELECT * FROM month_files
)
"""

LAYOUT_AUDIT = r"""
WITH files AS (
    SELECT *, regexp_extract(object_key, 'yellow_tripdata_(\d{4}-\d\d)\.parquet', 1) AS stamp,
           printf('yellow_tripdata/year=%s/month=%s/yellow_tripdata_%s.parquet', stamp[1:4], stamp[6:7], stamp)
               AS proper_key
    FROM lake_objects WHERE starts_with(object_key, 'yellow_tripdata/') AND stamp <> ''
)
SELECT f.bucket_name, f.object_key, f.size_bytes, proper_key,
       CASE WHEN stamp[6:7] NOT BETWEEN '01' AND '12' THEN 'bad_month'
            WHEN f.object_key <> proper_key THEN if(original.object_key IS NULL, 'misplaced', 'stray_copy')
            WHEN f.size_bytes = 0 THEN 'empty' END AS problem
FROM files f
LEFT JOIN lake_objects original ON original.bucket_name = f.bucket_name AND original.object_key = proper_key
WHERE problem IS NOT NULL
"""

DAILY_SUMMARY = f"""
WITH {_SILVER}
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY trip_date) AS day_share,
       (sum(trip_count) OVER (PARTITION BY fare_category ORDER BY trip_date RANGE INTERVAL 6 DAY PRECEDING))::BIGINT
           AS trips_7d
FROM (
    SELECT trip_date, fare_category, count(*) AS trip_count, sum(fare_amount) AS total_fare,
           avg(micros / 6e7) FILTER (micros >= 0) AS avg_minutes
    FROM silver WHERE trip_date IS NOT NULL GROUP BY ALL
)
"""

TOP_ROUTES = f"""
WITH {_SILVER}
SELECT pulocationid,
       (row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid))::INT AS route_rank,
       dolocationid, count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS zone_share,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM silver WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY route_rank <= 5
"""

PEAK_CONCURRENCY = f"""
WITH {_SILVER}, steps AS (
    SELECT vendorid,
           unnest([tpep_pickup_datetime, tpep_dropoff_datetime, tpep_dropoff_datetime::DATE::TIMESTAMP]) AS moment,
           unnest([1, -1, 0]) AS change
    FROM silver WHERE micros BETWEEN 1 AND 86400000000
), levels AS (
    SELECT vendorid, moment, sum(sum(change)) OVER (PARTITION BY vendorid ORDER BY moment) AS under_way
    FROM steps GROUP BY vendorid, moment
)
SELECT vendorid, moment::DATE AS service_date, under_way::BIGINT AS peak_trips, moment AS peak_at
FROM levels WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY vendorid, service_date ORDER BY under_way DESC, moment) = 1
"""

REFUND_MATCHES = f"""
SELECT *, least(charges, refunds) AS matched, refunds - least(charges, refunds) AS unmatched_refunds,
       (least(charges, refunds) * fare)::DECIMAL(28, 2) AS cancelled_fare
FROM (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(amount) AS fare,
           count(*) FILTER (amount > 0) AS charges, count(*) FILTER (amount < 0) AS refunds
    FROM (SELECT *, {round_to_cents("fare_amount")} AS amount FROM taxi_trips) GROUP BY ALL
)
WHERE refunds > 0
"""

FARE_OUTLIERS = f"""
WITH {_SILVER}, centred AS (
    SELECT pulocationid, dolocationid, vendorid, tpep_pickup_datetime, trip_distance, {round_to_cents("fare_amount")} AS fare,
           quantile_disc(fare, 0.5) OVER (PARTITION BY pulocationid, dolocationid) AS median_fare
    FROM silver WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
)
SELECT *, quantile_disc(abs(fare - median_fare), 0.5) OVER route AS fare_spread, count(*) OVER route AS route_trips
FROM centred WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY route_trips >= 5 AND abs(fare - median_fare) > 5 * greatest(fare_spread, 1)
"""

NET_REVENUE = f"""
WITH numbered AS (
    SELECT vendorid, pulocationid, abs(signed) AS fare, in_silver,
           row_number() OVER (same_trip ORDER BY in_silver DESC) <= count(*) FILTER (signed < 0) OVER same_trip
               AS is_refunded
    FROM (
        SELECT *, {round_to_cents("fare_amount")} AS signed, trip_distance > 0 AND fare_amount > 0 AS in_silver
        FROM taxi_trips
    )
    WINDOW same_trip AS (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(signed)
    )
)
SELECT vendorid, pulocationid, count(*) AS trip_count, count(*) FILTER (is_refunded) AS refunded_trips,
       sum(fare)::DECIMAL(28, 2) AS gross_fare, sum(if(is_refunded, fare, 0))::DECIMAL(28, 2) AS refunded_fare,
       sum(if(is_refunded, 0, fare))::DECIMAL(28, 2) AS net_fare
FROM numbered WHERE in_silver GROUP BY ALL
"""
