"""DuckDB reference queries over the source tables, used in tests to verify the inflation jobs' results."""

from lakewright.plans.sql import CSV_FIELDS

_LOAD_TIME = "TIMESTAMP '2025-07-15 00:00:00' AS load_dt"

_RATES = """
rates AS (
    SELECT country_code, indicator_code, year, max(inflation_rate) AS inflation_rate
    FROM country_inflation
    WHERE country_code <> '' AND indicator_code <> '' AND year IS NOT NULL AND inflation_rate <> 0
    GROUP BY ALL
)"""

_RELEASE = rf"""
release AS (
    SELECT file_name, line_no, f[1] AS country_code, f[2] AS country_name, f[3] AS region, f[4] AS sub_region,
           f[5] AS intermediate_region, f[6] AS indicator_code, f[7] AS indicator_name, try_cast(f[8] AS INT) AS year,
           if(f[9] = '', 0, try_cast(f[9] AS DOUBLE)) AS inflation_rate
    FROM (SELECT *, {CSV_FIELDS} AS f FROM inflation_csv WHERE line_no > 1)
    WHERE len(f) = 9 AND regexp_full_match(f[8], '\d+') AND year <= 65535
      AND regexp_full_match(f[9], '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?') AND isfinite(inflation_rate)
)"""

IMPORTED_RELEASE = f"WITH {_RELEASE} SELECT * EXCLUDE (file_name, line_no) FROM release"

WAREHOUSE_INFLATION = f"SELECT * EXCLUDE (country_name), {_LOAD_TIME} FROM country_inflation WHERE inflation_rate <> 0"

WAREHOUSE_COUNTRIES = f"SELECT country_code, country_name, {_LOAD_TIME} FROM country_inflation GROUP BY 1, 2"

CHECK_REPORT = f"""
WITH countries AS ({WAREHOUSE_COUNTRIES}), inflation AS ({WAREHOUSE_INFLATION})
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('staging', 'stg_countries', 'code_not_null', (SELECT count(*) FROM countries WHERE country_code IS NULL)),
    ('staging', 'stg_countries', 'code_unique',
     (SELECT count(country_code) FROM (SELECT country_code FROM countries GROUP BY ALL HAVING count(*) > 1))),
    ('staging', 'stg_inflation', 'code_not_null', (SELECT count(*) FROM inflation WHERE country_code IS NULL)),
    ('staging', 'stg_inflation', 'no_zero_rate', (SELECT count(*) FROM inflation WHERE inflation_rate = 0)),
    ('dwh', 'dwh_countries', 'load_dt_not_null', (SELECT count(*) FROM countries WHERE load_dt IS NULL)),
    ('dwh', 'dwh_inflation', 'load_dt_not_null', (SELECT count(*) FROM inflation WHERE load_dt IS NULL)),
    ('dwh', 'dwh_inflation', 'code_year_unique',
     (SELECT count(*) FROM (SELECT country_code, year, load_dt FROM inflation GROUP BY ALL HAVING count(*) > 1)))
) AS report(layer, model, check_name, failures)
"""

CODE_CONFLICTS = """
SELECT country_code, country_name, count(*) OVER (PARTITION BY country_code) AS name_count, count(*) AS source_rows,
       min(year) AS first_year, max(year) AS last_year
FROM country_inflation WHERE country_code IS NOT NULL
GROUP BY country_code, country_name
QUALIFY name_count > 1
"""

DUPLICATE_KEYS = """
SELECT country_code, year, count(*) AS row_count, count(DISTINCT [indicator_code]) AS indicator_count,
       CASE WHEN count(DISTINCT (indicator_code, inflation_rate)) > indicator_count THEN 'conflict'
            WHEN row_count > indicator_count THEN 'repeat' ELSE 'several_indicators' END AS cause,
       min(inflation_rate) AS min_rate, max(inflation_rate) AS max_rate
FROM country_inflation WHERE inflation_rate <> 0
GROUP BY country_code, year HAVING count(*) > 1
"""

REGION_SUMMARY = """
SELECT region, indicator_code, year, count(*) AS country_count, median(rate) AS median_rate, min(rate) AS min_rate,
       max(rate) AS max_rate, first(country_code ORDER BY rate DESC, country_code) AS top_country_code,
       count(*) FILTER (rate < 0) AS deflation_count
FROM (
    SELECT nullif(region, '') AS region, indicator_code, year, country_code, max(inflation_rate) AS rate
    FROM country_inflation
    WHERE country_code <> '' AND indicator_code <> '' AND year IS NOT NULL AND inflation_rate <> 0
    GROUP BY ALL
)
GROUP BY ALL
"""

MERGED_RELEASE = f"""
WITH {_RATES}, {_RELEASE}, winners AS (
    SELECT country_code, indicator_code, year, inflation_rate AS new_rate
    FROM release WHERE country_code <> '' AND indicator_code <> '' AND inflation_rate <> 0
    QUALIFY row_number() OVER (
        PARTITION BY country_code, indicator_code, year ORDER BY file_name DESC, line_no DESC
    ) = 1
)
SELECT country_code, indicator_code, year, rates.inflation_rate AS old_rate,
       coalesce(new_rate, old_rate) AS inflation_rate,
       CASE WHEN old_rate IS NULL THEN 'inserted' WHEN new_rate IS NULL THEN 'kept'
            WHEN old_rate = new_rate THEN 'confirmed' ELSE 'revised' END AS action
FROM rates FULL JOIN winners USING (country_code, indicator_code, year)
"""

PRICE_INDEX = f"""
WITH {_RATES}
SELECT country_code, indicator_code, year, inflation_rate, min(year) OVER stretch - 1 AS base_year,
       100 * product(1 + inflation_rate / 100) OVER stretch AS price_index,
       inflation_rate - lag(inflation_rate) OVER stretch AS rate_change
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS island
    FROM rates WHERE inflation_rate > -100
)
WINDOW stretch AS (PARTITION BY country_code, indicator_code, island ORDER BY year)
"""

FILLED_SERIES = f"""
WITH {_RATES}, calendar AS (
    SELECT country_code, indicator_code, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM rates GROUP BY country_code, indicator_code
)
SELECT c.country_code, c.indicator_code, c.year,
       if(a.year = b.year, a.inflation_rate,
          a.inflation_rate + (b.inflation_rate - a.inflation_rate) * (c.year - a.year) / (b.year - a.year))
           AS inflation_rate,
       a.year <> b.year AS interpolated, greatest(b.year - a.year - 1, 0) AS gap_years
FROM calendar c
ASOF JOIN rates a ON a.country_code = c.country_code AND a.indicator_code = c.indicator_code AND c.year >= a.year
ASOF JOIN rates b ON b.country_code = c.country_code AND b.indicator_code = c.indicator_code AND c.year <= b.year
"""

CHECK_FAILURES = f"""
WITH countries AS (
    SELECT country_code, NULL::INT AS year, count(*) AS row_count FROM ({WAREHOUSE_COUNTRIES}) GROUP BY country_code
), inflation AS (
    SELECT country_code, year, count(*) AS row_count FROM ({WAREHOUSE_INFLATION}) GROUP BY ALL
)
SELECT 'stg_countries' AS model, 'code_not_null' AS check_name, * FROM countries WHERE country_code IS NULL
UNION ALL SELECT 'stg_countries', 'code_unique', * FROM countries WHERE country_code IS NOT NULL AND row_count > 1
UNION ALL SELECT 'stg_inflation', 'code_not_null', * FROM inflation WHERE country_code IS NULL
UNION ALL SELECT 'dwh_inflation', 'code_year_unique', * FROM inflation WHERE row_count > 1
"""
