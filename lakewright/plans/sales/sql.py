"""DuckDB reference queries over the source tables, used in tests to verify the sales jobs' results."""

from lakewright.plans.sql import CSV_FIELDS

_TEXT_COLUMNS = ("region", "country", "item_type", "sales_channel", "order_priority")
_AMOUNT_COLUMNS = (
    "unit_price",
    "unit_cost",
    "total_revenue",
    "total_cost",
    "total_profit",
)
_COLUMNS = ", ".join(
    (
        "order_id",
        *_TEXT_COLUMNS,
        "order_date",
        "ship_date",
        "units_sold",
        *_AMOUNT_COLUMNS,
    )
)


def _field(name: str) -> str:
    return f"nullif(f[list_position(names, '{name}')], '')"


def _cast_fields(names: tuple[str, ...], pattern: str, cast_template: str) -> str:
    return ", ".join(
        f"if(regexp_full_match({_field(name)}, '{pattern}'), {cast_template.format(_field(name))}, NULL) AS {name}"
        for name in names
    )


def _any_cast_failed(*names: str) -> str:
    return " OR ".join(
        f"({_field(name)} IS NOT NULL AND {name} IS NULL)" for name in names
    )


VALIDATED_LINES = f"""
split AS (SELECT *, {CSV_FIELDS} AS f FROM sales_csv), headers AS (
    SELECT file_name, line_text AS header, list_transform(f, lambda name: lower(replace(name, ' ', '_'))) AS names
    FROM split WHERE line_no = 1
), judged AS (
    SELECT file_name, line_no, line_text, {", ".join(f"{_field(name)} AS {name}" for name in _TEXT_COLUMNS)},
           {_cast_fields(("order_id", "units_sold"), r"[+-]?\d+", "try_cast({} AS BIGINT)")},
           {_cast_fields(("order_date", "ship_date"), r"\d\d?/\d\d?/\d{4}", "try_strptime({}, '%m/%d/%Y')::DATE")},
           {_cast_fields(_AMOUNT_COLUMNS, r"[+-]?(\d+\.?|\d*\.\d\d?0*)", "try_cast({} AS DECIMAL(18, 2))")},
           CASE WHEN line_text = header THEN 'repeated_header'
                WHEN len(f) IS DISTINCT FROM len(names) THEN 'field_count'
                WHEN {_any_cast_failed("order_id", "units_sold")} THEN 'bad_integer'
                WHEN {_any_cast_failed("order_date", "ship_date")} THEN 'bad_date'
                WHEN {_any_cast_failed(*_AMOUNT_COLUMNS)} THEN 'bad_amount' END AS reason
    FROM split JOIN headers USING (file_name) WHERE line_no > 1 AND line_text <> ''
)"""

LOADED_ORDERS = f"""
WITH {VALIDATED_LINES}
SELECT {_COLUMNS} FROM sales_orders UNION ALL SELECT {_COLUMNS} FROM judged WHERE reason IS NULL
"""

REJECTED_LINES = f"""
WITH {VALIDATED_LINES}
SELECT file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL
"""

UPSERTED_ORDERS = f"""
WITH {VALIDATED_LINES}, winners AS (
    SELECT {_COLUMNS} FROM judged WHERE reason IS NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(order_id IN (SELECT order_id FROM sales_orders), 'replaced', 'inserted') AS action FROM winners
UNION ALL
SELECT {_COLUMNS}, 'kept' FROM sales_orders ANTI JOIN winners USING (order_id)
"""

HEADER_AUDIT = f"""
WITH expected AS (
    SELECT unnest(['Region', 'Country', 'Item_Type', 'Sales_Channel', 'Order_Priority', 'Order_Date', 'Order_ID',
                   'Ship_Date', 'Units_Sold', 'Unit_Price', 'Unit_Cost', 'Total_Revenue', 'Total_Cost', 'Total_Profit'])
               AS name
), found AS (
    SELECT file_name, field_no, header, coalesce(name, header) AS new_header,
           CASE WHEN name IS NULL THEN 'unknown' WHEN name = header THEN 'kept' ELSE 'renamed' END AS status
    FROM (
        SELECT file_name, generate_subscripts(f, 1)::INT AS field_no, unnest(f) AS header
        FROM (SELECT file_name, {CSV_FIELDS} AS f FROM sales_csv WHERE line_no = 1)
    ) LEFT JOIN expected ON header IN (name, replace(name, '_', ' '))
)
SELECT * FROM found
UNION ALL
SELECT file_name, NULL, NULL, new_header, 'missing'
FROM (
    SELECT file_name, unnest((SELECT list(name) FROM expected)) AS new_header FROM sales_csv WHERE line_no = 1
    EXCEPT
    SELECT file_name, new_header FROM found
)
"""

EXPORTED_RECORDS = r"""
SELECT year(order_date)::INT AS order_year,
       array_to_string(list_transform(
           [region, country, item_type, sales_channel, order_priority, strftime(order_date, '%-m/%-d/%Y'),
            order_id::VARCHAR, strftime(ship_date, '%-m/%-d/%Y'), units_sold::VARCHAR, unit_price::VARCHAR,
            unit_cost::VARCHAR, total_revenue::VARCHAR, total_cost::VARCHAR, total_profit::VARCHAR],
           lambda text: if(regexp_matches(text, '[",\r\n]'), '"' || replace(text, '"', '""') || '"', coalesce(text, ''))
       ), ',') AS line_text
FROM sales_orders
"""

CHECK_REPORT = """
SELECT *, failures = 0 AS passed
FROM (
    SELECT unnest(['order_id_not_null', 'order_id_unique', 'ship_not_before_order', 'units_positive', 'revenue_matches',
                   'cost_matches', 'profit_matches']) AS check_name,
           count(*) AS rows_checked,
           unnest([
               count(*) - count(order_id),
               count(DISTINCT order_id) FILTER (copies > 1),
               count(*) FILTER (ship_date < order_date),
               count(*) FILTER (units_sold <= 0),
               count(*) FILTER (total_revenue <> units_sold * unit_price),
               count(*) FILTER (total_cost <> units_sold * unit_cost),
               count(*) FILTER (total_profit <> total_revenue - total_cost)
           ]) AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM sales_orders)
)
"""

PROFIT_ROLLUP = """
SELECT (4 - bit_count(grouping(order_year, region, country, item_type)))::INT AS depth,
       order_year, region, country, item_type, count(*) AS order_rows, sum(units_sold)::BIGINT AS units,
       sum(total_revenue)::DECIMAL(28, 2) AS revenue, sum(total_profit)::DECIMAL(28, 2) AS profit,
       profit::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales_orders)
GROUP BY ROLLUP (order_year, region, country, item_type)
"""

SHIPPING_DELAY = """
SELECT region, sales_channel, order_priority, order_rows, undated, shipped_early, list_avg(days) AS avg_days,
       days[(len(days) + 1) // 2] AS median_days, days[(95 * len(days) + 99) // 100] AS p95_days, days[-1] AS max_days
FROM (
    SELECT region, sales_channel, order_priority, count(*) AS order_rows, count(*) - count(delay) AS undated,
           count(*) FILTER (delay < 0) AS shipped_early, list(delay ORDER BY delay) FILTER (delay >= 0) AS days
    FROM (SELECT *, (ship_date - order_date)::INT AS delay FROM sales_orders) GROUP BY ALL
)
"""

REAL_REVENUE = """
WITH sales AS (
    SELECT lower(trim(country, ' ')) AS country_key, year(order_date)::INT AS order_year,
           sum(total_revenue)::DECIMAL(28, 2) AS revenue
    FROM sales_orders WHERE country IS NOT NULL AND order_date IS NOT NULL AND total_revenue IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT lower(trim(country_name, ' ')) AS name, year, 1 + max(inflation_rate) / 100 AS factor
    FROM country_inflation WHERE indicator_code = 'CPI.ALL' AND inflation_rate <> 0 GROUP BY ALL
)
SELECT country_key, order_year, revenue, coalesce(product(factor), 1) AS price_factor,
       (greatest(2024 - order_year, 0) - count(factor))::INT AS missing_years, revenue * price_factor AS real_revenue
FROM sales LEFT JOIN rates ON name = country_key AND year BETWEEN order_year + 1 AND 2024
GROUP BY country_key, order_year, revenue
"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COLUMNS.split(", ")
)

ORDER_CONFLICTS = f"""
SELECT *, if(differing_columns IS NULL, 'repeat', 'conflict') AS cause
FROM (
    SELECT order_id, count(*) AS row_count, nullif(concat_ws(',', {_DIFFERING_COLUMNS}), '') AS differing_columns
    FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
)
"""

UNMATCHED_COUNTRIES = """
WITH sold AS (SELECT country, count(*) AS order_rows, sum(total_revenue) AS revenue FROM sales_orders GROUP BY ALL)
SELECT country,
       CASE WHEN coalesce(trim(country, ' '), '') = '' THEN 'missing' WHEN count(country_name) = 0 THEN 'unknown'
            WHEN count(DISTINCT nullif(country_code, '')) > 1 THEN 'ambiguous'
            WHEN NOT bool_or(country_name = country) THEN 'respelt' END AS problem,
       min(country_name) AS known_name, order_rows, revenue
FROM sold LEFT JOIN country_inflation ON nullif(lower(trim(country, ' ')), '') = lower(trim(country_name, ' '))
GROUP BY country, order_rows, revenue HAVING problem IS NOT NULL
"""
