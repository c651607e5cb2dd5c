"""Data quality checks and reports for the sales table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    datediff,
    greatest,
    grouping_id,
    lit,
    product,
    try_divide,
    when,
)

from lakewright.functions.text import normalize_text, null_if_empty
from lakewright.operators.checks import (
    ConditionCheck,
    UniqueCheck,
    check_report,
    not_null,
)
from lakewright.operators.joins import lookup_join
from lakewright.operators.quantiles import (
    with_cumulative_weight,
    percentile_position,
    value_at,
)
from lakewright.plans.inflation.warehouse import drop_missing_rates
from lakewright.sources.tables import create_local_df

SALES_KEY = UniqueCheck("order_id_unique", ("order_id",), skip_nulls=True)
SALES_CHECKS = (
    not_null("order_id_not_null", "order_id"),
    SALES_KEY,
    ConditionCheck("ship_not_before_order", "ship_date >= order_date"),
    ConditionCheck("units_positive", "units_sold > 0"),
    ConditionCheck("revenue_matches", "total_revenue = units_sold * unit_price"),
    ConditionCheck("cost_matches", "total_cost = units_sold * unit_cost"),
    ConditionCheck("profit_matches", "total_profit = total_revenue - total_cost"),
)
ROLLUP_LEVELS = ("order_year", "region", "country", "item_type")
CPI_INDICATOR_CODE = "CPI.ALL"


def check_sales(orders: DataFrame) -> DataFrame:
    """Check orders for null and duplicate IDs, invalid dates, non-positive units and inconsistent totals."""
    return check_report(orders, SALES_CHECKS).drop("undecided")


def order_conflicts(orders: DataFrame) -> DataFrame:
    """Classify each duplicated order ID as an exact duplicate or a conflict, and list the columns that differ.

    A column differs if its min and max differ or if it is null in only some rows, which avoids a self-join.
    """

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    duplicate_ids = SALES_KEY.failing(orders).select("order_id")
    diff_columns = concat_ws(
        ",", *[when(has_conflict(c), c) for c in orders.columns if c != "order_id"]
    )
    return (
        lookup_join(orders, duplicate_ids, ["order_id"], "left_semi")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            null_if_empty(diff_columns).alias("differing_columns"),
        )
        .withColumn(
            "cause",
            when(col("differing_columns").isNull(), "repeat").otherwise("conflict"),
        )
    )


def profit_rollup(orders: DataFrame) -> DataFrame:
    """Roll up revenue, profit and margin by year, region, country and item type, with subtotals and a grand total.

    `depth` distinguishes a subtotal from a group with a null key. Orders are pre-aggregated at the finest grain, so
    each order is aggregated once rather than once per level.
    """
    base_agg = (
        orders.withColumn("order_year", F.year("order_date"))
        .groupBy(*ROLLUP_LEVELS)
        .agg(
            F.count("*").alias("order_rows"),
            F.sum("units_sold").alias("units"),
            F.sum("total_revenue").alias("revenue"),
            F.sum("total_profit").alias("profit"),
        )
    )
    # Spark's rollup emits no grand total for empty input, so always add a zero-count placeholder row.
    placeholder = create_local_df(orders.sparkSession, [(0,)], "order_rows bigint")
    rollup_input = base_agg.unionByName(placeholder, allowMissingColumns=True)
    totals = rollup_input.rollup(*ROLLUP_LEVELS).agg(
        (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("order_rows").alias("order_rows"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"),
    )
    margin = try_divide(col("profit").cast("double"), col("revenue").cast("double"))
    return totals.filter("order_rows > 0 OR depth = 0").select(
        "depth", *base_agg.columns, margin.alias("margin")
    )


def shipping_delay(orders: DataFrame) -> DataFrame:
    """Summarize days from order to shipment by region, channel and priority.

    Exact percentiles are computed from a histogram of the delays.
    """
    group_keys = ("region", "sales_channel", "order_priority")
    delay = col("delay")
    count = col("count")
    histogram = orders.groupBy(
        *group_keys, datediff("ship_date", "order_date").alias("delay")
    ).count()
    valid_delay = when(delay >= 0, delay)
    valid_count = when(delay >= 0, count)
    return (
        with_cumulative_weight(histogram, group_keys, delay, valid_count)
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("order_rows"),
            F.sum(when(delay.isNull(), count).otherwise(0)).alias("undated"),
            F.sum(when(delay < 0, count).otherwise(0)).alias("shipped_early"),
            (F.sum(valid_delay * count) / F.sum(valid_count)).alias("avg_days"),
            value_at(valid_delay, percentile_position(50)).alias("median_days"),
            value_at(valid_delay, percentile_position(95)).alias("p95_days"),
            F.max(valid_delay).alias("max_days"),
        )
    )


def unmatched_countries(orders: DataFrame, countries: DataFrame) -> DataFrame:
    """Find order countries that a join by name to `countries` (country_code, country_name) would drop or duplicate.

    `problem` is 'missing' for a null or blank name, 'unknown' for no match, 'ambiguous' if the name has several codes,
    or 'respelt' if it differs from `known_name` only in case and surrounding spaces. Both sides are aggregated to one
    row per name before the join.
    """
    sales = orders.groupBy("country").agg(
        F.count("*").alias("order_rows"), F.sum("total_revenue").alias("revenue")
    )
    country_lookup = countries.groupBy(
        normalize_text(col("country_name")).alias("name")
    ).agg(
        F.min("country_name").alias("known_name"),
        count_distinct(null_if_empty(col("country_code"))).alias("codes"),
    )
    exact_names = countries.selectExpr(
        "country_name AS country", "true AS is_exact"
    ).distinct()
    problem = (
        when(col("name").isNull(), "missing")
        .when(col("known_name").isNull(), "unknown")
        .when(col("codes") > 1, "ambiguous")
        .when(col("is_exact").isNull(), "respelt")
    )
    return (
        sales.join(exact_names, "country", "left")
        .withColumn("name", null_if_empty(normalize_text(col("country"))))
        .join(country_lookup, "name", "left")
        .select(
            "country", problem.alias("problem"), "known_name", "order_rows", "revenue"
        )
        .filter("problem IS NOT NULL")
    )


def real_revenue(orders: DataFrame, inflation: DataFrame, price_year: int) -> DataFrame:
    """Adjust each country's yearly revenue to `price_year` prices, and count the years with no inflation rate.

    Both sides are aggregated to one row per country and year before the join, so duplicate rates cause no fan-out.
    """
    year = col("year")
    order_year = col("order_year")
    revenue = (
        orders.filter(
            "country IS NOT NULL AND order_date IS NOT NULL AND total_revenue IS NOT NULL"
        )
        .groupBy(
            normalize_text(col("country")).alias("country_key"),
            F.year("order_date").alias("order_year"),
        )
        .agg(F.sum("total_revenue").alias("revenue"))
    )
    rates = (
        drop_missing_rates(inflation)
        .filter((col("indicator_code") == CPI_INDICATOR_CODE) & (year <= price_year))
        .groupBy(normalize_text(col("country_name")).alias("rate_key"), year)
        .agg(F.max("inflation_rate").alias("rate"))
    )
    return (
        revenue.join(
            rates, (col("country_key") == col("rate_key")) & (year > order_year), "left"
        )
        .groupBy(revenue.columns)
        .agg(
            coalesce(product(1 + col("rate") / 100), lit(1.0)).alias("price_factor"),
            (greatest(price_year - order_year, lit(0)) - F.count("rate"))
            .cast("int")
            .alias("missing_years"),
        )
        .withColumn("real_revenue", col("revenue") * col("price_factor"))
    )
