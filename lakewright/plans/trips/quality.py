"""Data quality checks, profiling and reconciliation for the trip layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    hour,
    lit,
    posexplode,
    try_divide,
    when,
)

from lakewright.functions.money import to_cents, from_cents
from lakewright.operators.checks import ConditionCheck, check_report
from lakewright.plans.trips.layers import (
    DROPOFF,
    FILE_MONTH,
    GOLD_KEYS,
    PICKUP,
    is_silver,
)
from lakewright.plans.trips.months import file_month_number, year_and_month

TRIP_CHECKS = (
    ConditionCheck("fare_positive", "fare_amount > 0"),
    ConditionCheck("distance_positive", "trip_distance > 0"),
    ConditionCheck("passengers_positive", "passenger_count > 0"),
    ConditionCheck("dropoff_not_before_pickup", f"{DROPOFF} >= {PICKUP}"),
)
CHECKED_LAYERS = ("bronze", "silver")

PROFILE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)


def monthly_check_report(
    bronze: DataFrame, layers: Sequence[str] = CHECKED_LAYERS
) -> DataFrame:
    """Run the trip checks per file month and layer. Silver is a subset of bronze, so one scan covers both."""
    if unknown := set(layers) - set(CHECKED_LAYERS):
        raise ValueError(f"no checks for layers {sorted(unknown)}")
    results = check_report(
        bronze.withColumn("in_silver", is_silver()),
        TRIP_CHECKS,
        by=[*FILE_MONTH, "in_silver"],
    )
    in_layer = (col("layer") == "bronze") | col("in_silver")
    count_columns = ("rows_checked", "failures", "undecided")
    return (
        results.withColumn("layer", explode(lit(list(layers))))
        .groupBy(*FILE_MONTH, "layer", "check_name")
        .agg(
            *[
                F.sum(when(in_layer, col(column)).otherwise(0)).alias(column)
                for column in count_columns
            ]
        )
        .withColumn("passed", col("failures") == 0)
    )


def failing_trips(bronze: DataFrame) -> DataFrame:
    """Return full rows that are excluded from silver or fail a check, with all `reasons` and an `in_silver` flag."""
    violations = {
        "distance": coalesce(col("trip_distance") <= 0, lit(True)),
        "fare": coalesce(col("fare_amount") <= 0, lit(True)),
        "passengers": col("passenger_count") <= 0,
        "time_order": col(DROPOFF) < col(PICKUP),
    }
    is_dropped = violations["distance"] | violations["fare"]
    reasons = concat_ws(
        ",", *[when(condition, reason) for reason, condition in violations.items()]
    )
    failed_rows = bronze.filter(
        is_dropped | violations["passengers"] | violations["time_order"]
    )
    return failed_rows.withColumns({"reasons": reasons, "in_silver": ~is_dropped})


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Reconcile row counts and fare totals across bronze, silver and gold, and count duplicates, per file month."""
    filter_outcome = (
        when(is_silver(), "silver")
        .when(col("trip_distance") > 0, "fare")
        .otherwise("distance")
    )
    per_gold_key = (
        bronze.groupBy(bronze.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*FILE_MONTH, *GOLD_KEYS, filter_outcome.alias("fate"))
        .agg(
            F.sum("copies").alias("trips"),
            F.count("*").alias("different"),
            coalesce(F.sum(to_cents("fare_amount") * col("copies")), lit(0)).alias(
                "cents"
            ),
        )
    )

    def sum_for_outcome(column: str, outcome: str) -> Column:
        return F.sum(when(col("fate") == outcome, col(column)).otherwise(0))

    return per_gold_key.groupBy(*FILE_MONTH).agg(
        F.sum("trips").alias("bronze_rows"),
        F.sum(col("trips") - col("different")).alias("repeated_rows"),
        sum_for_outcome("trips", "distance").alias("dropped_distance"),
        sum_for_outcome("trips", "fare").alias("dropped_fare"),
        sum_for_outcome("trips", "silver").alias("silver_rows"),
        count_if(col("fate") == "silver").alias("gold_rows"),
        from_cents(F.sum("cents")).alias("bronze_fare"),
        from_cents(sum_for_outcome("cents", "silver")).alias("gold_fare"),
    )


def column_profile(
    bronze: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compute null, zero, negative and exact distinct counts, range and mean per file month and column in one scan."""
    values = posexplode(
        array(*[col(column).cast("double") for column in columns])
    ).alias("column_no", "value")
    value_counts = (
        bronze.select(*FILE_MONTH, values)
        .groupBy(*FILE_MONTH, "column_no", "value")
        .count()
    )
    value, count = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return value_counts.groupBy(
        *FILE_MONTH, get(lit(list(columns)), "column_no").alias("column_name")
    ).agg(
        F.sum(count).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == 0).alias("zero_count"),
        count_rows_where(value < 0).alias("negative_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        try_divide(F.sum(value * count), count_rows_where(value.isNotNull())).alias(
            "mean_value"
        ),
    )


def month_drift(silver: DataFrame) -> DataFrame:
    """Measure month-over-month distribution drift per feature, using total variation distance."""
    features = {
        "payment_type": col("payment_type"),
        "pulocationid": col("pulocationid"),
        "pickup_hour": hour(PICKUP),
        "fare_category": array_position(
            lit(["Low", "Medium", "High"]), col("fare_category")
        ),
    }
    values = posexplode(array(*features.values())).alias("feature_no", "value")
    counts = (
        silver.select(file_month_number().alias("number"), values)
        .groupBy("number", "feature_no", "value")
        .count()
    )

    # Emit each count for its own month and as the next month's baseline, which avoids a self-join.
    is_baseline = col("months_ahead") == 1
    paired_counts = (
        counts.withColumn("months_ahead", explode(lit([0, 1])))
        .withColumn("number", col("number") + col("months_ahead"))
        .repartition("number", "feature_no")
        .groupBy("number", "feature_no", "value")
        .agg(
            F.sum(when(is_baseline, 0).otherwise(col("count"))).alias("now"),
            F.sum(when(is_baseline, col("count")).otherwise(0)).alias("earlier"),
        )
    )
    feature_month_window = Window.partitionBy("number", "feature_no")
    abs_share_diff = F.abs(
        col("now") / col("trip_count") - col("earlier") / col("previous_count")
    )
    return (
        paired_counts.withColumn("trip_count", F.sum("now").over(feature_month_window))
        .withColumn("previous_count", F.sum("earlier").over(feature_month_window))
        .filter("trip_count > 0 AND previous_count > 0")
        .groupBy("number", "feature_no", "trip_count", "previous_count")
        .agg(
            (F.sum(abs_share_diff) / 2).alias("drift"),
            count_if(col("earlier") == 0).alias("new_values"),
        )
        .select(
            *year_and_month(col("number")),
            get(lit(list(features)), "feature_no").alias("feature"),
            "trip_count",
            "previous_count",
            "drift",
            "new_values",
        )
    )
