"""Source freshness checks. These detect stalled feeds, which still pass every row-level check."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from lakewright.functions.times import (
    MICROS_PER_MINUTE,
    timestamp_ntz_literal,
    floor_div,
    micros_between,
)
from lakewright.plans.changes.feed import CDC_MESSAGES
from lakewright.plans.sales.csv_format import SALES_ORDERS
from lakewright.plans.trips.layers import PICKUP, TAXI_TRIPS
from lakewright.plans.users.messages import USER_MESSAGES
from lakewright.plans.users.responses import USER_RESPONSES
from lakewright.sources.tables import SourceTable


@dataclass(frozen=True)
class FreshnessRule:
    """Maximum age of a table's latest row by its `time` column, also checked per value of the `part` column if set."""

    table: SourceTable
    time: str
    max_age: timedelta
    part: str | None = None


# Trip data is published two months after month end.
FRESHNESS_RULES = (
    FreshnessRule(TAXI_TRIPS, PICKUP, timedelta(days=93)),
    FreshnessRule(SALES_ORDERS, "order_date", timedelta(days=31)),
    FreshnessRule(USER_RESPONSES, "fetched_at", timedelta(days=2)),
    FreshnessRule(USER_MESSAGES, "msg_ts", timedelta(days=2), part="msg_partition"),
    FreshnessRule(CDC_MESSAGES, "msg_ts", timedelta(days=1), part="topic"),
)


def check_freshness(df: DataFrame, rule: FreshnessRule, as_of: datetime) -> DataFrame:
    """Return the latest timestamp up to `as_of`, its age and a `passed` flag for the table and for each partition.

    Rows dated after `as_of` indicate clock skew. They are counted separately so they cannot mask a stale source.
    """
    event_time = col(rule.time).cast("timestamp_ntz")
    now = timestamp_ntz_literal(as_of)
    partition_key = (
        (col(rule.part) if rule.part else lit(None)).cast("string").alias("part")
    )
    latest_time = F.max(when(event_time <= now, event_time)).alias("newest")
    partition_stats_df = df.groupBy(partition_key).agg(
        latest_time, count_if(event_time > now).alias("later")
    )
    table_stats_df = partition_stats_df.selectExpr(
        "string(NULL) AS part",
        "max(newest) AS newest",
        "coalesce(sum(later), 0) AS later",
    )
    return table_stats_df.union(partition_stats_df.filter("part IS NOT NULL")).select(
        lit(rule.table.name).alias("source"),
        "part",
        "newest",
        floor_div(micros_between(col("newest"), now), 60 * MICROS_PER_MINUTE).alias(
            "age_hours"
        ),
        col("later").alias("future_rows"),
        (col("newest") >= timestamp_ntz_literal(as_of - rule.max_age))
        .eqNullSafe(True)
        .alias("passed"),
    )
