"""Jobs that span all subject areas. They read a directory of source tables and write to the workspace."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakewright.operators.layout import union_all
from lakewright.plans import RUN_TIME
from lakewright.plans.changes import feed
from lakewright.plans.inflation.warehouse import (
    COUNTRY_INFLATION,
    staging_entries,
    warehouse_views,
)
from lakewright.plans.trips.lake import TripLake
from lakewright.plans.trips.lakehouse import Lakehouse
from lakewright.plans.trips.layers import TAXI_TRIPS
from lakewright.plans.trips.months import Month
from lakewright.plans.users import streams
from lakewright.plans.users.messages import USER_MESSAGES
from lakewright.plans.warehouse.freshness import FRESHNESS_RULES, check_freshness
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.catalog import TABLE, Catalog, Entry
from lakewright.workspace import new_scratch_path


def _build_streaming_tables(
    spark: SparkSession, tables_dir: str, root: str
) -> dict[str, Entry]:
    users_table = streams.created_users_table(spark, f"{root}/created_users")
    raw_cdc_table = feed.raw_table(spark, f"{root}/raw_cdc")
    messages = USER_MESSAGES.stream(spark, tables_dir, spread_by="msg_offset")
    streams.ingest_users(
        messages,
        users_table,
        AppendTable(spark, f"{root}/invalid_messages"),
        f"{root}/_ingest",
    )
    feed.land_raw(
        feed.CDC_MESSAGES.stream(spark, tables_dir),
        feed.STUDENT_TOPIC,
        raw_cdc_table,
        f"{root}/_land",
    )
    return {
        "created_users": Entry(TABLE, users_table.path),
        "raw_cdc_student": Entry(TABLE, raw_cdc_table.path),
    }


def _count_rows_in_new_session(spark: SparkSession, root: str) -> DataFrame:
    path = new_scratch_path(spark, "row_counts")
    Catalog(spark.newSession(), root).row_counts().write.parquet(path)
    return spark.read.parquet(path)


def warehouse_catalog_publish(
    spark: SparkSession,
    tables_dir: str,
    first: Month = Month(2025, 4),
    second: Month = Month(2025, 5),
    load_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and publish the tables and views of all subject areas, then count their rows from new sessions.

    Reading 1 is taken after building the `first` month. Reading 2 is taken after rebuilding only bronze and silver
    for the `second`, which gold reflects without being republished. Each session is given only the warehouse path.
    """
    root = new_scratch_path(spark, "warehouse")
    lakehouse = Lakehouse(TripLake(spark, new_scratch_path(spark, "lake")), root)
    lakehouse.lake.write(TAXI_TRIPS.read(spark, tables_dir), sorted({first, second}))
    lakehouse.run(*first, stages=["bronze", "silver"])
    inflation_entries = staging_entries(
        COUNTRY_INFLATION.path(tables_dir)
    ) | warehouse_views(load_time)
    Catalog(spark, root).publish(
        lakehouse.catalog_entries()
        | inflation_entries
        | _build_streaming_tables(spark, tables_dir, root)
    )

    row_counts = [_count_rows_in_new_session(spark, root)]
    lakehouse.run(*second, stages=["bronze", "silver"])
    row_counts.append(_count_rows_in_new_session(spark, root))
    return union_all(
        counts_df.select(lit(index).alias("reading"), "*")
        for index, counts_df in enumerate(row_counts, 1)
    )


def source_freshness(
    spark: SparkSession, tables_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Report the age of each source's latest data and whether it is within the freshness threshold.

    The user topic is also checked per partition and the CDC feed per topic, since each can stall independently.
    """
    return union_all(
        check_freshness(rule.table.read(spark, tables_dir), rule, at)
        for rule in FRESHNESS_RULES
    )
