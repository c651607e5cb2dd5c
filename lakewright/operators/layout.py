"""Helpers for DataFrame schemas, partitioning and sort order."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, spark_partition_id
from pyspark.sql.types import StructField, StructType

from lakewright.functions.names import quoted


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by case-insensitive name. Missing columns are null; extras are dropped."""
    source_cols = {name.lower(): quoted(name) for name in df.columns}

    def build_cast_expr(field: StructField) -> str:
        source = source_cols.get(field.name.lower(), "NULL")
        return (
            f"CAST({source} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )

    return df.selectExpr(*map(build_cast_expr, schema))


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Sort rows within and across output files to enable data skipping on min/max statistics.

    The input partition ID is the last range partitioning column, so a key too large for one file can span several.
    """
    salted_df = df.withColumn("_spread", spark_partition_id())
    range_cols = [*order_by, "_spread"]
    partitioned_df = (
        salted_df.repartitionByRange(num_files, *range_cols)
        if num_files
        else salted_df.repartitionByRange(*range_cols)
    )
    return partitioned_df.drop("_spread").sortWithinPartitions(*order_by)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, and evaluate it only once per row.

    After a plain `withColumn`, the optimizer inlines the expression into every filter that references the column.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
