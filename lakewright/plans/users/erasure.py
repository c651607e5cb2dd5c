"""Erase accounts from the user tables by email address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, input_file_name, regexp_replace
from pyspark.sql.types import StructType

from lakewright.files import HadoopFileSystem, escape_glob
from lakewright.functions.text import normalize_text, percent_decode
from lakewright.operators.joins import lookup_join
from lakewright.operators.layout import union_all
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sources.tables import read_parquet
from lakewright.workspace import store

ID_SCHEMA = "id string"


def erase_accounts(
    requests_df: DataFrame,
    tables: Sequence[SnapshotTable],
    erased_ids_table: SnapshotTable,
) -> None:
    """Find ids that match an email from `requests_df` in any of `tables`, and delete all their rows from every table.

    The ids are recorded in `erased_ids_table` before any table is modified, so a retry after an interruption deletes
    the same ids even if the matching rows are already gone. Tables that contain none of the ids are not rewritten.
    """
    emails = store(
        requests_df.select(normalize_text(col("email")).alias("email")).distinct()
    )
    accounts_df = union_all(
        table.read().select("id", normalize_text(col("email")).alias("email"))
        for table in tables
    )
    matched_ids_df = (
        lookup_join(accounts_df, emails, ["email"], "left_semi")
        .select("id")
        .dropna()
        .distinct()
    )
    new_ids = store(
        matched_ids_df.join(
            erased_ids_table.create(StructType.fromDDL(ID_SCHEMA)).read(),
            "id",
            "left_anti",
        )
    )
    if new_ids.row_count:
        erased_ids_table.append(new_ids.rows)

    erased_ids = store(erased_ids_table.read())
    for table in tables:
        if not lookup_join(
            table.read().select("id"), erased_ids, ["id"], "left_semi"
        ).isEmpty():
            table.compact(
                keep=lambda df: lookup_join(df, erased_ids, ["id"], "left_anti").select(
                    df.columns
                )
            )


def find_unpurged_folders(
    tables: Sequence[SnapshotTable], erased_ids_table: SnapshotTable
) -> DataFrame:
    """Return the folders of old table versions that still contain erased ids, with the number of matching rows.

    Jobs never delete table files. Erasure is complete only once retention has removed each table's `unused_folders`:
    the folders returned here, plus those left by interrupted writes, whose partial files cannot be read.
    """
    spark = erased_ids_table.spark
    fs = HadoopFileSystem(erased_ids_table.spark)
    data_paths = [
        escape_glob(folder)
        for table in tables
        if fs.exists(folder := f"{table.path}/data")
    ]
    ids_df = read_parquet(
        spark, data_paths, StructType.fromDDL(ID_SCHEMA), recursiveFileLookup="true"
    )
    folder = regexp_replace(percent_decode(input_file_name()), r"/[^/]*\z", "").alias(
        "folder"
    )
    unpurged_df = lookup_join(
        ids_df.select("id", folder), erased_ids_table.read(), ["id"], "left_semi"
    )
    return unpurged_df.groupBy("folder").agg(count("*").alias("erased_rows"))
