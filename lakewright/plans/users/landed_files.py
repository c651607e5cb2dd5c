"""Load landed JSON files, one per fetch, into the responses table read by the other user jobs."""

from collections.abc import Generator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    when,
)

from lakewright.operators.ordered import with_rank
from lakewright.plans.users.responses import USER_RESPONSES, with_parsed_response
from lakewright.sinks.append_table import AppendTable
from lakewright.sources.inbox import MountedInbox, RemoteInbox, open_inbox
from lakewright.sources.tables import SourceTable
from lakewright.streaming.runner import RunPolicy, run_polling
from lakewright.workspace import scratch_scope, store

LANDED_RESPONSES = SourceTable(
    "user_responses", f"{USER_RESPONSES.ddl}, file_name string, size_bytes bigint"
)
RESPONSE_FILE_SUFFIX = ".json"


def _append_new_files(
    inbox: MountedInbox | RemoteInbox, responses: AppendTable
) -> Generator[None, None, None]:
    """Append new files in batches, assigning response ids in file name order starting after the last id."""
    with scratch_scope(responses.spark):
        last_id = responses.notes().get("last_id", 0)
        # File names compress so well that, without the merge hint, Spark would broadcast millions of them.
        loaded_df = responses.read().selectExpr("file_name AS object_key").hint("merge")
        new_files = store(
            inbox.names(RESPONSE_FILE_SUFFIX).join(loaded_df, "object_key", "left_anti")
        )
        if not new_files.row_count:
            return
        ranked_df = store(with_rank(new_files.rows, "number", col("object_key"))).rows
        for start in range(0, new_files.row_count, inbox.files_per_read):
            end = min(start + inbox.files_per_read, new_files.row_count)
            batch_df = inbox.read(
                ranked_df.filter(col("number").between(start + 1, end))
            ).select(
                (col("number") + last_id).alias("response_id"),
                coalesce(
                    "last_modified", expr("convert_timezone('UTC', localtimestamp())")
                ).alias("fetched_at"),
                make_valid_utf8(col("content").cast("string")).alias("body"),
                col("object_key").alias("file_name"),
                "size_bytes",
            )
            responses.append(batch_df, last_id=last_id + end)
            yield


def load_response_files(
    spark: SparkSession, inbox_dir: str, target: str, policy: RunPolicy = RunPolicy()
) -> DataFrame:
    """Append each .json file that lands under `inbox_dir` to the table at `target` exactly once, and return the table.

    Each file becomes one response regardless of content. `fetched_at` is the file's modification time, or the
    discovery time for an empty file in a remote folder. Loaded files are tracked by the file names in the table
    itself, so an interruption at any point neither loses nor duplicates a file.
    """
    inbox = open_inbox(spark, inbox_dir)
    responses_table = AppendTable(spark, target).create(LANDED_RESPONSES.schema)
    run_polling(partial(_append_new_files, inbox, responses_table), policy)
    return responses_table.read()


def get_response_statuses(responses: DataFrame) -> DataFrame:
    """Return each loaded file with its `result_count` and `status`: 'malformed', 'no_results' or 'ok'."""
    result_count = coalesce(array_size("users"), lit(0))
    status = (
        when(col("answer").isNull(), "malformed")
        .when(result_count == 0, "no_results")
        .otherwise("ok")
    )
    status_df = with_parsed_response(responses).withColumns(
        {"status": status, "result_count": result_count}
    )
    return status_df.select("file_name", "size_bytes", "body", "status", "result_count")
