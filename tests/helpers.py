"""Test doubles, data builders and inspection helpers."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, spark_partition_id

from lakewright.sinks import Sink
from lakewright.sources.tables import SourceTable, create_local_df
from lakewright.streaming.runner import RunPolicy
from tests.odd_rows import write_table

NO_DELAY_POLICY = RunPolicy(pause_seconds=0)


def make_source_df(
    spark: SparkSession, table: SourceTable, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with the source table's schema. Columns missing from a dict row are null."""
    column_names = table.schema.names
    return create_local_df(
        spark,
        [
            tuple(map(row.get, column_names)) if isinstance(row, dict) else row
            for row in rows
        ],
        table.ddl,
    )


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each file to its modification time, to verify that a run wrote nothing."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def failing(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return rows.repartition(2).filter(
        raise_error(spark_partition_id().cast("string")).isNull()
    )


def expect_job_failure():
    """Expect the error raised by evaluating a `failing` DataFrame."""
    return pytest.raises(Exception, match="USER_RAISED_EXCEPTION")


def write_text_files(folder: Path, lines: Sequence[tuple]) -> str:
    """Write (file_name, line_no, line_text) rows as text files and return the folder."""
    folder.mkdir(exist_ok=True)
    for name, file_lines in groupby(sorted(lines), key=lambda line: line[0]):
        (folder / name).write_text(
            "".join(f"{line[2]}\n" for line in file_lines), encoding="utf-8"
        )
    return str(folder)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffle_records(rows: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    rows.collect()
    return count_in_subtree(rows._jdf.queryExecution().executedPlan())


def simulate_file_arrivals(
    spark: SparkSession,
    table: SourceTable,
    rows: Sequence[dict | tuple],
    landing_dir: Path,
    count: int = 3,
) -> Iterator[DataFrame]:
    """Randomly split the rows into `count` files, yielding a stream over `landing_dir` after each is written."""
    shuffled = Random(7).sample(list(rows), len(rows))
    for file_index in range(count):
        write_table(
            landing_dir / f"delivery-{file_index}.parquet",
            table,
            shuffled[file_index::count],
        )
        yield table.watch(spark, str(landing_dir))


@dataclass
class FlakySink:
    """A sink whose first `failures` calls fail, either before or after writing to the wrapped sink."""

    sink: Sink
    failures: int = 1
    stores_first: bool = True

    def append(self, rows: DataFrame, load: str) -> bool:
        if not self.failures:
            return self.sink.append(rows, load)
        self.failures -= 1
        if self.stores_first:
            self.sink.append(rows, load)
        raise ConnectionError("the target did not answer")
