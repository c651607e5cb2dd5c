"""CLI tests that run jobs as a scheduler would: by name, with one job's output path as the next job's input."""

import shlex
import shutil
from pathlib import Path

import pytest

from lakewright import cli
from lakewright.locations import read_table
from tests.compare import assert_matches_sql


class CliRunner:
    """Run CLI commands, expanding ~ to the test directory and @ to the directory of edge-case tables."""

    def __init__(self, spark, home: Path, tables_dir: str):
        self.spark = spark
        self.home = home
        self.tables_dir = tables_dir
        self.results = 0

    def status(self, command: str, *raw_args: str) -> int:
        return cli.main(
            [
                *shlex.split(
                    command.replace("~", str(self.home)).replace("@", self.tables_dir)
                ),
                *raw_args,
            ]
        )

    def run(self, command: str) -> None:
        assert self.status(command) == 0

    def table(self, name: str):
        return read_table(self.spark, str(self.home / name))

    def result(self, command: str):
        self.results += 1
        self.run(f"{command} --output ~/result-{self.results}")
        return self.table(f"result-{self.results}")

    def expect(self, command: str, expected_sql: str) -> None:
        assert_matches_sql(self.result(command), expected_sql, self.tables_dir)

    def land(self, table_name: str) -> None:
        (self.home / "inbox").mkdir()
        shutil.copy(f"{self.tables_dir}/{table_name}.parquet", self.home / "inbox")


@pytest.mark.parametrize(
    "line",
    [*cli.COMMAND_GROUPS, "query", "query trip_heavy_routes_approx", "users publish"],
)
def test_help_does_not_require_spark_session(line, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*line.split(), "--help"])
    assert f"usage: lakewright {line}" in capsys.readouterr().out
