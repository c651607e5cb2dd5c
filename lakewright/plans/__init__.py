"""The jobs, one package per subject.

In each package the job modules take DataFrames and target tables. `commands` runs them on places that a user
names, `queries` runs them on a folder of source tables, and `sql` states the queries' results for DuckDB, which the
tests compare them with.
"""

from datetime import UTC, datetime

# The day for which the `queries` modules run their jobs, unless they are given another.
RUN_TIME = datetime(2025, 7, 15, tzinfo=UTC)
