"""Sales jobs that run on a directory of source tables. Any output is written to a new workspace directory.

A CSV line is valid if its field count matches the file's header and its numbers and dates are parseable or empty.
"""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.inflation.warehouse import COUNTRY_INFLATION, staging_models
from lakewright.plans.sales import reports
from lakewright.sinks.append_table import AppendTable
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.workspace import new_scratch_path
