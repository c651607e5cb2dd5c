"""JDBC table sink. The database's JDBC driver jar must be on Spark's classpath."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewright.sources.tables import create_local_df
from lakewright.workspace import store

STAGING_ATTEMPTS = 3
LOADS_TABLE_OPTION = "loadstableoptions"
# DDL options for the target table, and other Spark-only options. Neither set is passed to a JDBC connection.
CREATE_TABLE_OPTIONS = {"createtableoptions", "createtablecolumntypes", "tablecomment"}
SPARK_OPTIONS = {
    "driver",
    "numpartitions",
    "batchsize",
    "fetchsize",
    "isolationlevel",
    "querytimeout",
    "truncate",
}


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC sink that writes each named load exactly once and creates the target table if it is missing.

    Spark's JDBC writer commits per task, and writes duplicates if an executor is lost right after its commit. The
    executors therefore write to a new staging table. If its row count matches, a single transaction copies the rows
    into the target and records the load in `<table>_loads`. A database without transactions may duplicate a load if
    the job fails between those two statements.

    `options` accepts Spark's JDBC options, such as user, driver and createTableOptions, and database-specific ones,
    such as TLS settings. `loadsTableOptions` replaces createTableOptions for `<table>_loads`.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def append(self, rows: DataFrame, load: str) -> bool:
        """Append `rows`, matching columns by name. Skip the write and return False if the load is already committed."""
        spark = rows.sparkSession
        self._write(create_local_df(spark, [], rows.schema), self.table, "ignore")
        if self._holds(spark, load):
            return False
        materialized = store(rows)
        for _ in range(STAGING_ATTEMPTS):
            with self._staged(materialized.rows) as staging_table:
                if self._count(spark, staging_table) == materialized.row_count:
                    self._copy(spark, staging_table, rows.columns, load)
                    return True
        raise RuntimeError(
            f"tasks kept writing rows twice while staging a load for {self.table}"
        )

    @property
    def _loads(self) -> str:
        return f"{self.table}_loads"

    def _holds(self, spark: SparkSession, load: str) -> bool:
        empty_df = create_local_df(spark, [], "load_name string")
        self._write(empty_df, self._loads, "ignore")
        loads_df = spark.read.jdbc(
            self.url, self._loads, properties=self.table_options(self._loads)
        )
        return not loads_df.filter(col("load_name") == load).isEmpty()

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write `rows` to a randomly named staging table, yield its name, and drop it on exit."""
        spark = rows.sparkSession
        staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        self._write(
            create_local_df(spark, [], rows.schema), staging_table, "errorifexists"
        )
        try:
            self._write(rows, staging_table, "append")
            yield staging_table
        finally:
            with self._transaction(spark) as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def _count(self, spark: SparkSession, table: str) -> int:
        with self._transaction(spark) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def _copy(
        self, spark: SparkSession, staging_table: str, columns: Sequence[str], load: str
    ) -> None:
        with self._transaction(spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            column_list = ", ".join(f"{quote}{name}{quote}" for name in columns)
            insert_sql = f"INSERT INTO {self.table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            connection.createStatement().executeUpdate(insert_sql)
            load_statement = connection.prepareStatement(
                f"INSERT INTO {self._loads} VALUES (?)"
            )
            load_statement.setString(1, load)
            load_statement.executeUpdate()

    def _options_but(self, excluded: set[str]) -> dict[str, str]:
        return {
            name: value
            for name, value in self.options.items()
            if name.lower() not in {LOADS_TABLE_OPTION, *excluded}
        }

    def table_options(self, table: str) -> dict[str, str]:
        """Return Spark's JDBC options for `table`. Staging tables share the target's DDL; the loads table does not."""
        if table != self._loads:
            return {
                "numPartitions": str(self.max_connections),
                **self._options_but(set()),
            }
        ddl = {
            "createTableOptions": value
            for name, value in self.options.items()
            if name.lower() == LOADS_TABLE_OPTION
        }
        return {
            **self._options_but(CREATE_TABLE_OPTIONS),
            **ddl,
            "createTableColumnTypes": "load_name VARCHAR(255)",
        }

    def connection_options(self) -> dict[str, str]:
        """Return the properties used to open a direct JDBC connection for a transaction."""
        return self._options_but(CREATE_TABLE_OPTIONS | SPARK_OPTIONS)

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        rows.write.jdbc(self.url, table, mode, self.table_options(table))

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.connection_options().items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()
