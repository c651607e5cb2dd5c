"""The staging and warehouse layers for inflation and countries, with their data quality checks."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakewright.functions.times import as_utc, timestamp_ntz_literal
from lakewright.operators.checks import (
    Check,
    ConditionCheck,
    UniqueCheck,
    check_report,
    log_report,
    not_null,
)
from lakewright.operators.layout import union_all
from lakewright.sinks.catalog import SOURCE, TABLE, VIEW, Entry
from lakewright.sinks.snapshot_table import SnapshotTable
from lakewright.sinks.views import publish_view
from lakewright.sources.tables import SourceTable
from lakewright.workspace import cached

COUNTRY_INFLATION = SourceTable(
    "country_inflation",
    """
    country_code string, country_name string, region string, sub_region string, intermediate_region string,
    indicator_code string, indicator_name string, year int, inflation_rate double
    """,
)

LAYERS = {
    "staging": ("stg_countries", "stg_inflation"),
    "dwh": ("dwh_countries", "dwh_inflation"),
}
STAGING_MODEL_BY_DWH_MODEL = dict(zip(LAYERS["dwh"], LAYERS["staging"], strict=True))
CHECKS = {
    "stg_countries": (
        not_null("code_not_null", "country_code"),
        UniqueCheck("code_unique", ("country_code",), skip_nulls=True),
    ),
    "stg_inflation": (
        not_null("code_not_null", "country_code"),
        ConditionCheck("no_zero_rate", "inflation_rate <> 0"),
    ),
    "dwh_countries": (not_null("load_dt_not_null", "load_dt"),),
    "dwh_inflation": (
        not_null("load_dt_not_null", "load_dt"),
        UniqueCheck("code_year_unique", ("country_code", "year", "load_dt")),
    ),
}


def drop_missing_rates(source: DataFrame) -> DataFrame:
    """Drop rows with a null or zero rate. The source encodes missing data as 0."""
    return source.filter(col("inflation_rate") != 0)


def staging_models(source: DataFrame) -> dict[str, DataFrame]:
    """Build the staging models: distinct country code/name pairs, and non-missing rates without `country_name`."""
    return {
        "stg_countries": source.select("country_code", "country_name").distinct(),
        "stg_inflation": drop_missing_rates(source).drop("country_name"),
    }


def staging_entries(source_path: str) -> dict[str, Entry]:
    """Return catalog entries for the source table and the views equivalent to `staging_models`."""
    source_name = COUNTRY_INFLATION.name
    columns = ", ".join(
        name for name in COUNTRY_INFLATION.schema.names if name != "country_name"
    )
    return {
        source_name: Entry(SOURCE, source_path),
        "stg_countries": Entry(
            VIEW, f"SELECT DISTINCT country_code, country_name FROM {source_name}"
        ),
        "stg_inflation": Entry(
            VIEW, f"SELECT {columns} FROM {source_name} WHERE inflation_rate <> 0"
        ),
    }


def warehouse_views(load_time: datetime) -> dict[str, Entry]:
    """Return the warehouse layer as catalog views. The load time is a SQL literal, so it is stable across reads."""
    load_time_sql = f"TIMESTAMP_NTZ '{as_utc(load_time).replace(tzinfo=None)}'"
    return {
        name: Entry(VIEW, f"SELECT *, {load_time_sql} AS load_dt FROM {stg_name}")
        for name, stg_name in STAGING_MODEL_BY_DWH_MODEL.items()
    }


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add a constant `load_dt` column holding the load time in UTC."""
    return df.withColumn("load_dt", timestamp_ntz_literal(load_time))


def all_models(source: DataFrame, load_time: datetime) -> dict[str, DataFrame]:
    """Return the staging and warehouse models without materializing them."""
    staging = staging_models(source)
    return staging | {
        name: with_load_time(staging[stg_name], load_time)
        for name, stg_name in STAGING_MODEL_BY_DWH_MODEL.items()
    }


def check_models(
    models: dict[str, DataFrame], layers: Sequence[str] = tuple(LAYERS)
) -> DataFrame:
    """Return the failure count for each layer, model and check."""
    return union_all(
        check_report(models[name], CHECKS[name]).select(
            lit(layer).alias("layer"),
            lit(name).alias("model"),
            "check_name",
            "failures",
            "passed",
        )
        for layer in layers
        for name in LAYERS[layer]
    )


def _failing_keys(df: DataFrame, check: Check) -> DataFrame:
    failures = check.failing(df)
    year = col("year") if "year" in failures.columns else lit(None).cast("int")
    row_count = col("occurrences") if isinstance(check, UniqueCheck) else lit(1)
    return failures.groupBy("country_code", year.alias("year")).agg(
        F.sum(row_count).alias("row_count")
    )


def check_failures(models: dict[str, DataFrame]) -> DataFrame:
    """Count the failing rows per model, check, country code and year."""
    return union_all(
        _failing_keys(models[name], check).select(
            lit(name).alias("model"), lit(check.name).alias("check_name"), "*"
        )
        for name, checks in CHECKS.items()
        for check in checks
    )


class Warehouse:
    """Manages the staging views over the `source` table and the warehouse tables under `root`.

    The warehouse layer is materialized, so its load time reflects the run and is stable across reads.
    """

    def __init__(self, source: DataFrame, root: str):
        self.source = source
        self.root = root

    def _table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.source.sparkSession, f"{self.root}/{name}")

    def model(self, name: str) -> DataFrame:
        """Return a model's current data and publish it as a view of the same name."""
        return publish_view(
            (
                self._table(name).read()
                if name in STAGING_MODEL_BY_DWH_MODEL
                else staging_models(self.source)[name]
            ),
            name,
        )

    def build(
        self, model_names: Sequence[str], load_time: datetime | None = None
    ) -> None:
        """Build the given models. Warehouse models share one load time, which defaults to the current time."""
        load_time = load_time or datetime.now(UTC)
        for name in model_names:
            if name in STAGING_MODEL_BY_DWH_MODEL:
                self._table(name).replace(
                    with_load_time(
                        self.model(STAGING_MODEL_BY_DWH_MODEL[name]), load_time
                    )
                )
            self.model(name)

    def catalog_entries(self) -> dict[str, Entry]:
        """Return catalog entries for the warehouse tables that have been built."""
        return {
            name: Entry(TABLE, table.path)
            for name in STAGING_MODEL_BY_DWH_MODEL
            if (table := self._table(name)).exists()
        }

    def check(self, layer: str) -> DataFrame:
        """Run one layer's checks, then save and log each check's failure count."""
        report = check_models(
            {name: self.model(name) for name in LAYERS[layer]}, [layer]
        )
        saved_report = self._table(f"{layer}_checks").replace(report)
        log_report(saved_report)
        return saved_report

    def failing_rows(self, model_name: str, check_name: str) -> DataFrame:
        """Return the rows that fail a check, or the duplicate keys for a uniqueness check."""
        checks_by_name = {check.name: check for check in CHECKS.get(model_name, ())}
        if check_name not in checks_by_name:
            raise ValueError(
                f"model {model_name} has no check {check_name}; it has {sorted(checks_by_name)}"
            )
        return checks_by_name[check_name].failing(self.model(model_name))

    def run(
        self,
        layers: Sequence[str] = tuple(LAYERS),
        load_time: datetime | None = None,
        build: bool = True,
        check: bool = True,
    ) -> dict[str, DataFrame]:
        """Build and check the selected layers in order and return their reports. Failed checks don't stop the run."""
        if unknown_layers := set(layers) - set(LAYERS):
            raise ValueError(
                f"unknown layers {sorted(unknown_layers)}; choose from {list(LAYERS)}"
            )
        reports = {}
        # Cache the small countries model; otherwise two checks and the build would each scan the full source.
        with cached(staging_models(self.source)["stg_countries"]):
            for layer in [name for name in LAYERS if name in layers]:
                if build:
                    self.build(LAYERS[layer], load_time)
                if check:
                    reports[layer] = self.check(layer)
        return reports
