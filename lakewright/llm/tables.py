"""Source table definitions for a corpus."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.sources.tables import SourceTable

DOCUMENTS = SourceTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = SourceTable("pages", "page_id bigint, url string, html string")
BENCHMARK = SourceTable("benchmark", "item_id bigint, text string")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all documents, repartitioning them across the cores if the files are too small to be split."""
    return DOCUMENTS.read(spark, tables_dir, spread_by="doc_id")
