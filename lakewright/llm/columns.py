"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from lakewright.functions.names import unique_column_name
from lakewright.operators.joins import lookup_join
from lakewright.operators.layout import with_column_evaluated_once
from lakewright.workspace import Stored

MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a composite key struct (doc, twin) with non-null fields for identifying and sorting documents.

    Keys sort by `doc_id`, nulls last. `twin` is a hash that distinguishes different texts with the same id. Rows
    with the same id and text are treated as the same document.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("doc"),
        xxhash64(doc_id, text_or_empty()).alias("twin"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_derived_columns(
    docs: DataFrame, expr: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns that `derive_columns` builds from it."""
    temp_col = unique_column_name(docs, "_value")
    return (
        with_column_evaluated_once(docs, temp_col, expr)
        .withColumns(derive_columns(col(temp_col)))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    results: Stored,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join per-document results to `docs` and add the columns that `derive_columns` builds from them.

    `results` must have at most one (key, result) row per `document_key`. Unmatched documents get a null result.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_finding")
    joined = lookup_join(
        docs.withColumn(key_col, document_key()),
        results.renamed(key_col, result_col),
        [key_col],
        "left",
    )
    return joined.withColumns(derive_columns(col(result_col))).drop(key_col, result_col)
