"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are scanned once. Exact duplicates then collapse to one fingerprint, so a large group of duplicates costs no
more than a single document. `hamming.py` clusters the fingerprints by Hamming distance.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from lakewright.functions.names import unique_column_name
from lakewright.llm.batches import chunked_udf
from lakewright.llm.columns import document_key, text_bytes
from lakewright.llm.hamming import BITS, cluster_by_hamming_distance
from lakewright.operators.joins import lookup_join
from lakewright.workspace import store, tidy_step

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long. A bit is set if it is set in the XXH64 of more than half the shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's (doc_id, key, fingerprint) and the `smallest` fingerprint in its cluster."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = chunked_udf(
        lambda: partial(_compute_simhash_batch, shingle_words), "bigint"
    )(text_bytes())
    with tidy_step(docs.sparkSession) as materialize:
        fingerprints_df = store(
            docs.select(
                "doc_id", document_key().alias("key"), fingerprint.alias("fingerprint")
            )
        ).rows
        clusters_df = lookup_join(
            fingerprints_df,
            cluster_by_hamming_distance(fingerprints_df, max_distance),
            ["fingerprint"],
            "left",
        )
        return materialize(
            clusters_df.withColumn("smallest", coalesce("smallest", "fingerprint"))
        ).rows


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one (doc_id, fingerprint, component_id) row per row of `docs`, reading only the id and text columns.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest `doc_id` in
    the connected component. Null, empty and blank texts have fingerprint 0 and are clustered like any other text.
    Null ids are ignored in the minimum, so `component_id` is null only if every id in the component is null.
    Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    clusters_df = _assign_clusters(docs, shingle_words, max_distance)
    component_ids_df = clusters_df.groupBy("smallest").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(clusters_df, component_ids_df, ["smallest"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `near_duplicate_classes` cluster: the first by `document_key`."""
    key_col = unique_column_name(docs, "_key")
    first_keys_df = (
        _assign_clusters(docs, shingle_words, max_distance)
        .groupBy("smallest")
        .agg(F.min("key").alias(key_col))
    )
    # Matching key types let the deduplication and the join share one shuffle.
    # A semi join would be pushed down below the deduplication.
    deduped_df = docs.withColumn(
        key_col, document_key().cast(first_keys_df.schema[key_col].dataType)
    ).dropDuplicates([key_col])
    return deduped_df.join(first_keys_df.select(key_col).hint("merge"), key_col).drop(
        key_col
    )
