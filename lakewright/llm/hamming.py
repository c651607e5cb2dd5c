"""Cluster 64-bit fingerprints into connected components by Hamming distance.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment differs in at most
one bit. Each fingerprint is therefore indexed by each of its segments with one wildcard bit, so near duplicates
share at least one such variant. Equal variants are grouped into buckets, and candidate pairs in each bucket are
verified by their exact distance.

A variant is a bit `mask` and the masked `value`. A bucket that is too large for one task is split recursively on the
bits outside its mask. Each split leaves fewer bits in which members can differ, so buckets shrink regardless of skew.

The 64 variants of a fingerprint are generated after the shuffle. Masks with adjacent wildcards form a family, and
the bits common to all of them are its stem. Equal variants have equal stems, so each fingerprint is shuffled once
per family, partitioned by stem, and exploded into variants within the partition.
"""

from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    posexplode,
    when,
)

from lakewright.functions.numbers import nested_literal
from lakewright.llm.batches import Batches, chunk_slices, map_batches
from lakewright.operators.graphs import connected_components
from lakewright.operators.joins import lookup_join
from lakewright.operators.layout import union_all
from lakewright.session import estimate_task_count
from lakewright.workspace import Stored, store

BITS = 64
MAX_BUCKET_SIZE = 2048
EDGES_PER_FOREST = 500_000
FAMILIES_PER_SEGMENT = 4
VARIANTS_PER_TASK = 2_000_000
STEM_COLUMNS = ["stem", "family"]
VARIANT_COLUMNS = ["mask", "value"]
EDGE_SCHEMA = "source bigint, target bigint"


def variant_masks(mask: int, segments: int) -> list[int]:
    """Extend `mask` with each segment of its unset bits, minus one wildcard bit. Masks are signed, like Spark longs."""
    free_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    bit_segments = [
        free_bits[len(free_bits) * i // segments : len(free_bits) * (i + 1) // segments]
        for i in range(segments)
    ]
    return [
        mask + sum(segment) - wildcard
        for segment in bit_segments
        for wildcard in segment
    ]


def variant_families(segments: int) -> list[list[int]]:
    """Group a full fingerprint's variant masks into families of consecutive masks from the same segment."""
    masks = variant_masks(0, segments)
    n_families = segments * FAMILIES_PER_SEGMENT
    return [
        masks[BITS * i // n_families : BITS * (i + 1) // n_families]
        for i in range(n_families)
    ]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place. On entry and exit, `roots` maps each node to the smallest node in its tree."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _build_forest_edges(fingerprints: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"source": fingerprints[has_parent], "target": fingerprints[roots[has_parent]]}
    )


def _verify_buckets(max_distance: int, batches: Batches) -> Batches:
    """Compare all pairs in each bucket and yield a spanning forest of the matches, with at most one edge per member."""
    for batch in batches:
        for rows in chunk_slices(batch["members"], 32 * MAX_BUCKET_SIZE):
            buckets = batch["members"][rows]
            members = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            fingerprints, nodes = np.unique(members, return_inverse=True)
            roots = np.arange(len(fingerprints))
            left = np.arange(len(members))
            bucket_end = np.repeat(np.cumsum(sizes), sizes)
            for offset in range(1, sizes.max()):
                left = left[left + offset < bucket_end[left]]
                matches = left[
                    np.bitwise_count(
                        (members[left] ^ members[left + offset]).view(np.uint64)
                    )
                    <= max_distance
                ]
                _union_trees(roots, nodes[matches], nodes[matches + offset])
            yield _build_forest_edges(fingerprints, roots)


def _edges_to_stars(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns]
    )
    fingerprints, nodes = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(fingerprints))
    _union_trees(roots, *nodes.reshape(endpoints.shape))
    return _build_forest_edges(fingerprints, roots)


def _compress_edge_batches(batches: Batches) -> Batches:
    """Rewrite edges as equivalent star graphs, so distributed connected components needs far fewer iterations."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_FOREST:
            yield _edges_to_stars(buffer)
            buffer = []
    if buffer:
        yield _edges_to_stars(buffer)


def _with_bucket_size(index: DataFrame) -> DataFrame:
    """Add each variant's bucket `size` and drop singleton buckets, without collecting a bucket into a single task."""
    return lookup_join(
        index,
        index.groupBy(VARIANT_COLUMNS)
        .agg(F.count("*").alias("size"))
        .filter("size > 1"),
        VARIANT_COLUMNS,
    )


def _find_initial_shared_variants(
    fingerprints: Stored, segments: int, max_bucket_size: int
) -> DataFrame:
    """Like `_find_shared_variants`, but for full fingerprints. Only variants of skewed stems are shuffled individually."""
    families = variant_families(segments)
    variant_count = fingerprints.row_count * BITS
    stem_masks = nested_literal(
        [reduce(and_, family) for family in families], "array<bigint>"
    )
    stems = fingerprints.rows.select(
        "fingerprint", posexplode(stem_masks).alias("family", "mask")
    )
    stems = stems.selectExpr("fingerprint", "family", "fingerprint & mask AS stem")

    def explode_variants(rows: DataFrame) -> DataFrame:
        exploded = rows.withColumn(
            "mask",
            explode(nested_literal(families, "array<array<bigint>>")[col("family")]),
        )
        return exploded.withColumn("value", col("fingerprint").bitwiseAND(col("mask")))

    spark = stems.sparkSession
    skew_threshold = max_bucket_size * len(families[0])
    variant_dfs = []
    skewed_stems = store(
        stems.groupBy(STEM_COLUMNS).count().filter(col("count") > skew_threshold),
        members=F.sum("count"),
    )
    if skewed_stems.row_count:
        members = lookup_join(stems, skewed_stems, STEM_COLUMNS, "left_semi")
        members = members.repartition(
            estimate_task_count(
                spark, skewed_stems.measures["members"] * len(families[0])
            ),
            "fingerprint",
        )
        variant_dfs.append(_with_bucket_size(explode_variants(members)))
        stems = lookup_join(stems, skewed_stems, STEM_COLUMNS, "left_anti")
    index = explode_variants(
        stems.repartition(
            max(
                estimate_task_count(spark, variant_count),
                variant_count // VARIANTS_PER_TASK,
            ),
            *STEM_COLUMNS,
        )
    )
    variant_dfs.append(
        index.withColumn(
            "size",
            F.count("*").over(Window.partitionBy(*STEM_COLUMNS, *VARIANT_COLUMNS)),
        )
    )
    return union_all(
        df.filter("size > 1").select(*VARIANT_COLUMNS, "fingerprint", "size")
        for df in variant_dfs
    )


def _find_shared_variants(
    members: DataFrame, count: int, masks: list[int], segments: int
) -> DataFrame:
    """Reindex `count` (mask, fingerprint) rows by refined variants, keeping buckets with a `size` of at least 2."""
    refined_masks = nested_literal(
        {str(mask): variant_masks(mask, segments) for mask in masks},
        "map<string, array<bigint>>",
    )
    index = (
        members.repartition(
            estimate_task_count(members.sparkSession, count * BITS), "fingerprint"
        )
        .select(
            "fingerprint",
            explode(refined_masks[col("mask").cast("string")]).alias("mask"),
        )
        .withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
    )
    if len(masks) > 1:
        # Deduplicate, since different buckets can split into the same sub-bucket.
        index = index.distinct()
    return _with_bucket_size(index)


def _find_edges(
    fingerprints: Stored, max_distance: int, max_bucket_size: int
) -> DataFrame:
    segments = max_distance // 2 + 1
    needs_split = (col("size") > max_bucket_size) & (
        BITS - bit_count("mask") >= 2 * segments
    )
    variants = _find_initial_shared_variants(fingerprints, segments, max_bucket_size)
    buckets = []
    while True:
        shared = store(
            variants,
            count=count_if(needs_split),
            masks=collect_set(when(needs_split, col("mask"))),
        )
        buckets.append(
            shared.rows.filter(~needs_split)
            .groupBy(VARIANT_COLUMNS)
            .agg(collect_list("fingerprint").alias("members"))
        )
        if not (masks := shared.measures["masks"]):
            break
        variants = _find_shared_variants(
            shared.rows.filter(needs_split), shared.measures["count"], masks, segments
        )
    return map_batches(
        union_all(buckets).select("members"),
        partial(_verify_buckets, max_distance),
        EDGE_SCHEMA,
    )


def cluster_by_hamming_distance(
    rows: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Map each distinct `fingerprint` to the smallest one in its connected component, as (fingerprint, smallest).

    The smallest fingerprint in each cluster has no row of its own. The result is exact for any `max_bucket_size`.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    edges = store(
        _find_edges(
            store(rows.select("fingerprint").distinct()), max_distance, max_bucket_size
        )
    )
    star_edges = map_batches(
        edges.rows.coalesce(estimate_task_count(rows.sparkSession, edges.row_count)),
        _compress_edge_batches,
        EDGE_SCHEMA,
    )
    return connected_components(star_edges).toDF("fingerprint", "smallest")
