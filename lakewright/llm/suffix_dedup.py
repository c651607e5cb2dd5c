"""Exact substring deduplication by suffix sorting: remove every passage that also occurs earlier in the corpus.

A single suffix array would be many times the size of the corpus, so it is built in independent shards, and only
where a repeat is possible:

1. Each window is assigned an anchor, a q-gram determined only by its content. Adjacent windows usually share an
   anchor and form a run. Only the anchors are shuffled, and a run with a unique anchor cannot contain a repeat.
2. The remaining runs are joined to their bytes and sharded by anchor. In each shard, `bucket_pointers.py` sorts the
   suffixes, and every window in a bucket except the earliest is a repeat.
3. An anchor that is too frequent for one task is salted across several shards. The earliest occurrences in each
   shard are regrouped by longer anchors until all equal windows have been compared.

Hashes are used only for partitioning. Window equality is always checked on the actual bytes.
"""

from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lakewright.llm.batches import (
    Batches,
    binary_array,
    chunk_slices,
    flat_bytes,
    concat_ranges,
    map_batches,
    map_groups,
    lengths_to_offsets,
    run_start_mask,
)
from lakewright.llm.bucket_pointers import (
    Runs,
    split_anchored_runs,
    find_repeated_windows,
)
from lakewright.llm.columns import document_key, let, text_bytes, join_document_results
from lakewright.operators.joins import lookup_join
from lakewright.operators.layout import union_all
from lakewright.workspace import Stored, store, tidy_step

MIN_REPEAT_BYTES = 100
RUNS_PER_ANCHOR = 5_000
SHARD_BYTES = 1024**2
SPAN_COLUMNS = ["doc", "twin", "start", "windows"]
RUN_SCHEMA = (
    "doc bigint, twin bigint, start int, windows int, anchor bigint, recurs boolean"
)


def _slice_runs(
    runs: pa.Table, rows: np.ndarray, start_offsets: np.ndarray, n_windows: np.ndarray
) -> pa.Table:
    """Return the SPAN_COLUMNS for `n_windows` windows beginning at `start_offsets` within each of `rows`."""
    spans = runs.select(["doc", "twin"]).take(rows)
    spans = spans.append_column(
        "start", pa.array(runs["start"].to_numpy()[rows] + start_offsets, pa.int32())
    )
    return spans.append_column("windows", pa.array(n_windows, pa.int32()))


def _build_run_table(texts: pa.Table, runs: Runs) -> pa.Table:
    spans = _slice_runs(texts, runs.text, runs.start, runs.windows)
    return spans.append_column("anchor", pa.array(runs.anchor)).append_column(
        "recurs", pa.array(runs.recurs)
    )


def _generate_run_batches(length: int, gram: int, batches: Batches) -> Batches:
    for batch in batches:
        for rows in chunk_slices(batch["bytes"]):
            yield _build_run_table(
                batch[rows],
                split_anchored_runs(*flat_bytes(batch["bytes"][rows]), length, gram),
            )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)


def _find_shard_repeats(length: int, next_gram: int, shard: pa.Table) -> pa.Table:
    """Return a shard's repeats as runs with a null anchor, plus the runs that need another pass with a longer anchor."""
    shard = shard.sort_by([(name, "ascending") for name in SPAN_COLUMNS])
    # Deduplicate byte-identical runs before suffix sorting. Only the first is sorted; the others are entirely repeats.
    encoded = shard["bytes"].combine_chunks().dictionary_encode()
    is_first = run_start_mask(np.maximum.accumulate(encoded.indices.to_numpy()))
    distinct_runs = shard.drop_columns("bytes").filter(is_first)
    duplicate_runs = shard.select(SPAN_COLUMNS).filter(~is_first)

    data, offsets = flat_bytes(encoded.dictionary)
    is_repeat = find_repeated_windows(data, offsets, length)
    run_offsets = lengths_to_offsets(distinct_runs["windows"].to_numpy())
    boundaries = np.union1d(np.flatnonzero(run_start_mask(is_repeat)), run_offsets)
    rows = np.searchsorted(run_offsets, boundaries[:-1], "right") - 1
    start_offsets = boundaries[:-1] - run_offsets[rows]
    n_windows = np.diff(boundaries)
    is_repeat = is_repeat[boundaries[:-1]]
    spans = _slice_runs(distinct_runs, rows, start_offsets, n_windows)

    is_pending = ~is_repeat & distinct_runs["dealt"].to_numpy()[rows]
    data, offsets = _extract_byte_ranges(
        data,
        (offsets[rows] + start_offsets)[is_pending],
        n_windows[is_pending] + length - 1,
    )
    next_runs = split_anchored_runs(data, offsets, length, next_gram)
    run_bytes = binary_array(
        *_extract_byte_ranges(
            data,
            offsets[next_runs.text] + next_runs.start,
            next_runs.windows + length - 1,
        )
    )
    pending_runs = _build_run_table(spans.filter(is_pending), next_runs).append_column(
        "bytes", run_bytes
    )
    return pa.concat_tables(
        [duplicate_runs, spans.filter(is_repeat), pending_runs],
        promote_options="permissive",
    )


def _filter_candidate_runs(runs_df: DataFrame) -> DataFrame:
    """Keep the runs that may contain a repeat and add `peers`, the frequency of their anchor."""
    anchor_counts_df = runs_df.groupBy("anchor").agg(
        F.sum(when(col("recurs"), 2).otherwise(1)).alias("peers")
    )
    return lookup_join(runs_df, anchor_counts_df.filter("peers > 1"), ["anchor"]).drop(
        "recurs"
    )


def _build_candidate_runs(docs: DataFrame, length: int, gram: int) -> Stored:
    """Materialize the runs of all documents that pass `_filter_candidate_runs`, together with their bytes."""
    spark = docs.sparkSession
    texts_df = docs.select(
        document_key().alias("key"), text_bytes().alias("bytes")
    ).select("key.*", "bytes")
    runs_df = map_batches(
        texts_df.withColumn("start", lit(0)),
        partial(_generate_run_batches, length, gram),
        RUN_SCHEMA,
    )
    with tidy_step(spark) as materialize:
        candidates = materialize(_filter_candidate_runs(store(runs_df).rows))

    def attach_bytes(data: Column, run: Column) -> Column:
        return run.withField(
            "bytes", substring(data, run["start"] + 1, run["windows"] + (length - 1))
        )

    run_struct = struct("start", "windows", "anchor", "peers")
    doc_runs_df = candidates.rows.groupBy("doc", "twin").agg(
        collect_set(run_struct).alias("runs")
    )
    runs_with_bytes = let(
        col("bytes"),
        lambda data: transform("runs", lambda run: attach_bytes(data, run)),
    )
    with tidy_step(spark) as materialize:
        joined_df = texts_df.dropDuplicates(["doc", "twin"]).join(
            doc_runs_df.hint("merge"), ["doc", "twin"]
        )
        return materialize(joined_df.select("doc", "twin", inline(runs_with_bytes)))


def _process_shards(
    runs: Stored, length: int, next_gram: int, runs_per_anchor: int
) -> DataFrame:
    n_salts = ceil(col("peers") / runs_per_anchor)
    salt = pmod(xxhash64("twin", "start"), n_salts)
    shard = pmod(xxhash64("anchor", salt), lit(runs.size_bytes // SHARD_BYTES + 1))
    sharded_df = runs.rows.select(
        *SPAN_COLUMNS, "bytes", (n_salts > 1).alias("dealt"), shard.alias("shard")
    )
    return map_groups(
        sharded_df,
        "shard",
        partial(_find_shard_repeats, length, next_gram),
        f"{RUN_SCHEMA}, bytes binary",
    )


def _find_repeat_spans(docs: DataFrame, length: int, runs_per_anchor: int) -> DataFrame:
    """Return the SPAN_COLUMNS of all windows that also occur at an earlier position."""
    spark, span_dfs = docs.sparkSession, []
    runs = _build_candidate_runs(docs, length, gram=max(length // 3 - 1, 1))
    for next_gram in chain([length - length // 12], repeat(length)):
        with tidy_step(spark) as materialize:
            result = materialize(
                _process_shards(runs, length, next_gram, runs_per_anchor),
                going_on=F.count("anchor"),
            )
        span_dfs.append(result.rows.filter("anchor IS NULL").select(SPAN_COLUMNS))
        if not result.measures["going_on"]:
            return union_all(span_dfs)
        with tidy_step(spark) as materialize:
            runs = materialize(
                _filter_candidate_runs(result.rows.filter("anchor IS NOT NULL"))
            )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def is_group_start(span: Column, index: Column) -> Column:
        return (index == 0) | (span["start"] > get(spans, index - 1)["end"])

    def is_group_end(span: Column, index: Column) -> Column:
        return (index == size(spans) - 1) | (
            span["end"] < get(spans, index + 1)["start"]
        )

    return zip_with(
        F.filter(spans, is_group_start),
        F.filter(spans, is_group_end),
        lambda a, b: a.withField("end", b["end"]),
    )


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    runs_per_anchor: int = RUNS_PER_ANCHOR,
) -> DataFrame:
    """Add `repeats`: the maximal byte spans [start, end) covered by `length`-byte substrings that also occur earlier.

    An earlier occurrence is in a document with a lower `document_key`, or at a lower offset in the same document,
    where it may overlap. Substrings never cross documents, and null, empty and short texts have no repeats. Rows with
    the same id and text count as one document and get the same spans. The result is exact for any `runs_per_anchor`.
    Long texts are not truncated, empty input gives empty output, and an existing `repeats` column is replaced.
    """
    if length < 1 or runs_per_anchor < 2:
        raise ValueError("length must be at least 1, and runs_per_anchor at least 2")
    span = struct("start", (col("start") + col("windows") + (length - 1)).alias("end"))
    with tidy_step(docs.sparkSession) as materialize:
        doc_spans_df = (
            _find_repeat_spans(docs, length, runs_per_anchor)
            .groupBy("doc", "twin")
            .agg(collect_list(span).alias("spans"))
        )
        merged_spans = let(sort_array("spans"), _merge_spans)
        repeats_df = materialize(
            doc_spans_df.select(
                struct("doc", "twin").alias("key"), merged_spans.alias("finding")
            )
        )
    return join_document_results(
        docs, repeats_df, lambda spans: {"repeats": coalesce(spans, array())}
    )


def _count_continuation_bytes(data: Column, position: Column, step: int) -> Column:
    """Count consecutive UTF-8 continuation bytes, scanning from `position` in the direction of `step`."""
    count = lit(3)
    for distance in (2, 1, 0):
        is_continuation = substring(data, position + (step * distance + 1), 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        count = when(is_continuation, count).otherwise(distance)
    return count


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], F.length(data))
        return substring(data, start + 1, end - start).cast("string")

    return array_join(transform(sequence(lit(0), size(spans)), extract_gap), "")


def remaining_bytes() -> Column:
    """Return exactly the bytes outside the spans added by `find_repeats`. The result may not be valid UTF-8."""
    return let(text_bytes(), lambda data: _remove_spans(data, col("repeats"))).cast(
        "binary"
    )


def remaining_text() -> Column:
    """Return the text without any character that overlaps a span added by `find_repeats`. Nulls are preserved."""

    def expand_to_char_boundaries(data: Column, span: Column) -> Column:
        start = span["start"] - _count_continuation_bytes(data, span["start"], -1)
        return struct(
            start.alias("start"),
            (span["end"] + _count_continuation_bytes(data, span["end"], 1)).alias(
                "end"
            ),
        )

    def remove_repeats(data: Column) -> Column:
        return let(
            transform("repeats", lambda span: expand_to_char_boundaries(data, span)),
            lambda spans: _remove_spans(data, spans),
        )

    return when(size("repeats") == 0, col("text")).otherwise(
        let(text_bytes(), remove_repeats)
    )
