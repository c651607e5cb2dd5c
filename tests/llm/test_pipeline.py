"""Run the pipeline stages in sequence and check each against a brute-force reference on the same input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lakewright.llm.tables import BENCHMARK, DOCUMENTS
from lakewright.workspace import store
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, in_id_order, generate_prose
from tests.odd_rows import write_table


def stage_results(spark, docs, tables_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := store(stage(spark, docs, tables_dir)).rows)
    return results


def test_each_stage_matches_brute_force_on_previous_stage_output(
    spark, small_dir, library_encoding
):
    docs = DOCUMENTS.read(spark, small_dir)
    results = stage_results(spark, docs, small_dir)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, deduplicated, trimmed, decontaminated, tokenized = map(
        in_id_order, results
    )

    assert set(filtered) < set(docs.collect()) and not any(
        brute_force.base_measures(doc.text)[-1] for doc in filtered
    )
    fingerprints = [brute_force.simhash(doc.text) for doc in filtered]
    representative_ids = brute_force.cluster_fingerprints(
        fingerprints, [doc.doc_id for doc in filtered]
    )
    assert deduplicated == [doc for doc in filtered if doc.doc_id in representative_ids]
    remaining_texts = [
        (
            doc.doc_id,
            "".join(
                segment.decode(errors="ignore")
                for segment in brute_force.segments_outside_spans(doc.text, spans)
            ),
        )
        for doc, spans in zip(
            deduplicated,
            brute_force.find_repeated_spans([doc.text for doc in deduplicated]),
            strict=True,
        )
    ]
    expected = [
        (doc_id, text, len(text)) for doc_id, text in remaining_texts if text.strip()
    ]
    assert [(doc.doc_id, doc.text, doc.n_chars) for doc in trimmed] == expected
    benchmark_items = BENCHMARK.read(spark, small_dir).collect()
    assert decontaminated == [
        doc
        for doc in trimmed
        if not any(
            brute_force.overlaps(doc.text, item.text) for item in benchmark_items
        )
    ]
    assert [row.token_ids for row in tokenized] == [
        library_encoding.encode_ordinary(doc.text) for doc in decontaminated
    ]
    assert all(row.lossless for row in tokenized)


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path, library_encoding
):
    benchmark_text = generate_prose(1, 30)
    passage = generate_prose(2, 60)
    original = generate_prose(3, 4000)
    texts = [
        original,
        original,
        f"{original} More.",
        f"{generate_prose(4, 50)}\n{passage}",
        f"{generate_prose(5, 50)} {passage}",
    ]
    texts += [
        f"{generate_prose(6, 50)} {benchmark_text}",
        generate_prose(7, 90).replace(" ", "### "),
        *EDGE_CASE_TEXTS,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_table(
        tmp_path / "documents.parquet",
        DOCUMENTS,
        [*rows, rows[0], {"text": generate_prose(8, 50)}],
    )
    write_table(
        tmp_path / "benchmark.parquet", BENCHMARK, [(1, benchmark_text), (None, None)]
    )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    actual = [(row.doc_id, library_encoding.decode(row.token_ids)) for row in rows]
    assert sorted(actual, key=repr) == [
        (0, original),
        (3, texts[3]),
        (4, f"{generate_prose(5, 50)} "),
        (None, generate_prose(8, 50)),
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_nulls_and_column_name_collisions(
    spark, small_dir, docs_of, name
):
    colliding_columns = {
        column: lit("mine")
        for column in ("kept", "_key", "repeats", "contaminated", "token_ids")
    }
    docs = docs_of([None, "", generate_prose(1, 40)]).withColumns(colliding_columns)
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, docs.limit(0), small_dir).isEmpty()
    expected_ids = {"quality_rules": [2], "simhash_near_dedup": [0, 2]}.get(
        name, [0, 1, 2]
    )
    assert [
        row.doc_id for row in in_id_order(stage(spark, docs, small_dir))
    ] == expected_ids
