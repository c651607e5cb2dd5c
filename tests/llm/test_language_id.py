"""Tests for language identification: held-out accuracy, rejection and dictionary training."""

import zlib

import pytest

from lakewright.llm import queries
from lakewright.llm.language_id import identify_language, train_dictionaries
from lakewright.llm.tables import DOCUMENTS
from lakewright.sources.tables import create_local_df
from tests.llm.texts import in_id_order


@pytest.fixture(scope="module")
def dictionaries(spark, sample_dir):
    return train_dictionaries(DOCUMENTS.read(spark, sample_dir))


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    rows = (
        queries.language_guesses(spark, sample_dir)
        .join(DOCUMENTS.read(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) / len(correct) >= 0.97


def test_texts_without_letters_are_undetermined(docs_of, dictionaries):
    result_df = identify_language(
        docs_of([None, "", " \n", "12 ½ !? 😀"]), dictionaries
    ).drop("doc_id", "text")
    assert set(map(tuple, result_df.collect())) == {("und", "und", 0.0, 0.0)}


def test_prediction_uses_full_text_not_just_prefix(docs_of, dictionaries, small_corpus):
    german, french = (
        " ".join(doc["text"] for doc in small_corpus if doc["lang"] == lang)
        for lang in ("de", "fr")
    )
    assert (
        identify_language(docs_of([german[:12_000] + french[:36_000]]), dictionaries)
        .first()
        .language
        == "fr"
    )


def test_tie_is_undetermined_but_reports_top_candidate(docs_of, dictionaries):
    identical_dictionaries = {"nb": dictionaries["de"], "da": dictionaries["de"]}
    assert identify_language(docs_of(["und der"]), identical_dictionaries).first()[
        2:
    ] == ("und", "da", 0.5, 0.0)


def test_training_is_robust_to_boilerplate_header(spark, docs_of, small_corpus):
    header = "Home | News | Contact | Sign in | " * 15
    bodies = [
        (doc["lang"], doc["text"]) for doc in small_corpus if len(doc["text"]) > 1000
    ]
    labelled_df = create_local_df(
        spark,
        [(lang, header + text) for lang, text in bodies],
        "lang string, text string",
    )
    languages = sorted({lang for lang, _ in bodies})
    texts = [
        " ".join(text for lang, text in bodies if lang == language)
        for language in languages
    ]
    results = in_id_order(
        identify_language(docs_of(texts), train_dictionaries(labelled_df))
    )
    assert [row.language for row in results] == languages == ["de", "en", "es", "fr"]


def test_training_uses_only_letters_from_labelled_rows_and_limits_sample_size(
    spark, docs_of
):
    rows = [("xx", "12. Abc, DEF ghi")] * 50 + [
        (None, "unlabelled"),
        ("yy", None),
        ("yy", "123"),
    ]
    labelled_df = create_local_df(spark, rows, "lang string, text string")
    assert train_dictionaries(labelled_df, chars=8) == {"xx": b" c def g"}
    assert train_dictionaries(labelled_df) == {"xx": b" abc def ghi"}
    assert (
        in_id_order(
            identify_language(
                docs_of(["abc"]), train_dictionaries(labelled_df.limit(0))
            )
        )[0].language
        == "und"
    )

    text_expr = "translate(string(id), '0123456789', 'abcdefghij') AS text"
    large_df = spark.range(3000).selectExpr("string(id % 3) AS lang", text_expr)
    trained_dictionaries = train_dictionaries(large_df, texts=40)
    assert [len(content.split()) for content in trained_dictionaries.values()] == [
        40
    ] * 3
    assert trained_dictionaries == train_dictionaries(large_df.repartition(5), texts=40)
    with pytest.raises(ValueError):
        train_dictionaries(large_df, max_languages=2)
