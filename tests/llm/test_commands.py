"""Tests for the corpus CLI commands, including chaining them into a pipeline."""

import shlex

import pytest

from lakewright import cli
from lakewright.llm.__main__ import main
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, small_dir, tmp_path, monkeypatch):
    """Return a function that runs a command, writes its output to `~/<name>` and reads it back.

    In the command, ~ expands to the test's temporary directory and @ to the sample tables directory.
    """
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(name, command):
        assert (
            main(
                shlex.split(
                    f"{command} --output ~/{name}".replace("~", str(tmp_path)).replace(
                        "@", small_dir
                    )
                )
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / name))

    return run_command


def test_pipeline_cleans_encodes_and_decodes_documents(run):
    run(
        "a",
        "corpus quality --documents @/documents.parquet --sql 'SELECT doc_id, text FROM result WHERE kept'",
    )
    run("b", "corpus identify-language --documents ~/a --labelled @/documents.parquet")
    run("c", "corpus scan-licenses --documents ~/b")
    run("d", "corpus drop-near-duplicates --documents ~/c")
    run("e", "corpus cut-repeats --documents ~/d --length 200")
    run("f", "corpus find-leaks --documents ~/e --benchmark @/benchmark.parquet")
    truncated_df = run("g", "corpus truncate --documents ~/f --budget 64")
    assert (
        run("h", "corpus encode --documents ~/g")
        .selectExpr("max(size(token_ids))")
        .first()[0]
        == 64
    )
    assert_same_rows(
        run("i", "corpus decode --tokens ~/h").select(truncated_df.columns),
        truncated_df,
    )


def test_reads_url_rules_from_csv(run, tmp_path):
    (tmp_path / "rules.csv").write_text("verdict,rule\nblock,example.org/\n")
    results = run(
        "judged", "corpus judge-urls --pages @/pages.parquet --rules ~/rules.csv"
    ).collect()
    assert {(row.host.endswith(".org"), row.verdict) for row in results} == {
        (True, "block"),
        (False, "allow"),
    }


def test_score_accepts_sampler_options(run):
    options = "--train-where 'doc_id >= 10' --burn-in 0 --samples 1"
    assert (
        run("scores", f"corpus score --documents @/documents.parquet {options}")
        .filter("held_out")
        .count()
        == 10
    )
