"""Test that the package is shipped to executors that do not have it installed."""

import subprocess
import sys
from pathlib import Path

from lakewright.llm.shipping import ship_package
from lakewright.workspace import get_shared_folder


def test_ships_importable_archive_to_cluster_from_shared_folder(spark, monkeypatch):
    added_py_files = []
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "addPyFile", added_py_files.append)
    ship_package(spark)

    (archive,) = Path(get_shared_folder(spark)).glob("*/*.zip")
    assert added_py_files == [f"file:{archive}"]
    script = f"import sys; sys.path.insert(0, {str(archive)!r}); from lakewright.llm import bpe; print(bpe.__file__)"
    assert subprocess.check_output(
        [sys.executable, "-c", script], text=True
    ).startswith(str(archive))
