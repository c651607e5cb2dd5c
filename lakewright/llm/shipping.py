"""Distribute this package to the executors, so that only its dependencies need to be installed there."""

import io
import os
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import lakewright
from lakewright.files import HadoopFileSystem
from lakewright.workspace import get_shared_folder

ARCHIVE_NAME = "lakewright-tasks.zip"
PACKAGE_DIR = Path(lakewright.__file__).resolve().parent

_ship_lock = threading.Lock()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(PACKAGE_DIR.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per application.

    A package imported from an archive was already distributed by `--py-files` and is not uploaded again.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.master.partition("[")[0] == "local":
            python_paths = [
                str(PACKAGE_DIR.parent),
                *filter(None, sc.environment.get("PYTHONPATH", "").split(os.pathsep)),
            ]
            sc.environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(python_paths))
        elif PACKAGE_DIR.is_dir() and not any(
            path.endswith(ARCHIVE_NAME) for path in sc.listFiles
        ):
            fs = HadoopFileSystem(spark)
            path = f"{get_shared_folder(spark)}/code-{sc.applicationId}/{ARCHIVE_NAME}"
            if not fs.exists(path):
                fs.create(path, _zip_package())
            sc.addPyFile(fs.qualified(path))
