"""A version log that stores a small JSON document as numbered files, making each update atomic."""

import json
from typing import Any

from lakewright.files import HadoopFileSystem


class VersionLog:
    """A log numbered consecutively from 1, so exponential search finds the latest version without listing files."""

    def __init__(self, files: HadoopFileSystem, folder: str):
        self._files = files
        self._folder = folder
        self._seen = 0

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"

    def newest(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        step = 1
        while self._files.exists(self._path(self._seen + step)):
            self._seen, step = self._seen + step, 2 * step
        while step := step // 2:
            if self._files.exists(self._path(self._seen + step)):
                self._seen += step
        return self._seen

    def read(self, number: int) -> dict[str, Any]:
        """Return the content of a version, or an empty dict for version 0."""
        return json.loads(self._files.read_text(self._path(number))) if number else {}

    def write(self, number: int, content: dict[str, Any]) -> None:
        """Write the next consecutive version. Fails if a concurrent writer has already committed it."""
        self._files.create_text(self._path(number), json.dumps(content))
