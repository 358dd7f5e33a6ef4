"""Binary file writes and range reads from Spark tasks, on any filesystem that Arrow supports.

Each file is written to a hidden temporary path, then renamed using its content hash. This makes writes idempotent
for retried or speculative tasks. Readers never list a directory: they use a Parquet manifest that Spark commits
from the successful attempts, so orphaned files from a lost executor are ignored.
"""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager

import xxhash
from pyarrow import fs
from pyspark.sql import SparkSession

from cartloom.sources import files


def prepare_output_folder(spark: SparkSession, path: str) -> str:
    """Check that ``path`` is empty or does not exist, and return its fully qualified URI for use in tasks."""
    if files.find(spark, path, "*"):
        raise FileExistsError(f"{path} is not empty; write to a new folder.")
    return files.to_qualified_uri(spark, path)


class FileWriter:
    """Appends bytes to a new file in ``folder``."""

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def append(self, data: bytes) -> dict[str, int]:
        """Append ``data`` and return its ``offset`` and ``length``."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return {"offset": self.size - len(data), "length": len(data)}

    def finish(self, name: str) -> str:
        """Close the file and rename it to ``name``, replacing ``{}`` with the content hash."""
        self._stream.close()
        name = name.format(self._digest.hexdigest())
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name


class RangeReader(AbstractContextManager):
    """Reads byte ranges from the files in ``folder``, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._name, self._file = None, None

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read ``length`` bytes starting at ``offset``, or the whole file by default."""
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        return self._file.read_at(
            self._file.size() - offset if length is None else length, offset
        )

    def __exit__(self, *_) -> None:
        if self._file is not None:
            self._file.close()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
