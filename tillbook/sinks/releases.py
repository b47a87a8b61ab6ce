"""Atomic publishing of multiple tables as a single release."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillbook import filesystem
from tillbook.sinks.commit_log import CommitLog


class ValidationError(ValueError):
    """Raised when a job's output fails validation and is not published."""


class Releases:
    """Versioned job output with one subdirectory per run. The latest completed run is current.

    The directory's owner is responsible for deleting old releases once their readers have finished.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._log = CommitLog(spark, path)

    def current(self) -> str:
        """Return the path of the latest published release."""
        if (latest := self._log.newest()) is None:
            raise FileNotFoundError(f"nothing has been published in {self._path}")
        return f"{self._path}/{latest.folder}"

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the path for a new release, and publish it if the block exits without an error."""
        latest = self._log.newest()
        release_id = latest.batch_id + 1 if latest else 0
        folder = f"release-{release_id:06d}-{uuid.uuid4().hex[:12]}"
        self._log.begin(release_id, "release", folder, None)
        yield f"{self._path}/{folder}"
        filesystem.write_bytes(self._spark, f"{self._path}/{folder}/_SUCCESS", b"")
