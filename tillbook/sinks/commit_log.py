"""A table's commit log, which can be read without listing its full history."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillbook import filesystem


class Commit(NamedTuple):
    """A logged write. ``previous`` is the prior commit; ``base`` is the one it adds rows to."""

    number: int
    batch_id: int
    kind: str
    folder: str
    previous: int | None
    base: int | None


class CommitLog:
    """Sequentially numbered entries in ``_log``, each pointing to one of the table's directories.

    An entry is written ahead of its data and is committed once its directory contains ``_SUCCESS``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._length = 0
        self._entries: dict[int, Commit] = {}

    def begin(self, batch_id: int, kind: str, folder: str, base: Commit | None) -> None:
        """Record a pending write in the log."""
        parent_numbers = (commit and commit.number for commit in (self.newest(), base))
        commit = Commit(self._count_entries(), batch_id, kind, folder, *parent_numbers)
        entry = json.dumps(commit._asdict()).encode()
        filesystem.write_bytes(self._spark, self._file(commit.number), entry)

    def newest(self) -> Commit | None:
        """Return the latest completed commit, or None if there is none."""
        if not (count := self._count_entries()):
            return None
        last_entry = self._entry(count - 1)
        is_committed = filesystem.exists(
            self._spark, f"{self._path}/{last_entry.folder}/_SUCCESS"
        )
        return last_entry if is_committed else self._entry(last_entry.previous)

    def history(self) -> Iterator[Commit]:
        """Lazily yield completed commits, newest first."""
        commit = self.newest()
        while commit:
            yield commit
            commit = self._entry(commit.previous)

    def contents(self, commit: Commit | None) -> list[Commit]:
        """Return the commits that make up the table as of ``commit``, oldest first."""
        commits = []
        while commit:
            commits.append(commit)
            commit = self._entry(commit.base)
        return commits[::-1]

    def _file(self, number: int) -> str:
        return f"{self._path}/_log/{number:010d}.json"

    def _entry(self, number: int | None) -> Commit | None:
        if number is not None and number not in self._entries:
            fields = json.loads(filesystem.read_bytes(self._spark, self._file(number)))
            self._entries[number] = Commit(**fields)
        return self._entries.get(number)

    def _count_entries(self) -> int:
        """Count entries by exponential then binary search, starting from the last known length."""

        def is_missing(number: int) -> bool:
            return not filesystem.exists(self._spark, self._file(number))

        step = 1
        while not is_missing(self._length + step - 1):
            self._length, step = self._length + step, 2 * step
        search_range = range(self._length, self._length + step - 1)
        self._length += bisect_left(search_range, True, key=is_missing)
        return self._length
