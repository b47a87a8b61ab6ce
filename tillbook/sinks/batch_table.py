"""A Parquet table updated in numbered, atomically committed batches."""

import uuid
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import filesystem
from tillbook.runtime import create_small_dataframe
from tillbook.sinks.commit_log import Commit, CommitLog

COMPACT_AFTER_BATCHES = 24
# Compaction includes an older run unless it exceeds this multiple of the bytes already selected.
TIER_RATIO = 2

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_APPEND = "append"
_SNAPSHOT = "snapshot"
_FOLDED = "folded"


class BatchTable:
    """A table stored in a directory as a base snapshot plus appended batches.

    Each write goes to a new subdirectory and is committed once Spark writes its ``_SUCCESS``
    marker. Files are never modified or deleted, so an interrupted write leaves the table unchanged
    and readers keep a consistent view. Writes are idempotent per batch ID, so replays are safe.
    Batch IDs must not decrease, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        compact_after: int = COMPACT_AFTER_BATCHES,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.compact_after = compact_after
        self._log = CommitLog(spark, path)

    def last_batch(self) -> int | None:
        """Return the latest batch ID, or None if nothing has been committed."""
        latest = self._log.newest()
        return latest and latest.batch_id

    def next_batch(self) -> int:
        """Return the ID to use for the next batch."""
        last_id = self.last_batch()
        return 0 if last_id is None else last_id + 1

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id < self.next_batch()

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(batch_id, _APPEND, df, self._log.newest())

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot, replacing all data up to and including this batch."""
        self._write(batch_id, _SNAPSHOT, df, None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        return self._scan(self._current(before))

    def read_parts(self) -> tuple[DataFrame, DataFrame]:
        """Read the latest snapshot or full compaction and, separately, all later rows."""
        commits = self._current()
        base_commits = [commit for commit in commits[:1] if commit.kind != _APPEND]
        return self._scan(base_commits), self._scan(commits[len(base_commits) :])

    def appended_after(self, batch_id: int) -> DataFrame:
        """Read the rows appended after ``batch_id``, even if they have since been compacted."""
        return self._scan(
            [c for c in self._commits_from(batch_id + 1) if c.kind == _APPEND]
        )

    def compact_if_due(
        self,
        sort_key: str,
        reduce_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact appended batches into one sorted run once there are ``compact_after`` of them.

        Compaction is size-tiered: older runs are included only while they are of similar size. The
        number of runs and the write amplification thus grow logarithmically with the table's age.
        """
        remaining = self._current()
        selected = []
        total_bytes = 0
        if sum(commit.kind == _APPEND for commit in remaining) < self.compact_after:
            return
        while remaining:
            commit_bytes = filesystem.size_in_bytes(
                self.spark, self._folder(remaining[-1])
            )
            if (
                remaining[-1].kind != _APPEND
                and commit_bytes > TIER_RATIO * total_bytes
            ):
                break
            selected.append(remaining.pop())
            total_bytes += commit_bytes
        sort_cols = [name for name in (self.partition_by, sort_key) if name]
        df = reduce_rows(self._scan(selected))
        df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        self._write(
            selected[0].batch_id, _FOLDED, df, remaining[-1] if remaining else None
        )

    def superseded(self) -> list[str]:
        """List the directories no longer needed by new readers or a replay of the latest batch.

        The table's owner is responsible for deleting them once existing readers have finished.
        """
        last_id = self.last_batch()
        required = set(self._current(before=last_id))
        older_commits = (
            commit for commit in self._log.history() if commit.batch_id < last_id
        )
        return sorted(
            self._folder(commit) for commit in older_commits if commit not in required
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _commits_from(self, batch_id: int) -> list[Commit]:
        return list(
            takewhile(lambda commit: commit.batch_id >= batch_id, self._log.history())
        )

    def _current(self, before: int | None = None) -> list[Commit]:
        commits = (
            c for c in self._log.history() if before is None or c.batch_id < before
        )
        return self._log.contents(next(commits, None))

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits)).to(self.schema)

    def _write(
        self, batch_id: int, kind: str, df: DataFrame, base: Commit | None
    ) -> None:
        if any(commit.kind == kind for commit in self._commits_from(batch_id)):
            return
        folder = f"batch={batch_id:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        self._log.begin(batch_id, kind, folder, base)
        writer = df.to(self.schema).write.option(_SUCCESS_MARKER_CONF, True)
        writer.parquet(f"{self.path}/{folder}", partitionBy=self.partition_by)
