"""Base class and shared helpers for streaming jobs.

Late data must never be dropped, so there are no watermarks and state never expires. State is kept
in Parquet tables because Spark's state store would cost a lookup per row, permanently fix the
partition count and send a hot key to a single task.

Spark's checkpoint records which files belong to each batch, and table writes are idempotent per
batch ID. Together they let a job restart without losing or duplicating rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.scaling.id_bitmaps import (
    deduplicate_with_counts,
    id_bitmaps,
    is_in_bitmap,
)
from tillbook.scaling.key_ranges import filter_by_keys
from tillbook.sinks.batch_table import COMPACT_AFTER_BATCHES, BatchTable
from tillbook.sources.text import with_file_names

FILES_PER_BATCH = 1000

QUARANTINE_SCHEMA = "source_file string, line string, reason string, copies long"


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files from a directory as ``line`` and ``source_file`` columns."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return with_file_names(reader.text(input_dir))


def stream_records(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream records from the files in a directory using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.format(file_format).load(input_dir)


def deduplicate_across_batches(
    seen_ids: BatchTable, batch_id: int, batch: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate a batch and drop rows whose ID appeared in an earlier batch.

    ``seen_ids`` stores the IDs as bitmaps, so the lookup reads one row per 64 IDs, and only for
    ranges near the IDs in the batch.
    """
    seen_ids.compact_if_due("block", _merge_bitmaps)
    seen_ids.append(
        batch_id, id_bitmaps(batch, id_column).sortWithinPartitions("block")
    )
    bitmaps = seen_ids.appended_after(batch_id - 1)
    previous_bitmaps = filter_by_keys(seen_ids.read(before=batch_id), bitmaps, "block")
    deduplicated = deduplicate_with_counts(batch, id_column, bitmaps).drop("copies")
    return deduplicated.join(
        previous_bitmaps, is_in_bitmap(id_column, "present"), "left_anti"
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    agg_exprs = (bit_or(name).alias(name) for name in ("present", "suspect"))
    return bitmaps.groupBy("block").agg(*agg_exprs)


def add_to_totals(
    totals: BatchTable, batch_id: int, increments: DataFrame, *keys: str
) -> None:
    """Add a batch's increments to the stored running totals, summing all non-key columns."""
    combined = totals.read(before=batch_id).unionByName(increments)
    agg_exprs = (
        F.sum(name).alias(name) for name in combined.columns if name not in keys
    )
    totals.replace(batch_id, combined.groupBy(*keys).agg(*agg_exprs))


class StreamJob(ABC):
    """Base class for micro-batch jobs that keep their tables and checkpoint in ``store_dir``."""

    compact_after = COMPACT_AFTER_BATCHES

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir

    def table(
        self, name: str, schema: StructType | str, partition_by: str | None = None
    ) -> BatchTable:
        """Return the named table under the job's ``store_dir``."""
        path = f"{self.store_dir}/{name}"
        return BatchTable(self.spark, path, schema, partition_by, self.compact_after)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def is_applied(self, batch_id: int) -> bool:
        """Return whether the batch's final write has been committed."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables. The same batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, polling at the interval ``every`` (e.g. ``"1 minute"``).

        Without an interval, process only the files that are already available.
        """
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self.transform(*streams).writeStream.foreachBatch(self._on_batch)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.store_dir}/checkpoint"
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available files, stop, and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.is_applied(batch_id):
            self.apply(batch, batch_id)
