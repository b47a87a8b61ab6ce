"""Load each order text file exactly once into a table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions.dates import year_month_of
from tillbook.scaling.joins import look_up
from tillbook.scaling.ordered import sorted_slices
from tillbook.sinks.batch_table import BatchTable
from tillbook.sources.text import (
    ORDER_LAYOUT,
    list_source_files,
    parse_lines,
    read_lines,
)

FILES_PER_LOAD = 100

# Reserved partition values that cannot collide with a month.
REJECTED_PARTITION = "rejected"
MANIFEST_PARTITION = "receipts"

_SCHEMA = (
    "order_id long, order_date string, order_customer_id long, order_status string, "
    "source_file string, line string, reason string, order_month string"
)


class OrderArchive:
    """Storage for parsed orders, quarantined lines and the manifest of loaded files.

    All three are partitions of one table, and each batch of files is a single write. A file's
    lines and its manifest entry are therefore committed atomically, so an interrupted load is safe
    to retry. Files are identified by name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = BatchTable(spark, path, _SCHEMA, partition_by="order_month")

    def orders(self) -> DataFrame:
        """Return the valid lines as typed rows. Filtering on ``order_month`` prunes partitions."""
        df = self.table.read().where(
            ~col("order_month").isin(REJECTED_PARTITION, MANIFEST_PARTITION)
        )
        return df.select(*ORDER_LAYOUT.names, "source_file", "order_month")

    def quarantine(self) -> DataFrame:
        """Return the raw invalid lines with their source file and rejection reason."""
        df = self.table.read().where(col("order_month") == REJECTED_PARTITION)
        return df.select("source_file", "line", "reason")

    def loaded_files(self) -> DataFrame:
        """Return the ``source_file`` names loaded so far."""
        return (
            self.table.read()
            .where(col("order_month") == MANIFEST_PARTITION)
            .select("source_file")
        )

    def line_counts(self) -> DataFrame:
        """Count stored lines by file and month, with quarantined lines under ``rejected``."""
        df = self.table.read().where(col("order_month") != MANIFEST_PARTITION)
        return df.groupBy("source_file", "order_month").agg(
            count("*").alias("line_count")
        )

    def load_folder(self, input_dir: str, files_per_batch: int = FILES_PER_LOAD) -> int:
        """Load new text files from a directory and return the number of files loaded.

        The directory is listed once, so files that arrive later are picked up by the next load.
        """
        lines = read_lines(self.spark, input_dir)
        return self.load(lines, list_source_files(lines), files_per_batch)

    def load(
        self,
        lines: DataFrame,
        source_files: DataFrame,
        files_per_batch: int = FILES_PER_LOAD,
    ) -> int:
        """Load the ``lines`` of each new file in ``source_files`` and return the new file count.

        Each batch is a contiguous range of sorted file names, so its bounds prune the scan.
        """
        file_names = source_files.select("source_file").distinct()
        new_files = file_names.join(self.loaded_files(), "source_file", "left_anti")
        files = sorted_slices(new_files, ["source_file"], files_per_batch)
        file_col = col("source_file")
        batches = (
            files.groupBy("_slice")
            .agg(F.min(file_col), F.max(file_col), count("*"))
            .collect()
        )
        for slice_id, first_file, last_file, num_files in sorted(batches):
            batch_files = files.where(col("_slice") == slice_id).select(file_col)
            pruned_lines = lines.where(file_col.between(first_file, last_file))
            batch_lines = look_up(
                pruned_lines, batch_files, ["source_file"], "left_semi", size=num_files
            )
            self._load_batch(batch_lines, batch_files)
        return sum(num_files for *_, num_files in batches)

    def _load_batch(self, lines: DataFrame, files: DataFrame) -> None:
        is_valid = col("reason").isNull()
        month = when(is_valid, year_month_of(col("order_date"))).otherwise(
            REJECTED_PARTITION
        )
        parsed_lines = parse_lines(lines, ORDER_LAYOUT).select(
            *(when(is_valid, col(name)).alias(name) for name in ORDER_LAYOUT.names),
            "source_file",
            when(~is_valid, col("line")).alias("line"),
            "reason",
            month.alias("order_month"),
        )
        manifest_entries = files.withColumn("order_month", lit(MANIFEST_PARTITION))
        batch = parsed_lines.unionByName(manifest_entries, allowMissingColumns=True)
        # Rebalance to write each small month as one file and split skewed months across tasks.
        self.table.append(
            self.table.next_batch(), batch.hint("rebalance", "order_month")
        )
