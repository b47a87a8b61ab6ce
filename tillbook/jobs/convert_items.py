"""Convert the Avro export of order items to compressed Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sinks.files import PARQUET_CODECS, export
from tillbook.sources.avro import read_avro


def convert_items(
    spark: SparkSession, input_dir: str, output_dir: str, *, num_files: int | None = 1
) -> dict[str, DataFrame]:
    """Overwrite the ``gzip`` and ``snappy`` Parquet directories and return both outputs."""
    return export(read_avro(spark, input_dir), output_dir, PARQUET_CODECS, num_files)
