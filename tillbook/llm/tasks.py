"""Helpers for running NumPy code in Spark tasks on batches of a few megabytes of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.filesystem import qualify_path, write_bytes
from tillbook.llm.arrays import lengths_to_offsets, find_run_offsets
from tillbook.runtime import scratch_dir

# Intermediate arrays are about 20x the size of the text. A text is never split across slices.
SLICE_BYTES = 2 << 20
# Sending a batch to Python keeps several copies of it in memory, all outside the executor heap.
BATCH_BYTES = 6 << 20

Columns = Sequence

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library = WeakSet()
_worker_cache = {}


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    uri = qualify_path(spark, f"{scratch_dir(spark, 'library')}.zip")
    write_bytes(spark, uri, buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    _contexts_with_library.add(spark.sparkContext)


def _configure_arrow_session(spark: SparkSession) -> None:
    """Ship the library and cap the Arrow batch size, unless the session already sets a limit.

    The setting is not restored because Spark only reads it when an action runs. It does not affect
    results.
    """
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(BATCH_BYTES))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block completes.

    Otherwise they remain until garbage collection and accumulate on disk across steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def to_valid_utf8(column: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(starts // slice_bytes).tolist())
    )


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(column, field: pa.Field) -> pa.Array:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        is_arrow = isinstance(column, pa.Array)
        return column.cast(field.type) if is_arrow else pa.array(column, field.type)

    def make_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(to_arrow_array, columns, arrow_schema)), schema=arrow_schema
        )

    return make_batch


def _release_memory() -> None:
    """Return unused memory to the OS so idle workers do not stay at their peak usage."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def _get_or_init_task_function(
    start_task: Callable[[], Callable], reuse_key: str | None
) -> Callable:
    """Return the worker's cached task function. On a miss, clear the cache, then initialize it."""
    if reuse_key in _worker_cache:
        return _worker_cache[reuse_key]
    if _worker_cache:
        _worker_cache.clear()
        _release_memory()
    task_function = start_task()
    if reuse_key is not None:
        _worker_cache[reuse_key] = task_function
    return task_function


def _copy_function_name(function: Callable, wrapper: Callable) -> Callable:
    """Copy the wrapped function's name to ``wrapper`` so it appears in query plans."""
    wrapper.__name__ = getattr(function, "func", function).__name__
    return wrapper


def with_text_columns(
    rows: DataFrame,
    text_column: str,
    start_task: Callable[[], Callable[[pa.Array], Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    reuse_key: str | None = None,
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them from ``text_column``.

    ``start_task`` runs once per task and returns a function that maps texts to those columns.
    If ``reuse_key`` is set, each Python worker caches that function for later tasks with the same
    key, until a task with another key or no key evicts it. Only the text column is sent to Python.
    """
    _configure_arrow_session(rows.sparkSession)
    make_batch = _make_batch_builder(schema)
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def compute_text_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_function = _get_or_init_task_function(start_task, reuse_key)
        for texts in batches:
            for row_slice in _slice_by_bytes(texts, slice_bytes):
                yield make_batch(task_function(texts[row_slice])).to_struct_array()
        _release_memory()

    passthrough_columns = (
        name.replace("`", "``")
        for name in rows.columns
        if name.lower() not in output_schema.names
    )
    # The generator blocks predicate pushdown, so filtering on a new column does not rerun the UDF.
    computed_columns = inline(array(compute_text_columns(to_valid_utf8(text_column))))
    return rows.select(*(f"`{name}`" for name in passthrough_columns), computed_columns)


def map_slices(
    rows: DataFrame,
    sized_by: str,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches sliced to about ``slice_bytes`` of the ``sized_by`` column."""
    _configure_arrow_session(rows.sparkSession)
    make_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_by_bytes(batch[sized_by], slice_bytes)
        )
        yield from map(make_batch, function(slices))
        _release_memory()

    return rows.mapInArrow(_copy_function_name(function, process_partition), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` on each group. The caller is responsible for bounding group size."""
    ship_library(rows.sparkSession)
    make_batch = _make_batch_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_batches([make_batch(function(group))])
        if group.get_total_buffer_size() > SLICE_BYTES:
            _release_memory()
        return result

    return rows.groupBy(*keys).applyInArrow(
        _copy_function_name(function, process_group), schema
    )
