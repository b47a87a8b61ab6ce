"""Store a corpus as binary files of token ids, in document order.

Token ids are replaced by their corpus frequency rank, so the most frequent take a single byte, and
the ranks are encoded with :mod:`stream_vbyte`. Each document is padded to a control byte boundary
and can be decoded independently. A store is a directory containing:

- ``vocabulary.u32``: the token id for each rank.
- ``shard-*.svb``: ``MAGIC`` and the document count, one ``INDEX_ENTRY_DTYPE`` record per document,
  the control stream, and the data stream. File names sort in document order, and integers are
  little-endian.
- ``manifest``: a Parquet table listing each ``shard`` and its ``start`` offset, written last.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, monotonically_increasing_id

from tillbook.filesystem import exists, qualify_path
from tillbook.llm import stream_vbyte
from tillbook.llm.arrays import (
    binary_column,
    get_values_and_offsets,
    lengths_to_offsets,
    row_sums,
    find_run_offsets,
)
from tillbook.llm.shared_files import read_file, write_file
from tillbook.llm.stream_vbyte import DATA_BYTES, GROUP
from tillbook.llm.tasks import Columns, map_slices
from tillbook.llm.tokenizing import Vocabulary, with_token_ids
from tillbook.runtime import materialize
from tillbook.scaling.limits import shuffle_partitions
from tillbook.scaling.ordered import OrderedRows, preceding_sum

MAGIC = b"TOKSVB01"
HEADER = struct.Struct("<8sQ")
INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
# Encode and decode in chunks small enough to stay in the CPU cache.
CHUNK_BYTES = 1 << 18
SHARDS_PER_TASK = 8


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shard_bytes: int = 32 << 20
) -> None:
    """Tokenize ``text`` and write the ids in ``doc_id`` order, in shards of about ``shard_bytes``.

    Null or empty text encodes to just the EOS id, and a document is never split across shards.
    Every row is stored, including duplicates. Rows with a null ``doc_id`` sort first, and ties are
    broken by a checksum of the token ids. Other columns are ignored. Empty input produces an empty
    store. ``folder`` must be shared by all executors and must not already exist.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    folder = qualify_path(spark, folder)
    id_type = vocabulary.narrowest_type
    tokens = with_token_ids(
        docs.select(col("doc_id").cast("long"), "text"), vocabulary, id_type
    )
    # A unique row id lets range partitioning split large groups of duplicate rows, avoiding skew.
    tokens = tokens.select(
        "doc_id",
        crc32("ids").alias("checksum"),
        monotonically_increasing_id().alias("row"),
        "ids",
    )
    tokens = materialize(tokens, "token-ids", compression="zstd")
    ids_by_rank = _ids_by_frequency(tokens, id_type, vocabulary.size)
    write_file(f"{folder}/vocabulary.u32", ids_by_rank)

    sort_keys = ["doc_id", "checksum", "row"]
    encoded_docs = _encode_token_ranks(
        tokens, id_type, np.argsort(ids_by_rank).astype("<u4")
    )
    sorted_docs = (
        encoded_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*sort_keys[1:])
    )
    write_partition = partial(_write_shards, folder=folder, shard_bytes=shard_bytes)
    shards = map_slices(
        sorted_docs,
        "data",
        write_partition,
        "shard string, n_tokens long",
        shard_bytes // 16 + 1,
    )
    shards = OrderedRows.overall(materialize(shards, "shards"), ["shard"])
    manifest = shards.with_columns(start=preceding_sum(col("n_tokens"))).to_frame()
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token offset within the corpus. ``ids`` holds little-endian 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        ids_by_rank = np.frombuffer(read_file(f"{folder}/vocabulary.u32"), "<u4")
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{folder}/{shard['shard']}", shard["start"], ids_by_rank
                )

    manifest = spark.read.schema("shard string, start long").parquet(
        f"{folder}/manifest"
    )
    n_shards = manifest.count()
    n_partitions = max(
        1, min(n_shards, shuffle_partitions(manifest)), n_shards // SHARDS_PER_TASK
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_slices(manifest.repartition(n_partitions), "shard", read_shards, schema)


def _ids_by_frequency(tokens: DataFrame, id_type: str, size: int) -> np.ndarray:
    """Return all token ids sorted by descending frequency, breaking ties by ascending id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(
                get_values_and_offsets(batch["ids"], id_type)[0], minlength=size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_slices(
        tokens.select("ids"), "ids", count_ids, "id long, count long"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return np.argsort(-counts, kind="stable").astype("<u4")


def _non_padding_mask(n_tokens: np.ndarray) -> np.ndarray:
    """Return a mask over the padded documents that is True for tokens and False for padding."""
    run_lengths = np.stack([n_tokens, -n_tokens % GROUP], axis=1).ravel()
    return np.repeat(np.tile([True, False], len(n_tokens)), run_lengths)


def _stream_offsets(
    n_tokens: np.ndarray, control: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's byte offsets in the control and data streams."""
    control_offsets = lengths_to_offsets(-(-n_tokens // GROUP))
    data_lengths = row_sums(
        DATA_BYTES[control[: control_offsets[-1]]], control_offsets, np.int64
    )
    return control_offsets, lengths_to_offsets(data_lengths)


def _encode_token_ranks(
    tokens: DataFrame, id_type: str, ranks_by_id: np.ndarray
) -> DataFrame:
    def encode_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids, offsets = get_values_and_offsets(batch["ids"], id_type)
            n_tokens = np.diff(offsets)
            is_token = _non_padding_mask(n_tokens)
            ranks = np.zeros(len(is_token), "<u4")
            ranks[is_token] = ranks_by_id.take(ids)
            streams = stream_vbyte.encode(ranks)
            stream_columns = map(
                binary_column, streams, _stream_offsets(n_tokens, streams[0])
            )
            yield batch["doc_id"], batch["checksum"], batch[
                "row"
            ], n_tokens, *stream_columns

    schema = "doc_id long, checksum long, row long, n_tokens long, control binary, data binary"
    return map_slices(tokens, "ids", encode_ranks, schema, CHUNK_BYTES)


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, shard_bytes: int
) -> Iterator[Columns]:
    """Write a partition's shards idempotently: retries put the same documents in the same files."""
    total_bytes = 0

    def assign_shard(batch: pa.RecordBatch) -> int:
        nonlocal total_bytes
        total_bytes += batch.nbytes
        return (total_bytes - batch.nbytes) // shard_bytes

    for shard_index, shard_batches in groupby(batches, assign_shard):
        docs = pa.Table.from_batches(list(shard_batches))
        entries = np.empty(len(docs), INDEX_ENTRY_DTYPE)
        entries["doc_id"] = docs["doc_id"].fill_null(0)
        entries["has_id"] = docs["doc_id"].is_valid()
        entries["n_tokens"] = docs["n_tokens"]
        streams = (
            get_values_and_offsets(chunk)[0]
            for column in ("control", "data")
            for chunk in docs[column].chunks
        )
        filename = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:08d}.svb"
        write_file(
            f"{folder}/{filename}",
            HEADER.pack(MAGIC, len(docs)),
            entries.tobytes(),
            *streams,
        )
        yield [filename], [int(entries["n_tokens"].sum())]


def _read_shard(
    uri: str, shard_start: int, ids_by_rank: np.ndarray
) -> Iterator[Columns]:
    content = read_file(uri)
    magic, n_docs = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError(f"{uri} is not a token shard")
    entries = np.frombuffer(content, INDEX_ENTRY_DTYPE, n_docs, HEADER.size)
    streams = np.frombuffer(content, np.uint8, offset=HEADER.size + entries.nbytes)
    n_tokens = entries["n_tokens"].astype(np.int64)
    control_offsets, data_offsets = _stream_offsets(n_tokens, streams)
    control, data = np.split(streams, control_offsets[-1:])
    if len(data) != data_offsets[-1]:
        raise ValueError(
            f"{uri} has {len(data)} data bytes instead of {data_offsets[-1]}"
        )
    doc_starts = shard_start + lengths_to_offsets(n_tokens)
    for start, end in pairwise(find_run_offsets(data_offsets[:-1] // CHUNK_BYTES)):
        doc_slice = slice(start, end)
        ranks = stream_vbyte.decode(
            control[control_offsets[start] : control_offsets[end]],
            data[data_offsets[start] : data_offsets[end]],
        )
        ids = ids_by_rank.take(ranks[_non_padding_mask(n_tokens[doc_slice])])
        doc_ids = pa.array(
            entries["doc_id"][doc_slice].copy(), mask=~entries["has_id"][doc_slice]
        )
        yield doc_ids, doc_starts[doc_slice], n_tokens[doc_slice], binary_column(
            ids, lengths_to_offsets(n_tokens[doc_slice])
        )
