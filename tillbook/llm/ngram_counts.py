"""Count all n-grams in a corpus and compute the statistics needed for Kneser-Ney smoothing.

Each order takes one shuffle. Counts are pre-aggregated and partitioned by the hash of the whole
n-gram, so frequent words cause no skew. Words are counted and assigned IDs first, followed by the
n-grams from highest to lowest order.

Lower-order n-grams need the number of distinct words that precede and follow them. This equals the
raw count if every higher-order n-gram containing them occurs once, and most do. Only repeated
n-grams therefore emit corrections for the next lower order.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, octet_length

from tillbook.filesystem import qualify_path
from tillbook.llm.arrays import sum_by_key
from tillbook.llm.hash_arrays import ShardedHashTable, ShardLayout, ShardWriter
from tillbook.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    hash_to_bucket,
    group_by_bucket,
    pack,
    unpack,
)
from tillbook.llm.shared_files import mounted_path
from tillbook.llm.tasks import Columns, to_valid_utf8, map_slices, releasing_shuffles
from tillbook.llm.words import TokenizedTexts, hash_tuples
from tillbook.runtime import materialize, scratch_dir
from tillbook.scaling.limits import shuffle_partitions

# The ID of the start-of-text padding token, and the hash of the end-of-text token.
BEGIN_ID, _END_HASH = 0, 0
# Each n-gram stores its adjusted count and four context statistics: the sum of its continuations'
# adjusted counts, and the number of continuations with an adjusted count of 1, 2 and 3+.
_NUM_STATISTICS = 5

# Approximate amount of source text per aggregation step, both before and after the shuffle.
STEP_TEXT_BYTES = 3 << 20
BYTES_PER_TOKEN = 7


@dataclass(frozen=True)
class CountTable:
    """A stored count table, with its total count and its counts of counts for 1, 2, 3, 4 and 5+."""

    folder: str
    # None if the folder is not mounted, in which case each executor has a copy from SparkFiles.
    path: str | None
    layout: ShardLayout
    filled: tuple[int, ...] = ()
    total: int = 0
    counts_of_counts: tuple[int, ...] = (0,) * 5

    def open(self) -> ShardedHashTable:
        """Memory-map the table within a task."""
        path = self.path or SparkFiles.get(self.folder.rpartition("/")[2])
        return ShardedHashTable(path, self.layout, self.filled)


class _BucketAggregate(NamedTuple):
    """A bucket's sorted keys, value columns (count first) and packed records for a later stage."""

    keys: np.ndarray
    columns: Sequence[np.ndarray]
    handed_down: Sequence[Columns]


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts, including end tokens, and the offsets of each text."""
    words = TokenizedTexts(texts)
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(words.hashes, words.offsets[1:], _END_HASH), offsets


def build_ngrams(ids: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one array of IDs per n-gram position."""
    columns = [ids.astype(np.uint64)]
    while len(columns) < length:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][offsets[:-1]] = BEGIN_ID
    return columns


def count_ngrams(
    docs: DataFrame, order: int, shard_text_bytes: int
) -> tuple[CountTable, list[CountTable]]:
    """Build the table of word counts and IDs, and the n-gram tables for orders 1 to ``order``."""
    texts = docs.select(to_valid_utf8("text"))
    n_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 1
    )
    shards = max(shuffle_partitions(docs), math.ceil(n_bytes / shard_text_bytes))
    buckets = shards * math.ceil(n_bytes / shards / STEP_TEXT_BYTES)
    make_layout = partial(ShardLayout, shards, n_bytes // BYTES_PER_TOKEN)

    def map_texts(mapper: Callable, **kwargs) -> DataFrame:
        mapper = partial(mapper, buckets=buckets, **kwargs)
        return map_slices(texts, "text", mapper, PACKED_RECORDS_SCHEMA, STEP_TEXT_BYTES)

    reduce_words = partial(_reduce_word_counts, buckets=buckets)
    words, unigrams = _write_count_table(
        map_texts(_emit_word_counts),
        reduce_words,
        make_layout(2, whole_hashes=True),
        buckets,
    )
    tables, corrections = [], unigrams.limit(0)
    for length in range(order, 0, -1):
        counts = (
            unigrams
            if length == 1
            else map_texts(_emit_ngram_counts, words=words, length=length)
        )
        packed_records = counts.withColumn("corrects", lit(False)).unionByName(
            corrections.withColumn("corrects", lit(True))
        )
        reduce_ngrams = partial(
            _reduce_ngram_counts,
            buckets=buckets,
            length=length,
            longest=length == order,
        )
        n_columns = 1 if length == order else _NUM_STATISTICS
        table, corrections = _write_count_table(
            packed_records, reduce_ngrams, make_layout(n_columns), buckets
        )
        tables.insert(0, table)
    return words, tables


def _write_count_table(
    parcels: DataFrame,
    reduce_bucket: Callable[[pa.Table], _BucketAggregate],
    layout: ShardLayout,
    buckets: int,
) -> tuple[CountTable, DataFrame]:
    """Aggregate packed records into a stored table and return it with records for a later stage."""
    spark = parcels.sparkSession
    buckets_per_shard = buckets // layout.shards
    folder = qualify_path(spark, scratch_dir(spark, "language-model"))
    table = CountTable(folder, mounted_path(folder), layout)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, groups in groupby(
            group_by_bucket(batches), lambda item: item[0] // buckets_per_shard
        ):
            writer, stats = ShardWriter(layout), []
            for _, group in groups:
                aggregate = reduce_bucket(group)
                writer.add(aggregate.keys, aggregate.columns)
                counts = aggregate.columns[0].astype(np.int64)
                stats.append(
                    [counts.sum(), *np.bincount(counts.clip(0, 5), minlength=6)[1:]]
                )
                for bucket_ids, payloads in aggregate.handed_down:
                    yield bucket_ids, payloads, pa.nulls(len(bucket_ids)), pa.nulls(
                        len(bucket_ids)
                    )
            writer.write(folder, shard)
            yield [None], [None], [shard], [np.sum(stats, axis=0)]

    sharded = parcels.repartition(expr(f"bucket DIV {buckets_per_shard:d}"))
    schema = f"{PACKED_RECORDS_SCHEMA}, shard long, figures array<long>"
    results = map_slices(
        sharded.sortWithinPartitions("bucket"), "parcel", write_shards, schema
    )
    with releasing_shuffles(spark):
        results = materialize(results, "handed-down", compression="zstd")
    # This collects only one summary row per shard.
    if (
        summaries := results.where("shard IS NOT NULL")
        .select("shard", "figures")
        .collect()
    ):
        shard_ids, stats = zip(*summaries)
        total, *counts_of_counts = map(sum, zip(*stats))
        table = replace(
            table,
            filled=shard_ids,
            total=total,
            counts_of_counts=tuple(counts_of_counts),
        )
        if table.path is None:
            spark.sparkContext.addFile(folder, recursive=True)
    return table, results.where("shard IS NULL").select("bucket", "parcel")


def _emit_word_counts(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[Columns]:
    for batch in batches:
        hashes, counts = np.unique(hash_tokens(batch["text"])[0], return_counts=True)
        yield pack(hash_to_bucket(hashes, buckets), hashes, counts)


def _reduce_word_counts(parcels: pa.Table, buckets: int) -> _BucketAggregate:
    """Sum word counts and assign IDs. Frequent words get low IDs, which pack into fewer bytes."""
    hashes, counts = unpack(parcels, 2)
    unique_idx, counts = sum_by_key(hashes, counts.astype(np.int64))
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    ids = (ranks * buckets + parcels["bucket"][0].as_py() + 1).astype(np.uint64)
    # Each text has one start and one end, so the padding token reuses the end token's count.
    end_counts = counts[hashes[unique_idx] == _END_HASH]
    padded_ids = np.pad(ids, (0, len(end_counts)), constant_values=BEGIN_ID)
    unigrams = _pack_ngram_counts(
        [padded_ids], [np.append(counts, end_counts)], buckets
    )
    return _BucketAggregate(hashes[unique_idx], [counts, ids], [unigrams])


def _emit_ngram_counts(
    batches: Iterator[pa.RecordBatch], buckets: int, words: CountTable, length: int
) -> Iterator[Columns]:
    """Yield packed n-gram counts, with one all-padding n-gram per text as its initial context."""
    vocabulary = words.open()
    for batch in batches:
        hashes, offsets = hash_tokens(batch["text"])
        ngrams = build_ngrams(vocabulary.get(hashes)[1], offsets, length)
        ngrams = [
            np.pad(ids, (0, len(batch)), constant_values=BEGIN_ID) for ids in ngrams
        ]
        yield _pack_ngram_counts(ngrams, [np.ones(len(ngrams[0]), np.uint32)], buckets)


def _pack_ngram_counts(
    ngrams: Sequence[np.ndarray], values: Sequence[np.ndarray], buckets: int
) -> Columns:
    """Sum ``values`` for each distinct n-gram and pack the results by bucket."""
    keys = hash_tuples(ngrams)
    unique_idx, *sums = sum_by_key(keys, *values)
    return pack(
        hash_to_bucket(keys[unique_idx], buckets),
        *(ids[unique_idx] for ids in ngrams),
        *sums,
    )


def _reduce_ngram_counts(
    parcels: pa.Table, buckets: int, length: int, longest: bool
) -> _BucketAggregate:
    *ngrams, counts = unpack(parcels.filter(pc.invert(parcels["corrects"])), length + 1)
    keys = hash_tuples(ngrams)
    unique_idx, counts = sum_by_key(keys, counts)
    keys = keys[unique_idx]
    is_padding = ngrams[-1][unique_idx] == BEGIN_ID
    columns = [counts.copy()]
    if not longest:
        deltas = unpack(parcels.filter(parcels["corrects"]), length + _NUM_STATISTICS)
        delta_keys = hash_tuples(deltas[:length])
        delta_idx, *sums = sum_by_key(delta_keys, *deltas[length:])
        columns = np.zeros((_NUM_STATISTICS, len(keys)), np.uint64)
        columns[:, np.searchsorted(keys, delta_keys[delta_idx])] = sums
        columns[:3] = counts - columns[:3]
    columns[0][is_padding] = 0
    repeated_idx = np.flatnonzero((counts > 1) & ~is_padding)
    ngrams = [ids[unique_idx[repeated_idx]] for ids in ngrams]
    corrections = _compute_lower_order_corrections(
        ngrams, counts[repeated_idx], columns[0][repeated_idx], buckets
    )
    return _BucketAggregate(keys, columns, corrections)


def _compute_lower_order_corrections(
    ngrams: list[np.ndarray],
    counts: np.ndarray,
    adjusted_counts: np.ndarray,
    buckets: int,
) -> list[Columns]:
    """Compute the corrections that repeated n-grams contribute to the next lower order.

    Corrections are subtracted from the first three statistics and added to the other two.
    """
    if len(ngrams) == 1:
        return []
    zeros = np.zeros_like(counts)
    # No word precedes the start of a text, so a suffix there keeps its raw count.
    repeats = np.where(ngrams[1] == BEGIN_ID, zeros, counts - 1)
    n1, n2, n3_plus = (
        (np.minimum(adjusted_counts, 3) == k).astype(np.uint64) for k in (1, 2, 3)
    )
    return [
        _pack_ngram_counts(ngrams[1:], [repeats, zeros, zeros, zeros, zeros], buckets),
        _pack_ngram_counts(
            ngrams[:-1],
            [zeros, counts - adjusted_counts, counts - n1, n2, n3_plus],
            buckets,
        ),
    ]
