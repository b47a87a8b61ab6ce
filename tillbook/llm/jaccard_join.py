"""An exact self-join of documents by the Jaccard similarity of their word shingles.

At threshold t, a match for a set of n shingles must contain at least ceil(t * n) of them. The
number it may be missing is the set's *slack*. None of the steps below produces false negatives.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that are known to have more unique shingles (found in no other set) than their slack.
3. Partition the remaining sets into blocks, each a shard of an inverted index. A set probes the
   blocks that share a shingle with its prefix, its slack + 1 rarest shingles.
4. In each block, run T-occurrence queries for its indexed sets and probe sets with DivideSkip.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import to_list_array, lengths_to_offsets, find_run_offsets
from tillbook.llm.clusters import FINDINGS_SCHEMA, LinkAccumulator, label_clusters
from tillbook.llm.divide_skip import InvertedIndex
from tillbook.llm.parcels import PACKED_RECORDS_SCHEMA, hash_to_bucket, pack, unpack
from tillbook.llm.tasks import (
    Columns,
    to_valid_utf8,
    map_groups,
    map_slices,
    with_text_columns,
)
from tillbook.llm.words import TokenizedTexts, hash_ngrams, mix64
from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up, salted_join
from tillbook.scaling.limits import shuffle_partitions

POSTINGS_PER_BUCKET = 500_000
# Minimum weight per set, so that a block's set count is bounded as well as its shingle count.
MIN_WEIGHT = 1000
# Sentinel owner ID for a shingle that occurs in multiple sets.
_SHARED_OWNER_ID = 0


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts(texts)
        width = self.shingle_words
        ngram_hashes = hash_ngrams(words.hashes, width)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < width:
                sets.append(hash_ngrams(words.hashes[start:end], max(end - start, 1)))
            else:
                shingles = np.sort(ngram_hashes[start : end - width + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        return sets

    def slack(self) -> Column:
        """Return how many of a set's ``n_shingles`` may be missing from a matching set."""
        max_distance = 1 - self.threshold
        return expr(
            f"n_shingles * {max_distance.numerator} DIV {max_distance.denominator}"
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased. A shorter text yields one shingle. Two documents are linked when
    their Jaccard similarity is greater than or equal to ``threshold``. ``component_id`` is the
    smallest ``doc_id`` in the connected component. Shingles are compared by their 64-bit hashes.

    Null or blank text has an empty set and no links. Each row is a separate document, so duplicate
    rows link to each other. A null ID is never used to label a component that has a non-null ID.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    ``block_shingles`` controls the index size per task and does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    similarity = _Similarity(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("row_key"))
    members = materialize(_with_fingerprints(texts, similarity), "shingled")
    distinct_sets = materialize(
        members.where("n_shingles > 0")
        .groupBy("fingerprint", "owner", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
        ),
        "distinct-sets",
    )
    candidates = materialize(
        _filter_candidates(texts, distinct_sets, similarity), "hopeful-sets"
    )
    sets = materialize(_with_shingles(texts, candidates, similarity), "shingle-sets")
    assignments = _assign_blocks(_build_prefixes(sets, similarity), block_shingles)
    search = partial(_search_block, threshold=similarity.threshold)
    links = map_groups(
        assignments.join(sets, "set_id"), ["block", "turn"], search, FINDINGS_SCHEMA
    )
    labelled = label_clusters(
        members.drop("owner", "row_key"), distinct_sets, links, "doc_id"
    )
    return labelled.select("doc_id", "n_shingles", "component_id", "n_links")


def _compute_owner_ids(sets: list[np.ndarray]) -> np.ndarray:
    """Hash each shingle set to a positive ID that identifies its contents."""
    return np.array(
        [xxhash.xxh3_64_intdigest(shingles) >> 1 or 1 for shingles in sets], np.int64
    )


def _with_fingerprints(texts: DataFrame, similarity: _Similarity) -> DataFrame:
    def compute_fingerprints(batch: pa.Array) -> Columns:
        sets = similarity.sets(batch)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]
        return fingerprints, _compute_owner_ids(sets), [len(hashes) for hashes in sets]

    schema = "fingerprint binary, owner long, n_shingles long"
    return with_text_columns(texts, "text", lambda: compute_fingerprints, schema).drop(
        "text"
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle with its owner ID, or ``_SHARED_OWNER_ID`` if it has several."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = find_run_offsets(shingles)[:-1]
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return shingles[starts], np.where(
        min_owner == max_owner, min_owner, _SHARED_OWNER_ID
    )


def _filter_candidates(
    texts: DataFrame, distinct_sets: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Drop sets that have too many unshared shingles to match any other set.

    A lower bound on the unshared count is enough, so only one hash range, about twice the slack
    fraction, is shuffled. Sets that this bound cannot rule out are passed on to the search.
    """
    fraction = min(1.0, 2 * float(1 - similarity.threshold) + 0.02)
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))
    n_postings = fraction * (
        distinct_sets.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    )
    buckets = max(
        shuffle_partitions(texts), math.ceil(n_postings / POSTINGS_PER_BUCKET)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = similarity.sets(batch["text"])
            in_range = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
            ]
            owners = np.repeat(
                _compute_owner_ids(sets), [len(hashes) for hashes in in_range]
            )
            shingles, owners = _resolve_shingle_owners(
                mix64(np.concatenate(in_range)), owners
            )
            # Collisions in the truncated hash make shingles look shared, which only prunes less.
            yield pack(
                hash_to_bucket(shingles, buckets),
                shingles & np.uint64(2**28 - 1),
                owners,
            )

    def count_unshared(packed_records: pa.Table) -> Columns:
        _, owners = _resolve_shingle_owners(*unpack(packed_records, 2))
        owners, counts = np.unique(
            owners[owners != _SHARED_OWNER_ID], return_counts=True
        )
        return pack(hash_to_bucket(mix64(owners), buckets), owners, counts)

    def sum_unshared(packed_records: pa.Table) -> Columns:
        owners, counts = unpack(packed_records, 2).astype(np.int64)
        owners, owner_indices = np.unique(owners, return_inverse=True)
        return owners, np.bincount(owner_indices, counts).astype(np.int64)

    postings = map_slices(
        texts.select(to_valid_utf8("text")),
        "text",
        emit_postings,
        PACKED_RECORDS_SCHEMA,
    )
    partial_counts = map_groups(
        postings, ["bucket"], count_unshared, PACKED_RECORDS_SCHEMA
    )
    unshared = map_groups(
        partial_counts, ["bucket"], sum_unshared, "owner long, unshared long"
    )
    within_slack = coalesce("unshared", lit(0)) <= similarity.slack()
    return distinct_sets.join(unshared, "owner", "left").where(within_slack)


def _with_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: _Similarity
) -> DataFrame:
    def build_shingles(batch: pa.Array) -> Columns:
        sets = similarity.sets(batch)
        offsets = lengths_to_offsets([len(hashes) for hashes in sets])
        return [to_list_array(np.concatenate(sets).view(np.int64), offsets)]

    metadata = candidates.select("row_key", "fingerprint", "n_shingles", "copies")
    distinct_texts = (
        look_up(texts.drop("doc_id"), metadata, ["row_key"]).drop("row_key").distinct()
    )
    sets = with_text_columns(
        distinct_texts, "text", lambda: build_shingles, "shingles array<long>"
    )
    return sets.drop("text").withColumn("set_id", monotonically_increasing_id())


def _build_prefixes(sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """Return the shared shingles among each set's slack + 1 rarest shingles.

    Matching sets always have at least one of these prefix shingles in common.
    """
    postings = sets.select("set_id", "n_shingles", explode("shingles").alias("shingle"))
    shared = materialize(
        postings.groupBy("shingle").count().where("count > 1"), "shared-shingles"
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    n_unshared = col("n_shingles") - F.size("shared")
    prefix_length = greatest(similarity.slack() + 1 - n_unshared, lit(0)).cast("int")
    return materialize(
        look_up(postings, shared, ["shingle"])
        .groupBy("set_id", "n_shingles")
        .agg(rarest_first.alias("shared"))
        .select(
            "set_id",
            greatest("n_shingles", lit(MIN_WEIGHT)).alias("weight"),
            explode(F.slice("shared", 1, prefix_length)).alias("shingle"),
        ),
        "prefixes",
    )


def _split_by_weight(df: DataFrame, key: str, target_weight: int) -> DataFrame:
    """Add a ``part`` column that hashes each key's sets into parts of about ``target_weight``."""
    part_counts = df.groupBy(key).agg(
        ceil(F.sum("weight") / target_weight).alias("parts")
    )
    skewed_keys = materialize(part_counts.where("parts > 1"), "heavy-groups")
    part = pmod(xxhash64(key, "set_id"), coalesce("parts", lit(1)))
    return look_up(df, skewed_keys, [key], "left").withColumn("part", part)


def _assign_blocks(prefixes: DataFrame, block_shingles: int) -> DataFrame:
    """Assign sets to ``block`` and ``turn`` groups, as indexed (``resident``) or probe sets.

    Sets are blocked by their anchor, the lowest set ID with which they share a prefix shingle. For
    a pair in different blocks, the set in the higher block probes the lower one. A block with many
    probes processes them in several batches, numbered by ``turn``.
    """
    anchors = materialize(
        prefixes.groupBy("shingle")
        .agg(F.min("set_id").alias("anchor"), count("*").alias("sets"))
        .where("sets > 1")
        .drop("sets"),
        "anchors",
    )
    anchored = look_up(prefixes, anchors, ["shingle"]).groupBy("set_id", "weight")
    anchored = materialize(
        anchored.agg(
            F.min("anchor").alias("anchor"), collect_list("shingle").alias("prefix")
        ),
        "anchored-sets",
    )
    set_blocks = _split_by_weight(anchored, "anchor", block_shingles)
    set_blocks = set_blocks.select(
        "set_id", "weight", "prefix", xxhash64("anchor", "part").alias("home")
    )
    queries = set_blocks.select(
        "set_id", "weight", "home", explode("prefix").alias("shingle")
    )
    shingle_blocks = queries.select("shingle", col("home").alias("block")).distinct()
    probes = salted_join(queries, shingle_blocks, ["shingle"]).where("block < home")
    probes = materialize(
        probes.select("block", "set_id", "weight").distinct(), "visits"
    )
    probe_sets = _split_by_weight(probes, "block", block_shingles).selectExpr(
        "block", "part + 1 AS turn", "set_id", "false AS resident"
    )
    indexed_sets = set_blocks.selectExpr("home AS block", "set_id", "true AS resident")
    replicas = indexed_sets.join(probe_sets.select("block", "turn").distinct(), "block")
    return probe_sets.unionByName(replicas).unionByName(
        indexed_sets.withColumn("turn", lit(0))
    )


def _search_block(seated: pa.Table, threshold: Fraction) -> Columns:
    """Match a block's indexed sets with each other if ``turn`` is 0, otherwise with probe sets."""
    seated = seated.sort_by([("resident", "descending"), ("n_shingles", "ascending")])
    sets = seated["shingles"].to_numpy()
    sizes = seated["n_shingles"].to_numpy()
    n_indexed = int(seated["resident"].to_numpy().sum())
    index = InvertedIndex(sets[:n_indexed])
    links = LinkAccumulator(seated)
    for query in range(n_indexed, len(seated)) or range(1, n_indexed):
        size = int(sizes[query])
        size_bounds = math.ceil(size * threshold), size // threshold + 1
        start, end = np.searchsorted(
            sizes[: min(query, n_indexed)], size_bounds
        ).tolist()
        if start == end:
            continue
        min_overlap = math.ceil(
            (size + int(sizes[start])) * threshold / (1 + threshold)
        )
        matches, overlaps = index.search(sets[query], range(start, end), min_overlap)
        union_sizes = size + sizes[matches] - overlaps
        matches = matches[
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ]
        links.add(matches, np.full_like(matches, query))
    return links.findings()
