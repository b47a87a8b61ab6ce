"""Near-duplicate detection for embeddings using cross-polytope LSH and cosine verification.

Exact duplicates are collapsed first. Each distinct vector is indexed in one bucket per hash table
and also probes the next most likely buckets. Oversized buckets are split into tiles, which are
spread across tasks. Tile assignments initially carry only a 16-byte sketch; the full vector is
joined in only where there is a candidate match. A pair is counted only in the first table in which
it collides, so candidate pairs are never shuffled.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    lit,
    log2,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    binary_column,
    get_values_and_offsets,
    to_list_array,
    find_run_offsets,
)
from tillbook.llm.clusters import FINDINGS_SCHEMA, LinkAccumulator, label_clusters
from tillbook.llm.cross_polytope import (
    MIN_PADDED_WIDTH,
    SKETCH_BITS,
    CrossPolytopeTables,
    find_first_collision,
    min_sketch_similarity,
    padded_width,
)
from tillbook.llm.tasks import Columns, map_groups, ship_library
from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up
from tillbook.scaling.limits import shuffle_partitions

# Number of vector components to hash per batch and to compare per cell.
COMPONENTS_PER_STEP = 1 << 17
COMPONENTS_PER_CELL = 1 << 21
PAIRS_PER_STEP = 1 << 15

_ASSIGNMENTS_SCHEMA = (
    "tile long, table long, asks boolean, resides boolean, fingerprint binary"
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    probes: int = 3,
    tile_vectors: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Takes ``vec_id`` and ``embedding`` columns and returns ``vec_id``, ``n_links``,
    ``component_id`` and ``kept`` for each input row.

    Two vectors are linked only if their double-precision cosine similarity is at least
    ``threshold``. A pair exactly at the threshold is found with a probability of about ``recall``,
    more similar pairs with a higher probability, and exact duplicates always. ``component_id`` is
    the smallest id in the connected component, and ``kept`` flags the rows with that id.

    Vectors that are null, empty or all zeros, or that contain a null, NaN or infinity, are never
    linked, nor are vectors of different lengths. Duplicate rows are linked to each other, and a row
    with a null id is never kept. Other columns are ignored, and empty input gives empty output.
    ``tile_vectors`` limits how many vectors are compared at once and does not affect the result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 1 <= probes <= MIN_PADDED_WIDTH):
        raise ValueError(
            f"need 0 < threshold <= 1, 0 < recall < 1 and 1 <= probes <= {MIN_PADDED_WIDTH}"
        )
    fingerprinted_df = vectors.select(
        "vec_id", "embedding", _fingerprint(col("embedding"))
    )
    distinct_df = materialize(
        fingerprinted_df.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            first("embedding").alias("embedding"),
        ),
        "distinct-vectors",
    )
    # Safe to collect: there is only one row per power-of-two width.
    width = F.pow(
        2, ceil(log2(greatest(size("embedding"), lit(MIN_PADDED_WIDTH)) - 0.5))
    )
    counts = dict(distinct_df.groupBy(width.cast("long")).count().collect())
    families = {
        width: CrossPolytopeTables.sized_for(
            count, width, threshold, recall, probes, seed
        )
        for width, count in counts.items()
    }
    assignments = _assign_tiles(
        materialize(_compute_lsh_hashes(distinct_df, families), "hashed-vectors"),
        probes,
        tile_vectors,
    )
    n_assignments = sum(
        counts[width] * family.tables * probes for width, family in families.items()
    )
    prefilter = partial(
        _filter_cell_candidates, agreement=min_sketch_similarity(threshold)
    )
    assignments = map_groups(
        _assign_cells(assignments, n_assignments * SKETCH_BITS),
        ["cell"],
        prefilter,
        _ASSIGNMENTS_SCHEMA,
    )
    assignments = materialize(assignments, "promising-seats")
    assignments = _assign_cells(
        assignments, assignments.count() * max(families, default=0)
    ).join(distinct_df, "fingerprint")
    assignments = assignments.withColumn("dimensions", size("embedding")).drop(
        "first_id"
    )
    verify = partial(_verify_cell_candidates, families=families, threshold=threshold)
    findings = map_groups(assignments, ["cell", "dimensions"], verify, FINDINGS_SCHEMA)
    labelled_df = label_clusters(
        fingerprinted_df.drop("embedding"), distinct_df, findings, "vec_id"
    )
    return labelled_df.withColumn(
        "kept", expr("coalesce(vec_id = component_id, false)")
    )


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null unless it is finite and non-zero."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    hash_parts = (lpad(F.hex(xxhash64(lit(seed), vector)), 16, "0") for seed in (1, 2))
    return when(is_valid, unhex(concat(*hash_parts))).alias("fingerprint")


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a float64 matrix, along with its row norms.

    Each row is scaled by a power of two to avoid overflow without losing precision.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _compute_lsh_hashes(
    distinct_df: DataFrame, families: Mapping[int, CrossPolytopeTables]
) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in pc.unique(lengths).to_pylist():
                length_group = batch.filter(pc.equal(lengths, length))
                family = families[padded_width(length)]
                chunk_size = max(1, COMPONENTS_PER_STEP // family.width)
                for start in range(0, len(length_group), chunk_size):
                    chunk = length_group.slice(start, chunk_size)
                    matrix, norms = _to_scaled_matrix(chunk["embedding"])
                    unit_vectors = matrix / norms[:, None]
                    row_offsets = np.arange(len(chunk) + 1)
                    keys = family.keys(unit_vectors)
                    sketches = family.sketches(unit_vectors)
                    yield pa.record_batch(
                        {
                            "fingerprint": chunk["fingerprint"],
                            "sketch": binary_column(
                                sketches.ravel(), row_offsets * sketches[0].size
                            ),
                            "buckets": to_list_array(
                                keys.ravel(), row_offsets * keys[0].size
                            ),
                        }
                    )

    ship_library(distinct_df.sparkSession)
    schema = "fingerprint binary, sketch binary, buckets array<long>"
    return distinct_df.select("fingerprint", "embedding").mapInArrow(
        hash_vectors, schema
    )


def _assign_tiles(hashed_df: DataFrame, probes: int, tile_vectors: int) -> DataFrame:
    """Assign each vector to tiles as a query (``asks``), an indexed vector (``resides``), or both.

    An oversized bucket is split into a square grid of tiles. Each vector is a query in one row of
    the grid and is indexed in one column.
    """
    entries = hashed_df.select("*", posexplode("buckets").alias("slot", "bucket")).drop(
        "buckets"
    )
    grid_sizes = entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_vectors).alias("side")
    )
    oversized_buckets = materialize(grid_sizes.where("side > 1"), "crowded-buckets")
    entries = look_up(entries, oversized_buckets, ["bucket"], "left").fillna(
        {"side": 1}
    )
    salt = pmod(xxhash64("fingerprint"), col("side"))
    other_salt = col("other")
    is_primary = col("slot") % probes == 0
    query_flags = when(is_primary & (salt != other_salt), lit([True, False])).otherwise(
        lit([True])
    )
    tile_coords = when(col("asks"), array(salt, other_salt)).otherwise(
        array(other_salt, salt)
    )
    return (
        entries.withColumn("other", explode(sequence(lit(0), col("side") - 1)))
        .withColumn("asks", explode(query_flags))
        .select(
            xxhash64("bucket", tile_coords).alias("tile"),
            expr(f"slot DIV {probes:d}").alias("table"),
            "asks",
            (is_primary & (~col("asks") | (salt == other_salt))).alias("resides"),
            "fingerprint",
            "sketch",
        )
    )


def _assign_cells(seats: DataFrame, n_components: int) -> DataFrame:
    """Add a ``cell`` key that groups whole tiles, scaling the cell count with ``n_components``."""
    n_cells = max(
        shuffle_partitions(seats), math.ceil(n_components / COMPONENTS_PER_CELL)
    )
    return seats.withColumn("cell", pmod("tile", lit(n_cells)))


def _find_similar_pairs(
    seats: pa.Table,
    matrix: np.ndarray,
    norms: np.ndarray,
    ranks: np.ndarray,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield batches of (query, indexed) row indices for same-tile pairs that meet the threshold."""
    is_query = seats["asks"].to_numpy()
    is_indexed = seats["resides"].to_numpy()
    buffer, n_buffered = [], 0
    for start, end in pairwise(find_run_offsets(seats["tile"].to_numpy()).tolist()):
        if end - start == 1 or not is_indexed[start:end].any():
            continue
        queries, indexed = (
            start + mask[start:end].nonzero()[0] for mask in (is_query, is_indexed)
        )
        cosines = (
            matrix[queries]
            @ matrix[indexed].T
            / (norms[queries, None] * norms[indexed])
        )
        is_distinct = ranks[queries, None] != ranks[indexed]
        rows, columns = (is_distinct & (cosines >= threshold)).nonzero()
        if len(rows):
            buffer.append((queries[rows], indexed[columns]))
            n_buffered += len(rows)
        if n_buffered >= PAIRS_PER_STEP:
            yield np.concatenate(buffer, axis=1)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _sort_by_tile(seats: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the assignments sorted by tile and fingerprint, and each fingerprint's dense rank."""
    seats = seats.sort_by([("tile", "ascending"), ("fingerprint", "ascending")])
    return seats, pc.rank(seats["fingerprint"], tiebreaker="dense").to_numpy()


def _filter_cell_candidates(seats: pa.Table, agreement: float) -> Columns:
    """Keep the assignments whose sketch is similar to another vector's in the same tile."""
    seats, ranks = _sort_by_tile(seats)
    bits = np.unpackbits(get_values_and_offsets(seats["sketch"])[0]).reshape(
        -1, SKETCH_BITS
    )
    signs = bits.astype(np.float32) * 2 - 1
    norms = np.full(len(seats), math.sqrt(SKETCH_BITS))
    is_candidate = np.zeros(len(seats), bool)
    for pairs in _find_similar_pairs(seats, signs, norms, ranks, agreement):
        is_candidate[pairs] = True
    return seats.filter(is_candidate).drop_columns(["sketch", "cell"]).columns


def _verify_cell_candidates(
    seats: pa.Table, families: Mapping[int, CrossPolytopeTables], threshold: float
) -> Columns:
    seats, ranks = _sort_by_tile(seats)
    matrix, norms = _to_scaled_matrix(seats["embedding"])
    family = families[padded_width(matrix.shape[1])]
    tables = seats["table"].to_numpy()
    accumulator = LinkAccumulator(seats)
    for pairs in _find_similar_pairs(seats, matrix, norms, ranks, threshold):
        unique_rows, inverse = np.unique(pairs.ravel(), return_inverse=True)
        keys = family.keys(matrix[unique_rows] / norms[unique_rows, None])[
            inverse.reshape(2, -1)
        ]
        forward = find_first_collision(*keys)
        reverse = find_first_collision(*keys[::-1])
        queries, indexed = pairs
        is_canonical = (forward < reverse) | (forward == reverse) & (
            ranks[queries] < ranks[indexed]
        )
        is_first_collision = is_canonical & (forward == tables[queries])
        accumulator.add(queries[is_first_collision], indexed[is_first_collision])
    return accumulator.findings()
