"""Pack documents into fixed-length training sequences with sum-of-squares bin packing.

Follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Let N(g) be the
number of open sequences with a gap (remaining capacity) of g tokens. Each piece is placed so as to
minimize the sum of N(g) squared, which keeps gaps of every size available for later pieces.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillbook.llm.tasks import Columns, map_groups
from tillbook.llm.tokenizing import Vocabulary, with_token_ids
from tillbook.runtime import materialize

ID_BYTES = 4
# 24 MB per worker. Packing runs last, when earlier steps have already filled the executor heaps.
CACHE_SLOTS = 1 << 19


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    group_pieces: int = 10_000,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per ``piece`` of each ``doc_id``, with its ``sequence_id``, ``offset`` in the
    sequence, ``start`` in the document, ``length`` and ``ids``. Each ``text`` is encoded as its
    token ids followed by the EOS id, as little-endian 32-bit integers. Only documents longer than
    ``capacity`` are split, and all but their first piece are full-length. A full-length piece forms
    its own sequence. Shorter pieces are hash-partitioned into groups of about ``group_pieces``,
    which are packed in parallel. Pieces within a sequence are contiguous from offset 0.

    Null or empty text encodes to just the EOS id. Every row is packed, including duplicates and
    rows with a null id, and nothing is truncated. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    if capacity < 1 or group_pieces < 1:
        raise ValueError("capacity and group_pieces must be at least 1")
    tokens = with_token_ids(
        docs.select("doc_id", "text"), vocabulary, memo_slots=CACHE_SLOTS
    )
    pieces = _split_into_pieces(tokens, capacity).withColumn(
        "sequence_id", monotonically_increasing_id()
    )
    pieces = materialize(pieces, "pieces", compression="zstd")
    full_pieces = pieces.where(col("length") == capacity).withColumn(
        "offset", lit(0).cast("long")
    )
    short_pieces = pieces.where(col("length") < capacity)
    n_groups = max(1, math.ceil(short_pieces.count() / group_pieces))
    short_pieces = short_pieces.withColumn(
        "group", pmod(xxhash64("sequence_id"), lit(n_groups))
    )
    pack = partial(_pack_group, capacity=capacity)
    return full_pieces.unionByName(
        map_groups(short_pieces, ["group"], pack, full_pieces.schema.toDDL())
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces to bins in input order and return each piece's bin id and offset.

    A bin is one sequence, identified by the index of its first piece. Ties go to the smallest gap.
    The online algorithm sometimes opens a bin just to make its gap available. That only wastes
    space when all pieces are known up front, so a bin is opened only if no existing one fits.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap = defaultdict(list)
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece_index, length in enumerate(lengths.tolist()):
        # Placing the piece in a gap of length + i leaves a residual gap of i.
        residual_gaps = np.flatnonzero(gap_counts[length:])
        if len(residual_gaps):
            cost_increase = np.where(
                residual_gaps > 0, 2 * gap_counts[residual_gaps] + 1, 0
            )
            cost_decrease = 2 * gap_counts[residual_gaps + length] - 1
            gap = int(residual_gaps[np.argmin(cost_increase - cost_decrease)]) + length
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, bin_id = capacity, piece_index
        if new_gap := gap - length:
            bins_by_gap[new_gap].append(bin_id)
            gap_counts[new_gap] += 1
        bin_ids[piece_index], offsets[piece_index] = bin_id, capacity - gap
    return bin_ids, offsets


def _split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    n_tokens = (octet_length("ids") / ID_BYTES).cast("int")
    ends = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))

    def build_piece(ids: Column, end: Column) -> Column:
        start = greatest(end - capacity, lit(0))
        return struct(
            start.cast("long").alias("start"),
            (end - start).cast("long").alias("length"),
            substring(ids, start * ID_BYTES + 1, (end - start) * ID_BYTES).alias("ids"),
        )

    # Bind ids once in the outer lambda to avoid copying them out of the row for every piece.
    pieces = transform(
        array("ids"), lambda ids: transform(ends, lambda end: build_piece(ids, end))
    )
    exploded = tokens.select("doc_id", posexplode(pieces[0]).alias("piece", "cut"))
    return exploded.select("doc_id", "piece", "cut.*")


def _pack_group(pieces: pa.Table, capacity: int) -> Columns:
    """Pack pieces by descending length. Each sequence reuses its first piece's ``sequence_id``."""
    pieces = pieces.sort_by([("length", "descending"), ("sequence_id", "ascending")])
    bin_ids, offsets = pack_sum_of_squares(pieces["length"].to_numpy(), capacity)
    passthrough_columns = pieces.drop_columns(["sequence_id", "group"]).columns
    return *passthrough_columns, pieces["sequence_id"].take(bin_ids), offsets
