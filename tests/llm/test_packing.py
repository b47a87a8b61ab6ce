"""Tests that sequence packing preserves all tokens, with no overlaps and minimal padding."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, prose, token_ids, with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.packing import assemble_sequences, pack_documents, pack_sum_of_squares


def get_expected_pieces(rows: list[tuple], vocabulary, capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(
        rows, token_ids(vocabulary, [text for _, text in rows])
    ):
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def count_sequences(placements, capacity: int) -> int:
    """Validate (sequence, offset, length) placements and return the number of sequences."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths = np.random.default_rng(0).integers(1, 21, 300)
    gaps = {}
    for piece_index, (length, chosen) in enumerate(
        zip(lengths, pack_sum_of_squares(lengths, 20)[0])
    ):
        candidates = {seq_id: gap for seq_id, gap in gaps.items() if gap >= length} or {
            piece_index: 20
        }
        costs = {
            seq_id: sum_of_squares(gaps | {seq_id: gap - length})
            for seq_id, gap in candidates.items()
        }
        assert costs[chosen] == min(costs.values())
        gaps[chosen] = candidates[chosen] - length


@pytest.mark.parametrize("length", [1, 300, 512, 513, 1024])
def test_equal_length_pieces_use_minimum_number_of_sequences(length):
    lengths = np.full(900, length)
    placements = zip(*pack_sum_of_squares(lengths, 1024), lengths)
    assert count_sequences(placements, 1024) == math.ceil(900 / (1024 // length))


def test_edge_case_rows_are_packed_losslessly_across_groups(spark, byte_vocabulary):
    rows = [(1, None), (None, ""), *[(2, "twice")] * 2, (3, " a" * 63), (4, " a" * 64)]
    rows += [(5, prose(50_000, 0)), *((n, prose(n % 70, n)) for n in range(6, 600))]
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "length", "offset", "group"
    )
    packed = pack_documents(docs, byte_vocabulary, capacity=64, group_pieces=200)
    pieces = packed.collect()
    expected = get_expected_pieces(rows, byte_vocabulary, 64)
    assert_same_rows([piece[:5] for piece in pieces], expected)
    n_sequences = count_sequences(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
    )
    assert n_sequences <= 1.01 * sum(piece.length for piece in pieces) / 64

    expected_sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected_sequences[piece.sequence_id] += piece.ids
    assert (
        dict(collect_rows(assemble_sequences(packed).drop("offsets")))
        == expected_sequences
    )
    assert pack_documents(documents(spark, []), byte_vocabulary).isEmpty()


def test_sample_corpus_sequence_count_is_near_lower_bound(
    spark, sample_root, byte_vocabulary
):
    data_dir = str(sample_root / "sf0.01")
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in get_expected_pieces(rows, byte_vocabulary, 1024)
    ]
    pieces = queries.packed_sequences(spark, data_dir).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    n_sequences = count_sequences(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 1024
    )
    assert n_sequences <= 1.005 * sum(piece.length for piece in pieces) / 1024
