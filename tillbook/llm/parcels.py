"""Compact serialization of small integer records for shuffles.

A corpus has roughly one n-gram per six bytes, so one row per n-gram would make the shuffle many
times larger than the corpus. Instead, the records a task sends to the same bucket are packed into
a single row as base-128 varints.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    binary_column,
    get_values_and_offsets,
    lengths_to_offsets,
    find_run_offsets,
)

PACKED_RECORDS_SCHEMA = "bucket long, parcel binary"


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``buckets`` equal-width ranges."""
    scaled = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return scaled.astype(np.min_scalar_type(buckets))


def pack(bucket_ids: np.ndarray, *fields: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Encode one non-negative array per field into the columns of ``PACKED_RECORDS_SCHEMA``."""
    order = np.argsort(bucket_ids, kind="stable")
    records = np.empty((len(order), len(fields)), np.uint64)
    for index, field in enumerate(fields):
        records[:, index] = field[order]
    data, offsets = _encode_varints(records.ravel())
    run_offsets = find_run_offsets(bucket_ids[order])
    return bucket_ids[order[run_offsets[:-1]]], binary_column(
        data, offsets[run_offsets * len(fields)]
    )


def unpack(packed_records: pa.Table, n_fields: int) -> np.ndarray:
    """Decode packed records into one uint64 array per field."""
    return (
        _decode_varints(get_values_and_offsets(packed_records["parcel"])[0])
        .reshape(-1, n_fields)
        .T
    )


def group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each bucket with a table of its packed records. Input must be sorted by bucket."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            find_run_offsets(batch["bucket"].to_numpy()).tolist()
        )
    )
    for bucket, bucket_batches in groupby(runs, lambda run: run["bucket"][0].as_py()):
        yield bucket, pa.Table.from_batches(list(bucket_batches))


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= np.uint64(1 << bits)
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        continuing = np.flatnonzero(values > 0x7F)
        values = values[continuing] >> np.uint64(7)
        positions = positions[continuing] + 1
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.uint64)
    # Decode each varint backwards. Index -1 wraps to the last byte, which also terminates a varint.
    positions -= 1
    pending = np.flatnonzero(data[positions] >= 0x80)
    positions = positions[pending]
    while len(pending):
        values[pending] = values[pending] << np.uint64(7) | data[positions] & 0x7F
        continuing = np.flatnonzero(data[positions - 1] >= 0x80)
        pending = pending[continuing]
        positions = positions[continuing] - 1
    return values
