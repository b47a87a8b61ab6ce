"""A lookup table from 64-bit hashes to short integer rows, stored as sorted, memory-mapped arrays.

Each shard is an uncompressed Arrow file covering one hash range. Workers memory-map the files and
search them in place, so all tasks on a machine share one copy in the page cache.

An entry takes about five bytes. The leading bits of the sorted hashes rarely change, so a directory
stores them once per *slot* of about thirty entries, and each entry stores the next 32 bits. The
false positive rate is about one in a hundred million; tables that need a lower rate can store full
hashes. Most entries share a few common value rows, which are dictionary-encoded in one byte.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import to_list_array, lengths_to_offsets, find_run_offsets
from tillbook.llm.parcels import hash_to_bucket
from tillbook.llm.shared_files import write_file
from tillbook.llm.words import hash_tuples

ENTRIES_PER_SLOT = 32
# Sentinel code for entries whose row is not in the dictionary of common rows.
_RARE_ROW_CODE = 255


@dataclass(frozen=True)
class ShardLayout:
    """Defines how a table's hashes are partitioned into shards and slots."""

    shards: int
    expected_entries: int
    n_columns: int
    whole_hashes: bool = False

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot and the hash bits stored in its entry."""
        bits = min(max((self.expected_entries // ENTRIES_PER_SLOT).bit_length(), 1), 32)
        hashes = (
            keys
            if self.whole_hashes
            else (keys >> np.uint64(32 - bits)).astype(np.uint32)
        )
        return (keys >> np.uint64(64 - bits)).view(np.int64), hashes


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:08d}.arrow"


def _most_frequent_rows(rows: np.ndarray) -> np.ndarray:
    """Return the most frequent rows, sorted by hash."""
    _, first_indices, counts = np.unique(
        hash_tuples(rows), return_index=True, return_counts=True
    )
    return rows[
        :, first_indices[np.sort(np.argsort(-counts, kind="stable")[:_RARE_ROW_CODE])]
    ]


class ShardWriter:
    """Buffers the encoded entries of one shard and writes them to a file."""

    def __init__(self, layout: ShardLayout):
        self._layout = layout
        self._common = None
        self._parts = []

    def add(self, keys: np.ndarray, columns: Sequence[np.ndarray]) -> None:
        """Append a non-empty batch of entries.

        Keys must be ascending and greater than all previous keys. Values must be non-negative.
        """
        rows = np.asarray(columns, np.uint64)
        if self._common is None:
            self._common = _most_frequent_rows(rows)
        codes = np.searchsorted(hash_tuples(self._common), hash_tuples(rows)).astype(
            np.uint8
        )
        is_rare = (self._common.take(codes, axis=1, mode="clip") != rows).any(axis=0)
        codes[is_rare] = _RARE_ROW_CODE
        slots, hashes = self._layout.split(keys)
        offsets = find_run_offsets(slots)
        self._parts.append(
            (hashes, codes, rows[:, is_rare].T, slots[offsets[:-1]], np.diff(offsets))
        )

    def write(self, folder: str, shard_id: int) -> None:
        """Write the shard. This is idempotent: a retried task writes the same file."""
        hashes, codes, rare_rows, slots, sizes = map(np.concatenate, zip(*self._parts))
        rows = np.concatenate([self._common.T, rare_rows]).ravel()
        arrays = {
            "first_slot": slots[:1],
            "directory": lengths_to_offsets(
                np.bincount(slots - slots[0], sizes)
            ).astype(np.uint32),
            "hashes": hashes,
            "codes": codes,
            "rare_entries": np.flatnonzero(codes == _RARE_ROW_CODE).astype(np.uint32),
            "rows": rows.astype(np.min_scalar_type(rows.max())),
        }
        batch = pa.record_batch(
            {name: to_list_array(x, [0, len(x)]) for name, x in arrays.items()}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        write_file(f"{folder}/{_shard_name(shard_id)}", sink.getvalue())


class _Shard:
    def __init__(self, path: Path, n_columns: int):
        with pa.memory_map(str(path)) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        arrays = [column.values.to_numpy() for column in batch.columns]
        (
            self._first_slot,
            self._directory,
            self._hashes,
            self._codes,
            self._rare,
            rows,
        ) = arrays
        self._rows = rows.reshape(-1, n_columns)

    def find(
        self, slots: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each slot and return the indices of the matched keys and their rows."""
        slots = slots - self._first_slot
        entry, end = self._directory.take([slots, slots + 1], mode="clip").astype(int)
        for power in reversed(range(int((end - entry).max()).bit_length())):
            probe = entry + (1 << power)
            can_advance = (probe < end) & (
                self._hashes.take(probe, mode="clip") <= hashes
            )
            entry += can_advance * (1 << power)
        found = np.flatnonzero(
            (entry < end) & (self._hashes.take(entry, mode="clip") == hashes)
        )
        row_indices = self._codes.take(entry[found]).astype(int)
        rare_indices = np.flatnonzero(row_indices == _RARE_ROW_CODE)
        rare_offsets = np.searchsorted(
            self._rare, entry[found[rare_indices]].astype(np.uint32)
        )
        row_indices[rare_indices] = len(self._rows) - len(self._rare) + rare_offsets
        return found, self._rows.take(row_indices, axis=0)


class ShardedHashTable:
    """Reads a stored table from ``folder``, which must be a locally accessible path.

    Only the shards listed in ``filled`` have a file, so a missing file raises an error instead of
    being treated as an empty shard.
    """

    def __init__(self, folder: str, layout: ShardLayout, filled: Sequence[int]):
        self._layout = layout
        self._shards = {
            n: _Shard(Path(folder, _shard_name(n)), layout.n_columns) for n in filled
        }

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up ``keys`` and return one array of values per column, with 0 for missing keys."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        shard_ids = hash_to_bucket(unique_keys, self._layout.shards)
        slots, hashes = self._layout.split(unique_keys)
        values = np.zeros((len(unique_keys), self._layout.n_columns), np.int64)
        for start, end in pairwise(find_run_offsets(shard_ids).tolist()):
            if shard := self._shards.get(shard_ids[start]):
                found, rows = shard.find(slots[start:end], hashes[start:end])
                values[start + found] = rows
        return values.take(inverse, axis=0).T
