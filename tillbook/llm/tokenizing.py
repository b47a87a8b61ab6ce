"""Token ids from a ``tokenizers`` file, without encoding a frequent word again and again.

Most tokenizers never let a token reach from a word into the white space behind it. Their texts are
cut at those places, each distinct piece is encoded once, and the ids of short pieces are remembered
in a table of fixed size. The ids are exactly those that encoding the whole text gives.
"""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from tillbook.llm.arrays import (
    binary_column,
    get_values_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from tillbook.llm.tasks import Columns, with_text_columns
from tillbook.llm.words import read_uint64, hash_tuples

CACHE_SLOTS = 1 << 21
# A piece is remembered if it is shorter than this many bytes and has no more ids than this.
MEMO_BYTES, MEMO_IDS = 24, 10
PIECES_PER_CALL = 128
SLICE_BYTES = 3 << 20

_SEPARATOR = "\x1f"
# A tokenizer that encodes this differently in pieces is given whole texts.
_PROBE_TEXT = (
    "It's  a test:\n\n 12 345,\tcafé\u00a0 \u0301ΟΔΟΣ !\n?\r\n'll 's 中文 <a b>.\n  "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, the id that ends each document, and how many ids there are."""

    definition: str
    end_id: int
    size: int

    @classmethod
    def from_file(
        cls, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file from ``folder``, by default from ``TOKENIZER_DIR``."""
        definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), name
        ).read_text("utf-8")
        highest = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, highest + 1)

    @property
    def narrowest_type(self) -> str:
        """The smaller of the little-endian 16-bit and 32-bit types that holds every id."""
        return "<u2" if self.size <= 1 << 16 else "<u4"


def with_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_type: str = "<u4",
    memo_slots: int = CACHE_SLOTS,
) -> DataFrame:
    """``docs`` with ``ids``: those of ``text`` and then the end id, as binary of ``id_type``.

    No special tokens are added, and a null text is an empty one. ``memo_slots`` trades a worker's
    memory for speed and has no bearing on the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start_task() -> Callable[[pa.Array], Columns]:
        encoder = Encoder(shared.value, memo_slots)
        end_id = shared.value.end_id

        def encode(texts: pa.Array) -> Columns:
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids.astype(id_type, copy=False), offsets[1:], end_id)
            return [binary_column(ids, offsets + np.arange(len(offsets)))]

        return encode

    # A Python worker serves many tasks, and keeps its encoder for as long as they are of this kind.
    key = hashlib.sha256(f"{id_type} {memo_slots} {vocabulary!r}".encode()).hexdigest()
    return with_text_columns(docs, "text", start_task, "ids binary", SLICE_BYTES, key)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, each white space and then a word, and each text's first piece."""
    data, bounds = get_values_and_offsets(texts)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # White space beyond ASCII has one of these as its last byte but one. No cut falls behind it.
    unsure = np.flatnonzero(starts[2:-1] & (data[1:-1] >= 0x80))
    starts[2 + unsure[np.isin(data[unsure], (0x80, 0x81, 0x9A, 0xA0, 0xC2))]] = False
    starts[bounds] = True
    starts = np.flatnonzero(starts)
    return binary_column(data, starts), np.searchsorted(starts, bounds)


class Encoder:
    """Encodes batches of texts in one process."""

    def __init__(self, vocabulary: Vocabulary, memo_slots: int = CACHE_SLOTS):
        # A task has one core, so the library is not to start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._type = vocabulary.narrowest_type
        self._separating = self._load()
        self._separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._keys = np.zeros((memo_slots, MEMO_BYTES // 8), np.uint64)
        self._ids = np.zeros((memo_slots, MEMO_IDS), self._type)
        self._counts = np.zeros(memo_slots, np.uint8)
        whole = self._separating.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._can_cut = (
            self._encode_in_pieces(pa.array([_PROBE_TEXT]))[0].tolist() == whole
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    _plain = cached_property(_load)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets of each text among them."""
        if self._can_cut:
            return self._encode_in_pieces(texts)
        ids, counts = self._encode_each(texts.fill_null("").to_pylist())
        return ids, lengths_to_offsets(counts)

    def _encode_in_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, first_pieces = _pretokenize(texts)
        pieces = pieces.dictionary_encode()
        ids = self._recall_or_encode(pieces.dictionary).take(pieces.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[first_pieces].astype(
            np.int64
        )

    def _recall_or_encode(self, pieces: pa.Array) -> pa.Array:
        """The list of ids of each distinct piece. A slot holds its piece in full, not its hash."""
        data, offsets = get_values_and_offsets(pieces)
        data, lengths = np.pad(data, (0, MEMO_BYTES)), np.diff(offsets)
        parts = [
            read_uint64(data, offsets[:-1] + at, lengths - at)
            for at in range(0, MEMO_BYTES, 8)
        ]
        parts[-1] |= lengths.astype(np.uint64) << np.uint64(56)
        keys = np.stack(parts, axis=1)
        short = lengths < MEMO_BYTES
        slots = (hash_tuples(parts) % np.uint64(len(self._keys))).astype(np.int64)
        hit = short & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        known = np.flatnonzero(hit)
        new = np.flatnonzero(~hit)
        places = np.arange(MEMO_IDS)
        known_counts = self._counts[slots[known]]
        known_ids = self._ids.take(slots[known], axis=0)[places < known_counts[:, None]]
        new_ids, new_counts = self._encode_joined(pieces.take(new).cast(pa.string()))

        fitting = np.flatnonzero(short[new] & (new_counts <= MEMO_IDS))
        taken, firsts = np.unique(slots[new[fitting]], return_index=True)
        fitting = fitting[firsts]
        self._keys[taken], self._counts[taken] = keys[new[fitting]], new_counts[fitting]
        id_places = lengths_to_offsets(new_counts)[fitting, None] + places
        self._ids[taken] = np.pad(new_ids, (0, MEMO_IDS))[id_places]

        counts = np.concatenate([known_counts, new_counts])
        lists = to_list_array(
            np.concatenate([known_ids, new_ids]), lengths_to_offsets(counts)
        )
        return lists.take(np.where(hit, hit.cumsum(), len(known) + (~hit).cumsum()) - 1)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many pieces per call, which costs half as much, parted by a token of their own."""
        pieces = pieces.to_numpy(zero_copy_only=False).tolist()
        joined = (
            _SEPARATOR.join([*pieces[at : at + PIECES_PER_CALL], ""])
            for at in range(0, len(pieces), PIECES_PER_CALL)
        )
        encoded = (_encode_text(self._separating, text) for text in joined)
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        ends = np.flatnonzero(ids == self._separating.token_to_id(_SEPARATOR))
        if len(ends) != len(pieces):
            return self._encode_each(pieces)
        return np.delete(ids, ends).astype(self._type), np.diff(ends, prepend=-1) - 1

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [_encode_text(self._plain, text) for text in texts]
        counts = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), self._type), counts


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
