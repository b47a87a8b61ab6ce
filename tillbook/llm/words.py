"""Split batches of texts into words and compute 64-bit hashes of words and n-grams."""

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm.arrays import (
    binary_column,
    get_values_and_offsets,
    lengths_to_offsets,
    ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer spans are hashed individually so that a single one cannot slow down the whole batch.
_LONG_SPAN_THRESHOLD = 64


def make_translation_table(separators: bytes, lower_case: bool = True) -> bytes:
    """Build a byte translation table mapping separators to spaces and, optionally, A-Z to a-z."""
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


WHITESPACE_TRANSLATION = make_translation_table(WHITE_SPACE)
ALPHANUMERIC_TRANSLATION = make_translation_table(NOT_ALPHANUMERIC)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    for multiplier, shift in zip(_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= values >> np.uint64(shift)
    return values


def hash_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of several uint64 columns. The result depends on column order."""
    hashes = mix64(columns[0] + _GOLDEN_GAMMA)
    for column in columns[1:]:
        hashes = mix64(hashes + column)
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to 8 bytes at each start as a uint64. ``data`` must end in 8 padding bytes."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span. ``data`` must end in 8 padding bytes."""
    hashes = mix64(
        read_uint64(data, starts, lengths) + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        remaining = lengths[pending] - offset
        chunks = read_uint64(data, starts[pending] + offset, remaining)
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` has words ``offsets[i]:offsets[i + 1]``.

    A null text has no words.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
    ):
        data, text_offsets = get_values_and_offsets(texts)
        padded = b" ".join([b"", *np.split(data, text_offsets[1:-1]), b" " * 8])
        self._data = np.frombuffer(padded.translate(translation_table), np.uint8)
        in_word = self._data != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2] + 1
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self._starts, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        return hash_spans(self._data, self._starts, self._lengths)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spelling(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        lengths = self._lengths[word_indices]
        word_bytes = self._data[ranges(self._starts[word_indices], lengths)]
        return binary_column(word_bytes, lengths_to_offsets(lengths)).cast(
            pa.string(), safe=False
        )
