"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of positional shingles. A document that contains the window
contains all of them, so the join prefix is a single shingle: the one that is rarest in the corpus.
A match determines the window's position in the document. Candidates are pruned if the window would
extend past either end of the document, and the rest are verified word by word.

The benchmark remains a DataFrame and can be any size. Only fixed-size bitmaps are broadcast, to
filter out non-matching shingles before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tillbook.llm.arrays import to_list_array, lengths_to_offsets, ranges
from tillbook.llm.tasks import Columns, to_valid_utf8, map_slices, with_text_columns
from tillbook.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts, hash_ngrams
from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up

SHINGLE_WORDS = 3
# 16 MB. A saturated bitmap sends more false positives to the join but never drops a true match.
BITMAP_BITS = 1 << 27

_MATCHES_SCHEMA = (
    "n_words long, "
    "matches array<struct<shingle: long, position: long, before: int, context: array<string>>>"
)


@dataclass(frozen=True)
class _ShingleFilter:
    """Bitmap membership filter for shingles, with few false positives and no false negatives."""

    bitmap: np.ndarray
    widths: list[int]

    @classmethod
    def broadcast(cls, shingles: DataFrame) -> Broadcast:
        bitmap_words = shingles.groupBy(
            expr(f"pmod(shingle, {BITMAP_BITS}) DIV 64").alias("word")
        ).agg(
            expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits"),
            expr("bit_or(shiftleft(1, width))").alias("widths"),
        )
        indices, values, width_masks = (
            column.to_numpy() for column in bitmap_words.toArrow().columns
        )
        bitmap = np.zeros(BITMAP_BITS // 64, "<i8")
        bitmap[indices] = values
        used_widths = [
            width
            for width in range(1, SHINGLE_WORDS + 1)
            if (width_masks >> width & 1).any()
        ]
        return shingles.sparkSession.sparkContext.broadcast(
            cls(bitmap.view(np.uint8), used_widths)
        )

    def passing(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start index, width and hash of each candidate shingle, sorted by start."""
        candidates = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            shingles = hash_ngrams(words.hashes, width).view(np.int64)
            bit_indices = shingles & (BITMAP_BITS - 1)
            starts = np.flatnonzero(
                self.bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
            )
            starts = starts[starts + width <= words.offsets[words.text_of(starts) + 1]]
            candidates.append(
                np.stack([starts, np.full_like(starts, width), shingles[starts]])
            )
        candidates = np.concatenate(candidates, axis=1)
        return candidates[:, np.argsort(candidates[0], kind="stable")]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` per row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or
    the whole item if it is shorter. ``spans`` are the word ranges covered by matching windows, from
    ``start`` (inclusive) to ``end`` (exclusive), and ``n_hit`` is their total length.
    ``item_ids`` holds the sorted, distinct IDs of the matching items.

    Null text has no words, and an item with no words matches nothing. A window shared by several
    items counts for each. An item with a null ID contributes hits but is omitted from ``item_ids``.
    Each row of ``docs`` is evaluated independently and without truncation, including duplicates and
    rows with null IDs. Other columns are ignored. An empty benchmark produces no hits, and empty
    ``docs`` produces no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    texts = docs.select("doc_id", "text")
    windows = materialize(_build_windows(benchmark, window_words), "benchmark-windows")
    prefixes = materialize(_select_rarest_shingles(windows, texts), "window-prefixes")
    scanned = materialize(_scan(texts, prefixes, window_words), "prefix-matches")

    matches = scanned.select("row", "n_words", inline("matches"))
    length = size("words")
    start = col("position") - col("place")
    span = struct(start.alias("start"), (start + length).alias("end")).alias("span")
    in_bounds = (start >= 0) & (length <= col("n_words") - start)
    candidate_words = F.slice("context", col("before") - col("place") + 1, length)
    # The size estimate for the broadcast decision counts about ten short words as one row.
    size_estimate = F.sum(ceil(octet_length(concat_ws(" ", "words")) / 100))
    occurrences = materialize(
        look_up(
            matches,
            prefixes,
            ["shingle"],
            size=prefixes.agg(size_estimate).first()[0] or 0,
        )
        .where(when(in_bounds, candidate_words == col("words")))
        .select("row", "window", span),
        "occurrences",
    )
    spans = occurrences.groupBy("row").agg(
        sort_array(collect_set("span")).alias("spans")
    )
    matched_windows = occurrences.select("row", "window").distinct()
    items = look_up(matched_windows, windows.select("window", "item_id"), ["window"])
    items = items.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    annotated_docs = scanned.join(_merge_spans(spans).join(items, "row"), "row", "left")
    return annotated_docs.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start), 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``window`` of each item, with its ordered ``words`` and ``shingles``."""

    def extract_windows(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
        n_windows = np.where(
            words.counts > 0, np.maximum(words.counts - window_words, 0) + 1, 0
        )
        window_starts = ranges(words.offsets[:-1], n_windows)
        lengths = np.repeat(np.minimum(words.counts, window_words), n_windows)
        n_shingles = np.maximum(lengths - SHINGLE_WORDS, 0) + 1
        shingle_starts = ranges(window_starts, n_shingles)
        widths = np.repeat(np.minimum(lengths, SHINGLE_WORDS), n_shingles)
        shingles = np.empty(len(shingle_starts), np.uint64)
        for width in np.unique(widths).tolist():
            shingles[widths == width] = hash_ngrams(words.hashes, width)[
                shingle_starts[widths == width]
            ]
        fields = [
            to_list_array(
                words.spelling(ranges(window_starts, lengths)),
                lengths_to_offsets(lengths),
            ),
            to_list_array(shingles.view(np.int64), lengths_to_offsets(n_shingles)),
        ]
        windows = pa.StructArray.from_arrays(fields, ["words", "shingles"])
        return [to_list_array(windows, lengths_to_offsets(n_windows))]

    schema = "windows array<struct<words: array<string>, shingles: array<long>>>"
    items = with_text_columns(
        benchmark.select("item_id", "text"), "text", lambda: extract_windows, schema
    )
    windows = items.select("item_id", inline("windows"))
    return windows.withColumn("window", unhex(md5(concat_ws(" ", "words"))))


def _select_rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct window's rarest ``shingle`` in ``texts`` and its offset (``place``)."""
    width = least(size("words"), lit(SHINGLE_WORDS)).alias("width")
    shingles = windows.select(
        "window", "words", width, posexplode("shingles").alias("place", "shingle")
    )
    shingle_filter = _ShingleFilter.broadcast(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            _, _, hashes = shingle_filter.value.passing(
                TokenizedTexts(batch["text"], ALPHANUMERIC_TRANSLATION)
            )
            yield np.unique(hashes, return_counts=True)

    texts = texts.select(to_valid_utf8("text"))
    counts = map_slices(texts, "text", count_shingles, "shingle long, count long")
    counts = materialize(
        counts.groupBy("shingle").agg(F.sum("count").alias("count")), "rarity"
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "shingle", "place")
    return (
        look_up(shingles, counts, ["shingle"], "left")
        .groupBy("window", "words", "width")
        .agg(F.min(sort_key).alias("rarest"))
        .select("window", "words", "width", "rarest.shingle", "rarest.place")
    )


def _scan(texts: DataFrame, prefixes: DataFrame, window_words: int) -> DataFrame:
    """Find each document's candidate prefix shingles, with the context needed to verify them."""
    shingle_filter = _ShingleFilter.broadcast(prefixes)

    def find_candidates(batch: pa.Array) -> Columns:
        words = TokenizedTexts(batch, ALPHANUMERIC_TRANSLATION)
        starts, widths, shingles = shingle_filter.value.passing(words)
        text_indices = words.text_of(starts)
        positions = starts - words.offsets[text_indices]
        context_radius = np.where(
            widths == SHINGLE_WORDS, window_words - SHINGLE_WORDS, 0
        )
        n_before = np.minimum(context_radius, positions)
        lengths = n_before + np.minimum(
            widths + context_radius, words.counts[text_indices] - positions
        )
        context = to_list_array(
            words.spelling(ranges(starts - n_before, lengths)),
            lengths_to_offsets(lengths),
        )
        matches = pa.StructArray.from_arrays(
            [shingles, positions, n_before.astype(np.int32), context],
            ["shingle", "position", "before", "context"],
        )
        return words.counts, to_list_array(
            matches, np.searchsorted(starts, words.offsets)
        )

    scanned = with_text_columns(texts, "text", lambda: find_candidates, _MATCHES_SCHEMA)
    return scanned.drop("text").withColumn("row", monotonically_increasing_id())


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` within each row."""
    covered_positions = array_distinct(
        flatten(
            transform("spans", lambda span: sequence(span["start"], span["end"] - 1))
        )
    )
    next_positions = transform("covered", lambda position: position + 1)
    starts = array_except("covered", next_positions).alias("start")
    ends = array_except(next_positions, "covered").alias("end")
    merged = arrays_zip(starts, ends).alias("spans")
    return spans.withColumn("covered", covered_positions).select("row", merged)
