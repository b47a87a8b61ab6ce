"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample passages. A text is assigned
the language whose dictionary compresses it best, and the prediction is rejected if the margin over
the second-best language is too small.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    xxhash64,
)

from tillbook.llm.tasks import Columns, to_valid_utf8, with_text_columns
from tillbook.llm.words import WHITESPACE_TRANSLATION, WHITE_SPACE
from tillbook.runtime import create_small_dataframe

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 500
PASSAGE_CHARS = 256
# Compress in chunks, or a long text would mostly reference itself instead of the dictionary.
CHUNK_BYTES = 4096
COMPRESSION_LEVEL = 5

# Zstandard leaves a block uncompressed unless it saves several bytes, so short texts would all tie.
# Appending this padding, which is in no dictionary, ensures that it always saves enough.
_PADDING = b" " + bytes(64)
_NON_LETTER_BYTES = bytes(
    b for b in range(128) if not chr(b).isalpha() and b not in WHITE_SPACE
)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase and strip ASCII digits and punctuation, which carry little language signal."""
    lowercased = pc.utf8_lower(texts).fill_null("").cast(pa.large_binary()).to_pylist()
    return [
        text.translate(WHITESPACE_TRANSLATION, _NON_LETTER_BYTES) for text in lowercased
    ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one compression dictionary per language, most frequent language first."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_documents: int = 500,
        dictionary_bytes: int = 1 << 16,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

        Each dictionary holds up to ``dictionary_bytes`` of passages drawn from any position in
        about ``sample_documents`` texts. Texts and passages are sampled by content hash, so the
        result is independent of row order. Passages are deduplicated within each language.
        """
        labelled = docs.select(col("lang").cast("string"), to_valid_utf8("text"))
        labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        labelled = labelled.withColumn("lot", xxhash64("text") / 2.0**64 + 0.5)
        lang_stats = labelled.groupBy("lang").agg(
            count("*").alias("rows"), F.min("lot")
        )
        lang_stats = lang_stats.orderBy(desc("rows"), "lang").take(MAX_LANGUAGES + 1)
        if len(lang_stats) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        if not lang_stats:
            return cls({})
        thresholds = [
            (lang, max(sample_documents / n_rows, min_hash))
            for lang, n_rows, min_hash in lang_stats
        ]
        thresholds = broadcast(
            create_small_dataframe(
                docs.sparkSession, thresholds, "lang string, bar double"
            )
        )
        passage = explode(regexp_extract_all("text", lit(f".{{1,{PASSAGE_CHARS}}}"), 0))
        # Passages shared across languages, such as licences, are not discriminative and rank last.
        n_languages = count("*").over(Window.partitionBy("passage"))
        sample_window = Window.partitionBy("lang").orderBy(
            "languages", xxhash64("passage")
        )
        passages = (
            labelled.join(thresholds, "lang")
            .where("lot <= bar")
            .select("lang", passage.alias("passage"))
            .distinct()
            .withColumns({"languages": n_languages, "bytes": octet_length("passage")})
            .withColumn("place", F.sum("bytes").over(sample_window) - col("bytes"))
            .where(col("place") < 2 * dictionary_bytes)
            .toArrow()
            .sort_by("place")
        )
        samples = {lang: [] for lang, _, _ in lang_stats}
        for lang, text in zip(
            passages["lang"].to_pylist(), _normalize_texts(passages["passage"])
        ):
            samples[lang].append(text)
        return cls(
            {
                lang: b" ".join(texts)[:dictionary_bytes]
                for lang, texts in samples.items()
            }
        )

    def predict(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``accepted`` to ``docs``, based only on ``text``.

        ``score`` is the margin: the relative reduction in compressed size from the second-best to
        the best language. Predictions below ``min_margin`` are not ``accepted``. Ties resolve to
        the more frequent language with a score of 0. If the model has only one language, the
        margin is measured against the uncompressed size.

        Text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is all
        text if the model has no languages. Texts are never truncated, rows are classified
        independently, existing columns with the same names are overwritten, and empty input yields
        empty output.
        """
        broadcast_dicts = docs.sparkSession.sparkContext.broadcast(self.dictionaries)
        schema = "lang_pred string, score double, accepted boolean"
        return with_text_columns(
            docs,
            "text",
            lambda: _make_classifier(broadcast_dicts.value, min_margin),
            schema,
        )


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=1 << 16,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _make_classifier(
    dictionaries: dict[str, bytes], min_margin: float
) -> Callable[[pa.Array], Columns]:
    languages = list(dictionaries)
    compressors = list(map(_make_compressor, dictionaries.values()))

    def classify_text(text: bytes, has_letter: bool | None) -> tuple[str, float, bool]:
        if not (has_letter and languages):
            return UNDETERMINED_LANGUAGE, 0.0, False
        text = b" " + text + _PADDING
        chunks = [
            text[start : start + CHUNK_BYTES]
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compress(chunk)) for chunk in chunks) for compress in compressors
        ]
        best_size, *other_sizes = sorted(sizes)
        margin = max(
            0.0, 1 - best_size / (other_sizes[0] if other_sizes else len(text))
        )
        return languages[sizes.index(best_size)], margin, margin >= min_margin

    def classify_batch(texts: pa.Array) -> Columns:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        return list(zip(*map(classify_text, _normalize_texts(texts), has_letter)))

    return classify_batch
