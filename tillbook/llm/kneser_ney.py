"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

The formulas follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998), with no sampling or pruning. Counts are stored in sorted hash arrays that workers
memory-map, so scoring needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.llm.arrays import row_sums
from tillbook.llm.ngram_counts import (
    BEGIN_ID,
    CountTable,
    count_ngrams,
    build_ngrams,
    hash_tokens,
)
from tillbook.llm.tasks import Columns, with_text_columns
from tillbook.llm.words import hash_tuples

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with adjusted counts of 1 to 4."""
    freqs = dict(zip((1, 2, 3, 4), counts_of_counts))
    if not all(freqs.values()):
        return FALLBACK_DISCOUNTS
    ratio = freqs[1] / (freqs[1] + 2 * freqs[2])
    discounts = tuple(k - (k + 1) * ratio * freqs[k + 1] / freqs[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNeyModel:
    """A stored vocabulary table and n-gram count tables, from lowest to highest order."""

    words: CountTable
    ngrams: list[CountTable]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, shard_text_bytes: int = 128 << 20
    ) -> "KneserNeyModel":
        """Count n-grams of up to ``order`` tokens in ``text``, including duplicate rows.

        Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. Null
        text is treated as empty. Each table has at least one file per ``shard_text_bytes`` of text.
        Tables are written under ``spark.checkpoint.dir``. If that is not a mounted directory,
        Spark distributes a copy for each executor to memory-map.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        return cls(*count_ngrams(docs, order, shard_text_bytes))

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.words.total

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` to ``docs``.

        ``score`` is the log10 probability of ``text``. ``base_score`` is a unigram baseline with
        add-one smoothing. All out-of-vocabulary words map to a single extra token, so a model
        trained on an empty corpus scores every text as 0. Null or empty text consists of only the
        end token. Texts are never truncated, rows are scored independently, existing columns with
        the same names are overwritten, and empty input yields empty output.
        """
        schema = "n_tokens long, n_known long, base_score double, score double"
        scored = with_text_columns(docs, "text", lambda: _Scorer(self), schema)
        return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


class _Scorer:
    """Scores batches of texts in one task."""

    def __init__(self, model: KneserNeyModel):
        self._words = model.words.open()
        self._tables = [table.open() for table in model.ngrams]
        self._discounts = [
            np.array([0, *estimate_discounts(table.counts_of_counts)])
            for table in model.ngrams
        ]
        self._tokens = model.train_tokens
        self._outcomes = sum(model.words.counts_of_counts) + 1
        n1, n2, *n3_plus = model.ngrams[0].counts_of_counts
        self._empty_context = np.array([model.ngrams[0].total, n1, n2, sum(n3_plus)])[
            :, None
        ]

    def __call__(self, texts: pa.Array) -> Columns:
        hashes, offsets = hash_tokens(texts)
        counts, ids = self._words.get(hashes)
        base_log_probs = np.log10((counts + 1) / (self._tokens + self._outcomes))
        ngrams = build_ngrams(np.where(counts > 0, ids, -1), offsets, len(self._tables))
        return (
            np.diff(offsets),
            row_sums(counts > 0, offsets, np.int64),
            row_sums(base_log_probs, offsets),
            row_sums(np.log10(self._probabilities(ngrams, offsets)), offsets),
        )

    def _probabilities(
        self, ngrams: list[np.ndarray], offsets: np.ndarray
    ) -> np.ndarray:
        """Interpolate token probabilities from the uniform distribution up to the highest order.

        An unseen context falls back to the lower-order probability.
        """
        probs, context = np.full(offsets[-1], 1 / self._outcomes), self._empty_context
        for length, (table, discounts) in enumerate(
            zip(self._tables, self._discounts), 1
        ):
            # Also look up the start-of-text padding, at index 0.
            padded = [
                np.pad(ids, (1, 0), constant_values=BEGIN_ID)
                for ids in ngrams[-length:]
            ]
            stats = table.get(hash_tuples(padded))
            discounted = stats[0, 1:] - discounts.take(stats[0, 1:], mode="clip")
            backoff_mass = sum(
                discount * n for discount, n in zip(discounts[1:], context[1:])
            )
            np.divide(
                discounted + backoff_mass * probs,
                context[0],
                out=probs,
                where=context[0] > 0,
            )
            # The n-gram ending at one token is the context of the (n+1)-gram ending at the next.
            context = stats[1:, :-1]
            context[:, offsets[:-1]] = stats[1:, :1]
        return probs
