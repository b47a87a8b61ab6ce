"""A fastText-style quality classifier based on averaged subword embeddings.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Word and character
n-grams are hashed into an embedding table, each document is represented by its mean embedding, and
a softmax layer outputs class probabilities. Both are trained with stochastic gradient descent.
Each n-gram type has equal weight in the mean so that character features do not dominate words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, octet_length, xxhash64

from tillbook.llm.arrays import lengths_to_offsets, row_sums
from tillbook.llm.tasks import Columns, to_valid_utf8, with_text_columns
from tillbook.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    hash_tuples,
    make_translation_table,
)
from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up

BUCKET_BITS = 16
CHAR_NGRAM_SIZES = (2, 3, 4)
NUM_FEATURE_TYPES = 2 + len(CHAR_NGRAM_SIZES)
# Small samples are trained for extra epochs to reach at least this many SGD steps.
MIN_TRAINING_STEPS = 4000
# Learning rate multiplier for the softmax layer. Each step updates the whole layer but only a few
# embeddings, so the layer uses a lower rate.
OUTPUT_LEARNING_RATE = 0.01
# Small slices keep the per-character arrays in the CPU cache.
SLICE_BYTES = 1 << 18
EXAMPLES_PER_SLICE = 64

_CASED_WORDS = make_translation_table(WHITE_SPACE, lower_case=False)
# Knuth's 32-bit multiplicative hash constant. The hash is taken from the high bits.
_HASH_MULTIPLIER = np.uint32(2654435761)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed feature ids and per-text offsets for each n-gram type."""
    words = TokenizedTexts(texts, _CASED_WORDS)
    previous_hashes = np.roll(words.hashes, 1)
    previous_hashes[words.offsets[:-1][words.counts > 0]] = 0
    # All repeated-word bigrams share one feature, so repetition need not be learned per word.
    bigram_hashes = np.where(
        previous_hashes == words.hashes, 0, hash_tuples([previous_hashes, words.hashes])
    )
    for hashes in words.hashes, bigram_hashes:
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), words.offsets

    padding = " " * (max(CHAR_NGRAM_SIZES) - 1)
    padded = [padding + text if text else "" for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(("".join(padded) + padding).encode("utf-32-le"), "<u4")
    hashes = np.ones(offsets[-1], np.uint32)
    for length in range(1, max(CHAR_NGRAM_SIZES) + 1):
        hashes += code_points[length - 1 : length - 1 + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        if length in CHAR_NGRAM_SIZES:
            yield hashes >> np.uint32(32 - BUCKET_BITS), offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier with one embedding per hash bucket and a softmax output layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_documents: int = 5000,
        sample_bytes: int = 16 << 20,
        embedding_dim: int = 8,
        epochs: int = 5,
        learning_rate: float = 0.5,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on ``text`` in ``docs`` and ``label`` (0 or 1) in ``labels``, joined on ``doc_id``.

        SGD runs on at most ``sample_documents`` labelled documents, sampled by a hash of their id.
        Sampling stops once the text reaches ``sample_bytes``. Rows with a null id or an invalid
        label are dropped, rows are deduplicated, and conflicting labels are averaged. With no
        labelled documents, every text scores 0.5.
        """
        sample = (
            _sample_training_examples(docs, labels, sample_documents, sample_bytes)
            .toArrow()
            .sort_by("lot")
        )
        targets = sample["label"].to_numpy()
        bags = list(_iter_feature_bags(sample))

        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << BUCKET_BITS, embedding_dim), np.float32)
        output = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
            np.float32
        )
        bias = np.zeros(2, np.float32)
        epochs = max(epochs, math.ceil(MIN_TRAINING_STEPS / max(len(bags), 1)))
        # Averaging dilutes the gradient. Rescale so a typical mean embedding learns at full rate.
        gradient_scale = 1 / np.median(
            [weights @ weights for _, weights in bags if len(weights)] or 1
        )
        example_order = np.concatenate(
            [rng.permutation(len(bags)) for _ in range(epochs)]
        )
        for step, example_index in enumerate(example_order):
            rate, (feature_ids, weights) = (
                learning_rate * (1 - step / len(example_order)),
                bags[example_index],
            )
            vectors = embeddings.take(feature_ids, axis=0)
            mean_embedding = weights @ vectors
            target_probs = np.float32(
                [1 - targets[example_index], targets[example_index]]
            )
            error = rate * (target_probs - _softmax(mean_embedding @ output + bias))
            embeddings[feature_ids] = vectors + weights[:, None] * (
                gradient_scale * output @ error
            )
            output += OUTPUT_LEARNING_RATE * mean_embedding[:, None] * error
            bias += error
        return cls(embeddings, output, bias)

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (the probability of label 1) and the ``predicted`` label to ``docs``.

        Only ``text`` is read, and it is never truncated. Scores at or above ``threshold`` predict
        1. Null or empty text has no n-grams, so its score depends only on the bias. Rows are scored
        independently, and existing columns with the same names are replaced. Empty input returns
        an empty DataFrame.
        """
        # The output layer is linear, so apply it once to the embedding table, not per document.
        log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        broadcast_log_odds = docs.sparkSession.sparkContext.broadcast(log_odds)
        bias = float(self.bias[1] - self.bias[0])
        scored = with_text_columns(
            docs,
            "text",
            lambda: partial(_score_texts, broadcast_log_odds.value, bias),
            "score double",
            SLICE_BYTES,
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    labels = labels.select("doc_id", col("label").try_cast("double")).where(
        "label IN (0, 1)"
    )
    labels = labels.distinct().groupBy("doc_id").agg(avg("label").alias("label"))
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    texts = docs.select(
        "doc_id", coalesce(to_valid_utf8("text"), lit("")).alias("text")
    )
    examples = look_up(texts, sampled_labels, ["doc_id"], size=max_documents).distinct()
    examples = materialize(
        examples.withColumn("lot", xxhash64("doc_id", "text")), "examples"
    )
    sizes = examples.select("lot", octet_length("text").alias("bytes"))
    sizes = sizes.orderBy("lot").limit(max_documents)
    preceding_bytes = F.sum("bytes").over(Window.orderBy("lot")) - col("bytes")
    within_budget = sizes.withColumn("before", preceding_bytes).where(
        col("before") < max_bytes
    )
    return examples.where(
        col("lot") <= within_budget.agg(F.max("lot")).first()[0]
    ).drop("doc_id")


def _iter_feature_bags(sample: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each example's distinct feature ids and their weights in its mean embedding."""
    for batch in filter(len, sample.to_batches(EXAMPLES_PER_SLICE)):
        features_by_type = [
            np.split(feature_ids, offsets[1:-1])
            for feature_ids, offsets in _extract_features(batch["text"])
        ]
        yield from map(_build_feature_bag, zip(*features_by_type))


def _build_feature_bag(kinds: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    feature_ids, inverse_indices = np.unique(np.concatenate(kinds), return_inverse=True)
    sizes = np.array([len(features) for features in kinds])
    weights = np.bincount(
        inverse_indices, 1 / np.repeat(sizes * NUM_FEATURE_TYPES, sizes)
    )
    return feature_ids.astype(
        np.min_scalar_type((1 << BUCKET_BITS) - 1)
    ), weights.astype(np.float32)


def _score_texts(log_odds: np.ndarray, bias: float, texts: pa.Array) -> Columns:
    logits = np.full(len(texts), bias)
    for feature_ids, offsets in _extract_features(texts):
        logits += row_sums(log_odds.take(feature_ids), offsets) / np.maximum(
            np.diff(offsets) * NUM_FEATURE_TYPES, 1
        )
    return [np.exp(-np.logaddexp(0, -logits))]
