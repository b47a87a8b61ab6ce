"""Tests for the Kneser-Ney language model against a recursive, dict-based reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, with_conflicting_columns, words
from tillbook.llm import ngram_counts, queries
from tillbook.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)

BEGIN, END = "begin", "end"
SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.words, self.levels = Counter(), []
        for ngram, count in counts.items():
            self.words[ngram[-1]] += count
        for _ in range(order):
            counts_of_counts = Counter(counts.values())
            discounts = [
                0,
                *estimate_discounts(
                    [counts_of_counts[count] for count in (1, 2, 3, 4)]
                ),
            ]
            totals = Counter()
            backoff_mass = defaultdict(float)
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (BEGIN,) else 1
            self.levels.insert(0, (counts, discounts, totals, backoff_mass))
            counts = lower_order_counts

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (
            [BEGIN] * (self.order - 1) + (text or "").encode().lower().split() + [END]
        )
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        counts, discounts, totals, backoff_mass = self.levels[len(ngram) - 1]
        backoff_prob = self.chance(ngram[1:])
        count = counts[ngram]
        context = ngram[:-1]
        if not totals[context]:
            return backoff_prob
        return (
            count - discounts[min(count, 3)] + backoff_mass[context] * backoff_prob
        ) / totals[context]

    def scores(self, rows: list[tuple]) -> list[tuple]:
        scored = []
        smoothed_total = self.words.total() + len(self.words) + 1
        for doc_id, text in rows:
            counts = [self.words[ngram[-1]] for ngram in self.ngrams(text)]
            base_score = math.fsum(
                math.log10((count + 1) / smoothed_total) for count in counts
            )
            score = math.fsum(
                math.log10(self.chance(ngram)) for ngram in self.ngrams(text)
            )
            scored.append(
                (doc_id, len(counts), sum(map(bool, counts)), base_score, score)
            )
        return scored


def make_skewed_texts(count: int, length: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = words(3000, 0)
    weights = [rank**-1.3 for rank in range(1, 3001)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(length)))
        for _ in range(count)
    ]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([9, 1, 9, 1])
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_for_seen_and_unseen_texts(spark, order):
    rows = list(enumerate([*make_skewed_texts(300, 60, order), "only unknown words"]))
    model = KneserNeyModel.fit(
        documents(spark, rows[:250]), order, shard_text_bytes=9000
    )
    expected = ReferenceKneserNey([text for _, text in rows[:250]], order).scores(rows)
    assert_same_rows(
        model.score(documents(spark, rows)).select(SCORE_COLUMNS), expected
    )


def test_reference_probabilities_sum_to_one_for_any_context():
    texts = make_skewed_texts(100, 60, 0)
    reference = ReferenceKneserNey(texts, 3)
    for *context, _ in reference.ngrams(f"{texts[0]} unknown")[::5]:
        probs = [
            reference.chance((*context, word))
            for word in [*reference.words, b"unknown"]
        ]
        assert math.fsum(probs) == pytest.approx(1)


def test_edge_case_rows_with_tables_distributed_to_executors(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "mounted_path", lambda folder: None)
    long_text = " ".join(make_skewed_texts(2000, 400, 1))
    rows = [
        (1, None),
        (None, ""),
        *[(2, "Twice\tÉ é\u00a0x")] * 2,
        (3, long_text),
        (4, " \n"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "n_tokens", "bucket"
    )
    expected = ReferenceKneserNey([text for _, text in rows], 3).scores(rows)
    assert_same_rows(
        KneserNeyModel.fit(docs).score(docs).select(SCORE_COLUMNS), expected
    )


def test_empty_input(spark):
    model = KneserNeyModel.fit(documents(spark, []))
    assert collect_rows(model.score(documents(spark, [(1, "a b")]))) == [
        (1, "a b", 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_sample_corpus_scoring_excludes_held_out_fold_from_training(spark, sample_dir):
    rows = collect_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    reference = ReferenceKneserNey(
        [text for n, text in rows if zlib.crc32(b"%d" % n) % 7 != 2], 3
    )
    scored = queries.document_likelihoods(spark, sample_dir)
    assert_same_rows(scored.select(SCORE_COLUMNS), reference.scores(rows))
    held_out = scored.where("held_out").collect()
    assert {row.train_tokens for row in held_out} == {reference.words.total()}
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
