"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from tests.builders import frame
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window_words: int
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched item ids."""
    ngram_index = {}
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - window_words, 0) + 1):
            ngram_index.setdefault(
                tokenize(text)[start : start + window_words], set()
            ).add(item_id)
    lengths = set(map(len, ngram_index)) - {0}
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        results.append((doc_id, len(words), sorted(hit_positions), sorted(item_ids)))
    return results


def expand_spans(df) -> list[tuple]:
    results = []
    for row in df.collect():
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert row.n_hit == len(hit_positions)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        results.append((row.doc_id, row.n_words, hit_positions, row.item_ids))
    return results


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("width", [2, 6])
def test_matches_brute_force_with_many_partial_matches(spark, width):
    rng = random.Random(width)

    def make_random_rows(lengths) -> list[tuple]:
        return list(
            enumerate(" ".join(rng.choices("abcD", k=length)) for length in lengths)
        )

    rows = make_random_rows(range(80))
    items = make_random_rows([2, 3, 5, 6, 7, 20, 30])
    result = find_contamination(
        documents(spark, rows), frame(spark, BENCHMARK_SCHEMA, items), width
    )
    assert_same_rows(
        expand_spans(result), brute_force_contamination(rows, items, width)
    )


def test_handles_edge_case_rows(spark):
    question = "one two three four five six seven eight nine ten eleven"
    items = [
        (1, question),
        (1, question),
        (2, question.upper()),
        (3, None),
        (4, "?!"),
        (5, "Ünique"),
    ]
    items.append((None, "no id"))
    rows = [
        (1, None),
        (2, ""),
        (None, question.replace(" ", ",\n")),
        (3, "ünique"),
        (3, "Ünique"),
    ]
    rows += [(4, "it has NO-ID")] * 2 + [(5, f"{prose(400_000, 0)} {question[4:]}")]
    # A nine-word overlap must not match, even if the next document starts with the tenth word.
    rows += [(6, question.removesuffix(" ten eleven")), (7, "ten eleven no"), (8, "id")]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "matches", "n_words"
    ).coalesce(1)
    benchmark = with_conflicting_columns(
        frame(spark, BENCHMARK_SCHEMA, items), "window", "words", "doc_id"
    )
    result = expand_spans(find_contamination(docs, benchmark))
    assert_same_rows(result, brute_force_contamination(rows, items, 10))
    assert (None, 11, list(range(11)), [1, 2]) in result
    assert (6, 9, [], []) in result


def test_handles_empty_input(spark):
    docs = documents(spark, [(1, "some words")])
    benchmark = frame(spark, BENCHMARK_SCHEMA, [(1, "some words")])
    assert collect_rows(
        find_contamination(docs, frame(spark, BENCHMARK_SCHEMA, []))
    ) == [(1, 2, 0, [], [])]
    assert find_contamination(documents(spark, []), benchmark).isEmpty()


def test_matches_brute_force_on_sample_corpus(spark, sample_root):
    sf_dir = str(sample_root / "sf0.01")
    rows = collect_rows(
        queries.read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    items = collect_rows(queries.read_table(spark, sf_dir, "benchmark"))
    expected = []
    for doc_id, n_words, hit_positions, item_ids in brute_force_contamination(
        rows, items, 10
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sf_dir), expected)
