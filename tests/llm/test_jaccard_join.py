"""Tests for the shingle Jaccard join and T-occurrence search against brute-force results."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.divide_skip import InvertedIndex, merge_skip
from tillbook.llm.jaccard_join import jaccard_join


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        set(zip(*(w[i:] for i in range(min(shingle_size, len(w)))))) for w in tokenized
    ]
    clusters = [{row} for row in range(len(rows))]
    match_counts = Counter()
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            match_counts.update((a, b))
            for row in (merged := clusters[a] | clusters[b]):
                clusters[row] = merged
    cluster_ids = [
        min({rows[row][0] for row in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingles[i]), cluster_ids[i], match_counts[i])
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("needed", [1, 2, 3, 7])
def test_merge_skip_returns_all_ids_with_min_occurrences(needed):
    rng = random.Random(needed)
    posting_lists = [
        sorted(rng.sample(range(60), rng.randint(1, 40))) for _ in range(9)
    ]
    bounds = list(
        itertools.pairwise(itertools.accumulate(map(len, posting_lists), initial=0))
    )
    postings = sum(posting_lists, [])
    expected = sorted(
        entry for entry in Counter(postings).items() if entry[1] >= needed
    )
    assert list(merge_skip(postings, bounds, needed)) == expected


@pytest.mark.parametrize("universe", [12, 3000])
def test_index_search_returns_exactly_the_sets_with_min_overlap(universe):
    rng = np.random.default_rng(universe)
    probabilities = rng.random(universe) ** 2
    sets = [
        np.append(-1, np.flatnonzero(rng.random(universe) < probabilities))
        for _ in range(80)
    ]
    index = InvertedIndex(sets[:70])
    for query in sets[60:]:
        overlaps = {
            set_id: len(np.intersect1d(query, sets[set_id])) for set_id in range(5, 65)
        }
        for min_overlap in 1, sorted(overlaps.values())[40], len(query):
            actual = dict(zip(*index.search(query, range(5, 65), min_overlap)))
            assert actual == {
                set_id: size for set_id, size in overlaps.items() if size >= min_overlap
            }


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = brute_force_clusters(rows, 4, Fraction(85, 100))
    assert any(match_count for *_, match_count in expected)
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)


@pytest.mark.usefixtures("outgrown")
def test_large_near_duplicate_cluster_keeps_matches_across_blocks(spark):
    original = prose(120, "crowd")
    passage = prose(60, "passage")
    near_duplicates = [
        apply_random_edits(original, 1 + n % 3, n) for n in range(70)
    ] + [original] * 30
    edit_chain = itertools.accumulate(
        range(12), lambda text, n: apply_random_edits(text, 1, n), initial=prose(90, 1)
    )
    shared_prefix_texts = [f"{passage} {prose(n, n)}" for n in range(0, 40, 2)]
    rows = list(enumerate([*near_duplicates, *edit_chain, *shared_prefix_texts]))
    joined = jaccard_join(documents(spark, rows), block_shingles=9000)
    assert_same_rows(joined, brute_force_clusters(rows, 5, Fraction(4, 5)))


def test_edge_case_rows_and_threshold_boundary(spark):
    def make_numbered_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    long_text = prose(400_000, "long")
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "Few Words"),
        (None, "few\n\twords"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (8, "twice"),
        (8, "twice"),
        (8, "one id, another text"),
    ]
    rows += [
        (None, "no id"),
        (9, long_text),
        (10, apply_random_edits(long_text, 50, 0)),
    ]
    # 17 of 20 shingles is exactly the 85% threshold; 16 of 19 is just below it.
    rows += [(11, make_numbered_text("a", 23)), (12, make_numbered_text("a", 20))]
    rows += [(13, make_numbered_text("b", 22)), (14, make_numbered_text("b", 19))]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "n_shingles", "row_key"
    )
    joined = collect_rows(jaccard_join(docs, shingle_words=4, threshold=0.85))
    assert_same_rows(joined, brute_force_clusters(rows, 4, Fraction(85, 100)))
    assert {(2, 0, 2, 0), (None, 1, 5, 1), (12, 17, 11, 1), (14, 16, 14, 0)} <= set(
        joined
    )


def test_empty_input_and_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
