"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

The method is DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). The short lists are merged with a heap to generate candidates,
which are then looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

# Binary search cost relative to a heap operation. Probes run in NumPy, so most lists count as long.
PROBE_COST = 0.001
# Prune candidates that can no longer reach the minimum overlap after about this many probes.
PROBES_PER_STEP = 4096


def merge_skip(
    postings: Sequence[int], list_bounds: list[tuple[int, int]], min_overlap: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for IDs in at least ``min_overlap`` lists (ranges of ``postings``)."""
    heap = [(postings[start], start, end) for start, end in list_bounds]
    heapq.heapify(heap)
    while len(heap) >= min_overlap:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_overlap:
            yield min_id, len(popped)
            next_id = min_id + 1
        else:
            popped += [
                heapq.heappop(heap) for _ in range(min_overlap - 1 - len(popped))
            ]
            next_id = heap[0][0]
        for _, start, end in popped:
            if (start := bisect_left(postings, next_id, start, end)) < end:
                heapq.heappush(heap, (postings[start], start, end))


class InvertedIndex:
    """Map each token to the sorted IDs of its sets. Requires one or more sets, all non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._n_sets = len(sets)
        self._tokens, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
        # Store all posting lists in one sorted array so a single call can probe many of them.
        self._entries = np.sort(list_ids * len(sets) + set_ids)
        self._postings = memoryview(self._entries % len(sets))

    def search(
        self, query: np.ndarray, id_range: range, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets in ``id_range`` that share at least ``min_overlap`` tokens with ``query``.

        Return their IDs and overlap counts.
        """
        token_indices = np.searchsorted(self._tokens, query)
        base_keys = (
            token_indices[self._tokens.take(token_indices, mode="clip") == query]
            * self._n_sets
        )
        starts = np.searchsorted(self._entries, base_keys + id_range.start)
        ends = np.searchsorted(self._entries, base_keys + id_range.stop)
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]
        if len(longest_first) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        cost_factor = PROBE_COST * math.log2((ends - starts).max()) + 1
        long_lists, short_lists = np.split(
            longest_first, [min(min_overlap - 1, int(min_overlap / cost_factor))]
        )
        short_bounds = list(
            zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        )
        candidates = list(
            merge_skip(self._postings, short_bounds, min_overlap - len(long_lists))
        )
        candidate_ids, overlaps = np.array(candidates, np.int64).reshape(-1, 2).T
        return self._probe(
            base_keys[long_lists[::-1]], candidate_ids, overlaps, min_overlap
        )

    def _probe(
        self,
        base_keys: np.ndarray,
        candidate_ids: np.ndarray,
        overlaps: np.ndarray,
        min_overlap: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        while len(candidate_ids) and len(base_keys):
            batch_size = max(1, PROBES_PER_STEP // len(candidate_ids))
            probe_keys = base_keys[:batch_size, None] + candidate_ids
            base_keys = base_keys[batch_size:]
            found_keys = self._entries.take(
                np.searchsorted(self._entries, probe_keys), mode="clip"
            )
            overlaps = overlaps + (found_keys == probe_keys).sum(axis=0)
            can_reach_threshold = overlaps + len(base_keys) >= min_overlap
            candidate_ids = candidate_ids[can_reach_threshold]
            overlaps = overlaps[can_reach_threshold]
        return candidate_ids, overlaps
