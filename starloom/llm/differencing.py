"""Bin packing by the multiway differencing method of Karmarkar and Karp (1982)."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

# A bin's total load and the indices of its items.
Bin = tuple[int, list[int]]


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items of size 1 to `capacity` into few balanced bins, none exceeding `capacity`.

    The number of bins starts at its lower bound and increases in proportion to any overflow.
    """
    num_bins = -(-sum(sizes) // capacity)
    while (bins := balance_bins(sizes, num_bins)) and (
        overflow := bins[-1][0] - capacity
    ) > 0:
        num_bins += -(-num_bins * overflow // capacity)
    return bins


def balance_bins(sizes: Sequence[int], num_bins: int) -> list[Bin]:
    """Distribute items of positive size across at most `num_bins` bins of nearly equal load.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged
    repeatedly, pairing the fullest bin of one with the emptiest of the other so that their
    imbalances cancel, until one partition remains. Its bins are returned in ascending load order.
    """
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, partition = heapq.heappop(heap)
        merged = _merge_partitions(partition, heap[0][2], num_bins)
        min_load = merged[0][0] if len(merged) == num_bins else 0
        heapq.heapreplace(heap, (min_load - merged[-1][0], partition_id, merged))
    return heap[0][2] if heap else []


def _merge_partitions(left: list[Bin], right: list[Bin], num_bins: int) -> list[Bin]:
    """Merge two ascending partitions, pairing bins in opposite order. Empty bins are implicit."""
    overlap = max(len(left) + len(right) - num_bins, 0)
    pairs = zip(left[:overlap], reversed(right[:overlap]))
    merged = [
        (load_a + load_b, items_a + items_b)
        for (load_a, items_a), (load_b, items_b) in pairs
    ]
    return sorted(left[overlap:] + right[overlap:] + merged)
