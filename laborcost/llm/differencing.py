"""Partition lengths into bins with near-equal totals by multiway differencing (Karmarkar and Karp 1982)."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

# A bin that is at least this full is finalised even if other bins in the same attempt overflow.
TARGET_FILL_RATIO = 0.97

# Number of smaller bins that an overflowing bin tries to rebalance with.
REBALANCE_CANDIDATES = 8


class Bin(NamedTuple):
    """A group of items, given as indices into a list of lengths, and their total length."""

    total: int
    items: tuple[int, ...]


def partition_into_bins(
    lengths: Sequence[int], items: Sequence[int], num_bins: int
) -> list[Bin]:
    """Partition items into at most `num_bins` bins, sorted by ascending total.

    Each item starts as a partial partition with one non-empty bin. The two partitions with the greatest difference
    between their largest and smallest bins are merged, pairing largest with smallest so that the differences cancel,
    until one partition remains. Empty bins are not stored.
    """
    partitions = [
        (-lengths[item], item, [Bin(lengths[item], (item,))]) for item in items
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreak, first), (_, _, second) = heapq.heappop(partitions), heapq.heappop(
            partitions
        )
        num_pairs = max(0, len(first) + len(second) - num_bins)
        combined_bins = [
            Bin(a.total + b.total, a.items + b.items)
            for a, b in zip(first[:num_pairs], reversed(second[:num_pairs]))
        ]
        merged = sorted(first[num_pairs:] + second[num_pairs:] + combined_bins)
        min_total = merged[0].total if len(merged) == num_bins else 0
        heapq.heappush(partitions, (min_total - merged[-1].total, tiebreak, merged))
    return partitions[0][2] if partitions else []


def pack_bins(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack positive lengths into a small number of bins, each holding at most `capacity`.

    The first attempt uses the fewest bins that the total length allows. While any bin still overflows after
    rebalancing, the well-filled bins are finalised and the remaining items are partitioned again, with one extra bin
    if the attempt finalised none.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} does not fit a window of {capacity}"
        )
    finalised_bins: list[Bin] = []
    items, num_bins = list(range(len(lengths))), 1
    while True:
        num_bins = max(num_bins, -(-sum(lengths[item] for item in items) // capacity))
        bins = _rebalance_bins(
            lengths, partition_into_bins(lengths, items, num_bins), capacity
        )
        if not bins or bins[-1].total <= capacity:
            return finalised_bins + bins
        filled_bins = {
            bin_
            for bin_ in bins
            if TARGET_FILL_RATIO * capacity <= bin_.total <= capacity
        }
        finalised_bins += sorted(filled_bins)
        items = [
            item for bin_ in bins if bin_ not in filled_bins for item in bin_.items
        ]
        num_bins = num_bins - len(filled_bins) if filled_bins else num_bins + 1


def _rebalance_bins(
    lengths: Sequence[int], bins: list[Bin], capacity: int
) -> list[Bin]:
    """Rerun differencing on each overflowing bin with bins from the smaller half, where that reduces its total."""
    half = len(bins) // 2
    for shift in range(min(REBALANCE_CANDIDATES, half)):
        for i in range(half):
            small_idx, large_idx = (i + shift) % half, -1 - i
            if bins[large_idx].total > capacity:
                pair = partition_into_bins(
                    lengths, bins[small_idx].items + bins[large_idx].items, 2
                )
                if pair[-1].total < bins[large_idx].total:
                    bins[small_idx], bins[large_idx] = pair
        bins.sort()
    return bins
