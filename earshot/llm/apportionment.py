"""Weighted allocation: capped fractional shares and integer apportionment."""

import heapq

import numpy as np


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each share and redistributing the excess."""
    shares = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        shares[active] = (
            (total - shares[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap], active = caps[over_cap], active & ~over_cap
    return shares


def sainte_lague(weights: np.ndarray, total: int) -> np.ndarray:
    """Allocate ``total`` units, each to the highest quotient ``weight / (2 * count + 1)``.

    Ties go to the lowest index. Increasing ``total`` never reduces a count, so the difference
    between the allocations for two totals gives valid quotas for the interval between them.
    """
    active = np.flatnonzero(weights > 0)
    if not len(active):
        return np.zeros(len(weights), np.int64)
    # Rounding with any common divisor selects only the highest quotients. This divisor leaves
    # few units for the loop below to allocate.
    counts = np.floor(
        weights / weights.sum() * max(total - len(active), 0) + 0.5
    ).astype(np.int64)

    def make_heap_entry(index: int) -> tuple[float, int]:
        return -weights[index] / (2 * counts[index] + 1), index

    heap = sorted(map(make_heap_entry, active))
    for _ in range(total - counts.sum()):
        best_index = heap[0][1]
        counts[best_index] += 1
        heapq.heapreplace(heap, make_heap_entry(best_index))
    return counts
