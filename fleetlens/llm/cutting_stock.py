"""The cutting-stock problem by column generation: pack items into bins of equal capacity.

Works on a histogram (how many items of each length), so its cost depends on
the capacity alone.  A linear program chooses how often to use each packing
pattern; a knapsack over the program's prices finds the pattern that helps
most, until none does.
"""

from __future__ import annotations

import numpy as np

#: The program stops once its cost is proven to be within this share of the best.
GAP = 2e-3


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """The inverse by Gauss-Jordan elimination.

    NumPy's own runs on threads that don't live on in a process which started
    a Spark session after loading NumPy; there it would wait for ever.
    """
    n = len(matrix)
    work = np.hstack([matrix.astype(float), np.eye(n)])
    for k in range(n):
        pivot = k + int(np.abs(work[k:, k]).argmax())
        work[[k, pivot]] = work[[pivot, k]]
        work[k] /= work[k, k]
        factors = work[:, k].copy()
        factors[k] = 0
        work -= factors[:, None] * work[k]
    return work[:, n:]


def _best_pattern(price: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of highest total price that fits; ``price[l]`` belongs to length ``l``."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for c in range(1, capacity + 1):
        with_item = price[1 : c + 1] + best[c - 1 :: -1]
        k = int(with_item.argmax())
        if with_item[k] > best[c - 1] + 1e-12:
            best[c], last[c] = with_item[k], k + 1
        else:
            best[c] = best[c - 1]
    pattern, c = np.zeros(capacity + 1), capacity
    while c > 0:
        if last[c]:
            pattern[last[c]] += 1
            c -= last[c]
        else:
            c -= 1
    return float(best[capacity]), pattern


def _fractional_plan(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns over the demanded lengths) and how often to use each, not yet whole numbers."""
    lengths = np.flatnonzero(demand)
    m = len(lengths)
    # A tiny shift of each demand keeps the steps of the simplex method from standing still.
    wanted = demand[lengths] + 1e-6 * (1 + np.arange(m) / m)
    patterns = np.diag((capacity // lengths).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    amounts = wanted / np.diag(patterns)
    least_cost, steady = 0.0, np.zeros(capacity + 1)
    for step in range(50 * m + 1000):
        price = np.zeros(capacity + 1)
        price[lengths] = inverse.sum(axis=0)
        # Prices jump from step to step; mixed with the best ones so far they lead to a good pattern sooner.
        for weight in (0.8, 0.0):
            trial = weight * steady + (1 - weight) * price
            value, pattern = _best_pattern(trial, capacity)
            bound = float((trial[lengths] * wanted).sum()) / max(value, 1.0)
            if bound > least_cost:
                least_cost, steady = bound, trial / max(value, 1.0)
            column = pattern[lengths]
            if (price[lengths] * column).sum() > 1 + 1e-9:
                break
        else:
            break
        if amounts.sum() <= least_cost * (1 + GAP):
            break
        change = (inverse * column).sum(axis=1)
        ratios = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        leaves = int(ratios.argmin())
        patterns[:, leaves] = column
        if step % 100 == 99:
            inverse = _inverse(patterns)
        else:
            row = inverse[leaves] / change[leaves]
            inverse -= change[:, None] * row
            inverse[leaves] = row
        amounts = np.maximum((inverse * wanted).sum(axis=1), 0)
    return patterns, amounts


def plan(demand: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{length: items}`` and how often to use each, so that every item has exactly one place.

    ``demand[l]`` items have length ``l`` (1 to ``capacity``).  Whole uses of
    the program's patterns come first; the few items left over, at most a
    pattern's worth for each length, go to the fullest bin that still takes them.
    """
    demand = demand.astype(np.int64).copy()
    demand[0] = 0
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return []
    patterns, amounts = _fractional_plan(demand, capacity)
    out: list[tuple[dict[int, int], int]] = []
    for k in np.argsort(-amounts, kind="stable"):
        column = patterns[:, k].astype(np.int64)
        used = column > 0
        times = min(int(amounts[k] + 1e-3), int((demand[lengths][used] // column[used]).min()))
        if times > 0:
            out.append((dict(zip(lengths[used].tolist(), column[used].tolist(), strict=True)), times))
            demand[lengths] -= times * column
    rest: list[list] = []
    for length in reversed(lengths.tolist()):
        for _ in range(int(demand[length])):
            fitting = [b for b in rest if b[0] >= length]
            place = min(fitting, key=lambda b: b[0]) if fitting else [capacity, {}]
            if not fitting:
                rest.append(place)
            place[0] -= length
            place[1][length] = place[1].get(length, 0) + 1
    return out + [(items, 1) for _, items in rest]
