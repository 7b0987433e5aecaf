"""Signature trees: which sets of a group are similar, without comparing all of them.

Every set has a bitmap with one bit set per element.  A node of the tree holds
the OR of the bitmaps below it and the range of their set sizes.  Two nodes
are walked down together only while the bits they share and their sizes still
allow a pair of sets that is similar enough.
"""

from __future__ import annotations

import numpy as np

_FAN_OUT = 4


def _levels(sets: list[np.ndarray]) -> list[dict[str, np.ndarray]]:
    """The tree from its leaves (one per set, in the order given) to its root."""
    sizes = np.array([len(s) for s in sets], np.int64)
    width = 1 << int(min(1 << 15, max(256, 2 * sizes.max())) - 1).bit_length()
    bits = np.zeros((len(sets), width // 8), np.uint8)
    for row, s in zip(bits, sets, strict=True):
        marks = np.zeros(width, bool)
        marks[(s & np.uint64(width - 1)).astype(np.int64)] = True
        row[:] = np.packbits(marks)
    level = {"bits": bits.view(np.uint64), "low": sizes, "high": sizes}
    level["extra"] = sizes - np.bitwise_count(level["bits"]).sum(axis=1, dtype=np.int64)
    levels = [level]
    while len(levels[-1]["low"]) > 1:
        at, last = np.arange(0, len(levels[-1]["low"]), _FAN_OUT), levels[-1]
        levels.append({
            "bits": np.bitwise_or.reduceat(last["bits"], at, axis=0), "low": np.minimum.reduceat(last["low"], at),
            "high": np.maximum.reduceat(last["high"], at), "extra": np.maximum.reduceat(last["extra"], at),
        })
    return levels


def _possible(level: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set below node a and one below node b can reach the similarity.

    Each bit of a set outside the common bits stands for an element that the
    other set lacks, so the overlap is at most the common bits plus the
    elements that shared a bit with another one (``extra``).
    """
    out = np.zeros(len(a), bool)
    for i in range(0, len(a), 4096):
        x, y = a[i : i + 4096], b[i : i + 4096]
        common = np.bitwise_count(level["bits"][x] & level["bits"][y]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(level["extra"][x], level["extra"][y])
        most = np.minimum(most, np.minimum(level["high"][x], level["high"][y]))
        need = percent * (level["low"][x] + level["low"][y])
        fits = (100 * level["high"][x] >= percent * level["low"][y]) & (100 * level["high"][y] >= percent * level["low"][x])
        out[i : i + 4096] = fits & ((100 + percent) * most >= need)
    return out


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 times the intersection is at least ``percent`` times the union (sorted arrays without repeats)."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect the same sets as all such links would."""
    parent = list(range(len(sets)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []

    def compare(i: int, j: int) -> None:
        a, b = top(i), top(j)
        if a != b and similar(sets[i], sets[j], percent):
            parent[b] = a
            links.append((i, j))

    def below(level: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = np.arange(_FAN_OUT)
        x = np.repeat(a[:, None] * _FAN_OUT + steps, _FAN_OUT, axis=1).ravel()
        y = np.tile(b[:, None] * _FAN_OUT + steps, (1, _FAN_OUT)).ravel()
        inside = (x < len(level["low"])) & (y < len(level["low"])) & (x <= y)
        x, y = x[inside], y[inside]
        keep = _possible(level, x, y, percent)
        return x[keep], y[keep]

    leaves, *inner = _levels(sets)
    a = b = np.zeros(1, np.int64)
    for level in reversed(inner[:-1]):
        a, b = below(level, a, b)
    # There are up to 16 times as many pairs of leaves, so they are made in slices.
    for at in range(0, len(a), 1 << 16):
        x, y = below(leaves, a[at : at + (1 << 16)], b[at : at + (1 << 16)])
        for i, j in zip(x.tolist(), y.tolist(), strict=True):
            if i != j:
                compare(i, j)
    return links
