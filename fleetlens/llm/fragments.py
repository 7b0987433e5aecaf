"""Fragments of an alignment between two token sequences of the same bytes.

Where tokens of both sides end at the same byte, the sequences are cut.  The
tokens between two cuts form a closed group.  A fragment covers any byte range
of a text: tokens before its first cut are its open prefix, tokens after its
last cut its open suffix, and without a cut all of it is open.  Joining two
neighbours lets the suffix of the first meet the prefix of the second.  The
join is associative, so the fragments of a long text can be joined in a tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Fragment:
    """Token ids of both sides and, for every cut, how many tokens of each side lie before it."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray


EMPTY = Fragment(*(np.zeros(0, np.int32) for _ in range(4)))


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of tokens that end at the given bytes; ends rise and count from the same point on both sides."""
    both = np.intersect1d(a_ends, b_ends, assume_unique=True)
    cuts = (np.searchsorted(ends, both, "right").astype(np.int32) for ends in (a_ends, b_ends))
    return Fragment(a, b, *cuts)


def join(parts: Sequence[Fragment]) -> Fragment:
    """One fragment from neighbours in the order of their bytes; nothing is its neutral element."""
    if not parts:
        return EMPTY
    a_before = np.cumsum([0, *(len(p.a) for p in parts)])
    b_before = np.cumsum([0, *(len(p.b) for p in parts)])
    return Fragment(
        np.concatenate([p.a for p in parts]),
        np.concatenate([p.b for p in parts]),
        np.concatenate([p.a_cuts + n for p, n in zip(parts, a_before[:-1], strict=True)]).astype(np.int32),
        np.concatenate([p.b_cuts + n for p, n in zip(parts, b_before[:-1], strict=True)]).astype(np.int32),
    )
