"""Alignment of tokenizers against encoding and linking each text by itself."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import queries
from fleetlens.llm.alignment import align_tokens, byte_ranges, score_alignment
from fleetlens.llm.fragments import fragment, join
from fleetlens.llm.tokens import default_pieces, default_tokenizer

# Made-up texts: runs of spaces, control characters, special tokens as text, emoji, a space mark, and a very long word.
TEXTS = [
    "The quick brown fox, jumping over 12 lazy dogs.", "", None, " ", "  two  spaces \n\n and\tmore ", "<|endoftext|> <s> </s> <0x41>",
    "naïve café — 東京 🙂🙂 😀", "a ▁ mark", "\x00 nul", "x" * 300, "wörter " * 400, "The quick brown fox again", "東京都" * 300,
    "a b " + "y" * 500 + " end " + "don't stop, it's fine. " * 30,
]


@cache
def _models():
    a_model = Tokenizer.from_file(default_tokenizer())
    a_model.encode_special_tokens = True
    return a_model, sentencepiece.SentencePieceProcessor(model_file=default_pieces())


def _groups(text):
    """Groups of (a ids, b ids), from both tokenizers on the whole text."""
    if not text:
        return []
    whole = (" " + text).encode()
    a_model, b_model = _models()
    a = a_model.encode(" " + text, add_special_tokens=False).ids
    a_sizes = [len(a_model.id_to_token(i)) for i in a]
    b = b_model.encode(text)
    b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if sum(a_sizes) != len(whole) or b"".join(b_bytes) != whole:
        return []
    a_ends, b_ends = np.cumsum(a_sizes).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
    out, i, j = [], 0, 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        next_i, next_j = a_ends.index(cut, i) + 1, b_ends.index(cut, j) + 1
        out.append((a[i:next_i], b[j:next_j]))
        i, j = next_i, next_j
    return out


def _expected(texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and digest of every text."""
    groups = [_groups(t) for t in texts]
    links = [Counter(p for a, b in g for p in product(a, b)) for g in groups]
    texts_with = Counter(p for link in links for p in link)
    best = {}
    for (a, _), n in texts_with.items():
        best[a] = max(best.get(a, 0), n)
    out = []
    for g, link in zip(groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        out.append((
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(link.values()),
            sum(m for p, m in link.items() if texts_with[p] == best[p[0]]), sum(m * texts_with[p] for p, m in link.items()),
            hashlib.sha256(text.encode()).hexdigest() if g else "",
        ))
    return out


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=12), st.lists(st.integers(1, 4), max_size=12), st.integers(0, 40), st.integers(0, 40))
def test_fragments_join_in_any_order(a_lengths, b_lengths, x, y):
    a_ends, b_ends = np.cumsum(a_lengths, dtype=int), np.cumsum(b_lengths, dtype=int)
    a, b = np.arange(len(a_ends)), np.arange(len(b_ends)) + 100
    edges = [0, *sorted((x, y)), 1000]
    parts = []
    for low, high in zip(edges[:-1], edges[1:]):
        in_a, in_b = (a_ends > low) & (a_ends <= high), (b_ends > low) & (b_ends <= high)
        parts.append(fragment(a[in_a], a_ends[in_a], b[in_b], b_ends[in_b]))
    whole = fragment(a, a_ends, b, b_ends)
    for joined in (join(parts), join([join(parts[:2]), parts[2]]), join([parts[0], join(parts[1:])]), join([join([]), whole])):
        for name in ("a", "b", "a_cuts", "b_cuts"):
            assert getattr(joined, name).tolist() == getattr(whole, name).tolist()


def test_ranges_cover_the_text_and_are_read_from_word_to_word():
    data = (" some words, " * 50 + "z" * 200 + " tail " * 20).encode()
    ranges = byte_ranges(data, 64, 32)
    assert ranges[0][1] == 0 and ranges[-1][2] == len(data)
    assert all(before[2] == after[1] for before, after in zip(ranges, ranges[1:]))
    assert all(first <= start < stop <= last and data[first] == 0x20 for first, start, stop, last in ranges)
    # the long word is not read twice
    assert sum(last - first for first, _, _, last in ranges) < len(data) + 32 * len(ranges)


@pytest.mark.parametrize(("range_bytes", "common"), [(1 << 16, 1 << 18), (64, 10), (700, 0)])
def test_alignment_equals_encoding_each_text_by_itself(spark, range_bytes, common):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id long, text string")
    rows = score_alignment(align_tokens(df, default_tokenizer(), default_pieces(), range_bytes), common).orderBy("doc_id").collect()
    got = [(r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in rows]
    assert got == _expected([*TEXTS, TEXTS[0]])


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert score_alignment(align_tokens(df, default_tokenizer(), default_pieces())).collect() == []


def test_aligned_documents_of_a_folder(spark, odd_dir):
    rows = queries.aligned_documents(spark, odd_dir).collect()
    table = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    expected = _expected([r["text"] for r in table])
    assert Counter((r["doc_id"], *(r[c] for c in names)) for r in rows) == Counter((r["doc_id"], *e) for r, e in zip(table, expected))
