"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both token sequences of a text are cut wherever tokens of both end at the same
byte.  Short texts are aligned in one go.  Long ones are split at plain byte
positions; each range gives a fragment, open at both ends, in a task of its
own, and the fragments are joined in a tree (see ``fragments``).

How often two token ids stand for each other is counted over the whole corpus.
Most links of a text are between common pairs, of which a fixed number goes to
every task; the links of rarer pairs meet their counts in a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.byte_tokens import ByteLevelTokens, PieceTokens
from fleetlens.llm.fragments import Fragment, fragment, join
from fleetlens.llm.storage import materialize
from fleetlens.llm.texts import slices, utf8_bytes

#: Longer texts are split into ranges of this many bytes.
RANGE_BYTES = 1 << 16
#: A range is read from the word before it to the word after it; splits avoid words longer than this.
LONGEST_WORD = 1 << 12
#: Fragments joined at a time.
FAN_IN = 16
#: Pairs of token ids whose counts go to every task, 17 bytes each.
COMMON_PAIRS = 1 << 18

#: A pair of ids is one number: the first id above this many bits, the second below.
_ID_BITS = 20
#: Bytes of short texts that are tokenized at a time.
_SLICE_BYTES = 1 << 18
#: Tokens of a side that are linked at a time.
_TOKENS = 1 << 17

_ALIGNED = "doc_id long, n_groups long, a binary, b binary, a_closes binary, b_closes binary"
_TOKEN_COLUMNS = ["n_groups", "a", "b", "a_closes", "b_closes"]
_OPEN = "row long, doc_id long, part int, equal boolean, a binary, b binary, a_cuts binary, b_cuts binary"

_loaded: dict[tuple[str, str], tuple[ByteLevelTokens, PieceTokens]] = {}


def _tokenizers(a_path: str, b_path: str) -> tuple[ByteLevelTokens, PieceTokens]:
    """The two tokenizers of this Python process."""
    if (a_path, b_path) not in _loaded:
        _loaded[a_path, b_path] = ByteLevelTokens(a_path), PieceTokens(b_path)
    return _loaded[a_path, b_path]


def _tokens(encode: ByteLevelTokens | PieceTokens, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts, each id's text, and whether the tokens of each text have its length."""
    ids, at = encode.encode(data, offsets)
    covered = np.append(0, np.cumsum(encode.lengths[ids]))
    return ids, np.repeat(np.arange(len(at) - 1), np.diff(at)), np.diff(covered[at]) == np.diff(offsets)


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """``counts[i]`` values in row i, as bytes."""
    offsets = (np.append(0, np.cumsum(counts)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _aligned_batch(doc_ids: pa.Array, whole: Fragment, a_counts: np.ndarray, b_counts: np.ndarray) -> pa.RecordBatch:
    """Rows of complete texts, whose tokens follow each other in one fragment."""
    columns = []
    for ids, cuts, counts in ((whole.a, whole.a_cuts, a_counts), (whole.b, whole.b_cuts, b_counts)):
        closes = np.zeros(len(ids), np.uint8)
        closes[cuts - 1] = 1
        columns.append((_binary(ids.astype("<u4"), counts), _binary(closes, counts)))
    groups = np.diff(np.searchsorted(whole.a_cuts, np.append(0, np.cumsum(a_counts)), "right"))
    (a, a_closes), (b, b_closes) = columns
    return pa.record_batch([doc_ids, pa.array(groups, pa.int64()), a, b, a_closes, b_closes], ["doc_id", "n_groups", "a", "b", "a_closes", "b_closes"])


def _align(batches: Iterable[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    a_side, b_side = _tokenizers(*paths)
    for batch in batches:
        for start, stop in slices(batch.column(1), _SLICE_BYTES):
            texts = pc.fill_null(batch.column(1).slice(start, stop - start), "")
            spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            data, offsets = utf8_bytes(spaced)
            n = stop - start
            a, a_text, a_equal = _tokens(a_side, data, offsets)
            b, b_text, b_equal = _tokens(b_side, data, offsets)
            b_equal[b_text[b == b_side.unequal]] = False
            equal = a_equal & b_equal
            a, a_text, b, b_text = a[equal[a_text]], a_text[equal[a_text]], b[equal[b_text]], b_text[equal[b_text]]
            # All texts of the slice are one fragment, closed at the end of each text.
            whole = fragment(a, np.cumsum(a_side.lengths[a]), b, np.cumsum(b_side.lengths[b]))
            yield _aligned_batch(batch.column(0).slice(start, n), whole, np.bincount(a_text, minlength=n), np.bincount(b_text, minlength=n))


def byte_ranges(data: bytes, size: int, longest_word: int) -> list[tuple[int, int, int, int]]:
    """(first byte to read, start, end, last byte to read) of ranges that cover ``data``.

    Both tokenizers have a border before a space that follows a visible ASCII
    character, so reading starts and stops there.  Ranges start and end at
    multiples of ``size``, inside words too, but not in words that are too long.
    """
    x = np.frombuffer(data, np.uint8)
    borders = np.flatnonzero((x[1:] == 0x20) & (x[:-1] > 0x20) & (x[:-1] < 0x7F)) + 1
    borders = np.concatenate(([0], borders, [len(x)]))
    edges = np.arange(size, len(x), size)
    after = np.searchsorted(borders, edges)
    long = borders[after] - borders[np.maximum(after - 1, 0)] > longest_word
    edges = np.unique(np.concatenate(([0], np.where(long, borders[after], edges), [len(x)])))
    before = borders[np.searchsorted(borders, edges[:-1], "right") - 1]
    after = borders[np.searchsorted(borders, edges[1:])]
    return list(zip(before.tolist(), edges[:-1].tolist(), edges[1:].tolist(), after.tolist(), strict=True))


def _ranges(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    names = ["row", "doc_id", "part", "skip", "stop", "bytes"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    for batch in batches:
        for row, doc_id, text in zip(*(c for c in batch.columns), strict=True):
            data = b" " + text.as_py().encode()
            for part, (first, start, end, last) in enumerate(byte_ranges(data, size, min(size, LONGEST_WORD))):
                values = [row.as_py(), doc_id.as_py(), part, start - first, end - first, data[first:last]]
                yield pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)


def _open_batch(row: int, doc_id: int | None, part: int, equal: bool, f: Fragment) -> pa.RecordBatch:
    arrays = [pa.array([row], pa.int64()), pa.array([doc_id], pa.int64()), pa.array([part], pa.int32()), pa.array([equal])]
    arrays += [pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (f.a, f.b, f.a_cuts, f.b_cuts)]
    return pa.record_batch(arrays, ["row", "doc_id", "part", "equal", "a", "b", "a_cuts", "b_cuts"])


def _range_fragments(batches: Iterable[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """The fragment of each range: tokens that end inside it."""
    sides = _tokenizers(*paths)
    for batch in batches:
        for row, doc_id, part, skip, stop, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            # Reading starts at a space, as every text does.
            raw, equal, tokens = np.frombuffer(data, np.uint8), True, []
            for side in sides:
                ids, _, covered = _tokens(side, raw, np.array([0, len(raw)]))
                equal &= bool(covered[0]) and not (side is sides[1] and (ids == sides[1].unequal).any())
                ends = np.cumsum(side.lengths[ids])
                inside = (ends > skip) & (ends <= stop)
                tokens += [ids[inside].astype(np.int32), ends[inside]]
            yield _open_batch(row, doc_id, part, equal, fragment(*tokens) if equal else join([]))


def _neighbours(table: pa.Table) -> tuple[dict, bool, Fragment]:
    """The first row, whether all tokens have the bytes of the text, and the joined fragments of one text."""
    rows = sorted(table.to_pylist(), key=lambda r: r["part"])
    parts = [Fragment(*(np.frombuffer(r[c], np.int32) for c in ("a", "b", "a_cuts", "b_cuts"))) for r in rows]
    return rows[0], all(r["equal"] for r in rows), join(parts)


def _joined(table: pa.Table) -> pa.Table:
    first, equal, f = _neighbours(table)
    return pa.Table.from_batches([_open_batch(first["row"], first["doc_id"], first["part"] // FAN_IN, equal, f)])


def _completed(table: pa.Table) -> pa.Table:
    first, equal, f = _neighbours(table)
    f = f if equal else join([])
    return pa.Table.from_batches([_aligned_batch(pa.array([first["doc_id"]], pa.int64()), f, np.array([len(f.a)]), np.array([len(f.b)]))])


def _align_long(docs: DataFrame, paths: tuple[str, str], range_bytes: int) -> DataFrame:
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    columns = "row long, doc_id long, part int, skip int, stop int, bytes binary"
    ranges = materialize(numbered.mapInArrow(lambda b: _ranges(b, range_bytes), columns), "text-ranges", "zstd")
    parts = (ranges.agg(F.max("part")).first()[0] or 0) + 1
    found = ranges.repartition("row", "part").mapInArrow(lambda b: _range_fragments(b, paths), _OPEN)
    while parts > FAN_IN:
        found = found.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("into")).applyInArrow(_joined, _OPEN)
        parts = -(-parts // FAN_IN)
    return found.groupBy("row").applyInArrow(_completed, _ALIGNED)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text) by two tokenizers, in groups that cover the same bytes.

    ``byte_level`` is a byte-level BPE file of the tokenizers library,
    ``pieces`` a SentencePiece model.  ``a`` and ``b`` hold their ids of the
    text with a space before it (binary, little-endian unsigned 32-bit);
    ``a_closes`` and ``b_closes`` have a byte per id, 1 where it ends a group.

    Texts that are null or empty, or that either tokenizer does not give back
    byte for byte, have no tokens and no groups.  Repeated rows give repeated
    results; an empty table gives no rows.
    """
    paths = (byte_level, pieces)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.octet_length("text") >= range_bytes, F.lit(False))
    short = texts.where(~is_long).mapInArrow(lambda b: _align(b, paths), _ALIGNED)
    return short.unionByName(_align_long(texts.where(is_long), paths, range_bytes))


def _flat(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, and the number of them before each row and in total."""
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    values = values[at[0] : at[-1]].view(dtype)
    return values, (at - at[0]) // values.itemsize


def aligned_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, rows, a, b, a_sizes, b_sizes, groups of each row) for some rows of an aligned batch at a time."""
    total = np.cumsum(pc.binary_length(batch.column("a_closes")).to_numpy(zero_copy_only=False)) // _TOKENS
    edges = [0, *(np.flatnonzero(np.diff(total)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        part = batch.slice(start, stop - start)
        (a, _), (b, _) = (_flat(part.column(c), "<u4") for c in ("a", "b"))
        sizes = [np.diff(np.flatnonzero(_flat(part.column(c), "u1")[0]), prepend=-1) for c in ("a_closes", "b_closes")]
        yield start, stop - start, a.astype(np.int64), b.astype(np.int64), *sizes, part.column("n_groups").to_numpy()


def _links(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, rows, row, pair of ids, links of that pair) for the texts of a batch, some at a time."""
    for start, n, a, b, a_sizes, b_sizes, groups in aligned_texts(batch):
        # Every token of a group meets all tokens of its other side.
        partners = np.repeat(b_sizes, a_sizes)
        first = np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
        step = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        row = np.repeat(np.repeat(np.arange(n), groups), a_sizes * b_sizes)
        pair = np.repeat(a, partners) << _ID_BITS | b[np.repeat(first, partners) + step]
        found, links = np.unique(row << 2 * _ID_BITS | pair, return_counts=True)
        yield start, n, found >> 2 * _ID_BITS, found & ((1 << 2 * _ID_BITS) - 1), links


@cache
def _numerals(size: int) -> np.ndarray:
    """The numbers below ``size`` in decimal, followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}".encode() for i in range(size)] for mark in ",|;"], object)


def group_digests(batch: pa.RecordBatch) -> list[str]:
    """The SHA-256 of ``a1,a2|b1;a3|b2,b3`` for each row: the ids of each group in order; empty without tokens."""
    out: list[str] = []
    for _, _, a, b, a_sizes, b_sizes, groups in aligned_texts(batch):
        ends = np.cumsum(a_sizes + b_sizes)
        ids, marks, is_b = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int8), np.ones(len(a) + len(b), bool)
        of_a = np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
        is_b[of_a] = False
        ids[of_a], ids[is_b] = a, b
        marks[ends - b_sizes - 1], marks[ends - 1] = 1, 2
        words = _numerals(1 << max(16, int(ids.max(initial=0)).bit_length()))[marks, ids].tolist()
        at = np.append(0, ends)[np.append(0, np.cumsum(groups))].tolist()
        for start, stop in zip(at[:-1], at[1:], strict=True):
            out.append(hashlib.sha256(b"".join(words[start:stop])[:-1]).hexdigest() if stop > start else "")
    return out


def _count(batches: Iterable[pa.RecordBatch], most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """How many texts hold each pair; a task passes on what it has counted once it holds ``most`` entries."""
    pairs, texts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def added(more: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        key, where = np.unique(np.concatenate([p for p, _ in more]), return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, where, np.concatenate([n for _, n in more]))
        return key, total

    for batch in batches:
        for *_, pair, _ in _links(batch):
            pairs, texts = added([(pairs, texts), np.unique(pair, return_counts=True)])
            if len(pairs) > most:
                yield pa.record_batch([pairs, texts], ["pair", "texts"])
                pairs, texts = pairs[:0], texts[:0]
    yield pa.record_batch([pairs, texts], ["pair", "texts"])


def count_pairs(aligned: DataFrame) -> DataFrame:
    """pair, texts (how many rows of ``aligned`` link the two ids) and best (no other partner of the first id has more)."""
    counted = aligned.select(*_TOKEN_COLUMNS).mapInArrow(_count, "pair long, texts long")
    counted = counted.groupBy("pair").agg(F.sum("texts").alias("texts"))
    same_first = Window.partitionBy(F.shiftright("pair", _ID_BITS))
    return counted.withColumn("best", F.col("texts") == F.max("texts").over(same_first))


def _scored(batches: Iterable[pa.RecordBatch], common: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    pairs, texts, best = common
    for batch in batches:
        for start, n, row, pair, links in _links(batch):
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            before = np.searchsorted(row, np.arange(n + 1))

            def per_row(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values))[before])

            support, is_best = np.zeros((2, len(pair)), np.int64)
            support[known], is_best[known] = links[known] * texts[at[known]], links[known] * best[at[known]]
            rare = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(links[~known])], ["pair", "links"])
            rare_at = np.append(0, np.cumsum(per_row(~known))).astype(np.int32)
            part = batch.slice(start, n)
            counts = [pc.cast(pc.binary_length(part.column(c)), pa.int64()) for c in ("a_closes", "b_closes")]
            yield pa.record_batch(
                [
                    part.column("doc_id"), *counts, part.column("n_groups"), pa.array(group_digests(part)),
                    *(pa.array(per_row(x)) for x in (links, is_best, support)), pa.ListArray.from_arrays(rare_at, rare),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum", "rare"],
            )


def score_alignment(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How well the tokens of every row of ``aligned`` agree with the rest of the corpus.

    A link is a token of ``a`` and one of ``b`` in the same group.  Its count is
    the number of rows that link the same two ids; n_best counts the links
    whose count is the highest of their first id, ties included, and count_sum
    adds up all counts.  n_a, n_b, n_groups and n_links say how many there are.
    groups_sha256 tells different alignments apart (see ``group_digests``).
    Rows without tokens have zeros and an empty digest.
    """
    pairs = materialize(count_pairs(aligned), "token-pairs")
    top = pairs.orderBy(F.desc("texts"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    common = tuple(top[c].to_numpy().copy() for c in ("pair", "texts", "best"))
    numbers = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    scored = aligned.select("doc_id", *_TOKEN_COLUMNS).mapInArrow(lambda b: _scored(b, common), numbers + ", rare array<struct<pair: long, links: long>>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "token-links")
    rare = scored.select("row", F.inline("rare")).join(pairs, "pair").groupBy("row").agg(
        F.sum(F.col("links") * F.col("texts")).alias("more"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best")
    )
    both = lambda own, more: F.col(own) + F.coalesce(F.col(more), F.lit(0))
    joined = scored.join(rare, "row", "left").withColumns({"n_best": both("n_best", "more_best"), "count_sum": both("count_sum", "more")})
    return joined.drop("row", "rare", "more", "more_best")
