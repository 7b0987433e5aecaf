"""Packing documents into training sequences of fixed length with little padding.

A document longer than a sequence is cut into full sequences and one rest.
Rests and short documents are counted by length; a cutting-stock plan over
that histogram says how many sequences hold which lengths, and the documents
of each length, numbered throughout, take the planned places in turn.  Only
the histogram (its size depends on the sequence length alone) reaches the
driver; ranks come from counts per partition, so no length, however common,
is numbered in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.cutting_stock import plan
from fleetlens.llm.storage import materialize
from fleetlens.llm.texts import slices, utf8_bytes
from fleetlens.llm.tokens import encoder

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size_class int, part long, part_rank long, ids binary"
)


def _pieces(
    batches: Iterable[pa.RecordBatch], tokenizer_path: str, end_id: int, sequence_length: int, step: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_path)
    part = TaskContext.get().partitionId()
    seen = np.zeros(sequence_length // step + 1, np.int64)
    for batch in batches:
        for first, stop in slices(batch.column(1)):
            ids, at = encode.encode(*utf8_bytes(batch.column(1).slice(first, stop - first)))
            at = at + np.arange(len(at))
            closed = np.full(at[-1], end_id, "<u4")
            is_text = np.ones(at[-1], bool)
            is_text[at[1:] - 1] = False
            closed[is_text] = ids
            tokens = np.diff(at)
            pieces = -(-tokens // sequence_length)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence_length
            length = np.minimum(sequence_length, tokens[doc] - start)
            size_class = -(-length // step)
            order = np.argsort(size_class, kind="stable")
            counts = np.bincount(size_class, minlength=len(seen))
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            rank += seen[size_class]
            seen += counts
            spans = list(zip((at[doc] + start).tolist(), length.tolist(), strict=True))
            # Ids travel as narrow as the vocabulary allows and are widened once they are in place.
            narrow = closed.astype(encode.dtype if end_id < 1 << 16 else "<u4") if with_ids else None
            yield pa.record_batch(
                [
                    batch.column(0).slice(first, stop - first).take(pa.array(doc)),
                    pa.array(start),
                    pa.array(length),
                    pa.array([zlib.crc32(closed[s : s + n]) for s, n in spans], pa.int64()),
                    pa.array(tokens[doc]),
                    pa.array(size_class.astype(np.int32)),
                    pa.array(np.full(len(doc), part, np.int64)),
                    pa.array(rank),
                    pa.array([narrow[s : s + n].tobytes() if with_ids else None for s, n in spans], pa.binary()),
                ],
                [c.split()[0] for c in _PIECES.split(", ")],
            )


def _widened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with the column ``ids`` as 32-bit numbers, whatever width it has."""
    for batch in batches:
        length, ids = batch.column("length").to_pylist(), batch.column("ids").to_pylist()
        wide = [np.frombuffer(x, f"<u{len(x) // n}").astype("<u4").tobytes() for x, n in zip(ids, length, strict=True)]
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(wide, pa.binary()))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048, step: int = 8, with_ids: bool = False
) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in a sequence of at most ``sequence_length`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit),
    doc_tokens (with the closing ``end_id``), sequence_id, offset (its place
    in the sequence, gapless from 0) and, if asked for, the ids themselves in
    the same form.  The pieces of a sequence come one after the other.

    Null and empty texts have the closing id alone.  Repeated rows and null
    doc_ids are packed like any other.  An empty table gives no rows.  Lengths
    are planned in steps of ``step`` tokens, which must divide ``sequence_length``.
    """
    if sequence_length % step:
        raise ValueError("step must divide sequence_length")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = materialize(
        texts.mapInArrow(lambda b: _pieces(b, tokenizer_path, end_id, sequence_length, step, with_ids), _PIECES), "pieces", "zstd"
    )
    counts = pieces.groupBy("size_class", "part").agg(F.count("*").alias("pieces"))
    demand = np.zeros(sequence_length // step + 1, np.int64)
    for row in counts.groupBy("size_class").agg(F.sum("pieces").alias("pieces")).collect():
        demand[row["size_class"]] = row["pieces"]

    places, sequence, taken = [], 0, dict.fromkeys(range(len(demand)), 0)
    for pattern, times in plan(demand, len(demand) - 1):
        for size_class, each in pattern.items():
            places.append((size_class, taken[size_class], taken[size_class] + each * times, each, sequence))
            taken[size_class] += each * times
        sequence += times
    places = spark.createDataFrame(places, "size_class int, from_rank long, to_rank long, each long, first_sequence long")

    earlier = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size_class", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("rank_before"))
    # One row per length and partition.  Written first, so that Spark knows its size: up to its broadcast
    # limit the pieces with their ids stay where they are, beyond it both sides are exchanged.
    ranked = pieces.join(materialize(offsets, "ranks"), ["size_class", "part"]).withColumn("rank", F.col("rank_before") + F.col("part_rank"))
    ranked, places = ranked.alias("p"), places.alias("q")
    at_place = (F.col("p.size_class") == F.col("q.size_class")) & F.col("rank").between(
        F.col("from_rank"), F.col("to_rank") - 1
    )
    in_order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.join(F.broadcast(places), at_place).withColumn(
        "sequence_id", F.col("first_sequence") + F.expr("(rank - from_rank) div each")
    )
    packed = placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(in_order), F.lit(0)).alias("offset"), *(["ids"] if with_ids else []),
    )
    return packed.mapInArrow(_widened, packed.schema) if with_ids else packed
