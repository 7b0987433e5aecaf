"""Splitting a corpus into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a 63-bit key: the checksum of the text, then a hash
of ``doc_id``, so equal texts are neighbours and a large group of them can
still be cut.  The splitters between shards are found by counting the exact
bytes in key ranges and counting again inside those ranges that hold a
splitter, until every splitter is close enough to its target.  Only then are
the texts exchanged, once, and written to their shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import materialize
from fleetlens.sources.scratch import work_folder

_KEY_BITS = 63
#: Each count splits a range into ``2 ** _PROBE_BITS`` narrower ones.
_PROBE_BITS = 9
#: A shard is sorted and written in this many key ranges side by side.
_PARTS = 4


def find_splitters(sized: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that begin shards 1 to ``shards - 1`` of ``sized`` (key, size)."""
    total = sized.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    slack = tolerance * total / shards
    found: dict[int, int] = {}
    # Range prefix -> bytes before the range; at first one range holds all keys.
    before, open_targets, shift = {0: 0}, {i: 0 for i in range(len(targets))}, _KEY_BITS
    while open_targets:
        shift -= _PROBE_BITS
        prefix = F.shiftright("key", shift)
        inside = F.shiftright("key", shift + _PROBE_BITS).isin(sorted(set(open_targets.values())))
        counted = sized.where(inside).groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("bytes")).collect()
        ranges: dict[int, list[tuple[int, int]]] = {}
        for prefix_value, size in sorted((r["prefix"], r["bytes"]) for r in counted):
            ranges.setdefault(prefix_value >> _PROBE_BITS, []).append((prefix_value, size))
        next_before, still_open = {}, {}
        for i, parent in open_targets.items():
            below = before[parent]
            for child, size in ranges.get(parent, []):
                if below + size >= targets[i]:
                    low, high = targets[i] - below, below + size - targets[i]
                    if min(low, high) <= slack or shift == 0:
                        found[i] = (child if low < high else child + 1) << shift
                    else:
                        next_before[child], still_open[i] = below, child
                    break
                below += size
            else:
                found[i] = (parent + 1) << (shift + _PROBE_BITS)
        before, open_targets = next_before, still_open
    return [min(found[i], (1 << _KEY_BITS) - 1) for i in range(len(targets))]


def write_shards(docs: DataFrame, path: str, shards: int, tolerance: float = 0.005) -> None:
    """Write every row of ``docs`` (doc_id, text and any others) to one of ``shards`` folders under ``path``.

    Each row keeps its columns in the struct ``doc``.  ``shard``, ``part`` and
    ``place`` tell where it lies: parts follow each other within a shard, and
    places count from 1 within a part.  Equal texts lie side by side.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows without an id are spread by chance, so that many of them with one text can still be cut.
    spread = F.coalesce(F.xxhash64("doc_id"), (F.rand(7) * (1 << 31)).cast("long")).bitwiseAND(F.lit((1 << 31) - 1))
    key = F.shiftleft(F.crc32(text.cast("binary")), 31).bitwiseOR(spread)
    sizes = materialize(docs.select(key.alias("key"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size")), "sharding")
    splitters = find_splitters(sizes, shards * _PARTS, tolerance)
    keyed = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    range_ = sum(((F.col("key") >= F.lit(s)).cast("int") for s in splitters), F.lit(0))
    placed = keyed.select("doc", "key", F.floor(range_ / _PARTS).cast("int").alias("shard"), (range_ % _PARTS).alias("part"))
    in_order = Window.partitionBy("shard", "part").orderBy("key", "doc.doc_id")
    placed.withColumn("place", F.row_number().over(in_order)).drop("key").write.partitionBy("shard").parquet(path, compression="zstd")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_shards`` wrote under ``path``: doc, shard and slot (gapless from 0 in each shard)."""
    rows = spark.read.parquet(path)
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    parts = parts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    # One row per part, and the number of parts follows from that of the shards alone.
    return rows.join(F.broadcast(parts), ["shard", "part"]).select("doc", "shard", (F.col("rows_before") + F.col("place") - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.005) -> DataFrame:
    """Write all rows of ``docs`` (doc_id, text) to shards and tell what lies where.

    Returns doc_id, size (UTF-8 bytes plus 16) and text_crc32, both of the text
    as it stands in its shard, shard and slot (gapless from 0).  Shards differ
    from the mean by at most ``2 * tolerance`` of it, or by one document where
    that is more.

    A null text has no bytes.  Rows without ``doc_id`` and repeated rows are
    placed like any other.  An empty table gives no rows.
    """
    path = work_folder(docs.sparkSession, "shards")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if docs.isEmpty():
        return docs.selectExpr("doc_id", "0L as size", "0L as text_crc32", "0 as shard", "0L as slot")
    write_shards(docs, path, shards, tolerance)
    text = F.coalesce("doc.text", F.lit(""))
    return read_shards(docs.sparkSession, path).select(
        "doc.doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "shard", "slot",
    )
