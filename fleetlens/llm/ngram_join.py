"""Near-duplicate documents: an exact-threshold Jaccard join on word n-grams.

Documents with equal n-gram sets are one class from the start.  Classes meet
in groups that share one of ``KEYS`` minimum hashes; two sets of similarity
0.75 miss each other in all of them with a chance of 0.25 ** KEYS (1e-6), more
similar ones far more rarely.  Inside a group a signature tree finds the
similar pairs, which are compared exactly.  Groups above ``GROUP`` classes or
``GROUP_SHINGLES`` n-grams are split into chunks, so the memory of a comparison
is bounded and short texts are not sent more often than it asks for.  Each
chunk first meets one of them; whatever that leaves outside the group's largest
component then meets all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.signature_tree import connecting_links
from fleetlens.llm.storage import materialize
from fleetlens.llm.texts import mix, slices, span_hashes, utf8_bytes, word_spans

KEYS = 10
GROUP = 2000
GROUP_SHINGLES = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SETS = "doc_id long, n_shingles long, set_id long, keys array<long>"
_SEEDS = mix(np.arange(1, KEYS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram, one without words none."""
    data, offsets = utf8_bytes(column)
    data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    starts, ends, text = word_spans(data, offsets)
    words = np.append(span_hashes(data, starts, ends), np.zeros(n, np.uint64))
    first = np.searchsorted(text, np.arange(len(column) + 1))
    grams = np.zeros(len(starts), np.uint64)
    for k in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(starts)]
    grams = mix(grams)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n or a == b:
            out.append(np.unique(grams[a : max(a, b - n + 1)]))
        else:
            h = np.uint64(b - a)
            for w in words[a:b]:
                h = mix(np.array([h]) * np.uint64(31) + w)[0]
            out.append(np.array([h], np.uint64))
    return out


def _identified(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Size of each text's shingle set, an id that equal sets share, all shingles, and where each full set starts."""
    sets = shingle_sets(column, n)
    sizes = np.array([len(s) for s in sets], np.int64)
    full, joined = sizes > 0, np.concatenate(sets)
    at, ids = (np.cumsum(sizes) - sizes)[full], np.zeros(len(sets), np.uint64)
    if len(at):
        ids[full] = mix(np.add.reduceat(mix(joined + np.uint64(1)), at) + sizes[full].astype(np.uint64))
    return sizes, ids.view(np.int64), joined, at


def _sets(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            sizes, ids, joined, at = _identified(batch.column(1).slice(start, stop - start), n)
            keys = np.zeros((len(sizes), KEYS), np.uint64)
            if len(at):
                for k, seed in enumerate(_SEEDS):
                    keys[sizes > 0, k] = mix(np.minimum.reduceat(mix(joined ^ seed), at) + np.uint64(k))
            yield pa.record_batch(
                [
                    batch.column(0).slice(start, stop - start), pa.array(sizes), pa.array(ids),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, KEYS, dtype=np.int32), keys.ravel().view(np.int64)),
                ],
                ["doc_id", "n_shingles", "set_id", "keys"],
            )


def _linked(batches: Iterable[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each group; the rows of a group follow each other, perhaps over several batches."""

    def links(group: dict[int, np.ndarray]) -> pa.RecordBatch:
        ids = list(group)
        found = connecting_links([group[i] for i in ids], percent) if len(ids) > 1 else []
        return pa.record_batch(
            [pa.array([ids[i] for i, _ in found], pa.int64()), pa.array([ids[j] for _, j in found], pa.int64())], ["a", "b"]
        )

    current, group = None, {}
    for batch in batches:
        for start, stop in slices(batch.column(2)):
            part = batch.slice(start, stop - start)
            sizes, ids, joined, _ = _identified(part.column(2), n)
            sets = np.split(joined, np.cumsum(sizes)[:-1])
            for name, set_id, own_id, shingles in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), ids.tolist(), sets, strict=True):
                if name != current:
                    if len(group) > 1:
                        yield links(group)
                    current, group = name, {}
                # Another text under the same doc_id has another set.
                if own_id == set_id:
                    group[set_id] = shingles.copy()
    if len(group) > 1:
        yield links(group)


def _groups(keyed: DataFrame) -> DataFrame:
    """(set_id, key, room, chunks) of all keys that several classes share; ``room`` classes of the group fit into a chunk.

    ``keyed`` has set_id, n_shingles and key.
    """
    shared = keyed.groupBy("key").agg(
        F.count("*").alias("classes"), F.sum("n_shingles").alias("shingles"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members"),
    )
    # Close copies share most keys: groups of the same classes are compared once.
    shared = shared.where("classes > 1").groupBy("classes", "shingles", "members").agg(F.min("key").alias("key"))
    room = F.greatest(F.lit(1.0), F.least(F.lit(float(GROUP)), GROUP_SHINGLES * F.col("classes") / F.col("shingles")))
    rooms = shared.select("key", room.alias("room"), F.ceil(F.col("classes") / room).cast("int").alias("chunks"))
    return keyed.select("set_id", "key").join(rooms, "key")


def _chunk(chunks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id", "key"), chunks).cast("int")


def _with_first_chunk(members: DataFrame) -> DataFrame:
    """(task, set_id): every chunk of a group with the group's first one, which connects large groups of close copies."""
    own = members.withColumn("own", _chunk(F.col("chunks")))
    others = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("own"))
    return own.select("set_id", "key", F.explode(others).alias("other")).select("set_id", F.xxhash64("key", "other").alias("task"))


def _with_unconnected(members: DataFrame, components: DataFrame) -> DataFrame:
    """(task, set_id): in each group, the classes outside its largest component with all others.

    Inside that component nothing is left to find.  The rest and the component
    are cut into chunks, and each pair of chunks with one of the rest is a task.
    """
    named = members.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    sizes = named.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("inside"), (F.sum("n") - F.max("n")).alias("outside")
    )
    chunks = lambda size: F.ceil(F.col(size) / F.col("room")).cast("int")
    found = named.join(largest.where("outside > 0"), "key").withColumns({"rest": chunks("outside"), "mains": chunks("inside")})
    is_rest = F.col("component") != F.col("main")
    own = F.when(is_rest, _chunk(F.col("rest"))).otherwise(F.col("rest") + _chunk(F.col("mains")))
    partners = F.when(is_rest, F.col("rest") + F.col("mains")).otherwise(F.col("rest"))
    pairs = found.select("set_id", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), partners - 1)).alias("other"))
    return pairs.select("set_id", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("task"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents are linked when 100 * intersection >= percent * union of
    their sets of lower-cased word n-grams.

    Texts that are null, empty or blank have no n-grams and no links.  Repeated
    rows give repeated results.  A row without doc_id takes part; its component
    is null only if no linked row has one.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sets = materialize(texts.mapInArrow(lambda b: _sets(b, n), _SETS), "shingles")
    full = sets.where("n_shingles > 0")
    last = F.lit((1 << 63) - 1)
    classes = materialize(full.groupBy("set_id").agg(F.min(F.coalesce("doc_id", last)).alias("first_doc")), "classes")

    keyed = full.select("set_id", "n_shingles", F.explode("keys").alias("key")).distinct()
    members = materialize(_groups(keyed), "groups")
    # Sets are several times as large as their texts, so the texts travel and the sets are built where they meet.
    firsts = classes.join(members.select("set_id").distinct(), "set_id", "left_semi")
    bodies = texts.withColumn("first_doc", F.coalesce("doc_id", last)).join(firsts, "first_doc").select("set_id", "text")
    bodies = materialize(bodies, "group-texts", "zstd")

    def compared(tasks: DataFrame) -> DataFrame:
        rows = tasks.join(bodies, "set_id").select("task", "set_id", "text").repartition("task").sortWithinPartitions("task")
        return materialize(rows.mapInArrow(lambda b: _linked(b, n, percent), "a long, b long"), "similar")

    links = compared(_with_first_chunk(members))
    open_groups = _with_unconnected(members.where("chunks > 1"), connected_components(links))
    components = connected_components(links.unionByName(compared(open_groups))).withColumnRenamed("node", "set_id")
    named = classes.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    result = named.join(lowest, "component").select("set_id", F.nullif("component_id", last).alias("component_id"))
    linked = full.select("doc_id", "n_shingles", "set_id").join(result, "set_id").select("doc_id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)
