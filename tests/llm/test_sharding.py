"""Shards as they are written: whole, even, gapless, and with equal texts side by side."""

import random
import tempfile
import zlib
from collections import defaultdict

from fleetlens.llm.sharding import read_shards, shard_documents, write_shards


def test_written_shards_hold_whole_rows_with_equal_texts_side_by_side(spark):
    rng = random.Random(1)
    texts = ["same text " * 5, None, "", *(f"text {i} " * rng.randrange(1, 40) for i in range(500))]
    # A third of all rows have one text; some rows repeat and some have no id.
    rows = [(i if i % 50 else None, texts[0] if i % 3 == 0 else rng.choice(texts), f"extra {i}") for i in range(3000)] + [(1, "again", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    path = tempfile.mkdtemp(prefix="shards-test-") + "/shards"
    write_shards(docs, path, shards=7)
    found = read_shards(spark, path).collect()
    assert sorted((tuple(r.doc) for r in found), key=str) == sorted(rows, key=str)
    shards = defaultdict(dict)
    for r in found:
        shards[r["shard"]][r.slot] = r.doc.text or ""
    sizes = [sum(len(t.encode()) + 16 for t in s.values()) for s in shards.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) < 0.02 * max(sizes) + 700
    for s in shards.values():
        assert sorted(s) == list(range(len(s)))
        in_order = [s[i] for i in range(len(s))]
        starts = [t for i, t in enumerate(in_order) if i == 0 or in_order[i - 1] != t]
        assert len(starts) == len(set(starts))


def test_sizes_and_checksums_are_those_of_the_texts(spark):
    rows = [(1, "Ünï"), (2, None), (3, ""), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.size, r.text_crc32) for r in shard_documents(docs, 3).collect()}
    assert found == {(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows}
    assert shard_documents(docs.limit(0), 3).count() == 0
