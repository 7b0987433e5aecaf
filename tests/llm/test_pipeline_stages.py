"""Near duplicates against comparing all pairs, and the language filter with awkward columns."""

from __future__ import annotations

import random
import re

import pytest

from fleetlens.llm import ngram_join
from fleetlens.llm.language import keep_known_languages, learn_languages
from fleetlens.llm.ngram_join import near_duplicates


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    sets, parent = [_shingles(t) for _, t in rows], list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[top(i)] = top(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low[top(i)] = min(low.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), low[top(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("group", [400, 5])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(ngram_join, "GROUP", group)
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(5000)}"
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "one two three")]
    base = [word() for _ in range(60)]
    # sets of 56 and 42 shingles that share 42: exactly 0.75
    rows += [(10, " ".join(base)), (11, " ".join(base[:46])), (12, " ".join(base[:45]))]
    for i in range(60):
        changed = list(base) if i % 2 else [word() for _ in range(40)]
        for _ in range(i % 5):
            changed[rng.randrange(len(changed))] = word()
        rows.append((100 - i, " ".join(changed)))
        if i % 7 == 0:
            rows.append((200 + i, "\n".join(changed)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(df).collect())) == _components(rows)


def test_language_filter_keeps_columns_as_they_are(spark):
    rows = [("the cat and the dog", "en", 1, [1.5]), ("der Hund und die Katze", "de", 2, None), ("123", "en", 3, []), (None, None, 4, None)]
    docs = spark.createDataFrame(rows * 2, "text string, lang string, score int, spans array<double>")
    kept = keep_known_languages(docs, learn_languages(docs), 0.4)
    assert kept.schema == docs.schema or kept.dtypes == docs.dtypes
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("score < 3").collect()))


def test_short_texts_of_a_large_group_are_compared_together(spark):
    keyed = spark.range(1600).selectExpr("id AS set_id", "IF(id < 1500, 100L, 100000L) AS n_shingles", "IF(id < 1500, 1L, 2L) AS key")
    chunks = {r.key: r.chunks for r in ngram_join._groups(keyed).select("key", "chunks").distinct().collect()}
    assert chunks == {1: 1, 2: 10}
