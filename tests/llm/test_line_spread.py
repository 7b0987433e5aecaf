"""Removal of widespread lines against a plain count of sites."""

import random
from collections import defaultdict

from fleetlens.llm.line_spread import remove_widespread_lines


def test_lines_with_other_white_space_at_their_ends_are_equal(spark):
    notice = "all rights reserved by the owner"
    ends = ["", " ", "\r", "\t", " \r"]
    rows = [(i, f"this line is found here only {i}\n{notice}{end}", f"site{i}") for i, end in enumerate(ends)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in remove_widespread_lines(docs).collect()}
    assert texts == {0: rows[0][1], **{i: f"this line is found here only {i}" for i in range(1, 5)}}


def test_equals_a_plain_count_of_sites(spark):
    rng = random.Random(4)
    lines = [f"made up line number {i} of this test" for i in range(120)]
    # Line i stands on about i / 2 sites, so many lie close to every threshold; one site has a third of all rows.
    rows = []
    for i in range(900):
        site = "hot" if i % 3 == 0 else f"site{rng.randrange(70)}"
        rows.append((i, "\n".join(rng.choices(lines, weights=range(1, 121), k=3)), site))
    rows += [(900, None, "hot"), (901, "", None), (902, lines[-1], None), (902, lines[-1], None)]
    sites, first = defaultdict(set), {}
    for i, text, site in rows:
        for line in (text or "").split("\n"):
            if line:
                sites[line].add(site)
                first.setdefault(line, i)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' as removed_lines")
    for least in (3, 12, 25):
        gone = {line for line, s in sites.items() if len(s) >= least}
        kept = lambda i, text: text and "\n".join(x for x in text.split("\n") if x not in gone or first[x] == i)
        found = remove_widespread_lines(docs, min_sites=least)
        assert found.columns == ["doc_id", "text", "source", "removed_lines", "removed_chars"]
        assert sorted((r.doc_id, r.text) for r in found.collect() if r.text is not None) == sorted((i, kept(i, t)) for i, t, _ in rows if t is not None)
    assert remove_widespread_lines(docs.limit(0)).count() == 0
