"""Corpus operators against brute force, exact round trips and expected rows, with odd rows among them."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from fleetlens.llm import quality_rules
from fleetlens.llm.cutting_stock import plan
from fleetlens.llm.html_text import main_text
from fleetlens.llm.language import identify_languages, learn_languages
from fleetlens.llm.line_spread import remove_widespread_lines
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.ngram_join import near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.sharding import shard_documents
from fleetlens.llm.signature_tree import connecting_links
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.tokens import default_tokenizer
from fleetlens.llm.vector_join import nearest_vectors
from fleetlens.sources.scratch import work_folder

BASE = " ".join(f"word{i}" for i in range(60))
NEAR = BASE.replace("word59", "other")

#: Made-up texts: exact and near copies, null, empty, blank and short texts, a repeated row and a row without an id.
ROWS = [
    (1, BASE), (2, BASE.upper()), (3, NEAR), (4, None), (5, ""), (6, " \n\t "), (7, "two words"), (8, "Two  words"),
    (9, "Ünïcode – ça va?   ok"), (9, "Ünïcode – ça va?   ok"), (None, BASE + " tail"), (10, "long " * 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, size int, line string")


def test_near_duplicates(docs):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert {(1, 56, 1), (2, 56, 1), (3, 56, 1), (None, 57, 1), (7, 1, 7), (8, 1, 7), (4, 0, 4), (5, 0, 5), (6, 0, 6)} <= found


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates(docs.limit(0)).count() == 0


def test_signature_tree_connects_what_brute_force_connects():
    rng = np.random.default_rng(5)
    sets = []
    for _ in range(30):
        base = rng.integers(0, 1 << 60, rng.integers(1, 80), dtype=np.uint64)
        for _ in range(rng.integers(1, 5)):
            sets.append(np.unique(np.append(base[rng.random(len(base)) > 0.12], rng.integers(0, 1 << 60, 3, dtype=np.uint64))))

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    as_sets = [set(s.tolist()) for s in sets]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(as_sets[i] & as_sets[j]) >= 75 * len(as_sets[i] | as_sets[j])]
    assert pairs and groups(connecting_links(sets, 75)) == groups(pairs)


def test_shards_are_gapless_and_hold_every_row(docs):
    rows = shard_documents(docs, shards=3).collect()
    assert len(rows) == len(ROWS)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r.slot for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_shards_are_even_with_one_text_in_a_third_of_the_rows(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('text ', id)) as text")
    sizes = [r[1] for r in shard_documents(docs, shards=8).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)


def test_widespread_lines_stay_in_the_first_document_only(spark):
    notice, own = "all rights reserved by the owner", "this line is found here only {}"
    rows = [(i, f"{own.format(i)}\n{notice}", f"site{i}", "z") for i in range(1, 5)] + [(8, None, None, "z"), (9, "", "site1", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, gone string")
    texts = {r.doc_id: r.text for r in remove_widespread_lines(docs, min_sites=3).collect()}
    assert texts == {1: rows[0][1], **{i: own.format(i) for i in (2, 3, 4)}, 8: None, 9: ""}
    assert {r.text for r in remove_widespread_lines(docs, min_sites=5).collect()} == {r[1] for r in rows}


def test_short_lines_are_removed_when_more_sites_have_them(spark):
    rows = [(i, f"this line is found here only {i}\n\nAll rights reserved." + "\nSee also:" * (i < 6), f"site{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in remove_widespread_lines(docs).collect()}
    assert texts == {i: t if i == 0 else t.replace("\nAll rights reserved.", "") for i, t, _ in rows}


def test_edited_copies_on_many_sites_leave_one_document(spark):
    lines = [" ".join(f"line{i}word{j}" for j in range(12)) for i in range(12)]
    rows = [(i, "\n".join([*lines, f"edited by reader {i}"]), f"site{i}", 0) for i in range(6)]
    notice = "this notice stands on very many sites and is longer than the text"
    rows += [(i, f"only{i} here{i}\n{notice}", f"site{i}", 0) for i in range(10, 14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    for stage in (corpus_pipeline.remove_boilerplate, corpus_pipeline.keep_one_of_each_group):
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {0: rows[0][1], 10: rows[6][1], **{i: f"only{i} here{i}" for i in (11, 12, 13)}}


def test_languages_of_plain_and_mixed_texts(spark):
    english, greek = "the cat and the dog went home with them ", "η γάτα και ο σκύλος πήγαν σπίτι μαζί "
    model = learn_languages(spark.createDataFrame([(english * 5, "en"), (greek * 5, "el"), (None, "en"), ("x", None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, english), (2, greek), (3, english * 2 + greek), (4, "123 !"), (5, None), (6, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "el", "en", "und", "und", "und"]
    assert [(s.lang, s.words) for s in found[3].spans] == [("en", 18), ("el", 8)]


def test_quality_statistics_and_rules(spark):
    good, bad = " ".join(f"w{i}" for i in range(40)), " ".join(f"w{i}$$$" for i in range(40))
    rows = [(i, bad if i % 2 else good) for i in range(400)] + [(1000, None), (1001, ""), (1002, "a b c d e f g h " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(found[i].kept == (i % 2 == 0) for i in range(400))
    assert found[1000].base_failed and found[1001].n_words == 0
    assert found[1002].n_repeat_words == 48 and not found[1002].kept
    assert quality_rules.learn_rules(quality_rules.text_statistics(docs), labels.limit(0)) == []


def test_mixing_meets_target_weights(spark):
    # Made-up words that tell two domains apart.
    rows = [(i, "alpha beta gamma delta" if i % 4 else "omega sigma kappa theta") for i in range(2000)] + [(5000, None), (5001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(400)], "doc_id long, domain string")
    mixed = mix_sources(docs, labels, {"a": 0.9, "b": 0.1}).collect()
    tokens = {d: sum(r.tokens * r.rate for r in mixed if r.domain == d) for d in "ab"}
    assert len(mixed) == len(rows) and tokens["a"] / sum(tokens.values()) == pytest.approx(0.9, abs=0.01)
    assert mix_sources(docs.limit(0), labels, {"a": 1.0}).count() == 0


def test_rare_toxic_text_is_neither_repeated_nor_kept_where_unused(spark):
    # Made-up words that tell two domains apart; one document in 500 is toxic, less than its target.
    rows = [(i, "alpha beta gamma delta" if i % 500 else "omega sigma kappa theta") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "clean" if i % 500 else "toxic") for i in range(5000)], "doc_id long, domain string")
    for unused, copies in (((), 1), (("toxic",), 0)):
        mixed = mix_sources(docs, labels, {"clean": 0.995, "toxic": 0.005}, unrepeated=("toxic",), unused=unused).collect()
        assert {r.copies for r in mixed if r.doc_id % 500 == 0} == {copies}
        assert {r.copies for r in mixed if r.doc_id % 500} == {1}


def _ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs):
    path = work_folder(spark, "token-test")
    write_token_files(docs, path, default_tokenizer(), end_id=0)
    found = sorted((r.doc_id or 0, bytes(r.ids)) for r in read_token_files(spark, path).collect())
    assert found == sorted((i or 0, np.array([*_ids(t), 0], "<u4").tobytes()) for i, t in ROWS)
    assert [r.doc_id for r in read_token_files(spark, path, [3]).collect()] == [3]


def test_packing_places_every_token_once(docs):
    rows = pack_documents(docs, default_tokenizer(), end_id=1, sequence_length=64).collect()
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= 64
    ids = np.array([*_ids(ROWS[9][1]), 1], "<u4")
    assert [r.ids_crc32 for r in rows if r.doc_id == 9] == [zlib.crc32(ids.tobytes())] * 2
    assert sum(r.length for r in rows) == sum(len(_ids(t)) + 1 for _, t in ROWS)


def test_packed_corpus_holds_the_ids_of_every_document(spark, docs):
    rows = corpus_pipeline.pack(spark, docs.where("doc_id != 9"), "").collect()
    for i, text in ROWS:
        if i not in (None, 9):
            packed = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i)
            assert packed == np.array([*_ids(text), 1], "<u4").tobytes()


def _fewest_bins(demand, capacity):
    """No packing has fewer bins: items over half of a bin need one each, and small ones fill what these leave."""
    volume, best = demand * np.arange(capacity + 1), 0
    for small in range(capacity // 2 + 1):
        middle = slice(capacity // 2 + 1, capacity - small + 1)
        free = demand[middle].sum() * capacity - volume[middle].sum()
        rest = max(0, -(-(volume[small : capacity // 2 + 1].sum() - free) // capacity))
        best = max(best, demand[capacity // 2 + 1 :].sum() + rest)
    return best


def test_plan_uses_every_item_with_little_waste():
    demand = np.random.default_rng(1).integers(0, 50, 65)
    demand[0] = 0
    patterns = plan(demand, 64)
    assert all(sum(n * length for length, n in p.items()) <= 64 for p, _ in patterns)
    assert [sum(p.get(length, 0) * times for p, times in patterns) for length in range(65)] == demand.tolist()
    assert sum(times for _, times in patterns) <= 1.01 * _fewest_bins(demand, 64)


def test_nearest_vectors_equal_brute_force(spark):
    x = np.random.default_rng(2).normal(size=(300, 16)).astype(np.float32)
    x[7] = x[11]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()}
    expected = {}
    for q in range(0, 300, 50):
        scores = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q]
        expected |= {(q, rank): i for rank, i in enumerate(order[:5], 1)}
    assert found == expected


def test_main_text_of_a_page():
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home page</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>A  title</h1><p>Some &amp; <b>bold</b> words that\nmake a text.</p><aside>Read more</aside><p>The end of it.</p></article>"
        "<section id='comments'><p>First reader comment here!</p></section><footer>Imprint</footer></body></html>"
    )
    assert main_text(page, {}) == "A title\nSome & bold words that make a text.\nThe end of it."
    assert main_text(None, {}) == main_text("", {}) == main_text("<p></p>", {}) == ""


def test_main_text_inside_elements_named_like_asides():
    text = "Some plain words that make a text of a certain length. " * 3
    for wrapper in ("layout no-sidebar", "post comments-open", "sidebar"):
        for tag in ("div", "article"):
            page = f"<body><div class='{wrapper}'><{tag}><p>{text}</p></{tag}></div><div class='footer'>Imprint</div></body>"
            assert main_text(page, {}) == text.strip()


def test_main_text_after_asides_without_end_tags():
    text = "Some plain words that make a text of a certain length."
    assert main_text(f"<body><p class=ad>Buy this<p>{text}<p>{text}</body>", {}) == f"{text}\n{text}"
    assert main_text(f"<body><ul><li class=promo>Buy this<li>{text}<li>{text}</ul></body>", {}) == f"{text}\n{text}"
