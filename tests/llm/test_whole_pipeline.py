"""The corpus pipeline from raw documents to packed sequences."""

import random
import tempfile

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm.tokens import default_tokenizer


def test_clean_documents_reach_the_sequences_once(spark):
    rng = random.Random(8)
    # Made-up words of two languages.
    words = {"en": [f"the{rng.randrange(900)} and house{i}" for i in range(300)], "de": [f"der{rng.randrange(900)} und haus{i}" for i in range(300)]}
    text = lambda lang: " ".join(rng.choices(words[lang], k=30))
    rows = [(i, text("en" if i % 2 else "de"), "en" if i % 2 else "de", f"site{i % 7}") for i in range(200)]
    notice = "\nall rights reserved by the owner of these pages"
    rows = [(i, t + notice if i % 5 == 0 else t, lang, site) for i, t, lang, site in rows]
    copies = [(1000 + i, rows[i][1], rows[i][2], "elsewhere") for i in range(1, 20)]
    odd = [(2000, None, "en", "x"), (2001, "", None, None), (2002, "123 456 !", "de", "x")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "kept", 1.5) for r in rows + copies + odd],
                                 "doc_id long, text string, lang string, source string, n_chars long, tokens string, rate double")
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    packed = corpus_pipeline.run(spark, folder).collect()
    decode = Tokenizer.from_file(default_tokenizer()).decode
    found = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert {i: decode(ids[:-1], skip_special_tokens=False) for i, ids in found.items()} == {
        i: t if i == 0 else t.removesuffix(notice) for i, t, _, _ in rows}
    assert len({(r.doc_id, r.start) for r in packed}) == len(packed)
