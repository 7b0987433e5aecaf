"""Language identification of whole texts, including texts that switch languages.

Words are scored per language by their letter triples.  Scripts, told apart by
the lead byte of a word's characters, exclude languages that are not written
in them.  A Viterbi pass with a penalty for each switch then labels every word,
so that a text falls into spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import slices, utf8_bytes, word_spans

_BUCKETS = 1 << 14
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: First lead byte of each script in UTF-8: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic,
#: Indic and other three-byte scripts, Georgian to symbols, kana, Han, Hangul, the rest.
_SCRIPT_STARTS = np.array([0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA, 0xEE], np.uint8)
_SCRIPTS = len(_SCRIPT_STARTS)
#: Score of a language for a word in a script that it doesn't use.
_EXCLUDED = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per letter triple and the scripts of each language."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def _features(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Triple at each byte, script of each word, and where words begin, end and belong."""
    data, offsets = utf8_bytes(column)
    raw = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    starts, ends, text = word_spans(raw, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), starts, ends, text
    x = raw.astype(np.uint32)
    one, two = np.roll(x, 1), np.roll(x, 2)
    one[starts] = two[starts] = 0
    after = starts[ends - starts > 1] + 1
    two[after] = 0
    triples = ((x * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA77) + two * np.uint32(0xC2B2AE3D)) >> np.uint32(18)).astype(np.int64)
    lead = np.where((raw >= 0x80) & (raw < 0xC0), 0, raw)
    script = np.searchsorted(_SCRIPT_STARTS, np.maximum.reduceat(lead, starts), "right") - 1
    return triples, script, starts, ends, text


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, stop in slices(batch.column(0)):
            triples, script, starts, ends, text = _features(batch.column(0).slice(start, stop - start))
            languages = batch.column(1).slice(start, stop - start).dictionary_encode()
            which = languages.indices.to_numpy(zero_copy_only=False)[text]
            size = _BUCKETS + _SCRIPTS
            per_byte = np.full(len(triples), -1)
            per_byte[np.repeat(starts - (np.cumsum(ends - starts) - (ends - starts)), ends - starts) + np.arange((ends - starts).sum())] = np.repeat(which, ends - starts)
            for k, name in enumerate(languages.dictionary.to_pylist()):
                total = counts.setdefault(name, np.zeros(size, np.int64))
                total[:_BUCKETS] += np.bincount(triples[per_byte == k], minlength=_BUCKETS)
                total[_BUCKETS:] += np.bincount(script[which == k], minlength=_SCRIPTS)
    for name, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array([name] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "feature", "n"])


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count letter triples and scripts over all rows of ``docs`` (text, lang) that have both.

    The driver receives one count per language and feature, however large the corpus.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    rows = counts.collect()
    languages = sorted({r["lang"] for r in rows})
    table = np.zeros((len(languages), _BUCKETS + _SCRIPTS))
    for r in rows:
        table[languages.index(r["lang"]), r["feature"]] = r["n"]
    triples, scripts = table[:, :_BUCKETS] + 0.5, table[:, _BUCKETS:]
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32), share > 1e-3)


def label_words(scores: np.ndarray, text: np.ndarray, texts: int, penalty: float) -> np.ndarray:
    """The best language of each word: highest total score less ``penalty`` for each switch.

    ``scores`` has a row per word and ``text`` the text of each; all texts of
    the slice advance together, one word at a time.
    """
    first = np.searchsorted(text, np.arange(texts + 1))
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    labels, came_from = np.zeros(len(text), np.int64), np.zeros(scores.shape, np.int16)
    total = np.zeros((texts, scores.shape[1]))
    own = np.arange(scores.shape[1])
    for step, n in enumerate(active.tolist()):
        at = first[order[:n]] + step
        best = total[:n].argmax(axis=1)
        switched = total[np.arange(n), best] - penalty
        stays = total[:n] >= switched[:, None]
        came_from[at] = np.where(stays, own, best[:, None])
        total[:n] = np.where(stays, total[:n], switched[:, None]) + scores[at]
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[order[:n]] + step
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageModel, penalty: float) -> Iterator[pa.RecordBatch]:
    """Every row with lang_pred, score and spans; the second column is the text."""
    for batch in batches:
        for start, stop in slices(batch.column(1), 2 << 20):
            part = batch.slice(start, stop - start)
            triples, script, starts, ends, text = _features(part.column(1))
            n, k = part.num_rows, len(model.languages)
            letters = np.zeros((n, max(k, 1)))
            spans: list[list] = [[] for _ in range(n)]
            if len(starts) and k:
                scores = np.empty((len(starts), k), np.float32)
                for j in range(k):
                    running = np.append(0.0, np.cumsum(model.triples[j][triples], dtype=np.float64))
                    scores[:, j] = running[ends] - running[starts]
                allowed = model.scripts.T[script]
                scores[~allowed & allowed.any(axis=1, keepdims=True)] = _EXCLUDED
                labels = label_words(scores, text, n, penalty)
                np.add.at(letters, (text, labels), ends - starts)
                new = np.append(True, (text[1:] != text[:-1]) | (labels[1:] != labels[:-1]))
                at = np.flatnonzero(new)
                for t, label, words in zip(text[at].tolist(), labels[at].tolist(), np.diff(np.append(at, len(text))).tolist(), strict=True):
                    spans[t].append({"lang": model.languages[label], "words": words})
            has_letter = pc.fill_null(pc.match_substring_regex(part.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = has_letter & (letters.sum(axis=1) > 0)
            best = letters.argmax(axis=1)
            share = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
            names = [model.languages[b] if ok else "und" for b, ok in zip(best.tolist(), known.tolist(), strict=True)]
            yield pa.record_batch(
                [
                    *part.columns, pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0)),
                    pa.array([s if ok else [] for s, ok in zip(spans, known.tolist(), strict=True)], pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))),
                ],
                [*part.schema.names, "lang_pred", "score", "spans"],
            )


_FOUND = "lang_pred string, score double, spans array<struct<lang: string, words: long>>"


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_share: float, switch_penalty: float = 12.0) -> DataFrame:
    """The rows of ``docs`` whose main language has at least ``min_share`` of the text, with all their columns as they are.

    Texts that are null or have no letter go, as does every text when the
    model knows no language.  Repeated rows stay repeated.
    """
    columns = ["text", *(c for c in docs.columns if c != "text")]
    # Numbered names cannot clash with those of the results; the text is the second column.
    numbered = docs.select(F.lit(0).alias("c"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema.fields), _FOUND])
    found = numbered.mapInArrow(lambda b: _predict(b, model, switch_penalty), schema)
    known = found.where((F.col("lang_pred") != "und") & (F.col("score") >= min_share))
    return known.select(*[F.col(f"c{columns.index(c)}").alias(c) for c in docs.columns])


def identify_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0) -> DataFrame:
    """Language of every row of ``docs`` (doc_id, text): lang_pred, score and the spans of one language each.

    lang_pred is the language with most of the text and score its share (0 to
    1).  Texts that are null or have no letter get ``und``, score 0 and no
    spans, and so does every text when the model knows no language.  Repeated
    rows give repeated results; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(lambda b: _predict(b, model, switch_penalty), "doc_id long, text string, " + _FOUND).drop("text")
