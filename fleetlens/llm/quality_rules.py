"""Quality filtering of texts by a learned decision list.

Statistics of each text are computed with Spark SQL functions.  From labelled
documents a short list of rules is learned, each a conjunction of thresholds
such as ``symbol_share > 0.12 and mean_word > 7.5``.  Rules are grown on two
thirds of the labelled rows, pruned on the rest and applied as one ordered
conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import materialize

_SPACE = "[ \\t-\\r]+"
_WINDOW = 8

#: Ratios that rules may test.
FEATURES = {
    "mean_word": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "length": "cast(n_words as double)",
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside lambda functions."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of eight words which the text has twice or more."""

    def covered(windows: Column) -> Column:
        same = lambda i, j: F.get(windows, i)["h"].eqNullSafe(F.get(windows, j)["h"])
        twice = F.filter(windows, lambda w, i: ((i > 0) & same(i, i - 1)) | same(i, i + 1))
        places = F.sort_array(F.transform(twice, lambda w: w["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-_WINDOW).alias("last"))
        step = lambda acc, at: F.struct((acc["words"] + F.least(F.lit(_WINDOW), at - acc["last"])).alias("words"), at.alias("last"))
        return F.aggregate(places, start, step, lambda acc: acc["words"])

    def windows(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - _WINDOW)
        return F.sort_array(F.transform(at, lambda i: F.struct(F.xxhash64(F.slice(w, i + 1, _WINDOW)).alias("h"), i.alias("at"))))

    return F.when(F.size(words) > _WINDOW, _let(words, lambda w: _let(windows(w), covered))).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed for every row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: F.translate(line, " \t\n\x0b\f\r", "") != ""
    lines = F.transform(F.filter(F.split(text, "\n"), has_word), lambda line: F.xxhash64(line))
    counted = docs.select(
        F.col("doc_id").cast("long"),
        _let(
            F.filter(F.split(text, _SPACE), lambda w: w != ""),
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeat_words(w).cast("long").alias("n_repeat_words")),
        ).alias("w"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("w.n_words") < 20) | (100 * F.col("w.n_repeat_words") > 30 * F.col("w.n_words"))
    return counted.select(
        "doc_id", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", failed.alias("base_failed")
    )


@dataclass(frozen=True)
class Condition:
    """One threshold on a feature; the value itself is below."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def _all(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


def _precision(bad: float, good: float) -> float:
    return (bad + 1) / (bad + good + 2)


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The condition that best separates bad from good rows, from one count per feature and threshold range."""
    ranges = [
        F.struct(F.lit(f).alias("feature"), sum(((F.col(f) > t).cast("int") for t in ts), F.lit(0)).alias("range"))
        for f, ts in thresholds.items()
    ]
    counts = rows.select("bad", F.inline(F.array(*ranges))).groupBy("feature", "range")
    counted = {(r["feature"], r["range"]): (r["b"], r["n"] - r["b"]) for r in counts.agg(F.sum("bad").alias("b"), F.count("*").alias("n")).collect()}
    best: tuple[float, Condition | None] = (0.0, None)
    for f, ts in thresholds.items():
        all_bad, all_good = (sum(counted.get((f, k), (0, 0))[i] for k in range(len(ts) + 1)) for i in (0, 1))
        bad = good = 0
        for k, t in enumerate(ts):
            bad, good = bad + counted.get((f, k), (0, 0))[0], good + counted.get((f, k), (0, 0))[1]
            for above, b, g in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                # Gain in precision, weighted by the bad rows that stay covered.
                gain = b * (_precision(b, g) - _precision(all_bad, all_good))
                if gain > best[0]:
                    best = (gain, Condition(f, above, t))
    return best


def learn_rules(
    statistics: DataFrame, labels: DataFrame, min_precision: float = 0.9, max_rules: int = 6, max_conditions: int = 3
) -> list[list[Condition]]:
    """Rules that recognise bad documents, in the order to apply them.

    ``labels`` has doc_id and quality (0: bad).  Every labelled row counts.
    A rule stays only if ``min_precision`` of what it covers in the pruning
    third is bad.  Without labels of both kinds there are no rules.
    """
    quality = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = statistics.where("not base_failed").join(quality, "doc_id").select(
        (F.col("quality") == 0).cast("int").alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune"),
        *[F.expr(e).alias(f) for f, e in FEATURES.items()],
    )
    rows = materialize(rows, "labelled-statistics")
    steps = [k / 32 for k in range(1, 32)]
    found = rows.groupBy("bad").agg(*[F.percentile_approx(f, steps, 10000).alias(f) for f in FEATURES]).collect()
    if len(found) < 2:
        return []
    thresholds = {f: sorted({t for r in found for t in r[f]}) for f in FEATURES}
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        left = rows
        for rule in rules:
            left = left.where(~_all(rule))
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            _, condition = _best_condition(left.where(~F.col("prune") & _all(rule)), thresholds)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        ends = range(1, len(rule) + 1)
        counts = left.where("prune").agg(
            *[F.coalesce(F.sum(F.when(_all(rule[:k]), F.lit(v))), F.lit(0)) for k in ends for v in (F.col("bad"), 1 - F.col("bad"))]
        ).first()
        precision = [_precision(counts[2 * k], counts[2 * k + 1]) for k in range(len(rule))]
        keep = precision.index(max(precision)) + 1
        if precision[keep - 1] < min_precision:
            break
        rules.append(rule[:keep])
    return rules


def apply_rules(statistics: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add kept (false if base_failed or if a rule matches) and rule (number of the first match from 1, else null)."""
    rule = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        rule = F.when(_all(rules[k - 1]), F.lit(k)).otherwise(rule)
    features = {f: F.when(~F.col("base_failed"), F.expr(e)) for f, e in FEATURES.items()}
    judged = statistics.withColumns(features).withColumn("rule", F.when(~F.col("base_failed"), rule))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*FEATURES)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text), by rules learned from ``labels``.

    Null and empty texts have no words and fail the base check, as do texts
    under 20 words and those with over 30 % repeated words.  Repeated rows get
    equal results.  Labels that contradict each other count as bad.  Empty
    tables give no rows or, for labels, no rules.
    """
    statistics = materialize(text_statistics(docs), "text-statistics")
    return apply_rules(statistics, learn_rules(statistics, labels))
