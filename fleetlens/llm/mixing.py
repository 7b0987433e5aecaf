"""Mixing a corpus to target weights per domain, where each document belongs to domains in part.

Words that tell domains apart, learned from labelled documents, give each
document a probability per domain.  Projected-gradient least squares then finds
a non-negative rate for each document, as close to 1 as possible, such that the
expected tokens per domain match the targets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import materialize

#: A word tells a domain if it is surely e ** _TELLING times as frequent there as elsewhere.
_TELLING = 3.0
#: Standard errors taken off a word's weight before it counts as sure.
_ERRORS = 1.64
#: Rates this close to a whole number are rounded to it, so that a slight correction neither drops nor repeats documents.
_SLACK = 0.03
#: A document belongs to a domain surely from this probability on.
_SURE = 0.95


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}]+"), lambda w: w != "")


def _hashes(text: str) -> Column:
    return F.array_distinct(F.transform(_words(text), lambda w: F.xxhash64(w)))


def learn_domains(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[list[str], np.ndarray, dict[int, list[float]]]:
    """Domains, the log-share of each among texts without telling words, and the weight of every telling word's hash per domain.

    Learned from up to about ``max_rows`` labelled rows.
    """
    named = labels.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    share = min(1.0, max_rows / max(1, named.count()))
    sample = named.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = materialize(docs.select("doc_id", "text").join(sample, "doc_id").select("domain", _hashes("text").alias("words")), "labelled")
    sizes = {r["domain"]: r["count"] for r in texts.groupBy("domain").count().collect()}
    domains, total = sorted(sizes), sum(sizes.values())
    if not domains:
        raise ValueError("no labelled documents to learn domains from")
    counts = texts.select("domain", F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.count("*").alias("n"), *[F.count_if(F.col("domain") == d).alias(f"in_{k}") for k, d in enumerate(domains)])
    weights = []
    for k, d in enumerate(domains):
        inside, outside = F.col(f"in_{k}") + 0.5, F.col("n") - F.col(f"in_{k}") + 0.5
        ratio = F.log(inside / (sizes[d] + 1)) - F.log(outside / (total - sizes[d] + 1))
        sure = ratio - _ERRORS * F.sqrt(1 / inside + 1 / outside)
        weights.append(F.when(sure >= _TELLING, sure).otherwise(0.0))
    telling = counts.where("n >= 5").select("word", F.array(*weights).alias("weights")).where(F.array_max("weights") > 0)
    table = {r["word"]: list(r["weights"]) for r in telling.collect()}
    plain = texts.where(F.size(_telling(table)) == 0).groupBy("domain").count().collect()
    plain = {r["domain"]: r["count"] for r in plain}
    shares = np.array([plain.get(d, 0) + 0.5 for d in domains])
    return domains, np.log(shares / shares.sum()), table


def _telling(table: dict[int, list[float]]) -> Column:
    """The telling ones among the hashes in column ``words``."""
    return F.filter("words", lambda w: w.isin(list(table)))


def _posteriors(priors: np.ndarray, table: dict[int, list[float]]) -> Column:
    """Probability of each domain for the column ``telling``."""
    keys = F.lit(list(table) or [0])

    def score(k: int) -> Column:
        values = F.lit([w[k] for w in table.values()] or [0.0])
        return F.aggregate("telling", F.lit(float(priors[k])), lambda acc, w: acc + F.get(values, (F.array_position(keys, w) - 1).cast("int")))

    odds = lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s)))
    share = lambda o: F.transform(o, lambda x: x / F.aggregate(o, F.lit(0.0), lambda a, b: a + b))
    return F.transform(F.array(F.array(*[score(k) for k in range(len(priors))])), lambda s: F.transform(F.array(odds(s)), share)[0])[0]


def fit_rates(rows: DataFrame, target: np.ndarray, limit: Column, rounds: int = 20, tolerance: float = 1e-3) -> Column:
    """The rate of each row of ``rows`` (tokens, p), at most ``limit``, as an expression; one sum over all rows per round."""
    k = len(target)
    p = [F.col("p")[i] for i in range(k)]
    cells = [F.sum(F.col("tokens") * p[i] * p[j]) for i in range(k) for j in range(k)]
    curve = np.array([x or 0.0 for x in rows.agg(*cells).first()]).reshape(k, k)
    step = np.linalg.pinv(curve + np.eye(k) * 1e-9 * max(np.trace(curve), 1e-9))
    rate = F.lit(1.0)
    for _ in range(rounds):
        reached = np.array([x or 0.0 for x in rows.agg(*[F.sum(F.col("tokens") * p[i] * rate) for i in range(k)]).first()])
        if np.abs(reached - target).max() <= tolerance * target.sum():
            break
        change = step @ (reached - target)
        rate = F.least(limit, F.greatest(F.lit(0.0), rate - sum((p[i] * float(change[i]) for i in range(k)), F.lit(0.0))))
    return rate


def mix_sources(
    docs: DataFrame, labels: DataFrame, weights: dict[str, float], max_labelled: int = 20_000, keep: tuple[str, ...] = (),
    unrepeated: tuple[str, ...] = (), unused: tuple[str, ...] = (),
) -> DataFrame:
    """How often to use each row of ``docs`` (doc_id, text) so that domains have the given shares of all tokens.

    ``labels`` has doc_id and domain; the classifier learns from a fixed
    subset of about ``max_labelled`` of them.  The total is
    such that the domain with the largest weight is used once.  Returns doc_id, the columns in ``keep``,
    tokens (words), domain (the likeliest), rate and copies: the rate rounded
    up or down by a hash of the row, so that sums over many rows match.

    Documents of the domains in ``unrepeated`` are used once at most, even where
    that leaves such a domain below its share.  Documents that surely belong to
    a domain in ``unused`` get the rate 0, whatever the totals are.

    Null and empty texts have no tokens and keep the rate of their prior.
    Repeated rows are separate documents with equal rates.  An empty table
    gives no rows; labels without any domain are an error.
    """
    if docs.isEmpty():
        schema = "tokens long, domain string, rate double, copies int"
        return docs.select("doc_id", *keep, F.from_json(F.lit("{}"), schema).alias("r")).select("doc_id", *keep, "r.*")
    domains, priors, table = learn_domains(docs, labels, max_labelled)
    rows = docs.select("doc_id", *keep, F.xxhash64("doc_id", "text").alias("draw"), F.size(_words("text")).cast("long").alias("tokens"), _hashes("text").alias("words"))
    rows = rows.select("doc_id", *keep, "draw", "tokens", _telling(table).alias("telling"))
    rows = rows.select("doc_id", *keep, "draw", "tokens", _posteriors(priors, table).alias("p"))
    rows = materialize(rows, "posteriors")
    there = np.array([x or 0.0 for x in rows.agg(*[F.sum(F.col("tokens") * F.col("p")[k]) for k in range(len(domains))]).first()])
    wanted = np.array([weights.get(d, 0.0) for d in domains])
    if wanted.sum() <= 0:
        raise ValueError("no labelled domain has a target weight")
    wanted = wanted / wanted.sum()
    # The main domain is used once; the others follow from it.
    total = there[wanted.argmax()] / wanted.max()
    # A domain that can't be repeated has no more tokens than there are.
    target = np.array([min(w, t) if d in unrepeated else w for d, w, t in zip(domains, wanted * total, there, strict=True)])
    likeliest = F.array_position("p", F.array_max("p"))
    once = likeliest.isin([k for k, d in enumerate(domains, 1) if d in unrepeated])
    rate = fit_rates(rows.select("tokens", "p"), target, F.when(once, 1.0).otherwise(float("inf")))
    for k, d in enumerate(domains):
        if d in unused:
            rate = F.when(F.col("p")[k] >= _SURE, 0.0).otherwise(rate)
    draw = F.pmod("draw", F.lit(1 << 30)) / F.lit(float(1 << 30))
    names = F.array(*[F.lit(d) for d in domains])
    rated = rows.withColumn("rate", rate).withColumn("domain", F.get(names, (likeliest - 1).cast("int")))
    drawn = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")
    copies = F.when(F.abs(F.col("rate") - F.round("rate")) <= _SLACK, F.round("rate")).otherwise(drawn).cast("int")
    return rated.select("doc_id", *keep, "tokens", "domain", "rate", copies.alias("copies"))
