"""Removal of lines that appear on many sites (boilerplate, notices, reposted passages).

How many distinct sites a line appears on is estimated by a HyperLogLog
sketch per line, merged from one sketch per task.  Estimates close to the
threshold are replaced by exact distinct counts.  The line stays in the document that has it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import materialize

#: Estimates within this share of the threshold are counted exactly; a sketch of 2**12 registers errs by about 2 %.
_UNSURE = 0.2
#: White space that separates words and does not count at the ends of a line.
_SPACE = " \t\n\v\f\r"


def _words(line):
    return F.size(F.filter(F.split(line, "[ \\t-\\r]+"), lambda w: w != ""))


def widespread_lines(lines: DataFrame) -> DataFrame:
    """(line, first_doc): the lines in ``lines`` (line, site, doc_id, min_sites) on at least ``min_sites`` sites, with their first doc_id."""
    # Every task sends one sketch per line, however often the line stands there.
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", 12)).alias("sites"), F.min("doc_id").alias("first_doc"), F.max("min_sites").alias("min_sites")
    )
    margin = F.greatest(F.lit(1.0), _UNSURE * F.col("min_sites"))
    found = materialize(sketched.where(F.col("sites") >= F.col("min_sites") - margin), "line-sketches")
    unsure = F.col("sites") <= F.col("min_sites") + margin
    sites = lines.join(found.where(unsure).select("line"), "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("exact"))
    exact = found.where(unsure).join(sites, "line").where("exact >= min_sites")
    return found.where(~unsure).select("line", "first_doc").unionByName(exact.select("line", "first_doc"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = 3, min_words: int = 5, max_share: float = 1.0) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) without lines that appear on ``min_sites`` sites or more.

    Lines are compared without white space of any kind at their ends; blank ones stay.
    Short lines also repeat by chance: each word that a line has less than
    ``min_words`` asks for ``min_sites`` more sites.  The document with the smallest doc_id keeps it.  A document
    that would lose more than ``max_share`` of its words stays whole.  Two
    columns are added, in place of any with these names: removed_lines and removed_chars.

    Null and empty texts come back as they are.  A null source is a site of
    its own.  Repeated rows are treated alike; where only rows without doc_id
    have a line, it stays.  An empty table gives an empty table.
    """
    line_hash = lambda line: F.xxhash64(F.trim(line, F.lit(_SPACE)))
    text_key = F.xxhash64("doc_id", "text")
    rows = docs.where("text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("source", F.lit("\0"))).alias("site"),
        text_key.alias("text_key"), F.explode(F.split("text", "\n")).alias("content"),
    )
    words = _words(F.col("content"))
    needed = (F.lit(min_sites) * (1 + F.greatest(F.lit(0), min_words - words))).alias("min_sites")
    lines = materialize(
        rows.where(words > 0).select("doc_id", "site", "text_key", line_hash(F.col("content")).alias("line"), needed), "lines"
    )
    # Written first, so that Spark knows how many there are and sends them to the lines where they are few.
    wide = materialize(widespread_lines(lines.select("line", "site", "doc_id", "min_sites")), "wide-lines")
    gone = lines.select("line", "doc_id", "text_key").join(wide, "line").where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    gone = gone.groupBy("text_key").agg(F.collect_set("line").alias("_gone"))
    names = [c for c in docs.columns if c not in ("removed_lines", "removed_chars")]
    kept = F.array_join(F.filter(F.split("d.text", "\n"), lambda x: ~F.array_contains("_gone", line_hash(x))), "\n")
    joined = docs.withColumn("_text_key", text_key).alias("d").join(gone.alias("g"), F.col("_text_key") == F.col("g.text_key"), "left")
    cleaned = joined.withColumn("_cut", F.when(F.col("_gone").isNotNull(), kept))
    if max_share < 1:
        enough = _words(F.col("_cut")) >= (1 - max_share) * _words(F.col("d.text"))
        cleaned = cleaned.withColumn("_cut", F.when(enough, F.col("_cut")))
    cleaned = cleaned.withColumn("_kept", F.coalesce("_cut", "d.text"))
    n_lines = lambda c: F.when(c == "", 0).otherwise(F.size(F.split(c, "\n")))
    return cleaned.select(
        *[F.col("_kept").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in names],
        F.when(F.col("_cut").isNull(), 0).otherwise(n_lines(F.col("d.text")) - n_lines(F.col("_kept"))).cast("long").alias("removed_lines"),
        F.coalesce(F.length("d.text") - F.length("_kept"), F.lit(0)).cast("long").alias("removed_chars"),
    )
