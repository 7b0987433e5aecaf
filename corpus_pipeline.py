"""Preparing a document corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and its result is
written before the next stage starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import language, queries
from fleetlens.llm.line_spread import remove_widespread_lines
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.ngram_join import near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.storage import materialize, read_corpus_table
from fleetlens.llm.tokens import default_tokenizer

#: Documents whose main language has a smaller share of the text are rejected.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language."""
    return language.keep_known_languages(docs, queries.language_model(spark, sf_dir), MIN_LANGUAGE_SHARE)


def _without_widespread_lines(docs: DataFrame, max_share: float = 1.0) -> DataFrame:
    """``docs`` without lines that repeat across sites, and without documents that consist of nothing else."""
    cleaned = remove_widespread_lines(docs, max_share=max_share).where("removed_lines = 0 or trim(text) != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat across sites.

    A document with most of its words in such lines may be a copy.  It stays
    whole here, so that it is still recognised as a near duplicate.
    """
    return _without_widespread_lines(docs, max_share=0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Lines that repeat across sites even without the copies are boilerplate of
    documents that had stayed whole, and are removed now.
    """
    copies = materialize(near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct(), "copies")
    single = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return _without_widespread_lines(single).dropDuplicates(["doc_id", "text"])


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each document as often as the target weights ask for, and surely toxic ones never."""
    # Kept as one column, so that no name among them clashes with those of the mixing.
    whole = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    labels = queries.labelled_domains(spark, sf_dir)
    mixed = mix_sources(whole, labels, queries.TARGET_WEIGHTS, keep=("document",), unrepeated=("toxic",), unused=("toxic",))
    used = mixed.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return used.select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens, with the token ids of every piece."""
    return pack_documents(docs, default_tokenizer(), end_id=1, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("boilerplate lines", remove_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("target weights", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
