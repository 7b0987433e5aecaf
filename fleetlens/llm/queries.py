"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.alignment import align_tokens, score_alignment
from fleetlens.llm.html_text import extract_main_text, learn_tag_costs
from fleetlens.llm.language import LanguageModel, identify_languages, learn_languages
from fleetlens.llm.line_spread import remove_widespread_lines
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.ngram_join import near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality_rules import judge_quality
from fleetlens.llm.sharding import shard_documents
from fleetlens.llm.storage import materialize, read_corpus_table
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.tokens import default_pieces, default_tokenizer
from fleetlens.llm.vector_join import nearest_vectors
from fleetlens.llm.whitening import covariances, fit_whitening, vector_sums, whiten
from fleetlens.sources.scratch import work_folder


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back, and tell where each document's ids lie.

    start counts the ids of all documents before it (in doc_id order), n_tokens
    its own with the end id 0, and ids_crc32 is the CRC-32 of those ids.
    """
    path = work_folder(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, default_tokenizer(), end_id=0)
    read = materialize(
        read_token_files(spark, path).select(
            "doc_id", "file", "ids_before", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
        ),
        "token-digest",
    )
    # One row per file of several megabytes: small enough for one ordered running sum.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("file_start"))
    return read.join(files, "file").select(
        "doc_id", (F.col("file_start") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as sequences of at most 2048 tokens, each document closed by id 1, and tell where each piece lies.

    ids_crc32 is the CRC-32 of the piece's ids as they stand in the written sequences.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    packed = materialize(pack_documents(docs, default_tokenizer(), end_id=1, with_ids=True), "packed", "zstd")
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 40 shards of nearly equal bytes, equal texts side by side, and tell what lies in each."""
    placed = shard_documents(read_corpus_table(spark, data_dir, "documents"), shards=40)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents and whether rules learned from the labels keep them."""
    return judge_quality(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))


def _held_out():
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """A language model of the labelled documents, without the fifth that is held out for measuring it."""
    return learn_languages(read_corpus_table(spark, data_dir, "documents").where(~_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether the document was held out from learning."""
    named = identify_languages(read_corpus_table(spark, data_dir, "documents"), language_model(spark, data_dir))
    return named.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


#: Share of all tokens that each kind of document should have in a training corpus.
TARGET_WEIGHTS = {"clean": 0.995, "toxic": 0.005}


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents as clean or toxic."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean")
    return read_corpus_table(spark, data_dir, "labels").select("doc_id", kind.alias("domain"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that clean and toxic text have their target weights; toxic text is never repeated."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, labelled_domains(spark, data_dir), TARGET_WEIGHTS, unrepeated=("toxic",))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more on five-word shingles."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat across sites."""
    return remove_widespread_lines(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_tag_costs(pages))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def _fixed_point(vector: str) -> Column:
    """Entries in steps of 1/1024, moved to positive integers; null for vectors with null or non-finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.try_add(F.floor(c.cast("double") * 1024), F.lit(100_000))))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest components of every embedding, uncorrelated and of variance one.

    deviation is the squared distance to the mean times the squared number of
    vectors (null where it exceeds a long), explained a component's share of
    all variance, and identity_error how far the results' covariance is from
    the identity.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", _fixed_point("embedding").alias("embedding")).where("embedding is not null")
    fitted = fit_whitening(vectors, components=8)
    white = materialize(whiten(vectors, fitted), "whitened")
    results = white.select("vec_id", F.col("whitened").alias("embedding"))
    spread = covariances(results, vector_sums(results)) if fitted else {}
    error = max((float(np.abs(c - np.eye(len(c))).max()) for c in spread.values()), default=0.0)

    def described(dims: int) -> DataFrame:
        w = fitted[dims]
        offsets = F.zip_with("embedding", F.lit([int(s) for s in w.total]), lambda x, s: w.n * x - s)
        squares = F.aggregate(offsets, F.lit(0).cast("bigint"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
        rows = white.where(F.size("embedding") == dims).select("vec_id", squares.alias("deviation"), F.posexplode("whitened"))
        explained = F.lit([float(v / w.trace) for v in w.variances])
        return rows.select(
            "vec_id", (F.col("pos") + 1).alias("component"), F.lit(w.n).cast("bigint").alias("n"), "deviation",
            F.col("col").alias("whitened"), explained[F.col("pos")].alias("explained"), F.lit(error).alias("identity_error"),
        )

    usable = [described(dims) for dims in fitted if len(fitted[dims].variances)]
    none = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return reduce(DataFrame.unionByName, usable) if usable else spark.createDataFrame([], none)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how well their tokens agree with the rest of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_alignment(materialize(align_tokens(docs, default_tokenizer(), default_pieces()), "aligned", "zstd"))
