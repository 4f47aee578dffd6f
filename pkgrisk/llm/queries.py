"""The operators applied to whole tables with their production parameters.

Each function takes the session and the folder that holds the tables and returns one
row per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import fresh_dir, read_table
from .archives import read_archives, write_archives
from .exact_duplicates import exact_duplicates
from .filter_audit import audit_filters, document_failures
from .languages import identify_languages, learn_languages
from .manifest import fold_path, merkle_proofs, record_digest
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .nearest import nearest_neighbours
from .packing import pack_documents
from .repeated_passages import repeated_passages
from .scoring import score_texts
from .url_rules import UrlRule, judge_urls, url_parts
from .vector_duplicates import vector_duplicates

#: Weights that sources take in turn, in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)

#: Hosts and paths with a fixed verdict.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def token_ranks(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def fold(folds: int) -> Column:
    """The part from 0 to ``folds`` - 1 that a document belongs to by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A mix of 1.5 times all words, in which no source is repeated more than twice."""
    docs = read_table(spark, root, "documents")
    return mix_sources(docs, weights=SOURCE_WEIGHTS, total=1.5, max_epochs=2.0)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in token sequences of 2048."""
    packed = pack_documents(read_table(spark, root, "documents"), token_ranks(), capacity=2048)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, by two-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2, percent=80)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict; a url whose page shows a document of low quality or a toxic one is a bad example."""
    pages, labels = read_table(spark, root, "pages"), read_table(spark, root, "labels")
    shown = F.regexp_extract(url_parts("url")[1], r"/(\d{1,18})\b", 1).try_cast("long")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id").select("url", bad.alias("blocked"))
    return judge_urls(pages, URL_RULES, labelled)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = fold(5) == 0
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a byte model and a word model; a seventh is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = fold(7) == 2
    found = score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links and group at a cosine of 0.95."""
    return vector_duplicates(read_table(spark, root, "embeddings"), cosine=0.95)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record as read back from the archives that this call writes to the shared work folder."""
    index = write_archives(read_table(spark, root, "pages"), fresh_dir(spark, "archives"))
    return read_archives(index, payloads=False).drop("payload")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of at least 50 words that several documents hold."""
    return repeated_passages(read_table(spark, root, "documents"), least_words=50)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that differ in white space at most, and which of them stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from every source, in each order of the filters; A to E name them in ``filter_order``."""
    letters = {"short": "A", "repetitive": "B", "shouted": "C", "symbols": "D", "copied": "E"}
    failures = document_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    failures = failures.withColumnsRenamed(letters)
    found = audit_filters(failures, list(letters.values()), lost=["good", "toxic"])
    return found.withColumn("filter_order", F.concat_ws("", "filter_order"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof in a manifest of all documents, tried on texts of which half have lost their line breaks."""
    docs = read_table(spark, root, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    cut = F.when(fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    digest, tampered = record_digest(*fields, F.col("text")), record_digest(*fields, cut)
    records = docs.select("doc_id", F.col("source").alias("collection"), digest.alias("digest"), tampered.alias("tampered"))
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    found = merkle_proofs(records, ["doc_id"]).withColumn("folded_root", fold_path(F.col("tampered"), F.col("path")))
    return found.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
