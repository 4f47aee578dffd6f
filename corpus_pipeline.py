"""From raw documents to packed training sequences, stage by stage.

``run`` applies the stages to the table ``documents``. Every stage but the last returns
documents again, and its result is written to the shared work folder before the next
one starts, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgrisk.llm.languages import UNKNOWN, has_letter, identify_languages, learn_languages
from pkgrisk.llm.mixing import mix_sources
from pkgrisk.llm.near_duplicates import near_duplicates
from pkgrisk.llm.packing import pack_documents
from pkgrisk.llm.queries import SOURCE_WEIGHTS, token_ranks
from pkgrisk.llm.repeated_passages import remove_repeats, repeated_passages
from pkgrisk.tables import materialize, read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without letters, and those that no language codes better than raw bytes.

    If no document names its language, there is nothing to code with, and all texts with letters stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(has_letter("text"))
    found = identify_languages(docs, model)
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("bits_per_byte") >= 8)).select("doc_id")
    rejected = materialize(rejected, "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    dropped = near_duplicates(docs, shingle_words=5, percent=80).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave every passage of 50 words or more in the first document that holds it."""
    spans = materialize(repeated_passages(docs, least_words=50), "spans")
    left = remove_repeats(docs, spans)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights; rows that share an id are repeated alike."""
    mixed = mix_sources(docs, weights=SOURCE_WEIGHTS, total=1.5, max_epochs=2.0)
    mixed = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("repeats").cast("int").alias("_repeats"))
    times = F.explode(F.array_repeat(F.lit(0), F.col("_repeats"))).alias("_time")
    found = docs.join(mixed, F.col("doc_id").eqNullSafe(F.col("_id")))
    return found.select(*docs.columns, times).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in token sequences of 2048; a row is a piece with its token ids and its place."""
    return pack_documents(docs, token_ranks(), capacity=2048)


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
