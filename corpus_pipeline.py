"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other
tables, and returns a DataFrame.  Its result is written as Parquet and read
back before the next stage starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.llm import decontamination, language, ngram_join, packing, pii
from skyroutes.session import materialize

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5
#: Near duplicates share this much of their word n-grams.
DUPLICATE_WORDS, DUPLICATE_PERCENT = 5, 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or in no language that the labelled documents teach."""
    found = language.identify_language(docs, language.fit_language_model(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id, once.

    Rows are told apart by a hash of all their columns, so documents without an
    id, or with one that others have too, are grouped by their own text.
    """
    keyed = docs.withColumn("row_key", F.xxhash64(*(F.struct(F.col(c).isNull(), c) for c in docs.columns)))
    groups = ngram_join.near_duplicate_groups(
        keyed.select(F.col("row_key").alias("doc_id"), "text"), size=DUPLICATE_WORDS, percent=DUPLICATE_PERCENT
    )
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct().join(keyed.select("row_key", "doc_id").distinct(), "row_key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark table."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.find_benchmark_text(docs, items).where("not contaminated").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; the character count follows."""
    redacted = pii.redact(pii.find_personal_data(docs, pii.fit_span_model(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack what is left; see ``packing.pack_sequences`` for the columns."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_sequences(packing.tokenised_pieces(docs, tokenizer))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
