"""The operators of this package applied to the whole tables of a folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.llm import collocations, decontamination, fill_in_middle, language, licences, ngram_join, packing, pii, quality, substrings, vector_duplicates

#: Notice phrases reported by word position in ``licence_notices``.
REPORTED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out of training to measure accuracy."""
    docs = _documents(spark, folder, "doc_id", "text", "lang")
    out = language.held_out(F.col("doc_id"))
    model = language.fit_language_model(docs.where(~out))
    return language.identify_language(docs.select("doc_id", "text", out.alias("held_out")), model).drop("text")


def _span_list(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document as spans, with counts and a digest of the strict ones."""
    docs = _documents(spark, folder, "doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_span_model(docs))
    return found.select(
        "doc_id",
        *(F.expr(f"bigint(size(filter(strict_spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(_span_list("strict_spans"), 256).alias("base_sha256"),
        _span_list("spans").alias("spans"),
        F.expr("bigint(size(filter(spans, s -> s.kind = 'secret')))").alias("n_secret"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept; trusted texts are those labelled as good."""
    docs = _documents(spark, folder, "doc_id", "text")
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return quality.judge_quality(docs, quality.fit_ngram_ratio(docs, trusted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return ngram_join.near_duplicate_groups(_documents(spark, folder, "doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens packed into training sequences.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_sequences(packing.tokenised_pieces(_documents(spark, folder, "doc_id", "text"), tokenizer))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with the places of the three most used notices."""
    found = licences.scan_licences(_documents(spark, folder, "doc_id", "text"))
    reported = ", ".join(f"'{p}'" for p in REPORTED_PHRASES)
    found = found.withColumn("base", F.expr(f"filter(notices, n -> n.phrase in ({reported}))"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "permissive",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and whether they contaminate it."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_benchmark_text(_documents(spark, folder, "doc_id", "text"), items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are removed."""
    found = substrings.remove_repeated_passages(_documents(spark, folder, "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for infilling, as lengths and digests of the result and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_documents(spark, folder, "doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    return collocations.mine_collocations(_documents(spark, folder, "lang", "text"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups among all embeddings with a cosine of 0.95 or more, whatever their labels."""
    return vector_duplicates.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
