"""Language identification by known words first, then by character n-grams.

A word seen in training adds its log frequency in each language.  An unseen
word falls back to its longest character n-grams that training knows, five
characters first, then four, down to single ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.text import arrow_map, mix, prepare_workers, span_hashes, window_hashes

#: About so many labelled documents are read for training; each language has an equal quota, and what one leaves over goes to the others.
MAX_TRAINING_DOCUMENTS = 10_000
#: Words kept, and n-grams of each length; those come first that are most frequent within any one language.
MAX_WORDS, MAX_NGRAMS = 100_000, 20_000
NGRAM_SIZES = (5, 4, 3, 2, 1)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Per n-gram size (0: whole words) the known hashes in order and their centred log frequency by language."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether it is a letter, and a hash."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return letters, mix(np.arange(1, 0x110001, dtype=np.uint64))


def _letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts, starts and ends of their words, and each text's first word."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le"), np.uint32)
    edge = np.diff(np.concatenate([[0], _characters()[0][codes].view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    bounds = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    return codes, starts, ends, np.searchsorted(starts, bounds)


def _word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(codes, starts, ends, _characters()[1])


def _table(rows: pa.Table, languages: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the counted strings in order, with log frequency by language less its mean."""
    if not rows.num_rows:
        return np.zeros(0, np.uint64), np.zeros((0, len(languages)), np.float32)
    codes, starts, ends, _ = _letter_runs(rows["gram"].to_pylist())
    hashes = _word_hashes(codes, starts, ends) if not size else window_hashes(_characters()[1][codes], size)[starts]
    counts = np.full((rows.num_rows, len(languages)), 0.5)
    by_lang = rows["by_lang"].combine_chunks()
    row = np.repeat(np.arange(rows.num_rows), pc.list_value_length(by_lang).to_numpy())
    entries = by_lang.flatten()
    counts[row, pc.index_in(entries.field("lang"), pa.array(languages)).to_numpy()] += entries.field("n").to_numpy()
    logs = np.log(counts / counts.sum(axis=0))
    order = np.argsort(hashes)
    return hashes[order], (logs - logs.mean(axis=1, keepdims=True))[order].astype(np.float32)


def _shares(counts: dict[str, int], limit: int) -> dict[str, float]:
    """The share of each language's documents to read, so that all have the same quota and ``limit`` in total."""
    shares = {}
    for done, (name, n) in enumerate(sorted(counts.items(), key=lambda x: x[1])):
        quota = min(n, limit / (len(counts) - done))
        shares[name], limit = quota / n, limit - quota
    return shares


def _by_language(values: dict[str, float]) -> Column:
    """The value of the row's language."""
    return F.element_at(F.create_map(*(F.lit(x) for name, value in values.items() for x in (name, float(value)))), F.col("lang"))


def _top_grams(counts: DataFrame, sizes: dict[str, int], limit: int) -> pa.Table:
    """The strings most frequent within any language, with their counts by language; no more than ``limit`` reach the driver."""
    top = counts.groupBy("gram").agg(
        F.collect_list(F.struct("lang", "n")).alias("by_lang"), F.max(F.col("n") / _by_language(sizes)).alias("top")
    )
    return top.orderBy(F.desc("top"), "gram").limit(limit).select("gram", "by_lang").toArrow()


def fit_language_model(labelled: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn word and n-gram frequencies from ``text`` and ``lang``.

    Rows without a language teach nothing.  Of more than ``max_documents``
    rows each language gives the same number, or all it has, by a hash of the text.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    known = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(known)
    if not languages:
        return LanguageModel([], {})
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < _by_language(_shares(known, max_documents)) * (1 << 40))
    words = (
        sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), r'(\p{L}+)', 1)")).alias("gram"))
        .groupBy("gram", "lang")
        .agg(F.count("*").alias("n"))
        .persist()
    )
    sizes = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        sizes = dict.fromkeys(languages, 1)
    tables = {0: _table(_top_grams(words, sizes, MAX_WORDS), languages, 0)}
    for size in NGRAM_SIZES:
        grams = F.expr(f"transform(sequence(1, length(gram) - {size - 1}), i -> substring(gram, i, {size}))")
        counted = (
            words.where(F.length("gram") >= size)
            .select("lang", "n", F.explode(grams).alias("gram"))
            .groupBy("gram", "lang")
            .agg(F.sum("n").alias("n"))
        )
        tables[size] = _table(_top_grams(counted, sizes, MAX_NGRAMS), languages, size)
    words.unpersist()
    return LanguageModel(languages, tables)


def _find(table: tuple[np.ndarray, np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = table[0]
    if not len(keys):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return at, keys[at] == values


def _score_words(model: LanguageModel, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per word with its evidence for each language."""
    scores = np.zeros((len(starts), len(model.languages)), np.float32)
    at, known = _find(model.tables[0], _word_hashes(codes, starts, ends))
    scores[known] = model.tables[0][1][at[known]]
    left = np.flatnonzero(~known)
    hashes = _characters()[1][codes]
    for size in NGRAM_SIZES:
        if not len(left):
            break
        count = np.maximum(ends[left] - starts[left] - size + 1, 0)
        word = np.repeat(np.arange(len(left)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + starts[left][word]
        at, known = _find(model.tables[size], window_hashes(hashes, size)[place])
        word, at = word[known], at[known]
        seen = np.bincount(word, minlength=len(left))
        for k in range(len(model.languages)):
            total = np.bincount(word, weights=model.tables[size][1][at, k], minlength=len(left))
            scores[left, k] = total / np.maximum(seen, 1)
        left = left[seen == 0]
    return scores


def _predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    codes, starts, ends, first = _letter_runs([t or "" for t in texts])
    words = _score_words(model, codes, starts, ends)
    n = np.diff(first)
    total = np.stack([_sum_by_text(words[:, k], first) for k in range(len(model.languages))], axis=1)
    total /= np.sqrt(np.maximum(n, 1))[:, None]
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    names = [model.languages[b] if has else UNKNOWN for b, has in zip(best.tolist(), (n > 0).tolist())]
    return names, np.where(n > 0, odds.max(axis=1) / odds.sum(axis=1), 0.0)


def _sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from each whole text.

    A null text, one without a letter, or a model that learned no language
    gives ``und`` with score 0.  Letters that training never saw leave all
    languages equally likely, so the score is low.  Equal texts get equal
    results; input columns with these two names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    prepare_workers(spark)
    sent = spark.sparkContext.broadcast(model)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def predict(part: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = _predict(sent.value, part.column("text").to_pylist())
        return pa.RecordBatch.from_arrays(
            [*part.columns, pa.array(names, pa.string()), pa.array(scores)], [*part.schema.names, "lang_pred", "score"]
        )

    return docs.mapInArrow(arrow_map(predict), f"{types}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that training leaves out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
