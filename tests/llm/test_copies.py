"""Large groups of copies: the joins must find every link without writing out every pair."""

from __future__ import annotations

import random

from skyroutes.llm.ngram_join import near_duplicate_groups
from skyroutes.llm.substrings import remove_repeated_passages
from tests.llm import plain


def edited_copies(copies: int, words: int, edits: int, seed: int) -> list[str]:
    """Invented texts: one base text with ``edits`` words replaced in each copy."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for i in range(copies):
        text = list(base)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(words)] = f"x{i}y{rng.randrange(10**6)}"
        out.append(" ".join(text))
    return out


def test_groups_of_edited_copies(spark):
    texts = edited_copies(150, 120, 6, 1) + edited_copies(60, 60, 4, 2) + edited_copies(12, 30, 2, 3) + [None, "", "a", "A", "a b c d e"]
    rows = dict(enumerate(texts))
    found = near_duplicate_groups(spark.createDataFrame(list(rows.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain.near_duplicates(rows)


def test_passage_in_many_texts(spark, monkeypatch):
    monkeypatch.setattr("skyroutes.llm.substrings.MAX_SEGMENTS", 20)
    rng = random.Random(4)
    passage = " ".join(f"p{rng.randrange(10**6)}" for _ in range(50))
    texts = {i: " ".join([f"a{rng.randrange(9)}" for _ in range(30)] + [passage] + [f"b{rng.randrange(9)}" for _ in range(i % 40)]) for i in range(80)}
    texts |= {90: "same " * 36, 91: None, 92: " ", 93: "same " * 35}
    found = remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_removed, plain.sha(r.kept_text)) for r in found.collect()} == plain.without_repeats(texts)
