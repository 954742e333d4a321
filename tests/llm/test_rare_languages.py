"""A language with few documents is learned however many the others have."""

from __future__ import annotations

import random

from skyroutes.llm import language


def test_language_with_few_documents(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_WORDS", 300)
    monkeypatch.setattr(language, "MAX_NGRAMS", 300)
    rng = random.Random(5)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "abcdefgz"}  # invented languages that share letters

    def text(name: str) -> str:
        return " ".join("".join(rng.choices(letters[name], k=4)) for _ in range(60))

    rows = [(text(name), name) for name, n in (("aa", 1500), ("bb", 1500), ("cc", 6)) for _ in range(n)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), max_documents=60)
    asked = [(text(name), name) for name in letters for _ in range(20)]
    found = language.identify_language(spark.createDataFrame(asked, "text string, lang string"), model).collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found]
    assert language._shares({"aa": 1500, "bb": 1500, "cc": 6}, 60) == {"cc": 1.0, "aa": 27 / 1500, "bb": 27 / 1500}
