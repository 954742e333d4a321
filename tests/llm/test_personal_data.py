"""Mail proposals against Python's own regular expressions, and redaction of odd rows."""

from __future__ import annotations

import re
import time

from skyroutes.llm import pii
from tests.llm import plain

# Invented addresses and numbers.
TEXTS = [
    None,
    "",
    "write to ann.lee [at] example [dot] org or bob@example.com today",
    "write to ann.lee [at] example [dot] org or bob@example.com today",
    "carl at example dot net, dora(at)example.org, eve @ example . com",
    "we met at noon. Then at home, at last",
    "a@b and c at d, nothing more",
    "é" * 50 + " zoë at example.org " + "x" * 5000,
]


def _docs(spark):
    rows = [(i // 2, text, "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_every_mail_like_match_is_proposed(spark):
    found = pii._with_proposals(_docs(spark).where("text is not null")).select("text", "proposed").collect()
    assert len(found) == len(TEXTS) - 1
    for row in found:
        expected = [m.span() for m in re.finditer(pii.PROPOSALS["email"], row.text)]
        assert [(c.start, c.end) for c in row.proposed if c.kind == "email"] == expected, row.text


def test_redaction_keeps_rows_and_other_text(spark):
    model = pii.fit_span_model(_docs(spark).limit(0))
    assert model is None
    rows = pii.redact(pii.find_personal_data(_docs(spark), model)).collect()
    expected = [t and t.replace("bob@example.com", "<EMAIL>") for t in TEXTS]
    assert sorted((r.text for r in rows), key=str) == sorted(expected, key=str)


def test_numbers_that_look_like_cards_are_left_alone(spark):
    """Phones are easy to tell, failed card numbers are not; the former must not lower the bar for the latter."""
    # Invented numbers: each card-like one is followed by one that differs in its check digit only.
    stems = [str(4_000_123_400_005_678 + 7_919_317 * i)[:15] for i in range(80)]
    good = [n for stem in stems for n in (stem + str(digit) for digit in range(10)) if plain.strict_spans(n)]
    bad = [str(int(n) // 10 * 10 + (int(n) + 3) % 10) for n in good]
    texts = [f"paid with {n} today, call +44 20 7946 {1000 + i} again" for i, n in enumerate(good + bad)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(docs, pii.fit_span_model(docs)).select("text", "spans").collect()
    assert len(found) == 160
    for row in found:
        assert [s.kind for s in row.spans] == (["card", "phone"] if any(n in row.text for n in good) else ["phone"])


def test_unprefixed_phones_and_spelt_out_addresses_are_found(spark):
    # Invented numbers and addresses; every tenth text holds them in a form that the strict patterns miss.
    planted = ["reach me on (212) 555-{n} soon", "reach me on 212-555-{n} soon", "ask ann.lee{n} at example dot org for it", "ask bob{n} [at] mail [dot] example [dot] com for it"]
    plain_ones = ["reach me on +1 (646) 555-{n} soon", "ask eve.fox{n}@mail.example.com for it", "order no. 4155{n}{n} was late", "we met at noon{n}. Then we left", "token a9f{n}{n}{n}b7 expired"]
    texts = [(planted[i // 10 % 4] if i % 10 == 0 else plain_ones[i % 5]).format(n=1000 + i) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs, pii.fit_span_model(docs)).collect()}
    expected = [r"\(?212.*\d(?= soon)", r"\(?212.*\d(?= soon)", r"ann.*org", r"bob.*com"]
    for i, text in enumerate(texts):
        spans = [text[s.start : s.end] for s in found[i].spans]
        if i % 10 == 0:
            assert spans == [re.search(expected[i // 10 % 4], text)[0]]
        else:
            assert found[i].spans == found[i].strict_spans, text


def test_long_texts_take_seconds(spark):
    # Made-up texts of a megabyte: one run of letters or digits, and numbers that are all cards, addresses or neither.
    texts = ["x" * 1_000_000 + " a@b.c", "7" * 1_000_000, "4111111111111111, " * 55_000, "10.0.0.1 " * 110_000, "1234 " * 200_000, "a.b@c.de " * 110_000, "a@" * 500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    start = time.monotonic()
    found = {r.doc_id: r.n for r in pii.find_personal_data(docs, None).selectExpr("doc_id", "size(strict_spans) as n").collect()}
    assert time.monotonic() - start < 60
    assert found == {0: 1, 1: 0, 2: 55_000, 3: 110_000, 4: 0, 5: 110_000, 6: 0}


def test_credentials_and_clashing_columns(spark):
    # Made-up credentials.
    texts = ['x token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" y', "API_KEY: AbCd1234_EfGh5678+", "the token = short", "no name: 9b0b3c6a43eb78aa99cbd7049c572391524f37a8"]
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], "doc_id long, text string, strict string, proposed string, whole string")
    rows = pii.find_personal_data(docs, None).orderBy("doc_id").collect()
    assert [[r.text[s.start : s.end] for s in r.spans if s.kind == "secret"] for r in rows] == [[texts[0][11:51]], ["AbCd1234_EfGh5678+"], [], []]
    assert all((r.strict, r.proposed, r.whole) == ("a", "b", "c") for r in rows)


def test_every_text_is_learnt_from(spark):
    """Few of many texts hold anything to learn from, and they are the last by their hash."""
    # Invented numbers.
    taught = spark.range(400).selectExpr("concat('call +1 (646) 555-', 1000 + id, ' or see 4155 ', id, ' 77 ', 1000 + id, ' today') as text")
    taught = taught.where("pmod(xxhash64(text), 1000000) >= 500000")
    model = pii.fit_span_model(spark.range(60_000).selectExpr("concat('nothing here ', id) as text").union(taught))
    assert model is not None and "phone" in model.thresholds
