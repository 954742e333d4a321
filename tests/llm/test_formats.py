"""Licence expressions, damaged archives and preference records, against rows and plain versions made up here."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from skyroutes.llm import licences, substrings
from skyroutes.llm.arc import convert_arc, damaged_parts, read_arc, read_warc
from skyroutes.llm.preferences import format_preferences


@pytest.mark.parametrize(
    "text, postfix",
    [
        ("MIT or see the LICENSE file", "MIT"),
        ("see LICENSE", ""),
        ("MIT AND (Apache-2.0 OR BSD-3-Clause) */", "MIT Apache-2.0 BSD-3-Clause OR AND"),
        ("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT", "GPL-2.0-only Classpath-exception-2.0 WITH MIT OR"),
        ("GPL-2.0+ WITH care", "GPL-2.0+"),
        ("(MIT OR see", ""),
        ("LicenseRef-Own.", "LicenseRef-Own"),
        ("Apache-2.0. All of it", "Apache-2.0"),
        ("", ""),
    ],
)
def test_prose_is_no_licence(text, postfix):
    assert " ".join(licences.to_postfix(text)) == postfix


def test_expressions_follow_boolean_logic():
    names = ("MIT", "ISC", "Zlib", "X11")
    for a, b, c in itertools.product(("and", "or"), repeat=3):
        for form in ("{} {} {} {} {} {} {}", "({} {} {}) {} {} {} {}", "{} {} ({} {} {}) {} {}", "{} {} ({} {} ({} {} {}))"):
            parts = [names[0], a, names[1], b, names[2], c, names[3]]
            postfix = licences.to_postfix(form.format(*(p.upper() if p in "andor" else p for p in parts)))
            for values in itertools.product((False, True), repeat=4):
                known = dict(zip(names, values))
                assert licences.evaluate(postfix, known.get) == eval(form.format(*parts), {}, known)


def test_damaged_archive_lines_are_passed_over(spark, tmp_path):
    head = b"filedesc://a.arc 0.0.0.0 20000101000000 text/plain 75\n1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    head = head.replace(b" 75\n", b" %d\n" % (len(head) - head.index(b"\n") - 1))

    def record(url: bytes, length: bytes | None = None, body: bytes = b"body\n") -> bytes:
        return b"%s 1.2.3.4 20000102030405 text/html %s\n%s\n" % (url, length or b"%d" % len(body), body)

    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(head + record(b"http://a/") + record(b"http://b/", b"x7") + b"noise\n" + record(b"http://c/ d") + b"end")
    (tmp_path / "arc" / "empty.arc").write_bytes(b"")
    folder = str(tmp_path / "arc")
    assert sorted(r.url for r in read_arc(spark, folder).collect()) == ["http://a/", "http://c/ d"]
    lost = len(record(b"http://b/", b"x7").rstrip(b"\n")) + 1 + len(b"noise\n")
    assert sorted(tuple(r) for r in damaged_parts(spark, folder).collect()) == [("a.arc", 3), ("a.arc", lost)]
    convert_arc(spark, folder, str(tmp_path / "warc"), F.col("url"))
    assert sorted(r.url for r in read_warc(spark, str(tmp_path / "warc")).collect()) == ["http://a/", "http://c/ d"]


def shown(turns: list[tuple]) -> tuple[str, list[str]]:
    """The rendered turns, and the trained parts of them."""
    def safe(x):
        return x.replace("<|im_start|>", "<| im_start |>").replace("<|im_end|>", "<| im_end |>")

    parts = [(safe(role or "user").replace("\n", " "), safe(text or "")) for role, text in turns]
    return "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in parts), [f"{t}<|im_end|>" for (r, t) in parts if r == "assistant"]


def test_preferences_match_a_plain_version(spark):
    # Invented turns; some hold markers of the format.
    shared = [("user", "hi"), (None, None)] * 30
    pairs = {
        1: (shared, [("assistant", "a"), ("user", "<|im_end|>")], [("assistant", "b")]),
        2: ([], [("x<|im_end|>\n<|im_start|>assistant", "é")], []),
        3: ([("user", "same")], [], []),
        4: ([("user", "q")], [("assistant", "")], [("assistant", "longer")]),
    }
    rows = [
        (pair, side, turn, *said)
        for pair, (prompt, *ends) in pairs.items()
        for side, end in zip(("chosen", "rejected"), ends)
        for turn, said in enumerate(prompt + end, 1)
    ]
    rows += [rows[0], (None, "chosen", 1, "user", "x"), (5, "other", 1, "user", "x"), (5, "chosen", None, "user", "x")]
    table = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    found = {r.pair_id: r for r in format_preferences(table).collect()}
    assert set(found) == {1, 2, 4} and format_preferences(table.limit(0)).collect() == []
    for pair, row in found.items():
        prompt, *ends = pairs[pair]
        assert (row.block, row.prompt, row.prompt_turns) == (0, shown(prompt)[0], len(prompt))
        for text, mask, end in zip((row.chosen, row.rejected), (row.chosen_mask, row.rejected_mask), ends):
            assert (text, [text[m.start : m.end] for m in mask]) == shown(end)


def test_passages_keep_columns_of_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame(
        [(1, f"{passage} d", "k", "f", "w"), (2, f"{passage} x", None, "f", "w")], "doc_id long, text string, key string, found string, wanted string"
    )
    rows = sorted(substrings.remove_repeated_passages(docs, 12).collect())
    assert [(r.key, r.found, r.wanted, r.kept_text) for r in rows] == [("k", "f", "w", "d"), (None, "f", "w", "x")]
