"""Licence scans: notice phrases and identifier tags in texts, with evaluated licence expressions.

An Aho-Corasick automaton finds all phrases in one pass over the words of a
text.  Where it meets an identifier tag, the expression after the tag is put
into postfix order by a shunting-yard parser and evaluated against the set of
licences the caller accepts.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from skyroutes.llm.text import LOWER, NOT_ALPHANUMERIC, arrow_map, prepare_workers

#: Notice phrases, as lower-case words, and the licence each one names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Labels of identifiers that notices name as well; other identifiers are their own label, in lower case.
IDENTIFIER_LABELS = {
    "apache-2.0": "apache-2",
    "bsd-2-clause": "bsd",
    "bsd-3-clause": "bsd",
    "gpl-2.0-only": "gpl-2",
    "gpl-2.0-or-later": "gpl-2",
    "gpl-3.0-only": "gpl-3",
    "gpl-3.0-or-later": "gpl-3",
    "mpl-2.0": "mpl-2",
}
#: Licences that let a text be used without conditions on the result.
PERMISSIVE = frozenset({"mit", "apache-2", "bsd", "public-domain", "unlicense", "isc", "cc0-1.0", "0bsd", "zlib"})

NOTICE_SCORE, TAG_SCORE = 0.9, 1.0

_WORDS = bytes(0x20 if b in NOT_ALPHANUMERIC else LOWER[b] for b in range(256))
_AFTER_TAG = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDING = {"OR": 1, "AND": 2, "WITH": 3}
#: Licence identifiers by family, with or without their version and variant; any other word after a tag is prose.
_IDENTIFIER = re.compile(
    r"""(?ix)
    (?: (?:a|l)?gpl-\d(?:\.\d)?(?:-only|-or-later|\+)? | gfdl-\d\.\d(?:-[a-z-]+)?
    | (?:apache|afl|apsl|artistic|cddl|cecill|cpl|ecl|epl|eupl|lppl|mpl|ms|ofl|osl|php|python|zpl|w3c|odc|cdla)-[a-z0-9.-]+\+?
    | bsd-\d-clause(?:-[a-z0-9-]+)? | 0bsd | mit(?:-[a-z0-9-]+)? | cc0-1\.0 | cc-(?:by|pdm)(?:-(?:nc|nd|sa))*(?:-\d\.\d(?:-[a-z]+)?)?
    | bsl-1\.0 | busl-1\.1 | sspl-1\.0 | isc | zlib | libpng(?:-2\.0)? | openssl | postgresql | psf-2\.0 | ncsa | unlicense | wtfpl | x11 | ijg | curl | ruby | vim
    | (?:documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+
    )"""
)
_EXCEPTION = re.compile(r"(?i)[a-z0-9.+-]+-exception(?:-[a-z0-9.-]+)?|additionref-[a-z0-9.-]+")

_FOUND = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
_COLUMNS = {
    "n_words": (pa.int64(), "long"),
    "notices": (_FOUND, "array<struct<phrase:string,label:string,word:long>>"),
    "expressions": (pa.list_(pa.string()), "array<string>"),
    "labels": (pa.list_(pa.string()), "array<string>"),
    "permissive": (pa.bool_(), "boolean"),
    "score": (pa.float64(), "double"),
}


def to_postfix(expression: str) -> list[str]:
    """The licence expression at the start of ``expression`` in postfix order; [] if there is none.

    ``WITH`` binds tighter than ``AND``, which binds tighter than ``OR``.
    The longest whole expression counts: reading stops where the text no longer
    continues one, so a comment's closing marks or prose after it do no harm.
    Only known licence identifiers, and exceptions after ``WITH``, are operands.
    """
    whole: list[str] = []
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    end = 0
    for token in _TOKEN.finditer(expression):
        word, operator = token.group(), token.group().upper()
        if expression[end : token.start()].strip():
            break
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and (_EXCEPTION if waiting[-1:] == ["WITH"] else _IDENTIFIER).fullmatch(word.rstrip(".:")):
            word = word.rstrip(".:")
            out.append(word)
            operand_next = False
        elif not operand_next and word == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif not operand_next and operator in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[operator]:
                out.append(waiting.pop())
            waiting.append(operator)
            operand_next = True
        else:
            break
        end = token.end()
        if not operand_next and "(" not in waiting:
            whole = out + waiting[::-1]
    return whole


def evaluate(postfix: list[str], accepts: Callable[[str], bool]) -> bool:
    """Whether the expression can be met by accepted licences; an exception only widens its licence."""
    stack: list[bool] = []
    for token in postfix:
        if token not in _BINDING:
            stack.append(accepts(token))
            continue
        right, left = stack.pop(), stack.pop()
        stack.append(left if token == "WITH" else left and right if token == "AND" else left or right)
    return stack.pop()


def _label(identifier: str) -> str:
    return IDENTIFIER_LABELS.get(identifier.lower(), identifier.lower())


def _licences(postfix: list[str]) -> set[str]:
    """Labels of the licences in an expression, without the exceptions that follow WITH."""
    stack: list[set[str]] = []
    for token in postfix:
        if token not in _BINDING:
            stack.append({_label(token)})
        else:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "WITH" else left | right)
    return stack.pop()


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(text: str, phrases: ahocorasick.Automaton, accepted: frozenset[str]) -> tuple:
    words = text.encode().translate(_WORDS).split()
    line = f" {b' '.join(words).decode()} "
    notices, tagged = [], False
    for end, phrase in phrases.iter(line):
        if phrase == TAG:
            tagged = True
        else:
            notices.append({"phrase": phrase, "label": NOTICES[phrase], "word": line.count(" ", 0, end - len(phrase) - 1)})
    notices.sort(key=lambda x: (x["word"], x["phrase"]))
    parsed = [p for m in _AFTER_TAG.finditer(text) if (p := to_postfix(m.group(1)))] if tagged else []
    labels = {x["label"] for x in notices}.union(*map(_licences, parsed))
    usable = all(x["label"] in accepted for x in notices) and all(
        evaluate(p, lambda name: _label(name) in accepted) for p in parsed
    )
    score = TAG_SCORE if parsed else NOTICE_SCORE if notices else 0.0
    return len(words), notices, [" ".join(p) for p in parsed], sorted(labels), usable if labels else None, score


def scan_licences(docs: DataFrame, accepted: frozenset[str] = PERMISSIVE) -> DataFrame:
    """``docs`` with the licence notices and tags found in each whole text.

    ``notices`` lists each place of a phrase with its licence and first word
    (from 0), overlapping places included.  ``expressions`` holds the parsed
    tags in postfix order, ``labels`` every licence named, sorted.
    ``permissive`` says whether all of them can be met by ``accepted``
    licences, and is null where nothing was found, as for null, empty or
    word-free texts.  ``score`` is 1 with a valid tag, 0.9 with notices only,
    else 0.  Repeated rows each keep their own result; input columns named
    like a result are replaced.
    """
    prepare_workers(docs.sparkSession)
    kept = docs.drop(*_COLUMNS)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def scan(part: pa.RecordBatch) -> pa.RecordBatch:
        phrases = _automaton()
        rows = [_scan(t or "", phrases, accepted) for t in part.column("text").to_pylist()]
        found = [pa.array(values, kind) for values, (kind, _) in zip(zip(*rows), _COLUMNS.values())]
        return pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, *_COLUMNS])

    return kept.mapInArrow(arrow_map(scan), f"{types}, " + ", ".join(f"{n} {t}" for n, (_, t) in _COLUMNS.items()))
