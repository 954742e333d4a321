"""Personal data in texts: strict patterns first, boosted trees for what they leave open.

Strict patterns with their checks (a card number's check digit, an address's
ranges) settle most cases.  Wider patterns propose further spans, which may
overlap: phone numbers without a country prefix and spelt-out mail addresses.
Boosted trees judge those by their format and the text around them.  They learn
from strict matches rewritten without what gives them away, held against the
other proposals.  A threshold for each kind is calibrated on proposals held back
from training.  Numbers as long as a card's that fail the check digit are left
alone.

Everything runs as SQL expressions per row: matching, features, the trees
(compiled to CASE expressions) and redaction.  Nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns.  Their repeats are possessive where nothing after them could want a shorter match, and a match only
#: starts where a run of its first characters does or the last match ended, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider patterns: spelt-out mail addresses, and digits in groups.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20?(?:[\[(]dot[\])]|\x20dot\x20)\x20?[A-Za-z0-9._%+-]++)*+\x20?(?:@|[\[(]at[\])]|\x20at\x20)\x20?[A-Za-z0-9-]++"
    # A dot that ends a sentence only counts if nothing better follows the name.
    r"(?:(?:(?:\x20?(?:[\[(]dot[\])]|\x20dot\x20)\x20?|\x20\.\x20?|\.)[A-Za-z0-9-]++)++|(?:\.\x20[A-Za-z0-9-]++)++)",
    "digits": r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}+",
}
#: A long value given to something that is named like a credential.
SECRET = (
    r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z0-9_+/.-]{16})"
    r"(?<=(?i:token|secret|password|passwd|credential|(?:api|access|private|auth)[_\x20-]?key)[\x22\x27]?\x20{0,3}[:=]\x20{0,3}[\x22\x27]?)"
    r"[A-Za-z0-9_+/.-]++=*+"
)
#: What every match of the first pattern holds from its at sign on; much cheaper to look for.
_MAIL_TAIL = r"(?:@|[\[(]at[\])]|\x20at\x20)\x20?[A-Za-z0-9-]++\x20?(?:\.|[\[(]dot[\])]|\x20dot\x20)\x20?[A-Za-z0-9-]"
_NATIONAL = "regexp_replace(m, '^[+]([0-9]{1,3}(?=[^0-9]))?[ .-]*', '')"
#: Ways to write a strict match ``m`` that the strict pattern of its kind misses, as SQL.
DISGUISES = {
    "phone": [_NATIONAL, *(f"regexp_replace(regexp_replace({_NATIONAL}, '^[^0-9]+', ''), '[^0-9]+', '{mark}')" for mark in "-. ")],
    "email": [
        "replace(replace(m, '@', ' at '), '.', ' dot ')",
        *(f"concat(split(m, '@')[0], '{at}', replace(split(m, '@')[1], '.', '{dot}'))" for at, dot in ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"))),
    ],
}
#: How much the rewritten matches of a kind weigh against its other proposals.  Some of those are personal data too,
#: so a proposal is only rejected if its like is clearly more frequent among them.
KNOWN_WEIGHT = 3
#: Proposals that are no personal data by their surroundings, or by a sentence that ends inside.
_RULED_OUT = "counted = 1 or joined_before = 1 or joined_after = 1 or sentence_end = 1"
MIN_PRECISION = 0.95
TREES, DEPTH = 10, 3
#: Proposals with equal features are one training row, so those are few, and every tree level is a job over them.
TRAINING_PARTITIONS = 6
CONTEXT = 24
#: Matches that are placed in a text together.
BLOCK = 256

_DIGITS = "regexp_replace({0}, '[^0-9]', '')"
_LUHN = (
    "aggregate(sequence(1, length({0})), 0, (s, i) -> s + element_at(array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 2, 4, 6, 8, 1, 3, 5, 7, 9),"
    " 1 + int(substring({0}, length({0}) - i + 1, 1)) + 10 * ((i + 1) % 2))) % 10 = 0"
)
#: Whether a match of a strict pattern counts, given the match as ``{0}``.
CHECKS = {
    "email": "true",
    "ip": "forall(split({0}, '[.]'), p -> coalesce(try_cast(p as int) <= 255, false))",
    "card": f"length({_DIGITS}) between 13 and 19 and {_LUHN.replace('{0}', _DIGITS)}",
    "phone": f"length({_DIGITS}) between 9 and 15",
}
_MAIL = "c.match rlike '[A-Za-z]'"
#: How digits are written, as SQL; 0 for a mail address, whose length and name tell nothing.
_DIGIT_FORMAT = {
    "length": "length(c.match)",
    "digits": f"length({_DIGITS.format('c.match')})",
    "groups": "size(split(c.match, '[^0-9]+'))",
    "plus": "int(startswith(c.match, '+'))",
    "brackets": "int(contains(c.match, '('))",
    "dots": "length(regexp_replace(c.match, '[^.]', ''))",
    "spaces": "length(regexp_replace(c.match, '[^ ]', ''))",
}
#: Features of a proposal ``c`` (its text and the text before and after it), as SQL.
FEATURES = {
    **{name: f"if({_MAIL}, 0, {sql})" for name, sql in _DIGIT_FORMAT.items()},
    "mail": f"int({_MAIL})",
    "at_sign": "int(contains(c.match, '@'))",
    "spelt_dot": "int(c.match rlike '[^A-Za-z0-9.]dot[^A-Za-z0-9.]')",
    "sentence_end": "int(c.match rlike '[^ ][.] ')",
    "joined_before": "int(c.before rlike '[A-Za-z0-9.,:/#$-]$')",
    "joined_after": "int(c.after rlike '^[A-Za-z0-9%/:-]')",
    "named": "int(lower(c.before) rlike 'tel|phone|call|fax|mobil|mail|contact|card|visa|ssn|address')",
    "counted": "int(lower(c.before) rlike '(no|nr|id|isbn|version|page|order|item)[.:# ]*$')",
    "digits_near": "length(regexp_replace(concat(c.before, c.after), '[^0-9]', ''))",
}


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as one SQL expression over the features, and the margin that a span of each kind must reach.

    A kind without a margin that is precise enough has no entry; none of its proposals are taken.
    """

    margin: str
    thresholds: dict[str, float]


def _quoted(pattern: str) -> str:
    """A regular expression as it stands inside a SQL string."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def _matches(pattern: str, check: str = "true") -> str:
    """SQL for the leftmost non-overlapping matches in ``text`` that pass ``check``, with their code points from ``start`` to ``end``.

    Matches are placed in blocks, each from where the last one ended, since
    an array that grows by one match at a time is copied each time.
    """
    regex = _quoted(pattern)
    found = f"zip_with(regexp_extract_all(text, '{regex}', 0), split(text, '{regex}', -1), (m, gap) -> named_struct('match', m, 'gap', length(gap), 'size', length(m)))"
    none = "cast(array() as array<struct<start:bigint,end:bigint,match:string>>)"
    block = f"slice(f, int(k * {BLOCK} + 1), {BLOCK})"
    blocks = f"sequence(0L, bigint((size(f) - 1) div {BLOCK}))"
    starts = f"aggregate({blocks}, array(0L), (a, k) -> array_append(a, element_at(a, -1) + aggregate({block}, 0L, (n, x) -> n + x.gap + coalesce(x.size, 0))))"
    placed = (
        f"aggregate({block}, named_struct('at', b[int(k)], 'out', {none}), (a, x) -> named_struct('at', a.at + x.gap + coalesce(x.size, 0), 'out',"
        f" if(x.match is not null and {check.replace('{0}', 'x.match')}, array_append(a.out,"
        " named_struct('start', a.at + x.gap, 'end', a.at + x.gap + x.size, 'match', x.match)), a.out)), a -> a.out)"
    )
    return f"transform(array({found}), f -> transform(array({starts}), b -> flatten(transform({blocks}, k -> {placed})))[0])[0]"


def _strict(kind: str) -> str:
    """SQL for the spans of one kind that pass its check."""
    needed = {"email": "contains(text, '@')", "phone": "contains(text, '+')"}.get(kind, "text rlike '[0-9]'")
    return (
        f"if({needed}, transform({_matches(PATTERNS[kind], CHECKS[kind])}, x -> named_struct('kind', '{kind}', 'start', x.start, 'end', x.end)),"
        " cast(array() as array<struct<kind:string,start:bigint,end:bigint>>))"
    )


def _with_strict(docs: DataFrame) -> DataFrame:
    """Adds ``strict``, all strict spans by kind and start."""
    return docs.withColumn("strict", F.concat(*(F.expr(_strict(kind)) for kind in KINDS)))


def _with_proposals(docs: DataFrame) -> DataFrame:
    """Adds ``proposed``: spans of the wider patterns with their kind, surroundings and features."""
    kind = {"email": "'email'", "digits": f"if(length({_DIGITS.format('c.match')}) >= 13, 'card', 'phone')"}
    needed = {"email": f"text rlike '{_quoted(_MAIL_TAIL)}'", "digits": "text rlike '[0-9]'"}
    around = (
        f"named_struct('start', c.start, 'end', c.end, 'match', c.match, 'before', substring(text, int(greatest(c.start - {CONTEXT}, 0L) + 1),"
        f" int(least(c.start, {CONTEXT}L))), 'after', substring(text, int(c.end + 1), {CONTEXT}))"
    )
    values = ", ".join(f"'{name}', double({sql})" for name, sql in FEATURES.items())
    parts = [
        f"transform(transform(if({needed[name]}, {_matches(pattern)}, cast(array() as array<struct<start:bigint,end:bigint,match:string>>)),"
        f" c -> {around}), c -> named_struct('kind', {kind[name]}, 'start', c.start, 'end', c.end, {values}))"
        for name, pattern in PROPOSALS.items()
    ]
    return docs.withColumn("proposed", F.expr(f"concat({', '.join(parts)})"))


def _tree_sql(lines: list[str]) -> str:
    """One tree's printed form as a CASE expression; consumes its lines."""
    line = lines.pop(0).strip()
    if value := re.match(r"Predict: (\S+)", line):
        return f"double('{value[1]}')"
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_sql(lines)
    lines.pop(0)  # the matching Else
    return f"CASE WHEN c.{list(FEATURES)[int(feature)]} <= double('{limit}') THEN {low} ELSE {_tree_sql(lines)} END"


def _examples(docs: DataFrame) -> DataFrame:
    """Proposals with ``label`` 1 for rewritten strict matches and 0 for those that touch no strict span."""
    around = 2 * CONTEXT
    rewritten = [
        f"transform(filter(strict, s -> s.kind = '{kind}'), s -> named_struct('kind', s.kind, 'before', substring(text, int(greatest(s.start - {around}, 0L) + 1), int(least(s.start, {around}L))),"
        f" 'match', transform(array(substring(text, int(s.start + 1), int(s.end - s.start))), m -> {disguise})[0], 'after', substring(text, int(s.end + 1), {around})))"
        for kind, disguises in DISGUISES.items()
        for disguise in disguises
    ]
    known = (
        f"transform(concat({', '.join(rewritten)}), r -> named_struct('text', concat(r.before, r.match, r.after), 'known', r.kind, 'strict',"
        " array(named_struct('kind', r.kind, 'start', bigint(length(r.before)), 'end', bigint(length(r.before) + length(r.match))))))"
    )
    texts = _with_strict(docs).select(
        F.pmod(F.xxhash64("text"), F.lit(4)).alias("fold"),
        F.explode(F.expr(f"concat(array(named_struct('text', text, 'known', string(null), 'strict', strict)), {known})")).alias("t"),
    )
    touches = "exists(strict, s -> s.start < c.end and c.start < s.end)"
    return (
        _with_proposals(texts.select("fold", "t.*"))
        .select("fold", "known", "strict", F.explode("proposed").alias("c"))
        .where(f"if(known is null, not {touches}, c.kind = known and {touches})")
        .select("c.*", "fold", F.expr("double(known is not null)").alias("label"))
    )


def fit_span_model(docs: DataFrame, min_precision: float = MIN_PRECISION) -> SpanModel | None:
    """Train on all texts: strict matches rewritten without what gives them away, against the other proposals.

    Proposals with equal features are counted first, and weigh as many.  None if
    the texts lack either kind; then only strict spans are found.
    """
    examples = _examples(docs.where("text is not null").select("text"))
    rows = examples.groupBy("kind", "label", "fold", *FEATURES).agg(F.count("*").alias("n")).repartition(TRAINING_PARTITIONS).persist()
    try:
        train = rows.where("fold > 0")
        counts = {(r.kind, r.label): r.n for r in train.groupBy("kind", "label").agg(F.sum("n").alias("n")).collect()}
        if len({label for _, label in counts}) < 2:
            return None
        each = sum(counts.values()) / len(counts)
        weights = " ".join(f"when kind = '{kind}' and label = {label} then {each * (KNOWN_WEIGHT if label else 1) / n}D" for (kind, label), n in sorted(counts.items()))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, maxMemoryInMB=64, weightCol="weight")
        model = trees.fit(vectors.transform(train.withColumn("weight", F.expr(f"n * case {weights} end"))))
        margin = " + ".join(
            f"{weight} * ({_tree_sql(tree.toDebugString.strip().splitlines()[1:])})" for tree, weight in zip(model.trees, model.treeWeights)
        )
        held = rows.where(f"fold = 0 and (label = 1 or {_RULED_OUT})").select("kind", "label", "n", F.struct(*FEATURES).alias("c"))
        scored = held.groupBy("kind", F.floor(F.expr(margin) * 20).alias("step")).agg(F.expr("sum(label * n)").alias("right"), F.sum("n").alias("n"))
        seen = {kind: (0, 0) for kind in KINDS}
        thresholds = {}
        for row in scored.orderBy(F.desc("step")).collect():
            right, n = seen[row.kind] = (seen[row.kind][0] + row.right, seen[row.kind][1] + row.n)
            if row.step >= 0 and right and right >= min_precision * n:
                thresholds[row.kind] = 0.0
            elif row.step >= 0 and thresholds.get(row.kind) == 0:
                thresholds[row.kind] = (row.step + 1) / 20
        return SpanModel(margin, thresholds)
    finally:
        rows.unpersist()


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with ``strict_spans`` and ``spans``: arrays of kind, start and end in code points, end exclusive.

    ``strict_spans`` are the matches of the strict patterns that pass their
    checks.  ``spans`` are those, credentials (``secret``), and the proposals
    that the model selects, each by kind and start.  A proposal that touches a
    strict span is left out.  Null and empty texts have no spans; equal texts
    get equal spans; input columns with these two names are replaced, and all
    others stay as they are.
    """
    kept = docs.drop("strict_spans", "spans")
    found = _with_strict(kept.select(F.struct(*kept.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text")))
    secrets = f"if(text rlike '[:=]', {_matches(SECRET)}, cast(array() as array<struct<start:bigint,end:bigint,match:string>>))"
    more = f"transform({secrets}, s -> named_struct('kind', 'secret', 'start', s.start, 'end', s.end))"
    if model is not None and model.thresholds:
        found = _with_proposals(found)
        free = "not exists(near, s -> s.start < c.end and c.start < s.end)"
        needed = " ".join(f"when '{kind}' then {margin}" for kind, margin in model.thresholds.items())
        # Each block of proposals is held against the strict spans around it.
        block = f"slice(proposed, int(k * {BLOCK} + 1), {BLOCK})"
        near = f"transform(array({block}), p -> filter(strict, s -> s.start < array_max(p.end) and array_min(p.start) < s.end))[0]"
        taken = f"transform(array({near}), near -> filter({block}, c -> {model.margin} >= case c.kind {needed} end and {free}))[0]"
        blocks = f"sequence(0L, bigint((size(proposed) - 1) div {BLOCK}))"
        more = f"concat(transform(flatten(transform({blocks}, k -> {taken})), c -> named_struct('kind', c.kind, 'start', c.start, 'end', c.end)), {more})"
    place = "array_position(array('email', 'ip', 'card', 'phone', 'secret'), {0}.kind)"
    ranked = (
        f"(a, b) -> case when a.kind <> b.kind then int({place.format('a')} - {place.format('b')})"
        " when a.start <> b.start then int(sign(a.start - b.start)) else int(sign(a.end - b.end)) end"
    )
    found = found.withColumn("more", F.expr(more))
    spans = F.expr(f"if(size(more) = 0, strict, array_sort(concat(strict, more), {ranked}))")
    return found.select("row.*", F.col("strict").alias("strict_spans"), spans.alias("spans"))


def redact(found: DataFrame) -> DataFrame:
    """Replace each span of ``find_personal_data`` by its kind in angle brackets; overlapping spans by the first one's.

    Drops the span columns.  A null text stays null.
    """
    text = F.expr(
        "aggregate(array_sort(spans, (a, b) -> case when a.start <> b.start then int(sign(a.start - b.start)) else int(sign(b.end - a.end)) end),"
        " named_struct('at', 0L, 'out', ''), (a, s) -> if(s.start < a.at, named_struct('at', greatest(a.at, s.end), 'out', a.out),"
        " named_struct('at', s.end, 'out', concat(a.out, substring(text, int(a.at + 1), int(s.start - a.at)), '<', upper(s.kind), '>'))),"
        " a -> concat(a.out, substring(text, int(a.at + 1))))"
    )
    return found.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text"))).drop("spans", "strict_spans")
