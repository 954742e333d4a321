"""What the document jobs return, stated as plain Python over one text or a small list of texts."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def strict_spans(text: str | None) -> list[tuple[str, int, int]]:
    def luhn(digits: str) -> bool:
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(v - 9 * (v > 9) for v in values) % 10 == 0

    def digits(m: str) -> str:
        return re.sub("[^0-9]", "", m)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m[0])]


def quality(text: str | None) -> tuple:
    text = text or ""
    words = SPACE_WORDS.findall(text)
    lines = [x for x in text.split("\n") if SPACE_WORDS.search(x)]
    triples = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = SPACE_WORDS.findall((text or "").translate(FOLD))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def notices(text: str | None) -> tuple:
    words = ALNUM_WORDS.findall((text or "").translate(FOLD))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def contamination(text: str | None, items: list[tuple]) -> tuple:
    words = ALNUM_WORDS.findall((text or "").translate(FOLD))
    at: dict[tuple, list[int]] = {}
    hit, named = set(), set()
    for item_id, item in items:
        own = ALNUM_WORDS.findall((item or "").translate(FOLD))
        for k in range(max(1, len(own) - 12) if own else 0):
            window = tuple(own[k : k + 13])
            if len(window) not in at:
                at[len(window)] = {}
                for i in range(len(words) - len(window) + 1):
                    at[len(window)].setdefault(tuple(words[i : i + len(window)]), []).append(i)
            for i in at[len(window)].get(window, ()):
                hit.update(range(i, i + len(window)))
                named.add(str(item_id))
    return len(words), len(hit), len(named), sha(",".join(sorted(named))), bool(hit) and 20 * len(hit) >= len(words)


def without_repeats(texts: dict[int, str | None], size: int = 35) -> dict[int, tuple]:
    words = {i: SPACE_WORDS.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + size]) for w in words.values() for k in range(len(w) - size + 1))
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(size)}
        out[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def pieces(text: str | None, tokenizer, size: int = 4096) -> list[tuple]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    cuts = [ids[k : k + size] for k in range(0, len(ids), size)]
    return [(i, i * size, len(c), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in c))) for i, c in enumerate(cuts)]


def infilling(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, sha(text), sha(text)
    form = "spm" if d % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), sha(output), sha(text)


def collocations(docs: list[tuple[str | None, str | None]], least: int = 30, limit: int = 2000) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + n] for q, b in frequent.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if 100 * b >= 80 * f[q[i : i + n]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:limit])]
    return sorted(out)
