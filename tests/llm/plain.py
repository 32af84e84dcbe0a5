"""Plain Python versions of the operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeats(rows: list[tuple], window: int) -> list[tuple]:
    words = [SPACED.findall(t or "") for _, t in rows]
    times = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc, _), w in zip(rows, words):
        gone = {i + k for i in range(len(w) - window + 1) if times[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((doc, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    return out


def near_duplicates(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        w = SPACED.findall(lower(text))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    head = list(range(len(rows)))

    def find(i: int) -> int:
        while head[i] != i:
            i = head[i]
        return i

    holds = defaultdict(list)
    for i, s in enumerate(sets):
        for g in s:
            holds[g].append(i)
    for i, s in enumerate(sets):
        both = Counter(j for g in s for j in holds[g] if j < i)
        for j, n in both.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                head[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return [(doc, len(sets[i]), least[find(i)], least[find(i)] == doc) for i, (doc, _) in enumerate(rows)]


def contamination(docs: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    windows = defaultdict(set)
    for item, text in items:
        w = ALPHANUMERIC.findall(lower(text))
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w = ALPHANUMERIC.findall(lower(text))
        hit, named = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    named |= windows[key]
        out.append((doc, len(w), len(hit), len(named), sha(",".join(sorted(map(str, named)))), bool(hit)))
    return out


def measures(text: str | None) -> tuple:
    words = SPACED.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed
