"""Plain versions of the operators, one document or pair at a time, to hold results against."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"
UPPER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lines_kept(docs, min_chars=40, min_docs=5):
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACES).translate(UPPER)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(SPACES).translate(UPPER)
            if len(key) < min_chars or len(holders[key]) < min_docs or max(holders[key]) == doc_id:
                kept.append(line)
        out[doc_id] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed


def shingles(text):
    words = WORD.findall((text or "").translate(UPPER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def smallest_linked(docs):
    sets = {d: shingles(t) for d, t in docs}
    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    shared = Counter()
    for group in holders.values():
        for i, a in enumerate(group):
            for b in group[i + 1 :]:
                shared[min(a, b), max(a, b)] += 1
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, b), n in shared.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {d: (len(s), find(d)) for d, s in sets.items()}


def passages_kept(docs, size=50):
    first = {}
    words = {d: WORD.findall(t or "") for d, t in docs}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][i : i + size]), d)
    out = {}
    for d, w in words.items():
        drop = {i + k for i in range(len(w) - size + 1) if first[tuple(w[i : i + size])] < d for k in range(size)}
        out[d] = (len(w), len(drop), sha(" ".join(x for i, x in enumerate(w) if i not in drop)))
    return out


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_secrets(text):
    text = text or ""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = Counter(k for _, k, _ in found)
    return kinds[0], kinds[1], kinds[2], sha(",".join(x for *_, x in sorted(found)))


def word_count_scores(docs):
    tokens = {d: [*WORD.findall((t or "").translate(UPPER)), None] for d, t in docs}
    count = Counter(w for d, ws in tokens.items() if zlib.crc32(str(d).encode()) % 10 for w in ws)
    total, distinct = sum(count.values()), len(count)
    return {
        d: (zlib.crc32(str(d).encode()) % 10 == 0, len(ws), sum(count[w] > 0 for w in ws), total, sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws))
        for d, ws in tokens.items()
    }
