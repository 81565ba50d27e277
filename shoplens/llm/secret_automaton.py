"""Search for credentials in texts, with one automaton for all rules.

The rules' regular expressions are compiled into one deterministic automaton by
subset construction and made minimal, and its transitions are laid out as
arrays.  One pass over a text's bytes finds the stretches in which rules match.
Each stretch is then held against the full expressions of those rules.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from re import _constants as sre
from re import _parser as sre_parser

#: name: (pattern, whether case is ignored)
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{6,})""", True),
    "access": (r"AKIA[A-Z0-9]{16,}", False),
    "hex": (r"[0-9a-f]{24,}", False),
    "github": (r"gh[opsu]_[A-Za-z0-9]{36,}", False),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]{15,}", False),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", False),
}
PREFIXED = 4  # characters after a rule's fixed beginning that the automaton asks for
BASE_RULES = ("assign", "access", "hex")


class Automaton:
    """A minimal deterministic automaton that finds any of several patterns anywhere in a text.

    States of `go` are offsets into the table, one entry a byte.  In state 0 no
    match is under way.  From `accepting` on they are those in which some pattern
    has just matched, and `found` has the names of these patterns.
    """

    def __init__(self, patterns: dict[str, tuple[str, bool]]):
        self._edges: list[list[tuple[frozenset[int], int]]] = [[]]
        self._free: list[list[int]] = [[]]
        ends = {}
        for name, (pattern, fold) in patterns.items():
            start = self._state()
            self._free[0].append(start)
            ends[self._build(sre_parser.parse(pattern), start, fold)] = name
        self._determine(ends)

    def _state(self) -> int:
        self._edges.append([])
        self._free.append([])
        return len(self._edges) - 1

    def _step(self, at: int, codes: set[int], fold: bool) -> int:
        if fold:
            codes = codes | {ord(chr(c).swapcase()) for c in codes if chr(c).isalpha()}
        to = self._state()
        self._edges[at].append((frozenset(codes), to))
        return to

    def _build(self, parsed, at: int, fold: bool) -> int:
        """Add states for a parsed pattern after state `at`; returns the state at its end."""
        for op, value in parsed:
            if op is sre.LITERAL:
                at = self._step(at, {value}, fold)
            elif op is sre.IN:
                codes: set[int] = set()
                for kind, x in value:
                    if kind not in (sre.LITERAL, sre.RANGE):
                        raise ValueError(f"not supported in a character class: {kind}")
                    codes |= {x} if kind is sre.LITERAL else set(range(x[0], x[1] + 1))
                at = self._step(at, codes, fold)
            elif op is sre.SUBPATTERN:
                at = self._build(value[-1], at, fold)
            elif op is sre.BRANCH:
                ends, end = [self._build(x, at, fold) for x in value[1]], self._state()
                for x in ends:
                    self._free[x].append(end)
                at = end
            elif op is sre.MAX_REPEAT:
                least, most, what = value
                for _ in range(least):
                    at = self._build(what, at, fold)
                if most is sre.MAXREPEAT:
                    loop = self._state()
                    self._free[at].append(loop)
                    self._free[self._build(what, loop, fold)].append(loop)
                    at = loop
                else:
                    end = self._state()
                    for _ in range(most - least):
                        self._free[at].append(end)
                        at = self._build(what, at, fold)
                    self._free[at].append(end)
                    at = end
            else:
                raise ValueError(f"not supported in a rule: {op}")
        return at

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for x in self._free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)

    def _determine(self, ends: dict[int, str]) -> None:
        alike: dict[tuple[int, ...], int] = {}  # bytes that no edge tells apart share a column
        sets = list(dict.fromkeys(codes for edges in self._edges for codes, _ in edges))
        self._column = [alike.setdefault(tuple(i for i, codes in enumerate(sets) if c in codes), len(alike)) for c in range(256)]
        columns = {codes: {self._column[c] for c in codes} for codes in sets}
        start = self._closed({0})
        number, rows, names, todo = {start: 0}, [], [], [start]
        for states in todo:
            to: dict[int, set[int]] = defaultdict(lambda: {0})
            for s in states:
                for codes, x in self._edges[s]:
                    for c in columns[codes]:
                        to[c].add(x)
            row = [0] * len(alike)
            closed: dict[frozenset[int], frozenset[int]] = {}
            for c, x in to.items():
                key = frozenset(x)
                x = closed.get(key) or closed.setdefault(key, self._closed(x))
                if x not in number:
                    number[x] = len(todo)
                    todo.append(x)
                row[c] = number[x]
            rows.append(row)
            names.append(frozenset(ends[s] for s in states if s in ends))
        self._minimise(rows, names)

    def _minimise(self, rows: list[list[int]], names: list[frozenset[str]]) -> None:
        """Split states by what they find, then by where they lead, until nothing splits.

        The first state stays by itself, as it tells where a match can begin.
        """
        kinds = {x: i for i, x in enumerate(dict.fromkeys(names), 1)}
        block = [0, *[kinds[x] for x in names[1:]]]
        while True:
            keys = [(block[s], tuple(block[x] for x in row)) for s, row in enumerate(rows)]
            fresh = {x: i for i, x in enumerate(dict.fromkeys(keys))}
            count, block = len(set(block)), [fresh[x] for x in keys]
            if len(fresh) == count:
                break
        one = {b: s for s, b in reversed(list(enumerate(block)))}
        order = sorted(one, key=lambda b: (bool(names[one[b]]), one[b]))
        at = {b: 256 * i for i, b in enumerate(order)}
        self.go = [at[block[rows[one[b]][c]]] for b in order for c in self._column]
        del self._edges, self._free, self._column
        self.found = {at[b]: names[one[b]] for b in order if names[one[b]]}
        self.accepting = min(self.found, default=len(self.go))

    def stretches(self, data: bytes) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, names) of each stretch of data in which patterns match.

        A stretch reaches from one moment without a match under way to the next,
        so it holds the matches in it from their first byte to their last.
        """
        go, accepting, state, start, hits = self.go, self.accepting, 0, 0, set()
        for at, byte in enumerate(data):
            state = go[state + byte]
            if not state:
                if hits:
                    yield start, at, {name for x in hits for name in self.found[x]}
                    hits = set()
                start = at + 1
            elif state >= accepting:
                hits.add(state)
        if hits:
            yield start, len(data), {name for x in hits for name in self.found[x]}


def _quick(pattern: str) -> str:
    """What the automaton looks for: less of long runs, but for rules that are nothing else.

    Each length that is counted multiplies the states.  The spans are held
    against the whole pattern later.
    """
    return pattern if pattern.startswith("[") else re.sub(r"\{(\d+),\}", lambda m: f"{{{min(int(m[1]), PREFIXED)},}}", pattern)


def compiled(rules: dict) -> Automaton:
    return Automaton({name: (_quick(pattern), fold) for name, (pattern, fold) in rules.items()})


def spans(text: str, automaton: Automaton, rules: dict = RULES) -> list[tuple[int, str, int]]:
    """(start, rule, end) of each rule's matches, leftmost first and without overlap; too short ones are left out."""
    order = list(rules)
    data = text.encode()
    out, passed, points = [], 0, 0  # bytes before the stretch, and the code points they make
    for start, end, names in automaton.stretches(data):
        points += len(data[passed:start].decode())
        passed, stretch = start, data[start:end].decode()
        for name in names:
            pattern, fold = rules[name]
            flags = re.ASCII | (re.IGNORECASE if fold else 0)
            any_length = re.sub(r"\{\d+,\}", "+", pattern)
            out += [(points + m.start(), name, points + m.end()) for m in re.finditer(any_length, stretch, flags) if re.fullmatch(pattern, m[0], flags)]
    return sorted(out, key=lambda x: (x[0], order.index(x[1])))


def find_secrets(docs: DataFrame, rules: dict = RULES) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every document.

    spans lists `rule:start:end` in code points, by start and then in the order
    of the rules, joined by commas; base_sha256 is the digest of that list with
    only the three base rules.  A null text is read as empty and gives an empty
    list; rows that repeat are searched each, with or without doc_id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compiled(rules))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        listed = lambda found: ",".join(f"{name}:{start}:{end}" for start, name, end in found)
        for batch in batches:
            counts, digests, every = {name: [] for name in BASE_RULES}, [], []
            for text in batch.column(1).to_pylist():
                found = spans(text or "", automaton, rules)
                for name in BASE_RULES:
                    counts[name].append(sum(x[1] == name for x in found))
                digests.append(hashlib.sha256(listed([x for x in found if x[1] in BASE_RULES]).encode()).hexdigest())
                every.append(listed(found))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in counts.values()), pa.array(digests, pa.string()), pa.array(every, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
