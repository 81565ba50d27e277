"""Licences named in texts, and how freely they let the texts be used.

One Aho-Corasick automaton looks for notice phrases and for identifier tags in
the words of a text.  What follows a tag is a licence expression such as
`(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0`.  It is put
in postfix order by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textscan import LOWER, Texts, Words, text_slices

#: phrases that name a licence, and their labels
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: further wording of licence notices; of several that overlap the longest counts
NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "isc license": "isc",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
}
#: tags before a licence expression
TAGS = ["spdx license identifier", "license expression"]
#: how freely texts may be used, by the start of a label; the longest start counts
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "0bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "zlib": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.7, "cc-by-sa": 0.6, "gpl": 0.5, "agpl": 0.4,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.1,
}
UNKNOWN = 0.3  # a licence that FREEDOM does not know
WITH_EXCEPTION = 0.7  # least value of a licence whose exception lifts some of its conditions

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_PLAIN = np.where(_WORD[LOWER], LOWER, 0x20).astype(np.uint8)
_TOKEN = re.compile(rb"[ \t\"']*(?:([()])|([A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?))")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    known = [name for name in FREEDOM if label == name or label.startswith(f"{name}-")]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def expression_tokens(text: bytes) -> list[str]:
    """The leading tokens of text that can belong to one expression, in lower case."""
    tokens: list[str] = []
    at = depth = 0
    while found := _TOKEN.match(text, at):
        token = (found[1] or found[2]).decode().lower()
        operand_next = not tokens or tokens[-1] in _STRENGTH or tokens[-1] == "("
        if operand_next == (token in _STRENGTH or token == ")") or token == ")" and not depth:
            break  # two names in a row, say: the expression has ended
        depth += {"(": 1, ")": -1}.get(token, 0)
        tokens.append(token)
        at = found.end()
    return tokens


def postfix(tokens: list[str]) -> list[str] | None:
    """Shunting-yard: operands before their operators; None if parentheses or operands are missing."""
    out: list[str] = []
    waiting: list[str] = []
    if not tokens or tokens[-1] in _STRENGTH:
        return None
    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif token in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[token]:
                out.append(waiting.pop())
            waiting.append(token)
        else:
            out.append(token)
    return None if "(" in waiting else out + waiting[::-1]


def evaluated(text: bytes) -> tuple[set[str], float] | None:
    """Licences of the expression that text begins with, and its freedom; None if it is not complete.

    A choice (or) is as free as its best side, a sum (and) as its worst.  An
    exception (with) is no licence of its own and lifts its licence.
    """
    order = postfix(expression_tokens(text))
    if order is None:
        return None
    stack: list[tuple[set[str], float]] = []
    for token in order:
        if token not in _STRENGTH:
            stack.append(({token}, freedom(token)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, max(a, WITH_EXCEPTION)))
        else:
            stack.append((left | right, max(a, b) if token == "or" else min(a, b)))
    return stack[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("name", NAMES), ("notice", NOTICES), ("tag", dict.fromkeys(TAGS))):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, len(phrase), phrase.count(" ") + 1, label))
    found.make_automaton()
    return found


def _longest(notices: list[tuple[int, int, str]]) -> set[str]:
    """Labels of the notices (first word, word after the last, label) that lie in no longer one."""
    kept, reach = set(), 0
    for begin, end, label in sorted(notices, key=lambda x: (x[0], -x[1])):
        if end > reach:
            kept.add(label)
            reach = end
    return kept


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch, texts in text_slices(batches, 1):
        data = _PLAIN[texts.data]
        words = Words(Texts(data, texts.bounds))
        after = np.zeros(len(data) + 1, bool)  # the first gap behind each word
        after[words.end] = True
        keep = after[:-1] | (data != 0x20)
        at = np.concatenate([[0], np.cumsum(keep)])
        packed, cuts = data[keep].tobytes().decode("latin-1"), at[texts.bounds]
        begins = at[words.start]
        rows = []
        for i in range(len(texts)):
            base, names, notices, tags = [], set(), [], []
            for last, (kind, chars, n, label) in automaton.iter(f" {packed[cuts[i] : cuts[i + 1]]} "):
                word = int(np.searchsorted(begins, cuts[i] + last - chars - 1, "left"))
                if kind == "name":
                    base.append(word - words.first[i])
                    names.add(label)
                if kind == "tag":
                    tags.append(word + n)
                else:
                    notices.append((word, word + n, label))
            labels = _longest(notices) | names
            free = [freedom(label) for label in _longest(notices)]
            for tag, following in zip(tags, [*tags[1:], words.first[i + 1]]):
                begin = int(words.end[tag - 1])
                end = int(words.start[following - 1]) if following < words.first[i + 1] else int(texts.bounds[i + 1])
                line = texts.data[begin:end].tobytes().split(b"\n", 1)[0].lstrip(b" \t:=\"'")
                if known := evaluated(line):
                    labels |= known[0]
                    free.append(known[1])
            rows.append((len(base), min(base, default=None), max(base, default=None), ",".join(sorted(names)), ",".join(sorted(labels)), min(free, default=0.0)))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(words.counts().astype(np.int64)), *columns],
            names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
        )


def licences(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for each document.

    Words are runs of letters and digits, with A-Z in lower case.  n_base counts
    the places where a licence is named in words, and first_word and last_word
    are the first and the last of them.  labels adds what notices and tagged
    expressions say; an expression that breaks off adds nothing.  score tells
    how freely the licences found let the text be used, all of them taken
    together: 1 without conditions, 0 if none is found, as nothing is granted
    then.  Null and empty texts have no words and no labels; repeated rows and
    rows without doc_id have their own results.
    """
    shape = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, shape)
