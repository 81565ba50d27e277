"""Phrase collocations against counts of every phrase, one at a time."""

import random
import re
from collections import Counter

import pytest

from shoplens.llm import collocations as counting
from shoplens.llm.collocations import collocations
from shoplens.llm.tables import read
from shoplens.sources.workspace import SHUFFLE_CLEANUP_CONF

UPPER = {c: c + 32 for c in range(65, 91)}


def plain(docs, min_count, first, covered=80):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *p), a in counts.items():
        if len(p) > 1 and a >= min_count:
            cuts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
            found[(lang, *p)] = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
    hidden = set()
    for lang, *p in found:
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                if 100 * counts[(lang, *p)] >= covered * counts[(lang, *p[i : i + k])]:
                    hidden.add((lang, *p[i : i + k]))
    out = set()
    for lang in total:
        rows = [(-score, -counts[key], " ".join(key[1:]).encode(), l, r) for key, (score, _, l, r) in found.items() if key[0] == lang and key not in hidden]
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:first], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


def made_up():
    """Texts invented for this test, with words of uneven frequency, odd separators and repeated rows."""
    rng = random.Random(3)
    words = ["New", "york", "of", "the", "the", "é", "na", "über", "x1", "-", "City"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\t", ", ", ".", "\n", " \x0b", ";", "  ", "! "]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "de", None, "und"]), text + " New York City"))
    return rows + [("en", None), ("en", ""), (None, None), ("fr", "one two"), ("fr", "na " * 3000)] + rows[:9]


@pytest.mark.parametrize("min_count,first", [(2, 15), (30, 2000)])
def test_phrases_of_made_up_texts(spark, min_count, first):
    rows = made_up()
    got = collocations(spark.createDataFrame(rows, "lang string, text string"), first=first, min_count=min_count)
    assert {tuple(r) for r in got.collect()} == plain(rows, min_count, first)


def test_phrases_of_odd_tables(spark, data_root):
    docs = read(spark, f"{data_root}/odd", "documents")
    want = plain([(r.lang, r.text) for r in docs.collect()], 30, 2000)
    assert want and {tuple(r) for r in collocations(docs.selectExpr("*", "1 as n", "2 as phrase", "3 as w1")).collect()} == want


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_phrases_of_one_language_are_ranked_by_several_tasks(spark):
    ranked = collocations(spark.createDataFrame([("en", "new york city")], "lang string, text string"), min_count=1)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(lang#\d+, share#\d+", plan)


def test_each_pass_over_the_texts_frees_its_disk(spark, monkeypatch):
    seen = []

    def settled(df, name, write=counting.settled):
        seen.append(spark.conf.get(SHUFFLE_CLEANUP_CONF))
        return write(df, name)

    monkeypatch.setattr(counting, "settled", settled)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    found = collocations(spark.createDataFrame([("en", "new york city")], "lang string, text string"), min_count=1)
    assert seen == ["true"] and spark.conf.get(SHUFFLE_CLEANUP_CONF) == before == "false"
    assert [r.phrase for r in found.collect()] == ["new york city"]
