"""The learned and rule-based operators on small texts made up for these tests."""

import math
from collections import Counter
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pytest

from shoplens.llm import host_reputation, lattice_lm, soft_mixing, subword_classifier, template_decontamination
from shoplens.llm.textscan import BYTE_CODES, span_hashes

ITEM = "A train leaves town with 120 people and 45 km to go while Anna waits there with 120 flowers for them"


def test_benchmark_items_with_new_values_are_found(spark, documents):
    changed = ITEM.replace("120", "77").replace("45", "9").replace("Anna", "Maria")
    uneven = "Well then. " + ITEM.replace("120", "77", 1)
    docs = documents([(1, f"Some words before. {ITEM} And after."), (2, f"So. {changed}"), (3, uneven), (4, "quite another text of a few words"), (5, None), (6, ""), (None, ITEM)])
    items = spark.createDataFrame([(9, ITEM), (9, ITEM), (10, None), (11, "too short"), (None, ITEM)], "item_id long, text string")
    found = {r.doc_id: r for r in template_decontamination.contaminated(docs, items).collect()}
    assert {1, 2} <= set(found) <= {1, 2, 3}
    assert found[2].changed and not found[1].changed
    assert 3 not in found


def test_each_occurrence_of_a_benchmark_item_is_judged_on_its_own(spark, documents):
    clauses = "Tom bought 3 apples for 2 dollars and Ann bought 4 apples for 5 dollars."
    variants = [ITEM.replace("120", a).replace("45", b).replace("Anna", c) for a, b, c in [("77", "9", "Maria"), ("31", "8", "Paula")]]
    longer = "While it rains in the old town on the hill by the sea, " + clauses.replace("dollars and", "dollars there and") + " They then walk home to eat them all with their old friends"
    docs = documents([(1, f"So. {clauses} Yes."), (2, f"{variants[0]}. Or this. {variants[1]}."), (3, longer.replace(" there and", " and then at last"))])
    items = spark.createDataFrame([(7, clauses), (8, ITEM), (9, longer)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in template_decontamination.contaminated(docs, items).collect()}
    assert found.items() >= {(1, 7): False, (2, 8): True, (3, 9): False}.items()


def test_benchmark_items_are_found_whatever_stands_before_them(spark, documents):
    names = "Anna sells red apples at the market. Peter buys some of them with his last coins and goes home."
    rows = [
        names.replace("Anna", "Maria").replace("Peter", "Oscar"),
        "Second heading\nWhat is the tallest mountain here? It is",
        "Some words\nName the capital of Peru, then go on",
        "What is the mountain? Name then the capital of Peru",
        "On page 7 days go by while we wait here for rain",
        names.lower(),
    ]
    texts = [names, "What is the tallest mountain here?", "\nName the capital of Peru.", " ", "days go by while we wait here for sun"]
    items = spark.createDataFrame(list(enumerate(texts, 1)), "item_id long, text string")
    found = template_decontamination.contaminated(documents(list(enumerate(rows, 1))), items).collect()
    assert {(r.doc_id, r.item_id): r.changed for r in found} == {(1, 1): True, (2, 2): False, (3, 3): False, (5, 5): False, (6, 1): False}


def test_learned_operators_without_rows_or_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    domains = spark.createDataFrame([], "doc_id long, domain string")
    rows = [(1, "some text"), (2, None), (None, "")]
    assert {r.score for r in subword_classifier.quality_scores(documents(rows), labels).collect()} == {1.0}
    assert {r.rate for r in soft_mixing.document_rates(documents(rows), domains).collect()} == {1.0}
    assert subword_classifier.quality_scores(documents([]), labels).count() == 0


@pytest.mark.parametrize("sure, reached", [(0.65, True), (0.5, False)])
def test_sampling_rates_of_domains_that_are_hard_to_tell_apart(spark, monkeypatch, sure, reached):
    scored = spark.createDataFrame([(1, 1000, [sure, 1 - sure]), (2, 1000, [1 - sure, sure])], "doc_id long, n_words long, posteriors array<double>")
    monkeypatch.setattr(soft_mixing, "sampled", lambda *_: None)
    monkeypatch.setattr(soft_mixing, "train", lambda *_: SimpleNamespace(classes=["de", "en"]))
    monkeypatch.setattr(soft_mixing, "with_posteriors", lambda *_: scored)
    with nullcontext() if reached else pytest.warns(UserWarning, match="miss the target"):
        rows = soft_mixing.document_rates(scored, scored, {"de": 0.6, "en": 0.4}).collect()
    rate = {r.doc_id: r.rate for r in rows}
    share = (sure * rate[1] + (1 - sure) * rate[2]) / 2
    assert share == pytest.approx(0.6 if reached else 0.5, abs=1e-4)
    assert all((r.off_target < 1e-4) == reached for r in rows)


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("https://WWW.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/es/2#top", "a.net", "/es/2", "net/es/", "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    assert host_reputation.judged_pages(pages).first()[1:5] == (host, path, rule, verdict)


def segmentations(word, pieces):
    """All ways to cut a word into pieces."""
    if not word:
        yield []
    for i in range(1, len(word) + 1):
        if word[:i] in pieces:
            yield from ([word[:i], *rest] for rest in segmentations(word[i:], pieces))


def test_word_scores_add_up_all_segmentations():
    weights = {b" ": 0.1, b"a": 0.2, b"b": 0.1, b"c": 0.05, b" a": 0.15, b"ab": 0.1, b"bc": 0.1, b"abc": 0.1, b" abca": 0.1}
    hashed = {int(span_hashes(BYTE_CODES[np.frombuffer(p, np.uint8)], np.array([0]), np.array([len(p)]))[0]): p for p in weights}
    order = sorted(hashed)
    pieces = lattice_lm.Pieces(np.array(order, np.uint64), np.array([len(hashed[h]) for h in order]), np.log([weights[hashed[h]] for h in order]))
    words, counts = [b"a", b"abcabc", b"cab", b"abca", b"bbbbbbb", b"cab"], np.array([1.0, 2, 3, 1, 1, 4])
    score, uses = lattice_lm.word_scores(words, pieces, counts)
    expected = Counter()
    for word, count, got in zip(words, counts, score, strict=True):
        ways = [(math.prod(weights[p] for p in cut), cut) for cut in segmentations(b" " + word, weights)]
        total = sum(chance for chance, _ in ways)
        assert got == pytest.approx(math.log(total))
        for chance, cut in ways:
            for piece in cut:
                expected[piece] += count * chance / total
    assert uses == pytest.approx([expected[hashed[h]] for h in order])


def invented_reviews(rng, n):
    """Made-up texts whose label shows in their words: 1 for prose about gardens, 0 for shouted offers."""
    good = "the quiet garden grows slowly under old trees while rain falls and birds sing".split()
    poor = "buy now cheap deal click win free bonus hurry offer limited cash prize".split()
    rows = []
    for i in range(n):
        label = i % 3 > 0
        words = rng.choice(good if label else poor, 30).tolist() + rng.choice(good + poor, 12).tolist()
        rows.append((i, " ".join(words), int(label)))
    return rows


def test_quality_is_learned_for_documents_held_out(spark, documents):
    rows = invented_reviews(np.random.default_rng(4), 300)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    docs = documents([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")]).selectExpr("*", "'x' as label", "1 as quality")
    got = {r.doc_id: r for r in subword_classifier.quality_scores(docs, labels).collect()}
    apart = [(got[i].score, y) for i, _, y in rows if got[i].held_out]
    assert len(apart) > 40
    right = np.mean([a > b for a, x in apart for b, y in apart if x > y])
    assert right > 0.95
    assert 0.5 < got[1000].score == got[1001].score < 0.8
    kept = {r.doc_id for r in subword_classifier.good_documents(docs, labels).collect()}
    assert kept == {i for i, r in got.items() if r.predicted}


def test_more_examples_than_the_sample(documents):
    with pytest.raises(Exception, match="more than 3 examples"):
        subword_classifier.train(documents([(i, "text") for i in range(4)]).selectExpr("doc_id as label", "text"), sample=3)


def test_mixing_rates_learned_from_labelled_domains(spark, documents):
    """Invented texts in two made-up languages, with a few texts in both."""
    rng = np.random.default_rng(6)
    words = {"en": ["the", "house", "which", "stands", "there"], "de": ["das", "haus", "welches", "dort", "steht"]}
    rows = [(i, " ".join(rng.choice(words["en" if i % 4 else "de"], 40))) for i in range(200)]
    rows += [(i, " ".join(rng.choice(words["en"] + words["de"], 40))) for i in range(200, 210)]
    docs = documents([*rows, (300, None), (301, "")])
    known = spark.createDataFrame([(i, "en" if i % 4 else "de") for i in range(150)], "doc_id long, domain string")
    got = soft_mixing.document_rates(docs, known, {"en": 0.5, "de": 0.5}).collect()
    assert len(got) == 212
    assert max(r.off_target for r in got) < 1e-4
    taken = Counter()
    for r in got:
        assert r.rate >= 0
        taken[r.domain] += r.rate * r.n_words
    assert taken["en"] == pytest.approx(taken["de"], rel=0.1)


def test_mixing_passes_where_rates_reach_zero(spark):
    rng = np.random.default_rng(8)
    p = rng.dirichlet([0.2, 0.3, 0.4], 500)
    words = rng.integers(0, 900, 500)
    scored = spark.createDataFrame([(int(w), [float(c) for c in q]) for w, q in zip(words, p)], "n_words long, posteriors array<double>")
    mass = words @ p
    goal = np.array([0.9, 0.05, 0.05]) * mass.sum()
    prices, off = soft_mixing._fitted(scored, mass, goal)
    assert off < 1e-4
    rate = soft_mixing._rates(p, prices)
    assert (rate == 0).any() and (rate * words) @ p == pytest.approx(goal, rel=1e-2)


def plain_reputations(hosts):
    """Host rates and doubts from {host: (domain, suffix, pages, blocked)}, a level at a time."""
    seen = Counter(), Counter()
    for _, suffix, pages, blocked in hosts.values():
        seen[0][suffix] += pages
        seen[1][suffix] += blocked
    rates = [seen[1][s] / n for s, n in seen[0].items() if n]
    prior = {None: ((sum(rates) + 1) / (len(rates) + 2), len(rates) + 2)}
    above = {s: None for _, s, *_ in hosts.values()}
    for level, parent in ((1, above), (0, {d: s for d, s, *_ in hosts.values()}), (None, {h: x[0] for h, x in hosts.items()})):
        groups = Counter(), Counter()
        for host, x in hosts.items():
            key = host if level is None else x[level]
            groups[0][key] += x[2]
            groups[1][key] += x[3]
        off = spread = seen = 0
        for key, above_key in parent.items():
            m, n, b = prior[above_key][0], groups[0][key], groups[1][key]
            off += (b - n * m) ** 2 - n * m * (1 - m)
            spread += n * (n - 1) * m * (1 - m)
            seen += n > 1
        alike = (seen * min(max(off / spread, 1e-3), 0.5) + 0.5) / (seen + 1)
        found = {}
        for key, above_key in parent.items():
            m, w = prior[above_key]
            w = 1 / (alike / (1 - alike) + 1 / w)
            found[key] = ((groups[1][key] + w * m) / (groups[0][key] + w), groups[0][key] + w)
        prior = found
    return {h: (m, math.sqrt(m * (1 - m) / (w + 1))) for h, (m, w) in prior.items()}


def test_host_reputations(spark):
    hosts = {
        "good.example.com": ("example.com", "com", 50, 1),
        "bad.example.com": ("example.com", "com", 50, 49),
        "unseen.example.com": ("example.com", "com", 0, 0),
        "a.shop.co.uk": ("shop.co.uk", "co.uk", 30, 30),
        "b.shop.co.uk:8080": ("shop.co.uk", "co.uk", 0, 0),
        "other.co.uk": ("other.co.uk", "co.uk", 4, 0),
        "co.uk": ("co.uk", "uk", 0, 0),
        "new.example.org": ("example.org", "org", 0, 0),
        "10.0.0.1": ("10.0.0.1", "10.0.0.1", 3, 1),
        "": ("", "", 0, 0),
    }
    outcomes = spark.createDataFrame([(h, x[2], x[3]) for h, x in hosts.items()], "host string, pages long, blocked long")
    got = {r.host: (r.blocked_rate, r.doubt) for r in host_reputation.reputations(outcomes).collect()}
    want = plain_reputations(hosts)
    assert set(got) == set(want)
    for host in want:
        assert got[host] == pytest.approx(want[host]), host
    surely_bad = {h for h, (rate, doubt) in got.items() if rate - host_reputation.SURE * doubt > host_reputation.MAX_BLOCKED}
    assert surely_bad == {"bad.example.com", "a.shop.co.uk", "b.shop.co.uk:8080"}


def test_pages_without_evidence_stay(spark):
    """Invented URLs; repeated pages and pages without id are judged each."""
    urls = [f"http://a{i % 3}.example.net/es/{i}" for i in range(60)] + ["http://x.example.org/1", "http://a1.example.net/de/", None]
    pages = spark.createDataFrame([(i if i % 7 else None, u) for i, u in enumerate(urls)] + [(61, urls[61])], "page_id long, url string").selectExpr("*", "1 as host", "2 as rule")
    verdicts = Counter((r.host.rpartition(".")[2], r.rule, r.verdict) for r in host_reputation.judged_pages(pages).collect())
    assert verdicts == {("net", "net/es/", "block"): 60, ("org", None, "allow"): 1, ("net", None, "block"): 2, ("", None, "allow"): 1}
    assert host_reputation.judged_pages(pages.limit(0)).count() == 0


def test_short_answers_and_tables_of_numbers(spark, documents):
    """Made-up items that many texts share by chance, and a table of numbers in a much longer one."""
    rng = np.random.default_rng(9)
    table = " ".join(map(str, rng.integers(0, 10**6, 200)))
    others = " ".join(map(str, rng.integers(0, 10**6, 20_000)))
    rows = [(1, "Yes, we said yes to that."), (2, "yes."), (3, others), (4, f"{others} {table} 5"), (5, "so la la la la la la la la la la la la " + "la " * 3000), (6, "It was 42 then")]
    items = spark.createDataFrame([(1, "Yes"), (2, "42"), (3, table), (4, "la " * 100 + "and so it ends here with a song for us all" * 9)], "item_id long, text string")
    docs = documents(rows).selectExpr("*", "1 as item_id", "2 as window", "3 as at")
    found = template_decontamination.contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(2, 1, False), (4, 3, False)}
    assert {r.doc_id for r in template_decontamination.clean_documents(docs, items).collect()} == {1, 3, 5, 6}
    clean = documents(rows).select("doc_id", "text")
    hits, _ = template_decontamination._found(clean, items.select("item_id", "text", template_decontamination.template_words(items.text).alias("words"), template_decontamination.raw_words(items.text).alias("raw")))
    assert hits.count() < 25_000
    assert template_decontamination.contaminated(docs.limit(0), items).count() == template_decontamination.contaminated(docs, items.limit(0)).count() == 0
