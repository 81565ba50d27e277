"""The text operators against plain versions, on the odd tables and on small made-up texts."""

import random
import re

import plain
import pytest

from shoplens.llm import anchor_dedup, host_rules, lattice_lm, line_dedup, secret_automaton, signature_join
from shoplens.llm.tables import read

LONG_LINE = "this line of forty characters and more stands in many texts"


def made_up():
    """Texts invented for these tests: copies, near copies, shared passages and lines, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120).split(), text(70)
    rows = [" ".join(base)] * 4 + [""] * 3 + [None, None, " \n\t ", "one", "one two", "ONE two", "\n\n"]
    for _ in range(30):
        near = list(base)
        near[rng.randrange(120)] = word()
        rows.append(" ".join(near))
    rows += [f"{text(rng.randint(0, 60))}\n{passage} {text(rng.randint(0, 60))}" for _ in range(12)]
    rows += [f"{text(20)}\n  {LONG_LINE.upper()}\t\n{text(9)}\n{LONG_LINE}" for _ in range(7)]
    rows += [passage, f"{passage} {passage}", "na " * 500, "é" * 39, ("é" * 40 + "\n") * 3, text(30_000)]
    secrets = ["password = hunter22", "Token:'abc'", "token=token: abcdef1", "api_key=\"abcdefg\" AKIA" + "A1" * 10, "0123456789abcdef" * 2, "AKIA12 deadbeef", "é secret=ünot secret=enough1"]
    return list(enumerate(rows + secrets, 100))


@pytest.fixture(params=["made up", "odd tables"])
def rows(request, spark, data_root):
    if request.param == "made up":
        return made_up()
    return [(r.doc_id, r.text) for r in read(spark, f"{data_root}/odd", "documents").collect()]


def by_id(df, columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_lines(documents, rows):
    got = by_id(line_dedup.line_digest(documents(rows)), ["n_lines", "n_dropped", "kept_sha256"])
    assert got == plain.lines_kept(rows)


def test_text_without_repeated_lines_keeps_other_columns(documents, rows):
    df = documents(rows)
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(df).collect()}
    want = plain.lines_kept(rows)
    assert set(got) == set(want)
    assert all(plain.sha(r.text or "") == want[i][2] and r.source == "site" for i, r in got.items())


def test_document_measures(documents, rows):
    got = by_id(host_rules.judged(documents(rows)), ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])
    assert got == {i: plain.measures(t) for i, t in rows}


def test_similar_documents(documents, rows):
    got = by_id(signature_join.similar_documents(documents(rows)), ["n_shingles", "component_id"])
    assert got == plain.smallest_linked(rows)


def test_similar_documents_in_groups_larger_than_a_task(documents, monkeypatch):
    monkeypatch.setattr(signature_join, "BLOCK_DOCS", 5)
    rows = made_up()
    got = by_id(signature_join.similar_documents(documents(rows)), ["n_shingles", "component_id"])
    assert got == plain.smallest_linked(rows)


def test_repeated_passages(documents, rows):
    got = by_id(anchor_dedup.repeat_digest(documents(rows)), ["n_words", "n_removed", "kept_sha256"])
    assert got == plain.passages_kept(rows)


def test_secrets(documents, rows):
    got = by_id(secret_automaton.find_secrets(documents(rows)), ["n_assign", "n_access", "n_hex", "base_sha256"])
    assert got == {i: plain.base_secrets(t) for i, t in rows}


def test_stretches_give_the_spans_of_whole_texts():
    """Each rule's expression run over the whole text finds the same, with any run of characters between the parts."""
    rng = random.Random(11)
    # Parts of made-up credentials, and what may stand between them.
    parts = ["token", "Secret", "api_key", "=", ": ", "'", "AKIA", "AKI", "A1B2C3D4E5F6G7H8", "0af3", "deadbeef" * 3, "ghp_", "x9" * 18, "xoxb-", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "é", "日本", " ", "\n", ".", "abc"]
    automaton = secret_automaton.compiled(secret_automaton.RULES)
    names, seen = list(secret_automaton.RULES), set()
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        want = []
        for name, (pattern, fold) in secret_automaton.RULES.items():
            flags = re.ASCII | (re.IGNORECASE if fold else 0)
            least = re.compile(pattern, flags)
            want += [(m.start(), name, m.end()) for m in re.finditer(re.sub(r"\{\d+,\}", "+", pattern), text, flags) if least.fullmatch(m[0])]
        got = secret_automaton.spans(text, automaton)
        assert got == sorted(want, key=lambda x: (x[0], names.index(x[1])))
        seen |= {name for _, name, _ in got}
    assert seen == set(names)


def test_word_count_scores(documents, rows):
    got = by_id(lattice_lm.text_scores(documents(rows)), ["held_out", "n_tokens", "n_known", "train_tokens", "base_score"])
    want = plain.word_count_scores(rows)
    assert {i: x[:4] for i, x in got.items()} == {i: x[:4] for i, x in want.items()}
    assert all(x[4] == pytest.approx(want[i][4]) for i, x in got.items())


OPERATORS = [
    line_dedup.line_digest,
    line_dedup.without_repeated_lines,
    host_rules.judged,
    signature_join.similar_documents,
    signature_join.one_per_group,
    anchor_dedup.repeat_digest,
    secret_automaton.find_secrets,
    lattice_lm.text_scores,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table(documents, operator):
    assert operator(documents([])).count() == 0


@pytest.mark.parametrize("operator", OPERATORS)
def test_rows_without_id_repeated_rows_and_other_columns(documents, operator):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None), (None, None)]
    df = documents(rows).selectExpr("*", "1 as component", "2 as keep", "3 as line", "4 as node", "5 as host", "6 as label")
    assert operator(df).where("doc_id = 1").count() >= 1
