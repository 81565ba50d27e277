"""Licence names against a plain search, and expressions against hand-worked values."""

import re

import pytest

from shoplens.llm.license_scan import NAMES, evaluated, licences
from shoplens.llm.tables import read

UPPER = {c: c + 32 for c in range(65, 91)}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    places = sorted((i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split())
    return len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(sorted({label for _, label in places}))


#: invented texts, with the labels they have
TEXTS = {
    "Released under the MIT License.": "mit",
    "mit-LICENSE mit\n\n license/apache  license": "apache,mit",
    "permit license; mit licenses": "",
    "GNU Lesser General Public License": "gpl,lgpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND zlib */": "apache-2.0,mit,zlib",
    "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\nMIT": "gpl-2.0-only",
    "SPDX-License-Identifier: (MIT OR\nLicense-Expression: ISC.": "isc",
    "SPDX-License-Identifier:": "",
    "émit license": "",
    " mit license": "",
    "": "",
    None: "",
    "mit license " * 5000: "mit",
}


def test_made_up_texts(documents):
    rows = list(enumerate(TEXTS))
    got = {r.doc_id: r for r in licences(documents(rows)).collect()}
    for i, text in rows:
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == plain(text), text
        assert got[i].labels == TEXTS[text], text
        assert (got[i].score > 0) == bool(TEXTS[text])


def test_odd_tables(spark, data_root):
    docs = read(spark, f"{data_root}/odd", "documents")
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word or 0, r.last_word or 0, r.base_labels) for r in licences(docs).collect())
    want = [(r.doc_id, *plain(r.text)) for r in docs.collect()]
    assert got == sorted((i, n, b, first or 0, last or 0, labels) for i, n, b, first, last, labels in want)


@pytest.mark.parametrize(
    "text,freedom",
    [
        (b"MIT", 1.0),
        (b"MIT OR GPL-3.0-only", 1.0),
        (b"MIT AND GPL-3.0-only", 0.5),
        (b"MIT AND GPL-3.0-only OR ISC", 1.0),
        (b"MIT AND (GPL-3.0-only OR AGPL-3.0-only)", 0.5),
        (b"AGPL-3.0-only OR GPL-2.0-only WITH Classpath-exception-2.0 AND CC-BY-NC-4.0", 0.4),
        (b"gpl-2.0-only with Classpath-exception-2.0", 0.7),
        (b"Custom-1.0", 0.3),
        (b"((MIT))", 1.0),
    ],
)
def test_freedom_of_expressions(text, freedom):
    assert evaluated(text)[1] == freedom


@pytest.mark.parametrize("text", [b"", b"AND MIT", b"(MIT", b"MIT OR", b")", b"()", b"*/"])
def test_broken_expressions(text):
    assert evaluated(text) is None


def test_rows_without_id_other_columns_and_no_rows(documents):
    df = documents([(None, "mit license"), (1, "mit license"), (1, "mit license")]).selectExpr("*", "'x' as labels", "1 as score")
    assert [r.labels for r in licences(df).collect()] == ["mit"] * 3
    assert licences(documents([])).count() == 0
