"""Quality rules judged per document and per host.

Each document is measured in its own row.  Failures are then summed by host (the
documents' source), each host's failure rate is shrunk towards an empirical
beta prior, and hosts that fail too often with near certainty take their other
documents with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settled
from shoplens.llm.textscan import BYTE_CODES, Lines, Words, covered, span_hashes, text_slices

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE = 0.5
SURE = 3.0  # standard deviations between the posterior mean and the limit

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STATS = "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of values that occur twice or more in their document, and of all but the first of each."""
    order = np.lexsort((hashes, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    twice, later = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    twice[order[1:]] = same
    later[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches, 2):
        words, lines, chars = Words(texts), Lines(texts), texts.chars_before()
        hashes, doc = words.hashes(), words.doc()
        start, triples = words.windows(hashes, 3)
        in_repeat = covered(start[_repeats(doc[start], triples)[0]], 3, len(hashes))
        from_word, to_word = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
        solid = np.flatnonzero(to_word > from_word)
        line_doc = np.searchsorted(lines.first, solid, "right") - 1
        again = _repeats(line_doc, span_hashes(BYTE_CODES[texts.data], lines.start[solid], lines.end[solid]))[1]
        per_doc = lambda of, what: pa.array(np.bincount(of, weights=what, minlength=len(texts)).astype(np.int64))
        symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[texts.data])])[texts.bounds]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(1),
                pa.array(words.counts().astype(np.int64)),
                per_doc(doc, chars[words.end] - chars[words.start]),
                pa.array(np.diff(symbols).astype(np.int64)),
                per_doc(line_doc, again),
                per_doc(doc, in_repeat),
            ],
            names=[x.split()[0] for x in _STATS.split(", ")],
        )


def host_verdicts(failures: DataFrame, max_failure: float = MAX_HOST_FAILURE, sure: float = SURE) -> DataFrame:
    """(host, docs, failed, failure_rate, rejected) from rows of (host, base_failed).

    The beta prior has the hosts' mean rate, and a weight that explains how far
    their rates lie apart beyond chance.  A host is rejected if its posterior
    rate exceeds max_failure by `sure` standard deviations.  Documents without
    a host say nothing of any host.
    """
    hosts = settled(
        failures.where("host is not null").groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("base_failed").cast("long")).alias("failed")),
        "host-failures",
    )
    total = hosts.agg(F.sum("docs"), F.sum("failed")).first()
    mean = (total[1] + 1) / (total[0] + 2) if total[0] else 0.5
    chance = F.col("docs") * mean * (1 - mean)
    apart = hosts.agg(F.sum((F.col("failed") - F.col("docs") * mean) ** 2 - chance), F.sum(chance * (F.col("docs") - 1))).first()
    alike = min(max(apart[0] / apart[1], 1e-4), 0.5) if apart[1] else 0.5
    weight = 1 / alike - 1
    n, rate = F.col("docs") + weight, (F.col("failed") + weight * mean) / (F.col("docs") + weight)
    low = rate - sure * F.sqrt(rate * (1 - rate) / (n + 1))
    return hosts.select("host", "docs", "failed", rate.alias("failure_rate"), (low > max_failure).alias("rejected"))


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per document its measures, base_failed and kept.

    A document fails with under 50 words, or with more than half of them in
    three-word runs found twice or more in it; it is kept if it passes and its
    host is not rejected.  A null text has no words; a document without a host
    is judged alone; copies of a row are judged each.
    """
    stats = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text").mapInArrow(_measure, _STATS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = settled(stats.withColumn("base_failed", failed), "document-measures")
    hosts = host_verdicts(stats).select("host", "failure_rate", "rejected")
    kept = ~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))
    return stats.join(hosts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "host", "failure_rate"
    )
