"""Removal of boilerplate lines that recur across many documents.

Line hashes are range-partitioned and sorted by (hash, document, position), so
each task streams its rows once and decides every run of equal hashes from its
first document on.  A line held by very many documents spans several tasks;
such cut runs are settled by a count over their rows.  The outcome is a
compressed bitmap per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import attach, settled
from shoplens.llm.textscan import BYTE_CODES, LOWER, Lines, span_hashes, text_slices

MIN_CHARS = 40
MIN_DOCS = 5

_ROWS = "line long, doc_id long, position int"


def _occurrences(min_chars: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 1):
            lines, data = Lines(texts), LOWER[texts.data]
            start, end = lines.stripped(data)
            chars = texts.chars_before()
            long = np.flatnonzero(chars[end] - chars[start] >= min_chars)
            doc = np.searchsorted(lines.first, long, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(span_hashes(BYTE_CODES[data], start[long], end[long]).view(np.int64)),
                    batch.column(0).take(pa.array(doc)),
                    pa.array((long - lines.first[doc]).astype(np.int32)),
                ],
                names=["line", "doc_id", "position"],
            )

    return scan


def _stream_runs(min_docs: int):
    """Of rows sorted by line, document (largest first) and position: those to drop, and those of cut runs."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            line, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new_line = np.r_[True, line[1:] != line[:-1]]
            new_doc = new_line | np.r_[True, doc[1:] != doc[:-1]]
            run = np.cumsum(new_line) - 1
            docs_in_run = np.bincount(run, weights=new_doc)
            in_first_doc = doc == doc[np.flatnonzero(new_line)][run]
            cut = (run == 0) | (run == run[-1])
            drop = ~cut & (docs_in_run[run] >= min_docs) & ~in_first_doc
            out = batch.filter(pa.array(cut | drop))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cut[cut | drop])], names=[*batch.schema.names, "cut"])

    return stream


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = []
        for positions in batch.column(1).to_pylist():
            keep = np.ones(-(-(max(positions) + 1) // 8) * 8, np.uint8)
            keep[positions] = 0
            cells.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cells, pa.binary())], names=["doc_id", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, keep) for each document that loses lines: a deflated bitmap, one bit per line.

    A line's key is the line without white space at its ends and with A-Z in
    lower case.  Keys of at least min_chars code points that at least min_docs
    documents hold stay only in the largest doc_id.  Bits beyond the last
    dropped line are ones, and documents that lose nothing have no row.  Rows
    without doc_id keep their lines and count for no key; exact copies of a row
    count as one document; null and empty texts have one empty line.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_occurrences(min_chars), _ROWS)
    order = [F.col("line"), F.col("doc_id").desc(), F.col("position")]
    ranged = settled(rows, "line-hashes").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    found = settled(ranged.mapInArrow(_stream_runs(min_docs), f"{_ROWS}, cut boolean"), "line-runs")
    cut = found.where("cut")
    totals = cut.groupBy("line").agg(F.countDistinct("doc_id").alias("docs"), F.max("doc_id").alias("holder")).where(F.col("docs") >= min_docs)
    late = cut.join(totals, "line").where("doc_id < holder")
    drops = found.where("not cut").select("doc_id", "position").unionByName(late.select("doc_id", "position"))
    return drops.groupBy("doc_id").agg(F.collect_set("position")).mapInArrow(_bitmaps, "doc_id long, keep binary")


def _kept(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without dropped lines, its lines before, and how many are dropped."""
    text = text or ""
    if keep is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
    stay = [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]]
    return "\n".join(stay), len(lines), len(lines) - len(stay)


def without_repeated_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """docs with the dropped lines cut from text (and n_chars, where present, made to match)."""
    at = docs.columns.index("text")
    sized = "n_chars" in docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns[:-1])
            keep = batch.column(batch.num_columns - 1).to_pylist()
            columns[at] = pa.array(
                [t if k is None else _kept(t, k)[0] for t, k in zip(columns[at].to_pylist(), keep, strict=True)], columns[at].type
            )
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    out = attach(docs, keep_bitmaps(docs, **limits)).mapInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if sized else out


def line_digest(docs: DataFrame, **limits: int) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of the text that stays."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_kept(t, k) for t, k in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([n for _, n, _ in kept], pa.int64()),
                    pa.array([n for _, _, n in kept], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t, _, _ in kept], pa.string()),
                ],
                names=["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return attach(texts, keep_bitmaps(docs, **limits)).mapInArrow(digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
