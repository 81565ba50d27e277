"""Removal of long passages that an earlier document holds word for word.

Every document is cut into blocks of 25 words, and any run of 50 words contains
one whole block of the document it is taken from.  The blocks form the index;
every rolling window of 25 words of every document probes it.  Hits say where a
repeat may lie.  Around them the 50-word windows are compared across
documents, so that overlapping ones merge into the maximal exact repeats.

Window hashes travel packed in binary cells, a few per text slice and
partition, instead of in rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import attach, settled
from shoplens.llm.textscan import Words, binary_rows, covered, joined_cells, mix, text_slices

REPEAT = 50
BLOCK = 25  # at most (REPEAT + 1) / 2, so that each repeat holds a whole block

_PACKED = "part int, keys binary, docs binary"


def _pack(keys: np.ndarray, spread: np.ndarray, docs: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row per partition, with the keys that belong there and their documents."""
    part = (((spread & np.uint64(0xFFFFFFFF)) * np.uint64(parts)) >> np.uint64(32)).astype(np.uint16 if parts < 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    counts = np.bincount(part, minlength=parts)
    used = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), binary_rows(keys[order], counts[used]), binary_rows(docs[order], counts[used])],
        names=["part", "keys", "docs"],
    )


def _gathered(batches: Iterator[pa.RecordBatch], kind: type) -> tuple[np.ndarray, np.ndarray]:
    keys, docs = [np.zeros(0, kind)], [np.zeros(0, np.int64)]
    for batch in batches:
        keys.append(joined_cells(batch.column(1), kind).copy())
        docs.append(joined_cells(batch.column(2), np.int64).copy())
    return np.concatenate(keys), np.concatenate(docs)


def _probes(parts: int):
    """Rolling windows as 31-bit keys; the lowest bit marks those that are blocks of the index."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 1):
            words = Words(texts)
            start, hashes = words.windows(words.hashes(), BLOCK)
            doc = words.doc()[start]
            enough = (words.counts() >= REPEAT)[doc]
            start, hashes, doc = start[enough], hashes[enough], doc[enough]
            is_block = (start - words.first[doc]) % BLOCK == 0
            keys = (hashes >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE) | is_block
            yield _pack(keys.astype(np.uint32), hashes, batch.column(0).to_numpy()[doc], parts)

    return scan


def _hits(parts: int):
    """The keys under which one document's block meets a window of another, for both, packed by document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs = _gathered(batches, np.uint32)
        order = np.argsort(keys >> 1, kind="stable")
        keys, docs = keys[order], docs[order]
        if len(keys):
            edge = np.flatnonzero(np.r_[True, keys[1:] >> 1 != keys[:-1] >> 1])
            hit = (np.maximum.reduceat(keys & 1, edge) == 1) & (np.minimum.reduceat(docs, edge) != np.maximum.reduceat(docs, edge))
            hit = np.repeat(hit, np.diff(np.r_[edge, len(keys)]))
            yield _pack(keys[hit] >> 1, mix(docs[hit].view(np.uint64)), docs[hit], parts)

    return find


def _by_document(kind: type):
    """One row per document with all its keys, from packed rows of whole documents."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs = _gathered(batches, kind)
        order = np.argsort(docs, kind="stable")
        found, counts = np.unique(docs, return_counts=True)
        ends = np.r_[0, np.cumsum(counts)]
        for i in range(0, len(found), 1000):
            cells = binary_rows(keys[order[ends[i] : ends[min(i + 1000, len(found))]]], counts[i : i + 1000])
            yield pa.RecordBatch.from_arrays([pa.array(found[i : i + 1000]), cells], names=["doc_id", "keys"])

    return gather


def _spans(parts: int):
    """The 50-word windows that contain a hit."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 1):
            words = Words(texts)
            hashes, doc = words.hashes(), words.doc()
            at, anchors = words.windows(hashes, BLOCK)
            anchors = (anchors >> np.uint64(33)).astype(np.uint32)
            hit = np.zeros(len(hashes) + REPEAT, bool)
            cut = np.searchsorted(at, words.first)
            for i, cell in enumerate(batch.column(2).to_pylist()):
                known = np.frombuffer(cell, np.uint32)
                hit[at[cut[i] : cut[i + 1]]] = np.isin(anchors[cut[i] : cut[i + 1]], known)
            start, spans = words.windows(hashes, REPEAT)
            hits = np.r_[0, np.cumsum(hit)]
            near = hits[start + REPEAT - BLOCK + 1] > hits[start]
            yield _pack(spans[near], spans[near], batch.column(0).to_numpy()[doc[start[near]]], parts)

    return scan


def _later(parts: int):
    """The windows that a document of smaller id holds too, packed by document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs = _gathered(batches, np.uint64)
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], docs[order]
        if len(keys):
            edge = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            later = docs > np.repeat(np.minimum.reduceat(docs, edge), np.diff(np.r_[edge, len(keys)]))
            yield _pack(keys[later], mix(docs[later].view(np.uint64)), docs[later], parts)

    return find


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, keys): per document the 50-word windows that a smaller doc_id holds, as a cell of 64-bit hashes.

    Hashes are spread over spark.sql.shuffle.partitions tasks; set it so that a
    task's share of the corpus fits in memory, as for any other shuffle.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    dealt = lambda rows, step: rows.mapInArrow(step, _PACKED).repartitionById(parts, "part")
    hits = dealt(dealt(texts, _probes(parts)), _hits(parts)).mapInArrow(_by_document(np.uint32), "doc_id long, keys binary")
    near = attach(texts, hits).where("_fact_keys is not null")
    return dealt(dealt(near, _spans(parts)), _later(parts)).mapInArrow(_by_document(np.uint64), "doc_id long, keys binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches, 1):
        words = Words(texts)
        start, spans = words.windows(words.hashes(), REPEAT)
        cut, gone = np.searchsorted(start, words.first), np.zeros(len(start), bool)
        for i, cell in enumerate(batch.column(2).to_pylist()):
            if cell:
                gone[cut[i] : cut[i + 1]] = np.isin(spans[cut[i] : cut[i + 1]], np.frombuffer(cell, np.uint64))
        drop = covered(start[gone], REPEAT, len(words.start))
        dropped = np.r_[0, np.cumsum(drop)]
        data, kept = texts.data.tobytes(), []
        for a, b, lo, hi in zip(words.first[:-1], words.first[1:], texts.bounds[:-1], texts.bounds[1:], strict=True):
            parts = data[lo:hi].split()
            if dropped[b] > dropped[a]:
                parts = [x for x, gone_word in zip(parts, drop[a:b].tolist(), strict=True) if not gone_word]
            kept.append(b" ".join(parts))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(words.counts().astype(np.int64)),
                pa.array(np.diff(dropped[words.first]).astype(np.int64)),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): the words left of each text, joined by single spaces.

    A word goes if it lies in a run of 50 words of its document that also
    stands in a document of smaller doc_id.  Runs are judged on the input, not
    on what is left.  Null texts have no words; exact copies of a row are
    treated alike; rows without doc_id keep everything and remove nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    windows = settled(repeated_windows(docs), "repeated-windows")
    return attach(texts, windows).mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def repeat_digest(docs: DataFrame) -> DataFrame:
    """without_repeats, with the SHA-256 of the kept words in their place."""
    return without_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
