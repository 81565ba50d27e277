"""Text classifier on averaged subword embeddings.

Every word and every run of 3 and 4 bytes inside a word (or at its edge) has a
learned vector, found by hashing.  A document is the mean of its vectors, and a
softmax layer on top gives class probabilities.  A bounded sample of labelled
texts is turned into hashed counts on the cluster, and one task trains on them
with numpy.  For scoring, vectors and output layer fold into one small table of class scores
per hash, so a document's score is a mean of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import attach
from shoplens.llm.textscan import SPACE, Texts, Words, binary_rows, text_slices

HASH_BITS = 18
GRAMS = (3, 4)
DIM = 12
EPOCHS = 8
STEP = 0.3
SAMPLE = 5000  # labelled documents to learn from at most
KEEP_FROM = 0.7  # least score of a document called good

_PLAIN = np.where(SPACE, 0x20, np.arange(256)).astype(np.uint32)


def feature_ids(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of feature ids and each document's bounds in them; id 0 stands for none."""
    words = Words(texts)
    yield (words.hashes() >> np.uint64(64 - HASH_BITS)).astype(np.int64) + 1, words.first
    data, gap = _PLAIN[texts.data], SPACE[texts.data]
    for size in GRAMS:
        n = len(data)
        ids = np.zeros(n, np.int64)
        if n >= size:
            packed, broken = data[: n - size + 1].copy(), np.zeros(n - size + 1, bool)
            for i in range(1, size):
                packed |= data[i : n - size + 1 + i] << np.uint32(8 * i)
                if i < size - 1:
                    broken |= gap[i : n - size + 1 + i]
            packed *= np.uint32(0x9E3779B1 if size % 2 else 0x85EBCA6B)
            packed ^= packed >> np.uint32(15)
            packed *= np.uint32(0x2C1B3C6D)
            ids[: n - size + 1] = np.where(broken, 0, (packed >> np.uint32(32 - HASH_BITS)) + 1)
            for i in range(1, size):  # runs that would reach into the next document
                ids[np.maximum(texts.bounds[1:] - i, texts.bounds[:-1])[np.diff(texts.bounds) > 0]] = 0
        yield ids, texts.bounds


@dataclass
class Model:
    """Class scores per feature id, and per class where there are no features."""

    classes: list
    table: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: Texts) -> np.ndarray:
        """Class probabilities, a row per document."""
        total, count = np.zeros((len(texts), len(self.classes))), np.zeros(len(texts))
        for ids, bounds in feature_ids(texts):
            full = np.flatnonzero(np.diff(bounds) > 0)
            if len(full):
                for k in range(len(self.classes)):
                    total[full, k] += np.add.reduceat(self.table[k][ids], bounds[full])
                count[full] += np.add.reduceat((ids > 0).astype(np.int64), bounds[full])
        score = total / np.maximum(count, 1)[:, None] + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches, 1):
        parts = [*feature_ids(texts)]
        found = [np.unique(np.concatenate([ids[b[i] : b[i + 1]] for ids, b in parts]), return_counts=True) for i in range(len(texts))]
        found = [(ids[ids > 0].astype(np.int32), n[ids > 0].astype(np.int32)) for ids, n in found]
        sizes = np.array([len(ids) for ids, _ in found])
        cells = [binary_rows(np.concatenate([x[i] for x in found]), sizes) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *cells], names=["label", "ids", "counts"])


def _learned(rows: list[tuple[str, np.ndarray, np.ndarray]], seed: int) -> Model:
    """Learn from (label, feature ids, counts) by stochastic gradient descent."""
    rows.sort(key=lambda r: (r[0], len(r[1]), r[1].tobytes(), r[2].tobytes()))  # the order in which tasks end must not matter
    classes = sorted({r[0] for r in rows})
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIM, 1 / DIM, ((1 << HASH_BITS) + 1, DIM)).astype(np.float32)
    output = rng.normal(0, 1, (DIM, len(classes))).astype(np.float32)
    bias = np.log(np.array([sum(r[0] == c for r in rows) for c in classes]) / len(rows))
    for epoch in range(EPOCHS):
        step = STEP * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(rows)):
            label, ids, counts = rows[i]
            if not len(ids):
                continue
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ vectors[ids]
            score = mean @ output + bias
            error = np.exp(score - score.max())
            error /= error.sum()
            error[classes.index(label)] -= 1
            error = error.astype(np.float32)
            back = output @ error
            output -= step * 0.1 * np.outer(mean, error)
            vectors[ids] -= np.outer(share * (step / (share @ share)), back)  # a step of the same effect for texts of any length
    table = (vectors @ output).T.astype(np.float32)
    table[:, 0] = 0
    return Model(classes, np.ascontiguousarray(table), bias)


def train(examples: DataFrame, sample: int = SAMPLE, seed: int = 7) -> Model:
    """Learn from rows (label, text), of which there must be at most `sample`.

    The examples meet in one task; only the table of class scores leaves it.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for label, ids, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                rows.append((label, np.frombuffer(ids, np.int32), np.frombuffer(counts, np.int32)))
            if len(rows) > sample:
                raise ValueError(f"more than {sample} examples; take a sample of at most so many")
        if rows:
            model = _learned(rows, seed)
            yield pa.RecordBatch.from_arrays([pa.array(model.classes), pa.array([t.tobytes() for t in model.table]), pa.array(model.bias)], names=["label", "scores", "bias"])

    counted = examples.select(F.col("label").cast("string"), "text").mapInArrow(_count_features, "label string, ids binary, counts binary")
    rows = counted.coalesce(1).mapInArrow(learn, "label string, scores binary, bias double").collect()  # one row a class
    if not rows:  # nothing to learn from: one unnamed class for every text
        return Model([""], np.zeros((1, (1 << HASH_BITS) + 1), np.float32), np.zeros(1))
    return Model([r.label for r in rows], np.stack([np.frombuffer(r.scores, np.float32) for r in rows]), np.array([r.bias for r in rows]))


def sampled(labels: DataFrame, label: str, docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(label, text) of at most `sample` labelled documents, chosen by a hash of doc_id."""
    chosen = labels.where(f"{label} is not null and doc_id is not null").select(F.col("doc_id").cast("long"), F.col(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample).dropDuplicates(["doc_id"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("label", "text").limit(sample)


def with_posteriors(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_words, posteriors) for every document; the order is that of model.classes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 1):
            p = shared.value.posteriors(texts)
            cells = pa.ListArray.from_arrays(pa.array(np.arange(0, p.size + 1, p.shape[1], dtype=np.int32)), pa.array(p.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(Words(texts).counts().astype(np.int64)), cells], names=["doc_id", "n_words", "posteriors"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_words long, posteriors array<double>")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept apart to test the classifier on: a quarter of them are."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """(doc_id, held_out, score, predicted): each document's chance to be labelled 1 for quality.

    Learns from labelled documents that are not held out.  Null and empty texts
    score as the average label; a row without doc_id is scored too, with a null
    held_out.  If all labels agree, every score is 1 or 0 accordingly; without
    any labelled text every score is 1, so that nothing is rejected.
    """
    model = train(sampled(labels.where(~held_out()), "quality", docs))
    good = model.classes.index("1") if "1" in model.classes else None
    score = F.lit(float(model.classes == [""])) if good is None else F.col("posteriors")[good]
    out = with_posteriors(docs, model).select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return out.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without those that the classifier rejects."""
    poor = quality_scores(docs, labels).where("predicted = 0").select("doc_id", "predicted").distinct()
    return attach(docs, poor).where("_fact_predicted is null").drop("_fact_predicted")
