"""Sampling rates that bring a corpus to target shares of its domains.

A classifier learned from labelled documents says how far each document belongs
to each domain.  Rates are then fitted by projected-gradient least squares: of
all rates whose expected words meet the targets, those nearest to 1.  Such a
rate is 1 less the document's memberships times one price for each domain, and
never below zero.  Each pass over the documents sums the expected words, whose
distance to the targets is the prices' gradient, and how they react to the
prices, which scales the step.  A few passes are enough, and nothing but the
prices is carried from one to the next.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.subword_classifier import sampled, train, with_posteriors
from shoplens.llm.tables import attach, settled

TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
CLOSE = 1e-4  # relative difference to a target at which passes end
MAX_PASSES = 30


def _rates(posteriors: np.ndarray, prices: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, 1 - posteriors @ prices)


def _posteriors(column: pa.ListArray, classes: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, classes)


def _expected(docs: DataFrame, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """At these prices: the expected words of each domain, how much a price of each lowers them, and half the squared rates of all words."""
    classes = len(prices)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * (classes + 1) + 1)
        for batch in batches:
            p, words = _posteriors(batch.column(1), classes), batch.column(0).to_numpy()
            rate = _rates(p, prices)
            taken = p * (words * (rate > 0))[:, None]
            total += np.concatenate([(rate * words) @ p, (taken.T @ p).ravel(), [(words * rate**2).sum() / 2]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "v"])

    rows = docs.select("n_words", "posteriors").mapInArrow(sums, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v"))
    out = np.zeros(classes * (classes + 1) + 1)
    for row in rows.collect():  # a few numbers for each pair of domains
        out[row.cell] = row.v
    return out[:classes], out[classes:-1].reshape(classes, classes), float(out[-1])


def _fitted(docs: DataFrame, mass: np.ndarray, goal: np.ndarray) -> tuple[np.ndarray, float]:
    """Prices that bring the expected words from mass to goal, and the largest difference left, relative to the largest goal."""
    prices = best = np.zeros(len(mass))
    least, before, step = np.inf, np.inf, np.zeros(len(mass))
    for _ in range(MAX_PASSES):
        total, slope, squares = _expected(docs, prices)
        value = squares + prices @ goal  # convex in the prices, and least where the targets are met
        if value > before:  # the step went too far, as rates have reached zero on the way
            step = step / 2
            prices = prices - step
            continue
        off = np.abs(total - goal).max() / max(goal.max(), 1.0)
        stuck = off > 0.99 * least
        if off < least:
            least, best = off, prices
        if off <= CLOSE or stuck:
            break
        before = value
        step = np.linalg.lstsq(slope, total - goal, rcond=1e-9)[0]
        prices = prices + step
    return best, float(least)


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """(doc_id, n_words, domain, membership, rate, off_target): how often to take each document, on average.

    labelled has (doc_id, domain) of documents to learn from.  With these rates
    the expected words of each domain are its share of all words in docs.
    Shares are scaled to sum to one over the domains that labelled knows;
    domains without a share are aimed at zero, and if none has one, or nothing
    is labelled, every rate stays 1.  Where the documents' memberships do not
    allow the shares, the rates come as near as they can; off_target is the largest
    difference left, relative to the largest target, and a warning tells of it.  Null and empty texts have no
    words and a rate like any text's; rows without doc_id get a rate too.
    """
    model = train(sampled(labelled, "domain", docs))
    scored = settled(with_posteriors(docs, model), "domain-posteriors")
    classes = len(model.classes)
    mass = _expected(scored, np.zeros(classes))[0]
    share = np.array([targets.get(c, 0.0) for c in model.classes])
    goal = share / share.sum() * mass.sum() if share.sum() else mass
    prices, off = _fitted(scored, mass, goal)
    if off > CLOSE:
        warnings.warn(f"sampling rates miss the target shares by up to {off:.2%} of the largest", stacklevel=2)

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _posteriors(batch.column(2), classes)
            best = p.argmax(axis=1)
            names = pa.array(model.classes, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), names, pa.array(p.max(axis=1)), pa.array(_rates(p, prices)), pa.array(np.full(len(p), off))],
                names=["doc_id", "n_words", "domain", "membership", "rate", "off_target"],
            )

    return scored.mapInArrow(rates, "doc_id long, n_words long, domain string, membership double, rate double, off_target double")


def known_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain): the language of the documents that reviewers have labelled."""
    reviewed = labels.where("quality is not null").select("doc_id")
    return docs.where("lang is not null").select("doc_id", F.col("lang").alias("domain")).join(reviewed, "doc_id", "left_semi")


def with_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """docs with a last column sampling_rate."""
    rates = document_rates(docs, labelled, targets).where("doc_id is not null").groupBy("doc_id").agg(F.max("rate").alias("rate"))
    return attach(docs, rates).withColumnRenamed("_fact_rate", "sampling_rate")
