"""Language-model scores from the lattice of subword segmentations.

A word's probability is the sum over all ways to cut it into pieces of an
existing vocabulary, each piece weighted by its probability; a forward
recursion in log space adds them up.  The vocabulary's own scores give the
pieces their first weights, and expected counts over all distinct training words
of the corpus refine them.  Training words are arcs of the lattice themselves,
weighted by their discounted counts; the pieces share what the discount frees.
Word counts are also kept by language, and a document's probability is the sum
over the languages it may be written in.  Each distinct word is scored once, and the scores then meet
the documents: frequent words, of which there can only be so many, through a
broadcast table, and all others through a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settled
from shoplens.llm.textscan import BYTE_CODES, Words, hashes_between, prefix_sums, span_hashes, text_slices

VOCABULARY = "piece_bpe_32k.model"
FREQUENT = 500_000  # a word is frequent from this share of all words on, so there are no more frequent ones
PASSES = 3  # of refining the pieces' weights
DISCOUNT = 0.75  # of each training word's count, left to the pieces
PRIOR = 1000.0  # as many words do the vocabulary's own scores weigh
COMMON_LANGUAGE = 0.01  # share of training documents from which a language has word counts of its own; the rest share theirs

_BUCKET_BITS = 20
_BUCKET_SHIFT = np.uint64(64 - _BUCKET_BITS)


@dataclass
class Pieces:
    """Pieces that can stand in a word, a leading space marking its beginning: sorted hashes and log weights."""

    hashes: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray

    @staticmethod
    def read(path: str) -> Pieces:
        """Pieces of a sentencepiece vocabulary, and every single byte, so that any word can be cut.

        Scores that are merge ranks become Zipf weights.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        found = {bytes([b]): -20.0 for b in range(256)}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                piece = model.id_to_piece(i).replace("▁", " ").encode()
                if b" " not in piece[1:]:
                    found[piece] = -np.log(2.0 - model.get_score(i))
        text = b"".join(found)
        ends = np.cumsum([len(x) for x in found])
        lengths = np.diff(np.r_[0, ends])
        hashes = span_hashes(BYTE_CODES[np.frombuffer(text, np.uint8)], ends - lengths, ends)
        order = np.argsort(hashes)
        weights = np.array(list(found.values()))
        return Pieces(hashes[order], lengths[order], (weights - np.logaddexp.reduce(weights))[order])

    def __post_init__(self) -> None:
        self.bucket = np.searchsorted(self.hashes, np.arange((1 << _BUCKET_BITS) + 1, dtype=np.uint64) << _BUCKET_SHIFT).astype(np.int32)
        self.bucket[-1] = len(self.hashes)
        self.most = int(np.diff(self.bucket).max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in hashes that hold a piece's hash, and the indexes of these pieces."""
        bucket = (hashes >> _BUCKET_SHIFT).astype(np.int64)
        at, last = self.bucket[bucket], self.bucket[1:][bucket]
        where, found = [], []
        left = np.flatnonzero(at < last)
        for i in range(self.most):
            piece = at[left] + i
            hit = self.hashes[piece] == hashes[left]
            where.append(left[hit])
            found.append(piece[hit])
            left = left[~hit & (piece + 1 < last[left])]
        return np.concatenate(where), np.concatenate(found)


def word_scores(words: list[bytes], pieces: Pieces, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each word over all segmentations; with counts, also the pieces' expected uses.

    A word's nodes lie between its bytes and at both ends.  They are numbered by
    depth and then by word, longest words first, so each depth is one run of
    nodes, and the arcs into it are one run of arcs.
    """
    sizes = np.array([len(w) + 1 for w in words])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    data = np.frombuffer(b"".join([b" " + words[i] for i in order.tolist()]), np.uint8)
    word = np.repeat(np.arange(len(words)), sizes)
    depth = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    level = np.r_[0, np.cumsum(np.searchsorted(-sizes, -np.arange(sizes[0] + 1), "right"))]
    before, after = level[depth] + word, level[depth + 1] + word

    sums, arcs, end = prefix_sums(BYTE_CODES[data]), [], np.arange(len(data))
    for size in np.unique(pieces.lengths):
        end = end[depth[end] + 1 >= size]
        if not len(end):
            break
        hit, piece = pieces.find(hashes_between(sums, end + 1 - size, end + 1))
        arcs.append((before[end[hit] + 1 - size], after[end[hit]], piece))

    entering = np.zeros(level[-1] + 1, np.int64)
    for _, to, _ in arcs:
        entering[to + 1] += 1  # arcs of one length all end at different nodes
    first = np.cumsum(entering)
    source, used, free = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64), first[:-1].copy()
    for start, to, piece in arcs:
        source[free[to]], used[free[to]] = start, piece
        free[to] += 1

    weight, total = pieces.weights[used], np.zeros(level[-1])
    depths = [(lo, hi, first[lo], first[hi]) for lo, hi in zip(level[1:-1].tolist(), level[2:].tolist(), strict=True)]
    for lo, hi, a, b in depths:
        total[lo:hi] = np.logaddexp.reduceat(total[source[a:b]] + weight[a:b], first[lo:hi] - a)
    last = level[sizes] + np.arange(len(words))
    score = np.empty(len(words))
    score[order] = total[last]
    if counts is None:
        return score, np.zeros(0)

    # each node hands its expected visits on to the arcs that enter it
    target = np.repeat(np.arange(level[-1]), entering[1:])
    share = np.exp(total[source] + weight - total[target])
    visits = np.zeros(level[-1])
    visits[last] = counts[order]
    for _, _, a, b in reversed(depths):
        share[a:b] *= visits[target[a:b]]
        visits[source[a:b]] += share[a:b]  # arcs that end at one depth all start at different nodes
    return score, np.bincount(used, weights=share, minlength=len(pieces.hashes))


def _count_words(languages: int):
    """Count the words of (text, language) rows for each text slice; training rows have a language from 0 on."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 0):
            words = Words(texts, lower=True)
            language = batch.column(1).to_numpy()[words.doc()]
            found, at, which, seen = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
            data = words.data.tobytes()
            spelling = [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
            trained = [np.bincount(which[language == k], minlength=len(found)) for k in range(languages)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(spelling, pa.binary()), pa.array(seen), *map(pa.array, trained)],
                names=["word", "spelling", "seen", *(f"trained_{k}" for k in range(languages))],
            )

    return scan


def _blocks(batches: Iterator[pa.RecordBatch], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, size):
            yield batch.slice(i, size)


def refined(pieces: Pieces, words: DataFrame) -> Pieces:
    """Pieces with weights from their expected uses in all distinct training words."""
    own = np.exp(pieces.weights) * PRIOR
    for _ in range(PASSES):
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def uses(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.hashes))
            for batch in _blocks(batches):
                total += word_scores(batch.column(0).to_pylist(), shared.value, np.ones(batch.num_rows))[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["piece", "uses"])

        rows = words.where("trained > 0").select("spelling").mapInArrow(uses, "piece int, uses double")
        table = rows.groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()  # at most one row for each piece
        total = own.copy()
        total[table["piece"]] += table["uses"]
        pieces = Pieces(pieces.hashes, pieces.lengths, np.log(total / total.sum()))
    return pieces


def _document_words(frequent):
    """Per document, the sums over its frequent words in a row without a word, and a row for each other word."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = frequent.value  # table: known, base and the languages' scores, a row each
        for batch, texts in text_slices(batches, 1):
            words = Words(texts, lower=True)
            own, doc, ids = words.hashes(), words.doc(), batch.column(0)
            index = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            common = hashes[index] == own if len(hashes) else np.zeros(len(own), bool)
            sums = [pa.array(np.bincount(doc[common], weights=x[index[common]], minlength=len(texts)).astype(float)) for x in table]
            order = np.lexsort((own[~common], doc[~common]))
            rare, rare_doc = own[~common][order], doc[~common][order]
            edge = np.flatnonzero(np.r_[True, (np.diff(rare_doc) > 0) | (rare[1:] != rare[:-1])][: len(rare)])
            times = np.diff(np.r_[edge, len(rare)])
            names = ["doc_id", "word", "times", "known", "base", *(f"score_{k}" for k in range(len(table) - 2))]
            yield pa.RecordBatch.from_arrays([ids, pa.nulls(len(texts), pa.int64()), pa.array(words.counts().astype(np.int32)), *sums], names=names)
            single = [ids.take(pa.array(rare_doc[edge])), pa.array(rare[edge].view(np.int64)), pa.array(times.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*single, *[pa.nulls(len(edge), pa.float64())] * len(table)], names=names)

    return scan


def text_scores(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Log10 probabilities of every document under the lattice model, and under plain word counts.

    Nine tenths of the documents, by a hash of doc_id, train both.  A text is
    its words in lower case (A-Z) and an end.  Columns: doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score (smoothed word counts), score.
    A null text is only an end.  Rows that repeat a doc_id are taken as copies
    and give one row; rows without doc_id are left out.
    """
    if vocabulary is None:
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    held = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"))
    ends, training_ends = docs.agg(F.count("*"), F.count_if(~held)).first()
    common = docs.where(~held).groupBy("lang").count().where(F.col("count") >= COMMON_LANGUAGE * training_ends).where("lang is not null")
    common = sorted(r.lang for r in common.collect())  # a hundred at most
    language = F.coalesce(F.array_position(F.array(*map(F.lit, common)).cast("array<string>"), F.col("lang")).cast("int") - 1, F.lit(-1))
    language = F.when(held, -1).when(language < 0, len(common)).otherwise(language).cast("int")
    languages = range(len(common) + 1)
    trained = [f"trained_{k}" for k in languages]

    counted = docs.select("text", language).mapInArrow(
        _count_words(len(trained)), "word long, spelling binary, seen long, " + ", ".join(f"{x} long" for x in trained)
    )
    words = counted.groupBy("word", "spelling").agg(*[F.sum(x).alias(x) for x in ("seen", *trained)])
    words = settled(words.withColumn("trained", sum((F.col(x) for x in trained), F.lit(0))), "words")
    known = F.count_if(F.col("trained") > 0)
    tokens, distinct, seen, *per_language = (x or 0 for x in words.agg(F.sum("trained"), known, F.sum("seen"), *map(F.sum, trained)).first())
    distinct_in = words.agg(*[F.count_if(F.col(x) > 0) for x in trained]).first()
    total, types = tokens + training_ends, distinct + (training_ends > 0)
    chance = lambda count: np.log10((count + 0.1) / (total + 0.1 * (types + 1)))

    pieces = refined(Pieces.read(vocabulary), words)
    freed = (DISCOUNT * distinct + 1) / (tokens + 1)
    freed_in = [(DISCOUNT * d + 1) / (n + 1) for d, n in zip(distinct_in, per_language, strict=True)]
    goes_on, stops = np.log10((tokens + 1) / (total + 2)), np.log10((training_ends + 1) / (total + 2))
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = lambda count, of: np.log(np.maximum(count.to_numpy() - DISCOUNT, 1e-300)) - np.log(of + 1)
        for batch in _blocks(batches):
            lattice = word_scores(batch.column("spelling").to_pylist(), shared.value)[0]
            general = np.logaddexp(share(batch.column("trained"), tokens), np.log(freed) + lattice)
            own = [np.logaddexp(share(batch.column(x), n), np.log(f) + general) for x, n, f in zip(trained, per_language, freed_in, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("word", "seen", "trained")), *(pa.array(x / np.log(10) + goes_on) for x in own)],
                names=["word", "seen", "trained", *scores],
            )

    scores = [f"score_{k}" for k in languages]
    doubles = ", ".join(f"{x} double" for x in scores)
    scored = settled(words.mapInArrow(score, f"word long, seen long, trained long, {doubles}"), "word-scores")
    often = F.col("seen") * FREQUENT >= seen
    table = scored.where(often).toPandas()
    order = np.argsort(table["word"].to_numpy(np.int64).view(np.uint64))
    columns = [table["trained"].to_numpy() > 0, chance(table["trained"].to_numpy()), *(table[x].to_numpy() for x in scores)]
    hashes = table["word"].to_numpy(np.int64).view(np.uint64)[order]
    frequent = words.sparkSession.sparkContext.broadcast((hashes, [x[order].astype(float) for x in columns]))

    rows = docs.select("doc_id", "text").mapInArrow(_document_words(frequent), f"doc_id long, word long, times int, known double, base double, {doubles}")
    rows = settled(rows, "document-words")
    base = F.log10((F.col("trained") + 0.1) / F.lit(float(total + 0.1 * (types + 1))))
    single = rows.where("word is not null").select("doc_id", "word", "times").join(scored.where(~often), "word").select(
        "doc_id",
        F.lit(False).alias("whole"),
        F.lit(0).alias("n_words"),
        F.when(F.col("trained") > 0, F.col("times")).otherwise(0).cast("double").alias("known"),
        (F.col("times") * base).alias("base"),
        *[(F.col("times") * F.col(x)).alias(x) for x in scores],
    )
    whole = rows.where("word is null").select("doc_id", F.lit(True).alias("whole"), F.col("times").alias("n_words"), "known", "base", *scores)
    copies = F.count_if(F.col("whole"))
    sums = whole.unionByName(single).groupBy("doc_id").agg(*[(F.sum(x) / copies).alias(x) for x in ("n_words", "known", "base", *scores)])
    prior = [float(np.log10((n + 1) / (tokens + len(scores)))) for n in per_language]
    each = [F.col(x) + p for x, p in zip(scores, prior, strict=True)]
    best = F.greatest(*each) if len(each) > 1 else each[0]
    any_language = best + F.log10(sum((F.pow(F.lit(10.0), x - best) for x in each), F.lit(0.0)))
    return sums.select(
        "doc_id",
        held.alias("held_out"),
        (F.col("n_words") + 1).cast("long").alias("n_tokens"),
        F.round(F.col("known") + int(training_ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + float(chance(training_ends))).alias("base_score"),
        (any_language + float(stops)).alias("score"),
    )
