"""Similarity join of documents on their sets of five-word shingles.

Exact copies of a set are tied to one representative.  Representatives that
agree on a band of minimum hashes fall into one candidate group, and each
document's set is shipped once to its group.  There a signature tree is
traversed against itself: its nodes hold OR-combined bitmaps and the range of
set sizes below them, and a pair of nodes is left out when even the largest
possible overlap is too small, or when everything below is linked already.
Pairs that remain are compared exactly.

Bands are chosen so that a pair at exactly the least similarity shares none
with a probability below 2e-7, and closer pairs with much less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.tables import attach, settled
from shoplens.llm.textscan import Texts, Words, binary_rows, joined_cells, mix, span_hashes, text_slices

SHINGLE = 5
PERCENT = 80  # least similarity: shared shingles in a hundred of the union
BANDS, ROWS = 40, 5
BLOCK_DOCS, BLOCK_SHINGLES = 4000, 2_000_000  # most that one side of a comparison task holds
LEAF = 16
BITS = 1024

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, BANDS, ROWS, 1)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """Each document's distinct shingles, sorted; a text of fewer words is one shingle, an empty one none."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    start, shingles = words.windows(hashes, SHINGLE)
    cut = np.searchsorted(start, words.first)
    short = span_hashes(hashes, words.first[:-1], words.first[1:])
    counts = words.counts()
    return [
        np.unique(shingles[a:b]) if b > a else short[i : i + 1] if counts[i] else shingles[:0]
        for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True))
    ]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of the band's minimum hashes of the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full((BANDS, ROWS), 0xFFFFFFFF, np.uint32)
    step = max(1, (1 << 21) // (BANDS * ROWS))
    for i in range(0, len(low), step):
        turned = (low[i : i + step] ^ _SEEDS[0]) * (_SEEDS[1] | 1)
        turned ^= turned >> 15
        turned *= np.uint32(0x2C1B3C6D)
        np.minimum(least, turned.min(axis=2), out=least)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for r in range(ROWS):
        key = mix(key ^ least[:, r])
    return key


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches, 1):
        sets = shingle_sets(texts)
        whole = [int(mix(x).sum(dtype=np.uint64)) ^ len(x) for x in sets]
        keys = np.concatenate([band_keys(x) for x in sets]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array(np.array(whole, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32)), pa.array(keys)),
            ],
            names=["doc_id", "n_shingles", "whole", "bands"],
        )


class SignatureTree:
    """Documents ordered by set size; each level halves the nodes of the one below it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        n = len(sets)
        bits = np.zeros((n, BITS // 64), np.uint64)
        for i, x in enumerate(sets):
            at = (x % np.uint64(BITS)).astype(np.int64)
            np.bitwise_or.at(bits[i], at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))
        size = np.array([len(x) for x in sets])
        # more shingles than bits are set: so many of them may hide behind a bit that both share
        hidden = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        edge = np.arange(0, n, LEAF)
        self.docs = (bits, size, size, hidden)
        self.levels = [tuple(f.reduceat(x, edge) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), self.docs, strict=True))]
        while len(self.levels[-1][1]) > 1:
            edge = np.arange(0, len(self.levels[-1][1]), 2)
            self.levels.append(tuple(f.reduceat(x, edge) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), self.levels[-1], strict=True)))

    def below(self, level: int, node: int) -> slice:
        return slice(node * LEAF << level, min((node + 1) * LEAF << level, len(self.sets)))


def possible(a: tuple, b: tuple) -> np.ndarray:
    """Whether nodes a and b (bitmaps, least and largest size, hidden) can hold a similar pair."""
    shared = np.bitwise_count(a[0] & b[0]).sum(axis=-1, dtype=np.int64)
    most = np.minimum(np.minimum(a[2], b[2]), shared + np.minimum(a[3], b[3]))
    return (100 + PERCENT) * most >= PERCENT * (a[1] + b[1])


def linked(left: SignatureTree, right: SignatureTree, group: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between documents of two trees that join their groups; both group arrays hold the same labels.

    For a tree against itself pass the same tree and array twice.  A link
    between documents whose groups have met is not needed for components and
    is not looked for.
    """
    top = len(left.levels) - 1, len(right.levels) - 1
    todo = [(top[0], 0, top[1], 0)]
    while todo:
        la, na, lb, nb = todo.pop()
        a, b = left.below(la, na), right.below(lb, nb)
        if left is right and a.start > b.start:
            continue
        ga, gb = group[a], other[b]
        if ga[0] == gb[0] and (ga == ga[0]).all() and (gb == ga[0]).all():
            continue
        if not possible(tuple(x[na] for x in left.levels[la]), tuple(x[nb] for x in right.levels[lb])):
            continue
        if la or lb:
            split_a, split_b = la >= lb, lb >= la
            kids_a = [(la - 1, k) for k in (2 * na, 2 * na + 1) if k < len(left.levels[la - 1][1])] if split_a else [(la, na)]
            kids_b = [(lb - 1, k) for k in (2 * nb, 2 * nb + 1) if k < len(right.levels[lb - 1][1])] if split_b else [(lb, nb)]
            todo += [(*x, *y) for x in kids_a for y in kids_b]
            continue
        near = possible(tuple(x[a, None] for x in left.docs), tuple(x[None, b] for x in right.docs)) & (ga[:, None] != gb[None, :])
        for i, j in np.argwhere(near):
            i, j = i + a.start, j + b.start
            if group[i] == other[j]:
                continue
            x, y = left.sets[i], right.sets[j]
            both = len(x) + len(y) - len(np.union1d(x, y))
            if 100 * both >= PERCENT * (len(x) + len(y) - both):
                yield i, j
                old, new = other[j], group[i]
                group[group == old] = new
                other[other == old] = new


def _links(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Links among the documents of one task; with two sides, only those between the sides."""
    table = table.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    node, side, label = (table.column(x).to_numpy() for x in ("node", "side", "label"))
    cells = table.column("shingles").combine_chunks()
    values, sizes = joined_cells(cells, np.uint64), table.column("n_shingles").to_numpy()
    sets = np.split(values, np.cumsum(sizes)[:-1])
    label = np.unique(label, return_inverse=True)[1]
    out = []
    if side.any():
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if len(a) and len(b):
            trees = SignatureTree([sets[i] for i in a]), SignatureTree([sets[i] for i in b])
            out = [(node[a[i]], node[b[j]]) for i, j in linked(*trees, label[a], label[b])]
    else:
        tree = SignatureTree(sets)
        out = [(node[i], node[j]) for i, j in linked(tree, tree, label, label)]
    return pa.table({"a": pa.array([x for x, _ in out], pa.int64()), "b": pa.array([y for _, y in out], pa.int64())})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches, 2):
        sets = shingle_sets(texts)
        sizes = np.array([len(x) for x in sets])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes), binary_rows(np.concatenate(sets), sizes)],
            names=["node", "candidates", "n_shingles", "shingles"],
        )


def _compare(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("candidates", "task").applyInArrow(_links, "a long, b long")


def _verified(sets: DataFrame) -> DataFrame:
    """Links within candidate groups, from rows (node, candidates, n_shingles, shingles).

    Most groups fit one task.  A larger one is dealt into blocks: first every
    block meets itself and the group's first block, which joins near copies
    however many there are; then only documents outside the group's main
    component meet all others.
    """
    per_group = sets.groupBy("candidates").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    block = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("node"), "blocks")).otherwise(0).cast("int")
    sets = sets.join(per_group, "candidates").withColumn("block", block)
    plain = sets.withColumns({"side": F.lit(0), "label": F.col("node")})
    own = plain.withColumn("task", F.col("block"))
    links = _compare(own)
    large = per_group.where("blocks > 1")
    if large.isEmpty():
        return links
    big = plain.where("blocks > 1")
    anchors = big.where("block = 0").withColumn("task", F.explode(F.expr("sequence(1, blocks - 1)")))
    against = big.where("block > 0").withColumns({"task": F.col("block"), "side": F.lit(1)})
    links = settled(links.unionByName(_compare(anchors.unionByName(against))), "links")

    found = components(links)
    big = attach(big.drop("label"), found, "node").withColumn("label", F.coalesce("_fact_component", "node")).drop("_fact_component")
    sizes = big.groupBy("candidates", "label").count().groupBy("candidates").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    big = big.join(sizes, "candidates")
    rest = big.where("label <> main")
    parts = rest.groupBy("candidates").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("node", F.lit(1)), "parts")
    rest = rest.join(parts, "candidates").withColumn("task", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("task", F.col("task") + F.col("blocks") * part)
    every = big.join(parts, "candidates").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    every = every.withColumns({"task": F.col("block") + F.col("blocks") * F.col("part"), "side": F.lit(1)})
    names = ["node", "candidates", "n_shingles", "shingles", "side", "label", "task"]
    return links.unionByName(_compare(rest.select(*names).unionByName(every.select(*names))))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's set size and the smallest doc_id it is linked with.

    A-Z count as lower case.  Two documents are linked if they share at least
    80% of the union of their shingles; components follow links over any number
    of steps.  Null texts and texts without words have no shingles and are
    linked with nothing; rows without doc_id have a null component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = settled(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, whole long, bands array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = filled.select("doc_id", "whole", "n_shingles").join(first.where("copies > 1"), ["whole", "n_shingles"])
    copies = settled(copies.where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "copies")

    bands = filled.join(copies, F.col("doc_id") == F.col("a"), "left_anti").select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("held")).where("held > 1")
    near = components(bands.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    near = settled(near, "candidates")
    chosen = texts.join(near.hint("shuffle_hash"), F.col("doc_id") == F.col("node"))
    sets = chosen.select("node", F.col("component").alias("candidates"), "text")
    sets = settled(sets.mapInArrow(_sets, "node long, candidates long, n_shingles long, shingles binary"), "shingle-sets")

    found = components(copies.unionByName(_verified(sets)))
    out = attach(sketches.select("doc_id", "n_shingles"), found.withColumnRenamed("node", "doc_id"))
    return out.select("doc_id", "n_shingles", F.coalesce("_fact_component", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """docs without those that are linked with a document of smaller doc_id."""
    others = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return attach(docs, others.withColumn("other", F.lit(True))).where("_fact_other is null").drop("_fact_other")
