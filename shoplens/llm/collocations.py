"""Phrases of two to four words that stand together more often than their parts.

Every word begins one window of four words, padded where its piece of text ends.
Only these longest windows are counted; ROLLUP then sums them to the counts of
all shorter phrases, which are their prefixes.  Before that, a sieve of hashes finds
out where no frequent phrase can go on; windows are padded from there on, so
that most of them become equal and few distinct ones are left to sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import settled
from shoplens.llm.textscan import BYTE_CODES, LOWER, SPACE, Texts, Words, hashes_between, mix, prefix_sums, span_hashes, text_slices
from shoplens.sources.workspace import shuffles_deleted

MAX_WORDS = 4
MIN_COUNT = 30
FIRST = 2000  # phrases returned for each language
COVERED = 80  # percent of a phrase's occurrences that a longer one must hold to replace it
SIEVE_BITS = 26  # frequent runs of words are sent to all tasks as a bitmap of 2**26 bits, whatever their number
SHARES = 64  # of a language's phrases, for ranking
NO_LANGUAGE = "und"

_COLUMNS = [f"w{i + 1}" for i in range(MAX_WORDS)]
_PIECES = LOWER.copy()
_PIECES[[ord(c) for c in ".,;:!?\v\f\r"]] = 10


class _Pieces:
    """Words of lower-cased texts, and which of them are followed by another one in the same piece."""

    def __init__(self, texts: Texts):
        self.data = _PIECES[texts.data]
        self.words = Words(Texts(self.data, texts.bounds))
        start = self.words.start
        self.hashes = span_hashes(BYTE_CODES[self.data], start, self.words.end)
        piece = np.searchsorted(np.flatnonzero(self.data == 10), start)
        self.followed = np.zeros(len(start), bool)
        self.followed[:-1] = piece[1:] == piece[:-1]
        ends = self.words.first[1:]
        self.followed[ends[ends > 0] - 1] = False

    def runs(self, frequent: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For one word, two and so on: where runs of so many words begin, their hashes, and which may be frequent.

        A run appears only if the two runs that are a word shorter may be frequent.
        """
        sums = prefix_sums(self.hashes)
        good = np.ones(len(self.hashes) + 1, bool)
        for size in range(1, longest + 1):
            begin = np.flatnonzero(self.followed & good[:-1] & good[1:]) if size > 1 else np.arange(len(self.hashes))
            runs = hashes_between(sums, begin, begin + size)
            bit = runs >> np.uint64(64 - SIEVE_BITS)
            hit = (frequent[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            yield begin, runs, hit
            good = np.zeros(len(self.hashes) + 1, bool)
            good[begin[hit]] = True

    def strings(self) -> pa.StringArray:
        ends = np.zeros(len(self.words.start) + 1, np.int32)
        np.cumsum(self.words.end - self.words.start, out=ends[1:])
        solid = np.ascontiguousarray(self.data[~SPACE[self.data]])
        return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(solid))


def frequent_runs(docs: DataFrame, min_count: int = MIN_COUNT) -> np.ndarray:
    """A bitmap by hash with every run of words that occurs min_count times; a few others share their bits."""
    frequent = np.zeros(1 << (SIEVE_BITS - 6), np.uint64)
    for size in range(1, MAX_WORDS + 1):
        shared = docs.sparkSession.sparkContext.broadcast(frequent)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, texts in text_slices(batches, 1):
                *_, (_, runs, _) = _Pieces(texts).runs(shared.value, size)
                runs, n = np.unique(runs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n)], names=["run", "n"])

        runs = docs.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        bit = F.shiftrightunsigned("run", 64 - SIEVE_BITS)
        cells = runs.select(F.shiftright(bit, 6).alias("cell"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(run, {64 - SIEVE_BITS}) & 63))").alias("bits"))
        cells = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()  # never more than the bitmap has cells
        frequent[cells["cell"].to_numpy()] |= cells["bits"].to_numpy().view(np.uint64)
    return frequent


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, words, n): phrases of up to four words found min_count times in a language.

    words is the phrase's length; the row without any has the language's count of all words.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, min_count))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 1):
            pieces = _Pieces(texts)
            begin, n = np.arange(len(pieces.hashes)), np.zeros(len(pieces.hashes), np.int64)
            for at, _, hit in pieces.runs(shared.value, MAX_WORDS):
                n[at[hit]] += 1
            langs = batch.column(0).dictionary_encode()
            lang = np.repeat(langs.indices.to_numpy(), pieces.words.counts())
            keys = mix(hashes_between(prefix_sums(pieces.hashes), begin, begin + n) + lang.astype(np.uint64))
            _, first, count = np.unique(keys, return_index=True, return_counts=True)
            strings = pieces.strings()
            columns = [pc.fill_null(strings.take(pa.array(first + k, mask=n[first] <= k)), "") for k in range(MAX_WORDS)]
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[first])), *columns, pa.array(count)], names=["lang", *_COLUMNS, "n"])

    longest = docs.mapInArrow(windows, "lang string, " + ", ".join(f"{c} string" for c in _COLUMNS) + ", n long")
    longest = longest.groupBy("lang", *_COLUMNS).agg(F.sum("n").alias("n"))
    sums = longest.rollup("lang", *_COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    words = MAX_WORDS - F.bit_count("level")  # the level has a bit for each column summed away
    last = F.coalesce(*reversed(_COLUMNS), F.lit("all"))
    frequent = (words == 0) | (last != "") & (F.col("n") >= min_count)  # a padded window is no phrase of its own
    return sums.where(f"level < {1 << MAX_WORDS}").where(frequent).select("lang", F.concat_ws(" ", *_COLUMNS).alias("phrase"), words.alias("words"), "n")


def _part(begin: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), begin, size), " ")


def _replaced(counts: DataFrame) -> DataFrame:
    """(lang, phrase, longest): phrases inside longer ones, and the largest count of those."""
    longer = counts.where("words > 2")
    size = F.explode(F.sequence(F.lit(2), F.col("words") - 1))
    longer = longer.select("lang", "phrase", "words", "n", size.alias("size"))
    longer = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("begin"))
    inner = longer.select("lang", _part(F.col("begin"), F.col("size")).alias("phrase"), "n")
    return inner.groupBy("lang", "phrase").agg(F.max("n").alias("longest"))


def collocations(docs: DataFrame, first: int = FIRST, min_count: int = MIN_COUNT, covered: int = COVERED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases that hold together best.

    Texts are lower-cased in A-Z and cut into pieces at punctuation and line
    ends, and pieces into words at spaces and tabs.  a counts the phrase, l and r
    the two parts of its weakest cut, n all words of the language; score is
    2000000 * a / (l + r), rounded down.  A phrase is left out where a longer one
    holds `covered` percent of its occurrences.  Equal scores go by a, then by
    the phrase.  Null and empty texts have no words; a null lang reads `und`;
    repeated rows count each, whatever their doc_id.
    """
    with shuffles_deleted(docs.sparkSession):
        counts = settled(phrase_counts(docs, min_count), "phrase-counts")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), cut.alias("k"))
    cuts = cuts.select("*", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = lambda x: F.col(x).cast("decimal(20,0)")
    cuts = cuts.withColumn("score", F.call_function("div", wide("a") * 2_000_000, wide("l") + wide("r")))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    inner = _replaced(counts)
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(F.col("longest").isNull() | (wide("longest") * 100 < wide("a") * covered))
    # A language's best phrases are among the best of each of its shares, which are sorted side by side.
    kept = kept.withColumn("share", F.pmod(F.hash("phrase"), F.lit(SHARES)))
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    total = counts.where("words = 0").select("lang", "n")
    return kept.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
