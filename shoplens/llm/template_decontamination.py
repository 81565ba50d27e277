"""Detection of benchmark items in documents, reworded in numbers, names or units too.

Numbers, names and units are replaced with typed placeholders, and runs of five
template words are looked up among those of the benchmark.  Where enough of an
item turns up, the values behind its placeholders are lined up, for each
occurrence on its own: in a question with new parameters each old value gives
way to one new value throughout, and in a chance hit it does not.  Runs of
nothing but placeholders are alike in all texts and not looked up; an item made
mostly of them, such as a table of numbers, is looked up by its own values.

Everything here is made of DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import attach, settled

WINDOW = 5
PERCENT = 80  # least share of an item's template windows, and of its values that stay consistent
SHORT = 9  # items of fewer words have under five windows, so that a single lost one hides them
INDEX_ROWS = 500_000  # windows of the benchmark that are broadcast at once: 12 MB
UNITS = "mm|cm|m|km|mg|g|kg|ml|l|s|min|h|km/h|mph|lb|oz|ft|in|mi|usd|eur|percent|hours|minutes|seconds|days|years|meters|miles|dollars|euros"

_GAPS = r" \t\n\x0B\f\r"
_GAP = f"[{_GAPS}]"


def _split(text: Column) -> Column:
    return F.split(F.trim(text, F.lit(" \t\n\x0b\f\r")), f"{_GAP}+")


def template_words(text: Column) -> Column:
    """The text's words in lower case, with placeholders and without punctuation around them.

    There are as many as in `raw_words`, and they stand in the same order.  Every
    capitalised word counts as a name, also one that begins a sentence, so that
    what stands before a passage does not change its template.
    """
    text = F.regexp_replace(text, r"(?<!\p{L})\p{Lu}\p{L}+", "<name>")
    text = F.regexp_replace(text, r"\d+(?:[.,:]\d+)*", "<num>")
    text = F.regexp_replace(text, rf"(?i)(<num>{_GAP}?)(?:{UNITS})\b", "$1<unit>")
    text = F.regexp_replace(text, r"(?<=[\p{L}>])[.,;:!?\"')\]]+|[(\[\"']+(?=[\p{L}<])", "")
    return _split(F.lower(text))


def raw_words(text: Column) -> Column:
    """The text's words in lower case, without punctuation around them."""
    text = F.regexp_replace(text, rf"(?<=[^{_GAPS}])[.,;:!?\"')\]]+(?={_GAP}|$)|(?<![^{_GAPS}])[(\[\"']+(?=[\p{{L}}\p{{N}}])", "")
    return _split(F.lower(text))


def _windows(words: Column, size: int = WINDOW) -> Column:
    """Hash of the five words, or of so many, from each position on."""
    hashed = lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)])
    return F.slice(F.transform(words, hashed), 1, F.greatest(F.size(words) - size + 1, F.lit(0)))


def _looked_up(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Pairs of rows with the same window."""
    index = settled(index, "benchmark-windows")
    parts = max(-(-index.count() // INDEX_ROWS), 1)
    found = None
    for part in range(parts):  # a larger benchmark is looked up in parts, each over all documents
        some = index.where(F.pmod("window", F.lit(parts)) == part)
        hits = windows.join(F.broadcast(some), "window").drop("window")
        found = hits if found is None else found.unionByName(hits)
    return found


def _readings(text: Column) -> Column:
    """Template words of an item as documents may have it: as it is, in lower case, or with capitals where sentences begin.

    A unit at the start reads as one only after a number, so each form is read after a word and after a number.
    """
    begun = F.regexp_replace(text, rf"(^|[.!?:|{_GAPS}]{_GAP})\p{{L}}{{2,}}", "$1Name")
    forms = [F.concat(F.lit(before), form) for form in (text, F.lower(text), begun) for before in ("x ", "1 ")]
    return F.array(*[F.slice(template_words(form), 2, 10**9) for form in forms])


def _solid() -> Column:
    """For each window of an item's template words, whether some word in it is no placeholder."""
    told = F.transform("words", lambda w: ~w.rlike(r"^\W*(?:<(?:num|name|unit)>\W*)+$"))
    held = F.transform("words", lambda w, i: F.exists(F.slice(told, i + 1, WINDOW), lambda x: x))
    return F.slice(held, 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0)))


def _index(items: DataFrame) -> DataFrame:
    """(item_id, window, item_at): the windows to look up; one that an item repeats has its first place only."""
    windows = items.withColumn("solid", _solid()).select("item_id", F.posexplode(_windows(F.col("words"))).alias("item_at", "window"), "solid")
    return windows.where(F.get("solid", F.col("item_at"))).groupBy("item_id", "window").agg(F.min("item_at").alias("item_at"))


def _found(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, item_id, at, item_at), equal windows of documents and items, and (item_id, item_windows)."""
    solid, all_windows = F.size(F.filter(_solid(), lambda x: x)), F.greatest(F.size("words") - WINDOW + 1, F.lit(0))
    by_value = 100 * solid < PERCENT * all_windows
    plain = items.where(by_value).select("item_id", F.col("raw").alias("words"))
    items = items.where(~by_value)
    text = F.regexp_replace("text", f"^{_GAP}+", "")
    sizes = _index(items)
    lookups = [(template_words, _index(items.select("item_id", F.explode(_readings(text)).alias("words"))))]
    if not plain.isEmpty():
        sizes = sizes.unionByName(_index(plain))
        lookups.append((raw_words, _index(plain)))
    found = None
    for words, index in lookups:
        split = docs.select("doc_id", words(F.col("text")).alias("words"))
        hits = _looked_up(split.select("doc_id", F.posexplode(_windows(F.col("words"))).alias("at", "window")), index)
        found = hits if found is None else found.unionByName(hits)
    return found, sizes.groupBy("item_id").agg(F.count("*").alias("item_windows"))


def _short_copies(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """(doc_id, item_id, item_windows): documents that hold all words of a short item in a row, if there are short items.

    An item of fewer words than a window says too little for that, and must be all that the document has.
    """
    size = F.size("raw")
    short = items.where(size < SHORT).where("raw[0] != ''")
    sizes = sorted(row[0] for row in short.select(size).distinct().collect())
    if not sizes:
        return None
    whole = F.coalesce(*[F.when(size == n, F.get(_windows(F.col("raw"), n), F.lit(0))) for n in sizes])
    index = short.select("item_id", F.greatest(size - WINDOW + 1, F.lit(0)).alias("item_windows"), whole.alias("window"))
    alone = lambda n: F.lit(n >= WINDOW) | (size == n)
    runs = F.array_distinct(F.concat(*[F.when(alone(n), _windows(F.col("raw"), n)).otherwise(F.array().cast("array<bigint>")) for n in sizes]))
    words = docs.select("doc_id", raw_words(F.col("text")).alias("raw"))
    return _looked_up(words.select("doc_id", F.explode(runs).alias("window")), index)


def _places(words: Column) -> Column:
    """The stretches of a document in which an alignment may be part of an occurrence of an item of so many words.

    These are the alignment alone, two overlapping stretches as long as the item
    for words put in or left out on the way, and the whole document.  Two whole
    occurrences never share one of the first three.
    """
    place = lambda reach, part: F.struct(F.lit(reach).alias("reach"), part.cast("long").alias("part"))
    shift = F.col("shift")
    return F.array(place(0, shift), place(1, F.floor(shift / words)), place(2, F.floor(shift / words + 0.5)), place(3, F.lit(0)))


def _values(lined: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """lined with a row for each placeholder covered: its old value and what the document has there."""
    slots = items.select("item_id", F.posexplode("words").alias("item_slot", "word"), "raw").where("word like '%<%>%'")
    slots = slots.select("item_id", "item_slot", F.get("raw", F.col("item_slot")).alias("old"))
    covered = F.array_distinct(F.flatten(F.transform("seen", lambda at: F.sequence(at, at + WINDOW - 1))))
    spots = lined.withColumn("item_slot", F.explode(covered)).join(slots, ["item_id", "item_slot"])
    fields = ["item_id", "item_words", "shift", "held", "item_slot", "old"]
    spots = spots.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("slots"))
    texts = docs.join(lined.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", raw_words(F.col("text")).alias("own"))
    value = lambda s: s.withField("new", F.get("own", s.item_slot + s["shift"]))
    return texts.join(spots, "doc_id").select("doc_id", F.explode(F.transform("slots", value)).alias("v")).select("doc_id", "v.*")


def _occurrences(pairs: DataFrame, docs: DataFrame, items: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, item_id, item_windows, place, windows, consistent, changed): where enough of an item's windows are."""
    lined = found.join(pairs, ["doc_id", "item_id"]).withColumn("shift", F.col("at") - F.col("item_at"))
    lined = lined.groupBy("doc_id", "item_id", "item_windows", "item_words", "shift").agg(F.collect_set("item_at").alias("seen"))
    lined = settled(lined.withColumn("held", F.size("seen")), "template-alignments")
    place = F.explode(_places(F.col("item_words")))
    key = ["doc_id", "item_id", "place"]
    windows = lined.withColumn("place", place).select(*key, "item_windows", F.explode("seen").alias("item_at"))
    windows = windows.groupBy(*key, "item_windows").agg(F.count_distinct("item_at").alias("windows"))
    windows = windows.where(100 * F.col("windows") >= PERCENT * F.col("item_windows"))
    # parallel clauses also match each other, but the true alignment holds more windows
    best = F.rank().over(Window.partitionBy(*key, "item_slot").orderBy(F.desc("held")))
    values = _values(lined, docs, items).withColumn("place", place).withColumn("best", best).where("best = 1")
    values = values.groupBy(*key, "old").agg(F.count_distinct("new").alias("news"), F.max(F.col("old") != F.col("new")).alias("changed"))
    values = values.groupBy(*key).agg((100 * F.avg((F.col("news") == 1).cast("int"))).alias("consistent"), F.max("changed").alias("changed"))
    return windows.join(values, key, "left").fillna({"consistent": 100.0, "changed": False})


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, windows, item_windows, consistent, changed) for each item found in a document.

    An item is found if 80% of its distinct template windows are in the
    document, and 80% of its placeholder values each stand for one value there.
    Each occurrence is judged on its own, and one is enough; the figures are
    those of the occurrence nearest to the item, and changed tells that some
    value differs there.  An item with fewer than nine words is also found where all
    its words stand in a row, whatever their case and punctuation; one with fewer
    than five, such as `Yes`, is found only where the document has no other word.  Null and empty texts, and
    rows without an id, are in no pair; copies of a row or of an item count once.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text", template_words(F.col("text")).alias("words"), raw_words(F.col("text")).alias("raw"))
    items = settled(items.dropDuplicates(["item_id"]), "benchmark-items")
    found, size = _found(docs, items)
    found = settled(found, "template-hits")
    held = found.groupBy("doc_id", "item_id").agg(F.count_distinct("item_at").alias("windows"))
    size = size.join(items.select("item_id", F.size("words").alias("item_words")), "item_id")
    pairs = held.join(size, "item_id").where(100 * F.col("windows") >= PERCENT * F.col("item_windows"))
    pairs = settled(pairs.select("doc_id", "item_id", "item_windows", "item_words"), "template-pairs")
    passed = _occurrences(pairs, docs, items, found).where(F.col("consistent") >= PERCENT)
    copies = _short_copies(docs, items)
    if copies is not None:
        copies = copies.selectExpr("doc_id", "item_id", "item_windows", "item_windows as windows", "100D as consistent", "false as changed")
        passed = passed.drop("place").unionByName(copies)
    nearest = F.max(F.struct(~F.col("changed"), "windows", "consistent", "item_windows", "changed")).alias("best")
    return passed.groupBy("doc_id", "item_id").agg(nearest).select(
        "doc_id", "item_id", "best.windows", "best.item_windows", "best.consistent", "best.changed"
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without those that hold a benchmark item."""
    leaks = contaminated(docs, benchmark).select("doc_id", F.lit(True).alias("leaks")).distinct()
    return attach(docs, leaks).where("_fact_leaks is null").drop("_fact_leaks")
