"""Session-ordered operators: consecutive page pairs and triples, page paths, session metrics.

Actions of a session are ordered by ``action_time`` then ``page_id``.  A
session can be very long (a crawler account may hold a large share of all
rows), so no operator here sends a whole session to one task.  Rows are
windowed per (session, hour of ``action_time``) instead: the hour is a prefix
of the sort key, so ordering inside each hour and then across hours gives the
session order.  Pairs and triples that cross an hour boundary are recovered
from a one-row-per-hour summary of the first and last rows of each hour,
which is bounded by the length of the session in hours, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import CLICK, ORDER, PAY, SEARCH, action_kind, action_ts

ORDER_COLS = ["action_time", "page_id"]


def _hour() -> Column:
    return F.substring("action_time", 1, 13)


def page_pairs(actions: DataFrame, carry: tuple[str, ...] = (), by: tuple[str, ...] = ()) -> DataFrame:
    """Every consecutive pair of a session: ``session_id, from_page, to_page`` plus ``carry`` and ``by``.

    ``carry`` columns are taken from the first row of each pair (for example
    the ``date`` a jump is reported under).  Rows that differ in the columns
    ``by`` are not of the same session.
    """
    session = ["session_id", *by]
    base = actions.select(*session, _hour().alias("_h"), *ORDER_COLS, *carry)
    w = Window.partitionBy(*session, "_h").orderBy(*ORDER_COLS, *carry)
    seq = base.withColumns({"_next": F.lead("page_id").over(w), "_previous": F.lag("page_id").over(w)})
    inner = seq.where(F.col("_next").isNotNull()).select(
        *session, F.col("page_id").alias("from_page"), F.col("_next").alias("to_page"), *carry
    )
    # Each hour's ends come from the same windowed rows, so the actions are read and shuffled once.
    ends = seq.where(F.col("_next").isNull() | F.col("_previous").isNull())
    # An hour has one first and one last row.  Their pages are numbers, so that they are summed up without sorting again.
    edges = ends.groupBy(*session, "_h").agg(
        F.max(F.when(F.col("_previous").isNull(), F.col("page_id"))).alias("_first"),
        *[F.max(F.when(F.col("_next").isNull(), F.col(c))).alias(f"_last_{c}") for c in ("page_id", *carry)],
    )
    wh = Window.partitionBy(*session).orderBy("_h")
    cross = (
        edges.withColumn("_next_first", F.lead("_first").over(wh))
        .where(F.col("_next_first").isNotNull())
        .select(
            *session,
            F.col("_last_page_id").alias("from_page"),
            F.col("_next_first").alias("to_page"),
            *[F.col(f"_last_{c}").alias(c) for c in carry],
        )
    )
    return inner.unionByName(cross)


def page_triples(actions: DataFrame) -> DataFrame:
    """Every three consecutive rows of a session: ``session_id, page_1, page_2, page_3``."""
    base = actions.select("session_id", _hour().alias("_h"), *ORDER_COLS)
    w = Window.partitionBy("session_id", "_h").orderBy(*ORDER_COLS)
    wall = Window.partitionBy("session_id", "_h")
    seq = (
        base.withColumn("_n1", F.lead("page_id", 1).over(w))
        .withColumn("_n2", F.lead("page_id", 2).over(w))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_cnt", F.count(F.lit(1)).over(wall))
    )
    inner = seq.where(F.col("_n2").isNotNull()).select(
        "session_id",
        F.col("page_id").alias("page_1"),
        F.col("_n1").alias("page_2"),
        F.col("_n2").alias("page_3"),
    )

    def at(pos: Column) -> Column:
        return F.max(F.when(F.col("_rn") == pos, F.col("page_id")))

    edges = seq.groupBy("session_id", "_h").agg(
        at(F.lit(1)).alias("f1"),
        at(F.lit(2)).alias("f2"),
        at(F.col("_cnt") - 1).alias("l1"),
        at(F.col("_cnt")).alias("l2"),
        F.max("_cnt").alias("n"),
    )
    wh = Window.partitionBy("session_id").orderBy("_h")
    linked = (
        edges.withColumn("nf1", F.lead("f1", 1).over(wh))
        .withColumn("nf2", F.lead("f2", 1).over(wh))
        .withColumn("nn", F.lead("n", 1).over(wh))
        .withColumn("nnf1", F.lead("f1", 2).over(wh))
        .where(F.col("nf1").isNotNull())
    )
    # Three ways a triple can cross from hour k into the next hours:
    # the last two rows of k and the first of k+1; the last row of k and the
    # first two of k+1; or the last of k, the only row of k+1 and the first of k+2.
    crossing = F.array(
        F.when(F.col("n") >= 2, F.array("l1", "l2", "nf1")),
        F.when(F.col("nn") >= 2, F.array("l2", "nf1", "nf2")),
        F.when((F.col("nn") == 1) & F.col("nnf1").isNotNull(), F.array("l2", "nf1", "nnf1")),
    )
    cross = (
        linked.select("session_id", F.explode(crossing).alias("t"))
        .where(F.col("t").isNotNull())
        .select(
            "session_id",
            F.col("t")[0].alias("page_1"),
            F.col("t")[1].alias("page_2"),
            F.col("t")[2].alias("page_3"),
        )
    )
    return inner.unionByName(cross)


def page_transition_counts(actions: DataFrame) -> DataFrame:
    """How often each page is directly followed by each page within a session."""
    return page_pairs(actions).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("jump_count"))


def top_page_triples(actions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent three-page paths, ties by the pages ascending."""
    counts = page_triples(actions).groupBy("page_1", "page_2", "page_3").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.orderBy(F.col("occurrences").desc(), "page_1", "page_2", "page_3").limit(n)


def session_page_paths(actions: DataFrame) -> DataFrame:
    """The ordered page list of each session, built hour by hour and then joined in hour order."""
    per_hour = actions.groupBy("session_id", _hour().alias("_h")).agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.collect_list(F.struct(*ORDER_COLS))).alias("_rows"),
    )
    per_session = per_hour.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.collect_list(F.struct("_h", "_rows"))).alias("_hours"),
    )
    pages = F.flatten(F.transform("_hours", lambda h: F.transform(h["_rows"], lambda r: r["page_id"])))
    return per_session.select(
        "session_id", "user_id", pages.alias("pages"), F.size(pages).cast("bigint").alias("action_count")
    )


def session_stats(actions: DataFrame) -> DataFrame:
    """Length, duration and action mix of every session (partial aggregates, no per-session lists)."""
    kind = action_kind()
    agg = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("_first"),
        F.max("action_time").alias("_last"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(kind == SEARCH).alias("searches"),
        F.count_if(kind == CLICK).alias("clicks"),
        F.count_if(kind == ORDER).alias("orders"),
        F.count_if(kind == PAY).alias("pays"),
        F.count_distinct("page_id").alias("distinct_pages"),
    )
    first, last = action_ts("_first"), action_ts("_last")
    return agg.select(
        "session_id",
        "user_id",
        first.alias("first_time"),
        last.alias("last_time"),
        (F.unix_seconds(last) - F.unix_seconds(first)).alias("duration_seconds"),
        "actions",
        "searches",
        "clicks",
        "orders",
        "pays",
        "distinct_pages",
    )


def daily_session_funnel(actions: DataFrame) -> DataFrame:
    """Per day of a session's first action: sessions, and those with a search, click, order and payment.

    Actions are first folded per session and day.  The smallest of some texts is
    found by sorting, which so meets few rows a session and not all its actions.
    """
    kind = action_kind()
    had = {name: F.coalesce(kind == k, F.lit(False)).cast("int") for name, k in (("_s", SEARCH), ("_c", CLICK), ("_o", ORDER), ("_p", PAY))}
    per_day = actions.groupBy("session_id", F.substring("action_time", 1, 10).alias("_day")).agg(*[F.max(flag).alias(name) for name, flag in had.items()])
    per_session = per_day.groupBy("session_id").agg(F.min("_day").alias("date"), *[F.max(name).alias(name) for name in had])
    return per_session.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("_s").cast("bigint").alias("with_search"),
        F.sum("_c").cast("bigint").alias("with_click"),
        F.sum("_o").cast("bigint").alias("with_order"),
        F.sum("_p").cast("bigint").alias("with_pay"),
    )


def session_sample(actions: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep or drop whole sessions, each independently with chance ``rate``.

    The choice is a seeded hash of the session id, so it needs no shuffle, is
    the same on every run and for every row of a session.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("session_id"), F.lit(seed)), F.lit(buckets))
    return actions.where(draw < F.lit(int(round(rate * buckets))))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def session_length_quantiles(stats: DataFrame, qs: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of actions per session and session duration.

    ``percentile_approx`` keeps a mergeable summary per task; its answers are
    values that occur in the data, with rank error at most 1/accuracy.
    """
    arr = F.array(*[F.lit(q) for q in qs])
    summary = stats.agg(
        F.percentile_approx("actions", arr, accuracy).alias("a"),
        F.percentile_approx("duration_seconds", arr, accuracy).alias("d"),
    )
    return summary.select(F.posexplode("a").alias("i", "actions_q"), "d").select(
        F.element_at(arr, F.col("i") + 1).alias("q"),
        F.col("actions_q").cast("bigint").alias("actions_q"),
        F.element_at("d", F.col("i") + 1).cast("bigint").alias("duration_q"),
    )


def session_positions(actions: DataFrame, cols: tuple[str, ...] = ()) -> DataFrame:
    """Each row's 1-based position ``seq`` in its session order, without a whole-session window.

    Rows are numbered inside each (session, hour); a one-row-per-hour summary
    gives each hour's offset, the count of rows in earlier hours.
    """
    base = actions.select("session_id", _hour().alias("_h"), *ORDER_COLS, *cols)
    w = Window.partitionBy("session_id", "_h").orderBy(*ORDER_COLS)
    numbered = base.withColumn("_rn", F.row_number().over(w))
    sizes = numbered.groupBy("session_id", "_h").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("session_id").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("session_id", "_h", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return numbered.join(offsets, ["session_id", "_h"]).select(
        "session_id", *ORDER_COLS, *cols, (F.col("_off") + F.col("_rn")).alias("seq")
    )


def session_exit_pages(actions: DataFrame) -> DataFrame:
    """How many sessions end on each page, and that page's share of all sessions.

    A session's last row is the largest (action_time, page_id), a partial
    aggregate, so long sessions are folded map-side.
    """
    last = actions.groupBy("session_id").agg(F.max(F.struct(*ORDER_COLS)).alias("_last"))
    per_page = last.groupBy(F.col("_last.page_id").alias("page_id")).agg(F.count(F.lit(1)).alias("sessions"))
    total = per_page.select(F.sum("sessions")).scalar()
    return per_page.select("page_id", "sessions", (F.col("sessions") / total).alias("share"))
