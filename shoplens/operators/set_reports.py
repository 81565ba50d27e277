"""The category and page reports for many parameter sets at once.

Each takes the cohorts of all sets in one frame, where ``condition_id`` tells
whose an action is, and returns the lines of all sets: ``condition_id``, an
``item`` that is unique within the set, and the report's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import percent_text
from shoplens.operators.categories import COUNT_COLUMNS, category_action_counts, category_session_click_counts
from shoplens.operators.sessions import page_pairs

SET = "condition_id"
COHORT = "cohort_id"
COHORT_COLUMNS = [SET, "session_id", "page_id", "action_time", "click_category_id", "order_category_ids", "pay_category_ids"]


def shared_cohorts(sets: DataFrame) -> DataFrame:
    """(condition_id, cohort_id): the smallest id among the sets that have the same bounds and filters, and so the same cohort."""
    alike = Window.partitionBy(*[c for c in sets.columns if c != SET])
    return sets.select(SET, F.min(SET).over(alike).alias(COHORT))


def _first(rows: DataFrame, group: list[str], order: list, n: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def top_categories(cohorts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of each set by clicks, orders and payments; ties by id text."""
    counts = category_action_counts(cohorts, by=(SET,))
    return _first(counts, [SET], [*[F.col(c).desc() for c in COUNT_COLUMNS], "category_id"], n).withColumnRenamed("category_id", "item")


def top_sessions(cohorts: DataFrame, top: DataFrame, n: int = 10) -> DataFrame:
    """For each set and each of its leading categories (``top``), the ``n`` sessions that clicked it most; ties by session id."""
    leading = top.select(SET, F.col("item").alias("category_id"))
    counts = category_session_click_counts(cohorts, by=(SET,)).join(leading, [SET, "category_id"], "left_semi")
    best = _first(counts, [SET, "category_id"], [F.col("click_count").desc(), "session_id"], n)
    return best.select(SET, F.concat_ws(":", "category_id", "session_id").alias("item"), "click_count")


def flow_conversion(cohorts: DataFrame, flows: DataFrame) -> DataFrame:
    """Jumps of each step of a set's own page flow over visits of its source page.

    ``flows`` holds condition_id, target_page_flow and cohort_id, the set whose
    actions in ``cohorts`` are also this one's.  A step that occurs twice in a
    flow counts once; sets without a flow have no rows.
    """
    size = F.size("target_page_flow")
    steps = F.zip_with(
        F.slice("target_page_flow", F.lit(1), size - 1), F.slice("target_page_flow", F.lit(2), size - 1), lambda a, b: F.struct(a.alias("from_page"), b.alias("to_page"))
    )
    steps = flows.where(size > 1).select(SET, COHORT, F.inline(F.array_distinct(steps)))
    # A session belongs to several sets, with different actions in each: its pairs are formed within a set.
    cohorts = cohorts.withColumnRenamed(SET, COHORT)
    pairs = page_pairs(cohorts, by=(COHORT,))
    jumps = pairs.groupBy(COHORT, "from_page", "to_page").agg(F.count(F.lit(1)).alias("jump_count")).join(steps, [COHORT, "from_page", "to_page"])
    visits = cohorts.groupBy(COHORT, F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("visit_count"))
    return jumps.join(visits, [COHORT, "from_page"]).select(
        SET,
        F.concat_ws("->", F.col("from_page").cast("string"), F.col("to_page").cast("string")).alias("item"),
        "jump_count",
        "visit_count",
        percent_text(F.col("jump_count"), F.col("visit_count"), leading_zero=False).alias("conversion_rate"),
    )
