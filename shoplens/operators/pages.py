"""Page-flow reports: visits, direct jumps along a target flow, conversion, transition rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import percent_text
from shoplens.operators.sessions import page_pairs, page_transition_counts
from shoplens.sources.workspace import new_work_dir


def flow_steps(flow: tuple[int, ...] | list[int]) -> list[tuple[int, int]]:
    """Adjacent ``(a, b)`` steps of a flow; a step repeated in the flow counts once."""
    steps: list[tuple[int, int]] = []
    for a, b in zip(flow, flow[1:]):
        if (a, b) not in steps:
            steps.append((a, b))
    return steps


def _step_filter(steps: list[tuple[int, int]]):
    return reduce(
        lambda acc, s: acc | ((F.col("from_page") == F.lit(s[0])) & (F.col("to_page") == F.lit(s[1]))),
        steps,
        F.lit(False),
    )


def page_visit_counts(actions: DataFrame, flow, by_date: bool = False) -> DataFrame:
    """Actions of any kind on each page of the flow (actions, not distinct sessions)."""
    group = ["date"] if by_date else []
    pages = sorted(set(int(p) for p in flow))
    return (
        actions.where(F.col("page_id").isin(pages))
        .groupBy(*group, "page_id")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )


def page_jump_counts(actions: DataFrame, flow, by_date: bool = False) -> DataFrame:
    """Direct moves between consecutive flow pages inside sessions.

    Pairs are formed over all of a session's actions before any page filter,
    so pages 1, 9, 2 give no 1->2 jump.  With ``by_date`` a jump is reported
    under the date of its first action.
    """
    carry = ("date",) if by_date else ()
    steps = flow_steps(list(flow))
    pairs = page_pairs(actions, carry=carry).where(_step_filter(steps))
    group = ["date"] if by_date else []
    return pairs.groupBy(*group, "from_page", "to_page").agg(F.count(F.lit(1)).alias("jump_count"))


def page_conversion(actions: DataFrame, flow, by_date: bool = False) -> DataFrame:
    """Jumps of each flow step over visits of its source page, as percent text (``.50%``, ``25.00%``).

    Both sides are bounded by the number of flow steps (per date), so the
    join is planned as a broadcast without a size risk.
    """
    group = ["date"] if by_date else []
    jumps = page_jump_counts(actions, flow, by_date)
    visits = page_visit_counts(actions, flow, by_date).withColumnRenamed("page_id", "from_page")
    joined = jumps.join(F.broadcast(visits), [*group, "from_page"], "inner")
    return joined.select(
        *group,
        F.concat(F.col("from_page").cast("string"), F.lit("->"), F.col("to_page").cast("string")).alias("page_jump"),
        "jump_count",
        "visit_count",
        percent_text(F.col("jump_count"), F.col("visit_count"), leading_zero=False).alias("conversion_rate"),
    )


def page_transition_rates(actions: DataFrame) -> DataFrame:
    """For all page pairs: jumps over visits of the source page, as a double."""
    jumps = page_transition_counts(actions)
    visits = actions.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("visit_count"))
    return jumps.join(visits, "from_page").select(
        "from_page",
        "to_page",
        "jump_count",
        "visit_count",
        (F.col("jump_count") / F.col("visit_count")).alias("rate"),
    )


def page_transition_stationary(
    transitions: DataFrame,
    damping: float = 0.85,
    max_iterations: int = 200,
    check_every: int = 4,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Long-run share of each page under the observed moves, with damping (PageRank).

    ``transitions`` holds ``from_page, to_page, jump_count``.  With P the
    row-normalised counts (pages without moves jump uniformly), the result is
    the x with x = d x P + (1 - d) / n summing to 1.

    Power iteration as a sparse vector-matrix product: the vector is kept as
    ``y + c`` (a page vector plus one deferred constant row), so each step is
    a single join with the fixed edge table and one aggregate, never a dense
    n-by-n matrix or all page pairs.  Every ``check_every`` steps the vector
    is checkpointed (keeping the plan short) and compared with the previous
    one; iteration stops once the L1 change is below ``tolerance``.
    The error shrinks at least by ``d`` per step, so ``max_iterations`` = 200
    bounds it below 1e-13 even for the slowest-mixing graph.
    """
    spark = transitions.sparkSession
    work = new_work_dir(spark, "page-stationary")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # A written table cuts the lineage and gives the planner its real size.
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    transitions = stored(transitions.select("from_page", "to_page", "jump_count"), "transitions")
    pages = stored(
        transitions.select(F.col("from_page").alias("k"))
        .union(transitions.select(F.col("to_page").alias("k")))
        .distinct(),
        "pages",
    )
    n = pages.count()
    if n == 0:
        return spark.createDataFrame([], "page_id bigint, share double")
    moves = transitions.where(F.col("jump_count") > 0)
    out = moves.groupBy(F.col("from_page").alias("k")).agg(F.sum("jump_count").alias("_out"))
    weights = moves.join(out, moves["from_page"] == out["k"]).select(
        F.col("from_page").alias("src"),
        F.col("to_page").alias("dst"),
        (F.lit(damping) * F.col("jump_count") / F.col("_out")).alias("w"),
    )
    # Spread of each page to every page: (1 - d) / n, or 1 / n for pages without moves.
    spread = pages.join(out, "k", "left").select(
        F.col("k").alias("src"),
        F.when(F.col("_out").isNull(), F.lit(1.0 / n)).otherwise(F.lit((1.0 - damping) / n)).alias("w"),
    )
    col_sums = weights.groupBy(F.col("dst")).agg(F.sum("w").alias("w"))
    total_spread = spread.agg(F.sum("w").alias("w"))
    page_key, const_key = F.lit(False), F.lit(True)
    edges = stored(
        weights.select(F.col("src").alias("k"), page_key.alias("ks"), F.col("dst").alias("to"), page_key.alias("ts"), "w")
        .union(spread.select(F.col("src").alias("k"), page_key, F.lit(0).cast("bigint"), const_key, "w"))
        .union(col_sums.select(F.lit(0).cast("bigint"), const_key, F.col("dst"), page_key, "w"))
        .union(total_spread.select(F.lit(0).cast("bigint"), const_key, F.lit(0).cast("bigint"), const_key, "w")),
        "edges",
    )
    state = pages.select("k", page_key.alias("ks"), F.lit(1.0 / n).alias("v")).checkpoint()
    previous = state
    for step in range(1, max_iterations + 1):
        state = (
            state.join(edges, ["k", "ks"])
            .groupBy(F.col("to").alias("k"), F.col("ts").alias("ks"))
            .agg(F.sum(F.col("v") * F.col("w")).alias("v"))
        )
        if step % check_every == 0 or step == max_iterations:
            state = state.checkpoint()
            change = (
                state.join(previous.withColumnRenamed("v", "pv"), ["k", "ks"], "full")
                .select(F.sum(F.abs(F.coalesce("v", F.lit(0.0)) - F.coalesce("pv", F.lit(0.0)))))
                .first()[0]
            )
            previous = state
            if change is None or change < tolerance:
                break
    else:
        raise RuntimeError(f"page shares still change by {change} after {max_iterations} steps")
    const = state.where(F.col("ks")).select(F.max("v")).scalar()
    vector = pages.join(state.where(~F.col("ks")).select("k", "v"), "k", "left")
    shares = vector.select(F.col("k").alias("page_id"), (F.coalesce("v", F.lit(0.0)) + const).alias("x"))
    total = shares.select(F.sum("x")).scalar()
    return shares.select("page_id", (F.col("x") / total).alias("share"))
