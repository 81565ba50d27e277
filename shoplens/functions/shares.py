"""Share-of-total remark of a group: its two largest members and the rest.

For a group with per-member counts, the remark names the one or two members
with most counts (ties by member text ascending) with their share of the
group total, then always appends the remainder under the label ``其他``
("other"): ``A:50.00%, B:30.00%, 其他:20.00%``.  The remainder is computed
from integer counts, so it never prints as ``-0.00%``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import percent_text

OTHER_LABEL = "其他"


def share_remark(
    member_counts: DataFrame,
    group_cols: list[str],
    member_col: str,
    count_col: str = "n",
    total_col: str = "click_count",
    top: int = 2,
    other_label: str = OTHER_LABEL,
) -> DataFrame:
    """Fold ``(group..., member, n)`` rows into ``(group..., total, remark)``.

    The input is already aggregated to one row per group and member, so the
    per-group list is bounded by the number of distinct members (the cities of
    an area), never by the number of input rows.
    """
    ranked = F.slice(
        F.array_sort(F.collect_list(F.struct((-F.col(count_col)).alias("neg"), F.col(member_col).alias("m")))),
        1,
        top,
    )
    agg = member_counts.groupBy(*group_cols).agg(
        F.sum(count_col).cast("bigint").alias(total_col), ranked.alias("_top")
    )
    total = F.col(total_col)
    parts = F.transform(
        F.col("_top"),
        lambda x: F.concat(x["m"], F.lit(":"), percent_text(-x["neg"], total)),
    )
    rest = total + F.aggregate(F.col("_top"), F.lit(0).cast("bigint"), lambda acc, x: acc + x["neg"])
    other = F.concat(F.lit(other_label + ":"), percent_text(rest, total))
    remark = F.array_join(F.concat(parts, F.array(other)), ", ")
    return agg.select(*group_cols, total_col, remark.alias("remark"))


def register_city_remark(spark, name: str = "city_remark", other_label: str = OTHER_LABEL) -> None:
    """Register ``name(cities ARRAY<STRING>)`` as a temporary SQL function of the share remark.

    For use in SQL such as ``SELECT area, product_id, count(*),
    city_remark(collect_list(city_name)) FROM clicks GROUP BY area, product_id``.
    It counts members inside the collected list, so it suits small groups
    only; :func:`share_remark` is the form that scales, counting per member
    before any list is built.
    """
    body = f"""
        array_join(concat(
            transform(
                slice(array_sort(transform(array_distinct(cities),
                    c -> named_struct('neg', -size(filter(cities, x -> x = c)), 'm', c))), 1, 2),
                t -> concat(t.m, ':', format_number(CAST(-t.neg AS DOUBLE) / size(cities), '0.00%'))),
            array(concat('{other_label}:', format_number(
                CAST(size(cities) + aggregate(
                    slice(array_sort(transform(array_distinct(cities),
                        c -> named_struct('neg', -size(filter(cities, x -> x = c)), 'm', c))), 1, 2),
                    0, (acc, t) -> acc + t.neg) AS DOUBLE) / size(cities), '0.00%')))
        ), ', ')"""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(cities ARRAY<STRING>) RETURNS STRING RETURN {body}")
