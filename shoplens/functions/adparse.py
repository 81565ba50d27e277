"""Parsing of ad-click records ``ts,area,city,user_id,ad_id``.

A record is a click when its text is not null, has at least five
comma-separated fields, and field 1 is an optional ``-`` followed by 1 to 18
digits.  Fields 2 to 5 are kept as they stand (not trimmed) and fields after
the fifth are ignored.  A click whose time does not fit in a timestamp has a
null time and day.  Every other record is a reject with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import MAX_TS_MS, utc_day_from_millis

TS_PATTERN = r"^-?[0-9]{1,18}$"
BATCH_MS = 5000


def _fields() -> Column:
    return F.split(F.col("value"), ",", -1)


def reject_reason() -> Column:
    """Why a record is not a click: 'null', 'too_few_fields' or 'bad_ts'; null for a click."""
    fields = _fields()
    return (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.size(fields) < 5, F.lit("too_few_fields"))
        .when(~F.get(fields, 0).rlike(TS_PATTERN), F.lit("bad_ts"))
    )


def logical_batch(arrival_ts: str = "arrival_ts", batch_ms: int = BATCH_MS) -> Column:
    """The 5-second arrival interval a record belongs to: floor(epoch ms / 5000)."""
    ms = F.unix_millis(F.col(arrival_ts))
    return F.call_function("div", ms - F.pmod(ms, F.lit(batch_ms)), F.lit(batch_ms))


def with_reason(records: DataFrame) -> DataFrame:
    return records.withColumn("reason", reject_reason())


def clicks_of(records_with_reason: DataFrame, *extra: str) -> DataFrame:
    """Typed clicks of the accepted records: log_offset, ts, day, area, city, user_id, ad_id."""
    fields = _fields()
    ms = F.get(fields, 0).cast("bigint")
    ts = F.when(F.abs(ms) <= F.lit(MAX_TS_MS), F.timestamp_millis(ms))
    return records_with_reason.where(F.col("reason").isNull()).select(
        "log_offset",
        ts.alias("ts"),
        utc_day_from_millis(ms).alias("day"),
        F.get(fields, 1).alias("area"),
        F.get(fields, 2).alias("city"),
        F.get(fields, 3).alias("user_id"),
        F.get(fields, 4).alias("ad_id"),
        *extra,
    )


def rejects_of(records_with_reason: DataFrame) -> DataFrame:
    return records_with_reason.where(F.col("reason").isNotNull()).select(
        "log_offset", "arrival_ts", "value", "reason"
    )


CLICK_COLUMNS = ["log_offset", "ts", "day", "area", "city", "user_id", "ad_id"]
