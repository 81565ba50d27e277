"""Text renderings shared by the reports: percent text, UTC days, JSON fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MAX_TS_MS = 9_223_372_036_854_775  # later or earlier times do not fit in a timestamp


def percent_text(part: Column, total: Column, leading_zero: bool = True) -> Column:
    """part of total as percent text with two decimals, rounded half to even.

    Both are counts, and the rounding is exact: 1 of 4,000 is 0.025% and gives
    ``0.02%``.  Null if either is null or total is 0.

    ``leading_zero=True`` renders 0.005 as ``0.50%`` (pattern ``0.00%``), the
    form of city shares; ``False`` renders ``.50%`` (pattern ``.00%``), the
    form of page conversion rates.  Neither uses a thousands separator.
    """
    scaled, total = part.cast("bigint") * 10_000, F.nullif(total.cast("bigint"), F.lit(0))
    floor = F.call_function("div", scaled, total)
    double_rest = (scaled - floor * total) * 2
    up = (double_rest > total) | ((double_rest == total) & (floor % 2 == 1))
    hundredths = floor + up.cast("int")
    whole = F.call_function("div", hundredths, F.lit(100))
    front = whole.cast("string") if leading_zero else F.when(whole > 0, whole.cast("string")).otherwise("")
    return F.concat(front, F.lit("."), F.lpad((hundredths % 100).cast("string"), 2, "0"), F.lit("%"))


def utc_day_from_millis(ms: Column) -> Column:
    """``yyyy-MM-dd`` UTC day of an epoch-millisecond count, independent of the session zone.

    Null for counts that do not fit in a timestamp.
    """
    days = F.call_function("div", ms - F.pmod(ms, F.lit(MS_PER_DAY)), F.lit(MS_PER_DAY))
    return F.when(F.abs(ms) <= MAX_TS_MS, F.date_from_unix_date(days.try_cast("int")).cast("string"))


def utc_day(ts: Column) -> Column:
    """``yyyy-MM-dd`` UTC day of a timestamp."""
    return utc_day_from_millis(F.unix_millis(ts))


def json_text_field(js: Column, key: str) -> Column:
    """Text of a top-level JSON key; null when the text is null, not JSON, or lacks the key."""
    return F.try_variant_get(F.try_parse_json(js), f"$.{key}", "string")
