"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.metrics import DENSITY, DEVICES, Metric


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero, after snapping the double to 9 decimals.

    A double such as 0.15 or a float mean such as 2500.4999999999995 is first read as the
    decimal it stands for, so results do not depend on binary noise or on the engine.
    """
    return F.round(col(c).cast("decimal(38,9)"), places).cast("double")


def snap(c: str | Column) -> Column:
    """The double read at 9 decimals; used before comparing float means with limits."""
    return col(c).cast("decimal(38,9)").cast("double")


def pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def rate(predicate: Column, places: int = 1) -> Column:
    """Aggregate: share of rows meeting ``predicate``, in percent.

    A row whose predicate is NULL (a NULL metric) does not qualify but stays in the
    denominator. NULL when the group has no rows.
    """
    return round_half_up(pct(F.count_if(F.coalesce(predicate, F.lit(False))), F.count(F.lit(1))), places)


def is_good(m: Metric) -> Column:
    return F.col(m.p75) <= F.lit(m.good)


def is_poor(m: Metric) -> Column:
    return F.col(m.p75) > F.lit(m.poor)


def meets_target(m: Metric) -> Column:
    return F.col(m.p75) <= F.lit(m.target)


def cwv_pass(core: Iterable[Metric]) -> Column:
    """True when every core vital is good; a NULL core metric makes it false."""
    out = None
    for m in core:
        cond = F.coalesce(is_good(m), F.lit(False))
        out = cond if out is None else (out & cond)
    return out


def on_devices(devices: Iterable[str] = DEVICES) -> Column:
    """Rows whose device is one of ``devices`` (exact text); NULL devices drop out."""
    return F.col("device").isin(list(devices))


def device_density() -> Column:
    """The row's own device traffic share, from the density column of its device."""
    out = F.lit(None).cast("double")
    for device, column in reversed(list(DENSITY.items())):
        out = F.when(F.col("device") == F.lit(device), F.col(column)).otherwise(out)
    return out


def bucket_sum(m: Metric) -> Column:
    good, middle, poor = (F.col(b) for b in m.buckets)
    return good + middle + poor


def month_date(yyyymm: str | Column) -> Column:
    """First day of the month of a yyyymm number, as a date."""
    c = col(yyyymm)
    return F.make_date((c / 100).cast("int"), (c % 100).cast("int"), F.lit(1))


def month_time(yyyymm: str | Column) -> Column:
    """Midnight UTC on the first day of the month, whatever the session time zone."""
    c = col(yyyymm)
    return F.make_timestamp(
        (c / 100).cast("int"), (c % 100).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def date_to_yyyymm(d: str | Column) -> Column:
    c = col(d)
    return (F.year(c) * 100 + F.month(c)).cast("bigint")


def add_months_yyyymm(yyyymm: str | Column, n: int) -> Column:
    """yyyymm shifted by ``n`` calendar months, across year ends."""
    return date_to_yyyymm(F.add_months(month_date(yyyymm), n))


def month_dates(start: str | Column, end: str | Column) -> Column:
    """Array of the first days of every month from start to end (yyyymm) inclusive.

    Empty when start > end. Explode it and map each date with ``date_to_yyyymm``.
    """
    d0, d1 = month_date(start), month_date(end)
    return F.when(d0 <= d1, F.sequence(d0, d1, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def prev_month(yyyymm: int) -> int:
    """The calendar month before ``yyyymm``."""
    y, m = divmod(int(yyyymm), 100)
    return (y - 1) * 100 + 12 if m == 1 else y * 100 + m - 1


def next_month(yyyymm: int) -> int:
    y, m = divmod(int(yyyymm), 100)
    return (y + 1) * 100 + 1 if m == 12 else y * 100 + m + 1


def check_month(yyyymm: int) -> int:
    y, m = divmod(int(yyyymm), 100)
    if not 1 <= m <= 12 or y < 1:
        raise ValueError(f"not a yyyymm month: {yyyymm}")
    return int(yyyymm)


def months_between(start: int, end: int) -> list[int]:
    """Every yyyymm from start to end inclusive; empty when start > end."""
    out, m = [], check_month(start)
    check_month(end)
    while m <= end:
        out.append(m)
        m = next_month(m)
    return out


def strip_scheme(origin: str | Column) -> Column:
    """Origin without a leading http:// or https://; 'unknown' when missing."""
    return F.coalesce(F.regexp_replace(col(origin), r"^https?://", ""), F.lit("unknown"))


def format_value(value: str | Column, m: Metric) -> Column:
    """Report text for a p75: '2,100ms', or '0.123' for CLS; 'N/A' when NULL."""
    v = col(value)
    if m.name == "cls":
        text = F.format_number(round_half_up(v, 3), 3)
    else:
        text = F.concat(F.format_number(round_half_up(v, 0), 0), F.lit("ms"))
    return F.coalesce(text, F.lit("N/A"))
