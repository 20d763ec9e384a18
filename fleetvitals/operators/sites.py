"""Per-site drill-downs, answered for every site in one job.

"Site-latest" is each origin's own newest month, chosen over all its rows before any
device filter. It is found first, and the fact rows are then narrowed to it, so that no
measure of an older month is aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions import exprs
from fleetvitals.functions.joins import broadcast_if_small
from fleetvitals.functions.metrics import CORE, DEVICES, NAV_TYPES, metric
from fleetvitals.operators.extract import latest_month_col
from fleetvitals.sources.schemas import REGISTRY_ATTRIBUTES
from fleetvitals.sources.tables import shared_dir


def for_origin(fact: DataFrame, origin: str | None) -> DataFrame:
    """The fact rows of one origin, or all rows when ``origin`` is None.

    The equality filter reaches the Parquet scan, where files sorted by origin let
    row-group statistics skip the other sites.
    """
    return fact if origin is None else fact.where(F.col("origin") == F.lit(origin))


def _newest_rows(fact: DataFrame) -> DataFrame:
    """The fact rows of each origin's newest month.

    Most sites are in the table's newest month, which is read as it is. Of older months only names and months are
    compared, to find the sites that are gone since; these few are then looked up, so history is never shuffled.
    """
    latest = latest_month_col(fact)
    current, older = fact.where(F.col("yyyymm") == latest), fact.where(F.col("yyyymm") < latest)
    last_seen = older.groupBy("origin").agg(F.max("yyyymm").alias("yyyymm"))
    shared_dir(fact.sparkSession)
    gone = last_seen.join(current.select("origin"), "origin", "left_anti").checkpoint()
    return current.unionByName(older.join(broadcast_if_small(gone), ["origin", "yyyymm"], "left_semi"))


def site_info(fact: DataFrame, origin: str | None = None) -> DataFrame:
    """Dealer details per origin from the snapshot in its newest fact rows.

    Among the rows of the origin's newest month, the one with the smallest device (NULL
    last), then the smallest dealer name (NULL last).
    """
    key = F.struct(
        F.col("device").isNull().alias("k1"),
        F.col("device").alias("k2"),
        F.col("dealer_name").isNull().alias("k3"),
        F.col("dealer_name").alias("dealer_name"),
        F.col("oem_brand").alias("oem_brand"),
        F.col("state").alias("state"),
        F.col("platform_version").alias("platform_version"),
    )
    return _newest_rows(for_origin(fact, origin)).groupBy("origin", "yyyymm").agg(F.min(key).alias("_r")).select(
        "origin",
        "yyyymm",
        "_r.dealer_name",
        "_r.oem_brand",
        "_r.state",
        "_r.platform_version",
    )


def site_status(fact: DataFrame, devices: Sequence[str] = DEVICES, origin: str | None = None) -> DataFrame:
    """Per origin: mean p75 LCP, INP and CLS across devices in its newest month.

    NULL values when the newest month has no selected device rows. With ``origin``, one
    row for that site, NULLs included when it has no rows at all.
    """
    fact = for_origin(fact, origin)
    on = exprs.on_devices(devices)
    means = _newest_rows(fact).groupBy("origin", "yyyymm").agg(
        *[F.avg(F.when(on, F.col(m.p75))).alias(m.name) for m in CORE]
    )
    out = means.select(
        "origin",
        "yyyymm",
        exprs.round_half_up("lcp", 0).alias("p75_lcp_ms"),
        exprs.round_half_up("inp", 0).alias("p75_inp_ms"),
        exprs.round_half_up("cls", 2).alias("p75_cls"),
    )
    if origin is None:
        return out
    # A named site without rows still gets its tiles, as NULLs.
    named = fact.sparkSession.range(1).select(F.lit(origin).alias("origin"))
    return named.join(out, "origin", "left")


def site_trend(fact: DataFrame, devices: Sequence[str] = DEVICES, origin: str | None = None) -> DataFrame:
    """Per origin, month and metric: mean p75 over the selected devices (long form)."""
    fact = for_origin(fact, origin)
    order = ("lcp", "inp", "cls", "fcp", "ttfb")
    wide = fact.where(exprs.on_devices(devices)).groupBy("origin", "yyyymm").agg(
        *[exprs.round_half_up(F.avg(metric(n).p75), metric(n).places).alias(n) for n in order]
    )
    return wide.select(
        "origin",
        exprs.month_time("yyyymm").alias("time"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in order])),
    ).where(F.col("value").isNotNull())


def site_distribution_trend(fact: DataFrame, devices: Sequence[str] = DEVICES, origin: str | None = None) -> DataFrame:
    """Per origin, month and core vital: mean share of good, middle and poor loads."""
    fact = for_origin(fact, origin)
    names = ("good", "needs_improvement", "poor")
    aggs = []
    for m in CORE:
        total = exprs.bucket_sum(m)
        aggs.append(F.count_if(F.col(m.buckets[0]).isNotNull()).alias(f"{m.name}_n"))
        for name, b in zip(names, m.buckets):
            aggs.append(exprs.round_half_up(F.avg(F.try_divide(F.col(b), total)) * 100.0, 1).alias(f"{m.name}_{name}"))
    wide = fact.where(exprs.on_devices(devices)).groupBy("origin", "yyyymm").agg(*aggs)
    structs = [
        F.struct(
            F.lit(m.name).alias("metric"),
            F.col(f"{m.name}_n").alias("_n"),
            *[F.col(f"{m.name}_{n}").alias(n) for n in names],
        )
        for m in CORE
    ]
    return (
        wide.select("origin", exprs.month_time("yyyymm").alias("time"), F.inline(F.array(*structs)))
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def site_device_breakdown(fact: DataFrame, origin: str | None = None) -> DataFrame:
    """Per origin and device of the origin's newest month: mean p75 of each metric.

    Any non-NULL device text counts; the dashboard's device selection does not apply.
    """
    order = ("lcp", "inp", "cls", "fcp", "ttfb")
    rows = _newest_rows(for_origin(fact, origin)).where(F.col("device").isNotNull())
    return rows.groupBy("origin", "device").agg(
        *[exprs.round_half_up(F.avg(metric(n).p75), metric(n).places).alias(f"p75_{n}") for n in order]
    )


def site_navigation(fact: DataFrame, devices: Sequence[str] = DEVICES, origin: str | None = None) -> DataFrame:
    """Per origin: share of page loads by navigation type in its newest month.

    Each type's total is summed over the selected device rows and divided by the sum of
    the origin's non-NULL totals. Origins without navigation data have no rows.
    """
    rows = _newest_rows(for_origin(fact, origin)).where(exprs.on_devices(devices))
    totals = rows.groupBy("origin").agg(*[F.sum(f"nav_{t}").alias(t) for t in NAV_TYPES])
    all_types = sum((F.coalesce(F.col(t), F.lit(0.0)) for t in NAV_TYPES), F.lit(0.0))
    types = [F.struct(F.lit(t).alias("nav_type"), F.col(t).alias("total")) for t in NAV_TYPES]
    return (
        totals.select("origin", all_types.alias("all_types"), F.inline(F.array(*types)))
        .where(F.col("total").isNotNull())
        .select("origin", "nav_type", F.try_divide("total", "all_types").alias("share"))
    )


def sites_with_navigation(fact: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` origins by name that have navigation data, with position."""
    first = (
        fact.where(F.col("nav_navigate").isNotNull())
        .select("origin")
        .distinct()
        .orderBy("origin")
        .limit(k)
    )
    return first.select(
        F.row_number().over(Window.orderBy("origin")).cast("bigint").alias("position"), "origin"
    )


def sites_without_data(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Active registry sites without rows in the latest month, with their last month.

    The latest month is the fact table's; a site has a row in it exactly when its own
    newest month equals it. Fact rows of other sites are left out before the aggregation.
    """
    latest = latest_month_col(fact)
    active = registry.where(F.col("is_active")).select("origin").distinct()
    of_active = fact.select("origin", "yyyymm").join(broadcast_if_small(active), "origin", "left_semi")
    last = of_active.groupBy("origin").agg(F.max("yyyymm").alias("last_month"))
    return (
        active.join(last, "origin", "left")
        .where(F.col("last_month").isNull() | (F.col("last_month") != latest))
        .select("origin", "last_month")
    )


def attribute_drift(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Sites whose registry attributes differ from the snapshot in their newest fact rows.

    Per origin and attribute, the set of distinct values on the newest month's rows is
    compared with the set on the registry rows (NULL read as ''), exactly as text.
    """
    value_sets = [F.collect_set(F.coalesce(F.col(a), F.lit(""))).alias(a) for a in REGISTRY_ATTRIBUTES]
    newest = _newest_rows(fact).groupBy("origin", "yyyymm").agg(*value_sets)
    reg = registry.groupBy("origin").agg(*value_sets)
    joined = newest.alias("f").join(reg.alias("r"), "origin")
    structs = [
        F.struct(
            F.lit(a).alias("attribute"),
            F.array_sort(F.col(f"f.{a}")).alias("fact_values"),
            F.array_sort(F.col(f"r.{a}")).alias("registry_values"),
        )
        for a in REGISTRY_ATTRIBUTES
    ]
    return (
        joined.select("origin", F.col("f.yyyymm").alias("yyyymm"), F.inline(F.array(*structs)))
        .where(F.col("fact_values") != F.col("registry_values"))
        .select("origin", "attribute", "yyyymm", "fact_values", "registry_values")
    )


# DuckDB statements of what the drill-down jobs return over the warehouse tables.

def _r_sql(x: str, places: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,9)), {places}) AS DOUBLE)"


_SITE_LATEST_SQL = (
    "SELECT f.* FROM cwv_monthly f JOIN (SELECT origin, max(yyyymm) AS m FROM cwv_monthly GROUP BY origin) x "
    "ON f.origin = x.origin AND f.yyyymm = x.m"
)
_DEV = "device IN ('phone', 'desktop', 'tablet')"
_TIME = "make_timestamp(yyyymm // 100, yyyymm % 100, 1, 0, 0, 0)"

SITE_INFO_SQL = f"""
SELECT origin, yyyymm, dealer_name, oem_brand, state, platform_version FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY device ASC NULLS LAST, dealer_name ASC NULLS LAST,
    oem_brand ASC NULLS FIRST, state ASC NULLS FIRST, platform_version ASC NULLS FIRST) AS rn
  FROM ({_SITE_LATEST_SQL})) WHERE rn = 1
"""

SITE_STATUS_SQL = f"""
SELECT origin, max(yyyymm) AS yyyymm,
  {_r_sql(f"avg(CASE WHEN {_DEV} THEN p75_lcp END)", 0)} AS p75_lcp_ms,
  {_r_sql(f"avg(CASE WHEN {_DEV} THEN p75_inp END)", 0)} AS p75_inp_ms,
  {_r_sql(f"avg(CASE WHEN {_DEV} THEN p75_cls END)", 2)} AS p75_cls
FROM ({_SITE_LATEST_SQL}) GROUP BY origin
"""

SITE_TREND_SQL = f"""
WITH m AS (
  SELECT origin, yyyymm, {_r_sql("avg(p75_lcp)", 0)} AS lcp, {_r_sql("avg(p75_inp)", 0)} AS inp,
    {_r_sql("avg(p75_cls)", 2)} AS cls, {_r_sql("avg(p75_fcp)", 0)} AS fcp, {_r_sql("avg(p75_ttfb)", 0)} AS ttfb
  FROM cwv_monthly WHERE {_DEV} GROUP BY origin, yyyymm),
long AS (SELECT origin, yyyymm, 'lcp' AS metric, lcp AS value FROM m UNION ALL SELECT origin, yyyymm, 'inp', inp FROM m
  UNION ALL SELECT origin, yyyymm, 'cls', cls FROM m UNION ALL SELECT origin, yyyymm, 'fcp', fcp FROM m
  UNION ALL SELECT origin, yyyymm, 'ttfb', ttfb FROM m)
SELECT origin, {_TIME} AS time, metric, value FROM long WHERE value IS NOT NULL
"""


def _site_shares_sql(x: str, good: str, mid: str, poor: str) -> str:
    total = f"({good} + {mid} + {poor})"
    return (
        f"SELECT origin, {_TIME} AS time, '{x}' AS metric, "
        f"{_r_sql(f'avg({good} / NULLIF({total}, 0)) * 100', 1)} AS good, "
        f"{_r_sql(f'avg({mid} / NULLIF({total}, 0)) * 100', 1)} AS needs_improvement, "
        f"{_r_sql(f'avg({poor} / NULLIF({total}, 0)) * 100', 1)} AS poor "
        f"FROM cwv_monthly WHERE {_DEV} AND {good} IS NOT NULL GROUP BY origin, yyyymm"
    )


SITE_DISTRIBUTION_TREND_SQL = (
    _site_shares_sql("lcp", "fast_lcp", "avg_lcp", "slow_lcp")
    + " UNION ALL " + _site_shares_sql("inp", "fast_inp", "avg_inp", "slow_inp")
    + " UNION ALL " + _site_shares_sql("cls", "small_cls", "medium_cls", "large_cls")
)

SITE_DEVICE_BREAKDOWN_SQL = f"""
SELECT origin, device, {_r_sql("avg(p75_lcp)", 0)} AS p75_lcp, {_r_sql("avg(p75_inp)", 0)} AS p75_inp,
  {_r_sql("avg(p75_cls)", 2)} AS p75_cls, {_r_sql("avg(p75_fcp)", 0)} AS p75_fcp, {_r_sql("avg(p75_ttfb)", 0)} AS p75_ttfb
FROM ({_SITE_LATEST_SQL}) WHERE device IS NOT NULL GROUP BY origin, device
"""

SITE_NAVIGATION_SQL = f"""
WITH t AS (
  SELECT origin, sum(nav_navigate) AS navigate, sum(nav_navigate_cache) AS navigate_cache, sum(nav_reload) AS reload,
    sum(nav_back_forward) AS back_forward, sum(nav_back_forward_cache) AS back_forward_cache,
    sum(nav_prerender) AS prerender
  FROM ({_SITE_LATEST_SQL}) WHERE {_DEV} GROUP BY origin),
long AS (
  SELECT origin, 'navigate' AS nav_type, navigate AS total FROM t
  UNION ALL SELECT origin, 'navigate_cache', navigate_cache FROM t UNION ALL SELECT origin, 'reload', reload FROM t
  UNION ALL SELECT origin, 'back_forward', back_forward FROM t
  UNION ALL SELECT origin, 'back_forward_cache', back_forward_cache FROM t
  UNION ALL SELECT origin, 'prerender', prerender FROM t)
SELECT origin, nav_type, total / NULLIF(sum(total) OVER (PARTITION BY origin), 0) AS share
FROM long WHERE total IS NOT NULL
"""

SITES_WITH_NAVIGATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY origin) AS BIGINT) AS position, origin FROM (
  SELECT DISTINCT origin FROM cwv_monthly WHERE nav_navigate IS NOT NULL ORDER BY origin LIMIT 10)
"""

SITES_WITHOUT_DATA_SQL = """
SELECT a.origin, (SELECT max(yyyymm) FROM cwv_monthly f WHERE f.origin = a.origin) AS last_month
FROM (SELECT DISTINCT origin FROM origins WHERE is_active) a
WHERE NOT EXISTS (SELECT 1 FROM cwv_monthly f WHERE f.origin = a.origin
                  AND f.yyyymm = (SELECT max(yyyymm) FROM cwv_monthly))
"""

_DRIFT_ATTRS = ("dealer_name", "dealer_group", "oem_brand", "region", "state", "platform_version")

ATTRIBUTE_DRIFT_SQL = "WITH fl AS (" + _SITE_LATEST_SQL + "),\nfs AS (SELECT origin, max(yyyymm) AS yyyymm, " + ", ".join(
    f"list_sort(list_distinct(list(coalesce({a}, '')))) AS {a}" for a in _DRIFT_ATTRS
) + " FROM fl GROUP BY origin),\nrs AS (SELECT origin, " + ", ".join(
    f"list_sort(list_distinct(list(coalesce({a}, '')))) AS {a}" for a in _DRIFT_ATTRS
) + " FROM origins GROUP BY origin)\n" + "\nUNION ALL\n".join(
    f"SELECT fs.origin, '{a}' AS attribute, fs.yyyymm, fs.{a} AS fact_values, rs.{a} AS registry_values "
    f"FROM fs JOIN rs ON fs.origin = rs.origin WHERE fs.{a} <> rs.{a}"
    for a in _DRIFT_ATTRS
)
