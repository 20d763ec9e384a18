"""Fleet dashboards: pass rates, trends, breakdowns, distributions and worst sites.

"Latest" is the fact table's newest month, chosen over all rows before any device filter;
it is a scalar subquery, so the scan of that month is pruned at run time. The dashboards
select phone, desktop and tablet rows by default; NULL devices drop out. A NULL metric
fails a rate but stays in its denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions import exprs
from fleetvitals.functions.joins import broadcast_if_small
from fleetvitals.functions.metrics import ALL, CORE, DEVICES, Metric, metric
from fleetvitals.operators.extract import latest_month_col


def latest_rows(fact: DataFrame) -> DataFrame:
    """Rows of the fact table's newest month."""
    return fact.where(F.col("yyyymm") == latest_month_col(fact))


def dashboard_rows(fact: DataFrame, devices: Sequence[str] = DEVICES, latest: bool = True) -> DataFrame:
    rows = latest_rows(fact) if latest else fact
    return rows.where(exprs.on_devices(devices))


def _good_rates(metrics: Sequence[Metric], suffix: str) -> list[Column]:
    return [exprs.rate(exprs.is_good(m)).alias(f"{m.name}_{suffix}") for m in metrics]


def _core_rates(suffix: str, with_cwv: bool) -> list[Column]:
    out = _good_rates(CORE, suffix)
    if with_cwv:
        out.append(exprs.rate(exprs.cwv_pass(CORE)).alias(f"cwv_{suffix}"))
    return out


def pass_rates(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Headline: share of the latest month's rows good on each of the five metrics."""
    latest = latest_month_col(fact)
    return dashboard_rows(fact, devices).agg(*_good_rates(ALL, "good_pct")).select(
        latest.alias("yyyymm"), *[f"{m.name}_good_pct" for m in ALL]
    )


def site_means(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: unweighted means of the three core p75s over complete rows, snapped."""
    complete = rows.where(F.col("p75_lcp").isNotNull() & F.col("p75_inp").isNotNull() & F.col("p75_cls").isNotNull())
    means = complete.groupBy(*keys).agg(*[exprs.snap(F.avg(m.p75)).alias(m.p75) for m in CORE])
    return means.withColumn("_pass", exprs.cwv_pass(CORE))


def site_pass_fail(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Sites passing all three core vitals in the latest month, devices averaged first.

    Only rows with all three core metrics count; a site with none is in neither count.
    """
    sites = site_means(dashboard_rows(fact, devices), ["origin"])
    return sites.agg(F.count_if(F.col("_pass")).alias("pass"), F.count_if(~F.col("_pass")).alias("fail"))


def site_pass_fail_trend(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Per month: sites passing and failing all three core vitals, devices averaged."""
    sites = site_means(fact.where(exprs.on_devices(devices)), ["yyyymm", "origin"])
    return (
        sites.groupBy("yyyymm")
        .agg(F.count_if(F.col("_pass")).alias("pass"), F.count_if(~F.col("_pass")).alias("fail"))
        .select(
            exprs.month_time("yyyymm").alias("time"),
            "pass",
            "fail",
            exprs.round_half_up(exprs.pct(F.col("pass"), F.col("pass") + F.col("fail")), 1).alias("pass_pct"),
        )
    )


def pass_rates_by_device(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Per device of the latest month: sites, core pass rates, all-three rate, mean p75s.

    The all-three rate counts rows that are good on LCP, INP and CLS together, the same
    row-level pass the monthly report uses.
    """
    return dashboard_rows(fact, devices).groupBy("device").agg(
        F.count_distinct("origin").alias("sites"),
        *_core_rates("pass_pct", with_cwv=True),
        *[exprs.round_half_up(F.avg(m.p75), m.places).alias(f"avg_{m.name}") for m in CORE],
    )


def pass_rate_trend(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Per loaded month: good rates of the three core vitals."""
    return (
        dashboard_rows(fact, devices, latest=False)
        .groupBy("yyyymm")
        .agg(*_good_rates(CORE, "good_pct"))
        .select(exprs.month_time("yyyymm").alias("time"), *[f"{m.name}_good_pct" for m in CORE])
    )


def p75_trend(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Per loaded month and metric: the mean p75 (CLS 2 places, others 0), long form.

    A month with no value for a metric has no row for it.
    """
    wide = (
        dashboard_rows(fact, devices, latest=False)
        .groupBy("yyyymm")
        .agg(*[exprs.round_half_up(F.avg(m.p75), m.places).alias(m.name) for m in ALL])
    )
    return (
        wide.select(
            exprs.month_time("yyyymm").alias("time"),
            F.inline(F.array(*[F.struct(F.lit(m.name).alias("metric"), F.col(m.name).alias("value")) for m in ALL])),
        )
        .where(F.col("value").isNotNull())
    )


def brand_rows(rows: DataFrame) -> DataFrame:
    """One row per brand of each row: comma lists split, pieces trimmed of spaces.

    Rows with a NULL or empty ``oem_brand`` drop out; 'A,' yields 'A' and ''.
    """
    return rows.where(F.col("oem_brand").isNotNull() & (F.col("oem_brand") != "")).withColumn(
        "brand", F.explode(F.split(F.col("oem_brand"), ","))
    ).withColumn("brand", F.trim(F.col("brand")))


def pass_rates_by_brand(fact: DataFrame, devices: Sequence[str] = DEVICES, min_rows: int = 10) -> DataFrame:
    """Latest month's core good rates per brand with at least ``min_rows`` rows.

    A multi-brand site counts under each brand. ``position`` orders brands weakest LCP
    first; the ranked set has one row per brand, so the ordering window is small.
    """
    per_brand = (
        brand_rows(dashboard_rows(fact, devices))
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("_rows"), *_good_rates(CORE, "good_pct"))
        .where(F.col("_rows") >= min_rows)
    )
    order = Window.orderBy(F.col("lcp_good_pct").asc_nulls_last(), F.col("brand").asc())
    return per_brand.select(
        "brand", "lcp_good_pct", "inp_good_pct", "cls_good_pct", F.row_number().over(order).cast("bigint").alias("position")
    )


def brand_pass_rate_trend(fact: DataFrame, devices: Sequence[str] = DEVICES, min_rows: int = 10) -> DataFrame:
    """Per month and brand (at least ``min_rows`` rows): core good rates."""
    return (
        brand_rows(dashboard_rows(fact, devices, latest=False))
        .groupBy("yyyymm", "brand")
        .agg(F.count(F.lit(1)).alias("rows"), *_good_rates(CORE, "good_pct"))
        .where(F.col("rows") >= min_rows)
        .select(exprs.month_time("yyyymm").alias("time"), "brand", "rows", *[f"{m.name}_good_pct" for m in CORE])
    )


def site_pass_fail_by_brand(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Per brand: the latest month's sites passing and failing all three core vitals, devices averaged first.

    A site counts once under each brand that its rows name.
    """
    complete = dashboard_rows(fact, devices).where(" and ".join(f"{m.p75} is not null" for m in CORE))
    brands = brand_rows(complete).select("origin", "brand").distinct()
    sites = site_means(complete, ["origin"]).select("origin", "_pass").join(brands, "origin")
    return sites.groupBy("brand").agg(F.count_if("_pass").alias("pass"), F.count_if(~F.col("_pass")).alias("fail"))


def dashboard_rollup(fact: DataFrame) -> DataFrame:
    """Counts and sums per month, device and brand, from which ``rates_from_rollup`` answers any device selection.

    Brand NULL stands for all rows. A row also counts under every piece of its brand list. Rows are summed
    per brand list first, so that only sums are repeated for each of its brands.
    """
    sums = {"rows": F.count(F.lit(1)), "cwv_good": F.count_if(exprs.cwv_pass(CORE))}
    for m in ALL:
        good = F.coalesce(exprs.is_good(m), F.lit(False))
        sums |= {f"{m.name}_good": F.count_if(good), f"{m.name}_n": F.count(m.p75), f"{m.name}_sum": F.sum(m.p75)}
    lists = fact.groupBy("yyyymm", "device", "oem_brand").agg(*[column.alias(name) for name, column in sums.items()])
    pieces = F.when(F.col("oem_brand") != "", F.transform(F.split("oem_brand", ","), lambda piece: F.trim(piece))).otherwise(F.array())
    brands = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(pieces, F.array()))
    return lists.withColumn("brand", F.explode(brands)).groupBy("yyyymm", "device", "brand").agg(*[F.sum(name).alias(name) for name in sums])


def rates_from_rollup(rollup: DataFrame, devices: Sequence[str | None] = DEVICES) -> DataFrame:
    """Per month and brand (NULL: the fleet): good rates and mean p75s over ``devices``, without the fact table."""
    chosen = exprs.on_devices([device for device in devices if device is not None])
    if None in devices:
        chosen = chosen | F.col("device").isNull()
    rates = [exprs.round_half_up(exprs.pct(F.sum(f"{name}_good"), F.sum("rows")), 1).alias(f"{name}_good_pct") for name in ("cwv", *(m.name for m in ALL))]
    means = [exprs.round_half_up(F.try_divide(F.sum(f"{m.name}_sum"), F.sum(f"{m.name}_n")), m.places).alias(f"avg_p75_{m.name}") for m in ALL]
    return rollup.where(chosen).groupBy("yyyymm", "brand").agg(*rates, *means)


def fleet_vs_public(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Core good rates of fleet and public sites side by side, per month, device and popularity rank of the source.

    A source row is the fleet's when its origin is active in the registry. Rates are NULL for a side without rows.
    """
    active = registry.where("is_active").select("origin", F.lit(True).alias("_fleet")).distinct()
    rows = source.join(broadcast_if_small(active), "origin", "left")
    columns, rates = [], []
    for side, belongs in (("fleet", F.col("_fleet").isNotNull()), ("public", F.col("_fleet").isNull())):
        n = F.count_if(belongs)
        columns.append(n.alias(f"{side}_rows"))
        for name, good in [(m.name, exprs.is_good(m)) for m in CORE] + [("cwv", exprs.cwv_pass(CORE))]:
            share = exprs.pct(F.count_if(belongs & F.coalesce(good, F.lit(False))), n)
            rates.append(exprs.round_half_up(share, 1).alias(f"{side}_{name}_good_pct"))
    return rows.groupBy("yyyymm", "device", "rank").agg(*columns, *rates)


def pass_rates_by_attribute(fact: DataFrame, attribute: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month's sites, rows and core good rates per value of a snapshot attribute.

    The attribute is read as stored; '' and NULL are groups of their own. Partial
    aggregation keeps a dominant group cheap; distinct sites are counted per group.
    """
    return dashboard_rows(fact, devices).groupBy(attribute).agg(
        F.count_distinct("origin").alias("sites"),
        F.count(F.lit(1)).alias("rows"),
        *_core_rates("good_pct", with_cwv=True),
    )


def pass_rates_by_group(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    return pass_rates_by_attribute(fact, "dealer_group", devices)


def pass_rates_by_region(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    return pass_rates_by_attribute(fact, "region", devices)


def coverage_summary(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct origins of the latest month (any device) beside active registry rows."""
    spark = fact.sparkSession
    with_data = latest_rows(fact).agg(F.count_distinct("origin")).scalar()
    total = registry.agg(F.count_if(F.coalesce(F.col("is_active"), F.lit(False)))).scalar()
    return spark.range(1).select(with_data.alias("origins_with_data"), total.alias("total_origins"))


def rating(m: Metric) -> Column:
    """'good', 'needs_improvement' or 'poor' for a p75; NULL when the p75 is NULL."""
    p = F.col(m.p75)
    return F.when(p <= m.good, "good").when(p > m.poor, "poor").when(p.isNotNull(), "needs_improvement")


def cwv_status() -> Column:
    return F.when(exprs.cwv_pass(CORE), "PASS").otherwise("FAIL")


def classify_vitals(fact: DataFrame) -> DataFrame:
    """Every fact row with a rating per metric and a Core Web Vitals PASS / FAIL."""
    order = ("lcp", "inp", "cls", "fcp", "ttfb")
    return fact.select(
        "yyyymm", "origin", "device", *[rating(metric(n)).alias(f"{n}_rating") for n in order],
        cwv_status().alias("cwv_status"),
    )


def _shares(m: Metric) -> list[Column]:
    total = exprs.bucket_sum(m)
    return [F.try_divide(F.col(b), total) for b in m.buckets]


def fleet_distribution(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month: mean share of page loads in the good, middle and poor buckets.

    Means of per-row ratios, not ratios of sums; a row whose buckets sum to 0 drops out.
    """
    names = ("good", "needs_improvement", "poor")
    aggs = []
    for m in CORE:
        for name, share in zip(names, _shares(m)):
            aggs.append(exprs.round_half_up(F.avg(share) * 100.0, 1).alias(f"{m.name}_{name}"))
    wide = dashboard_rows(fact, devices).agg(*aggs)
    structs = [
        F.struct(F.lit(m.name).alias("metric"), *[F.col(f"{m.name}_{n}").alias(n) for n in names]) for m in CORE
    ]
    return wide.select(F.inline(F.array(*structs)))


def worst_sites(fact: DataFrame, devices: Sequence[str] = DEVICES, k: int = 25,
                metrics: Sequence[str] = ("lcp", "inp", "cls")) -> DataFrame:
    """Latest month's ``k`` highest rows per core vital, with dealer details.

    Rows are ranked on the p75 as displayed (rounded), then origin and device. The rows
    are unpivoted to one copy per metric, and the ``position <= k`` filter lets Spark
    keep only the top ``k`` of each metric in every task before the shuffle.
    """
    rows = dashboard_rows(fact, devices)
    shown = [exprs.round_half_up(m.p75, m.places).alias(m.p75) for m in CORE]
    base = rows.select("origin", "dealer_name", "oem_brand", "state", "device", *shown, cwv_status().alias("cwv_status"))
    per_metric = base.select(
        "*",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("metric"), F.col(metric(n).p75).alias("_v")) for n in metrics])
        ).alias("_m"),
    ).select("*", "_m.metric", "_m._v").drop("_m").where(F.col("_v").isNotNull())
    order = Window.partitionBy("metric").orderBy(
        F.col("_v").desc(), F.col("origin").asc(), F.col("device").asc(), F.col("dealer_name").asc_nulls_last()
    )
    ranked = per_metric.withColumn("position", F.row_number().over(order).cast("bigint")).where(F.col("position") <= k)
    return ranked.select(
        "metric", "position", "origin", "dealer_name", "oem_brand", "state", "device",
        "p75_lcp", "p75_inp", "p75_cls", "cwv_status",
    )


# DuckDB statements of what the dashboard jobs return over the warehouse tables.

def _r_sql(x: str, places: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,9)), {places}) AS DOUBLE)"


def _rate_sql(cond: str) -> str:
    return _r_sql(f"CAST(count(*) FILTER (WHERE {cond}) AS DOUBLE) * 100 / NULLIF(count(*), 0)", 1)


_LATEST_DEV_SQL = (
    "SELECT * FROM cwv_monthly WHERE yyyymm = (SELECT max(yyyymm) FROM cwv_monthly) "
    "AND device IN ('phone', 'desktop', 'tablet')"
)
_CWV_SQL = "p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1"

PASS_RATES_SQL = f"""
SELECT (SELECT max(yyyymm) FROM cwv_monthly) AS yyyymm,
  {_rate_sql("p75_lcp <= 2500")} AS lcp_good_pct, {_rate_sql("p75_inp <= 200")} AS inp_good_pct,
  {_rate_sql("p75_cls <= 0.1")} AS cls_good_pct, {_rate_sql("p75_fcp <= 1800")} AS fcp_good_pct,
  {_rate_sql("p75_ttfb <= 800")} AS ttfb_good_pct
FROM ({_LATEST_DEV_SQL})
"""

_SITE_MEANS_SQL = """
SELECT {keys},
  CAST(CAST(avg(p75_lcp) AS DECIMAL(38,9)) AS DOUBLE) AS lcp,
  CAST(CAST(avg(p75_inp) AS DECIMAL(38,9)) AS DOUBLE) AS inp,
  CAST(CAST(avg(p75_cls) AS DECIMAL(38,9)) AS DOUBLE) AS cls
FROM ({rows}) WHERE p75_lcp IS NOT NULL AND p75_inp IS NOT NULL AND p75_cls IS NOT NULL
GROUP BY {keys}
"""

SITE_PASS_FAIL_SQL = f"""
WITH s AS ({_SITE_MEANS_SQL.format(keys="origin", rows=_LATEST_DEV_SQL)})
SELECT CAST(count(*) FILTER (WHERE lcp <= 2500 AND inp <= 200 AND cls <= 0.1) AS BIGINT) AS pass,
  CAST(count(*) FILTER (WHERE NOT (lcp <= 2500 AND inp <= 200 AND cls <= 0.1)) AS BIGINT) AS fail
FROM s
"""

SITE_PASS_FAIL_TREND_SQL = f"""
WITH s AS ({_SITE_MEANS_SQL.format(keys="yyyymm, origin",
                                   rows="SELECT * FROM cwv_monthly WHERE device IN ('phone', 'desktop', 'tablet')")}),
c AS (SELECT yyyymm, CAST(count(*) FILTER (WHERE lcp <= 2500 AND inp <= 200 AND cls <= 0.1) AS BIGINT) AS pass,
             CAST(count(*) FILTER (WHERE NOT (lcp <= 2500 AND inp <= 200 AND cls <= 0.1)) AS BIGINT) AS fail
      FROM s GROUP BY yyyymm)
SELECT make_timestamp(yyyymm // 100, yyyymm % 100, 1, 0, 0, 0) AS time, pass, fail,
  {_r_sql("CAST(pass AS DOUBLE) * 100 / NULLIF(pass + fail, 0)", 1)} AS pass_pct
FROM c
"""

PASS_RATES_BY_DEVICE_SQL = f"""
SELECT device, CAST(count(DISTINCT origin) AS BIGINT) AS sites,
  {_rate_sql("p75_lcp <= 2500")} AS lcp_pass_pct, {_rate_sql("p75_inp <= 200")} AS inp_pass_pct,
  {_rate_sql("p75_cls <= 0.1")} AS cls_pass_pct, {_rate_sql(_CWV_SQL)} AS cwv_pass_pct,
  {_r_sql("avg(p75_lcp)", 0)} AS avg_lcp, {_r_sql("avg(p75_inp)", 0)} AS avg_inp, {_r_sql("avg(p75_cls)", 2)} AS avg_cls
FROM ({_LATEST_DEV_SQL}) GROUP BY device
"""

PASS_RATE_TREND_SQL = f"""
SELECT make_timestamp(yyyymm // 100, yyyymm % 100, 1, 0, 0, 0) AS time,
  {_rate_sql("p75_lcp <= 2500")} AS lcp_good_pct, {_rate_sql("p75_inp <= 200")} AS inp_good_pct,
  {_rate_sql("p75_cls <= 0.1")} AS cls_good_pct
FROM cwv_monthly WHERE device IN ('phone', 'desktop', 'tablet') GROUP BY yyyymm
"""

P75_TREND_SQL = f"""
WITH m AS (
  SELECT yyyymm, {_r_sql("avg(p75_lcp)", 0)} AS lcp, {_r_sql("avg(p75_inp)", 0)} AS inp,
    {_r_sql("avg(p75_cls)", 2)} AS cls, {_r_sql("avg(p75_fcp)", 0)} AS fcp, {_r_sql("avg(p75_ttfb)", 0)} AS ttfb
  FROM cwv_monthly WHERE device IN ('phone', 'desktop', 'tablet') GROUP BY yyyymm),
long AS (SELECT yyyymm, 'lcp' AS metric, lcp AS value FROM m UNION ALL SELECT yyyymm, 'inp', inp FROM m
         UNION ALL SELECT yyyymm, 'cls', cls FROM m UNION ALL SELECT yyyymm, 'fcp', fcp FROM m
         UNION ALL SELECT yyyymm, 'ttfb', ttfb FROM m)
SELECT make_timestamp(yyyymm // 100, yyyymm % 100, 1, 0, 0, 0) AS time, metric, value FROM long WHERE value IS NOT NULL
"""

_BRAND_ROWS_SQL = """
SELECT yyyymm, trim(b.brand, ' ') AS brand, p75_lcp, p75_inp, p75_cls
FROM ({rows}) AS f, unnest(string_split(f.oem_brand, ',')) AS b(brand)
WHERE f.oem_brand IS NOT NULL AND f.oem_brand <> ''
"""

PASS_RATES_BY_BRAND_SQL = f"""
WITH b AS ({_BRAND_ROWS_SQL.format(rows=_LATEST_DEV_SQL)}),
g AS (SELECT brand, {_rate_sql("p75_lcp <= 2500")} AS lcp_good_pct, {_rate_sql("p75_inp <= 200")} AS inp_good_pct,
             {_rate_sql("p75_cls <= 0.1")} AS cls_good_pct
      FROM b GROUP BY brand HAVING count(*) >= 10)
SELECT brand, lcp_good_pct, inp_good_pct, cls_good_pct,
  CAST(row_number() OVER (ORDER BY lcp_good_pct ASC NULLS LAST, brand ASC) AS BIGINT) AS position
FROM g
"""

BRAND_PASS_RATE_TREND_SQL = f"""
WITH b AS ({_BRAND_ROWS_SQL.format(rows="SELECT * FROM cwv_monthly WHERE device IN ('phone', 'desktop', 'tablet')")})
SELECT make_timestamp(yyyymm // 100, yyyymm % 100, 1, 0, 0, 0) AS time, brand, CAST(count(*) AS BIGINT) AS rows,
  {_rate_sql("p75_lcp <= 2500")} AS lcp_good_pct, {_rate_sql("p75_inp <= 200")} AS inp_good_pct,
  {_rate_sql("p75_cls <= 0.1")} AS cls_good_pct
FROM b GROUP BY yyyymm, brand HAVING count(*) >= 10
"""

_BY_ATTRIBUTE_SQL = """
SELECT {attr}, CAST(count(DISTINCT origin) AS BIGINT) AS sites, CAST(count(*) AS BIGINT) AS rows,
  {lcp} AS lcp_good_pct, {inp} AS inp_good_pct, {cls} AS cls_good_pct, {cwv} AS cwv_good_pct
FROM ({rows}) GROUP BY {attr}
"""

PASS_RATES_BY_GROUP_SQL = _BY_ATTRIBUTE_SQL.format(
    attr="dealer_group", rows=_LATEST_DEV_SQL, lcp=_rate_sql("p75_lcp <= 2500"), inp=_rate_sql("p75_inp <= 200"),
    cls=_rate_sql("p75_cls <= 0.1"), cwv=_rate_sql(_CWV_SQL),
)

PASS_RATES_BY_REGION_SQL = _BY_ATTRIBUTE_SQL.format(
    attr="region", rows=_LATEST_DEV_SQL, lcp=_rate_sql("p75_lcp <= 2500"), inp=_rate_sql("p75_inp <= 200"),
    cls=_rate_sql("p75_cls <= 0.1"), cwv=_rate_sql(_CWV_SQL),
)

COVERAGE_SUMMARY_SQL = """
SELECT (SELECT CAST(count(DISTINCT origin) AS BIGINT) FROM cwv_monthly
        WHERE yyyymm = (SELECT max(yyyymm) FROM cwv_monthly)) AS origins_with_data,
  (SELECT CAST(count(*) FILTER (WHERE is_active) AS BIGINT) FROM origins) AS total_origins
"""


def _rating_sql(x: str, good: float, poor: float) -> str:
    return (f"CASE WHEN p75_{x} IS NULL THEN NULL WHEN p75_{x} <= {good} THEN 'good' "
            f"WHEN p75_{x} > {poor} THEN 'poor' ELSE 'needs_improvement' END AS {x}_rating")


CLASSIFY_VITALS_SQL = f"""
SELECT yyyymm, origin, device, {_rating_sql("lcp", 2500, 4000)}, {_rating_sql("inp", 200, 500)},
  {_rating_sql("cls", 0.1, 0.25)}, {_rating_sql("fcp", 1800, 3000)}, {_rating_sql("ttfb", 800, 1800)},
  CASE WHEN coalesce({_CWV_SQL}, false) THEN 'PASS' ELSE 'FAIL' END AS cwv_status
FROM cwv_monthly
"""


def _shares_sql(x: str, good: str, mid: str, poor: str) -> str:
    total = f"({good} + {mid} + {poor})"
    return (
        f"SELECT '{x}' AS metric, "
        f"{_r_sql(f'avg({good} / NULLIF({total}, 0)) * 100', 1)} AS good, "
        f"{_r_sql(f'avg({mid} / NULLIF({total}, 0)) * 100', 1)} AS needs_improvement, "
        f"{_r_sql(f'avg({poor} / NULLIF({total}, 0)) * 100', 1)} AS poor "
        f"FROM l WHERE {good} IS NOT NULL"
    )


FLEET_DISTRIBUTION_SQL = f"""
WITH l AS ({_LATEST_DEV_SQL})
{_shares_sql("lcp", "fast_lcp", "avg_lcp", "slow_lcp")}
UNION ALL {_shares_sql("inp", "fast_inp", "avg_inp", "slow_inp")}
UNION ALL {_shares_sql("cls", "small_cls", "medium_cls", "large_cls")}
"""


def _worst_sql(x: str, places: int) -> str:
    return f"""
  SELECT '{x}' AS metric, CAST(row_number() OVER (ORDER BY {_r_sql(f"p75_{x}", places)} DESC, origin, device, dealer_name NULLS LAST) AS BIGINT) AS position,
    origin, dealer_name, oem_brand, state, device,
    {_r_sql("p75_lcp", 0)} AS p75_lcp, {_r_sql("p75_inp", 0)} AS p75_inp, {_r_sql("p75_cls", 2)} AS p75_cls,
    CASE WHEN coalesce({_CWV_SQL}, false) THEN 'PASS' ELSE 'FAIL' END AS cwv_status
  FROM l WHERE p75_{x} IS NOT NULL"""


WORST_SITES_SQL = f"""
WITH l AS ({_LATEST_DEV_SQL}),
ranked AS ({_worst_sql("lcp", 0)} UNION ALL {_worst_sql("inp", 0)} UNION ALL {_worst_sql("cls", 2)})
SELECT * FROM ranked WHERE position <= 25
"""

SITE_PASS_FAIL_BY_BRAND_SQL = """
WITH rows AS (
  SELECT * FROM cwv_monthly WHERE yyyymm = (SELECT max(yyyymm) FROM cwv_monthly) AND device IN ('phone', 'desktop', 'tablet')
    AND p75_lcp IS NOT NULL AND p75_inp IS NOT NULL AND p75_cls IS NOT NULL),
sites AS (
  SELECT origin, round(CAST(avg(p75_lcp) AS DECIMAL(38,9)), 9) <= 2500 AND round(CAST(avg(p75_inp) AS DECIMAL(38,9)), 9) <= 200
    AND round(CAST(avg(p75_cls) AS DECIMAL(38,9)), 9) <= 0.1 AS pass
  FROM rows GROUP BY origin),
brands AS (SELECT DISTINCT origin, trim(unnest(string_split(oem_brand, ',')), ' ') AS brand FROM rows WHERE oem_brand <> '')
SELECT brand, count(*) FILTER (WHERE pass) AS pass, count(*) FILTER (WHERE NOT pass) AS fail
FROM brands JOIN sites USING (origin) GROUP BY brand
"""

DASHBOARD_ROLLUP_SQL = f"""
WITH brands AS (
  SELECT *, CAST(NULL AS VARCHAR) AS brand FROM cwv_monthly
  UNION ALL SELECT *, trim(unnest(string_split(oem_brand, ',')), ' ') FROM cwv_monthly WHERE oem_brand <> '')
SELECT yyyymm, device, brand, count(*) AS rows,
  count(*) FILTER (WHERE p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1) AS cwv_good,
  {", ".join(f"count(*) FILTER (WHERE {m.p75} <= {m.good}) AS {m.name}_good, count({m.p75}) AS {m.name}_n, sum({m.p75}) AS {m.name}_sum" for m in ALL)}
FROM brands GROUP BY yyyymm, device, brand
"""

_SIDES = (("fleet", "fleet"), ("public", "NOT fleet"))
_CWV_GOOD = "p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1"
_GOODS = (("lcp", "p75_lcp <= 2500"), ("inp", "p75_inp <= 200"), ("cls", "p75_cls <= 0.1"), ("cwv", _CWV_GOOD))
FLEET_VS_PUBLIC_SQL = f"""
WITH rows AS (SELECT *, origin IN (SELECT origin FROM origins WHERE is_active) AS fleet FROM device_summary)
SELECT yyyymm, device, rank, {", ".join(f"count(*) FILTER (WHERE {test}) AS {side}_rows" for side, test in _SIDES)},
  {", ".join(
      f"CAST(round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE {test} AND {good}) / NULLIF(count(*) FILTER (WHERE {test}), 0) AS DECIMAL(38,9)), 1) AS DOUBLE)"
      f" AS {side}_{name}_good_pct" for side, test in _SIDES for name, good in _GOODS)}
FROM rows GROUP BY yyyymm, device, rank
"""
