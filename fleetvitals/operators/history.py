"""Questions that span months: lasting failures, what platform upgrades did, and every month's report lines.

A month is compared with the calendar month before it, never with the last one that happens to be
loaded. Rows of two months pair when they share origin and device. A key may occur many
times in both months, so counts and means over pairs come from per-key tallies, and examples from the few rows of
a key that can lead a list; the pairs themselves are never all built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions import exprs
from fleetvitals.functions.metrics import ALL, CORE, DEVICES, Metric
from fleetvitals.operators.fleet import site_means


def failing_streaks(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Sites that fail Core Web Vitals in the latest month: ``origin, months, since``.

    ``months`` counts how many loaded months in a row, up to the latest, a site has failed, and ``since`` is the first of
    them. A month that the site passes, or has no complete row in, ends its streak; a month that was never loaded does not.
    """
    # One row per loaded month, numbered from the newest.
    age = F.row_number().over(Window.orderBy(F.desc("yyyymm")))
    months = fact.select("yyyymm").distinct().withColumn("age", age)
    failed = site_means(fact.where(exprs.on_devices(devices)), ["yyyymm", "origin"]).where(~F.col("_pass"))
    # Within a site's unbroken run from the latest month, the months' numbers are 1, 2, 3 and so on.
    nth = F.row_number().over(Window.partitionBy("origin").orderBy("age"))
    run = failed.join(F.broadcast(months), "yyyymm").withColumn("nth", nth).where("age = nth")
    return run.groupBy("origin").agg(F.count("*").alias("months"), F.min("yyyymm").alias("since"))


def version_upgrade_effect(fact: DataFrame) -> DataFrame:
    """Mean change of the core vitals from a month to the next, per platform version before and after.

    ``from_version, to_version, pairs, lcp_change, inp_change, cls_change`` over every pair of rows of
    one origin and device in neighbouring months. Rows with equal versions show what happens without an upgrade.
    """
    tallies = [F.count("*").alias("n")]
    for m in CORE:
        tallies += [F.count(m.p75).alias(f"{m.name}_n"), F.sum(m.p75).alias(f"{m.name}_sum")]
    sites = fact.where("device is not null").groupBy("yyyymm", "origin", "device", "platform_version").agg(*tallies)
    key = ["yyyymm", "origin", "device"]
    before = sites.withColumn("yyyymm", exprs.add_months_yyyymm("yyyymm", 1)).withColumnsRenamed({c: f"from_{c}" for c in sites.columns if c not in key})
    pairs = before.join(sites, key)
    sums = [F.sum(F.col("from_n") * F.col("n")).alias("pairs")]
    changes = []
    for m in CORE:
        n, total, from_n, from_total = (F.col(c) for c in (f"{m.name}_n", f"{m.name}_sum", f"from_{m.name}_n", f"from_{m.name}_sum"))
        # Each later value meets every earlier one, and the other way round.
        sums += [F.sum(n * from_n).alias(f"{m.name}_pairs"), F.sum(total * from_n - from_total * n).alias(f"{m.name}_total")]
        mean = F.try_divide(f"{m.name}_total", f"{m.name}_pairs")
        changes.append(exprs.round_half_up(mean, 3 if m.name == "cls" else 0).alias(f"{m.name}_change"))
    versions = [F.col("from_platform_version").alias("from_version"), F.col("platform_version").alias("to_version")]
    return pairs.groupBy(*versions).agg(*sums).select("from_version", "to_version", "pairs", *changes)


# The monthly report's lines ------------------------------------------------------------

EXAMPLES, INCREASES, WORST = 3, 5, 5


def _places(m: Metric) -> int:
    return 3 if m.name == "cls" else 0


def _decimal(value: Column, places: int) -> Column:
    return F.round(value.cast("decimal(38,9)"), places).cast(f"decimal(38,{places})")


def _line(*parts: str | Column) -> Column:
    texts = [F.lit(part) if isinstance(part, str) else F.coalesce(part.cast("string"), F.lit("N/A")) for part in parts]
    return F.concat_ws(" | ", *texts)


def _lines(rows: DataFrame, sections: dict[str, list[Column]]) -> DataFrame:
    """``yyyymm, section, place, line``; places only order a section's lines and leave room for others between them."""
    parts = [
        F.struct(F.lit(section).alias("section"), F.lit(100 * n).cast("bigint").alias("place"), line.alias("line"))
        for section, lines in sections.items() for n, line in enumerate(lines)
    ]
    return rows.select("yyyymm", F.inline(F.array(*parts)))


def _with_month_before(rows: DataFrame, *key: str) -> DataFrame:
    """``rows``, one per month and ``key``, with the row of the calendar month before in ``was``; NULL if there is none."""
    last = F.lag(F.struct(*[c for c in rows.columns if c not in key])).over(Window.partitionBy(*key).orderBy("yyyymm"))
    follows = exprs.add_months_yyyymm(F.col("was.yyyymm"), 1) == F.col("yyyymm")
    return rows.withColumn("was", last).withColumn("was", F.when(follows, F.col("was")))


def _summary_lines(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Coverage, health and targets, from one aggregate row per month."""
    goods = {"cwv": exprs.cwv_pass(CORE)} | {m.name: exprs.is_good(m) for m in ALL} | {f"{m.name}_target": exprs.meets_target(m) for m in CORE}
    figures = {name: _decimal(exprs.rate(good), 1) for name, good in goods.items()}
    figures |= {f"{m.name}_mean": _decimal(F.avg(m.p75), _places(m)) for m in ALL}
    monthly = fact.groupBy("yyyymm").agg(F.count_distinct("origin").alias("sites"), *[f.alias(name) for name, f in figures.items()])
    active = registry.where("is_active").agg(F.count_distinct("origin")).scalar()
    rows = _with_month_before(monthly).withColumn("active", active)

    def with_change(name: str) -> tuple[Column, Column]:
        return F.col(name), F.col(name) - F.col(f"was.{name}")

    share = _decimal(exprs.pct(F.col("sites"), F.col("active")), 1)
    return _lines(rows, {
        "header": [F.col("yyyymm").cast("string")],
        "coverage": [_line(F.col("sites"), F.col("active"), share)],
        "health": [_line("cwv", *with_change("cwv"))] + [_line(m.name, *with_change(m.name), *with_change(f"{m.name}_mean")) for m in ALL],
        "targets": [_line(m.name, *with_change(f"{m.name}_target")) for m in CORE],
    })


def _site_months(fact: DataFrame) -> DataFrame:
    """One row per month, origin and device, with the month before in ``was``.

    Each core vital is a struct of its ``good`` and ``poor`` rows and its ``low`` and ``high`` value. Missing devices pair with nothing.
    """
    vitals = [
        F.struct(
            F.count_if(exprs.is_good(m)).alias("good"), F.count_if(exprs.is_poor(m)).alias("poor"),
            F.min(m.p75).alias("low"), F.max(m.p75).alias("high"),
        ).alias(m.name)
        for m in CORE
    ]
    sites = _with_month_before(fact.groupBy("yyyymm", "origin", "device").agg(*vitals), "origin", "device")
    return sites.withColumn("was", F.when(F.col("device").isNotNull(), F.col("was")))


def _move_counts(sites: DataFrame) -> DataFrame:
    """How many pairs went from good to poor and back, per month and core vital."""
    def pairs(m: Metric, then: str, now: str) -> Column:
        return F.coalesce(F.sum(F.col(f"was.{m.name}.{then}") * F.col(f"{m.name}.{now}")), F.lit(0))

    moves = {"regressions": ("good", "poor"), "improvements": ("poor", "good")}
    counts = sites.groupBy("yyyymm").agg(*[pairs(m, *move).alias(f"{m.name}_{section}") for section, move in moves.items() for m in CORE])
    compared = F.col("was").isNotNull()
    return _lines(_with_month_before(counts), {
        section: [_line(m.name, F.when(compared, F.col(f"{m.name}_{section}"))) for m in CORE] for section in moves
    })


def _per_metric(columns: list[Column]) -> Column:
    """The column of the row's vital; ``metric`` numbers the vitals."""
    return F.coalesce(*[F.when(F.col("metric") == n, column) for n, column in enumerate(columns)])


def _rounded(value: Column) -> Column:
    return _per_metric([_decimal(value, _places(m)).cast("decimal(38,3)") for m in CORE])


def _metric_text(value: Column) -> Column:
    return _per_metric([_decimal(value, _places(m)).cast("string") for m in CORE])


def _leading(pairs: DataFrame) -> DataFrame:
    """The rows of ``yyyymm, section, metric, origin, device, then, now`` that lead their month's lists, with ``nth`` and ``line``."""
    section, then, now = F.col("section"), F.col("then"), F.col("now")
    good, poor = _per_metric([F.lit(m.good) for m in CORE]), _per_metric([F.lit(m.poor) for m in CORE])
    change = _rounded(now) - _rounded(then)
    listed = (
        F.when(section == "regressions", (then <= good) & (now > poor))
        .when(section == "improvements", (then > poor) & (now <= good))
        .when(section == "increases", change > 0)
        .otherwise(now.isNotNull())
    )
    by = F.when(section == "worst", now).when(section == "improvements", -change.cast("double")).otherwise(change.cast("double"))
    site = [F.col("origin"), F.col("device")]
    line = F.when(section == "worst", _line(_per_metric([F.lit(m.name) for m in CORE]), *site, _metric_text(now)))
    rows = pairs.where(listed).withColumns({"by": by, "line": line.otherwise(_line(*site, _metric_text(then), _metric_text(now)))})
    nth = F.row_number().over(Window.partitionBy("yyyymm", "section", "metric").orderBy(F.desc("by"), "line"))
    rows = rows.withColumn("nth", nth).where(F.col("nth") <= max(EXAMPLES, INCREASES, WORST))
    most = F.when(section.isin("regressions", "improvements"), EXAMPLES).when(section == "increases", INCREASES).otherwise(WORST)
    return rows.where(F.col("nth") <= most)


def _listed_lines(fact: DataFrame, sites: DataFrame, wanted: Column) -> DataFrame:
    """The largest moves and rises and the worst rows of every month.

    A list's rows belong to the sites whose own extremes lead it. So these few sites are found first, and only their
    rows are looked up and paired.
    """
    def extremes(section: str, n: int, then: str | None, now: str) -> Column:
        name = CORE[n].name
        was = F.col(f"was.{name}.{then}") if then else F.lit(None).cast("double")
        return F.struct(F.lit(section).alias("section"), F.lit(n).alias("metric"), was.alias("then"), F.col(f"{name}.{now}").alias("now"))

    every = range(len(CORE))
    lists = [extremes("regressions", n, "low", "high") for n in every] + [extremes("improvements", n, "high", "low") for n in every]
    lists += [extremes("increases", 0, "low", "high")] + [extremes("worst", n, None, "high") for n in every]
    first = _leading(sites.where(wanted).select("yyyymm", "origin", "device", F.inline(F.array(*lists))))

    key = ["yyyymm", "section", "metric", "origin", "device"]
    months = F.array(F.struct(F.lit(True).alias("is_now"), F.col("yyyymm").alias("month")),
                     F.struct(F.lit(False).alias("is_now"), exprs.add_months_yyyymm("yyyymm", -1).alias("month")))
    sought = first.select(*key, F.inline(months)).where("is_now or section <> 'worst'")
    held = fact.select(F.col("yyyymm").alias("month"), F.col("origin").alias("site"), F.col("device").alias("on"), *[m.p75 for m in CORE])
    same = (held["month"] == sought["month"]) & (held["site"] == sought["origin"]) & held["on"].eqNullSafe(sought["device"])
    values = held.join(F.broadcast(sought), same).select(*key, "is_now", _per_metric([F.col(m.p75) for m in CORE]).alias("value"))
    # Of a site's many rows only the outermost can be listed: any other pair has too many in front of it.
    highest_first = F.col("is_now") == (F.col("section") != "improvements")
    nth = F.row_number().over(Window.partitionBy(*key, "is_now").orderBy(F.when(highest_first, -F.col("value")).otherwise(F.col("value"))))
    outermost = values.where("value is not null").withColumn("nth", nth).where(F.col("nth") <= max(EXAMPLES, INCREASES, WORST))
    both = outermost.groupBy(*key).agg(
        F.collect_list(F.when(F.col("is_now"), F.col("value"))).alias("now"), F.collect_list(F.when(~F.col("is_now"), F.col("value"))).alias("then")
    )
    pairs = both.withColumn("now", F.explode("now")).withColumn("then", F.explode_outer("then"))
    return _leading(pairs).select("yyyymm", "section", (F.col("metric") * 100 + F.col("nth")).cast("bigint").alias("place"), "line")


def report_lines(fact: DataFrame, registry: DataFrame, months: Sequence[int] | None = None) -> DataFrame:
    """Report lines of every loaded month, or of ``months``: ``yyyymm, section, position, line``.

    Sections: header, coverage, health, targets, regressions, improvements, increases and worst. Parts of a
    line are joined by `` | ``; shares have one decimal, CLS three and other values none; a missing value is N/A. All months
    are worked out in the same few passes over the fact table.
    """
    wanted = F.lit(True)
    if months is not None:
        wanted = F.col("yyyymm").isin(list(months))
        fact = fact.where(F.col("yyyymm").isin([*months, *map(exprs.prev_month, months)]))
    sites = _site_months(fact)
    lines = _summary_lines(fact, registry).union(_move_counts(sites)).where(wanted).union(_listed_lines(fact, sites, wanted))
    position = F.row_number().over(Window.partitionBy("yyyymm", "section").orderBy("place"))
    return lines.select("yyyymm", "section", position.cast("bigint").alias("position"), "line")


# DuckDB statements of what the jobs over a warehouse folder return.

FAILING_STREAKS_SQL = """
WITH months AS (SELECT yyyymm, row_number() OVER (ORDER BY yyyymm DESC) AS age FROM (SELECT DISTINCT yyyymm FROM cwv_monthly)),
means AS (
  SELECT yyyymm, origin, round(CAST(avg(p75_lcp) AS DECIMAL(38,9)), 9) AS lcp, round(CAST(avg(p75_inp) AS DECIMAL(38,9)), 9) AS inp,
    round(CAST(avg(p75_cls) AS DECIMAL(38,9)), 9) AS cls
  FROM cwv_monthly
  WHERE device IN ('phone', 'desktop', 'tablet') AND p75_lcp IS NOT NULL AND p75_inp IS NOT NULL AND p75_cls IS NOT NULL
  GROUP BY yyyymm, origin),
failed AS (SELECT origin, yyyymm, age FROM means JOIN months USING (yyyymm) WHERE NOT (lcp <= 2500 AND inp <= 200 AND cls <= 0.1)),
ends AS (
  SELECT s.origin, min(m.age) AS age FROM (SELECT DISTINCT origin FROM failed) s CROSS JOIN months m
  WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.origin = s.origin AND f.age = m.age) GROUP BY s.origin)
SELECT f.origin, count(*) AS months, min(f.yyyymm) AS since
FROM failed f LEFT JOIN ends e USING (origin) WHERE f.age < coalesce(e.age, 1000000) GROUP BY f.origin
"""

VERSION_UPGRADE_EFFECT_SQL = """
SELECT a.platform_version AS from_version, b.platform_version AS to_version, count(*) AS pairs,
  CAST(round(CAST(avg(b.p75_lcp - a.p75_lcp) AS DECIMAL(38,9)), 0) AS DOUBLE) AS lcp_change,
  CAST(round(CAST(avg(b.p75_inp - a.p75_inp) AS DECIMAL(38,9)), 0) AS DOUBLE) AS inp_change,
  CAST(round(CAST(avg(b.p75_cls - a.p75_cls) AS DECIMAL(38,9)), 3) AS DOUBLE) AS cls_change
FROM cwv_monthly a JOIN cwv_monthly b ON a.origin = b.origin AND a.device = b.device
  AND b.yyyymm = CASE WHEN a.yyyymm % 100 = 12 THEN a.yyyymm + 89 ELSE a.yyyymm + 1 END
GROUP BY a.platform_version, b.platform_version
"""
