"""Extraction: pick months, join a source month to the registry, plan loads.

The source is a public per-device table with every origin on the web; the fleet is a few
thousand of them. A month's extraction is therefore a pruned scan of one source month
joined to the small active registry, which is broadcast once its size is checked.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions import exprs
from fleetvitals.functions.joins import broadcast_if_small
from fleetvitals.functions.metrics import FACT_ORDER
from fleetvitals.sources.schemas import FACT_COLUMNS, REGISTRY_ATTRIBUTES

MonthArg = int | Column | None


def latest_month_col(df: DataFrame) -> Column:
    """Largest yyyymm of ``df`` as a scalar subquery column; NULL for an empty table."""
    return df.select(F.max("yyyymm").cast("bigint")).scalar()


def first_month_col(df: DataFrame) -> Column:
    return df.select(F.min("yyyymm").cast("bigint")).scalar()


def month_value(month: MonthArg, default: Column) -> Column:
    if month is None:
        return default
    if isinstance(month, Column):
        return month
    return F.lit(exprs.check_month(month)).cast("bigint")


def latest_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest month of each named table: ``table_name, latest`` (NULL when empty)."""
    parts = [
        df.agg(F.max("yyyymm").cast("bigint").alias("latest")).select(
            F.lit(name).alias("table_name"), "latest"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def month_counts(fact: DataFrame) -> DataFrame:
    """Stored rows per month, ``yyyymm, cnt``; months without rows are absent."""
    return fact.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("cnt"))


def month_span_frame(fact_or_any: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row per calendar month from start to end inclusive (none if start > end)."""
    spark = fact_or_any.sparkSession
    return (
        spark.range(1)
        .select(F.explode(exprs.month_dates(start, end)).alias("d"))
        .select(exprs.date_to_yyyymm("d").alias("yyyymm"))
    )


def month_row_count(fact: DataFrame, start: MonthArg = None, end: MonthArg = None) -> DataFrame:
    """Rows stored for every calendar month of a range, 0 when none: ``yyyymm, cnt``.

    Defaults to the fact table's first and last months. This is the guard that decides
    whether a load inserts, skips or replaces a month.
    """
    s = month_value(start, first_month_col(fact))
    e = month_value(end, latest_month_col(fact))
    months = month_span_frame(fact, s, e)
    counts = month_counts(fact.where(F.col("yyyymm").between(s, e)))
    # Both sides have one row per month, so their size is bounded by the range.
    return (
        months.join(F.broadcast(counts), "yyyymm", "left")
        .select("yyyymm", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))
    )


def active_registry(registry: DataFrame) -> DataFrame:
    """Registry rows whose is_active is true (NULL is not), with the snapshot attributes."""
    return registry.where(F.col("is_active")).select("origin", *REGISTRY_ATTRIBUTES)


def fact_projection(now: datetime | Column | None) -> list[Column]:
    """Select list turning a joined source+registry row into a fact row, in fact order."""
    stamp = now if isinstance(now, Column) else (F.current_timestamp() if now is None else F.lit(now))
    out = []
    for name in FACT_COLUMNS:
        if name.startswith("nav_"):
            out.append(F.col("navigation_types_" + name[4:]).alias(name))
        elif name == "extracted_at":
            out.append(stamp.cast("timestamp").alias(name))
        else:
            out.append(F.col(name))
    return out


def extract_rows(source: DataFrame, registry: DataFrame, now: datetime | Column | None) -> DataFrame:
    """Join source rows to the active registry on exact origin text; one fact row per pair.

    Repeated source rows or registry origins repeat rows, and NULL devices are kept. The
    six attributes are the registry's, snapshotted into the fact row.
    """
    active = broadcast_if_small(active_registry(registry))
    return source.join(active, "origin", "inner").select(*fact_projection(now))


def extract_month(source: DataFrame, registry: DataFrame, month: MonthArg = None,
                  now: datetime | Column | None = None) -> DataFrame:
    """Fact rows of one source month (default: the source's newest month)."""
    m = month_value(month, latest_month_col(source))
    return extract_rows(source.where(F.col("yyyymm") == m), registry, now)


def extraction_summary(fact: DataFrame, month: MonthArg = None) -> DataFrame:
    """Per device of a loaded month (NULL its own group): row count and mean p75s."""
    m = month_value(month, latest_month_col(fact))
    order = ("lcp", "inp", "cls", "fcp", "ttfb")
    by_name = {x.name: x for x in FACT_ORDER}
    return (
        fact.where(F.col("yyyymm") == m)
        .groupBy("device")
        .agg(
            F.count(F.lit(1)).alias("origins"),
            *[
                exprs.round_half_up(F.avg(by_name[n].p75), 2 if n == "cls" else 0).alias(f"avg_p75_{n}")
                for n in order
            ],
        )
    )


def backfill_plan(fact: DataFrame, source: DataFrame | None = None, start: MonthArg = 202301,
                  end: MonthArg = None, force: bool = False) -> DataFrame:
    """Every month of a range with its stored rows and planned action.

    ``action`` is 'load' for a month without rows, else 'replace' when forced, else
    'skip'. ``end`` defaults to the source's newest month.
    """
    s = month_value(start, first_month_col(fact))
    e = month_value(end, latest_month_col(source if source is not None else fact))
    counts = month_row_count(fact, s, e).withColumnRenamed("cnt", "existing_rows")
    action = (
        F.when(F.col("existing_rows") == 0, F.lit("load"))
        .when(F.lit(bool(force)), F.lit("replace"))
        .otherwise(F.lit("skip"))
    )
    return counts.select("yyyymm", "existing_rows", action.alias("action"))


def missing_months(fact: DataFrame) -> DataFrame:
    """Calendar months without rows between the first and last loaded months."""
    span = month_span_frame(fact, first_month_col(fact), latest_month_col(fact))
    present = fact.select("yyyymm").distinct()
    return span.join(present, "yyyymm", "left_anti")


def pending_months(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Source months not loaded into the fact table, with their source row counts."""
    fact_max = latest_month_col(fact)
    loaded = fact.select("yyyymm").distinct()
    return (
        month_counts(source)
        .join(loaded, "yyyymm", "left_anti")
        .select(
            "yyyymm",
            F.col("cnt").alias("source_rows"),
            F.coalesce(F.col("yyyymm") > fact_max, F.lit(True)).alias("newer_than_fact"),
        )
    )


def source_match_rate(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Per source month: rows, active sites, and active sites the month holds.

    One pass over the source: it is left-joined to the distinct active origins, so the
    month's row count and its matched sites come from the same aggregate.
    """
    active = registry.where(F.col("is_active")).select("origin").distinct()
    active_n = active.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    flagged = active.select("origin", F.lit(True).alias("_active"))
    joined = source.select("yyyymm", "origin").join(broadcast_if_small(flagged), "origin", "left")
    return (
        joined.groupBy("yyyymm")
        .agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.count_distinct(F.when(F.col("_active"), F.col("origin"))).alias("matched_sites"),
        )
        .select(
            "yyyymm",
            "source_rows",
            active_n.alias("active_sites"),
            "matched_sites",
            exprs.round_half_up(exprs.pct(F.col("matched_sites"), active_n), 1).alias("match_pct"),
        )
    )


def republished_months(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month that both tables hold: ``yyyymm, sites, changed_sites, rows_before``.

    A site of the fact table has changed when its set of measures, one per distinct row of device, rank and all
    doubles, is not the source's. NULLs are equal and repeats and order don't matter. Registry attributes take no part, and
    the source is first narrowed to the fleet's own sites.
    """
    held = fact.select("yyyymm", "origin").distinct()
    months = source.select("yyyymm").distinct().join(F.broadcast(fact.select("yyyymm").distinct()), "yyyymm")
    measures = [name for name in FACT_COLUMNS if name not in ("date", "extracted_at", *REGISTRY_ATTRIBUTES)]
    renamed = source.withColumnsRenamed({"navigation_types_" + name[4:]: name for name in measures if name.startswith("nav_")})
    published = renamed.join(broadcast_if_small(held), ["yyyymm", "origin"], "left_semi").select(*measures, F.lit(1).alias("side"))
    loaded = fact.join(F.broadcast(months), "yyyymm", "left_semi").select(*measures, F.lit(2).alias("side"))
    sets = loaded.union(published).groupBy(*measures).agg(F.bit_or("side").alias("sides"), F.count_if(F.col("side") == 2).alias("n"))
    sites = sets.groupBy("yyyymm", "origin").agg(F.max(F.col("sides") != 3).alias("changed"), F.sum("n").alias("n"))
    return sites.groupBy("yyyymm").agg(
        F.count("*").alias("sites"), F.count_if("changed").alias("changed_sites"), F.sum("n").alias("rows_before")
    )


def approx_origins_by_month(source: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate distinct-origin count per source month.

    HyperLogLog++ keeps a fixed-size sketch per month, so the distinct count needs no
    shuffle of origins; ``rsd`` 0.01 keeps the estimate well within 5%.
    """
    return source.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("origin", rsd).cast("bigint").alias("origins_approx"),
    )


# DuckDB statements of what the jobs over a warehouse folder return.

def _month_series_sql(start: str, end: str) -> str:
    """SQL rows ``yyyymm`` for every month from start to end (yyyymm expressions)."""
    return (
        "SELECT CAST(year(d) * 100 + month(d) AS BIGINT) AS yyyymm FROM generate_series("
        f"make_date(CAST(({start}) // 100 AS BIGINT), CAST(({start}) % 100 AS BIGINT), 1), "
        f"make_date(CAST(({end}) // 100 AS BIGINT), CAST(({end}) % 100 AS BIGINT), 1), INTERVAL 1 MONTH) AS t(d)"
    )


LATEST_MONTH_SQL = """
SELECT 'device_summary' AS table_name, CAST(max(yyyymm) AS BIGINT) AS latest FROM device_summary
UNION ALL
SELECT 'cwv_monthly', CAST(max(yyyymm) AS BIGINT) FROM cwv_monthly
"""

MONTH_ROW_COUNT_SQL = f"""
WITH months AS ({_month_series_sql("(SELECT min(yyyymm) FROM cwv_monthly)", "(SELECT max(yyyymm) FROM device_summary)")})
SELECT m.yyyymm, CAST(count(f.yyyymm) AS BIGINT) AS cnt
FROM months m LEFT JOIN cwv_monthly f ON f.yyyymm = m.yyyymm
GROUP BY m.yyyymm
"""

EXTRACTION_SUMMARY_SQL = """
SELECT device, CAST(count(*) AS BIGINT) AS origins,
  CAST(round(CAST(avg(p75_lcp) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_p75_lcp,
  CAST(round(CAST(avg(p75_inp) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_p75_inp,
  CAST(round(CAST(avg(p75_cls) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_p75_cls,
  CAST(round(CAST(avg(p75_fcp) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_p75_fcp,
  CAST(round(CAST(avg(p75_ttfb) AS DECIMAL(38,9)), 0) AS DOUBLE) AS avg_p75_ttfb
FROM cwv_monthly WHERE yyyymm = (SELECT max(yyyymm) FROM cwv_monthly)
GROUP BY device
"""

BACKFILL_PLAN_SQL = f"""
WITH months AS ({_month_series_sql("202301", "(SELECT max(yyyymm) FROM device_summary)")}),
counts AS (SELECT m.yyyymm, CAST(count(f.yyyymm) AS BIGINT) AS existing_rows
           FROM months m LEFT JOIN cwv_monthly f ON f.yyyymm = m.yyyymm GROUP BY m.yyyymm)
SELECT yyyymm, existing_rows, CASE WHEN existing_rows = 0 THEN 'load' ELSE 'skip' END AS action FROM counts
"""

MISSING_MONTHS_SQL = f"""
WITH months AS ({_month_series_sql("(SELECT min(yyyymm) FROM cwv_monthly)", "(SELECT max(yyyymm) FROM cwv_monthly)")})
SELECT yyyymm FROM months WHERE yyyymm NOT IN (SELECT yyyymm FROM cwv_monthly)
"""

PENDING_MONTHS_SQL = """
SELECT yyyymm, CAST(count(*) AS BIGINT) AS source_rows,
  coalesce(yyyymm > (SELECT max(yyyymm) FROM cwv_monthly), true) AS newer_than_fact
FROM device_summary WHERE yyyymm NOT IN (SELECT yyyymm FROM cwv_monthly)
GROUP BY yyyymm
"""

SOURCE_MATCH_RATE_SQL = """
WITH active AS (SELECT DISTINCT origin FROM origins WHERE is_active),
n AS (SELECT CAST(count(*) AS BIGINT) AS active_sites FROM active),
per AS (
  SELECT s.yyyymm, CAST(count(*) AS BIGINT) AS source_rows,
         CAST(count(DISTINCT a.origin) AS BIGINT) AS matched_sites
  FROM device_summary s LEFT JOIN active a ON a.origin = s.origin
  GROUP BY s.yyyymm)
SELECT per.yyyymm, per.source_rows, n.active_sites, per.matched_sites,
  CAST(round(CAST(CAST(per.matched_sites AS DOUBLE) * 100 / NULLIF(n.active_sites, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS match_pct
FROM per, n
"""
