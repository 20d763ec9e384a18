"""Data-quality checks of the registry and the fact table, run after each load.

Each check is one aggregate over a table, so it costs one pass and returns a few rows.
``validation_report`` runs them all, catching a check that raises, and gives a verdict.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetvitals.functions import exprs
from fleetvitals.functions.joins import broadcast_if_small, deal_rows
from fleetvitals.functions.metrics import FACT_ORDER
from fleetvitals.operators.extract import latest_month_col
from fleetvitals.sources.schemas import FACT_COLUMNS

log = logging.getLogger(__name__)

RATIO_LOW, RATIO_HIGH = 0.90, 1.10
# Repeated keys are broadcast up to this number: a digest takes a few dozen bytes there.
MOST_REPEATED_KEYS = 1_000_000
_BUT_STAMP = [name for name in FACT_COLUMNS if name != "extracted_at"]


def check_registry(registry: DataFrame) -> DataFrame:
    """Registry rows and active rows; passes when the registry has any row."""
    return registry.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active"),
    ).select("total", "active", F.when(F.col("total") > 0, "PASS").otherwise("FAIL").alias("status"))


def check_months(fact: DataFrame) -> DataFrame:
    """Rows and distinct origins per loaded month; an empty result is the only failure."""
    return fact.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("origin").alias("origins")
    )


def check_nulls(fact: DataFrame) -> DataFrame:
    """NULL origins, devices and months; NULL origins or months fail, devices only report."""
    return fact.agg(
        F.count_if(F.col("origin").isNull()).alias("null_origins"),
        F.count_if(F.col("device").isNull()).alias("null_devices"),
        F.count_if(F.col("yyyymm").isNull()).alias("null_months"),
    ).select(
        "*",
        F.when((F.col("null_origins") == 0) & (F.col("null_months") == 0), "PASS")
        .otherwise("FAIL")
        .alias("status"),
    )


def check_distributions(fact: DataFrame) -> DataFrame:
    """Mean of (bucket sum / device density) per metric, expected near 1.

    Buckets are pre-multiplied by the device's traffic share, so the three of a metric
    should sum to that share. One filter serves all five metrics: rows with a good LCP
    bucket and a device. A metric with no usable ratio warns instead of failing.
    """
    density = exprs.device_density()
    rows = fact.where(F.col("fast_lcp").isNotNull() & F.col("device").isNotNull())
    agg = rows.agg(*[F.avg(F.try_divide(exprs.bucket_sum(m), density)).alias(m.name) for m in FACT_ORDER])
    long = agg.select(
        F.inline(F.array(*[F.struct(F.lit(m.name).alias("metric"), F.col(m.name).alias("ratio")) for m in FACT_ORDER]))
    )
    status = (
        F.when(F.col("ratio").isNull(), "WARN")
        .when(F.col("ratio").between(RATIO_LOW, RATIO_HIGH), "PASS")
        .otherwise("FAIL")
    )
    return long.select("metric", "ratio", status.alias("status"))


def check_coverage(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct origins of the latest month against active registry rows, in percent.

    Informational. It can exceed 100: sites deactivated since their load still count.
    """
    spark = fact.sparkSession
    latest = latest_month_col(fact)
    with_data = fact.where(F.col("yyyymm") == latest).agg(F.count_distinct("origin")).scalar()
    total = registry.agg(F.count_if(F.coalesce(F.col("is_active"), F.lit(False)))).scalar()
    return spark.range(1).select(
        total.alias("total_origins"),
        with_data.alias("origins_with_data"),
        exprs.round_half_up(exprs.pct(with_data, total), 1).alias("coverage_pct"),
    )


def duplicate_fact_keys(fact: DataFrame) -> DataFrame:
    """Origin-device-month keys held by two or more fact rows.

    ``distinct_rows`` counts rows that differ in any column (NULLs equal): rows of the
    repeated keys are grouped on all columns, so a repeated load shows as
    n > distinct_rows, while an origin registered twice shows as two dealer names.
    """
    key = ["yyyymm", "origin", "device"]
    # Repeated keys are rare: digests of the key columns find them, so that only their rows move as a whole. A digest
    # that two keys share brings in rows that the last filter drops.
    digested = fact.withColumn("_key", F.xxhash64(*key))
    repeated = digested.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_key")
    rows = digested.join(broadcast_if_small(repeated, MOST_REPEATED_KEYS), "_key", "left_semi")
    per_row = rows.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*key)
        .agg(
            F.sum("_copies").cast("bigint").alias("n"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.array_sort(F.collect_set("dealer_name")).alias("dealer_names"),
        )
        .where(F.col("n") >= 2)
    )


def _rows_by_file(fact: DataFrame, *more: str) -> DataFrame:
    """Rows of each month, and of ``more`` columns, in each data file. ``fact`` must be read from files."""
    return fact.select("yyyymm", *more, F.col("_metadata.file_path").alias("file"))


def fact_layout_check(fact: DataFrame) -> DataFrame:
    """Per month: its rows, the data files that hold them, and the fewest, mean and most rows in one file.

    Many files of few rows are what appends leave behind; they slow every read until the files are clustered.
    Only the files' row counts are read, no column but the month.
    """
    files = _rows_by_file(fact).groupBy("yyyymm", "file").agg(F.count("*").alias("n"))
    return files.groupBy("yyyymm").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("files"),
        F.min("n").alias("min_file_rows"),
        F.avg("n").alias("avg_file_rows"),
        F.max("n").alias("max_file_rows"),
    )


def scattered_months(fact: DataFrame) -> DataFrame:
    """``yyyymm`` of months with files whose stretches of origins overlap, so that one site may lie in several."""
    files = _rows_by_file(fact, "origin").groupBy("yyyymm", "file").agg(F.min("origin").alias("low"), F.max("origin").alias("high"))
    before = Window.partitionBy("yyyymm").orderBy("low", "file").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = files.withColumn("reached", F.max("high").over(before)).where("low <= reached")
    return overlaps.select("yyyymm").distinct()


def origin_files(fact: DataFrame) -> DataFrame:
    """Per month: ``rows, origins, files`` and ``max_files_per_origin``, over how many files one site is spread."""
    spread = _rows_by_file(fact, "origin").groupBy("yyyymm", "origin", "file").agg(F.count("*").alias("n"))
    sites = spread.groupBy("yyyymm", "origin").agg(F.sum("n").alias("n"), F.count("*").alias("files"))
    files = spread.groupBy("yyyymm").agg(F.count_distinct("file").alias("files"))
    totals = sites.groupBy("yyyymm").agg(
        F.sum("n").alias("rows"), F.count("*").alias("origins"), F.max("files").alias("max_files_per_origin")
    )
    return totals.join(files, "yyyymm").select("yyyymm", "rows", "origins", "files", "max_files_per_origin")


def repeated_loads(fact: DataFrame) -> DataFrame:
    """Per month with rows that a retried load wrote again: ``yyyymm, removed``, the number of such rows.

    Rows repeat when they agree in every column but their load stamp. Few do, so digests find the candidates and
    only these are moved as a whole and compared column by column. Rows without a month or an origin don't count.
    """
    digested = _digested(fact.where("yyyymm IS NOT NULL AND origin IS NOT NULL"))
    stamp = F.struct(F.col("extracted_at").isNull(), "extracted_at")
    stamps = deal_rows(digested.select("_digest", "extracted_at"), "_digest").groupBy("_digest")
    several = stamps.agg(F.min(stamp).alias("least"), F.max(stamp).alias("most")).where("least <> most").select("_digest")
    candidates = digested.join(broadcast_if_small(several, MOST_REPEATED_KEYS), "_digest", "left_semi")
    return _ranked(candidates).where("_load > 1").groupBy("yyyymm").agg(F.count("*").alias("removed"))


def with_load_rank(fact: DataFrame) -> DataFrame:
    """``fact`` with ``_load``: 1 for the rows of the first load among those that agree in all but the load stamp.

    Several equal rows of one load share a rank: the source itself repeats rows. A missing stamp counts as latest.
    """
    return _ranked(deal_rows(_digested(fact), "_digest")).drop("_digest")


def _digested(fact: DataFrame) -> DataFrame:
    return fact.withColumn("_digest", F.xxhash64(*_BUT_STAMP))


def _ranked(digested: DataFrame) -> DataFrame:
    # The digest follows from the other columns. With it, rows that are dealt by digest stay where they are.
    same = Window.partitionBy("_digest", *_BUT_STAMP)
    return digested.withColumn("_load", F.dense_rank().over(same.orderBy(F.asc_nulls_last("extracted_at"))))


@dataclass
class ValidationResult:
    """Outcome of all checks: per-check verdicts, detail lines, and the whole verdict."""

    passed: dict[str, bool] = field(default_factory=dict)
    details: dict[str, list[str]] = field(default_factory=dict)

    @property
    def overall(self) -> bool:
        return all(self.passed.values())

    def to_frame(self, spark) -> DataFrame:
        rows = list(self.passed.items()) + [("overall", self.overall)]
        schema = T.StructType([T.StructField("check", T.StringType()), T.StructField("passed", T.BooleanType())])
        return spark.createDataFrame(rows, schema)


class ValidationFailed(RuntimeError):
    """Raised by ``require_valid`` when any check fails."""


def validation_report(fact: DataFrame, registry: DataFrame) -> ValidationResult:
    """Run all five checks; a check that raises counts as failed, the rest still run.

    Each check runs once: its few result rows (at most one per month) are collected,
    logged as detail lines, and the verdict is read from them.
    """
    result = ValidationResult()

    def run(name, frame_fn, verdict_fn):
        try:
            rows = frame_fn().collect()
            result.details[name] = [", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in rows]
            result.passed[name] = bool(verdict_fn(rows))
        except Exception as exc:  # a broken check is a failed check
            result.details[name] = [f"error: {exc.__class__.__name__}: {exc}"]
            result.passed[name] = False
        for line in result.details[name]:
            log.info("check %s: %s", name, line)

    checks = [
        ("registry", lambda: check_registry(registry), lambda rows: rows[0]["status"] == "PASS"),
        ("months", lambda: check_months(fact), lambda rows: len(rows) > 0),
        ("nulls", lambda: check_nulls(fact), lambda rows: rows[0]["status"] == "PASS"),
        ("distributions", lambda: check_distributions(fact), lambda rows: all(r["status"] != "FAIL" for r in rows)),
        ("coverage", lambda: check_coverage(fact, registry), lambda rows: len(rows) == 1),
    ]
    # The checks are independent jobs; Spark schedules actions from several threads at once.
    with ThreadPoolExecutor(max_workers=len(checks)) as pool:
        list(pool.map(lambda check: run(*check), checks))
    result.passed = {name: result.passed[name] for name, _, _ in checks}
    log.info("validation overall: %s", "PASS" if result.overall else "FAIL")
    return result


def require_valid(fact: DataFrame, registry: DataFrame) -> ValidationResult:
    """``validation_report``, raising ``ValidationFailed`` when the verdict is a fail."""
    result = validation_report(fact, registry)
    if not result.overall:
        failed = [k for k, v in result.passed.items() if not v]
        raise ValidationFailed(f"validation failed: {', '.join(failed)}")
    return result


# DuckDB statements of what the checks return over the warehouse tables.

CHECK_REGISTRY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active,
  CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM origins
"""

CHECK_MONTHS_SQL = """
SELECT yyyymm, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT origin) AS BIGINT) AS origins
FROM cwv_monthly GROUP BY yyyymm
"""

CHECK_NULLS_SQL = """
SELECT CAST(count(*) FILTER (WHERE origin IS NULL) AS BIGINT) AS null_origins,
  CAST(count(*) FILTER (WHERE device IS NULL) AS BIGINT) AS null_devices,
  CAST(count(*) FILTER (WHERE yyyymm IS NULL) AS BIGINT) AS null_months,
  CASE WHEN count(*) FILTER (WHERE origin IS NULL) = 0 AND count(*) FILTER (WHERE yyyymm IS NULL) = 0
       THEN 'PASS' ELSE 'FAIL' END AS status
FROM cwv_monthly
"""

_DENSITY_SQL = (
    "CASE device WHEN 'phone' THEN phoneDensity WHEN 'desktop' THEN desktopDensity "
    "WHEN 'tablet' THEN tabletDensity END"
)

_RATIOS_SQL = f"""
SELECT
  avg((fast_lcp + avg_lcp + slow_lcp) / NULLIF({_DENSITY_SQL}, 0)) AS lcp,
  avg((fast_fcp + avg_fcp + slow_fcp) / NULLIF({_DENSITY_SQL}, 0)) AS fcp,
  avg((fast_inp + avg_inp + slow_inp) / NULLIF({_DENSITY_SQL}, 0)) AS inp,
  avg((small_cls + medium_cls + large_cls) / NULLIF({_DENSITY_SQL}, 0)) AS cls,
  avg((fast_ttfb + avg_ttfb + slow_ttfb) / NULLIF({_DENSITY_SQL}, 0)) AS ttfb
FROM cwv_monthly WHERE fast_lcp IS NOT NULL AND device IS NOT NULL
"""

CHECK_DISTRIBUTIONS_SQL = f"""
WITH r AS ({_RATIOS_SQL}),
long AS (SELECT 'lcp' AS metric, lcp AS ratio FROM r UNION ALL SELECT 'fcp', fcp FROM r
         UNION ALL SELECT 'inp', inp FROM r UNION ALL SELECT 'cls', cls FROM r UNION ALL SELECT 'ttfb', ttfb FROM r)
SELECT metric, ratio,
  CASE WHEN ratio IS NULL THEN 'WARN' WHEN ratio BETWEEN 0.9 AND 1.1 THEN 'PASS' ELSE 'FAIL' END AS status
FROM long
"""

CHECK_COVERAGE_SQL = """
WITH t AS (SELECT CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS total_origins FROM origins),
d AS (SELECT CAST(count(DISTINCT origin) AS BIGINT) AS origins_with_data FROM cwv_monthly
      WHERE yyyymm = (SELECT max(yyyymm) FROM cwv_monthly))
SELECT t.total_origins, d.origins_with_data,
  CAST(round(CAST(CAST(d.origins_with_data AS DOUBLE) * 100 / NULLIF(t.total_origins, 0) AS DECIMAL(38,9)), 1) AS DOUBLE) AS coverage_pct
FROM t, d
"""

VALIDATION_REPORT_SQL = f"""
WITH r AS ({_RATIOS_SQL}),
checks AS (
  SELECT 'registry' AS "check", (SELECT count(*) FROM origins) > 0 AS passed
  UNION ALL SELECT 'months', (SELECT count(*) FROM cwv_monthly) > 0
  UNION ALL SELECT 'nulls', (SELECT count(*) FILTER (WHERE origin IS NULL OR yyyymm IS NULL) FROM cwv_monthly) = 0
  UNION ALL SELECT 'distributions', (SELECT coalesce(lcp BETWEEN 0.9 AND 1.1, true) AND coalesce(fcp BETWEEN 0.9 AND 1.1, true)
      AND coalesce(inp BETWEEN 0.9 AND 1.1, true) AND coalesce(cls BETWEEN 0.9 AND 1.1, true)
      AND coalesce(ttfb BETWEEN 0.9 AND 1.1, true) FROM r)
  UNION ALL SELECT 'coverage', true)
SELECT "check", passed FROM checks
UNION ALL SELECT 'overall', bool_and(passed) FROM checks
"""

DUPLICATE_FACT_KEYS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM cwv_monthly GROUP BY ALL)
SELECT yyyymm, origin, device, CAST(sum(copies) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS distinct_rows,
  list_sort(list_distinct(list(dealer_name))) AS dealer_names
FROM d GROUP BY yyyymm, origin, device HAVING sum(copies) >= 2
"""
