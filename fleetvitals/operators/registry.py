"""Registry cleaning: audit, quarantine, normalise, de-duplicate and conform CSV rows.

Input rows carry every CSV field as text plus ``file_name`` and ``line_no``, as produced by
``sources.registry_csv.read_registry_csv``. The first of several rows is the one in the first
file by name, then on the first line. Problems only warn: origins
without https:// still load. Only rows without an origin are held back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetvitals.sources.schemas import REGISTRY_ATTRIBUTES, REGISTRY_COLUMNS

# is_active text read as true or false (after trimming, any case); anything else is true.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

AUDIT_ISSUES = ("missing_https", "duplicate")


def _place() -> Column:
    return F.struct("file_name", "line_no")


def has_origin() -> Column:
    return F.col("origin").isNotNull() & (F.col("origin") != "")


def registry_rejects(text_rows: DataFrame) -> DataFrame:
    """Rows that cannot load because their origin is NULL or '' (an empty CSV field)."""
    return text_rows.where(~has_origin()).select(
        "line_no", "file_name", F.lit("missing_origin").alias("reason")
    )


def normalized_origin(c: Column | None = None) -> Column:
    """The origin with every trailing '/' removed; no trimming and no case change."""
    return F.regexp_replace(F.col("origin") if c is None else c, "/+$", "")


def _first_line_per_origin(rows: DataFrame) -> DataFrame:
    return rows.groupBy("_norm").agg(F.min("_place").alias("_first"))


def audit_registry(text_rows: DataFrame, examples: int = 5) -> DataFrame:
    """Warnings for registry files: origins lacking https:// and duplicate origins.

    ``missing_https`` counts rows whose raw origin does not start with 'https://';
    ``duplicate`` counts rows whose normalised origin repeats an earlier row's. Rows
    without an origin count under neither. Examples are the first few by file and line.
    The earliest line per origin comes from an aggregate, not a window, so an origin
    repeated very often does not land in one task.
    """
    spark = text_rows.sparkSession
    rows = text_rows.where(has_origin()).select(_place().alias("_place"), "origin", normalized_origin().alias("_norm"))
    firsts = _first_line_per_origin(rows)
    dups = rows.join(firsts, "_norm").where(F.col("_place") > F.col("_first"))
    flagged = rows.where(~F.col("origin").startswith("https://")).select(
        F.lit("missing_https").alias("issue"), "_place", F.col("origin").alias("_example")
    ).unionByName(dups.select(F.lit("duplicate").alias("issue"), "_place", F.col("_norm").alias("_example")))
    counts = flagged.groupBy("issue").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("issue").orderBy("_place")
    firsts_ex = (
        flagged.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= examples)
        .groupBy("issue")
        .agg(F.array_sort(F.collect_list(F.struct("_rn", "_example"))).alias("_ex"))
    )
    base = spark.createDataFrame([(i,) for i in AUDIT_ISSUES], T.StructType([T.StructField("issue", T.StringType())]))
    return base.join(counts, "issue", "left").join(firsts_ex, "issue", "left").select(
        "issue",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.transform("_ex", lambda s: s["_example"]), F.array().cast("array<string>")).alias("examples"),
    )


def normalize_origins(text_rows: DataFrame) -> DataFrame:
    return text_rows.withColumn("origin", normalized_origin())


def dedupe_registry(rows: DataFrame) -> DataFrame:
    """Keep the first row per origin.

    ``min_by`` is an aggregate with a partial step before the shuffle, so it keeps the
    first row exactly, unlike ``dropDuplicates``, and a repeated origin costs no window.
    """
    others = [c for c in rows.columns if c != "origin"]
    return rows.groupBy("origin").agg(F.min_by(F.struct(*others), _place()).alias("_r")).select(
        "origin", *[F.col(f"_r.{c}").alias(c) for c in others]
    )


def parse_active(c: Column) -> Column:
    """is_active text as boolean: true/t/yes/y/1 and false/f/no/n/0 in any case, after
    trimming; anything else, blank or missing is true."""
    word = F.lower(F.trim(c))
    return (
        F.when(word.isin(list(TRUE_WORDS)), F.lit(True))
        .when(word.isin(list(FALSE_WORDS)), F.lit(False))
        .otherwise(F.lit(True))
    )


def conform_registry(rows: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """The registry's 11 columns: text copied exactly with NULL as '', is_active parsed,
    ``added_at`` and ``updated_at`` stamped with ``now``."""
    stamp = now if isinstance(now, Column) else (F.current_timestamp() if now is None else F.lit(now))
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in REGISTRY_ATTRIBUTES]
    return rows.select(
        "origin", *text,
        parse_active(F.col("is_active")).alias("is_active"),
        F.coalesce(F.col("tags"), F.lit("")).alias("tags"),
        stamp.cast("timestamp").alias("added_at"),
        stamp.cast("timestamp").alias("updated_at"),
    ).select(*REGISTRY_COLUMNS)


def clean_registry(text_rows: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Rows ready to load: origin present, normalised, first per origin, conformed."""
    return conform_registry(dedupe_registry(normalize_origins(text_rows.where(has_origin()))), now)


# DuckDB statements of what the registry checks return over the registry drop.

REGISTRY_REJECTS_SQL = """
SELECT line_no, file_name, 'missing_origin' AS reason FROM registry_drop WHERE origin IS NULL OR origin = ''
"""

AUDIT_REGISTRY_SQL = """
WITH rows AS (
  SELECT line_no, origin, regexp_replace(origin, '/+$', '') AS norm FROM registry_drop
  WHERE file_name = 'dealers_full.csv' AND origin IS NOT NULL AND origin <> ''),
flagged AS (
  SELECT 'missing_https' AS issue, line_no, origin AS example FROM rows WHERE NOT starts_with(origin, 'https://')
  UNION ALL
  SELECT 'duplicate', line_no, norm FROM (
    SELECT *, min(line_no) OVER (PARTITION BY norm) AS first_line FROM rows) WHERE line_no > first_line),
issues AS (SELECT 'missing_https' AS issue UNION ALL SELECT 'duplicate')
SELECT i.issue, CAST(count(f.line_no) AS BIGINT) AS n,
  coalesce(list(f.example ORDER BY f.line_no) FILTER (WHERE f.line_no IS NOT NULL), [])[1:5] AS examples
FROM issues i LEFT JOIN flagged f ON f.issue = i.issue GROUP BY i.issue
"""
