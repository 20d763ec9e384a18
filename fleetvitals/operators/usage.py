"""Warehouse usage accounting from a job log: bytes scanned and on-demand cost.

Prices are per tebibyte (1024^4 bytes) with no free tier. A job counts by its creation
time, so a row logged late still lands on the day it was created.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions import exprs

TIB = float(1024**4)
PRICE_PER_TIB = 6.25  # on-demand price, USD per TB scanned


def _tb(bytes_col: Column) -> Column:
    return bytes_col.cast("double") / F.lit(TIB)


def recent_jobs(jobs: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Jobs created strictly after ``as_of`` minus ``days`` days."""
    return jobs.where(F.col("creation_time") > F.lit(as_of - timedelta(days=days)))


def scan_cost(jobs: DataFrame, as_of: datetime, days: int = 30, price: float = PRICE_PER_TIB) -> DataFrame:
    """TB scanned by all jobs of the last ``days`` days and their price; NULL without bytes."""
    total = F.sum("total_bytes_processed")
    return recent_jobs(jobs, as_of, days).agg(
        _tb(total).alias("tb_scanned"), (_tb(total) * F.lit(price)).alias("estimated_cost_usd")
    )


def _totals(price: float) -> list[Column]:
    b = F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).cast("bigint")
    return [b.alias("bytes"), _tb(b).alias("tb_scanned"), (_tb(b) * F.lit(price)).alias("estimated_cost_usd")]


def daily_scan_cost(jobs: DataFrame, price: float = PRICE_PER_TIB) -> DataFrame:
    """Per UTC day of job creation: jobs, cache hits, bytes, TB and cost."""
    return (
        jobs.groupBy(exprs.utc_day("creation_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.coalesce(F.col("cache_hit"), F.lit(False))).alias("cache_hits"),
            *_totals(price),
        )
    )


def scan_cost_by_user(jobs: DataFrame, as_of: datetime, days: int = 30, price: float = PRICE_PER_TIB) -> DataFrame:
    """Per user or service account over the last ``days`` days: jobs, failures, bytes,
    cost and share of all bytes. The fleet-wide total is a scalar subquery, not a window."""
    recent = recent_jobs(jobs, as_of, days)
    all_bytes = recent.agg(F.sum("total_bytes_processed").cast("double")).scalar()
    return (
        recent.groupBy("user_email")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.col("error_result").isNotNull()).alias("failed"),
            *_totals(price),
        )
        .withColumn("share_pct", exprs.pct(F.col("bytes"), all_bytes))
    )


# DuckDB statement of the daily usage job over the job log.

DAILY_SCAN_COST_SQL = """
SELECT CAST(creation_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS jobs,
  CAST(count(*) FILTER (WHERE cache_hit) AS BIGINT) AS cache_hits,
  CAST(coalesce(sum(total_bytes_processed), 0) AS BIGINT) AS bytes,
  CAST(coalesce(sum(total_bytes_processed), 0) AS DOUBLE) / (1024.0 * 1024 * 1024 * 1024) AS tb_scanned,
  CAST(coalesce(sum(total_bytes_processed), 0) AS DOUBLE) / (1024.0 * 1024 * 1024 * 1024) * 6.25 AS estimated_cost_usd
FROM query_jobs GROUP BY CAST(creation_time AS DATE)
"""
