"""Sizing helpers: broadcast a side only after checking its size, and give each task a bounded number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A registry row is a few hundred bytes; 200,000 rows stay well under the default
# broadcast limit of executors. Above it the join falls back to a shuffle join, which
# adaptive execution can still turn into a broadcast once it has measured the side.
DEFAULT_BROADCAST_ROWS = 200_000
#: A task sorts about so many fact rows, however large the table.
ROWS_PER_TASK = 100_000


def row_bound(df: DataFrame, max_rows: int) -> int | None:
    """Row count of ``df`` if it is at most ``max_rows``, else None.

    Runs one job that stops reading after ``max_rows + 1`` rows, so the check stays
    cheap whatever the size of ``df``.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if row_bound(df, max_rows) is not None else df


def deal_rows(df: DataFrame, key: str) -> DataFrame:
    """``df`` with about ``ROWS_PER_TASK`` rows in each task, those of one ``key`` together.

    Where the session's own number of shuffle partitions is enough for that, ``df`` stays as it is.
    """
    tasks = 1 + df.count() // ROWS_PER_TASK
    return df.repartition(tasks, key) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
