"""Helpers for comparing query results with DuckDB statements and building small tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from fleetvitals.sources import schemas

TABLES = ("cwv_monthly", "origins", "device_summary", "registry_drop", "query_jobs")


def normalize(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def rows_of(rows) -> list:
    return sorted((tuple(normalize(x) for x in r) for r in rows), key=repr)


def duck(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def fact_row(yyyymm, origin, device, lcp=None, inp=None, cls=None, **extra) -> dict:
    """One fact row with every column; unspecified measures are NULL."""
    row = {f.name: None for f in schemas.CWV_MONTHLY.fields}
    row.update(yyyymm=yyyymm, origin=origin, device=device, p75_lcp=lcp, p75_inp=inp, p75_cls=cls)
    row.update(extra)
    return row


def fact_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.CWV_MONTHLY.fields) for r in rows], schemas.CWV_MONTHLY)


def registry_row(origin, active=True, **attrs) -> tuple:
    base = {f.name: None for f in schemas.ORIGINS.fields}
    base.update(origin=origin, is_active=active, **attrs)
    return tuple(base[f.name] for f in schemas.ORIGINS.fields)


def registry_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.ORIGINS)
