"""Declared schemas of the tables the package reads and writes.

Tables are always read with these schemas, so a month column read back from a partition
folder keeps its bigint type and no job infers types from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()

REGISTRY_ATTRIBUTES = ("dealer_name", "dealer_group", "oem_brand", "region", "state", "platform_version")

P75_COLUMNS = ("p75_lcp", "p75_fcp", "p75_inp", "p75_cls", "p75_ttfb")
BUCKET_COLUMNS = (
    "fast_lcp", "avg_lcp", "slow_lcp", "fast_fcp", "avg_fcp", "slow_fcp",
    "fast_inp", "avg_inp", "slow_inp", "small_cls", "medium_cls", "large_cls",
    "fast_ttfb", "avg_ttfb", "slow_ttfb",
)
DENSITY_COLUMNS = ("desktopDensity", "phoneDensity", "tabletDensity")
NAV_SUFFIXES = (
    "navigate", "navigate_cache", "reload", "restore", "back_forward", "back_forward_cache", "prerender",
)
RTT_COLUMNS = ("low_rtt", "medium_rtt", "high_rtt")

# Registry: one row per registered site.
ORIGINS = T.StructType(
    [T.StructField("origin", _S, False)]
    + [T.StructField(c, _S) for c in REGISTRY_ATTRIBUTES]
    + [
        T.StructField("is_active", T.BooleanType()),
        T.StructField("tags", _S),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

_MEASURES = (
    [T.StructField(c, _D) for c in P75_COLUMNS]
    + [T.StructField(c, _D) for c in BUCKET_COLUMNS]
    + [T.StructField(c, _D) for c in DENSITY_COLUMNS]
)
_HEAD = [
    T.StructField("yyyymm", _L, False),
    T.StructField("date", T.DateType()),
    T.StructField("origin", _S, False),
    T.StructField("device", _S),
    T.StructField("rank", _L),
]

# Fact table: origin x device x month, with the registry snapshot taken at load time.
CWV_MONTHLY = T.StructType(
    _HEAD
    + [T.StructField(c, _S) for c in REGISTRY_ATTRIBUTES]
    + _MEASURES
    + [T.StructField(f"nav_{s}", _D) for s in NAV_SUFFIXES]
    + [T.StructField(c, _D) for c in RTT_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType())]
)

# Public per-device source, the columns the loads read.
DEVICE_SUMMARY = T.StructType(
    _HEAD
    + _MEASURES
    + [T.StructField(f"navigation_types_{s}", _D) for s in NAV_SUFFIXES]
    + [T.StructField(c, _D) for c in RTT_COLUMNS]
)

REGISTRY_CSV_COLUMNS = ("origin",) + REGISTRY_ATTRIBUTES + ("is_active", "tags")

# Registry CSV rows as read: every field as text, with the row's file and position.
REGISTRY_TEXT = T.StructType(
    [T.StructField("line_no", _L, False), T.StructField("file_name", _S, False)]
    + [T.StructField(c, _S) for c in REGISTRY_CSV_COLUMNS]
)

# Warehouse job log.
QUERY_JOBS = T.StructType(
    [
        T.StructField("job_id", _S, False),
        T.StructField("creation_time", T.TimestampType(), False),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("user_email", _S, False),
        T.StructField("job_type", _S, False),
        T.StructField("statement_type", _S),
        T.StructField("state", _S, False),
        T.StructField("total_bytes_processed", _L),
        T.StructField("total_bytes_billed", _L),
        T.StructField("cache_hit", T.BooleanType()),
        T.StructField("query", _S),
        T.StructField(
            "error_result", T.StructType([T.StructField("reason", _S), T.StructField("message", _S)])
        ),
    ]
)

SCHEMAS = {
    "origins": ORIGINS,
    "cwv_monthly": CWV_MONTHLY,
    "device_summary": DEVICE_SUMMARY,
    "registry_drop": REGISTRY_TEXT,
    "query_jobs": QUERY_JOBS,
}

FACT_COLUMNS = tuple(f.name for f in CWV_MONTHLY.fields)
REGISTRY_COLUMNS = tuple(f.name for f in ORIGINS.fields)
