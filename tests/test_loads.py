"""Load lifecycle on real files: insert, skip, replace, empty replace, backfill, failures."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetvitals.operators import extract
from fleetvitals.plans import loads
from fleetvitals.plans.storage import FactTable, create_tables
from fleetvitals.sources import schemas
from tests.helpers import registry_frame, registry_row

NOW = datetime(2026, 2, 10, tzinfo=timezone.utc)


def source_rows(spark, rows):
    """Made-up source rows: (yyyymm, origin, device, p75_lcp)."""
    out = []
    for m, origin, device, lcp in rows:
        r = {f.name: None for f in schemas.DEVICE_SUMMARY.fields}
        r.update(yyyymm=m, origin=origin, device=device, p75_lcp=lcp, navigation_types_navigate=0.5)
        out.append(tuple(r[f.name] for f in schemas.DEVICE_SUMMARY.fields))
    return spark.createDataFrame(out, schemas.DEVICE_SUMMARY)


@pytest.fixture()
def setup(spark, workdir):
    src = source_rows(spark, [
        (202511, "https://a.example", "phone", 2000.0), (202511, "https://b.example", None, 3000.0),
        (202512, "https://a.example", "phone", 2100.0), (202512, "https://a.example", "phone", 2100.0),
        (202601, "https://a.example", "desktop", 1900.0), (202601, "http://a.example", "phone", 1.0),
        (202601, "https://z.example", "phone", 5000.0),
    ])
    reg = registry_frame(spark, [
        registry_row("https://a.example", dealer_name="A"), registry_row("https://b.example", dealer_name="B"),
        registry_row("https://z.example", active=False), registry_row("https://n.example", active=None),
    ])
    return src, reg, FactTable(spark, os.path.join(workdir, "cwv_monthly.parquet"))


def test_extract_joins_active_sites_by_exact_origin(spark, setup):
    src, reg, _ = setup
    rows = extract.extract_month(src, reg, 202601, NOW).collect()
    assert [(r["origin"], r["device"], r["dealer_name"]) for r in rows] == [("https://a.example", "desktop", "A")]
    assert rows[0]["nav_navigate"] == 0.5 and rows[0]["extracted_at"] is not None


def test_extract_uses_a_checked_broadcast(spark, setup):
    src, reg, _ = setup
    plan = extract.extract_month(src, reg, 202601, NOW)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_load_inserts_then_skips_then_replaces(spark, setup):
    src, reg, fact = setup
    first = loads.load_month(src, reg, fact, 202512, now=NOW)
    assert (first["action"], first["rows"]) == ("insert", 2)
    second = loads.load_month(src, reg, fact, 202512, now=NOW)
    assert (second["action"], second["rows"], second["existing"]) == ("skip", 0, 2)
    loads.load_month(src, reg, fact, 202511, now=NOW)
    third = loads.load_month(src, reg, fact, 202512, force=True, now=NOW)
    assert (third["action"], third["rows"]) == ("replace", 2)
    assert fact.month_counts() == {202511: 2, 202512: 2}


def test_forced_reload_without_rows_empties_only_that_month(spark, setup):
    src, reg, fact = setup
    loads.load_month(src, reg, fact, 202511, now=NOW)
    loads.load_month(src, reg, fact, 202512, now=NOW)
    nobody = reg.where(F.lit(False))
    out = loads.load_month(src, nobody, fact, 202512, force=True, now=NOW)
    assert (out["action"], out["rows"]) == ("replace", 0)
    assert fact.month_counts() == {202511: 2}


def test_backfill_plan_crosses_year_end_and_handles_reversed_range(spark, setup):
    src, reg, fact = setup
    loads.load_month(src, reg, fact, 202512, now=NOW)
    plan = extract.backfill_plan(fact.read(), src, 202511, 202602).collect()
    assert [(r["yyyymm"], r["action"]) for r in plan] == [
        (202511, "load"), (202512, "skip"), (202601, "load"), (202602, "load")]
    assert extract.backfill_plan(fact.read(), src, 202602, 202511).count() == 0


def test_backfill_loads_missing_months_once(spark, setup):
    src, reg, fact = setup
    loads.load_month(src, reg, fact, 202512, now=NOW)
    result = loads.backfill(src, reg, fact, 202510, None, now=NOW)
    assert result.row().asDict() == {"processed": 3, "skipped": 1, "errors": 0, "rows_added": 3}
    again = loads.backfill(src, reg, fact, 202510, None, now=NOW)
    assert again.row().asDict() == {"processed": 1, "skipped": 3, "errors": 0, "rows_added": 0}
    assert fact.month_counts() == {202511: 2, 202512: 2, 202601: 1}


def test_backfill_counts_a_failing_month_and_goes_on(spark, setup):
    src, reg, fact = setup
    loads.load_month(src, reg, fact, 202512, now=NOW)
    broken = src.withColumn(
        "p75_lcp", F.when(F.col("yyyymm") == 202511, F.raise_error(F.lit("unreadable month"))).otherwise(F.col("p75_lcp"))
    )
    result = loads.backfill(broken, reg, fact, 202511, 202601, force=True, now=NOW)
    assert (result.processed, result.errors) == (2, 1)
    assert fact.month_counts() == {202512: 2, 202601: 1}


def test_rebuild_history_replaces_every_month(spark, setup):
    src, reg, fact = setup
    loads.load_month(src, reg, fact, 202511, now=NOW)
    loads.load_month(src, reg, fact, 202512, now=NOW)
    out = {r["yyyymm"]: r for r in loads.rebuild_history(spark, src, reg, fact, 202510, 202601, now=NOW).collect()}
    assert (out[202510]["action"], out[202510]["rows_after"]) == ("load", 0)
    assert (out[202511]["action"], out[202511]["rows_before"], out[202511]["rows_after"]) == ("replace", 2, 2)
    assert out[202601]["rows_after"] == 1


def test_rebuild_empties_loaded_months_missing_from_the_source(spark, setup):
    src, reg, fact = setup
    loads.load_month(src, reg, fact, 202511, now=NOW)
    gone = src.where(F.col("yyyymm") != 202511)
    out = {r["yyyymm"]: r for r in loads.rebuild_history(spark, gone, reg, fact, 202511, 202601, now=NOW).collect()}
    assert (out[202511]["action"], out[202511]["rows_before"], out[202511]["rows_after"]) == ("replace", 2, 0)
    assert fact.month_counts() == {202512: 2, 202601: 1}
    assert fact.read().columns == list(schemas.FACT_COLUMNS)


def test_setup_tables_is_repeatable(spark, workdir):
    first = create_tables(spark, "fv_test_db", os.path.join(workdir, "wh")).collect()
    second = create_tables(spark, "fv_test_db", os.path.join(workdir, "wh")).collect()
    assert first == second and len(first) == 56
    parts = [r["column_name"] for r in first if r["is_partition"]]
    assert parts == ["yyyymm"]
    required = sorted((r["table_name"], r["column_name"]) for r in first if r["required"])
    assert required == [("cwv_monthly", "origin"), ("cwv_monthly", "yyyymm"), ("origins", "origin")]


def test_catalogue_tables_see_what_loads_write(spark, setup, workdir):
    src, reg, _ = setup
    root = os.path.join(workdir, "warehouse")
    create_tables(spark, "loaded_db", root)
    fact = FactTable(spark, os.path.join(root, "cwv_monthly.parquet"))

    def counts():
        return {r[0]: r[1] for r in spark.sql("SELECT yyyymm, count(*) FROM loaded_db.cwv_monthly GROUP BY yyyymm").collect()}

    assert counts() == {}
    loads.load_month(src, reg, fact, 202512, now=NOW)
    assert counts() == {202512: 2}
    loads.backfill(src, reg, fact, 202511, 202601, now=NOW)
    assert counts() == fact.month_counts() == {202511: 2, 202512: 2, 202601: 1}
    create_tables(spark, "loaded_db", root)
    assert counts() == fact.month_counts()
    loads.load_month(src.where("yyyymm <> 202511"), reg, fact, 202511, force=True, now=NOW)
    assert counts() == {202512: 2, 202601: 1}


def test_setup_refuses_files_of_another_shape(spark, workdir):
    spark.range(3).write.parquet(os.path.join(workdir, "origins.parquet"))
    with pytest.raises(ValueError, match="origins.parquet differs"):
        create_tables(spark, "misshapen_db", workdir)


def test_fact_writes_refuse_rows_without_origin_or_month(spark, workdir):
    from tests.helpers import fact_frame, fact_row

    fact = FactTable(spark, os.path.join(workdir, "guarded"))
    bad = fact_frame(spark, [fact_row(202601, "https://a.example", "phone")]).withColumn("origin", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="NULL origin or yyyymm"):
        fact.append(bad)
    assert fact.month_counts() == {}
