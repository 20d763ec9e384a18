"""Plan shape: pruned scans, a broadcast registry join, bounded top-k, no Python UDFs."""

from __future__ import annotations

import inspect
import os

import pytest

from fleetvitals.plans import jobs

READ_JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if not n.startswith("_") and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
    and n != "validation_report"
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan


def test_latest_month_filter_reaches_the_scan(spark, tables):
    df = jobs.pass_rates(spark, tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(yyyymm), EqualTo(yyyymm,ScalarSubquery" in text or "EqualTo(yyyymm" in text
    # only the columns the panel needs are read
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "dealer_name" not in scan and "nav_navigate" not in scan


def test_top_k_per_metric_is_limited_before_the_shuffle(spark, tables):
    for name in ("worst_by_metric", "worst_sites"):
        assert "WindowGroupLimit" in plan_of(getattr(jobs, name)(spark, tables))


def test_worst_offenders_has_no_global_window(spark, tables):
    plan = plan_of(jobs.worst_offenders(spark, tables))
    assert "Window " not in plan
    assert "TakeOrderedAndProject" in plan


def test_extraction_broadcasts_the_registry(spark, tables):
    assert "BroadcastHashJoin" in plan_of(jobs.extract_month(spark, tables))


def test_drill_downs_average_only_each_sites_newest_month(spark, tables):
    plan = plan_of(jobs.site_status(spark, tables))
    assert "Window" not in plan
    join = plan.index("LeftSemi")
    assert "avg(" in plan[:join] and "avg(" not in plan[join:]


def test_drill_downs_of_many_sites_shuffle_no_history(spark):
    from fleetvitals.operators import sites
    from tests.helpers import fact_frame, fact_row

    row = fact_frame(spark, [fact_row(202512, "", "phone", 1.0, 2.0, 0.1)]).drop("origin", "yyyymm")
    months = spark.range(250_000).selectExpr("concat('https://', id) AS origin", "explode(array(202511L, 202512L)) AS yyyymm")
    gone = spark.createDataFrame([("gone", 202510), ("gone", 202509)], "origin string, yyyymm bigint")
    df = sites.site_status(months.union(gone).crossJoin(row))
    plan = plan_of(df)
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan
    assert df.count() == 250_001


def test_latest_month_prunes_partitions_of_a_partitioned_fact_table(spark, tables, workdir):
    from fleetvitals.operators import fleet
    from fleetvitals.plans.storage import FactTable
    from fleetvitals.sources.tables import Warehouse

    fact = FactTable(spark, os.path.join(workdir, "cwv_monthly.parquet"))
    fact.append(Warehouse(spark, tables).fact)
    df = fleet.pass_rates(fact.read())
    df.collect()
    scans = [line for line in plan_of(df).splitlines() if "FileScan" in line]
    assert any("PartitionFilters: [isnotnull(yyyymm" in s and "Subquery" in s for s in scans)
    # the newest month is found from partition values alone, reading no data columns
    assert any("ReadSchema: struct<>" in s for s in scans)
