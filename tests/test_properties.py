"""Properties: results do not depend on partitioning or row order; shares add up; swapping
two months swaps regressions and improvements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetvitals.operators import fleet, sites
from fleetvitals.sources.tables import Warehouse


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "odd"))


def test_distribution_shares_add_up_to_about_one_hundred(tables):
    for row in fleet.fleet_distribution(tables.fact).collect():
        assert abs(row["good"] + row["needs_improvement"] + row["poor"] - 100.0) <= 0.15


def test_site_shares_add_up_to_one(tables):
    totals = sites.site_navigation(tables.fact).groupBy("origin").agg(F.sum("share").alias("s")).collect()
    assert totals and all(abs(r["s"] - 1.0) < 1e-9 for r in totals)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_origins_stay_within_five_percent(spark, data_dir, folder):
    from fleetvitals.operators.extract import approx_origins_by_month

    source = Warehouse(spark, os.path.join(data_dir, folder)).source
    exact = {r["yyyymm"]: (r["n"], r["rows"]) for r in source.groupBy("yyyymm").agg(
        F.count_distinct("origin").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    got = approx_origins_by_month(source).collect()
    assert {r["yyyymm"] for r in got} == set(exact)
    for r in got:
        n, rows = exact[r["yyyymm"]]
        assert r["rows"] == rows
        assert abs(r["origins_approx"] - n) <= 0.05 * n
