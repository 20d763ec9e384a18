"""Hand-worked cases: NULL devices and metrics, inclusive limits, ties, gaps and rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetvitals.operators import fleet, quality, sites
from tests.helpers import fact_frame, fact_row, registry_frame, registry_row

# Four made-up sites over two months, chosen so each rule shows in a single number.
CASES = [
    ("a", "phone", 202512, 2500, 200, 0.10),
    ("a", "phone", 202601, 4100, 525, 0.26),
    ("a", "desktop", 202512, 2000, 100, 0.05),
    ("a", "desktop", 202601, 2500, 200, 0.10),
    ("b", "phone", 202512, 4100, 525, 0.26),
    ("b", "phone", 202601, 2500, 200, 0.10),
    ("b", None, 202512, 1000, 50, 0.00),
    ("b", None, 202601, 5000, 600, 0.30),
    ("c", "phone", 202512, 2400, 150, 0.05),
    ("c", "phone", 202601, 4000, None, 0.25),
    ("d", "tablet", 202512, 1800, 100, 0.05),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = [fact_row(m, o, d, float(lcp), None if inp is None else float(inp), float(cls), dealer_name=o.upper(),
                     p75_fcp=1000.0, p75_ttfb=500.0)
            for o, d, m, lcp, inp, cls in CASES]
    return fact_frame(spark, rows).cache()


@pytest.fixture(scope="module")
def registry(spark):
    return registry_frame(spark, [registry_row(o) for o in "abcd"])


def test_pass_rates_drop_null_devices_and_keep_null_metrics(fact):
    row = fleet.pass_rates(fact).first()
    assert (row["yyyymm"], row["lcp_good_pct"], row["inp_good_pct"], row["cls_good_pct"]) == (202601, 50.0, 50.0, 50.0)


def test_site_pass_fail_averages_devices_and_skips_incomplete_sites(fact):
    row = fleet.site_pass_fail(fact).first()
    assert (row["pass"], row["fail"]) == (1, 1)


def test_site_status_uses_each_sites_own_latest_month(fact):
    row = sites.site_status(fact).where(F.col("origin") == "d").first()
    assert (row["yyyymm"], row["p75_lcp_ms"], row["p75_inp_ms"], row["p75_cls"]) == (202512, 1800.0, 100.0, 0.05)


def test_site_with_cls_point_one_on_three_devices_passes(spark):
    rows = [fact_row(202601, "x", d, 2000.0, 150.0, 0.1) for d in ("phone", "desktop", "tablet")]
    row = fleet.site_pass_fail(fact_frame(spark, rows)).first()
    assert (row["pass"], row["fail"]) == (1, 0)


def test_brands_need_ten_rows_and_ignore_spaces_after_commas(spark):
    rows = [fact_row(202601, f"s{i}", "phone", 2000.0, 100.0, 0.05, oem_brand="A, B" if i % 2 else "A,B")
            for i in range(10)]
    rows += [fact_row(202601, f"t{i}", "phone", 3000.0, 100.0, 0.05, oem_brand="C") for i in range(9)]
    out = {r["brand"]: r for r in fleet.pass_rates_by_brand(fact_frame(spark, rows)).collect()}
    assert sorted(out) == ["A", "B"]
    assert out["A"]["lcp_good_pct"] == 100.0


def test_trailing_comma_yields_an_empty_brand(spark):
    rows = [fact_row(202601, f"s{i}", "phone", 2000.0, 100.0, 0.05, oem_brand="A,") for i in range(10)]
    out = sorted(r["brand"] for r in fleet.pass_rates_by_brand(fact_frame(spark, rows)).collect())
    assert out == ["", "A"]


def test_zero_buckets_drop_out_of_the_distribution(spark):
    b = dict(fast_lcp=0.5, avg_lcp=0.3, slow_lcp=0.2, fast_inp=0.5, avg_inp=0.3, slow_inp=0.2,
             small_cls=0.5, medium_cls=0.3, large_cls=0.2)
    zero = {k: 0.0 for k in b}
    rows = [fact_row(202601, "x", "phone", **b), fact_row(202601, "y", "phone", **zero)]
    out = {r["metric"]: r for r in fleet.fleet_distribution(fact_frame(spark, rows)).collect()}
    assert (out["lcp"]["good"], out["lcp"]["needs_improvement"], out["lcp"]["poor"]) == (50.0, 30.0, 20.0)


def test_distribution_check_fails_halved_buckets_and_warns_without_values(spark):
    full = dict(fast_lcp=0.3, avg_lcp=0.1, slow_lcp=0.1, fast_inp=0.15, avg_inp=0.05, slow_inp=0.05,
                small_cls=0.3, medium_cls=0.1, large_cls=0.1, phoneDensity=0.5)
    rows = [fact_row(202601, "x", "phone", **full)]
    out = {r["metric"]: r for r in quality.check_distributions(fact_frame(spark, rows)).collect()}
    assert out["lcp"]["status"] == "PASS"
    assert out["inp"]["status"] == "FAIL"
    assert out["ttfb"]["status"] == "WARN"


def test_coverage_can_exceed_one_hundred(spark):
    fact = fact_frame(spark, [fact_row(202601, o, "phone") for o in ("a", "b")])
    reg = registry_frame(spark, [registry_row("a"), registry_row("b", active=False)])
    row = quality.check_coverage(fact, reg).first()
    assert (row["total_origins"], row["origins_with_data"], row["coverage_pct"]) == (1, 2, 200.0)


def test_rounding_is_half_away_from_zero(spark):
    from fleetvitals.functions.exprs import round_half_up

    df = spark.createDataFrame([(1.005,), (-2.5,), (0.15,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2).alias("a")).collect()]
    assert got == [1.01, -2.5, 0.15, 2.68]
    got0 = [r[0] for r in df.select(round_half_up("x", 0)).collect()]
    assert got0 == [1.0, -3.0, 0.0, 3.0]


def test_validation_fails_on_empty_or_broken_tables(spark, registry):
    from fleetvitals.operators.quality import ValidationFailed, require_valid, validation_report

    empty = fact_frame(spark, [])
    result = validation_report(empty, registry)
    assert result.passed["months"] is False and result.overall is False
    with pytest.raises(ValidationFailed):
        require_valid(empty, registry)
    halved = fact_frame(spark, [fact_row(202601, "x", "phone", 2000.0, 100.0, 0.05, fast_lcp=0.2, avg_lcp=0.1,
                                         slow_lcp=0.0, phoneDensity=0.6)])
    assert validation_report(halved, registry).passed["distributions"] is False
    broken = fact_frame(spark, [fact_row(202601, "x", "phone")]).withColumn("fast_lcp", F.raise_error(F.lit("unreadable")))
    result = validation_report(broken.withColumn("fast_lcp", F.col("fast_lcp").cast("double")), registry)
    assert result.passed["distributions"] is False and result.passed["registry"] is True


def test_attribute_drift_reads_null_as_empty_and_compares_sets(spark):
    fact = fact_frame(spark, [
        fact_row(202511, "a", "phone", dealer_name="Old"),
        fact_row(202512, "a", "phone", dealer_name="A", state=None),
        fact_row(202512, "a", "desktop", dealer_name="A2", state=""),
        fact_row(202512, "b", "phone", dealer_name="B"),
    ])
    reg = registry_frame(spark, [
        registry_row("a", dealer_name="A2", state=""), registry_row("a", dealer_name="A", state=None),
        registry_row("b", active=False, dealer_name="B ", state=""),
    ])
    out = {(r["origin"], r["attribute"]): r for r in sites.attribute_drift(fact, reg).collect()}
    # a: the sets {A, A2} agree and NULL state equals ''; b is inactive but still compared.
    assert sorted(out) == [("b", "dealer_name")]
    row = out[("b", "dealer_name")]
    assert (row["yyyymm"], row["fact_values"], row["registry_values"]) == (202512, ["B"], ["B "])


def test_sites_without_data_report_their_last_month(spark):
    fact = fact_frame(spark, [fact_row(202512, "a", "phone"), fact_row(202511, "b", None)])
    reg = registry_frame(spark, [registry_row("a"), registry_row("b"), registry_row("c"), registry_row("d", active=None)])
    out = sorted((r["origin"], r["last_month"]) for r in sites.sites_without_data(fact, reg).collect())
    assert out == [("b", 202511), ("c", None)]
