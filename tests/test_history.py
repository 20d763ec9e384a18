"""Questions over many months against plain computations, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fleetvitals.functions.exprs import next_month, prev_month
from fleetvitals.functions.metrics import ALL, CORE
from fleetvitals.operators import fleet, history
from fleetvitals.plans import jobs, loads
from fleetvitals.sources.tables import Warehouse, table_path
from tests.helpers import fact_frame, fact_row, registry_frame, registry_row, rows_of

MONTHS = [202410, 202411, 202412, 202501, 202503]


def _fleet(chance, n):
    rows = []
    for _ in range(n):
        row = fact_row(
            chance.choice(MONTHS), f"https://{chance.choice('abcdef')}.example", chance.choice(["phone", "desktop", None]),
            chance.choice([None, 1500.0, 2500.0, 2600.0, 4000.0, 4001.0, 9000.0]), chance.choice([None, 90.0, 200.0, 501.0, 700.0]),
            chance.choice([None, 0.05, 0.1, 0.251, 0.9]), p75_fcp=chance.choice([None, 1800.0, 1801.0]), p75_ttfb=chance.choice([800.0, 900.5]),
            platform_version=chance.choice([None, "", "3.1", "3.10"]), oem_brand=chance.choice([None, "", "A,", "A, B", "A,A"]),
        )
        rows += [row] * chance.choice([1, 1, 1, 3])
    return rows


def _text(value, places):
    return "N/A" if value is None else str(value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def _mean(values, places=9):
    values = [Decimal(str(value)) for value in values if value is not None]
    return (sum(values) / len(values)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) if values else None


def _lines_of(rows, active, month):
    now, then = ([row for row in rows if row["yyyymm"] == m] for m in (month, prev_month(month)))

    def share(rows, *tests):
        return _mean([100 * all(row[c] is not None and row[c] <= limit for c, limit in tests) for row in rows], 1)

    def with_change(measure, places):
        a, b = measure(now), measure(then)
        return [_text(a, places), _text(None if a is None or b is None else a - b, places)]

    def places(m):
        return 3 if m.name == "cls" else 0

    sites = len({row["origin"] for row in now})
    out = {"header": [str(month)], "coverage": [f"{sites} | {active} | {_text(Decimal(100 * sites) / active, 1)}"]}
    out["health"] = [" | ".join(["cwv", *with_change(lambda rows: share(rows, *[(m.p75, m.good) for m in CORE]), 1)])]
    for m in ALL:
        good = with_change(lambda rows, m=m: share(rows, (m.p75, m.good)), 1)
        means = with_change(lambda rows, m=m: _mean([row[m.p75] for row in rows], places(m)), places(m))
        out["health"].append(" | ".join([m.name, *good, *means]))
    out["targets"] = [" | ".join([m.name, *with_change(lambda rows, m=m: share(rows, (m.p75, m.target)), 1)]) for m in CORE]
    out |= {"regressions": [], "improvements": [], "increases": [], "worst": []}
    for m in CORE:
        values = [(Decimal(str(row[m.p75])), row) for row in now if row[m.p75] is not None]
        pairs = [
            (value - Decimal(str(old[m.p75])), f"{row['origin']} | {row['device']} | {_text(Decimal(str(old[m.p75])), places(m))} | {_text(value, places(m))}", old[m.p75], row[m.p75])
            for value, row in values for old in then
            if old[m.p75] is not None and (old["origin"], old["device"]) == (row["origin"], row["device"]) and row["device"]
        ]
        worse = sorted((-change, line) for change, line, old, new in pairs if old <= m.good and new > m.poor)
        better = sorted((change, line) for change, line, old, new in pairs if old > m.poor and new <= m.good)
        for section, moves in (("regressions", worse), ("improvements", better)):
            out[section] += [f"{m.name} | {len(moves) if then else 'N/A'}", *[line for _, line in moves[:3]]]
        if m.name == "lcp":
            out["increases"] = [line for _, line in sorted((-change, line) for change, line, _, _ in pairs if change > 0)[:5]]
        worst = sorted((-value, f"{m.name} | {row['origin']} | {row['device'] or 'N/A'} | {_text(value, places(m))}") for value, row in values)
        out["worst"] += [line for _, line in worst[:5]]
    return [(month, section, position, line) for section, lines in out.items() for position, line in enumerate(lines, 1)]


def test_report_lines_of_all_months_equal_a_plain_computation(spark):
    rows = _fleet(random.Random(8), 150)
    registry = registry_frame(spark, [registry_row("https://a.example"), registry_row("https://a.example"), registry_row("https://z.example"), registry_row("x", active=None)])
    want = {month: _lines_of(rows, 2, month) for month in MONTHS}
    fact = fact_frame(spark, rows)
    assert sorted(map(tuple, history.report_lines(fact, registry).collect())) == sorted(sum(want.values(), []))
    assert sorted(map(tuple, history.report_lines(fact, registry, [202501, 202502]).collect())) == sorted(want[202501])
    assert history.report_lines(fact.where("false"), registry).count() == 0


def test_report_lines_read_the_fact_table_a_few_times(spark, data_dir):
    tables = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    plan = history.report_lines(tables.fact, tables.registry)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") <= 12 and plan.count("Join") <= 2


def test_stored_results_change_only_in_their_months(spark, workdir):
    rows = _fleet(random.Random(9), 80)
    registry = registry_frame(spark, [registry_row("https://a.example")])
    registry.write.parquet(table_path(workdir, "origins"))
    path = table_path(workdir, "cwv_monthly")
    fact_frame(spark, rows).write.partitionBy("yyyymm").parquet(path)
    lines, sums = jobs.run_report_lines(spark, workdir).collect(), jobs.run_dashboard_rollup(spark, workdir).collect()
    other = [{**row, "p75_lcp": 1.0} for row in rows if row["yyyymm"] not in (202412, 202503)]
    later = os.path.join(workdir, "later")
    fact_frame(spark, other).write.partitionBy("yyyymm").parquet(later)
    for before, run in ((lines, jobs.run_report_lines), (sums, jobs.run_dashboard_rollup)):
        after = run(spark, workdir, months=[202411, 202412], fact_path=later).collect()
        untouched = [[r for r in some if r["yyyymm"] not in (202411, 202412)] for some in (before, after)]
        assert rows_of(untouched[0]) == rows_of(untouched[1])
        assert {r["yyyymm"] for r in after} == {202410, 202411, 202501, 202503}
        assert rows_of(r for r in after if r["yyyymm"] == 202411) != rows_of(r for r in before if r["yyyymm"] == 202411)
        assert {r["yyyymm"] for r in run(spark, workdir, fact_path=later).collect()} == {202410, 202411, 202501}


@pytest.mark.parametrize("devices", [["phone", "desktop", "tablet"], ["phone"], ["desktop", None]])
def test_the_rollup_answers_any_devices(spark, devices):
    rows = _fleet(random.Random(10), 200)
    rollup = fleet.dashboard_rollup(fact_frame(spark, rows))
    answers = {r["yyyymm"]: r for r in fleet.rates_from_rollup(rollup, devices).where("brand is null").collect()}
    for month in MONTHS:
        chosen = [row for row in rows if row["yyyymm"] == month and row["device"] in devices]
        for m in ALL:
            good = _mean([100 * (row[m.p75] is not None and row[m.p75] <= m.good) for row in chosen], 1)
            mean = _mean([row[m.p75] for row in chosen], m.places)
            assert (answers[month][f"{m.name}_good_pct"], answers[month][f"avg_p75_{m.name}"]) == (float(good), mean and float(mean))


def test_streaks_skip_unloaded_months_and_end_at_missing_ones(spark):
    def site(name, months, lcp=3000.0):
        return [fact_row(month, name, "phone", lcp, 100.0, 0.0) for month in months]

    rows = site("always", MONTHS) + site("gone", MONTHS[:-1]) + site("absent once", [202410, 202411, 202501, 202503])
    rows += site("new", [202503]) + site("passed once", [202410, 202412, 202501, 202503]) + site("passed once", [202411], 1.0) + site("fine", MONTHS, 1.0)
    got = {r["origin"]: (r["months"], r["since"]) for r in history.failing_streaks(fact_frame(spark, rows)).collect()}
    assert got == {"always": (5, 202410), "absent once": (2, 202501), "new": (1, 202503), "passed once": (3, 202412)}


def test_upgrades_of_a_key_repeated_often_need_no_pairs(spark):
    fact = fact_frame(spark, [fact_row(202412, "a", "phone", 10.0, platform_version="1"), fact_row(202501, "a", "phone", 40.0, platform_version="2")])
    repeated = fact.crossJoin(spark.range(100_000)).drop("id")
    row = history.version_upgrade_effect(repeated).first()
    assert tuple(row) == ("1", "2", 10**10, 30.0, None, None)


def test_a_stopped_setup_is_finished_by_the_next_run(spark, data_dir, workdir, monkeypatch):
    tables = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    text = tables.registry_text.where(f"file_name = '{jobs.FULL_FILE}'")
    steps = ["load_registry_full", "backfill", "quality.require_valid"]

    def run(root, name):
        return jobs.run_initial_setup(spark, root, text, name, source_path=tables.path("device_summary")).drop("extracted_at")

    whole = rows_of(run(os.path.join(workdir, "whole"), "whole_db").collect())
    root = os.path.join(workdir, "stopped")
    for step in steps:
        with monkeypatch.context() as patch:
            owner, _, name = step.rpartition(".")

            def stop(*_, **__):
                raise KeyboardInterrupt

            patch.setattr(getattr(loads, owner) if owner else loads, name, stop)
            with pytest.raises(KeyboardInterrupt):
                run(root, "stopped_db")
    assert rows_of(run(root, "stopped_db").collect()) == whole
    before = rows_of(Warehouse(spark, root).fact.collect())
    assert rows_of(run(root, "stopped_db").collect()) == whole and rows_of(Warehouse(spark, root).fact.collect()) == before
    assert next_month(202512) == 202601 and {row[0] for row in whole} >= {202512, 202601}
