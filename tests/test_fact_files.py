"""How the fact table lies in files: appends, clustering, corrected and repeated loads, and failures in between."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetvitals.functions import joins
from fleetvitals.operators import quality
from fleetvitals.plans import loads, storage
from fleetvitals.plans.storage import FactTable
from fleetvitals.sources import schemas
from tests.helpers import fact_frame, fact_row, registry_frame, registry_row, rows_of

NOW = datetime(2026, 2, 10, tzinfo=timezone.utc)
FIRST, LATER = datetime(2026, 1, 1, tzinfo=timezone.utc), datetime(2026, 1, 2, tzinfo=timezone.utc)


@pytest.fixture()
def fact(spark, workdir):
    return FactTable(spark, os.path.join(workdir, "cwv_monthly.parquet"))


def files_of(fact, month):
    folder = os.path.join(fact.path, f"yyyymm={month}")
    return {name: os.stat(os.path.join(folder, name)).st_mtime_ns for name in os.listdir(folder) if name.endswith(".parquet")}


def test_clustering_brings_each_site_into_one_file(spark, fact):
    chance = random.Random(2)
    rows = [fact_row(202600 + m, f"https://{chance.choice('abcdefgé')}.example", "phone", float(i)) for m in (1, 2) for i in range(60)]
    for start in range(0, 60, 20):
        fact.append(fact_frame(spark, rows[start : start + 20]))
    fact.append(fact_frame(spark, rows[60:]))
    before, second = rows_of(fact.read().collect()), files_of(fact, 202602)
    layout = {r["yyyymm"]: r for r in quality.fact_layout_check(fact.read()).collect()}
    assert (layout[202601]["files"], layout[202601]["rows"], layout[202601]["avg_file_rows"]) == (3, 60, 20.0)
    assert fact.cluster_files() == [202601]
    assert fact.cluster_files() == []
    assert rows_of(fact.read().collect()) == before and files_of(fact, 202602) == second
    for row in quality.origin_files(fact.read()).collect():
        assert (row["rows"], row["max_files_per_origin"]) == (60, 1) and 1 <= row["files"] <= row["origins"]
    assert quality.fact_layout_check(fact.read().where("false")).count() == 0


def test_a_months_files_hold_ranges_of_origins(spark, fact):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "6"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = [fact_row(202601, f"https://site{i % 50:02}.example", "phone", float(i)) for i in range(500)]
        fact.append(fact_frame(spark, rows + [fact_row(202601, "https://site07.example", "desktop")] * 400))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    row = quality.origin_files(fact.read()).first()
    assert row["files"] > 3 and row["max_files_per_origin"] == 1
    assert quality.scattered_months(fact.read()).count() == 0


def test_a_failed_replacement_keeps_the_month(spark, fact):
    fact.append(fact_frame(spark, [fact_row(202601, "https://a.example", "phone", 1.0)]))
    before = rows_of(fact.read().collect())
    broken = fact_frame(spark, [fact_row(202601, "https://b.example", "phone", 2.0)]).withColumn(
        "dealer_name", F.when(F.col("p75_lcp") == 2, F.raise_error(F.lit("lost"))).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        fact.replace_month(broken, 202601)
    assert rows_of(fact.read().collect()) == before


def _source(spark, rows):
    return spark.createDataFrame([
        tuple({"yyyymm": m, "origin": o, "device": d, "p75_lcp": lcp, "rank": 1000}.get(f.name) for f in schemas.DEVICE_SUMMARY.fields)
        for m, o, d, lcp in rows
    ], schemas.DEVICE_SUMMARY)


def test_only_corrected_months_are_reloaded(spark, fact):
    sites = registry_frame(spark, [registry_row(f"https://{s}.example", dealer_name=s) for s in "abc"])
    first = [(m, f"https://{s}.example", d, v) for m in (202510, 202511, 202512) for s, d, v in (("a", "phone", 1.0), ("a", None, None), ("b", "phone", 2.0))]
    for month in (202510, 202511, 202512):
        loads.load_month(_source(spark, first), sites, fact, month, now=NOW)
    untouched = files_of(fact, 202510)
    # Repeats and another order are no corrections; a NULL that became a number is, and so is a site that went away.
    corrected = first[::-1] + first[:2]
    corrected = [(m, o, d, 9.0 if (m, d) == (202511, None) else v) for m, o, d, v in corrected if (m, o) != (202512, "https://b.example")]
    corrected += [(202509, "https://a.example", "phone", 1.0), (202511, "https://elsewhere.example", "phone", 1.0)]
    renamed = registry_frame(spark, [registry_row(f"https://{s}.example", dealer_name=s.upper()) for s in "abc"])
    result = [tuple(r) for r in loads.reload_republished(_source(spark, corrected), renamed, fact, NOW).collect()]
    assert result == [(202510, 2, 0, "keep", 3, 3), (202511, 2, 1, "replace", 3, 3), (202512, 2, 1, "replace", 3, 2)]
    assert files_of(fact, 202510) == untouched
    assert {(r["yyyymm"], r["dealer_name"]) for r in fact.read().collect()} == {(202510, "a"), (202510, "b"), (202511, "A"), (202511, "B"), (202512, "A")}
    again = loads.reload_republished(_source(spark, corrected), renamed, fact, NOW).collect()
    assert {r["action"] for r in again} == {"keep"}
    # A corrected month whose sites all left the registry ends empty; a site that the month never held corrects nothing.
    gone = loads.reload_republished(_source(spark, first), renamed.where("false"), fact, NOW).collect()
    assert [(r["yyyymm"], r["rows_after"]) for r in gone] == [(202510, 3), (202511, 0), (202512, 2)]


def test_rows_of_a_repeated_load_go_and_true_repeats_stay(spark, fact):
    chance = random.Random(4)
    rows = []
    for _ in range(200):
        row = fact_row(
            chance.choice([202510, 202511]), f"https://{chance.choice('ab')}.example", chance.choice(["phone", None]),
            chance.choice([1.0, None, -0.0]), dealer_name=chance.choice(["A", "a", "", None]), extracted_at=chance.choice([FIRST, LATER, None]),
        )
        rows.append(row)
    rows += [fact_row(202512, "https://a.example", "phone", 1.0, extracted_at=FIRST)] * 2
    sets = defaultdict(Counter)
    for row in rows:
        sets[tuple(value for name, value in row.items() if name != "extracted_at")][row["extracted_at"]] += 1
    kept = {key: min(stamps, key=lambda stamp: (stamp is None, stamp or NOW)) for key, stamps in sets.items()}
    want = [row for row in rows if kept[tuple(v for n, v in row.items() if n != "extracted_at")] == row["extracted_at"]]
    removed = Counter(row["yyyymm"] for row in rows) - Counter(row["yyyymm"] for row in want)

    fact.append(fact_frame(spark, rows))
    untouched = files_of(fact, 202512)
    assert {r["yyyymm"]: r["removed"] for r in loads.repair_repeated_loads(fact).collect()} == dict(removed)
    assert rows_of(fact.read().collect()) == rows_of(fact_frame(spark, want).collect())
    assert files_of(fact, 202512) == untouched and loads.repair_repeated_loads(fact).count() == 0


def test_a_large_write_is_dealt_over_more_tasks(spark, fact, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 10, raising=False)
    rows = [fact_row(202601, f"https://site{i:03}.example", "phone", float(i)) for i in range(400)]
    fact.append(fact_frame(spark, rows))
    assert max(r["count"] for r in fact.read().groupBy(F.input_file_name()).count().collect()) <= 40
    assert rows_of(fact.read().collect()) == rows_of(fact_frame(spark, rows).collect())


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_repeated_loads_of_a_large_table_are_dealt_over_more_tasks(spark, fact, monkeypatch, most_broadcast):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(quality, "MOST_REPEATED_KEYS", most_broadcast)
    first = [fact_row(202601, "https://a.example", "phone", float(i), extracted_at=FIRST) for i in range(400)]
    fact.append(fact_frame(spark, first + [{**row, "extracted_at": LATER} for row in first[:300]]))
    ranked = quality.with_load_rank(fact.read()).where("_load > 0")
    assert max(r["count"] for r in ranked.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()) <= 40
    assert [tuple(r) for r in loads.repair_repeated_loads(fact).collect()] == [(202601, 300)]
    assert rows_of(fact.read().collect()) == rows_of(fact_frame(spark, first).collect())
