"""Streaming jobs: restarts neither lose nor repeat rows; late job-log rows land on their day."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetvitals.operators.extract import extract_month
from fleetvitals.operators.usage import daily_scan_cost
from fleetvitals.plans import jobs
from fleetvitals.plans.storage import FactTable
from fleetvitals.sources.tables import Warehouse, table_path
from fleetvitals.streaming import fact_stream, usage_stream
from tests.helpers import rows_of


def test_daily_cost_stream_equals_batch_totals(spark, data_dir, workdir):
    jobs = Warehouse(spark, os.path.join(data_dir, "sf0.001")).jobs
    logs, totals, ckpt = (os.path.join(workdir, n) for n in ("logs", "totals", "ckpt"))
    # Rows arrive newest first, so older days keep receiving late rows after a restart.
    cut = jobs.agg(F.percentile_approx("creation_time", 0.5)).first()[0]
    for part in (jobs.where(F.col("creation_time") >= cut), jobs.where(F.col("creation_time") < cut)):
        part.write.mode("append").parquet(logs)
        usage_stream.run_daily_cost_stream(spark, logs, totals, ckpt)
    usage_stream.run_daily_cost_stream(spark, logs, totals, ckpt)
    got = usage_stream.read_daily_totals(spark, totals)
    want = daily_scan_cost(jobs).drop("cache_hits")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_fact_stream_appends_each_row_once(spark, data_dir, workdir):
    tables = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    fact = FactTable(spark, os.path.join(workdir, "fact"))
    fact.append(tables.fact.where(F.col("yyyymm") == 202512))
    source_dir, ckpt = os.path.join(workdir, "src"), os.path.join(workdir, "ckpt")
    src = tables.source
    for i in range(2):
        src.where(F.pmod(F.xxhash64("origin"), F.lit(2)) == i).write.mode("append").parquet(source_dir)
        fact_stream.run_fact_stream(spark, source_dir, lambda: tables.registry, fact, ckpt)
    fact_stream.run_fact_stream(spark, source_dir, lambda: tables.registry, fact, ckpt)
    counts = fact.month_counts()
    for m in (202510, 202511, 202601):
        assert counts.get(m, 0) == extract_month(src, tables.registry, m).count()
    assert counts[202512] == tables.fact.where(F.col("yyyymm") == 202512).count()


def test_stream_runs_without_a_named_checkpoint_continue_each_other(spark, data_dir, workdir):
    tables = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    warehouse, source_dir = os.path.join(workdir, "warehouse"), os.path.join(workdir, "src")
    month = tables.source.where(F.col("yyyymm") == 202601)
    for half in range(2):
        month.where(F.pmod(F.xxhash64("origin"), F.lit(2)) == half).write.mode("append").parquet(source_dir)
        jobs.run_fact_stream(spark, warehouse, source_dir, registry_path=tables.path("origins"))
    stored = FactTable(spark, table_path(warehouse, "cwv_monthly")).month_counts()
    assert stored == {202601: extract_month(tables.source, tables.registry, 202601).count()}


def test_a_replayed_epoch_leaves_the_table_as_one_run_would(spark, data_dir, workdir):
    tables = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    fact = FactTable(spark, os.path.join(workdir, "fact"))
    write = fact_stream.write_exactly_once(fact, os.path.join(workdir, "staged"))
    first = tables.fact.where(F.col("yyyymm") == 202512)
    second = tables.fact.where(F.col("yyyymm").isin(202511, 202512))
    write(first, 0)
    write(first, 0)
    write(second, 1)
    write(second, 1)
    n12, n11 = first.count(), tables.fact.where(F.col("yyyymm") == 202511).count()
    assert fact.month_counts() == {202512: 2 * n12, 202511: n11}


def test_months_that_a_load_wrote_outlive_late_files(spark, data_dir, workdir):
    tables = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    warehouse, arrivals = os.path.join(workdir, "warehouse"), os.path.join(workdir, "src")
    inputs = {"source_path": tables.path("device_summary"), "registry_path": tables.path("origins")}
    month = tables.source.where(F.col("yyyymm") == 202601)
    whole = {202601: extract_month(tables.source, tables.registry, 202601).count()}
    fact = FactTable(spark, table_path(warehouse, "cwv_monthly"))

    def arrive(third: int) -> None:
        month.where(F.pmod(F.xxhash64("origin"), F.lit(3)) == third).write.mode("append").parquet(arrivals)
        jobs.run_fact_stream(spark, warehouse, arrivals, registry_path=tables.path("origins"))

    arrive(0)
    assert 0 < fact.month_counts()[202601] < whole[202601]
    jobs.run_monthly_load(spark, warehouse, month=202601, force=True, **inputs)
    for third in (1, 2):
        arrive(third)
        assert fact.month_counts() == whole


def test_a_load_before_the_first_file_of_a_month_is_kept(spark, data_dir, workdir):
    tables = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    warehouse, arrivals = os.path.join(workdir, "warehouse"), os.path.join(workdir, "src")
    inputs = {"source_path": tables.path("device_summary"), "registry_path": tables.path("origins")}
    for months in ([202511], [202601]):
        tables.source.where(F.col("yyyymm").isin(months)).limit(500).write.mode("append").parquet(arrivals)
        jobs.run_fact_stream(spark, warehouse, arrivals, registry_path=tables.path("origins"))
        jobs.run_monthly_load(spark, warehouse, month=202601, **inputs)
    stored = FactTable(spark, table_path(warehouse, "cwv_monthly")).month_counts()
    assert stored[202601] == extract_month(tables.source, tables.registry, 202601).count()


def test_micro_batches_append_and_replays_replace_only_their_own_rows(spark, data_dir, workdir):
    rows = Warehouse(spark, os.path.join(data_dir, "sf0.001")).fact.where(F.col("yyyymm") == 202512)
    fact = FactTable(spark, os.path.join(workdir, "fact"))
    write = fact_stream.write_exactly_once(fact, os.path.join(workdir, "stamps"))
    folder = os.path.join(workdir, "fact", "yyyymm=202512")
    write(rows.limit(10), 0)
    first = set(os.listdir(folder))
    write(rows.limit(20), 1)
    assert first < set(os.listdir(folder))
    # The first attempt of this epoch left only a part of its rows.
    stamp = fact_stream.load_stamp(spark, os.path.join(workdir, "stamps"), 2)
    fact.append(rows.limit(7).withColumn("extracted_at", F.timestamp_micros(F.lit(stamp))))
    write(rows.limit(30), 2)
    stamps = fact.read().groupBy("extracted_at").count().collect()
    assert sorted(r["count"] for r in stamps) == [10, 20, 30]
