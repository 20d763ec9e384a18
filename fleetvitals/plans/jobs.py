"""Jobs over a warehouse folder: each reads the tables it needs and runs one operator.

A warehouse folder holds ``origins``, ``cwv_monthly``, ``device_summary``,
``registry_drop`` and ``query_jobs`` as ``<name>.parquet`` (see ``sources.tables``). The
read-only jobs take ``(spark, tables_dir)`` and return a lazy DataFrame. Where they have them, ``month``
picks another month than the latest, ``devices`` the devices that count and ``origin`` one site. The loading jobs
write into the warehouse they are given and return what they did.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.metrics import ALL, DEVICES
from fleetvitals.operators import extract, fleet, history, quality, registry, report, sites, usage
from fleetvitals.plans import loads
from fleetvitals.plans.storage import FactTable, MonthlyResults, RegistryTable, create_tables
from fleetvitals.sources.tables import Warehouse
from fleetvitals.streaming import fact_stream, usage_stream

# The dealer team's two registry files: the full list of active dealers, and new dealers.
FULL_FILE = "dealers_full.csv"
NEW_FILE = "dealers_new.csv"


def _w(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, tables_dir)


# Extraction and planning -------------------------------------------------------------

def latest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest month of the source and of the fact table."""
    w = _w(spark, tables_dir)
    return extract.latest_month({"device_summary": w.source, "cwv_monthly": w.fact})


def month_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per month from the fact table's first month to the source's newest."""
    w = _w(spark, tables_dir)
    return extract.month_row_count(w.fact, extract.first_month_col(w.fact), extract.latest_month_col(w.source))


def extract_month(spark: SparkSession, tables_dir: str, month: int | None = None,
                  now: datetime | None = None) -> DataFrame:
    """Fact rows of a source month (default: the newest), stamped with ``now``."""
    w = _w(spark, tables_dir)
    return extract.extract_month(w.source, w.registry, month, now)


def extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device of the latest loaded month: rows and mean p75s."""
    return extract.extraction_summary(_w(spark, tables_dir).fact)


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months from 202301 to the newest source month with their stored rows and action."""
    w = _w(spark, tables_dir)
    return extract.backfill_plan(w.fact, w.source, 202301, None, False)


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months without rows inside the loaded history."""
    return extract.missing_months(_w(spark, tables_dir).fact)


def pending_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source months not yet loaded, with their source row counts."""
    w = _w(spark, tables_dir)
    return extract.pending_months(w.source, w.fact)


def source_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source month: active registry sites the month holds."""
    w = _w(spark, tables_dir)
    return extract.source_match_rate(w.source, w.registry)


def approx_origins_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an approximate distinct-origin count per source month."""
    return extract.approx_origins_by_month(_w(spark, tables_dir).source)


# Quality -----------------------------------------------------------------------------

def check_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows and active rows; fails on an empty registry."""
    return quality.check_registry(_w(spark, tables_dir).registry)


def check_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct origins per loaded month."""
    return quality.check_months(_w(spark, tables_dir).fact)


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL origins, devices and months in the fact table."""
    return quality.check_nulls(_w(spark, tables_dir).fact)


def check_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean bucket-sum-to-density ratio per metric."""
    return quality.check_distributions(_w(spark, tables_dir).fact)


def check_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest month's sites against active registry rows."""
    w = _w(spark, tables_dir)
    return quality.check_coverage(w.fact, w.registry)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five checks and the overall verdict, one row each."""
    w = _w(spark, tables_dir)
    return quality.validation_report(w.fact, w.registry).to_frame(spark)


def require_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``validation_report`` for schedulers: raises ``ValidationFailed`` when the overall verdict is a fail."""
    w = _w(spark, tables_dir)
    return quality.require_valid(w.fact, w.registry).to_frame(spark)


def duplicate_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-device-month keys held by several fact rows."""
    return quality.duplicate_fact_keys(_w(spark, tables_dir).fact)


def fact_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: data files of the fact table and the rows in them."""
    return quality.fact_layout_check(_w(spark, tables_dir).fact)


# Fleet dashboards ----------------------------------------------------------------------

def pass_rates(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month's good rate for each of the five vitals."""
    return fleet.pass_rates(_w(spark, tables_dir).fact, devices)


def site_pass_fail(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month's sites passing and failing all three core vitals."""
    return fleet.site_pass_fail(_w(spark, tables_dir).fact, devices)


def site_pass_fail_trend(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Per month: sites passing and failing all three core vitals."""
    return fleet.site_pass_fail_trend(_w(spark, tables_dir).fact, devices)


def pass_rates_by_device(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month's core rates, all-three rate, sites and mean p75s per device."""
    return fleet.pass_rates_by_device(_w(spark, tables_dir).fact, devices)


def pass_rate_trend(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Per month: good rates of the three core vitals."""
    return fleet.pass_rate_trend(_w(spark, tables_dir).fact, devices)


def p75_trend(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Per month and vital: mean p75."""
    return fleet.p75_trend(_w(spark, tables_dir).fact, devices)


def pass_rates_by_brand(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month's core good rates per brand, weakest LCP first."""
    return fleet.pass_rates_by_brand(_w(spark, tables_dir).fact, devices)


def brand_pass_rate_trend(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Per month and brand: core good rates."""
    return fleet.brand_pass_rate_trend(_w(spark, tables_dir).fact, devices)


def pass_rates_by_group(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month's core good rates per dealer group."""
    return fleet.pass_rates_by_group(_w(spark, tables_dir).fact, devices)


def pass_rates_by_region(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month's core good rates per region."""
    return fleet.pass_rates_by_region(_w(spark, tables_dir).fact, devices)


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites with data in the latest month beside active registry rows."""
    w = _w(spark, tables_dir)
    return fleet.coverage_summary(w.fact, w.registry)


def classify_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row rated per vital, with PASS / FAIL."""
    return fleet.classify_vitals(_w(spark, tables_dir).fact)


def fleet_distribution(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month's mean share of good, middle and poor page loads per core vital."""
    return fleet.fleet_distribution(_w(spark, tables_dir).fact, devices)


def worst_sites(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """The 25 worst rows per core vital in the latest month."""
    return fleet.worst_sites(_w(spark, tables_dir).fact, devices)


def site_pass_fail_by_brand(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Latest month's sites passing and failing all three core vitals per brand."""
    return fleet.site_pass_fail_by_brand(_w(spark, tables_dir).fact, devices)


def fleet_vs_public(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core good rates of fleet and public sites per month, device and popularity rank."""
    w = _w(spark, tables_dir)
    return fleet.fleet_vs_public(w.source, w.registry)


# Drill-downs ---------------------------------------------------------------------------

def site_info(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Per site: dealer details from its newest fact rows."""
    return sites.site_info(_w(spark, tables_dir).fact, origin=origin)


def site_status(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES, origin: str | None = None) -> DataFrame:
    """Per site: mean p75 LCP, INP and CLS in its newest month."""
    return sites.site_status(_w(spark, tables_dir).fact, devices, origin=origin)


def site_trend(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES, origin: str | None = None) -> DataFrame:
    """Per site, month and vital: mean p75."""
    return sites.site_trend(_w(spark, tables_dir).fact, devices, origin=origin)


def site_distribution_trend(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES, origin: str | None = None) -> DataFrame:
    """Per site, month and core vital: good, middle and poor shares."""
    return sites.site_distribution_trend(_w(spark, tables_dir).fact, devices, origin=origin)


def site_device_breakdown(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """Per site and device of its newest month: mean p75s."""
    return sites.site_device_breakdown(_w(spark, tables_dir).fact, origin=origin)


def site_navigation(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES, origin: str | None = None) -> DataFrame:
    """Per site: share of page loads by navigation type in its newest month."""
    return sites.site_navigation(_w(spark, tables_dir).fact, devices, origin=origin)


def sites_with_navigation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten sites by name that have navigation data."""
    return sites.sites_with_navigation(_w(spark, tables_dir).fact)


def sites_without_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active sites without rows in the latest month, with their last month."""
    w = _w(spark, tables_dir)
    return sites.sites_without_data(w.fact, w.registry)


def attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites whose registry attributes differ from their newest fact snapshot."""
    w = _w(spark, tables_dir)
    return sites.attribute_drift(w.fact, w.registry)


def failing_streaks(spark: SparkSession, tables_dir: str, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Sites that fail now, with the months in a row that they have failed."""
    return history.failing_streaks(_w(spark, tables_dir).fact, devices)


def version_upgrade_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean change of core vitals per platform version before and after."""
    return history.version_upgrade_effect(_w(spark, tables_dir).fact)


# Month over month ----------------------------------------------------------------------

def fleet_summary(spark: SparkSession, tables_dir: str, month: int | None = None) -> DataFrame:
    """Latest month's fleet health with changes from the month before."""
    w = _w(spark, tables_dir)
    return report.fleet_summary(w.fact, w.registry, month)


def regressions(spark: SparkSession, tables_dir: str, month: int | None = None) -> DataFrame:
    """Latest month's pairs that went from good to poor."""
    return report.regressions(_w(spark, tables_dir).fact, month)


def improvements(spark: SparkSession, tables_dir: str, month: int | None = None) -> DataFrame:
    """Latest month's pairs that went from poor to good."""
    return report.improvements(_w(spark, tables_dir).fact, month)


def largest_increases(spark: SparkSession, tables_dir: str, month: int | None = None) -> DataFrame:
    """The ten largest LCP rises from the month before."""
    return report.largest_increases(_w(spark, tables_dir).fact, month)


def worst_offenders(spark: SparkSession, tables_dir: str, month: int | None = None) -> DataFrame:
    """Latest month's rows in the worst five on any core vital, with all ranks."""
    return report.worst_offenders(_w(spark, tables_dir).fact, month)


def worst_by_metric(spark: SparkSession, tables_dir: str, month: int | None = None) -> DataFrame:
    """Latest month's five worst rows per core vital."""
    return report.worst_by_metric(_w(spark, tables_dir).fact, month)


def transition_digest(spark: SparkSession, tables_dir: str, month: int | None = None) -> DataFrame:
    """Per transition category: count and first examples."""
    return report.transition_digest(_w(spark, tables_dir).fact, month)


def site_month_pairs(spark: SparkSession, tables_dir: str, month: int | None = None) -> DataFrame:
    """Latest month's rows paired with the month before, with deltas."""
    return report.site_month_pairs(_w(spark, tables_dir).fact, month)


def monthly_report(spark: SparkSession, tables_dir: str, month: int | None = None) -> DataFrame:
    """The latest month's report as ordered lines."""
    w = _w(spark, tables_dir)
    return report.monthly_report(w.fact, w.registry, month)


# Registry ------------------------------------------------------------------------------

def audit_registry(spark: SparkSession, tables_dir: str, file_name: str = FULL_FILE) -> DataFrame:
    """Warnings for one registry file of the registry drop (default: the full dealer list)."""
    text = _w(spark, tables_dir).registry_text
    return registry.audit_registry(text.where(F.col("file_name") == file_name))


def registry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry drop rows held back for a missing origin."""
    return registry.registry_rejects(_w(spark, tables_dir).registry_text)


# Usage ---------------------------------------------------------------------------------

def scan_cost(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Bytes scanned in the 30 days before ``as_of`` (default now) and their cost."""
    return usage.scan_cost(_w(spark, tables_dir).jobs, as_of or datetime.now().astimezone())


def daily_scan_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: jobs, cache hits, bytes scanned and cost."""
    return usage.daily_scan_cost(_w(spark, tables_dir).jobs)


def scan_cost_by_user(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per user over the 30 days before ``as_of``: jobs, bytes, cost and share."""
    return usage.scan_cost_by_user(_w(spark, tables_dir).jobs, as_of or datetime.now().astimezone())


# Loading jobs: these write into the warehouse folder they are given --------------------

def _loads_warehouse(spark: SparkSession, warehouse_dir: str, source_path: str | None,
                     registry_path: str | None) -> Warehouse:
    elsewhere = {}
    if source_path:
        elsewhere["device_summary"] = source_path
    if registry_path:
        elsewhere["origins"] = registry_path
    return Warehouse(spark, warehouse_dir, elsewhere)


def _fact(spark: SparkSession, warehouse_dir: str) -> FactTable:
    return FactTable(spark, os.path.join(warehouse_dir, "cwv_monthly.parquet"))


def _registry_table(spark: SparkSession, warehouse_dir: str) -> RegistryTable:
    return RegistryTable(spark, os.path.join(warehouse_dir, "origins.parquet"))


ROLLUP_SCHEMA = "yyyymm bigint, device string, brand string, rows bigint, cwv_good bigint, " + ", ".join(
    f"{m.name}_good bigint, {m.name}_n bigint, {m.name}_sum double" for m in ALL
)


def _rollup(spark: SparkSession, warehouse_dir: str) -> MonthlyResults:
    return MonthlyResults(spark, os.path.join(warehouse_dir, "dashboard_rollup.parquet"), ROLLUP_SCHEMA)


def _report_lines(spark: SparkSession, warehouse_dir: str) -> MonthlyResults:
    path = os.path.join(warehouse_dir, "report_lines.parquet")
    return MonthlyResults(spark, path, "yyyymm bigint, section string, position bigint, line string")


def _row_frame(spark: SparkSession, row, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(row)], schema)


def run_monthly_load(spark: SparkSession, warehouse_dir: str, month: int | None = None, force: bool = False,
                     now: datetime | None = None,
                     source_path: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Load a month (default: the newest source month) unless present; replace it when forced."""
    w = _loads_warehouse(spark, warehouse_dir, source_path, registry_path)
    row = loads.load_month(w.source, w.registry, _fact(spark, warehouse_dir), month, force, now)
    return _row_frame(spark, row, loads.LOAD_RESULT)


def run_force_reload(spark: SparkSession, warehouse_dir: str, month: int | None = None,
                     now: datetime | None = None,
                     source_path: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Replace a month (default: the newest loaded) from the source; returns the fact table after."""
    w = _loads_warehouse(spark, warehouse_dir, source_path, registry_path)
    fact = _fact(spark, warehouse_dir)
    loads.force_reload_month(w.source, w.registry, fact, month, now)
    return fact.read()


def run_backfill(spark: SparkSession, warehouse_dir: str, start: int | None = 202301, end: int | None = None,
                 force: bool = False, now: datetime | None = None,
                     source_path: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Load every missing month of a range; returns processed, skipped, errors and rows added."""
    w = _loads_warehouse(spark, warehouse_dir, source_path, registry_path)
    result = loads.backfill(w.source, w.registry, _fact(spark, warehouse_dir), start, end, force, now)
    return _row_frame(spark, result.row(), "processed bigint, skipped bigint, errors bigint, rows_added bigint")


def run_rebuild_history(spark: SparkSession, warehouse_dir: str, start: int | None = None, end: int | None = None,
                        now: datetime | None = None,
                     source_path: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Clear and refill every month of a range; returns rows before and after per month."""
    w = _loads_warehouse(spark, warehouse_dir, source_path, registry_path)
    return loads.rebuild_history(spark, w.source, w.registry, _fact(spark, warehouse_dir), start, end, now)


def run_reload_republished(spark: SparkSession, warehouse_dir: str, now: datetime | None = None,
                           source_path: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Reload the months that the source has corrected; returns what was found and done per month."""
    w = _loads_warehouse(spark, warehouse_dir, source_path, registry_path)
    return loads.reload_republished(w.source, w.registry, _fact(spark, warehouse_dir), now)


def run_repair_repeated_loads(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Remove what retried loads wrote twice; returns the rows removed per month."""
    return loads.repair_repeated_loads(_fact(spark, warehouse_dir))


def run_cluster_fact_files(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Bring each site's rows of a month into one file; returns per month how sites lie in files."""
    fact = _fact(spark, warehouse_dir)
    fact.cluster_files()
    return quality.origin_files(fact.read())


def run_dashboard_rollup(spark: SparkSession, warehouse_dir: str, months: list[int] | None = None,
                         fact_path: str | None = None) -> DataFrame:
    """Bring the dashboards' sums up to date for ``months`` (default: all); returns the table of sums.

    ``fleet.rates_from_rollup`` answers any selection of devices from it.
    """
    fact = Warehouse(spark, warehouse_dir, {"cwv_monthly": fact_path} if fact_path else None).fact
    table = _rollup(spark, warehouse_dir)
    loads.update_results(fact, None, months, rollup=table)
    return table.read()


def run_report_lines(spark: SparkSession, warehouse_dir: str, months: list[int] | None = None,
                     fact_path: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Bring the stored report lines of ``months`` (default: all) up to date; returns the lines of every month."""
    elsewhere = {name: path for name, path in (("cwv_monthly", fact_path), ("origins", registry_path)) if path}
    w = Warehouse(spark, warehouse_dir, elsewhere)
    table = _report_lines(spark, warehouse_dir)
    loads.update_results(w.fact, w.registry, months, lines=table)
    return table.read()


def run_initial_setup(spark: SparkSession, warehouse_dir: str, text_rows: DataFrame, database: str = "fleetvitals",
                      now: datetime | None = None, source_path: str | None = None) -> DataFrame:
    """Set up a new warehouse from a dealer file and the public source; returns the fact table.

    Run it again after a failure: it goes on where it stopped.
    """
    source = _loads_warehouse(spark, warehouse_dir, source_path, None).source
    fact, registry_table = _fact(spark, warehouse_dir), _registry_table(spark, warehouse_dir)
    loads.initial_setup(spark, database, warehouse_dir, source, text_rows, fact, registry_table, now)
    return fact.read()


def run_setup_tables(spark: SparkSession, warehouse_dir: str, database: str = "fleetvitals") -> DataFrame:
    """Create the namespace, the registry and the month-partitioned fact table if absent, over the files that
    this warehouse's loads write."""
    return create_tables(spark, database, warehouse_dir)


def run_registry_full_load(spark: SparkSession, warehouse_dir: str, text_rows: DataFrame,
                           now: datetime | None = None) -> DataFrame:
    """Replace the registry with one cleaned registry file; returns the registry after."""
    table = _registry_table(spark, warehouse_dir)
    loads.load_registry_full(text_rows, table, now)
    return table.read()


def run_registry_append(spark: SparkSession, warehouse_dir: str, text_rows: DataFrame,
                        now: datetime | None = None) -> DataFrame:
    """Append one cleaned registry file to the registry; returns the registry after."""
    table = _registry_table(spark, warehouse_dir)
    loads.load_registry_append(text_rows, table, now)
    return table.read()


def run_monthly_close(spark: SparkSession, warehouse_dir: str, now: datetime | None = None,
                     source_path: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Load the newest source month, validate, and write the month's report lines."""
    w = _loads_warehouse(spark, warehouse_dir, source_path, registry_path)
    row = loads.monthly_close(
        spark, w.source, w.registry, _fact(spark, warehouse_dir), os.path.join(warehouse_dir, "monthly_report.parquet"), now,
        _report_lines(spark, warehouse_dir), _rollup(spark, warehouse_dir),
    )
    return _row_frame(
        spark, row,
        "yyyymm bigint, action string, rows bigint, validation_passed boolean, has_prev boolean, "
        "regressions bigint, improvements bigint",
    )


def run_fact_stream(spark: SparkSession, warehouse_dir: str, source_dir: str, checkpoint_dir: str | None = None,
                    registry_path: str | None = None) -> None:
    """Ingest what has arrived in ``source_dir`` into the warehouse's fact table.

    Progress is kept in ``checkpoint_dir``, by default a folder of the warehouse that belongs to this source,
    so that the next run goes on with the months this one began.
    """
    w = _loads_warehouse(spark, warehouse_dir, None, registry_path)
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    ckpt = checkpoint_dir or os.path.join(warehouse_dir, "_streams", f"fact-{source}")
    fact_stream.run_fact_stream(spark, source_dir, lambda: w.registry, _fact(spark, warehouse_dir), ckpt)


def run_daily_cost_stream(spark: SparkSession, jobs_dir: str, totals_path: str, checkpoint_dir: str) -> DataFrame:
    """Bring the daily cost totals up to date with the job log; returns the totals."""
    usage_stream.run_daily_cost_stream(spark, jobs_dir, totals_path, checkpoint_dir)
    return usage_stream.read_daily_totals(spark, totals_path)
