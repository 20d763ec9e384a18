"""Load jobs: monthly load, forced reload, backfill, history rebuild, registry loads and
the monthly close.

Each job first decides, from per-month row counts, what to write; the decision is a few
rows per month. The data itself moves executor to executor: a pruned source scan, a
broadcast join to the checked-size registry, and a partitioned write. A restarted job
re-plans from what is stored, so months already loaded are skipped, never loaded twice.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions import exprs
from fleetvitals.operators import extract, fleet, history, quality, registry
from fleetvitals.operators.report import monthly_report, transition_counts
from fleetvitals.plans.storage import FactTable, MonthlyResults, RegistryTable, create_tables

log = logging.getLogger(__name__)

LOAD_RESULT = "yyyymm bigint, action string, rows bigint, existing bigint"


def _max_month(df: DataFrame) -> int | None:
    row = df.agg(F.max("yyyymm").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def _min_month(df: DataFrame) -> int | None:
    row = df.agg(F.min("yyyymm").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def load_month(source: DataFrame, registry_df: DataFrame, fact: FactTable, month: int | None = None,
               force: bool = False, now: datetime | None = None) -> Row:
    """Load one month (default: the source's newest) into the fact table.

    Inserts when the month has no rows, skips when it has, replaces when forced (even
    with no new rows, which empties the month). Other months never change. An insert, too,
    commits the month as a whole, so that a load that died leaves nothing that the next one would
    skip. Warns when zero rows are written and prints the month's extraction summary.
    """
    m = month if month is not None else _max_month(source)
    if m is None:
        raise ValueError("the source has no rows, so there is no month to load")
    existing = fact.month_rows(m)
    rows = extract.extract_month(source, registry_df, m, now)
    if existing == 0:
        action, written = "insert", fact.overwrite_months(rows)
    elif not force:
        log.info("month %d already has %d rows; skipping (force to replace)", m, existing)
        return Row(yyyymm=m, action="skip", rows=0, existing=existing)
    else:
        action, written = "replace", fact.replace_month(rows, m)
    if written == 0:
        log.warning("month %d: zero rows written; is the registry loaded and the month published?", m)
    print(f"Month {m}: {written} rows written")
    extract.extraction_summary(fact.read(), m).show(truncate=False)
    return Row(yyyymm=m, action=action, rows=written, existing=existing)


def force_reload_month(source: DataFrame, registry_df: DataFrame, fact: FactTable, month: int | None = None,
                       now: datetime | None = None) -> Row:
    """Replace a month (default: the newest loaded) with rows from the corrected source
    and the current registry."""
    m = month if month is not None else _max_month(fact.read())
    if m is None:
        raise ValueError("the fact table is empty; nothing to reload")
    return load_month(source, registry_df, fact, m, force=True, now=now)


@dataclass
class BackfillResult:
    processed: int = 0
    skipped: int = 0
    errors: int = 0
    rows_added: int = 0
    per_month: dict[int, tuple[str, int]] | None = None  # month -> (action, rows before)

    def row(self) -> Row:
        return Row(processed=self.processed, skipped=self.skipped, errors=self.errors, rows_added=self.rows_added)


def backfill(source: DataFrame, registry_df: DataFrame, fact: FactTable, start: int | None = 202301,
             end: int | None = None, force: bool = False, now: datetime | None = None) -> BackfillResult:
    """Load every month of a range that is missing (or every month, when forced).

    Plans first: each month is 'load' (no rows), 'skip' or, when forced, 'replace'. All
    pending months are extracted in one job and written with a dynamic partition
    overwrite; a forced month that produced no rows is then emptied. If that job fails,
    the months are retried one at a time: a failed month stays as it was, is counted,
    and the others go on. A month with no source rows counts as processed.
    """
    s = start if start is not None else _min_month(fact.read())
    e = end if end is not None else _max_month(source)
    result = BackfillResult(per_month={})
    if s is None or e is None:
        return result
    plan = extract.backfill_plan(fact.read(), source, s, e, force).collect()
    pending = [(r["yyyymm"], r["action"], r["existing_rows"]) for r in plan if r["action"] != "skip"]
    result.skipped = len(plan) - len(pending)
    result.per_month = {r["yyyymm"]: (r["action"], r["existing_rows"]) for r in plan}
    if not pending:
        return result
    months = [m for m, _, _ in pending]
    try:
        # One pass over the pending source months.
        rows = extract.extract_rows(source.where(F.col("yyyymm").isin(months)), registry_df, now)
        result.rows_added = sum(fact.replace_months(rows, months).values())
        result.processed = len(pending)
    except Exception as exc:
        log.warning("backfill of %d months in one job failed (%s); retrying month by month", len(months), exc)
        result.rows_added = 0
        for m, action, _ in pending:
            try:
                rows = extract.extract_month(source, registry_df, m, now)
                result.rows_added += fact.replace_month(rows, m)
                result.processed += 1
            except Exception as month_exc:
                log.error("backfill of month %d failed: %s", m, month_exc)
                result.errors += 1
    log.info("backfill %d-%d: %s", s, e, result.row().asDict())
    return result


def rebuild_history(spark: SparkSession, source: DataFrame, registry_df: DataFrame, fact: FactTable,
                    start: int | None = None, end: int | None = None, now: datetime | None = None) -> DataFrame:
    """Forced backfill of a range (default: first loaded month to the source's newest).

    Every month is cleared and refilled from the current source and registry, so a
    month absent from the source ends empty. Returns per month its action and its rows
    before and after.
    """
    s = start if start is not None else _min_month(fact.read())
    e = end if end is not None else _max_month(source)
    if s is None or e is None:
        return spark.createDataFrame([], "yyyymm bigint, action string, rows_before bigint, rows_after bigint")
    result = backfill(source, registry_df, fact, s, e, force=True, now=now)
    after = fact.month_counts(exprs.months_between(s, e))
    rows = [
        (m, "replace" if before > 0 else "load", before, after.get(m, 0))
        for m, (_, before) in sorted(result.per_month.items())
    ]
    return spark.createDataFrame(rows, "yyyymm bigint, action string, rows_before bigint, rows_after bigint")


def reload_republished(source: DataFrame, registry_df: DataFrame, fact: FactTable, now: datetime | None = None) -> DataFrame:
    """Reload the loaded months whose measures the source has since corrected, and no others.

    Returns ``yyyymm, sites, changed_sites, action, rows_before, rows_after`` for every month that both tables hold. A
    month that is replaced takes the registry's present attributes; a changed registry alone replaces nothing. A second
    run finds nothing to do.
    """
    found = extract.republished_months(source, fact.read()).orderBy("yyyymm").collect()
    changed = [r["yyyymm"] for r in found if r["changed_sites"]]
    after = {}
    if changed:
        rows = extract.extract_rows(source.where(F.col("yyyymm").isin(changed)), registry_df, now)
        after = fact.replace_months(rows, changed)
        log.info("reloaded republished months: %s", after)
    return source.sparkSession.createDataFrame(
        [
            (r["yyyymm"], r["sites"], r["changed_sites"], "replace" if r["changed_sites"] else "keep", r["rows_before"],
             after.get(r["yyyymm"], r["rows_before"]))
            for r in found
        ],
        "yyyymm bigint, sites bigint, changed_sites bigint, action string, rows_before bigint, rows_after bigint",
    )


def repair_repeated_loads(fact: FactTable) -> DataFrame:
    """Remove rows that a retried load wrote again, keeping those of the first load.

    Only months with such rows are rewritten. Returns ``yyyymm, removed`` for these; a second run returns none.
    """
    found = quality.repeated_loads(fact.read()).orderBy("yyyymm").collect()
    if found:
        rows = fact.read().where(F.col("yyyymm").isin([r["yyyymm"] for r in found]))
        fact.overwrite_months(quality.with_load_rank(rows).where("_load = 1"))
        log.info("removed repeated rows: %s", {r["yyyymm"]: r["removed"] for r in found})
    return fact.spark.createDataFrame([tuple(r) for r in found], "yyyymm bigint, removed bigint")


def update_results(fact: DataFrame, registry_df: DataFrame, months: list[int] | None = None,
                   lines: MonthlyResults | None = None, rollup: MonthlyResults | None = None) -> None:
    """Work out the stored results of ``months``, or of all months that are loaded or have results, anew."""
    for table, work_out in (
        (lines, lambda wanted: history.report_lines(fact, registry_df, wanted)),
        (rollup, lambda wanted: fleet.dashboard_rollup(fact.where(F.col("yyyymm").isin(wanted)))),
    ):
        if table is not None:
            wanted = months
            if wanted is None:
                both = fact.select("yyyymm").union(table.read().select("yyyymm")).distinct()
                wanted = [r["yyyymm"] for r in both.collect()]
            table.replace(work_out(wanted), wanted)


def initial_setup(spark: SparkSession, database: str, location: str, source: DataFrame, text_rows: DataFrame,
                  fact: FactTable, registry_table: RegistryTable, now: datetime | None = None) -> None:
    """The first deployment: tables, registry, every published month, and the checks.

    Every step sees what is there already and does only the rest, so a run that stopped anywhere is
    finished by running it again, and a run after that changes no row. Raises ``ValidationFailed`` when a check fails.
    """
    create_tables(spark, database, location)
    if registry_table.read().isEmpty():
        load_registry_full(text_rows, registry_table, now)
    result = backfill(source, registry_table.read(), fact, now=now)
    if result.errors:
        raise RuntimeError(f"{result.errors} months could not be loaded; run the setup again")
    quality.require_valid(fact.read(), registry_table.read())


def load_registry_full(text_rows: DataFrame, table: RegistryTable, now: datetime | None = None) -> Row:
    """Replace the registry with one cleaned registry file.

    Logs the audit warnings and stores the rows without an origin beside the registry, then
    writes the normalised, de-duplicated, conformed rows. Re-running gives the same tables.
    """
    _quarantine(text_rows, table, append=False)
    return table.write(registry.clean_registry(text_rows, now), append=False)


def load_registry_append(text_rows: DataFrame, table: RegistryTable, now: datetime | None = None) -> Row:
    """Append a file of new dealers, cleaned within the file, without checking rows
    already in the registry (an origin already present is added again)."""
    _quarantine(text_rows, table, append=True)
    return table.write(registry.clean_registry(text_rows, now), append=True)


def _quarantine(text_rows: DataFrame, table: RegistryTable, append: bool) -> None:
    for r in registry.audit_registry(text_rows).collect():
        if r["n"]:
            log.warning("registry %s: %d rows, e.g. %s", r["issue"], r["n"], ", ".join(r["examples"]))
    n = table.write_rejects(registry.registry_rejects(text_rows), append)
    if n:
        log.warning("registry: %d rows without an origin went to %s", n, table.rejects_path)


def monthly_close(spark: SparkSession, source: DataFrame, registry_df: DataFrame, fact: FactTable,
                  report_path: str, now: datetime | None = None, lines: MonthlyResults | None = None,
                  rollup: MonthlyResults | None = None) -> Row:
    """The monthly run: load the source's newest month unless present, validate the fact
    table, and write that month's report lines to ``report_path`` (one folder per month).

    A rerun skips the load and rebuilds the same report. The month's part of ``lines``, the reports of all
    months, and of ``rollup``, the dashboards' sums, is brought up to date where they are given.
    """
    m = _max_month(source)
    if m is None:
        raise ValueError("the source has no rows")
    existing = fact.month_rows(m)
    if existing == 0:
        action, written = "insert", fact.overwrite_months(extract.extract_month(source, registry_df, m, now))
    else:
        action, written = "skip", 0
    table = fact.read()
    verdict = quality.validation_report(table, registry_df)
    prev = exprs.prev_month(m)
    # The report reads the two months many times; keep them once, for this job only.
    two_months = table.where(F.col("yyyymm").isin(m, prev)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = monthly_report(two_months, registry_df, m)
        report.write.mode("overwrite").parquet(f"{report_path.rstrip('/')}/yyyymm={m}")
        update_results(two_months, registry_df, [m], lines, rollup)
        has_prev = two_months.where(F.col("yyyymm") == prev).limit(1).count() > 0
        moves = transition_counts(two_months, m).collect()
    finally:
        two_months.unpersist()
    counts = {}
    for r in moves:
        reg = r["category"].endswith("regression")
        counts[reg] = counts.get(reg, 0) + r["n"]
    return Row(
        yyyymm=m, action=action, rows=written, validation_passed=verdict.overall, has_prev=has_prev,
        regressions=int(counts.get(True, 0)), improvements=int(counts.get(False, 0)),
    )
