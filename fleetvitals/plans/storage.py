"""Writers: the month-partitioned fact table, the registry table and their catalog entries.

The fact table is a Parquet folder partitioned by ``yyyymm``, so a one-month query reads
one partition. Rows are written in ranges of month and origin: all rows of a site's month lie in
one file, next to its neighbours by name, so that Parquet statistics leave one file of a month to read for one site.
Rows are computed and stored in the shared work folder before a write begins, and the months that a write
replaces change over when all of its files are complete.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetvitals.functions.joins import ROWS_PER_TASK
from fleetvitals.operators import quality
from fleetvitals.sources import schemas
from fleetvitals.sources.tables import shared_dir, table_path

log = logging.getLogger(__name__)

CLUSTER_COLUMNS = ("origin", "oem_brand", "region")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _observed_write(df: DataFrame, label: str):
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _same_folder(one: str, other: str) -> bool:
    a, b = urlsplit(one), urlsplit(other)
    return a.path.rstrip("/") == b.path.rstrip("/") and (a.netloc == b.netloc or not a.netloc or not b.netloc)


def refresh_catalog(spark: SparkSession, path: str) -> None:
    """Let the catalogue's table over ``path``, if there is one, see what was written there.

    Such a table stands in a database located at the warehouse folder, as ``create_tables`` makes it.
    """
    folder, file_name = os.path.split(path.rstrip("/"))
    name = file_name.removesuffix(".parquet")
    for database in spark.catalog.listDatabases():
        table = f"`{database.name}`.`{name}`"
        if _same_folder(database.locationUri, folder) and spark.catalog.tableExists(table):
            if any(column.isPartition for column in spark.catalog.listColumns(table)):
                spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            spark.catalog.refreshTable(table)


class FactTable:
    """The fact table stored at ``path``, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path, schemas.CWV_MONTHLY)

    def month_rows(self, month: int) -> int:
        """Rows stored for one month; reads only that partition."""
        return self.read().where(F.col("yyyymm") == month).count()

    def month_counts(self, months: Iterable[int] | None = None) -> dict[int, int]:
        """Rows per month, for the given months or all; a bounded, per-month result."""
        df = self.read()
        if months is not None:
            df = df.where(F.col("yyyymm").isin(list(months)))
        return {r["yyyymm"]: r["cnt"] for r in df.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("cnt")).collect()}

    def _stored(self, rows: DataFrame) -> DataFrame:
        """Checked fact rows, computed once; sorting them into ranges reads them twice."""
        shared_dir(self.spark)
        return self._checked(rows).select(*schemas.FACT_COLUMNS).checkpoint()

    def _write(self, stored: DataFrame, mode: str) -> int:
        tasks = 1 + stored.count() // ROWS_PER_TASK
        # Up to the session's own number, Spark may merge small ranges into fewer files.
        number = [tasks] if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else []
        ranged = stored.repartitionByRange(*number, "yyyymm", "origin").sortWithinPartitions("yyyymm", *CLUSTER_COLUMNS)
        observed, obs = _observed_write(ranged, f"fact_{mode}")
        writer = observed.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("yyyymm").parquet(self.path)
        refresh_catalog(self.spark, self.path)
        return int(obs.get.get("rows", 0))

    def append(self, rows: DataFrame) -> int:
        """Append fact rows into their month partitions; returns rows written."""
        return self._write(self._stored(rows), "append")

    def overwrite_months(self, rows: DataFrame) -> int:
        """Replace every month present in ``rows``; months absent from ``rows`` stay. ``rows`` may come from
        this table."""
        return self._write(self._stored(rows), "overwrite")

    def replace_months(self, rows: DataFrame, months: Iterable[int]) -> dict[int, int]:
        """Replace ``months`` with their rows in ``rows``, which may have none: the old rows always go.

        Returns the new number of rows of each. All months that have rows change over in one commit.
        """
        months = sorted({int(month) for month in months})
        stored = self._stored(rows.where(F.col("yyyymm").isin(months)))
        counts = {r["yyyymm"]: r["count"] for r in stored.groupBy("yyyymm").count().collect()}
        if counts:
            self._write(stored, "overwrite")
        self.clear_months(month for month in months if month not in counts)
        return {month: counts.get(month, 0) for month in months}

    def replace_month(self, rows: DataFrame, month: int) -> int:
        """``replace_months`` for one month; returns its new number of rows."""
        return self.replace_months(rows, [month])[month]

    def cluster_files(self) -> list[int]:
        """Rewrite the months whose files overlap in their origins, as appends leave them; returns these months."""
        scattered = [r["yyyymm"] for r in quality.scattered_months(self.read()).collect()]
        if scattered:
            self.overwrite_months(self.read().where(F.col("yyyymm").isin(scattered)))
        return scattered

    def clear_months(self, months: Iterable[int]) -> None:
        """Empty the given months."""
        _clear_months(self.spark, self.path, schemas.CWV_MONTHLY, months)

    @staticmethod
    def _checked(rows: DataFrame) -> DataFrame:
        """Rows with the fact columns; a NULL origin or month stops the write."""
        missing = [c for c in schemas.FACT_COLUMNS if c not in rows.columns]
        if missing:
            raise ValueError(f"fact rows lack columns: {missing}")
        guard = F.when(
            F.col("origin").isNull() | F.col("yyyymm").isNull(),
            F.raise_error(F.lit("fact row with NULL origin or yyyymm")),
        )
        return rows.where(F.coalesce(guard.isNull(), F.lit(True)))


def _clear_months(spark: SparkSession, path: str, schema: T.StructType, months: Iterable[int]) -> None:
    """Replace the months' folders of a month-partitioned table by empty ones.

    The months are independent folders, so their small writes run concurrently.
    """
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "yyyymm"])).coalesce(1)
    months = sorted({int(month) for month in months})
    if months:
        with ThreadPoolExecutor(max_workers=min(8, len(months))) as pool:
            list(pool.map(lambda month: empty.write.mode("overwrite").parquet(os.path.join(path, f"yyyymm={month}")), months))
        refresh_catalog(spark, path)


class MonthlyResults:
    """Results kept month by month at ``path``, such as the dashboards' sums or the report's lines."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = T.StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path, self.schema)

    def replace(self, rows: DataFrame, months: Iterable[int]) -> None:
        """Replace the results of ``months``, and of no others, with ``rows``; a month without rows ends empty."""
        months = sorted({int(month) for month in months})
        shared_dir(self.spark)
        rows = rows.select(*self.schema.names).where(F.col("yyyymm").isin(months)).checkpoint()
        filled = {r["yyyymm"] for r in rows.select("yyyymm").distinct().collect()}
        writer = rows.repartition("yyyymm").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("yyyymm").parquet(self.path)
        _clear_months(self.spark, self.path, self.schema, set(months) - filled)


class RegistryTable:
    """The site registry stored at ``path`` as one Parquet table, with ``registry_rejects`` beside it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.rejects_path = os.path.join(os.path.dirname(path.rstrip("/")), "registry_rejects.parquet")

    def read(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path, schemas.ORIGINS)

    def write(self, rows: DataFrame, append: bool = False) -> Row:
        """Replace (or append to) the registry; returns ``written`` and the table's ``total``."""
        rows = rows.select(*schemas.REGISTRY_COLUMNS).where(
            F.coalesce(
                F.when(F.col("origin").isNull(), F.raise_error(F.lit("registry row without origin"))).isNull(),
                F.lit(True),
            )
        )
        observed, obs = _observed_write(rows.hint("rebalance").sortWithinPartitions("origin"), "registry_write")
        observed.write.mode("append" if append else "overwrite").parquet(self.path)
        refresh_catalog(self.spark, self.path)
        written = int(obs.get.get("rows", 0))
        total = self.read().count()
        log.info("registry: %d rows %s, %d in table", written, "appended" if append else "written", total)
        return Row(written=written, total=total)

    def write_rejects(self, rows: DataFrame, append: bool = False) -> int:
        """Store rows that could not load, for their owners to mend; returns how many."""
        observed, obs = _observed_write(rows, "registry_rejects")
        observed.write.mode("append" if append else "overwrite").parquet(self.rejects_path)
        return int(obs.get.get("rows", 0))


#: Parquet tables do not keep NOT NULL, so the catalogue marks a required column by this comment.
REQUIRED = "required"


def _column_ddl(schema: T.StructType) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + ("" if f.nullable else f" NOT NULL COMMENT '{REQUIRED}'")
        for f in schema.fields
    )


def _holds_files(spark: SparkSession, path: str, declared: T.StructType) -> bool:
    """Whether files lie at ``path``. Raises if they lack a declared column or hold it with another type."""
    try:
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    # A partition column's type is guessed from folder names, not stored.
    differing = [f.name for f in declared.fields if f.name != "yyyymm" and stored.get(f.name) != f.dataType]
    if differing:
        raise ValueError(f"{path} differs from the declared table in {differing}")
    return True


def create_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the namespace, the registry table and the month-partitioned fact table.

    The tables lie where the loads of the warehouse folder ``location`` write, so a query by name
    sees every load. Each is created only if absent: a repeated run leaves tables and rows alone,
    and rows that the folder already holds belong to the new tables. Stored files with other columns
    raise an error. Returns one row per column of the two tables: ``table_name, position,
    column_name, data_type, required, is_partition``, in order.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, declared, partitioning in (
        ("origins", schemas.ORIGINS, ""), ("cwv_monthly", schemas.CWV_MONTHLY, "PARTITIONED BY (yyyymm)"),
    ):
        path = table_path(location, name)
        holds_files = _holds_files(spark, path, declared)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({_column_ddl(declared)}) "
            f"USING parquet {partitioning} LOCATION '{path}'"
        )
        if holds_files:
            refresh_catalog(spark, path)
    rows = []
    for name, declared in (("origins", schemas.ORIGINS), ("cwv_monthly", schemas.CWV_MONTHLY)):
        stored = {c.name: c for c in spark.catalog.listColumns(f"{database}.{name}")}
        for pos, f in enumerate(declared.fields, start=1):
            c = stored[f.name]
            rows.append((name, pos, f.name, c.dataType, c.description == REQUIRED, bool(c.isPartition)))
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, required boolean, is_partition boolean",
    )
