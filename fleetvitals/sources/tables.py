"""Readers for the tables of a warehouse folder, and the job's shared work folder.

A warehouse folder holds one Parquet table per name, ``<root>/<name>.parquet``: either a
single file or a folder of files (the fact table's folder is partitioned by ``yyyymm``).
Every table is read with its declared schema, so no read infers types.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.sources import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table with the declared schema of ``name``, columns in declared order
    (a partition column read from folder names would otherwise come last)."""
    schema = schemas.SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


class Warehouse:
    """The tables of one folder, read lazily with their declared schemas.

    ``elsewhere`` names tables kept outside the folder, such as the public source table,
    by their own paths.
    """

    def __init__(self, spark: SparkSession, root: str, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.elsewhere = dict(elsewhere or {})

    def path(self, name: str) -> str:
        return self.elsewhere.get(name) or table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def fact(self) -> DataFrame:
        return self.read("cwv_monthly")

    @property
    def registry(self) -> DataFrame:
        return self.read("origins")

    @property
    def source(self) -> DataFrame:
        return self.read("device_summary")

    @property
    def registry_text(self) -> DataFrame:
        return self.read("registry_drop")

    @property
    def jobs(self) -> DataFrame:
        return self.read("query_jobs")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs put intermediate tables and streaming checkpoints under it. When the session
    names none, a local run gets a fresh folder under the system's temporary folder. On a
    cluster that is an error, since executors would not see each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetvitals-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
