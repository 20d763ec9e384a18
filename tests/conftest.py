"""Shared fixtures: a local SparkSession and the folder of test tables.

The tables live under the folder named by the TEST_DATA_DIR environment variable, which
holds sf0.001, sf0.01, sf0.1 and odd (a small copy with NULLs and repeated rows).
"""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="fleetvitals-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetvitals-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)
