"""Read registry CSV files as text, keeping each row's file and position.

Every field stays a string: a version such as ``3.10`` keeps its text, and the cleaning
operators decide how to read ``is_active``. The position of a row in its file is taken
at the scan, before any shuffle, from the file split it was read from and the row's
order within that split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetvitals.sources.schemas import REGISTRY_CSV_COLUMNS


class MissingOriginColumn(ValueError):
    """A CSV file's header has no ``origin`` column."""


def _read_file(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """One file's rows, its columns matched by its own header."""
    options = {"header": True, "inferSchema": False, "escape": '"', "multiLine": multiline}
    raw = spark.read.options(**options).csv(path)
    if "origin" not in raw.columns:
        raise MissingOriginColumn(f"{path} has no 'origin' column: {raw.columns}")
    fields = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in REGISTRY_CSV_COLUMNS]
    return raw.select(
        *fields,
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def read_registry_csv(spark: SparkSession, paths: str | Sequence[str], multiline: bool = True) -> DataFrame:
    """``line_no, file_name`` and the nine registry columns, all as text.

    ``line_no`` is the 1-based row number within its file. Files may order their columns
    differently and hold only some of the optional ones; absent ones read as NULL. Raises
    ``MissingOriginColumn`` when any file's header lacks ``origin``. With ``multiline`` (the default) a quoted field may span
    lines and each file is read whole by one task; registry files are small, so files
    are the unit of parallelism. Without it, large files are split across tasks.
    """
    files = spark.read.text(paths if isinstance(paths, str) else list(paths)).inputFiles()
    if not files:
        raise FileNotFoundError(f"no registry files in {paths}")
    rows = reduce(DataFrame.union, [_read_file(spark, unquote(file), multiline) for file in sorted(files)])
    tagged = rows.withColumn("_id", F.monotonically_increasing_id())
    # Within one split, ids grow with the row order; splits of a file are ordered by
    # their start byte, so a row's line is the rows of earlier splits plus its offset.
    splits = tagged.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return tagged.join(splits, ["_path", "_block"]).select(
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "file_name",
        *REGISTRY_CSV_COLUMNS,
    )
