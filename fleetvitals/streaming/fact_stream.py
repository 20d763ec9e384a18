"""Continuous extraction: newly published source rows into the fact table.

The source folder is read as a stream with its declared schema. Each micro-batch is
joined to the active registry as it is then, and lands in the month partitions of the fact
table.

A month belongs to the stream or to the batch loads, never to both. Months that the fact
table already holds when the stream first starts are left to the loads. Once a load writes
a month that the stream began, such as a forced reload, the month is the loads' from then
on: its rows stay as they are, and rows that arrive later wait in the source, with a
warning, until the month is reloaded.

Exactly once: all rows of a micro-batch carry one load stamp, which is noted before any is
written. A micro-batch appends its rows and touches no others. When Spark replays one after
a failure, the stamp tells whether rows of the first attempt arrived; only then are its months
rewritten, with these rows replaced.
"""

from __future__ import annotations

import logging
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.operators.extract import extract_rows
from fleetvitals.plans.storage import FactTable
from fleetvitals.sources import schemas
from fleetvitals.sources.tables import shared_dir

log = logging.getLogger(__name__)


#: A row's load stamp in microseconds.
STAMP = "coalesce(unix_micros(extracted_at), -1)"


def load_stamp(spark: SparkSession, stamps_dir: str, epoch_id: int) -> int:
    """The epoch's load stamp in microseconds: when its first attempt began."""
    path = os.path.join(stamps_dir, f"epoch-{int(epoch_id):012d}")
    started = spark.createDataFrame([(time.time_ns() // 1000,)], "stamp bigint")
    started.coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.schema("stamp bigint").parquet(path).first()["stamp"]


def months_written_by_loads(stored: DataFrame, stamps: DataFrame) -> list[int]:
    """Months of ``stored`` with rows that no micro-batch wrote, told by their load stamps."""
    found = stored.select("yyyymm", F.expr(STAMP).alias("stamp")).distinct()
    return [r["yyyymm"] for r in found.join(stamps, "stamp", "left_anti").select("yyyymm").distinct().collect()]


def write_exactly_once(fact: FactTable, stamps_dir: str):
    """A micro-batch writer whose replay leaves the fact table as a single run would."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        stamp = load_stamp(spark, stamps_dir, epoch_id)
        shared_dir(spark)
        rows = batch.withColumn("extracted_at", F.timestamp_micros(F.lit(stamp))).checkpoint()
        arrived = {r["yyyymm"]: r["count"] for r in rows.groupBy("yyyymm").count().collect()}
        if not arrived:
            return
        stored = fact.read().where(F.col("yyyymm").isin(list(arrived)))
        stamps = spark.read.schema("stamp bigint").parquet(os.path.join(stamps_dir, "epoch-*"))
        kept = months_written_by_loads(stored, stamps)
        for month in kept:
            log.warning("epoch %d: a load wrote month %d; reload it to take in %d late rows", epoch_id, month, arrived[month])
        rows = rows.where(~F.col("yyyymm").isin(kept))
        stored = stored.where(~F.col("yyyymm").isin(kept))
        if stored.where(F.expr(STAMP) == stamp).isEmpty():
            n = fact.append(rows)
        else:
            n = fact.overwrite_months(stored.where(F.expr(STAMP) != stamp).unionByName(rows.select(stored.columns)))
        log.info("epoch %d: %d rows written", epoch_id, n)

    return write_batch


def months_loaded_at_start(spark: SparkSession, fact: FactTable, checkpoint_dir: str) -> list[int]:
    """Months the fact table held when the stream first started, kept with the checkpoint
    so that a restarted stream keeps ingesting the months it began with."""
    path = os.path.join(checkpoint_dir, "months_loaded_at_start")
    months = sorted(fact.month_counts().keys())
    # Written on the first start only; later starts read the first start's months back.
    spark.createDataFrame([(m,) for m in months], "yyyymm bigint").write.mode("ignore").parquet(path)
    return sorted(r["yyyymm"] for r in spark.read.schema("yyyymm bigint").parquet(path).collect())


def start_fact_stream(spark: SparkSession, source_dir: str, read_registry: Callable[[], DataFrame], fact: FactTable,
                      checkpoint_dir: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from ``source_dir`` into ``fact``; returns the running query.

    ``read_registry`` is called for each micro-batch, so registry loads take effect while the stream runs.
    With ``available_now`` the query processes what has arrived and stops, which suits a
    scheduled run; otherwise it runs on a ``processing_time`` trigger.
    """
    loaded = months_loaded_at_start(spark, fact, checkpoint_dir)
    stream = spark.readStream.schema(schemas.DEVICE_SUMMARY).parquet(source_dir)
    if loaded:
        stream = stream.where(~F.col("yyyymm").isin(loaded))
    write_batch = write_exactly_once(fact, os.path.join(checkpoint_dir, "stamps"))

    def extract_batch(batch: DataFrame, epoch_id: int) -> None:
        write_batch(extract_rows(batch, read_registry(), F.current_timestamp()), epoch_id)

    writer = stream.writeStream.foreachBatch(extract_batch).option("checkpointLocation", os.path.join(checkpoint_dir, "state"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def run_fact_stream(spark: SparkSession, source_dir: str, read_registry: Callable[[], DataFrame], fact: FactTable,
                    checkpoint_dir: str) -> None:
    """Process every source file that has arrived, then stop."""
    query = start_fact_stream(spark, source_dir, read_registry, fact, checkpoint_dir, available_now=True)
    query.awaitTermination()
