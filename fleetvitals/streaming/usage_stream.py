"""Running daily totals of warehouse scan cost, kept current as job-log rows arrive.

The job log is read as a stream with its declared schema and aggregated per UTC day of
job creation. There is no watermark: a row logged days or weeks late is still added to
its creation day. The state is one small record per day, so it stays bounded by the
number of days, not the number of jobs. Each micro-batch emits the complete daily table,
which replaces the totals table; replaying a batch rewrites the same table, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.functions import exprs
from fleetvitals.operators.usage import PRICE_PER_TIB, TIB
from fleetvitals.sources import schemas

TOTALS_SCHEMA = "day date, jobs bigint, bytes bigint, tb_scanned double, estimated_cost_usd double"


def daily_totals_stream(jobs_stream: DataFrame) -> DataFrame:
    return jobs_stream.groupBy(exprs.utc_day("creation_time").alias("day")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def start_daily_cost_stream(spark: SparkSession, jobs_dir: str, totals_path: str, checkpoint_dir: str,
                            price: float = PRICE_PER_TIB, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from ``jobs_dir`` that maintains the table at ``totals_path``."""
    stream = spark.readStream.schema(schemas.QUERY_JOBS).parquet(jobs_dir)
    daily = daily_totals_stream(stream)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        tb = F.col("bytes").cast("double") / F.lit(TIB)
        batch.select("day", "jobs", "bytes", tb.alias("tb_scanned"), (tb * F.lit(price)).alias("estimated_cost_usd")) \
            .write.mode("overwrite").parquet(totals_path)

    writer = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "state"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def run_daily_cost_stream(spark: SparkSession, jobs_dir: str, totals_path: str, checkpoint_dir: str) -> None:
    """Process every job-log file that has arrived, then stop."""
    start_daily_cost_stream(spark, jobs_dir, totals_path, checkpoint_dir, available_now=True).awaitTermination()


def read_daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
