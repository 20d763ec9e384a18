"""A site repeated many times in two months: its pairs are never all built."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetvitals.operators import quality
from tests.helpers import fact_frame, fact_row

COLUMNS = "yyyymm bigint, origin string, device string, dealer_name string, " + ", ".join(
    f"p75_{name} double" for name in ("lcp", "fcp", "inp", "cls", "ttfb")
)


def month_rows(spark, repeats):
    """Made-up rows of one site: good in 202511 and poor in 202512, each value different."""
    n = F.col("id")
    return spark.range(2 * repeats).select(
        F.when(n < repeats, 202511).otherwise(202512).cast("bigint").alias("yyyymm"),
        F.lit("https://a.example").alias("origin"), F.lit("phone").alias("device"), F.lit("A").alias("dealer_name"),
        F.when(n < repeats, 1000 + n / repeats * 1000).otherwise(5000 + (n - repeats) / repeats * 1000).alias("p75_lcp"),
        *[F.lit(None).cast("double").alias(f"p75_{name}") for name in ("fcp", "inp", "cls", "ttfb")],
    )


def test_only_rows_of_repeated_keys_move_as_a_whole(spark):
    rows = [fact_row(202501, f"https://{n}.example", None, float(n)) for n in range(50)]
    fact = fact_frame(spark, rows + rows[:1] + [{**rows[1], "dealer_name": "B"}])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.duplicate_fact_keys(fact)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        got = sorted(tuple(r)[1:] for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == [("https://0.example", None, 2, 1, []), ("https://1.example", None, 2, 2, ["B"])]
