"""fleetvitals: monthly Core Web Vitals analytics for a fleet of websites, on Spark.

The package keeps a registry of sites, loads monthly per-device measurements into a
month-partitioned fact table, checks that table's quality, and answers fleet, site and
month-over-month questions. Every operator is a DataFrame transformation built from
Spark's own functions, so Catalyst prunes, pushes down and plans the work.

Layout:
    functions/  metric thresholds and shared column expressions
    sources/    table schemas, table readers and the registry CSV reader
    operators/  pure DataFrame -> DataFrame operators
    plans/      jobs that read a folder of tables and run the operators, and the writers
    streaming/  Structured Streaming jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
