"""Report CSVs: one headed part file per report, read back with typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_report_csv(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as a single CSV part file with a header line.

    Reports are aggregates (one row per day, state or score), so gathering
    them into one partition is cheap; the aggregation above stays parallel.
    """
    report.repartition(1).write.mode(mode).option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str, quote: bool = False) -> DataFrame:
    """Read a report CSV with a typed schema; quoting is off unless asked for."""
    reader = spark.read.schema(schema).option("header", True)
    if not quote:
        reader = reader.option("quote", "")
    return reader.csv(path)
