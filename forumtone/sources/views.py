"""Named relations for SQL: expose DataFrames as views and query them by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``statement``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def region_dimension(spark: SparkSession, names: Iterable[str], column: str = "value") -> DataFrame:
    """A one-column table of accepted region names built from a small list."""
    return spark.createDataFrame([(n,) for n in names], f"{column} string")
