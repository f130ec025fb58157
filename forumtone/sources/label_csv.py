"""The hand-labelled stance CSV.

Columns are found by header name.  A row is malformed when a label cell is
neither empty nor a 32-bit integer literal (optional leading minus, then digits), or
when the line does not have the header's number of fields; malformed rows are
dropped.

Spark's CSV parser parses only the columns a query needs, and a line with a
missing or extra field is recognised only when every column is parsed.  So
labels are staged: ``ingest_label_csv`` writes every column to Parquet, and
later steps read that copy, whose rows do not depend on what they select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.sources.staging import stage_parquet

LABEL_COLUMNS = ("labeldem", "labelgop", "labeldjt")
INTEGER_LITERAL = r"^-?[0-9]+$"


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate label rows; labels become integers, empty cells NULL.

    Columns may stand in any order, next to others.  All files at ``path``
    need the same header.
    """
    raw = (
        spark.read.option("header", True)
        .option("mode", "DROPMALFORMED")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    ok = F.lit(True)
    for c in LABEL_COLUMNS:
        ok = ok & (F.col(c).isNull() | (F.col(c).rlike(INTEGER_LITERAL) & F.col(c).try_cast("int").isNotNull()))
    return raw.where(ok).select("Input_id", *[F.col(c).try_cast("int").alias(c) for c in LABEL_COLUMNS], *[F.col(c) for c in raw.columns if c not in ("Input_id", *LABEL_COLUMNS)])


def ingest_label_csv(spark: SparkSession, csv_path: str, staged_path: str, mode: str = "errorifexists") -> DataFrame:
    """Read the label CSV, drop malformed rows, and stage typed labels as Parquet."""
    staged = stage_parquet(read_labels_csv(spark, csv_path), staged_path, mode)
    return staged.select("Input_id", *LABEL_COLUMNS)
