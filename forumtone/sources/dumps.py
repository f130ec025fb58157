"""JSON-lines dumps of comments and stories.

Dumps are read with an explicit schema (no inference pass over terabytes of
JSON); a field missing from a record, or JSON null, becomes NULL.  The codec
follows the file extension, and bzip2 files are splittable, so one large dump
file still spreads over many tasks.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forumtone.sources.staging import stage_parquet
from forumtone.sources.tables import COMMENT_SCHEMA, SUBMISSION_SCHEMA


BROKEN = "broken_record"


def read_json_dump(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON lines at ``path`` (any codec Hadoop knows by extension).

    With a schema, a line that is no JSON object becomes a row whose fields are
    NULL and whose text is in the column ``broken_record``, which is NULL
    elsewhere.  Without one, Spark first reads the dump once to find its fields.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BROKEN)
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(BROKEN, StringType())]))
    return reader.json(path)


def _ingest(spark: SparkSession, dump_path: str, schema: StructType, staged_path: str, mode: str) -> DataFrame:
    """Stage a dump and return its records.

    Broken lines are reported and left out; the staged copy keeps their text,
    so they can be looked at.
    """
    staged = stage_parquet(read_json_dump(spark, dump_path, schema), staged_path, mode)
    broken = staged.where(F.col(BROKEN).isNotNull()).count()
    if broken:
        warnings.warn(f"{broken} lines of {dump_path} are no JSON records and were left out", stacklevel=3)
    return staged.where(F.col(BROKEN).isNull()).drop(BROKEN)


def ingest_comment_dump(spark: SparkSession, dump_path: str, staged_path: str, mode: str = "errorifexists") -> DataFrame:
    """Read the comment dump with its 23-field schema and stage it as Parquet."""
    return _ingest(spark, dump_path, COMMENT_SCHEMA, staged_path, mode)


def ingest_submission_dump(spark: SparkSession, dump_path: str, staged_path: str, mode: str = "errorifexists") -> DataFrame:
    """Read the story dump with its 16-field schema and stage it as Parquet."""
    return _ingest(spark, dump_path, SUBMISSION_SCHEMA, staged_path, mode)


def profile_dump(spark: SparkSession, dump_path: str, staged_path: str, since: str = "retrieved_on") -> DataFrame:
    """Load a dump without a schema, stage it with the types found, and list its fields.

    One row per field that some record holds: field, type, n_records and
    n_missing (records with and without it) and first_<since>, the smallest
    ``since`` of the records that hold it.  Broken lines don't count.
    """
    columns = f"field string, type string, n_records bigint, n_missing bigint, first_{since} bigint"
    records = read_json_dump(spark, dump_path)
    if BROKEN in records.columns:
        # Spark does not answer questions on this column alone from the file, so it is staged with the rest.
        records = stage_parquet(records, f"{staged_path}/all").where(F.col(BROKEN).isNull()).drop(BROKEN)
    if not records.columns:
        return spark.createDataFrame([], columns)
    staged = stage_parquet(records, f"{staged_path}/records")
    when = F.col(since) if since in staged.columns else F.lit(None)
    fields = [
        F.struct(
            F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("type"), F.count(F.col(f"`{f.name}`")).alias("n_records"),
            F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias("n_missing"),
            F.min(F.when(F.col(f"`{f.name}`").isNotNull(), when)).cast("long").alias(f"first_{since}"),
        )
        for f in staged.schema
    ]
    return staged.agg(F.array(*fields).alias("fields")).select(F.inline("fields")).where("n_records > 0")
