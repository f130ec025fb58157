"""Append comment dump files to a staged Parquet table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumtone.sources.tables import COMMENT_SCHEMA


def read_dump_stream(
    spark: SparkSession, source_dir: str, schema: StructType = COMMENT_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New JSON-lines files in ``source_dir`` as a stream, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source_dir)


def run_to_end(stream: DataFrame, sink_dir: str, checkpoint_dir: str, fmt: str = "parquet") -> None:
    """Process every file available now into a file sink, then stop.

    The file sink commits each micro-batch through its metadata log and the
    checkpoint records which source files were read, so a restart resumes
    after the last committed batch: nothing is lost and nothing is written
    twice.
    """
    query = (
        stream.writeStream.format(fmt)
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_comment_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every record of the files in ``source_dir`` to the Parquet table at ``table_dir``."""
    run_to_end(read_dump_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), table_dir, checkpoint_dir)
    return read_sink(spark, table_dir, COMMENT_SCHEMA)


def read_sink(spark: SparkSession, sink_dir: str, schema: StructType | str) -> DataFrame:
    """Rows committed to a streaming file sink (its metadata log lists the files)."""
    return spark.read.schema(schema).parquet(sink_dir)
