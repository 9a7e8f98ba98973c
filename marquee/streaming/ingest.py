"""Ingest title files as they arrive in a folder, each exactly once, under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.csv import READ_OPTIONS
from marquee.streaming.sinks import run_available


def ingest_title_files(
    spark: SparkSession,
    folder: str,
    file_schema: StructType,
    table: str,
    checkpoint: str,
    pattern: str = "*.csv",
    files_per_trigger: int | None = None,
    name_column: str | None = "source_file",
) -> None:
    """Append every new CSV file of ``folder`` to the Parquet ``table``, then stop.

    The checkpoint records which files were processed, so a rerun after a stop
    picks up exactly the files that arrived since; no file is read twice.  With
    ``name_column`` the file name is kept as a column.  All new files form one batch
    unless ``files_per_trigger`` limits it.
    """
    reader = (
        spark.readStream.schema(file_schema)
        .options(**READ_OPTIONS)
        .option("pathGlobFilter", pattern)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.csv(folder)
    if name_column:
        stream = stream.withColumn(name_column, F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", table)
    run_available(writer, checkpoint)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)
