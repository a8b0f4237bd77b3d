"""Streaming sources: tables and raw delivered files read as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vaultflow.sources.delivery import split_file_lines
from vaultflow.sources.sinks import is_folder
from vaultflow.sources.tables import SCHEMAS


# The fixed layout of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name``: ``<name>.parquet`` in ``folder``, which is
    a single file or a folder of part files.

    Every file is read once; the source's offset log in the query checkpoint records which
    files were consumed, so a restart neither skips nor repeats one.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = SCHEMAS.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema: T.StructType,
                  max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def delivered_file_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Raw delivered CSV files as ``(file_name, line_no, line)`` rows, one file at a time.

    Each file is read whole (as one binary record) so its physical line numbers are known; the
    empty piece after the final LF is not a line.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return split_file_lines(reader.load(landing))
