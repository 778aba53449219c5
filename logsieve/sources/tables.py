"""Read the log tables of a data folder, in batch or as a stream.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``. Every read declares the table's schema, so no job
depends on schema inference.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logsieve.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Tables hold UTC instants and every report (hours, days, alert times) is in
    UTC, so reading a table pins the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch read of one table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(data_dir, name))


def _is_local_file(path: str) -> bool:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return False
    return os.path.isfile(parsed.path)


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``.

    A folder is read as a growing set of immutable files: every file is read
    once, in modification order, and new files are picked up on later
    triggers. A single file is streamed through its folder with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_local_file(path):
        folder, name = os.path.split(urlparse(path).path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table with its declared schema."""
    use_utc(spark)
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name],
                          max_files_per_trigger)
