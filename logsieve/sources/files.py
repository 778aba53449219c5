"""Read raw log files: one row per line, with the file's path and the line's
0-based number.

Lines are split on ``\\n`` only, so carriage returns stay part of the line.
Line numbers are computed without reading a whole file in one task, because
one file may be very large: Spark reads each file in splits, the rows of one
split are consecutive in their task, so a line's number is its position within
its split plus the line count of the file's earlier splits. Only the per-split
counts (one row per split) are ranked across a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SEP = "\n"


def _text_reader(reader, glob: str | None, line_sep: str | None):
    if line_sep:  # else lines end at any of \n, \r and \r\n
        reader = reader.option("lineSep", line_sep)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def _with_source(df: DataFrame) -> DataFrame:
    return df.select("value", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"))


def read_lines(spark: SparkSession, path: str, glob: str | None = None,
               line_sep: str = LINE_SEP) -> DataFrame:
    """Lines of the text files under ``path`` matching ``glob``: ``value``,
    ``file_path``, ``block_start``."""
    return _with_source(_text_reader(spark.read, glob, line_sep).text(path))


def stream_lines(spark: SparkSession, path: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None, line_sep: str | None = LINE_SEP) -> DataFrame:
    """The same as a stream: every new file under ``path`` is read once."""
    reader = _text_reader(spark.readStream, glob, line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_source(reader.text(path))


def number_lines(lines: DataFrame) -> DataFrame:
    """Adds ``line_no``, the 0-based line number within the file (batch input)."""
    ided = lines.withColumn("__id", F.monotonically_increasing_id())
    splits = ided.groupBy("file_path", "block_start").agg(F.min("__id").alias("__first"),
                                                          F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "block_start", "__first",
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    numbered = ided.join(offsets, ["file_path", "block_start"])
    return numbered.select(*[c for c in lines.columns if c != "block_start"],
                           (F.col("__id") - F.col("__first") + F.col("__before")).alias("line_no"))


def as_documents(numbered: DataFrame, kind: str) -> DataFrame:
    """Lines as documents: ``file_path``, ``line_no``, ``message``, ``ingested_ts``
    (the time of reading) and ``kind``."""
    return numbered.select("file_path", "line_no", F.col("value").alias("message"),
                           F.current_timestamp().alias("ingested_ts"), F.lit(kind).alias("kind"))


def ingest_files(spark: SparkSession, path: str, glob: str, kind: str) -> DataFrame:
    """Collect the files under ``path`` whose names match ``glob`` as documents."""
    return as_documents(number_lines(read_lines(spark, path, glob)), kind)
