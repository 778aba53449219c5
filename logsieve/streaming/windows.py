"""Results per time window that a stream keeps final, however late and in whatever order rows arrive.

Each batch stores what it adds to every window, then works out again the hours it reached, from what all batches added to
them, and replaces these hours in the table of results. So that table always holds one record a window,
reading it sums nothing, and a batch costs as much as the hours it reaches. A replayed batch replaces its own part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from logsieve.sources.store import path_exists


def _hour() -> Column:
    return F.floor(F.unix_seconds("window_start") / 3600).alias("hour")


def update_windows(added: DataFrame, root: str, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Take in one batch's part of some windows (``window_start`` and any columns) and replace the results it changes.

    ``combine`` makes the results of windows from all their parts.
    """
    spark, parts = added.sparkSession, f"{root}/parts"
    hours = [r.hour for r in added.select(_hour()).distinct().collect()]
    if not hours:
        return
    # Each hour is a folder, and a batch that catches up reaches many: several tasks share them.
    tasks = min(len(hours), spark.sparkContext.defaultParallelism)

    def replace(df: DataFrame, path: str, *by: str) -> None:
        (df.repartition(tasks, "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", *by).parquet(path))

    replace(added.select("*", _hour(), F.lit(int(batch_id)).alias("batch_id")), parts, "batch_id")
    # Only the folders of these hours are listed and read.
    reached = spark.read.schema(added.schema).option("basePath", parts).parquet(*[f"{parts}/hour={hour}" for hour in hours])
    replace(combine(reached.select(added.columns)).select("*", _hour()), f"{root}/results")


def read_windows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The results so far, one record a window; none if nothing has arrived yet."""
    columns = StructType.fromDDL(schema)
    if not path_exists(spark, f"{root}/results"):
        return spark.createDataFrame([], columns)
    return spark.read.schema(StructType(columns.fields).add("hour", LongType())).parquet(f"{root}/results").drop("hour")
