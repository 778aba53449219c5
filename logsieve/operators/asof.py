"""The latest earlier row of another table for each row (an as-of join)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.sources.sinks import stored


def with_latest(rows: DataFrame, others: DataFrame, keys: Sequence[str], at: str, others_at: str,
                columns: Sequence[str], block_seconds: int = 60) -> DataFrame:
    """Adds ``latest``, the row of ``others`` with equal ``keys`` and the latest ``others_at`` up to ``at``; null if there is none.

    It holds ``others_at`` and ``columns``; the highest ``columns`` decide ties. Rows with a null key or time find none.

    A key may hold a large share of all rows, so each is cut into blocks of time. Inside a block a running maximum finds
    the latest row, and each block begins with the latest row of all blocks before it: only one row a block is ordered by key.
    """
    keys = list(keys)
    found = F.struct(F.col(others_at).alias("at"), *columns)
    wanted = rows.select(*keys).distinct()
    others = others.where(F.col(others_at).isNotNull())
    relevant = stored(others.join(wanted, keys, "left_semi").select(*keys, F.col(others_at).alias("__at"), found.alias("__found")), "relevant")
    events = relevant.unionByName(rows.select(*keys, F.col(at).alias("__at"), F.struct("*").alias("__row")), allowMissingColumns=True)
    events = events.withColumn("__block", F.floor(F.unix_seconds("__at") / block_seconds))

    blocks = events.groupBy(*keys, "__block").agg(F.max("__found").alias("__last"), F.count("__row").alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.withColumn("__found", F.max("__last").over(earlier)).where("__n > 0 and __found is not null")
               .select(*keys, "__block", "__found"))

    so_far = Window.partitionBy(*keys, "__block").orderBy(F.col("__at").asc_nulls_first(), F.col("__row").isNotNull()
                                                          ).rowsBetween(Window.unboundedPreceding, 0)
    joined = events.unionByName(carried, allowMissingColumns=True).withColumn("latest", F.max("__found").over(so_far))
    return joined.where("__row is not null").select("__row.*", "latest")
