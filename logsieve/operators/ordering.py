"""Row numbers and neighbours over a whole table, without sorting it in one task.

The table is cut into ranges of its order, one a task, and stored with the number of each row's
range. What a row needs to know of other ranges fits in a table with one row a range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.sources.sinks import stored

RANGE = "__range"


def in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with the number of the range that holds the row. Stored, as another run may cut elsewhere."""
    return stored(df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def numbered(df: DataFrame, order: Sequence[Column], name: str, by: str | None = None) -> DataFrame:
    """Adds ``name``, the row's number from 0 in this order, which must leave no ties; with ``by`` within each of its values."""
    group = [by] if by else []
    rows = in_ranges(df, [*map(F.col, group), *order])
    here = F.row_number().over(Window.partitionBy(RANGE, *group).orderBy(*order)) - 1
    before = F.sum("__n").over(Window.partitionBy(*group).orderBy(RANGE)) - F.col("__n")
    starts = rows.groupBy(RANGE, *group).agg(F.count("*").alias("__n")).select(RANGE, *group, before.alias("__start"))
    return (rows.withColumn(name, here).join(starts, [RANGE, *group])
            .select(*df.columns, (F.col("__start") + F.col(name)).alias(name)))


def with_previous(df: DataFrame, order: str, value: str) -> DataFrame:
    """Adds ``previous``, the ``value`` of the row before this one by ``order`` (unique); null for the first row."""
    rows = in_ranges(df, [F.col(order)])
    lasts = rows.groupBy(RANGE).agg(F.max_by(value, order).alias("__last"))
    follows = lasts.select(F.lead(RANGE).over(Window.orderBy(RANGE)).alias("__next"), RANGE)
    carried = follows.join(lasts, RANGE).select(F.col("__next").alias(RANGE), "__last")
    in_range = F.lag(F.struct(value)).over(Window.partitionBy(RANGE).orderBy(order))
    # A struct tells "no row before" from "a null before".
    return (rows.withColumn("__lag", in_range).join(carried, RANGE, "left")
            .select(*df.columns, F.when(F.col("__lag").isNull(), F.col("__last")).otherwise(F.col(f"__lag.{value}")).alias("previous")))
