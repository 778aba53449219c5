"""Write accepted and rejected rows of one tagged DataFrame in a single pass.

The rows are written once, partitioned by the boolean tag, and both halves are
read back from storage. That cuts the lineage, so later stages do not re-parse,
and the rejected half stays on shared storage for inspection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_split(tagged: DataFrame, path: str, flag: str = "accepted",
                rejected_only: Sequence[str] = (),
                partition_by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Write ``tagged`` under ``path`` partitioned by ``flag`` (then ``partition_by``);
    return (accepted, rejected).

    Columns in ``rejected_only`` (typically the raw text) are kept on rejected
    rows only, so accepted rows do not store their text twice.
    """
    out = tagged
    for c in rejected_only:
        out = out.withColumn(c, F.when(~F.col(flag), F.col(c)))
    parts = [flag, *partition_by]
    out.write.mode("overwrite").partitionBy(*parts).parquet(path)
    schema = out.select(*[c for c in out.columns if c not in parts], *parts).schema
    back = tagged.sparkSession.read.schema(schema).parquet(path)
    return back.where(F.col(flag)).drop(flag), back.where(~F.col(flag)).drop(flag)
