"""Relay payloads as one continuous log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.ordering import with_previous


def without_rereads(payloads: DataFrame, order: str = "payload_id", col: str = "value", sep: str = ",") -> DataFrame:
    """The entries of all payloads (``order``, ``pos``, ``entry``) without those that a reconnecting receiver read twice.

    A payload's first entries are rereads as far as they are, in order, the last entries of the payload before it.
    Payloads follow each other by ``order``; null and empty ones hold nothing and are passed over. Equal entries elsewhere stay.
    """
    pairs = with_previous(payloads.where(F.col(col) != "").select(order, col), order, col)
    split = pairs.select(order, F.split(col, sep, -1).alias("here"), F.split("previous", sep, -1).alias("before"))
    most = F.least(F.size("here"), F.size("before"))

    def reread(k):
        # Comparing the ends first spares most comparisons of whole parts.
        return (F.element_at("before", -k) == F.get("here", F.lit(0))) & (
            F.slice("here", 1, k) == F.slice("before", F.size("before") - k + 1, k))

    longest = F.array_max(F.filter(F.sequence(F.lit(1), most), reread))
    skipped = F.when(F.col("before").isNull(), 0).otherwise(F.coalesce(longest, F.lit(0)))
    return (split.select(order, "here", skipped.alias("skipped"))
            .select(order, "skipped", F.posexplode("here").alias("pos", "entry"))
            .where("pos >= skipped").select(order, "pos", "entry"))
