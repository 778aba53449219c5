"""Decode exported search responses.

A response body is the store's JSON answer to a poll: ``hits.total`` says how
many documents matched and ``hits.hits`` holds at most 500 of them, each with
its ``_source`` document. Bodies are decoded with a declared schema; a body
that is not valid JSON lands in a corrupt-record column instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Only the fields the jobs read are declared; other keys of the body are ignored,
# so an unexpected type in an unused field cannot make a valid body unreadable.
SOURCE = _s(("@timestamp", StringType()), ("message", StringType()),
            ("event", _s(("ingested", StringType()),)))

HIT = _s(("_source", SOURCE))

RESPONSE = _s(("hits", _s(("total", _s(("value", LongType()),)), ("hits", ArrayType(HIT)))),
              (CORRUPT, StringType()))


def decode_response(body: Column) -> Column:
    """The body as a struct; malformed JSON keeps its text in ``_corrupt_record``."""
    return F.from_json(body, RESPONSE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def with_decoded(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``decoded`` and ``status``: 'failed' (null body), 'invalid' or 'ok'.

    A body is valid if it is one JSON value and nothing else, whatever its shape. Parsed alone, text behind
    the value would pass; inside an array it doesn't.
    """
    decoded = decode_response(F.col(body_col))
    rows = df.withColumn("decoded", decoded)
    alone = F.from_json(F.concat(F.lit("["), F.col(body_col), F.lit("]")), "array<variant>")
    valid = F.try_parse_json(body_col).isNotNull() & (F.size(alone) == 1)
    status = (F.when(F.col(body_col).isNull(), F.lit("failed"))
               .when(F.coalesce(valid, F.lit(False)), F.lit("ok")).otherwise(F.lit("invalid")))
    return rows.withColumn("status", status)


def summarize(decoded: DataFrame) -> DataFrame:
    """Per response: hits returned, total matched and whether the poll was capped."""
    ok = F.col("status") == "ok"
    hits = F.col("decoded.hits.hits")
    n_hits = F.when(ok & hits.isNotNull(), F.size(hits))
    total = F.when(ok, F.col("decoded.hits.total.value"))
    return decoded.select(
        "response_id", "polled_ts", "status", n_hits.cast("int").alias("n_hits"),
        total.alias("total"), F.coalesce(ok & (total > n_hits), F.lit(False)).alias("capped"))


def explode_hits(decoded: DataFrame, id_col: str = "response_id") -> DataFrame:
    """One row per hit of a valid response, in array order: ``pos``, ``message``,
    ``date`` (``@timestamp`` as given) and ``ingested_ts``."""
    ok = decoded.where(F.col("status") == "ok")
    hits = ok.select(id_col, F.posexplode(F.col("decoded.hits.hits")).alias("pos", "hit"))
    return hits.select(
        id_col, F.col("pos").cast("int"),
        F.col("hit._source.message").alias("message"),
        F.col("hit._source.@timestamp").alias("date"),
        F.col("hit._source.event.ingested").try_cast("timestamp").alias("ingested_ts"))


def to_messages(hits: DataFrame) -> DataFrame:
    """The message view of hits: ``message`` and ``date``."""
    return hits.select("message", "date")
