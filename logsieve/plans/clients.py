"""Reports on single clients: floods of requests, visits, and visits that take rare steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.operators import parsing
from logsieve.operators.ordering import with_previous
from logsieve.plans.parsing import parsed_access_lines
from logsieve.schemas import ACCESS_LINES
from logsieve.sources.sinks import stored
from logsieve.sources.tables import read_table


def _requests(parsed: DataFrame) -> DataFrame:
    """Each accepted line with a request time once."""
    return (parsed.where("event_ts is not null").select("line_id", "ip_address", "event_ts", "endpoint")
            .dropDuplicates(["line_id"]))


def _gateway_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _requests(parsing.parse_access_logs(read_table(spark, data_dir, "gateway_lines", ACCESS_LINES), "value", "clf"))


def client_floods(spark: SparkSession, data_dir: str, multiple: float = 5) -> DataFrame:
    """Minutes in which a client sent more than ``multiple`` times its median requests per active minute."""
    minutes = (_gateway_requests(spark, data_dir)
               .groupBy("ip_address", F.date_trunc("minute", "event_ts").alias("minute")).agg(F.count("*").alias("n_requests")))
    usual = minutes.groupBy("ip_address").agg(F.median("n_requests").alias("median_rate"))
    return (minutes.join(usual, "ip_address").where(F.col("n_requests") > multiple * F.col("median_rate"))
            .select("ip_address", "minute", "n_requests", "median_rate"))


def _joined(rows: DataFrame, *by: str) -> DataFrame:
    """One row for each group of rows (n, first, last, surprise)."""
    return rows.groupBy(*by).agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"),
                                 F.sum("surprise").alias("surprise"))


def _visits(requests: DataFrame, gap_seconds: int, block_hours: int) -> DataFrame:
    """Visits of requests (ip_address, event_ts, line_id, endpoint, surprise); copies of a line, equal in every column, count once.

    A client's requests within a block of time no longer than the gap (nor than ``block_hours``) belong to one visit, so
    each block is summed up first. That spreads a client that sends a large share of all lines over tasks, and leaves at most
    a row per client and block to look for pauses in. Copies lie in one block and go there: requests are dealt out and sorted once.
    """
    micros = max(min(gap_seconds, 3600 * block_hours) * 1_000_000, 1)
    once = (requests.withColumn("block", F.floor(F.unix_micros("event_ts") / micros)).repartition("ip_address", "block")
            .dropDuplicates(["ip_address", "block", "event_ts", "line_id"]))
    request = F.struct(F.col("event_ts").alias("at"), "line_id", "endpoint")
    blocks = _joined(once.select("ip_address", "block", F.lit(1).cast("bigint").alias("n"), request.alias("first"),
                                 request.alias("last"), "surprise"), "ip_address", "block")

    in_order = Window.partitionBy("ip_address").orderBy("block")
    new = F.unix_micros("first.at") - F.unix_micros(F.lag("last.at").over(in_order)) > gap_seconds * 1_000_000
    number: Column = F.sum(F.coalesce(new, F.lit(True)).cast("int")).over(in_order)
    return _joined(blocks.withColumn("visit", number), "ip_address", "visit")


def client_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800, block_hours: int = 1) -> DataFrame:
    """Each client's requests grouped into visits that a pause of more than ``gap_seconds`` separates."""
    requests = (parsed_access_lines(spark, data_dir, "clf").where("event_ts is not null")
                .select("ip_address", "event_ts", "line_id", "endpoint", F.lit(0.0).alias("surprise")))
    visits = _visits(requests, gap_seconds, block_hours)
    return visits.select("ip_address", F.col("first.at").alias("session_start"), F.col("last.at").alias("session_end"),
                         F.col("n").alias("n_requests"), F.col("first.endpoint").alias("first_endpoint"),
                         F.col("last.endpoint").alias("last_endpoint"))


def unusual_visits(spark: SparkSession, data_dir: str, gap_seconds: int = 1800, block_hours: int = 1) -> DataFrame:
    """Each visit with how surprising its steps from page to page are: the mean of -ln(chance of the step).

    A step's chance is its share of all steps that leave the same page. Requests are put in order over all
    tasks, so that each finds the one before it, however many its client sends.
    """
    order = F.struct("ip_address", "event_ts", "line_id", "endpoint")
    pairs = with_previous(_gateway_requests(spark, data_dir).select(order.alias("request")), "request", "request")
    same_visit = (F.col("previous.ip_address") == F.col("ip_address")) & (
        F.unix_micros("event_ts") - F.unix_micros("previous.event_ts") <= gap_seconds * 1_000_000)
    requests = stored(pairs.select("request.*", "previous").withColumn("page", F.when(same_visit, F.col("previous.endpoint")))
                      .drop("previous"), "steps")
    steps = stored(requests.where("page is not null").groupBy("page", "endpoint").agg(F.count("*").alias("n")), "step-counts")
    leaving = stored(steps.groupBy("page").agg(F.sum("n").alias("n_leaving")), "pages")
    chances = steps.join(leaving, "page").select("page", "endpoint", F.log(F.col("n_leaving") / F.col("n")).alias("surprise"))
    visits = _visits(requests.join(stored(chances, "chances"), ["page", "endpoint"], "left"), gap_seconds, block_hours)
    return visits.where("n > 1").select("ip_address", F.col("first.at").alias("session_start"), (F.col("n") - 1).alias("n_steps"),
                                        (F.col("surprise") / (F.col("n") - 1)).alias("surprise"))
