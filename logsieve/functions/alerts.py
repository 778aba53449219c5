"""Alert log lines: rendering an anomaly as a warning line, and reading one back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert line layout: "<yyyy-MM-dd HH:mm:ss,SSS> - <logger> - WARNING - (<score>, <status>,
# '<endpoint>', '<method>')".
ALERT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
ALERT_FORMAT = "%s - %s - %s - (%d, %d, '%s', '%s')"
DEFAULT_LOGGER = "detector"
WARNING = "WARNING"

# A warning line holding an anomaly; an optional carriage return may end it.
# Endpoint and method may hold any character, so "." is in dot-all mode.
ALERT_PATTERN = (r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - ([^ ]+) - WARNING - "
                 r"\((-?\d+), (-?\d+), '(.*)', '(.*)'\)\r?\z")


def record_time(line: Column) -> Column:
    """The time at which a log record starts in this line; null if none does."""
    stamp = F.regexp_extract(line, r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - ", 1)
    return F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit(ALERT_TIME_FORMAT + " Z"))


def alert_line(ts: Column, score: Column, code: Column, endpoint: Column, method: Column,
               logger: str = DEFAULT_LOGGER, level: str = WARNING) -> Column:
    """Render one anomaly; endpoint and method are inserted unchanged.

    The time is formatted in the session time zone, which the jobs set to UTC.
    """
    return F.format_string(ALERT_FORMAT, F.date_format(ts, ALERT_TIME_FORMAT),
                           F.lit(logger), F.lit(level), score, code, endpoint, method)


def alert_columns(line: Column) -> list[Column]:
    """Parsed alert fields; all null when the line is not an alert."""
    def g(i: int) -> Column:
        return F.regexp_extract(line, ALERT_PATTERN, i)

    ok = line.rlike(ALERT_PATTERN)
    stamp = g(1)
    return [
        F.when(ok, F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")),
                                      F.lit(ALERT_TIME_FORMAT + " Z"))).alias("log_ts"),
        F.when(ok, g(2)).alias("logger"),
        F.when(ok, g(3).try_cast("long")).alias("score"),
        F.when(ok, g(4).try_cast("int")).alias("response_code"),
        F.when(ok, g(5)).alias("endpoint"),
        F.when(ok, g(6)).alias("method"),
    ]
