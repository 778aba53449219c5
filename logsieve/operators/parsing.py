"""Unpack relay payloads and turn access entries into typed request records.

The parse is one narrow projection: no shuffle, no Python, and a single
regular-expression pass per entry. Accepted and rejected entries come from the
same tagged projection, so a job that needs both (a quarantine) can write them
in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.access import (
    accepted, entry_groups, matches_entry, record_columns,
)
from logsieve.schemas import ACCESS_FIELDS

# A comma that starts a new entry: it is followed by host, ident and user and "[".
ENTRY_START_COMMA = r",(?=[^\s,]+ \S+ \S+ \[)"

ACCEPTED = "accepted"


def tag_entries(df: DataFrame, col: str = "value", dialect: str = "zoneless") -> DataFrame:
    """Every input row plus ``accepted`` and the parsed fields.

    Fields are null on rejected rows. A parsed field replaces an input column
    of the same name; the parsed text column itself is kept.
    """
    groups = "__entry_groups"
    kept = [c for c in df.columns if c not in ACCESS_FIELDS and c != groups]
    tagged = df.select(*kept, entry_groups(col, dialect).alias(groups))
    return tagged.select(*kept, accepted(F.col(groups)).alias(ACCEPTED),
                         *record_columns(F.col(groups)))


def parse_access_logs(df: DataFrame, col: str = "value", dialect: str = "zoneless",
                      on_error: str = "drop") -> DataFrame:
    """Accepted entries as typed records; the text column is dropped.

    ``on_error="drop"`` leaves rejected rows out (see ``rejected_lines``);
    ``on_error="fail"`` fails the job at the first rejected entry.

    Rejected rows are removed by a generator over a zero- or one-element
    array rather than a filter, because Catalyst would push a filter below the
    projection and evaluate the pattern twice.
    """
    groups = "__entry_groups"
    kept = [c for c in df.columns if c not in ACCESS_FIELDS and c not in (col, groups)]
    g = F.col(groups)
    if on_error == "fail":
        problem = F.concat(F.lit("Invalid logline: "), F.coalesce(F.col(col), F.lit("null")))
        keep = F.when(accepted(g), F.array(g)).otherwise(F.raise_error(problem))
        matched = df.select(*kept, col, entry_groups(col, dialect).alias(groups))
    elif on_error == "drop":
        keep = F.when(accepted(g), F.array(g))
        matched = df.select(*kept, entry_groups(col, dialect).alias(groups))
    else:
        raise ValueError("on_error must be 'drop' or 'fail'")
    rows = matched.select(*kept, F.explode(keep).alias(groups))
    return rows.select(*kept, *record_columns(g, guard=False))


def rejected_lines(df: DataFrame, col: str = "value", dialect: str = "zoneless") -> DataFrame:
    """Input rows whose text is not an accepted entry, unchanged."""
    return df.where(~F.coalesce(matches_entry(col, dialect), F.lit(False)))


def split_payloads(df: DataFrame, col: str = "value", sep: str = ",",
                   url_safe: bool = False, entry_col: str = "entry") -> DataFrame:
    """One row per piece of a packed payload, with its 0-based ``pos``.

    Splits at every ``sep`` with no trimming, so an empty payload gives one
    empty piece and joining the pieces by ``sep`` gives the payload back. With
    ``url_safe`` only commas that start a new entry split, so commas inside
    URLs stay in their entry.
    """
    pattern = ENTRY_START_COMMA if url_safe else sep
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.posexplode(F.split(F.col(col), pattern, -1)).alias("pos", entry_col))


def payload_check(df: DataFrame, col: str = "value", dialect: str = "zoneless",
                  url_safe: bool = False) -> DataFrame:
    """Per payload: ``n_pieces``, ``n_rejected`` and ``valid``.

    Evaluated inside each row with higher-order functions, so it needs no
    explode and no shuffle.
    """
    pattern = ENTRY_START_COMMA if url_safe else ","
    pieces = F.split(F.col(col), pattern, -1)
    n_rejected = F.aggregate(
        pieces, F.lit(0),
        lambda acc, x: acc + F.when(F.coalesce(matches_entry(x, dialect), F.lit(False)), 0).otherwise(1))
    others = [c for c in df.columns if c != col]
    return (df.select(*others, F.size(pieces).alias("n_pieces"), n_rejected.alias("n_rejected"))
              .withColumn("valid", F.col("n_rejected") == 0))

