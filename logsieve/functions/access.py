"""Access-entry patterns and the column expressions that parse them.

An access entry reads ``host ident user [stamp] "method endpoint protocol"
status size``, optionally followed by referrer and user agent, which are
ignored. Two dialects are supported:

* ``zoneless`` -- the stamp ends with exactly one whitespace character before
  ``]`` (``[05/Mar/2025:08:15:30 ]``) and the size is digits. Standard Common
  Log Format lines with a zone offset are rejected.
* ``clf`` -- also accepts a zone offset (``[05/Mar/2025:09:15:30 +0100]``) and
  ``-`` as the size.

Character classes are Java's ASCII ones. The stamp must hold a colon, which
separates the date from the time.

Parsing costs one regular-expression pass per entry: the pattern either
matches and rewrites the entry into tab-separated groups, or falls through to
a catch-all that yields empty groups. None of the captured groups can hold a
tab (they are non-whitespace runs), so splitting on tabs is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoneless access entry: host ident user [date:time<one whitespace>] "method endpoint
# protocol" three-digit status, digit size. Group 5 is an always-empty zone slot.
ZONELESS_ENTRY = (r'^(\S+) (\S+) (\S+) \[([\w/]*:[\w:/]*)\s()\] '
                  r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+)')

# Standard dialect: as above, or the stamp followed by one space and a +hhmm/-hhmm
# offset; the size may also be "-".
CLF_ENTRY = (r'^(\S+) (\S+) (\S+) \[([\w/]*:[\w:/]*)(?:\s| ([+-]\d{4}))\] '
             r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)')

ENTRY_PATTERNS = {"zoneless": ZONELESS_ENTRY, "clf": CLF_ENTRY}

# Request-stamp layout: day/English month/year:hour:minute:second, with a zone offset.
STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_N_GROUPS = 10
_SEP = "\t"
_REWRITE = _SEP.join(f"${i}" for i in range(1, _N_GROUPS + 1))


def entry_pattern(dialect: str) -> str:
    try:
        return ENTRY_PATTERNS[dialect]
    except KeyError:
        raise ValueError(f"unknown dialect {dialect!r}; use one of {sorted(ENTRY_PATTERNS)}")


def matches_entry(col: Column | str, dialect: str = "zoneless") -> Column:
    """True when the text is an accepted entry of the dialect (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(entry_pattern(dialect))


def entry_groups(col: Column | str, dialect: str = "zoneless") -> Column:
    """Array of the ten captured groups; every group is empty when rejected."""
    body = entry_pattern(dialect)[1:]
    full = r"(?s)^(?:" + body + r".*|.*)"
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.regexp_replace(c, full, _REWRITE), _SEP, -1)


def accepted(groups: Column) -> Column:
    """Whether an ``entry_groups`` array comes from an accepted entry."""
    return F.coalesce(groups[0] != F.lit(""), F.lit(False))


def log_date(stamp: Column) -> Column:
    """Date part of a stamp: the text before its first colon."""
    return F.substring_index(stamp, ":", 1)


def log_time(stamp: Column) -> Column:
    """Time part of a stamp: the text after its first colon."""
    return F.split(stamp, ":", 2)[1]


def request_time(stamp: Column, offset: Column) -> Column:
    """The stamp as a UTC timestamp; a missing offset means UTC.

    Null when the stamp names no real date (31 February) or is malformed.
    """
    zone = F.coalesce(F.nullif(offset, F.lit("")), F.lit("+0000"))
    return F.try_to_timestamp(F.concat_ws(" ", stamp, zone), F.lit(STAMP_FORMAT))


def record_columns(groups: Column, guard: bool = True) -> list[Column]:
    """The typed access-record columns from an ``entry_groups`` array.

    With ``guard`` every field is null on rejected rows; without it the caller
    has already kept accepted rows only.
    """
    ok = accepted(groups)

    def g(i: int) -> Column:
        return F.when(ok, groups[i]) if guard else groups[i]

    stamp = g(3)
    return [
        g(0).alias("ip_address"),
        g(1).alias("client_identd"),
        g(2).alias("user_id"),
        log_date(stamp).alias("date"),
        log_time(stamp).alias("time"),
        g(5).alias("method"),
        g(6).alias("endpoint"),
        g(7).alias("protocol"),
        g(8).try_cast("int").alias("response_code"),
        g(9).try_cast("long").alias("content_size"),
        request_time(stamp, g(4)).alias("event_ts"),
    ]


# Prefixes of the zoneless entry, in reading order; the first that fails names
# the part of the format a rejected line breaks.
_CLIENT = r"^\S+ \S+ \S+ \["
_STAMP = _CLIENT + r"[\w:/]+\s\] "
_STAMP_COLON = _CLIENT + r"[\w/]*:[\w:/]*\s\] "
_REQUEST = _STAMP_COLON + r'"\S+ \S+ \S+" '
_STATUS = _REQUEST + r"\d{3} "
REJECT_STAGES = [("client", _CLIENT), ("stamp", _STAMP), ("stamp_colon", _STAMP_COLON),
                 ("request", _REQUEST), ("status", _STATUS)]


def reject_reason(col: Column | str) -> Column:
    """For a rejected zoneless entry, the first part of the format it breaks:
    'empty', 'client', 'stamp', 'stamp_colon', 'request', 'status' or 'size'."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.when(c.isNull() | (c == F.lit("")), F.lit("empty"))
    for name, prefix in REJECT_STAGES:
        out = out.when(~c.rlike(prefix), F.lit(name))
    return out.otherwise(F.lit("size"))
