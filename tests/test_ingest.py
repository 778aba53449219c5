"""Folding multi-line entries, tagging and routing."""

from __future__ import annotations

import datetime as dt

import pytest
from logsieve.plans import shipping

T0 = dt.datetime(2025, 3, 5, 8, 0, 0)
SCHEMA = "file_path string, line_no long, ingested_ts timestamp, value string"

# Made-up application log lines: an error with a stack trace, then odd indentation.
STACK_TRACE_LINES = [
    ("a.log", 0, "ERROR request failed"),
    ("a.log", 1, "\tat a.B.run"),
    ("a.log", 2, "\tat a.C.call"),
    ("a.log", 3, "Caused by: timeout"),
    ("a.log", 4, "\tat a.D.read"),
    ("a.log", 5, "INFO recovered"),
    ("b.log", 0, "  indented first line"),
    ("b.log", 1, "\tcontinues it"),
    ("b.log", 2, ""),
    ("b.log", 3, "next\r"),
    ("b.log", 4, "\r"),
]


def _lines(spark, rows):
    return spark.createDataFrame([(f, n, T0 + dt.timedelta(seconds=n), v) for f, n, v in rows], SCHEMA)


def _brute_force(rows):
    entries, by_file = [], {}
    for f, n, v in sorted(set(rows)):
        by_file.setdefault(f, []).append((n, v))
    for f, lines in by_file.items():
        for i, (n, v) in enumerate(lines):
            if i > 0 and v[:1] in (" ", "\t", "\n", "\x0b", "\f", "\r"):
                entries[-1][2].append(v)
            else:
                entries.append((f, n, [v]))
    return sorted((f, n, len(vs), "\n".join(vs)) for f, n, vs in entries)


def test_fold_on_table_matches_brute_force(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/app_log_lines.parquet")
    rows = [(r.file_path, r.line_no, r.value) for r in raw.collect()]
    got = shipping.fold_multiline(spark, sf001).collect()
    assert sorted((r.file_path, r.line_no, r.n_lines, r.message) for r in got) == _brute_force(rows)


def test_merge_keeps_everything(spark, sf001):
    merged = shipping.merge_sources(spark, sf001).count()
    access = spark.read.parquet(f"{sf001}/access_lines.parquet").count()
    assert merged == access + shipping.fold_multiline(spark, sf001).count()
