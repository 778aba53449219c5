"""Raw log files: path, line numbers across splits, carriage returns, streaming pick-up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logsieve.sources import files


# Log files written by these tests hold made-up lines.
def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_line_numbers_across_many_splits(spark, scratch):
    folder = os.path.join(scratch, "logs")
    big = [f"line {i} " + "x" * (i % 13) for i in range(2000)]
    big[5] = "with carriage return\r"
    big[6] = ""
    _write(folder, "access-1.log", big)
    _write(folder, "access-2.log", ["only line"])
    _write(folder, "notes.txt", ["skipped"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        docs = files.ingest_files(spark, folder, "*.log", "access").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for d in docs:
        by_file.setdefault(os.path.basename(d.file_path), {})[d.line_no] = d.message
    assert set(by_file) == {"access-1.log", "access-2.log"}
    assert by_file["access-1.log"] == dict(enumerate(big))
    assert by_file["access-2.log"] == {0: "only line"}


def test_text_logs_to_status_counts(spark, sf001, scratch):
    from logsieve.operators import parsing
    from logsieve.operators.counts import status_counts
    from logsieve.plans import parsing as plans
    folder = os.path.join(scratch, "weblogs")
    os.makedirs(folder)
    table = spark.read.parquet(f"{sf001}/access_lines.parquet").orderBy("file_path", "line_no", "line_id")
    by_file = {}
    for r in table.collect():
        by_file.setdefault(r.file_path, []).append(r.value)
    clean = {f: lines for f, lines in by_file.items() if not any("\n" in v for v in lines)}
    for i, (f, lines) in enumerate(sorted(clean.items())):
        _write(folder, f"access-{i:03d}.log", lines)
    parsed = parsing.parse_access_logs(files.read_lines(spark, folder, "*.log"))
    got = sorted(map(tuple, status_counts(parsed).collect()))
    want_rows = plans.parsed_access_lines(spark, sf001).where(F.col("file_path").isin(list(clean)))
    want = sorted(map(tuple, status_counts(want_rows).collect()))
    assert got == want and got
