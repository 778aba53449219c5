"""Streams equal batches: several files, one of them empty, one per trigger,
and a restart from the same checkpoint adds nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logsieve.operators import detector as det
from logsieve.operators.counts import status_counts
from logsieve.plans import detection
from logsieve.sources.tables import stream_parquet
from logsieve.streaming import  training


def _split_files(table_path: str, folder: str, order: str, parts: int = 4, shuffle: bool = False) -> str:
    """Write a table as several files by ``order``, plus an empty one, with increasing times."""
    os.makedirs(folder)
    table = pq.read_table(table_path).sort_by(order)
    n = table.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    if shuffle:
        chunks = chunks[::-1]
    chunks.insert(1, table.slice(0, 0))
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def access_folder(sf001, tmp_path_factory):
    return _split_files(f"{sf001}/access_lines.parquet", str(tmp_path_factory.mktemp("al") / "in"), "ingested_ts")


def _stream(spark, folder, schema):
    return stream_parquet(spark, folder, schema, max_files_per_trigger=1)


def test_retraining_reads_new_files_only_and_equals_one_fit(spark, sf001, scratch):
    values = [r.value for r in spark.read.parquet(f"{sf001}/train_lines.parquet").orderBy("line_id").collect()]
    logs, root = f"{scratch}/logs", f"{scratch}/kept"
    os.makedirs(logs)
    detector, rows = training.retrain(spark, logs, root)
    assert detector is None and rows.isEmpty()
    ends, cuts = random.Random(4), [0, 100, 101, 350, len(values)]
    for run, (start, end) in enumerate(zip(cuts, cuts[1:])):
        with open(f"{logs}/{run}.log", "w", newline="") as f:
            f.writelines(value + ends.choice(["\n", "\r\n", "\r"]) for value in values[start:end])
        detector, rows = training.retrain(spark, logs, root)
        with open(f"{logs}/{run}.log", "a") as f:  # a file that was read isn't read again
            f.write(values[0] + "\n")
        os.utime(f"{logs}/{run}.log", (1_700_000_000, 1_700_000_000))
    want = detection.train_detector(spark, sf001).collect()
    got = detection.detector_report(spark, detector, rows).collect()
    for g, w in zip(sorted(got), sorted(want), strict=True):
        assert tuple(g) == pytest.approx(tuple(w))
    saved = det.load_detector(f"{root}/model")
    assert saved.centers() == detector.centers() and rows.count() == sum(r.n_rows for r in want)
    pieces = [piece for value in values for piece in value.split(",")]
    assert training.quarantined_entries(spark, root).where("entry != ''").count() == (
        sum(p != "" for p in pieces) - rows.count())
