"""Keep the detector trained on a log that grows file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsieve.operators import detector as det
from logsieve.operators import parsing
from logsieve.sources.files import stream_lines
from logsieve.sources.quarantine import write_split
from logsieve.sources.store import path_exists
from logsieve.streaming.common import run_batches, run_to_end

ENTRY = "response_code int, endpoint string, method string, batch_id int, accepted boolean"


def training_entries_stream(lines: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the entries of new log lines (``value``, ``file_path``), and what doesn't parse with the text and its file."""
    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = parsing.tag_entries(parsing.split_payloads(batch.select("file_path", "value")), "entry")
        write_split(tagged.select("file_path", "entry", "response_code", "endpoint", "method", parsing.ACCEPTED),
                    f"{root}/entries/batch_id={int(batch_id)}", rejected_only=["entry", "file_path"])
    return run_batches(lines, process, f"{root}/_checkpoint", trigger)


def stored_entries(spark: SparkSession, root: str) -> DataFrame:
    """The accepted entries of all files so far."""
    path = f"{root}/entries"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ENTRY).drop("batch_id", "accepted")
    return spark.read.schema(ENTRY).parquet(path).where(F.col("accepted")).drop("batch_id", "accepted")


def quarantined_entries(spark: SparkSession, root: str) -> DataFrame:
    """What didn't parse: ``file_path`` and ``entry``."""
    return (spark.read.schema(f"file_path string, entry string, {ENTRY}").parquet(f"{root}/entries")
            .where(~F.col("accepted")).select("file_path", "entry"))


def retrain(spark: SparkSession, logs: str, root: str, glob: str | None = None,
            max_files: int = 256) -> tuple[det.Detector | None, DataFrame]:
    """Read the log files below ``logs`` that are new since the last run with this ``root``, fit the detector anew on the
    entries of all files so far and replace the models saved in ``root``/model.

    Lines end at line feeds and carriage returns. Returns the detector and the rows it learnt from; None while there are none.
    """
    run_to_end(training_entries_stream(stream_lines(spark, logs, glob, max_files, line_sep=None), root))
    rows = stored_entries(spark, root)
    if rows.isEmpty():
        return None, rows
    detector = det.fit_detector(rows)
    det.save_detector(detector, f"{root}/model")
    return detector, rows
