"""Writers that survive retries: each output is written by executors, never
gathered on one machine, and a replayed batch overwrites its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logsieve.session import new_work_dir


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one batch under ``root/batch_id=<id>``, replacing an earlier attempt.

    Readers of ``root`` see ``batch_id`` as a partition column. Writing the
    same batch again replaces its rows instead of adding copies.
    """
    path = f"{root.rstrip('/')}/batch_id={int(batch_id)}"
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_text_lines(df: DataFrame, col: str, path: str) -> None:
    """Write one string column as text files, one line per row."""
    df.select(col).write.mode("overwrite").text(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared work folder and read back, so later steps don't repeat its work."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
