"""What the text operators share: table schemas, word splitting, saved tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsieve.session import new_work_dir
from logsieve.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}

#: A word: a run of characters other than the space and the controls \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the text tables, with its declared schema."""
    return read_table(spark, data_dir, name, StructType.fromDDL(SCHEMAS[name]))


#: For tables with large values: pages are cut by size from the first row on, as compression buffers a whole page.
LARGE_VALUES = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}


def saved(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs a reread. The folder stays until the checkpoint folder is cleared.
    Aggregates are saved before a join on their keys: Spark splits a hot key only if
    nothing stands between the shuffle and the join.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_rest(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and ``rest``, a struct of all others, whose names can't clash with any new ones there."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias("rest"))


def put_back(columns: list[str], **new: Column) -> list[Column]:
    """What selects ``columns`` again after ``with_rest``; ``new`` are those that were used or have changed."""
    return [(new[c] if c in new else F.col("rest")[c]).alias(c) for c in columns]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Runs what it encloses with another value of a session setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def early_filters(spark: SparkSession):
    """Lets Spark drop texts that a join won't need before they are shuffled, at any size of table.

    By default it builds such Bloom filters for scans over 10 GB only.
    """
    return setting(spark, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "1")


def small_batches(spark: SparkSession):
    """Hands large rows to Python workers some 4 MB at a time, in place of 10,000 rows."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text; ``bytes.split`` cuts at just the characters WORD leaves out."""
    return text.encode().split() if text else []


def word_hashes(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
