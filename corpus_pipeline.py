"""Turn a corpus of documents into packed training windows.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read
again as the next stage's documents. All but the last return the columns they get.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logsieve.llm.common import read, saved
from logsieve.llm.language import in_known_language
from logsieve.llm.line_dedup import fresh_lines
from logsieve.llm.minhash import one_per_group
from logsieve.llm.mixing import mixed_documents
from logsieve.llm.packing import pack


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no known language."""
    return in_known_language(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that copy an earlier one, and documents made of nothing else."""
    return fresh_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and cuts documents so that every source meets its share."""
    return mixed_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in windows of 2048, with the vocabulary in TOKENIZER_DIR."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
