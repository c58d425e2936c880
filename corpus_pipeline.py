"""Prepare a text corpus for training: drop toxic documents, repeated lines, near
copies and benchmark leaks, then encode what is left.

Each stage takes the session, the documents and the folder with the tables it
needs besides, and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from comment_pulse.llm.byte_bpe import RANKS_FILE, with_tokens
from comment_pulse.llm.decontamination import drop_benchmark_documents
from comment_pulse.llm.line_dedup import drop_repeated_lines
from comment_pulse.llm.near_duplicates import keep_one_of_each
from comment_pulse.llm.storage import stored
from comment_pulse.llm.toxicity import drop_toxic
from comment_pulse.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_benchmark_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids in place of the text; the vocabulary lies
    in the folder that TOKENIZER_DIR names."""
    return with_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), decode=False).drop("text")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
