"""Access to the crawled tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("crawl_config", "profiles", "posts", "comments", "feed_records", "corpus_lines")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, projecting ``columns`` early so the scan prunes the rest."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
