"""Settings and intermediate tables for jobs over long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comment_pulse.session import fresh_path

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500


def pass_few_texts(df: DataFrame) -> DataFrame:
    """Return `df` and let its session pass fewer rows at once to Python: the default
    is meant for short rows, and a batch of whole texts would take too much memory."""
    settings = df.sparkSession.conf
    if not 0 < int(settings.get(BATCH_SETTING)) <= BATCH_ROWS:
        settings.set(BATCH_SETTING, str(BATCH_ROWS))
    return df


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet below the checkpoint folder and read it back, so that
    it is computed once and a lost executor costs only a reread."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
