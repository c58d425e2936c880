"""Maintenance of the scored index."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.sources import index_store


def rescore_index(spark: SparkSession, target: str, model: PipelineModel) -> DataFrame:
    """Score every document of the index at ``target`` again, after retraining.

    The new predictions replace the old ones all at once, and the index is left as one
    compacted batch.  Returns how each account's standing changed: user, comments,
    old_mean, new_mean, and how many predictions turned to_positive and to_negative.
    Documents without a user are rescored but not reported.
    """
    # The old store stays where it is, so it can still be read after the compaction.
    old = index_store.read_current(spark, target, "doc_id")
    index_store.compact(model.transform(old.drop("prediction")).select(*old.columns), target)
    new = index_store.read_current(spark, target, "doc_id", ["doc_id", "prediction"])
    was, now = F.col("_old"), F.col("prediction")
    return (old.where(F.col("user").isNotNull()).select("doc_id", "user", F.col("prediction").alias("_old"))
            .join(new, "doc_id").groupBy("user")
            .agg(F.count(F.lit(1)).alias("comments"), F.avg(was).alias("old_mean"), F.avg(now).alias("new_mean"),
                 F.count_if(was < now).alias("to_positive"), F.count_if(was > now).alias("to_negative")))
