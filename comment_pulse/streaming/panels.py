"""Dashboard panels that follow the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comment_pulse.plans.index import TOP_ACCOUNTS, read_panel, replace_panel
from comment_pulse.plans.reports import top_accounts_from_counts
from comment_pulse.streaming.jobs import standin_stream
from comment_pulse.streaming.runner import run_available


def top_accounts_stream(stream: DataFrame, dashboard: str, checkpoint: str, n: int = 5) -> DataFrame:
    """Keep the account panel of the table at ``dashboard`` up to date with the log.

    The checkpointed state holds every document id seen and every account's counts, so
    each batch ranks all accounts anew: one that leaves the top ``n`` moves to Other with
    all its comments, and can return.  The other panels stay as they are.  Returns the
    panel: rank, user, is_other, mean_prediction and share.
    """
    documents = standin_stream(stream).select("doc_id", "user", "prediction").dropDuplicates(["doc_id"])
    accounts = (documents.where(F.col("user").isNotNull()).groupBy("user")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("prediction").alias("_pos")))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            replace_panel(top_accounts_from_counts(batch, n), dashboard, TOP_ACCOUNTS, "user")
        finally:
            batch.unpersist()

    run_available(accounts.writeStream.outputMode("complete").foreachBatch(save), checkpoint)
    return read_panel(stream.sparkSession, dashboard, TOP_ACCOUNTS, "user").select(
        "rank", "user", "is_other", "mean_prediction", "share")
