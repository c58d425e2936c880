"""The whole application: crawl, append to the log, score what is new, report.

All state lies in one folder: the message log, the scored index, the quarantine table,
the scorer's checkpoint and the reports.  Run again with the same folder, the job goes on
after the last run that it reported; the command ``python -m comment_pulse.scorer`` keeps
scoring the same log into the same index.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.functions.codec import decode_message
from comment_pulse.plans.index import produce_feed
from comment_pulse.plans.training import run_train_sentiment_model, training_records
from comment_pulse.session import fresh_path
from comment_pulse.sources import index_store
from comment_pulse.sources.feed_log import read_published_stream
from comment_pulse.sources.tables import read_table
from comment_pulse.sources.training_csv import write_training_csv
from comment_pulse.streaming import jobs

LOG, INDEX, REJECTS, CHECKPOINT, REPORT = "log", "index", "rejects", "checkpoint", "report"
REPORT_SCHEMA = "run_id BIGINT, user STRING, messages BIGINT, new_comments BIGINT, comments BIGINT, mean_prediction DOUBLE"


def score_new_messages(spark: SparkSession, model: PipelineModel, state_dir: str) -> DataFrame:
    """Score the log records that no earlier call has read and return the index."""
    place = lambda name: os.path.join(state_dir, name)
    return jobs.score_stream(read_published_stream(spark, place(LOG)), model, place(INDEX), place(REJECTS), place(CHECKPOINT))


def reception_after_run(written: DataFrame, index: DataFrame, earlier: DataFrame, run_id: int) -> DataFrame:
    """One row per account with messages in the run: how its stored comments stand now.

    ``written`` holds the run's log records and ``earlier`` the reports so far.  An
    account's comments only grow in runs that report it, so its greatest earlier number is
    the one before this run.
    """
    sent = written.groupBy(decode_message(F.col("payload"))["user"].alias("user")).agg(F.count(F.lit(1)).alias("messages"))
    # Only the stored rows of these accounts are grouped.
    stored = (index.select("user", "prediction").join(sent.select("user"), "user", "left_semi")
              .groupBy("user").agg(F.count(F.lit(1)).alias("comments"), F.avg("prediction").alias("mean_prediction")))
    before = earlier.groupBy("user").agg(F.max("comments").alias("_before"))
    comments = F.coalesce("comments", F.lit(0))
    return (sent.join(stored, "user", "left").join(before, "user", "left")
            .select(F.lit(run_id).cast("long").alias("run_id"), "user", "messages",
                    (comments - F.coalesce("_before", F.lit(0))).alias("new_comments"), comments.alias("comments"),
                    "mean_prediction"))


def crawl_and_score_runs(config: DataFrame, posts: DataFrame, comments: DataFrame, model: PipelineModel,
                         state_dir: str) -> DataFrame:
    """Carry out every crawl run of ``config`` in turn and report each after scoring it.

    The runs, one settings row each, are the only rows that the driver fetches.  A run
    counts as done once its report is written; one that was interrupted is crawled again,
    which appends its messages again but stores none of them twice.
    """
    spark, report = config.sparkSession, os.path.join(state_dir, REPORT)

    def reports() -> DataFrame:
        if not jobs.path_exists(spark, report):
            return spark.createDataFrame([], REPORT_SCHEMA)
        return index_store.read_current(spark, report, ["run_id", "user"])

    done = {r["run_id"] for r in reports().select("run_id").distinct().collect()}
    runs = config.orderBy("started_at", "run_id").select("run_id").collect()
    for number, run in enumerate(runs):
        if run["run_id"] in done:
            continue
        written = produce_feed(config, posts, comments, os.path.join(state_dir, LOG), run["run_id"])
        index = score_new_messages(spark, model, state_dir)
        index_store.write_batch(reception_after_run(written, index, reports(), run["run_id"]), report, ["run_id", "user"], number)
    return reports()


def run_crawl_and_score_runs(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             model_path: str | None = None) -> DataFrame:
    """Every crawl run appended to the log, scored and reported.

    Without ``model_path`` a model is trained first, from the corpus as a CSV file.
    """
    state = state_dir or fresh_path(spark, "application")
    if model_path is None:
        model_path, csv = fresh_path(spark, "model"), fresh_path(spark, "corpus-csv")
        write_training_csv(training_records(spark, data_dir), csv)
        run_train_sentiment_model(spark, data_dir, model_path, csv)
    return crawl_and_score_runs(*(read_table(spark, data_dir, t) for t in ("crawl_config", "posts", "comments")),
                                PipelineModel.load(model_path), state)
