"""Log-side batch jobs: quarantine, document ids, typing, previews, the keyed
scored index, the dashboard table and the crawl producer."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.functions.codec import decode_message
from comment_pulse.functions.timefmt import parse_post_time
from comment_pulse.operators import feedlog
from comment_pulse.operators.buckets import COMMENTS, histogram
from comment_pulse.operators.feed import build_messages
from comment_pulse.plans import reports as R
from comment_pulse.schemas import SCORED_COLUMNS
from comment_pulse.session import fresh_path
from comment_pulse.sources import index_store
from comment_pulse.sources.feed_log import publish_messages, read_published
from comment_pulse.sources.tables import read_table

UPSERT_BATCH_OFFSETS = 10000
DEFAULT_PREVIEW_ROWS = 20

TOP_ACCOUNTS = "top_accounts_by_sentiment"
DASHBOARD_COLUMNS = ["panel", "rank", "bucket", "is_other", "median_likes", "mean_prediction",
                     "scaled_prediction", "share"]


def quarantine_bad_records(log: DataFrame, rejects_target: str) -> DataFrame:
    """Write rejected records (raw payload and reason) as a new version of the
    quarantine table at ``rejects_target`` and return the verdict for every
    record."""
    classified = feedlog.classify_records(log)
    index_store.replace_table(feedlog.rejected_records(classified), rejects_target)
    return feedlog.quarantine_view(classified)


def make_document_id(log: DataFrame) -> DataFrame:
    """Offset and document id of every accepted record."""
    return feedlog.accepted_messages(feedlog.classify_records(log)).select("offset_id", "doc_id")


def conform_to_mapping(decoded: DataFrame) -> DataFrame:
    """Decoded messages typed as the index declares them, with the post time
    as a real UTC instant (null when the text is not a full local time with offset)."""
    return decoded.select("offset_id", "message_id", "post_id", "user", "comment", "caption", "image",
                          parse_post_time(F.col("timestamp")).alias("post_time"), "likes", "lat", "lng")


def preview_batch(decoded: DataFrame, n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` records in log order; use ``show(n, truncate=False)`` to print."""
    return decoded.orderBy("offset_id").limit(max(n, 0))


def upsert_in_batches(scored_records: DataFrame, target: str, batch_offsets: int = UPSERT_BATCH_OFFSETS,
                      retry_batch: int | None = None) -> DataFrame:
    """Store scored records keyed by doc_id in batches of ``batch_offsets``
    offsets, optionally writing ``retry_batch`` a second time, and read the
    index back: one row per doc_id."""
    tagged = scored_records.withColumn(index_store.BATCH_COL, F.floor(F.col("offset_id") / batch_offsets))
    index_store.write_batches(tagged.select(*SCORED_COLUMNS, index_store.BATCH_COL), target, "doc_id")
    if retry_batch is not None:
        again = tagged.where(F.col(index_store.BATCH_COL) == retry_batch)
        index_store.write_batches(again.select(*SCORED_COLUMNS, index_store.BATCH_COL), target, "doc_id")
    return index_store.read_current(scored_records.sparkSession, target, "doc_id", SCORED_COLUMNS)


def panel_rows(rows: DataFrame, panel: str, key: str, *more: str) -> DataFrame:
    """A panel's rows in the columns of the dashboard table."""
    values = {c: (F.col(c) if c in rows.columns else F.lit(None).cast("double")) for c in DASHBOARD_COLUMNS[4:]}
    return rows.select(F.lit(panel).alias("panel"), "rank", F.col(key).alias("bucket"), "is_other", *more,
                       *[v.alias(k) for k, v in values.items()])


def dashboard(scored: DataFrame, post_hist: DataFrame | None = None, with_comments: bool = False) -> DataFrame:
    """The four panels as one table, one row per (panel, rank), on request with the
    number of comments in each bucket.

    The three post panels can share one (post_id, likes) histogram.
    """
    more = [COMMENTS] if with_comments else []
    names = [m.name for m in more]
    return (panel_rows(R.likes_vs_sentiment(scored, hist=post_hist, more=more), "likes_vs_sentiment", "post_id", *names)
            .unionByName(panel_rows(R.top_accounts_by_sentiment(scored, more=more), TOP_ACCOUNTS, "user", *names))
            .unionByName(panel_rows(R.top_posts_by_sentiment(scored, hist=post_hist, more=more), "top_posts_by_sentiment", "post_id", *names))
            .unionByName(panel_rows(R.top_posts_by_likes(scored, hist=post_hist, more=more), "top_posts_by_likes", "post_id", *names)))


def replace_panel(rows: DataFrame, target: str, panel: str, key: str) -> None:
    """Replace one panel in the dashboard table at ``target``, which need not exist yet."""
    fresh = panel_rows(rows, panel, key)
    try:
        table = index_store.read_latest_version(rows.sparkSession, target)
    except AnalysisException:
        table = fresh.limit(0)
    # A few dozen rows, so one file holds the table.
    kept = table.where(F.col("panel") != panel)
    index_store.replace_table(kept.unionByName(fresh, allowMissingColumns=True).coalesce(1), target)


def read_panel(spark: SparkSession, target: str, panel: str, key: str) -> DataFrame:
    """One panel of the dashboard table, its buckets named ``key``."""
    return index_store.read_latest_version(spark, target).where(F.col("panel") == panel).withColumnRenamed("bucket", key)


def refresh_dashboard(scored: DataFrame, target: str, with_comments: bool = False) -> DataFrame:
    """Recompute all panels over the whole index and write them as a new
    version of the report table.

    The four short columns that panels read and the post histogram shared by three
    of them are persisted for the write; lost blocks are recomputed from their lineage.
    """
    cached = scored.select("user", "post_id", "likes", "prediction").persist()
    post_hist = histogram(cached, "post_id", True).persist()
    try:
        return index_store.replace_table(dashboard(cached, post_hist, with_comments), target)
    finally:
        post_hist.unpersist()
        cached.unpersist()


def produce_feed(config: DataFrame, posts: DataFrame, comments: DataFrame, log_dir: str,
                 run_id: int | None = None) -> DataFrame:
    """Append one crawl run's messages to the log folder as JSON records and
    return the records written: post_id, message_id and payload text."""
    spark = config.sparkSession
    messages = build_messages(config, posts, comments, run_id)
    written = os.path.join(log_dir, f"part-{uuid.uuid4().hex}")
    publish_messages(messages, written)
    records = read_published(spark, written)
    decoded = records.select("payload", decode_message(F.col("payload")).alias("_m"))
    return decoded.select(F.col("_m.post_id").alias("post_id"), F.col("_m.message_id").alias("message_id"), "payload")


# ---- jobs ----------------------------------------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_records")


def run_quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per log record; rejected records go to a quarantine table."""
    return quarantine_bad_records(_log(spark, data_dir), fresh_path(spark, "quarantine"))


def run_make_document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stable document id of every accepted log record."""
    return make_document_id(_log(spark, data_dir))


def run_conform_to_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages with the post time as a real UTC instant."""
    return conform_to_mapping(feedlog.decode_records(_log(spark, data_dir)))


def run_preview_batch(spark: SparkSession, data_dir: str, n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` decoded log records, for inspection."""
    return preview_batch(feedlog.decode_records(_log(spark, data_dir)), n)


def run_upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored index written in offset batches, one batch twice, and read back by id."""
    accepted = feedlog.accepted_messages(feedlog.classify_records(_log(spark, data_dir)))
    scored = feedlog.with_standin_prediction(accepted)
    batch = F.floor(F.col("offset_id") / UPSERT_BATCH_OFFSETS)
    first = scored.agg(F.min(batch)).first()[0]
    # The second batch in offset order is written twice, as a retry would.
    retry = None if first is None else scored.where(batch > first).agg(F.min(batch)).first()[0]
    return upsert_in_batches(scored, fresh_path(spark, "scored-index"), retry_batch=retry)


def run_rebuild_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored index written as one complete new version and read back."""
    return index_store.overwrite_documents(R.scored_index(spark, data_dir), fresh_path(spark, "scored-index"))


def run_refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four dashboard panels written as a new report version and read back."""
    return refresh_dashboard(R.scored_index(spark, data_dir), fresh_path(spark, "dashboard"))


def run_produce_feed(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Append one crawl run's messages to a new log folder and return what was written."""
    return produce_feed(read_table(spark, data_dir, "crawl_config"), read_table(spark, data_dir, "posts"),
                        read_table(spark, data_dir, "comments"), fresh_path(spark, "feed-log"), run_id)
