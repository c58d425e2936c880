"""Crawl-side jobs: snapshots, positions, limits and the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.functions.timefmt import format_post_time
from comment_pulse.operators import feed
from comment_pulse.operators.snapshots import latest_comment_snapshot, latest_post_snapshot
from comment_pulse.operators.watchlist import normalize_watchlist
from comment_pulse.sources.tables import read_table


def latest_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Newest snapshot of every post, optionally projected to ``columns``."""
    cols = list(columns)
    if cols:
        cols = list(dict.fromkeys(["post_key", *cols, "crawled_at"]))
        keep = list(dict.fromkeys(["post_key", *columns]))
        return latest_post_snapshot(read_table(spark, data_dir, "posts", *cols)).select(*keep)
    return latest_post_snapshot(read_table(spark, data_dir, "posts"))


def latest_comments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Newest snapshot of every comment, optionally projected to ``columns``."""
    cols = list(columns)
    if cols:
        cols = list(dict.fromkeys(["comment_key", *cols, "crawled_at"]))
        keep = list(dict.fromkeys(["comment_key", *columns]))
        return latest_comment_snapshot(read_table(spark, data_dir, "comments", *cols)).select(*keep)
    return latest_comment_snapshot(read_table(spark, data_dir, "comments"))


def run_normalize_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched account names per crawl run, cleaned and deduplicated, with the run's limits."""
    return normalize_watchlist(read_table(spark, data_dir, "crawl_config"))


def run_latest_post_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest crawl of every post."""
    return latest_posts(spark, data_dir)


def run_latest_comment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest crawl of every comment, orphans included."""
    return latest_comments(spark, data_dir)


def run_position_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's 0-based position within its account, newest first, with its post id."""
    return feed.position_posts(latest_posts(spark, data_dir, "owner_username", "taken_at"))


def run_position_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment's 0-based position within its post, newest first."""
    return feed.position_comments(latest_comments(spark, data_dir, "post_key", "created_at"))


def run_limit_posts(spark: SparkSession, data_dir: str, n: int = feed.DEFAULT_POSTS_LIMIT) -> DataFrame:
    """The newest ``n`` posts of each account."""
    return feed.limit_posts(latest_posts(spark, data_dir, "owner_username", "taken_at"), n)


def run_limit_comments(spark: SparkSession, data_dir: str, m: int = 20) -> DataFrame:
    """The newest ``m`` comments of each post."""
    return feed.limit_comments(latest_comments(spark, data_dir, "post_key", "created_at"), m)


def run_join_post_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newest comment beside its post's owner, time and likes."""
    return feed.join_post_comments(
        latest_posts(spark, data_dir, "owner_username", "taken_at", "likes"),
        latest_comments(spark, data_dir, "post_key", "created_at", "text"))


def run_format_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's local publication time with its UTC offset, as messages carry it."""
    p = latest_posts(spark, data_dir, "taken_at", "utc_offset_min")
    return p.select("post_key", format_post_time(F.col("taken_at"), F.col("utc_offset_min")).alias("local_time"))


def run_build_messages(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """The ten-field messages one crawl run produces (the last-started run by default)."""
    return feed.build_messages(read_table(spark, data_dir, "crawl_config"),
                               read_table(spark, data_dir, "posts"),
                               read_table(spark, data_dir, "comments"), run_id)


def run_posts_without_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that take a position but yield no message because nobody commented."""
    return feed.posts_without_comments(latest_posts(spark, data_dir, "owner_username", "taken_at"),
                                       read_table(spark, data_dir, "comments", "post_key"))
