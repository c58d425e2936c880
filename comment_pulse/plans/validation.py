"""Data-quality and coverage reports over the crawled tables and the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comment_pulse.operators import feedlog
from comment_pulse.operators.sketches import approx_distinct, heavy_hitters
from comment_pulse.operators.watchlist import normalize_watchlist
from comment_pulse.plans.crawl import latest_comments, latest_posts
from comment_pulse.sources.tables import read_table

DEFAULT_TOP_POSTS = 100


def orphan_comments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Per missing post: how many latest comments point to it and when.

    ``comments`` holds one row per comment (the newest snapshot), so counting
    rows counts distinct comments.
    """
    orphans = comments.join(posts.select("post_key").distinct(), "post_key", "left_anti")
    return (orphans.groupBy("post_key")
                   .agg(F.count(F.lit(1)).alias("comments"),
                        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created")))


def watchlist_coverage(watch: DataFrame, profiles: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per watched name: does the account exist, and how many latest posts and
    comments would a run without limits bring."""
    names = watch.select("username").distinct()
    # The watch list comes from the fixed-size crawl settings, so it is broadcast.
    watched_posts = (posts.select("post_key", F.lower("owner_username").alias("username"))
                          .join(F.broadcast(names), "username", "left_semi"))
    per_post = comments.groupBy("post_key").agg(F.count(F.lit(1)).alias("_comments"))
    per_name = (watched_posts.join(per_post, "post_key", "left")
                .groupBy("username")
                .agg(F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("_comments"), F.lit(0)).alias("comments")))
    known = profiles.select("username").distinct().withColumn("matched", F.lit(True))
    return (watch.select("run_id", "username")
                 .join(F.broadcast(per_name), "username", "left")
                 .join(known, "username", "left")
                 .select("run_id", "username", F.coalesce("matched", F.lit(False)).alias("matched"),
                         F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                         F.coalesce("comments", F.lit(0)).cast("long").alias("comments")))


def comment_volume_by_post(comments: DataFrame, k: int = DEFAULT_TOP_POSTS) -> DataFrame:
    """The ``k`` posts with the most comments and their share of all comments.

    ``comments`` holds one row per comment (the newest snapshot), so row
    counts are distinct-comment counts and aggregate with a map-side combine.
    """
    per_post = comments.groupBy("post_key").agg(F.count(F.lit(1)).alias("comments"))
    total = per_post.select(F.sum("comments")).scalar()
    top = per_post.orderBy(F.col("comments").desc(), F.col("post_key").asc()).limit(k)
    # At most k rows, so one window ranks them.
    rank = F.row_number().over(Window.orderBy(F.col("comments").desc(), F.col("post_key").asc()))
    return top.select(rank.alias("rank"), "post_key", "comments", (F.col("comments") / total).alias("share"))


def commenter_activity(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Per commenter: comments written, posts and accounts commented on.

    Two aggregation levels instead of several distinct counts: first one row
    per (commenter, post) with its comment count, then per commenter.  A
    post has one owner, so the first level does not multiply owners.
    ``comments`` holds one row per comment (the newest snapshot).
    """
    c = comments.where(F.col("commenter").isNotNull()).select("commenter", "post_key")
    per_post = c.groupBy("commenter", "post_key").agg(F.count(F.lit(1)).alias("_comments"))
    owners = posts.select("post_key", "owner_username")
    return (per_post.join(owners, "post_key", "left")
                    .groupBy("commenter")
                    .agg(F.sum("_comments").alias("comments"), F.count(F.lit(1)).alias("posts"),
                         F.count_distinct("owner_username").alias("owners")))


def likes_growth_between_crawls(posts: DataFrame) -> DataFrame:
    """Likes at the first and last crawl of every post crawled more than once."""
    return (posts.groupBy("post_key")
                 .agg(F.count_distinct("crawled_at").alias("snapshots"),
                      F.min_by("likes", "crawled_at").alias("first_likes"),
                      F.max_by("likes", "crawled_at").alias("last_likes"))
                 .where(F.col("snapshots") >= 2)
                 .withColumn("growth", F.col("last_likes").cast("long") - F.col("first_likes").cast("long")))


# ---- jobs ----------------------------------------------------------------------------------

def run_orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments pointing to posts that were never crawled, per missing post."""
    return orphan_comments(latest_comments(spark, data_dir, "post_key", "created_at"),
                           read_table(spark, data_dir, "posts", "post_key"))


def run_watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each watched name exists and how much it would bring without limits."""
    return watchlist_coverage(normalize_watchlist(read_table(spark, data_dir, "crawl_config")),
                              read_table(spark, data_dir, "profiles", "username"),
                              latest_posts(spark, data_dir, "owner_username"),
                              latest_comments(spark, data_dir, "post_key"))


def run_comment_volume_by_post(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_POSTS) -> DataFrame:
    """The most-commented posts and their share of all comments."""
    return comment_volume_by_post(latest_comments(spark, data_dir, "post_key"), k)


def run_commenter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, posts and accounts per commenter."""
    return commenter_activity(latest_comments(spark, data_dir, "post_key", "commenter"),
                              latest_posts(spark, data_dir, "owner_username"))


def run_likes_growth_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes at the first and last crawl of every re-crawled post."""
    return likes_growth_between_crawls(read_table(spark, data_dir, "posts", "post_key", "crawled_at", "likes"))


def run_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records appended with a clock behind an earlier record."""
    return feedlog.late_records(read_table(spark, data_dir, "feed_records", "offset_id", "appended_at"))


def run_dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first occurrence of each distinct log payload, with its replay count."""
    return feedlog.dedupe_replays(read_table(spark, data_dir, "feed_records"))


def run_feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log health: volume, rejects by reason, replays and accepted records."""
    return feedlog.feed_quality_report(read_table(spark, data_dir, "feed_records"))


# Reference SQL for the validation reports.
ORPHAN_COMMENTS_SQL = """
WITH c AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_key ORDER BY crawled_at DESC) = 1
)
SELECT post_key, count(DISTINCT comment_key) AS comments, min(created_at) AS first_created,
       max(created_at) AS last_created
FROM c WHERE post_key NOT IN (SELECT post_key FROM posts) GROUP BY post_key
"""

WATCHLIST_COVERAGE_SQL = """
WITH w AS (
  SELECT DISTINCT run_id, lower(regexp_replace(u.name, '^\\s+|\\s+$', '', 'g')) AS username
  FROM crawl_config, unnest(string_split(users_to_watch, ',')) AS u(name)
), p AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY crawled_at DESC) = 1
), c AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_key ORDER BY crawled_at DESC) = 1
)
SELECT w.run_id, w.username,
       EXISTS (SELECT 1 FROM profiles pr WHERE pr.username = w.username) AS matched,
       (SELECT count(*) FROM p WHERE lower(p.owner_username) = w.username) AS posts,
       (SELECT count(*) FROM c JOIN p USING (post_key) WHERE lower(p.owner_username) = w.username) AS comments
FROM w WHERE w.username <> ''
"""

COMMENT_VOLUME_BY_POST_SQL = """
WITH c AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_key ORDER BY crawled_at DESC) = 1
), per AS (
  SELECT post_key, count(DISTINCT comment_key) AS comments FROM c GROUP BY post_key
)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, post_key) AS INTEGER) AS rank, post_key, comments,
       comments / (SELECT count(DISTINCT comment_key) FROM c) AS share
FROM per ORDER BY comments DESC, post_key LIMIT 100
"""

COMMENTER_ACTIVITY_SQL = """
WITH p AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY crawled_at DESC) = 1
), c AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_key ORDER BY crawled_at DESC) = 1
)
SELECT c.commenter, count(DISTINCT c.comment_key) AS comments, count(DISTINCT c.post_key) AS posts,
       count(DISTINCT p.owner_username) AS owners
FROM c LEFT JOIN p USING (post_key) WHERE c.commenter IS NOT NULL GROUP BY c.commenter
"""

LIKES_GROWTH_BETWEEN_CRAWLS_SQL = """
SELECT post_key, count(DISTINCT crawled_at) AS snapshots,
       arg_min_null(likes, crawled_at) AS first_likes, arg_max_null(likes, crawled_at) AS last_likes,
       CAST(arg_max_null(likes, crawled_at) AS BIGINT) - arg_min_null(likes, crawled_at) AS growth
FROM posts GROUP BY post_key HAVING count(DISTINCT crawled_at) >= 2
"""


def run_approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenters per account (HyperLogLog)."""
    c = latest_comments(spark, data_dir, "post_key", "commenter").where(F.col("commenter").isNotNull())
    joined = c.join(latest_posts(spark, data_dir, "owner_username"), "post_key", "inner")
    return approx_distinct(joined, "owner_username", "commenter").select(
        "owner_username", F.col("distinct_commenters").cast("long").alias("distinct_commenters"))


def run_approx_top_posts_by_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts holding at least 1% of all comment rows (Misra-Gries)."""
    return heavy_hitters(read_table(spark, data_dir, "comments", "post_key"), "post_key")
