"""Shaping crawled posts and comments into the flat comment message.

The crawler took the newest posts of each watched account and the newest
comments of each post, numbering both from 0.  Here that is a set of window
and join operators over the crawled tables, so a crawl run becomes one lazy
plan instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comment_pulse.functions.timefmt import format_post_time
from comment_pulse.operators.sequence import limit_within_groups, number_within_groups
from comment_pulse.operators.snapshots import latest_comment_snapshot, latest_post_snapshot
from comment_pulse.operators.watchlist import DEFAULT_COMMENTS_LIMIT, filter_watchlist, normalize_watchlist, pick_run

DEFAULT_POSTS_LIMIT = 10


def post_order() -> list[Column]:
    """Newest post first, then key, so positions form a total order."""
    return [F.col("taken_at").desc(), F.col("post_key").asc()]


def comment_order() -> list[Column]:
    """Newest comment first, then key."""
    return [F.col("created_at").desc(), F.col("comment_key").asc()]


def make_post_id(owner: Column, position: Column) -> Column:
    """Positional post id ``<owner>_<position>``."""
    return F.concat(owner, F.lit("_"), position.cast("string"))


def extract_location(location: Column) -> tuple[Column, Column]:
    """Latitude and longitude of a post location struct; both null without one."""
    return location.getField("lat").cast("float"), location.getField("lng").cast("float")


def _with_post_id(df: DataFrame) -> DataFrame:
    return df.withColumn("post_id", make_post_id(F.col("owner_username"), F.col("position")))


def position_posts(posts: DataFrame) -> DataFrame:
    """Number every post of each account from 0, newest first, with its post id."""
    base = posts.select("post_key", "owner_username", "taken_at")
    return _with_post_id(number_within_groups(base, ["owner_username"], post_order()))


def position_comments(comments: DataFrame) -> DataFrame:
    """Number every comment of each post from 0, newest first."""
    base = comments.select("comment_key", "post_key", "created_at")
    return number_within_groups(base, ["post_key"], comment_order())


def limit_posts(posts: DataFrame, n: int = DEFAULT_POSTS_LIMIT) -> DataFrame:
    """The first ``n`` posts of each account; 0 keeps none, negative keeps all."""
    base = posts.select("post_key", "owner_username", "taken_at")
    return _with_post_id(limit_within_groups(base, ["owner_username"], post_order(), n))


def limit_comments(comments: DataFrame, m: int = DEFAULT_COMMENTS_LIMIT) -> DataFrame:
    """The first ``m`` comments of each post; 0 keeps none, negative keeps all."""
    base = comments.select("comment_key", "post_key", "created_at")
    return limit_within_groups(base, ["post_key"], comment_order(), m)


def join_post_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Pair each comment with its post; orphans and posts without comments drop out."""
    p = posts.select("post_key", "owner_username", "taken_at", "likes")
    c = comments.select("comment_key", "post_key", "created_at", "text")
    return (c.join(p, "post_key", "inner")
             .select("comment_key", "post_key", "owner_username", "created_at", "text",
                     "taken_at", "likes"))


def posts_without_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Latest posts that no comment row refers to, with their position and post id."""
    positioned = position_posts(posts)
    keys = comments.select("post_key")
    return (positioned.join(keys, "post_key", "left_anti")
                      .select("post_key", "owner_username", "position", "post_id"))


def build_messages(config: DataFrame, posts: DataFrame, comments: DataFrame,
                   run_id: int | None = None) -> DataFrame:
    """The ten-field comment message of one crawl run.

    Takes the newest snapshot of posts and comments, keeps posts of watched
    accounts, numbers them per account before any join (so a post without
    comments still takes a position), keeps the first ``posts_limit`` posts
    and the first ``comments_limit`` comments of each, and flattens each kept
    comment with its post's fields.
    """
    run = pick_run(config, run_id)
    watched = normalize_watchlist(config.where(F.col("run_id") == run["run_id"]))
    n = int(run["posts_limit"])
    m = DEFAULT_COMMENTS_LIMIT if run["comments_limit"] is None else int(run["comments_limit"])

    latest_posts = latest_post_snapshot(posts.select(
        "post_key", "owner_username", "caption", "url", "taken_at", "utc_offset_min", "likes",
        "location", "crawled_at"))
    watched_posts = filter_watchlist(latest_posts, watched)
    kept_posts = limit_within_groups(watched_posts, ["owner_username"], post_order(), n, "post_position")

    latest_comments = latest_comment_snapshot(comments.select(
        "comment_key", "post_key", "created_at", "text", "crawled_at"))
    on_kept = latest_comments.join(kept_posts.select("post_key"), "post_key", "left_semi")
    kept_comments = limit_within_groups(on_kept, ["post_key"], comment_order(), m, "comment_position")

    joined = kept_comments.join(kept_posts, "post_key", "inner")
    lat, lng = extract_location(F.col("location"))
    return joined.select(
        F.col("comment_position").cast("int").alias("message_id"),
        make_post_id(F.col("owner_username"), F.col("post_position")).alias("post_id"),
        F.col("owner_username").alias("user"),
        F.col("text").alias("comment"),
        F.col("caption"),
        F.col("url").alias("image"),
        format_post_time(F.col("taken_at"), F.col("utc_offset_min")).alias("timestamp"),
        F.col("likes").cast("int").alias("likes"),
        lat.alias("lat"),
        lng.alias("lng"),
    )


# Reference SQL: local post time text with its offset.
FORMAT_POST_TIME_SQL = """
WITH p AS (
  SELECT post_key, taken_at, coalesce(utc_offset_min, 0) AS off FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY crawled_at DESC) = 1
)
SELECT post_key,
       strftime(timezone('UTC', taken_at) + to_minutes(off), '%Y-%m-%d %H:%M:%S')
       || CASE WHEN off < 0 THEN '-' ELSE '+' END
       || lpad(CAST(abs(off) // 60 AS VARCHAR), 2, '0') || ':'
       || lpad(CAST(abs(off) % 60 AS VARCHAR), 2, '0') AS local_time
FROM p
"""

# Reference SQL: positions of posts within accounts and of comments within posts.
POSITION_POSTS_SQL = """
WITH p AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY crawled_at DESC) = 1
), n AS (
  SELECT post_key, owner_username, taken_at,
         CAST(row_number() OVER (PARTITION BY owner_username ORDER BY taken_at DESC, post_key) - 1
              AS INTEGER) AS position
  FROM p
)
SELECT post_key, owner_username, taken_at, position, owner_username || '_' || position AS post_id FROM n
"""

POSITION_COMMENTS_SQL = """
WITH c AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_key ORDER BY crawled_at DESC) = 1
)
SELECT comment_key, post_key, created_at,
       CAST(row_number() OVER (PARTITION BY post_key ORDER BY created_at DESC, comment_key) - 1
            AS INTEGER) AS position
FROM c
"""

LIMIT_POSTS_SQL = f"SELECT * FROM ({POSITION_POSTS_SQL}) WHERE position < 10"
LIMIT_COMMENTS_SQL = f"SELECT * FROM ({POSITION_COMMENTS_SQL}) WHERE position < 20"

# Reference SQL: comments paired with their posts.
JOIN_POST_COMMENTS_SQL = """
WITH p AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY crawled_at DESC) = 1
), c AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_key ORDER BY crawled_at DESC) = 1
)
SELECT c.comment_key, c.post_key, p.owner_username, c.created_at, c.text, p.taken_at, p.likes
FROM c JOIN p USING (post_key)
"""

POSTS_WITHOUT_COMMENTS_SQL = f"""
SELECT post_key, owner_username, position, post_id FROM ({POSITION_POSTS_SQL}) pp
WHERE NOT EXISTS (SELECT 1 FROM comments c WHERE c.post_key = pp.post_key)
"""

# Reference SQL: the messages of the run that started last.
BUILD_MESSAGES_SQL = """
WITH run AS (
  SELECT * FROM crawl_config ORDER BY started_at DESC, run_id DESC LIMIT 1
), w AS (
  SELECT DISTINCT lower(regexp_replace(u.name, '^\\s+|\\s+$', '', 'g')) AS username
  FROM run, unnest(string_split(users_to_watch, ',')) AS u(name)
), p AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY crawled_at DESC) = 1
), wp AS (
  SELECT p.*, row_number() OVER (PARTITION BY owner_username ORDER BY taken_at DESC, post_key) - 1 AS pos
  FROM p WHERE lower(owner_username) IN (SELECT username FROM w WHERE username <> '')
), kp AS (
  SELECT wp.* FROM wp, run WHERE run.posts_limit < 0 OR wp.pos < run.posts_limit
), c AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_key ORDER BY crawled_at DESC) = 1
), kc AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.post_key ORDER BY created_at DESC, comment_key) - 1 AS pos
  FROM c WHERE c.post_key IN (SELECT post_key FROM kp)
), kc2 AS (
  SELECT kc.* FROM kc, run
  WHERE coalesce(run.comments_limit, 20) < 0 OR kc.pos < coalesce(run.comments_limit, 20)
)
SELECT CAST(kc2.pos AS INTEGER) AS message_id, kp.owner_username || '_' || kp.pos AS post_id,
       kp.owner_username AS "user", kc2.text AS comment, kp.caption, kp.url AS image,
       strftime(timezone('UTC', kp.taken_at) + to_minutes(coalesce(kp.utc_offset_min, 0)), '%Y-%m-%d %H:%M:%S')
       || CASE WHEN coalesce(kp.utc_offset_min, 0) < 0 THEN '-' ELSE '+' END
       || lpad(CAST(abs(coalesce(kp.utc_offset_min, 0)) // 60 AS VARCHAR), 2, '0') || ':'
       || lpad(CAST(abs(coalesce(kp.utc_offset_min, 0)) % 60 AS VARCHAR), 2, '0') AS timestamp,
       kp.likes, kp.location.lat AS lat, kp.location.lng AS lng
FROM kc2 JOIN kp USING (post_key)
"""
