"""Collapsing re-crawled rows to the newest snapshot of each entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, key: str, version: str = "crawled_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are copies, so the pick is unique.  This is
    a hash aggregation with a map-side partial step, so a key repeated many
    times is collapsed before the shuffle instead of landing whole on one task.
    Select only the needed columns first; the struct carries what it is given.
    """
    cols = df.columns
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_post_snapshot(posts: DataFrame) -> DataFrame:
    """Newest snapshot of every post, all columns unchanged."""
    return latest_snapshot(posts, "post_key")


def latest_comment_snapshot(comments: DataFrame) -> DataFrame:
    """Newest snapshot of every comment, orphans and null texts included."""
    return latest_snapshot(comments, "comment_key")


# Reference SQL for the newest post and comment snapshots.
LATEST_POST_SNAPSHOT_SQL = """
SELECT post_key, shortcode, owner_username, caption, url, taken_at, utc_offset_min, likes,
       location, crawled_at
FROM posts
QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY crawled_at DESC) = 1
"""

LATEST_COMMENT_SNAPSHOT_SQL = """
SELECT comment_key, post_key, created_at, text, commenter, comment_likes, crawled_at
FROM comments
QUALIFY row_number() OVER (PARTITION BY comment_key ORDER BY crawled_at DESC) = 1
"""
