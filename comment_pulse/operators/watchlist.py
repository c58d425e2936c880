"""The crawl watch list: which accounts a run follows, with its limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_COMMENTS_LIMIT = 20


def normalize_watchlist(config: DataFrame, default_comments_limit: int = DEFAULT_COMMENTS_LIMIT) -> DataFrame:
    """One row per distinct (run_id, username) of each run's comma-separated list.

    Entries are trimmed of surrounding white space, lower-cased and dropped
    when empty, so case, padding and repeats never matter.  A null
    comments_limit takes the default.
    """
    names = F.explode(F.split(F.col("users_to_watch"), ","))
    return (config
            .select("run_id", "posts_limit", "comments_limit", names.alias("raw"))
            .select("run_id",
                    F.lower(F.regexp_replace("raw", r"^\s+|\s+$", "")).alias("username"),
                    F.col("posts_limit").cast("int").alias("posts_limit"),
                    F.coalesce(F.col("comments_limit"), F.lit(default_comments_limit)).cast("int")
                     .alias("comments_limit"))
            .where(F.col("username") != "")
            .dropDuplicates(["run_id", "username"]))


def filter_watchlist(posts: DataFrame, watched: DataFrame) -> DataFrame:
    """Posts whose owner, lower-cased, is on the watch list.

    The watch list comes from the crawl settings, a table of a few runs that
    does not grow with the crawled data, so it is broadcast.
    """
    names = watched.select(F.col("username").alias("_watched")).distinct()
    return posts.join(F.broadcast(names), F.lower(F.col("owner_username")) == F.col("_watched"),
                      "left_semi")


def pick_run(config: DataFrame, run_id: int | None = None):
    """The settings row of ``run_id``, or of the run that started last."""
    if run_id is None:
        rows = config.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1).collect()
    else:
        rows = config.where(F.col("run_id") == run_id).limit(1).collect()
    if not rows:
        raise ValueError(f"no crawl run {run_id!r}")
    return rows[0]


# Reference SQL for the normalised watch list.
NORMALIZE_WATCHLIST_SQL = """
SELECT DISTINCT run_id, username, posts_limit, coalesce(comments_limit, 20) AS comments_limit
FROM (
  SELECT run_id, posts_limit, comments_limit,
         lower(regexp_replace(u.name, '^\\s+|\\s+$', '', 'g')) AS username
  FROM crawl_config, unnest(string_split(users_to_watch, ',')) AS u(name)
) WHERE username <> ''
"""
