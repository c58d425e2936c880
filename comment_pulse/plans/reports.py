"""Dashboard panels and account reports over the scored index.

Each panel groups the whole index by post or account, keeps the top buckets
and adds an Other row recomputed from the pooled rows.  Panels take the
scored index as a DataFrame and can add ``more`` metrics; the ``run_*`` jobs
build the index from the log with the stand-in prediction, which gives every
report an exact expectation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comment_pulse.functions.timefmt import local_day
from comment_pulse.operators import buckets as B
from comment_pulse.operators.feedlog import classify_records, distinct_documents, standin_scored, with_standin_prediction
from comment_pulse.operators.sequence import rank_all
from comment_pulse.operators.sketches import approx_median
from comment_pulse.plans.training import trained_model
from comment_pulse.schemas import SCORED_COLUMNS
from comment_pulse.sources.tables import read_table


def likes_vs_sentiment(scored: DataFrame, n: int = 10, hist: DataFrame | None = None,
                       more: Sequence[B.Metric] = ()) -> DataFrame:
    """First ``n`` post ids in code-point order with median likes and the
    positive share scaled by 100000, plus Other."""
    return B.top_terms_with_other(scored, "post_id", n, [B.MEDIAN_LIKES, B.SCALED, *more], [F.col("post_id").asc()], hist)


def top_accounts_from_counts(hist: DataFrame, n: int = 5, more: Sequence[B.Metric] = ()) -> DataFrame:
    """The account panel from each account's counts, as ``buckets.histogram`` gives them."""
    panel = B.top_terms_with_other(hist, "user", n, [B.MEAN, *more],
                                   [F.col("mean_prediction").desc(), F.col("user").asc()], hist)
    # The panel holds at most n + 1 rows.
    total = F.sum("mean_prediction").over(Window.partitionBy())
    return panel.withColumn("share", F.when(total != 0, F.col("mean_prediction") / total))


def top_accounts_by_sentiment(scored: DataFrame, n: int = 5, more: Sequence[B.Metric] = ()) -> DataFrame:
    """The ``n`` accounts with the highest positive share, plus Other, each with
    its share of the summed shares shown (null when that sum is 0)."""
    return top_accounts_from_counts(B.histogram(scored, "user", any(m.needs_likes for m in more)), n, more)


def top_posts_by_sentiment(scored: DataFrame, n: int = 10, hist: DataFrame | None = None,
                           more: Sequence[B.Metric] = ()) -> DataFrame:
    """The ``n`` posts with the highest positive share, plus Other."""
    return B.top_terms_with_other(scored, "post_id", n, [B.MEAN, *more],
                                  [F.col("mean_prediction").desc(), F.col("post_id").asc()], hist)


def top_posts_by_likes(scored: DataFrame, n: int = 10, hist: DataFrame | None = None,
                       more: Sequence[B.Metric] = ()) -> DataFrame:
    """The ``n`` posts with the highest median likes (nulls last), plus Other."""
    return B.top_terms_with_other(scored, "post_id", n, [B.MEDIAN_LIKES, *more],
                                  [F.col("median_likes").desc_nulls_last(), F.col("post_id").asc()], hist)


def account_sentiment_ranking(scored: DataFrame) -> DataFrame:
    """Every account ranked by positive share, then comments, then name."""
    per_user = (scored.where(F.col("user").isNotNull()).groupBy("user")
                .agg(F.count(F.lit(1)).alias("comments"),
                     F.count_if(F.col("prediction") == 1.0).alias("positive")))
    per_user = per_user.withColumn("mean_prediction", F.col("positive") / F.col("comments"))
    ranked = rank_all(per_user, [F.col("mean_prediction").desc(), F.col("comments").desc(), F.col("user").asc()])
    return ranked.select("rank", "user", "comments", "positive", "mean_prediction")


def account_reception_with_followers(scored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each account's positive share beside its follower count and badge."""
    per_user = (scored.where(F.col("user").isNotNull()).groupBy("user")
                .agg(F.count(F.lit(1)).alias("comments"), F.avg("prediction").alias("mean_prediction")))
    prof = profiles.select(F.col("username").alias("user"), "followers", "is_verified")
    return per_user.join(prof, "user", "left").select("user", "comments", "mean_prediction", "followers", "is_verified")


def daily_sentiment_by_account(scored_with_time: DataFrame) -> DataFrame:
    """Positive share per account per local calendar day of the post."""
    rows = (scored_with_time.where(F.col("user").isNotNull())
            .withColumn("day", local_day(F.col("timestamp"))).where(F.col("day").isNotNull()))
    return (rows.groupBy("user", "day")
                .agg(F.count(F.lit(1)).alias("comments"), F.avg("prediction").alias("mean_prediction")))


# ---- jobs over the stand-in scored index -------------------------------------------------

def scored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored index built from the log with the stand-in prediction."""
    return standin_scored(read_table(spark, data_dir, "feed_records"))


def scored_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scored documents that keep their decoded post time."""
    docs = distinct_documents(classify_records(read_table(spark, data_dir, "feed_records")))
    return with_standin_prediction(docs)


def run_standin_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored index built from the log with the stand-in prediction."""
    return scored_index(spark, data_dir)


def run_term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored comments per account."""
    return B.term_buckets(scored_index(spark, data_dir), "user")


def run_mean_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positive share per post."""
    return B.mean_prediction(scored_index(spark, data_dir), "post_id")


def run_median_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median likes per post over its comment rows."""
    return B.median_likes(scored_index(spark, data_dir), "post_id")


def run_other_bucket(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Metrics of all accounts outside the ``n`` with the most rows, pooled."""
    return B.other_bucket(scored_index(spark, data_dir), "user", n)


def run_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's positive share and its fraction of all shares."""
    return B.share_of_total(scored_index(spark, data_dir), "user")


def run_likes_vs_sentiment(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Panel: first post ids with median likes and scaled positive share, plus Other."""
    return likes_vs_sentiment(scored_index(spark, data_dir), n)


def run_top_accounts_by_sentiment(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Panel: the best-received accounts and their share of the total, plus Other."""
    return top_accounts_by_sentiment(scored_index(spark, data_dir), n)


def run_top_posts_by_sentiment(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Panel: the best-received posts, plus Other."""
    return top_posts_by_sentiment(scored_index(spark, data_dir), n)


def run_top_posts_by_likes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Panel: the posts with the highest median likes, plus Other."""
    return top_posts_by_likes(scored_index(spark, data_dir), n)


def run_account_sentiment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account ranked by positive share."""
    return account_sentiment_ranking(scored_index(spark, data_dir))


def run_account_reception_with_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's reception beside its follower count and badge."""
    return account_reception_with_followers(scored_index(spark, data_dir), read_table(spark, data_dir, "profiles"))


def run_daily_sentiment_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive share per account per local day of the post."""
    return daily_sentiment_by_account(scored_with_time(spark, data_dir))


def run_approx_median_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median likes per post with bounded memory per post."""
    return approx_median(scored_index(spark, data_dir), "post_id", "likes").select(
        "post_id", F.col("median_likes").cast("int").alias("median_likes"))


def run_top_accounts_by_model(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The project's question answered with the trained model: accounts whose
    posts draw the most positive comments, scored from the log."""
    docs = distinct_documents(classify_records(read_table(spark, data_dir, "feed_records")))
    scored = trained_model(spark, data_dir).transform(docs).select(*SCORED_COLUMNS)
    return top_accounts_by_sentiment(scored, n)


# Reference SQL over a ``standin_scored`` table of scored-index rows.
TERM_BUCKETS_SQL = """
SELECT "user", count(*) AS comments FROM standin_scored WHERE "user" IS NOT NULL GROUP BY "user"
"""

MEAN_PREDICTION_SQL = """
SELECT post_id, count(*) AS rows, avg(prediction) AS mean_prediction
FROM standin_scored WHERE post_id IS NOT NULL GROUP BY post_id
"""

MEDIAN_LIKES_SQL = """
SELECT post_id, median(likes) AS median_likes FROM standin_scored WHERE post_id IS NOT NULL GROUP BY post_id
"""

SHARE_OF_TOTAL_SQL = """
WITH m AS (SELECT "user", avg(prediction) AS mean_prediction FROM standin_scored
           WHERE "user" IS NOT NULL GROUP BY "user")
SELECT "user", mean_prediction,
       CASE WHEN (SELECT sum(mean_prediction) FROM m) <> 0
            THEN mean_prediction / (SELECT sum(mean_prediction) FROM m) END AS share
FROM m
"""

OTHER_BUCKET_SQL = """
WITH r AS (SELECT * FROM standin_scored WHERE "user" IS NOT NULL),
kept AS (SELECT "user" FROM r GROUP BY "user" ORDER BY count(*) DESC, "user" LIMIT 5)
SELECT count(*) AS rows, avg(prediction) AS mean_prediction, median(likes) AS median_likes
FROM r WHERE "user" NOT IN (SELECT "user" FROM kept) HAVING count(*) > 0
"""

TOP_ACCOUNTS_BY_SENTIMENT_SQL = """
WITH r AS (SELECT * FROM standin_scored WHERE "user" IS NOT NULL),
b AS (SELECT "user", avg(prediction) AS mean_prediction FROM r GROUP BY "user"),
kept AS (SELECT * FROM b ORDER BY mean_prediction DESC, "user" LIMIT 5),
shown AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_prediction DESC, "user") AS INTEGER) AS rank, "user",
         false AS is_other, mean_prediction FROM kept
  UNION ALL
  SELECT (SELECT count(*) FROM kept) + 1, NULL, true, avg(prediction)
  FROM r WHERE "user" NOT IN (SELECT "user" FROM kept) HAVING count(*) > 0)
SELECT rank, "user", is_other, mean_prediction,
       CASE WHEN sum(mean_prediction) OVER () <> 0 THEN mean_prediction / sum(mean_prediction) OVER () END AS share
FROM shown
"""

LIKES_VS_SENTIMENT_SQL = """
WITH r AS (SELECT * FROM standin_scored WHERE post_id IS NOT NULL),
b AS (SELECT post_id, median(likes) AS median_likes, avg(prediction) * 100000 AS scaled_prediction
      FROM r GROUP BY post_id),
kept AS (SELECT * FROM b ORDER BY post_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY post_id) AS INTEGER) AS rank, post_id, false AS is_other,
       median_likes, scaled_prediction FROM kept
UNION ALL
SELECT (SELECT count(*) FROM kept) + 1, NULL, true, median(likes), avg(prediction) * 100000
FROM r WHERE post_id NOT IN (SELECT post_id FROM kept) HAVING count(*) > 0
"""

TOP_POSTS_BY_SENTIMENT_SQL = """
WITH r AS (SELECT * FROM standin_scored WHERE post_id IS NOT NULL),
b AS (SELECT post_id, avg(prediction) AS mean_prediction FROM r GROUP BY post_id),
kept AS (SELECT * FROM b ORDER BY mean_prediction DESC, post_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY mean_prediction DESC, post_id) AS INTEGER) AS rank, post_id,
       false AS is_other, mean_prediction FROM kept
UNION ALL
SELECT (SELECT count(*) FROM kept) + 1, NULL, true, avg(prediction)
FROM r WHERE post_id NOT IN (SELECT post_id FROM kept) HAVING count(*) > 0
"""

TOP_POSTS_BY_LIKES_SQL = """
WITH r AS (SELECT * FROM standin_scored WHERE post_id IS NOT NULL),
b AS (SELECT post_id, median(likes) AS median_likes FROM r GROUP BY post_id),
kept AS (SELECT * FROM b ORDER BY median_likes DESC NULLS LAST, post_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY median_likes DESC NULLS LAST, post_id) AS INTEGER) AS rank, post_id,
       false AS is_other, median_likes FROM kept
UNION ALL
SELECT (SELECT count(*) FROM kept) + 1, NULL, true, median(likes)
FROM r WHERE post_id NOT IN (SELECT post_id FROM kept) HAVING count(*) > 0
"""

ACCOUNT_SENTIMENT_RANKING_SQL = """
WITH b AS (SELECT "user", count(*) AS comments, count(*) FILTER (WHERE prediction = 1.0) AS positive
           FROM standin_scored WHERE "user" IS NOT NULL GROUP BY "user")
SELECT CAST(row_number() OVER (ORDER BY positive / comments DESC, comments DESC, "user") AS INTEGER) AS rank,
       "user", comments, positive, positive / comments AS mean_prediction
FROM b
"""
