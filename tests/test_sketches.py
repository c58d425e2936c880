"""Approximate summaries checked against exact counts on the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from comment_pulse.operators.sketches import approx_distinct, approx_median, heavy_hitters
from comment_pulse.plans import reports, validation
from comment_pulse.plans.crawl import latest_comments, latest_posts


def test_approx_median_rank_is_within_bounds(spark, sf_mid):
    scored = reports.run_standin_scored(spark, sf_mid)
    got = {r.post_id: r.median_likes for r in reports.run_approx_median_likes(spark, sf_mid).collect()}
    values: dict[str, list[int]] = {}
    for r in scored.where(F.col("post_id").isNotNull()).select("post_id", "likes").collect():
        values.setdefault(r.post_id, [])
        if r.likes is not None:
            values[r.post_id].append(r.likes)
    assert set(got) == set(values)
    for post, vals in values.items():
        if not vals:
            assert got[post] is None
            continue
        vals.sort()
        n = len(vals)
        target = math.ceil(n / 2)
        slack = math.ceil(0.001 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[post]]
        assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_approx_median_on_a_skewed_group(spark):
    rows = [("hot", i % 5000) for i in range(60000)] + [("cold", 7)]
    df = spark.createDataFrame(rows, "post_id STRING, likes INT")
    got = {r.post_id: r.median_likes for r in approx_median(df, "post_id", "likes").collect()}
    vals = sorted(i % 5000 for i in range(60000))
    target = math.ceil(len(vals) / 2)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got["hot"]]
    assert min(abs(r - target) for r in ranks) <= math.ceil(0.001 * len(vals))
    assert got["cold"] == 7


def test_distinct_commenters_are_close_and_exact_when_small(spark, sf_mid):
    got = {r.owner_username: r.distinct_commenters
           for r in validation.run_approx_distinct_commenters(spark, sf_mid).collect()}
    c = latest_comments(spark, sf_mid, "post_key", "commenter").where(F.col("commenter").isNotNull())
    exact = {r.owner_username: r.n for r in c.join(latest_posts(spark, sf_mid, "owner_username"), "post_key")
             .groupBy("owner_username").agg(F.count_distinct("commenter").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.1 * n
        if n < 100:
            assert got[k] == n


def test_distinct_on_a_large_group(spark):
    df = spark.range(200000).select(F.lit("big").alias("k"), (F.col("id") % 150000).cast("string").alias("v"))
    est = approx_distinct(df, "k", "v").first()[1]
    assert abs(est - 150000) <= 0.05 * 150000


def test_heavy_hitters_bounds(spark, sf_mid):
    comments = spark.read.parquet(f"{sf_mid}/comments.parquet").select("post_key")
    n = comments.count()
    exact = {r.post_key: r["count"] for r in comments.groupBy("post_key").count().collect()}
    got = {r.post_key: r.estimated_rows for r in validation.run_approx_top_posts_by_comments(spark, sf_mid).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, e in got.items():
        assert exact[k] - 0.001 * n <= e <= exact[k]


def test_heavy_hitters_with_many_partitions_and_keys(spark):
    # Many light keys spread over partitions plus two heavy ones.
    df = spark.range(0, 300000, numPartitions=12).select(
        F.when(F.col("id") % 10 == 0, F.lit(1)).when(F.col("id") % 37 == 0, F.lit(2))
         .otherwise(F.col("id") + 10).cast("long").alias("post_key"))
    n = 300000
    exact = {r.post_key: r["count"] for r in df.groupBy("post_key").count().where("count > 100").collect()}
    got = {r.post_key: r.estimated_rows for r in heavy_hitters(df, "post_key").collect()}
    assert set(got) == {1, 2}
    for k, e in got.items():
        assert exact[k] - 0.001 * n <= e <= exact[k]
