"""Crawl-side jobs against reference SQL, plus limit and numbering edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from comment_pulse.operators import feed, snapshots, watchlist
from comment_pulse.operators.sequence import limit_within_groups, number_within_groups, rank_all
from comment_pulse.plans import crawl, validation
from comment_pulse.operators import feedlog

from oracle import assert_same, duck

CASES = [
    (crawl.run_normalize_watchlist, watchlist.NORMALIZE_WATCHLIST_SQL),
    (crawl.run_latest_post_snapshot, snapshots.LATEST_POST_SNAPSHOT_SQL),
    (crawl.run_latest_comment_snapshot, snapshots.LATEST_COMMENT_SNAPSHOT_SQL),
    (crawl.run_position_posts, feed.POSITION_POSTS_SQL),
    (crawl.run_position_comments, feed.POSITION_COMMENTS_SQL),
    (crawl.run_limit_posts, feed.LIMIT_POSTS_SQL),
    (crawl.run_limit_comments, feed.LIMIT_COMMENTS_SQL),
    (crawl.run_join_post_comments, feed.JOIN_POST_COMMENTS_SQL),
    (crawl.run_format_post_time, feed.FORMAT_POST_TIME_SQL),
    (crawl.run_build_messages, feed.BUILD_MESSAGES_SQL),
    (crawl.run_posts_without_comments, feed.POSTS_WITHOUT_COMMENTS_SQL),
    (validation.run_orphan_comments, validation.ORPHAN_COMMENTS_SQL),
    (validation.run_watchlist_coverage, validation.WATCHLIST_COVERAGE_SQL),
    (validation.run_comment_volume_by_post, validation.COMMENT_VOLUME_BY_POST_SQL),
    (validation.run_commenter_activity, validation.COMMENTER_ACTIVITY_SQL),
    (validation.run_likes_growth_between_crawls, validation.LIKES_GROWTH_BETWEEN_CRAWLS_SQL),
    (validation.run_late_records, feedlog.LATE_RECORDS_SQL),
    (validation.run_dedupe_replays, feedlog.DEDUPE_REPLAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def _groups(spark):
    # One hot group holding most rows, several small ones, and ties broken by id.
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"g{i % 7}", i % 5, i) for i in range(3000, 3100)]
    return spark.createDataFrame(rows, "g STRING, t INT, id INT")


def test_number_within_groups_equals_a_plain_window(spark):
    df = _groups(spark)
    order = [F.col("t").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in number_within_groups(df, ["g"], order, partitions=16).collect()}
    want = {r.id: r.p for r in df.select("id", (F.row_number().over(
        Window.partitionBy("g").orderBy(*order)) - 1).alias("p")).collect()}
    assert got == want


def test_rank_all_is_dense_and_ordered(spark):
    df = _groups(spark)
    ranked = rank_all(df, [F.col("t").asc(), F.col("id").asc()]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, df.count() + 1))
    assert [(r.t, r.id) for r in ranked] == sorted((r.t, r.id) for r in df.collect())


@pytest.mark.parametrize("limit,expected", [(0, 0), (-1, 3100), (2, 2 + 7 * 2), (1500, 1500 + 100)])
def test_limit_rules(spark, limit, expected):
    df = _groups(spark)
    kept = limit_within_groups(df, ["g"], [F.col("t").desc(), F.col("id").asc()], limit)
    assert kept.count() == expected
    if limit > 0:
        assert kept.agg(F.max("position")).first()[0] < limit


def test_small_limit_is_pushed_below_the_shuffle(spark):
    df = _groups(spark)
    kept = limit_within_groups(df, ["g"], [F.col("t").desc(), F.col("id").asc()], 20)
    assert "WindowGroupLimit" in kept._jdf.queryExecution().executedPlan().toString()


def test_watchlist_trims_lowercases_and_dedupes(spark):
    # Made-up crawl settings with padding, case variants, repeats and empty entries.
    cfg = spark.createDataFrame(
        [(1, " Ada,ada\t, ,bob.x_1 ,", 3, None), (2, "", 1, 5), (3, None, 1, 5)],
        "run_id BIGINT, users_to_watch STRING, posts_limit INT, comments_limit INT")
    rows = sorted(tuple(r) for r in watchlist.normalize_watchlist(cfg).collect())
    assert rows == [(1, "ada", 3, 20), (1, "bob.x_1", 3, 20)]


def test_post_without_comments_keeps_its_position(spark):
    ts = "TIMESTAMP '2022-10-0{}'"
    posts = spark.sql(f"""SELECT * FROM VALUES
        (1L, 'ada', {ts.format(3)}, 0), (2L, 'ada', {ts.format(2)}, 0), (3L, 'ada', {ts.format(1)}, 0)
        AS t(post_key, owner_username, taken_at, utc_offset_min)""")
    comments = spark.sql(f"SELECT * FROM VALUES (10L, 2L), (11L, 3L) AS t(comment_key, post_key)")
    rows = feed.posts_without_comments(posts, comments).collect()
    assert [(r.post_key, r.position, r.post_id) for r in rows] == [(1, 0, "ada_0")]
