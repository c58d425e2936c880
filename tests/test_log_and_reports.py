"""Log decoding against a plain-Python decoder, and report panels against
reference SQL and a small golden table."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from comment_pulse.operators import feedlog
from comment_pulse.plans import index, reports, validation
from comment_pulse.schemas import SCORED_COLUMNS
from comment_pulse.sources import index_store

import plain_decoder as ref
from oracle import assert_same, duck, rows_of_spark

LOG_FIELDS = ["reason", *ref.FIELDS]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_classification_matches_plain_decoder(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {r["offset_id"]: r for r in ref.classified(data_dir)}
    got = feedlog.classify_records(spark.read.parquet(f"{data_dir}/feed_records.parquet")).collect()
    assert len(got) == len(want)
    for g in got:
        w = want[g.offset_id]
        for f in LOG_FIELDS:
            a, b = g[f], w[f]
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) < 1e-6
            else:
                assert a == b, (g.offset_id, f, a, b)
        assert g.accepted == (w["reason"] is None)


def _standin_view(data_dir: str):
    con = duck(data_dir)
    frame = pd.DataFrame(ref.standin_rows(data_dir))
    con.register("standin_scored", frame)
    return con


def test_standin_scored_matches_plain_decoder(spark, sf_mid):
    got = reports.run_standin_scored(spark, sf_mid)
    assert got.columns == SCORED_COLUMNS
    cols = [c for c in SCORED_COLUMNS if c != "doc_id"]
    assert_same(got.select(*cols), _standin_view(sf_mid), f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM standin_scored")
    assert got.select("doc_id").distinct().count() == got.count()


REPORT_CASES = [
    (reports.run_term_buckets, reports.TERM_BUCKETS_SQL),
    (reports.run_mean_prediction, reports.MEAN_PREDICTION_SQL),
    (reports.run_median_likes, reports.MEDIAN_LIKES_SQL),
    (reports.run_share_of_total, reports.SHARE_OF_TOTAL_SQL),
    (reports.run_other_bucket, reports.OTHER_BUCKET_SQL),
    (reports.run_top_accounts_by_sentiment, reports.TOP_ACCOUNTS_BY_SENTIMENT_SQL),
    (reports.run_likes_vs_sentiment, reports.LIKES_VS_SENTIMENT_SQL),
    (reports.run_top_posts_by_sentiment, reports.TOP_POSTS_BY_SENTIMENT_SQL),
    (reports.run_top_posts_by_likes, reports.TOP_POSTS_BY_LIKES_SQL),
    (reports.run_account_sentiment_ranking, reports.ACCOUNT_SENTIMENT_RANKING_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
def test_reports_match_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), _standin_view(data_dir), sql)


def _golden(spark):
    # A small golden table made up for the panels; a null account holds one row.
    rows = [("a", "a_0", 10, 1.0), ("a", "a_0", 10, 1.0), ("a", "a_10", 40, 0.0), ("a", "a_2", 30, 1.0),
            ("b", "b_0", 100, 1.0), ("b", "b_0", 110, 0.0), ("c", "c_0", 5, 1.0), ("c", "c_0", 5, 0.0),
            ("d", "d_0", 20, 0.0), (None, None, 999, 1.0)]
    return spark.createDataFrame(rows, "user STRING, post_id STRING, likes INT, prediction DOUBLE")


def test_golden_panels(spark):
    g = _golden(spark)
    q1 = [tuple(r) for r in reports.likes_vs_sentiment(g, 2).orderBy("rank").collect()]
    assert q1 == [(1, "a_0", False, 10.0, 100000.0), (2, "a_10", False, 40.0, 0.0), (3, None, True, 25.0, 50000.0)]
    q2 = reports.top_accounts_by_sentiment(g, 2).orderBy("rank").collect()
    assert [(r.user, r.is_other) for r in q2] == [("a", False), ("b", False), (None, True)]
    assert [r.mean_prediction for r in q2] == pytest.approx([0.75, 0.5, 1 / 3])
    assert [r.share for r in q2] == pytest.approx([9 / 19, 6 / 19, 4 / 19])
    q3 = reports.top_posts_by_sentiment(g, 2).orderBy("rank").collect()
    assert [(r.post_id, r.mean_prediction) for r in q3][:2] == [("a_0", 1.0), ("a_2", 1.0)]
    assert q3[2].mean_prediction == pytest.approx(1 / 3)
    q4 = [(r.post_id, r.median_likes) for r in reports.top_posts_by_likes(g, 2).orderBy("rank").collect()]
    assert q4 == [("b_0", 105.0), ("a_10", 40.0), (None, 10.0)]


def test_real_key_named_other_stays_a_bucket(spark):
    rows = [("Other", "p", 1, 1.0), ("x", "q", 2, 0.0), ("y", "r", 3, 0.0)]
    g = spark.createDataFrame(rows, "user STRING, post_id STRING, likes INT, prediction DOUBLE")
    panel = reports.top_accounts_by_sentiment(g, 1).orderBy("rank").collect()
    assert [(r.user, r.is_other) for r in panel] == [("Other", False), (None, True)]


def test_fewer_keys_than_n_has_no_other_row(spark):
    g = _golden(spark)
    panel = reports.top_posts_by_sentiment(g, 50).collect()
    assert not any(r.is_other for r in panel) and len(panel) == 6


def test_feed_quality_report_adds_up(spark, sf_mid):
    rep = validation.run_feed_quality_report(spark, sf_mid)
    totals = rep.agg(*[F.sum(c).alias(c) for c in ["records", "unparsable", "no_comment", "accepted", "replayed"]]).first()
    assert totals.unparsable + totals.no_comment + totals.accepted == totals.records == 2400
    replays = validation.run_dedupe_replays(spark, sf_mid).agg(F.sum("replays")).first()[0]
    assert totals.replayed == replays
    assert rep.where(F.col("unparsable") + F.col("no_comment") + F.col("accepted") != F.col("records")).count() == 0


def test_daily_sentiment_uses_the_local_day(spark, sf_mid):
    rows = {(r.user, str(r.day)): (r.comments, r.mean_prediction)
            for r in reports.run_daily_sentiment_by_account(spark, sf_mid).collect()}
    want: dict = {}
    for d in ref.standin_rows(sf_mid, keep_timestamp=True):
        ts = d["timestamp"]
        if d["user"] is None or ts is None or len(ts) < 10:
            continue
        try:
            day = str(pd.Timestamp(ts[:10]).date()) if ts[4] == "-" and ts[7] == "-" else None
        except ValueError:
            day = None
        if day:
            want.setdefault((d["user"], day), []).append(d["prediction"])
    assert set(rows) == set(want)
    for k, preds in want.items():
        assert rows[k][0] == len(preds) and rows[k][1] == pytest.approx(sum(preds) / len(preds))


def test_followers_are_joined_exactly(spark, sf_mid):
    got = reports.run_account_reception_with_followers(spark, sf_mid)
    terms = {r.user: r.comments for r in reports.run_term_buckets(spark, sf_mid).collect()}
    assert {r.user: r.comments for r in got.collect()} == terms
    prof = {r.username: r.followers for r in spark.read.parquet(f"{sf_mid}/profiles.parquet").collect()}
    for r in got.collect():
        assert r.followers == prof.get(r.user)


def test_quarantine_writes_rejects(spark, sf_mid, tmp_path):
    target = str(tmp_path / "rejects")
    verdicts = index.quarantine_bad_records(spark.read.parquet(f"{sf_mid}/feed_records.parquet"), target)
    rejected = verdicts.where(~F.col("accepted")).count()
    stored = index_store.read_latest_version(spark, target)
    assert stored.count() == rejected > 0
    assert set(stored.columns) >= {"offset_id", "payload", "reason"}


def test_document_id_ignores_offset_and_matches_equal_fields(spark, sf_mid):
    ids = index.run_make_document_id(spark, sf_mid)
    twice = index.run_make_document_id(spark, sf_mid)
    assert rows_of_spark(ids) == rows_of_spark(twice)
    by_doc = {}
    classified = {r["offset_id"]: r for r in ref.classified(sf_mid)}
    for r in ids.collect():
        key = tuple(classified[r.offset_id][f] for f in ref.FIELDS)
        by_doc.setdefault(r.doc_id, set()).add(key)
    assert all(len(v) == 1 for v in by_doc.values())
    assert len(by_doc) == len({k for v in by_doc.values() for k in v})
