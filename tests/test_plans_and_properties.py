"""Physical-plan expectations and property tests of the message codec and caps."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from comment_pulse.functions.codec import decode_message, encode_message
from comment_pulse.plans import crawl, reports
from comment_pulse.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panels_use_top_n_and_no_python(spark, sf_small):
    for job in (reports.run_top_accounts_by_sentiment, reports.run_likes_vs_sentiment,
                reports.run_top_posts_by_likes):
        plan = _plan(job(spark, sf_small))
        assert "TakeOrderedAndProject" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(crawl.run_format_post_time(spark, sf_small))
    assert "ReadSchema: struct<post_key:bigint,taken_at:timestamp,utc_offset_min:int,crawled_at:timestamp>" in plan


def test_feed_limits_are_pushed_below_the_shuffle(spark, sf_small):
    assert "WindowGroupLimit" in _plan(crawl.run_limit_comments(spark, sf_small))


text = st.one_of(st.none(), st.text(max_size=40))
ints = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
floats = st.one_of(st.none(), st.floats(width=32, allow_nan=False, allow_infinity=False))
messages = st.tuples(ints, text, text, text, text, text, text, ints, floats, floats)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages, min_size=1, max_size=8))
def test_decoding_inverts_encoding(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    back = df.select(decode_message(encode_message(*MESSAGE_FIELDS)).alias("m")).select("m.*")
    got = [tuple(r) for r in back.collect()]
    want = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-30)
            else:
                assert a == b


def test_command_line_runs_a_job(spark, sf_small, tmp_path):
    from comment_pulse.__main__ import find_job, main
    out = str(tmp_path / "panel")
    assert main(["top_posts_by_sentiment", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == reports.run_top_posts_by_sentiment(spark, sf_small).count()
    assert find_job("late_records").__name__ == "run_late_records"
