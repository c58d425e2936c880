"""Sinks and streaming jobs: idempotent writes, round trips, and streams that
equal batch results however the log is split and restarted."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comment_pulse.functions.codec import decode_message
from comment_pulse.operators import feedlog
from comment_pulse.plans import crawl, index, reports
from comment_pulse.schemas import SCORED_COLUMNS
from comment_pulse.sources import index_store
from comment_pulse.sources.tables import read_table

from oracle import rows_of_spark


def _log(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/feed_records.parquet")


def split_log(data_dir: str, folder, parts: int) -> list[str]:
    """Write the log as ``parts`` files in offset order; return their paths."""
    os.makedirs(str(folder), exist_ok=True)
    table = pq.read_table(f"{data_dir}/feed_records.parquet").sort_by("offset_id")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(str(folder), f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return paths


def stage(src_paths, dest, upto: int) -> None:
    os.makedirs(dest, exist_ok=True)
    for p in src_paths[:upto]:
        target = os.path.join(dest, os.path.basename(p))
        if not os.path.exists(target):
            with open(p, "rb") as f, open(target, "wb") as g:
                g.write(f.read())


def test_upsert_is_idempotent_and_equals_the_index(spark, sf_mid, tmp_path):
    accepted = feedlog.with_standin_prediction(feedlog.accepted_messages(feedlog.classify_records(_log(spark, sf_mid))))
    target = str(tmp_path / "index")
    first = rows_of_spark(index.upsert_in_batches(accepted, target, retry_batch=1))
    again = rows_of_spark(index.upsert_in_batches(accepted, target, retry_batch=0))
    want = rows_of_spark(reports.run_standin_scored(spark, sf_mid))
    assert first == again == want


def test_upsert_replaces_a_repeated_id(spark, tmp_path):
    target = str(tmp_path / "kv")
    index_store.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "doc_id STRING, v INT"), target, "doc_id", 0)
    index_store.write_batch(spark.createDataFrame([("a", 2)], "doc_id STRING, v INT"), target, "doc_id", 1)
    got = sorted(tuple(r) for r in index_store.read_current(spark, target, "doc_id").collect())
    assert got == [("a", 2), ("b", 1)]
    # A rewrite of batch 0 wins over its first write but not over batch 1.
    index_store.write_batch(spark.createDataFrame([("a", 5), ("b", 7)], "doc_id STRING, v INT"), target, "doc_id", 0)
    got = sorted(tuple(r) for r in index_store.read_current(spark, target, "doc_id").collect())
    assert got == [("a", 2), ("b", 7)]


def test_rebuild_replaces_everything_and_rejects_missing_ids(spark, sf_mid, tmp_path):
    target = str(tmp_path / "index")
    scored = reports.run_standin_scored(spark, sf_mid)
    stale = scored.limit(1).withColumn("doc_id", F.lit("stale"))
    index_store.overwrite_documents(stale, target)
    with pytest.raises(ValueError):
        index_store.overwrite_documents(scored.drop("doc_id"), target)
    assert [r.doc_id for r in index_store.read_latest_version(spark, target).collect()] == ["stale"]
    rebuilt = index_store.overwrite_documents(scored, target)
    assert rows_of_spark(rebuilt.select(*SCORED_COLUMNS)) == rows_of_spark(scored)
    assert rows_of_spark(index_store.read_latest_version(spark, target)) == rows_of_spark(scored)


def test_an_empty_rebuild_empties_the_index_and_unfinished_versions_are_not_read(spark, tmp_path):
    target = str(tmp_path / "index")
    rows = spark.createDataFrame([("a", 1)], "doc_id STRING, v INT")
    assert index_store.overwrite_documents(rows, target).count() == 1
    # A version that a stopped job left behind without finishing it.
    rows.write.parquet(f"{target}/{index_store.VERSIONS}=v99999999999999999999")
    assert index_store.overwrite_documents(rows.limit(0), target).collect() == []
    assert index_store.read_latest_version(spark, target).columns == ["doc_id", "v"]


def test_dashboard_replaces_its_table(spark, sf_mid, tmp_path):
    target = str(tmp_path / "dash")
    scored = reports.run_standin_scored(spark, sf_mid)
    one = rows_of_spark(index.refresh_dashboard(scored, target))
    two = rows_of_spark(index.refresh_dashboard(scored, target))
    assert one == two
    panels = {r.panel for r in index_store.read_latest_version(spark, target).select("panel").distinct().collect()}
    assert panels == {"likes_vs_sentiment", "top_accounts_by_sentiment", "top_posts_by_sentiment", "top_posts_by_likes"}


def test_produced_records_decode_back_to_the_messages(spark, sf_mid, tmp_path):
    log_dir = str(tmp_path / "log")
    cfg, posts, comments = (read_table(spark, sf_mid, t) for t in ("crawl_config", "posts", "comments"))
    written = index.produce_feed(cfg, posts, comments, log_dir)
    decoded = written.select(decode_message(F.col("payload")).alias("m")).select("m.*")
    assert rows_of_spark(decoded) == rows_of_spark(crawl.run_build_messages(spark, sf_mid))
    index.produce_feed(cfg, posts, comments, log_dir)
    assert spark.read.text(log_dir + "/*").count() == 2 * written.count()
    assert index.produce_feed(cfg, posts, comments, str(tmp_path / "none"), run_id=1004).count() == 0


def test_reading_a_large_batch_is_shared_by_many_tasks(spark, tmp_path):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    target = str(tmp_path / "table")
    for _ in range(2):  # the second write supersedes the first
        index_store.write_batch(spark.range(400), target, "id", 7)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = index_store.latest_writes(spark, target).select("id", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r["id"] for r in rows) == list(range(400))
    assert len({r["task"] for r in rows}) > 1


def test_positional_ids_number_a_batch_in_offset_order(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/feed_records.parquet")
    ids = feedlog.positional_document_ids(log, 7).orderBy("offset_id").collect()
    assert [r.doc_id for r in ids] == [f"7-{i}" for i in range(len(ids))]


def test_conformed_post_time_is_the_utc_instant(spark, sf_mid):
    import datetime
    import re as _re
    got = {r.offset_id: r.post_time for r in index.run_conform_to_mapping(spark, sf_mid).collect()}
    decoded = {r.offset_id: r.timestamp for r in feedlog.decode_records(_log(spark, sf_mid)).collect()}
    pattern = _re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})([+-])(\d{2}):(\d{2})$")
    for off, text in decoded.items():
        want = None
        m = pattern.match(text) if text is not None else None
        if m:
            try:
                local = datetime.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
                delta = datetime.timedelta(hours=int(m.group(3)), minutes=int(m.group(4)))
                want = local - delta if m.group(2) == "+" else local + delta
            except ValueError:
                want = None
        assert got[off] == want, (off, text)


def test_preview_takes_the_first_records(spark, sf_mid):
    rows = index.run_preview_batch(spark, sf_mid).collect()
    assert [r.offset_id for r in rows] == sorted(r.offset_id for r in _log(spark, sf_mid).select("offset_id").collect())[:20]
    assert index.preview_batch(feedlog.decode_records(_log(spark, sf_mid)), 0).count() == 0
