"""Compacting and rescoring the index, and choosing the model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from comment_pulse.plans import reports
from comment_pulse.plans.maintenance import rescore_index
from comment_pulse.plans.training import run_train_sentiment_model, training_records
from comment_pulse.schemas import SCORED_COLUMNS
from comment_pulse.sources import index_store

from oracle import rows_of_spark


def test_rescoring_replaces_predictions_and_compacts(spark, sf_small, tmp_path):
    path, target = str(tmp_path / "model"), str(tmp_path / "index")
    run_train_sentiment_model(spark, sf_small, path)
    model, old = PipelineModel.load(path), reports.scored_index(spark, sf_small).checkpoint()
    for batch in range(3):
        index_store.write_batch(old.where(F.pmod(F.hash("doc_id"), F.lit(3)) <= batch), target, "doc_id", batch)
    changed = {r["user"]: r for r in rescore_index(spark, target, model).collect()}
    new = index_store.read_current(spark, target, "doc_id", SCORED_COLUMNS)
    assert rows_of_spark(new) == rows_of_spark(model.transform(old.drop("prediction")).select(*SCORED_COLUMNS))
    files = new.inputFiles()
    assert files and all("/_compacted/" in f for f in files)
    assert set(changed) == {r["user"] for r in old.select("user").distinct().collect()} - {None}
    for r in changed.values():
        assert round((r["new_mean"] - r["old_mean"]) * r["comments"]) == r["to_positive"] - r["to_negative"]
    assert sum(r["to_positive"] + r["to_negative"] for r in changed.values()) > 0
    # A second time nothing changes, and later batches still replace rows by id.
    assert all(r["to_positive"] == r["to_negative"] == 0 for r in rescore_index(spark, target, model).collect())
    index_store.write_batch(old.limit(1).withColumn("prediction", F.lit(7.0)), target, "doc_id", 0)
    after = index_store.read_current(spark, target, "doc_id", SCORED_COLUMNS)
    assert after.count() == old.count() and after.where("prediction = 7").count() == 1


def test_compacting_nothing_changes_nothing(spark, tmp_path):
    target, rows = str(tmp_path), spark.createDataFrame([("a", 1)], "id string, n int")
    index_store.write_batch(rows, target, "id", 0)
    index_store.compact(rows.limit(0), target)
    assert [tuple(r) for r in index_store.read_current(spark, target, "id").collect()] == [("a", 1)]
