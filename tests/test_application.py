"""The whole application against a plain calculation, with restarts and the scoring command."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import time
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from comment_pulse.operators.feed import build_messages
from comment_pulse.plans import application
from comment_pulse.plans.index import produce_feed
from comment_pulse.plans.training import run_train_sentiment_model
from comment_pulse.schemas import MESSAGE_FIELDS
from comment_pulse.sources.tables import read_table


@pytest.fixture(scope="module")
def model_path(spark, sf_small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "m")
    run_train_sentiment_model(spark, sf_small, path)
    return path


def tables(spark, folder):
    return [read_table(spark, folder, t) for t in ("crawl_config", "posts", "comments")]


def expected_reports(spark, folder, model):
    config, posts, comments = tables(spark, folder)
    rows, seen, score = [], defaultdict(dict), {}
    for run in config.orderBy("started_at", "run_id").collect():
        messages = build_messages(config, posts, comments, run["run_id"])
        for r in model.transform(messages.where("comment is not null")).collect():
            score[tuple(r[f] for f in MESSAGE_FIELDS)] = r["prediction"]
        sent, new = defaultdict(int), defaultdict(int)
        for r in messages.collect():
            sent[r["user"]] += 1
            key = tuple(r)
            if r["comment"] is not None and key not in seen[r["user"]]:
                seen[r["user"]][key] = score[key]
                new[r["user"]] += 1
        for user, n in sent.items():
            held = seen[user].values()
            rows.append((run["run_id"], user, n, new[user], len(held), round(sum(held) / len(held), 9) if held else None))
    return sorted(rows)


def found_reports(reports):
    return sorted((*r[:5], None if r[5] is None else round(r[5], 9)) for r in reports.collect())


def test_runs_are_reported_alike_with_and_without_a_stop(spark, sf_small, model_path, tmp_path):
    model, state = PipelineModel.load(model_path), str(tmp_path / "state")
    config, posts, comments = tables(spark, sf_small)
    expected = expected_reports(spark, sf_small, model)
    assert len(expected) > 3
    # The first runs, then one that stopped after its messages were appended, then all.
    runs = [r["run_id"] for r in config.orderBy("started_at", "run_id").collect()]
    application.crawl_and_score_runs(config.where(F.col("run_id").isin(runs[:3])), posts, comments, model, state)
    produce_feed(config, posts, comments, os.path.join(state, application.LOG), runs[3])
    assert found_reports(application.crawl_and_score_runs(config, posts, comments, model, state)) == expected
    assert found_reports(application.run_crawl_and_score_runs(spark, sf_small, state, model_path)) == expected
