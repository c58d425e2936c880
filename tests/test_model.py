"""Text features and the sentiment model against plain-Python expectations and
training invariants."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from comment_pulse.operators import model as M
from comment_pulse.operators import text as X
from comment_pulse.plans import training
from comment_pulse.sources.training_csv import read_training_csv

import pyarrow.parquet as pq

from oracle import assert_same, duck

_STOP: set[str] = set()


def stop_words() -> set[str]:
    if not _STOP:
        _STOP.update(w.lower() for w in StopWordsRemover.loadDefaultStopWords("english"))
    return _STOP
LABELS = ["subjective", "positive", "negative", "ironic", "lpositive", "lnegative", "top"]


def py_tokens(text: str) -> list[str]:
    return [t for t in re.split(r"[^A-Za-z0-9_]", text.lower()) if t]


def py_filtered(text: str) -> list[str]:
    return [t for t in py_tokens(text) if t not in stop_words()]


def py_records(data_dir: str) -> list[dict]:
    lines = sorted(pq.read_table(f"{data_dir}/corpus_lines.parquet").to_pylist(), key=lambda r: r["line_no"])
    out = []
    for row in lines[1:]:
        fields = next(csv.reader(io.StringIO(row["line"])))
        fields = (fields + [None] * 9)[:9]
        rec = {"message_id": fields[0] or None, "comment": fields[8] or None}
        for name, v in zip(LABELS, fields[1:8]):
            rec[name] = int(v) if v not in (None, "") and re.fullmatch(r"-?\d+", v) else None
        out.append(rec)
    return out


def py_used(data_dir: str) -> list[dict]:
    return [r for r in py_records(data_dir)
            if r["positive"] in (0, 1) and r["comment"] is not None and r["comment"].strip() != ""]


def py_vocab(data_dir: str) -> dict[str, int]:
    counts: dict[str, int] = {}
    for r in py_used(data_dir):
        for w in py_filtered(r["comment"]):
            counts[w] = counts.get(w, 0) + 1
    return {w: c for w, c in counts.items() if c >= 5}


def latest_texts(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/comments.parquet").to_pylist()
    best: dict[int, dict] = {}
    for r in rows:
        k = r["comment_key"]
        if k not in best or r["crawled_at"] > best[k]["crawled_at"]:
            best[k] = r
    return {k: r["text"] for k, r in best.items() if r["text"] is not None}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_csv_records_match_python_csv(spark, request, which):
    sf_mid = request.getfixturevalue(which)
    got = sorted((tuple(r)) for r in training.run_read_training_csv(spark, sf_mid).collect())
    want = sorted(tuple(r[c] for c in ["message_id", *LABELS, "comment"]) for r in py_records(sf_mid))
    assert got == want


def test_csv_file_reader_agrees_with_line_parser(spark, sf_mid, tmp_path):
    lines = sorted(pq.read_table(f"{sf_mid}/corpus_lines.parquet").to_pylist(), key=lambda r: r["line_no"])
    path = tmp_path / "corpus.csv"
    path.write_text("\n".join(r["line"] for r in lines) + "\n", encoding="utf-8")
    from_file = sorted(tuple(r) for r in read_training_csv(spark, str(path)).collect())
    from_lines = sorted(tuple(r) for r in training.run_read_training_csv(spark, sf_mid).collect())
    assert from_file == from_lines


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_validation_counts(spark, request, which):
    sf_mid = request.getfixturevalue(which)
    got = {r.reason: r.records for r in training.run_validate_training_rows(spark, sf_mid).collect()}
    recs = py_records(sf_mid)
    used = len(py_used(sf_mid))
    bad = sum(1 for r in recs if r["positive"] not in (0, 1))
    assert got == {"used": used, "bad_label": bad, "no_text": len(recs) - used - bad}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_tokens_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(training.run_tokenize_comments(spark, data_dir), duck(data_dir), training.TOKENIZE_COMMENTS_SQL)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_tokens_and_stop_words_match_python(spark, request, which):
    sf_mid = request.getfixturevalue(which)
    texts = latest_texts(sf_mid)
    toks = {r.comment_key: r.tokens for r in training.run_tokenize_comments(spark, sf_mid).collect()}
    assert toks == {k: py_tokens(t) for k, t in texts.items()}
    filt = {r.comment_key: r.filtered_words for r in training.run_remove_stop_words(spark, sf_mid).collect()}
    assert filt == {k: py_filtered(t) for k, t in texts.items()}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_word_counts_match_python(spark, request, which):
    sf_mid = request.getfixturevalue(which)
    got = {r.word: r.occurrences for r in training.run_word_counts(spark, sf_mid).collect()}
    assert got == py_vocab(sf_mid)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_embedding_and_fixed_weight_scores_match_python(spark, request, which):
    sf_mid = request.getfixturevalue(which)
    vocab = py_vocab(sf_mid)
    texts = latest_texts(sf_mid)
    emb = {r.comment_key: r.vector for r in training.run_embed_comments(spark, sf_mid).collect()}
    scores = {r.comment_key: (r.margin, r.prediction) for r in training.run_score_comments(spark, sf_mid).collect()}
    assert set(emb) == set(texts) == set(scores)
    for k, t in texts.items():
        words = py_filtered(t)
        vec = [0.0] * 50
        for w in words:
            if w in vocab:
                vec = [v + ((len(w) + i) % 8 - 4) / 8 for i, v in enumerate(vec)]
        if words:
            vec = [v / len(words) for v in vec]
        assert emb[k] == pytest.approx(vec, abs=1e-12)
        w_sum = sum(((len(w) % 5) - 2) / 8 for w in words if w in vocab)
        margin = 1 / 8 + (w_sum / len(words) if words else 0.0)
        assert scores[k][0] == pytest.approx(margin, abs=1e-12)
        assert scores[k][1] == (1.0 if margin > 0 else 0.0)


def test_mean_vectors_hold_one_sum_per_row(spark):
    # Words and vectors are made up for the test.
    rows = [(1, ["good", "day", "good", "rare"]), (2, []), (3, ["rare"]), (None, ["day"]), (4, ["good", "day"]),
            (4, ["day", "day"]), (5, None)]
    words = spark.createDataFrame(rows, "k INT, filtered_words ARRAY<STRING>")
    vectors = spark.createDataFrame([("good", [1.0, -0.5]), ("day", [0.25, 2.0]), ("new", [9.0, 9.0])],
                                    "word STRING, vector ARRAY<DOUBLE>")
    means = X.mean_word_vectors(words, vectors, "k", 2)
    assert {r.k: r.vector for r in means.collect()} == {
        1: [2.25 / 4, 1.0 / 4], 2: [0.0, 0.0], 3: [0.0, 0.0], None: [0.25, 2.0], 4: [1.75 / 2, 5.5 / 2], 5: [0.0, 0.0]}
    assert "collect_list" not in means._jdf.queryExecution().optimizedPlan().toString()


def test_fixed_weights_equal_linear_model_scoring(spark):
    # Mean pooling then a linear model equals intercept + mean of per-word weights.
    # The comments are made up for the test.
    rows = [(1, "good good day", 1.0), (2, "bad day", 0.0), (3, "good", 1.0), (4, "bad bad", 0.0),
            (5, "unknown words only", 1.0), (6, "", 0.0), (7, "good bad", 1.0), (8, "day day bad", 0.0)]
    df = spark.createDataFrame(rows, "k INT, comment STRING, positive DOUBLE")
    words = X.remove_stop_words(X.tokenize(df)).select("k", "filtered_words")
    vocab = spark.createDataFrame([("good",), ("bad",), ("day",)], "word STRING")
    vectors = X.standin_vectors(vocab)
    feats = X.mean_word_vectors(words, vectors, "k").join(df.select("k", "positive"), "k")
    lr = M.logistic_regression().setMaxIter(5).fit(
        feats.select("k", array_to_vector("vector").alias("vector"), "positive"))
    coef = lr.coefficients.toArray().tolist()
    weights = vectors.select("word", F.aggregate(
        F.zip_with("vector", F.array(*[F.lit(c) for c in coef]), lambda a, b: a * b),
        F.lit(0.0), lambda acc, x: acc + x).alias("weight"))
    margins = {r.k: r.margin for r in X.margin_from_weights(words, weights, lr.intercept, "k").collect()}
    direct = {r.k: r.rawPrediction[1] for r in lr.transform(
        feats.select("k", array_to_vector("vector").alias("vector"))).collect()}
    assert margins.keys() == direct.keys()
    for k in margins:
        assert margins[k] == pytest.approx(direct[k], abs=1e-9)


def test_word_vectors_cover_the_vocabulary(spark, sf_mid):
    vecs = training.run_fit_word_vectors(spark, sf_mid).collect()
    assert {r.word for r in vecs} == set(py_vocab(sf_mid))
    assert all(len(r.vector) == 50 and all(abs(x) < 1e6 for x in r.vector) for r in vecs)


def test_classifier_has_fifty_weights_and_an_intercept(spark, sf_mid):
    rows = training.run_fit_classifier(spark, sf_mid).collect()
    assert sorted(r["index"] for r in rows) == list(range(-1, 50))


def test_classifier_weights_leave_no_slope(spark, sf_mid):
    weights = {r["index"]: r["weight"] for r in training.run_fit_classifier(spark, sf_mid).collect()}
    known, features, labels = py_vocab(sf_mid), [], []
    for r in py_used(sf_mid):
        words = py_filtered(r["comment"])
        vectors = [[((len(w) + k) % 8 - 4) / 8 * (w in known) for k in range(50)] for w in words] or [[0.0] * 50]
        features.append(np.mean(vectors, axis=0))
        labels.append(r["positive"])
    x, y = np.array(features), np.array(labels)
    loss = lambda w, b: np.mean(np.log1p(np.exp(x @ w + b)) - y * (x @ w + b))
    w, b = np.array([weights[k] for k in range(50)]), weights[-1]
    errors = 1 / (1 + np.exp(-(x @ w + b))) - y
    assert np.abs(x.T @ errors / len(y)).max() < 1e-3 and abs(errors.mean()) < 1e-3
    assert loss(w, b) < loss(np.zeros(50), np.log(y.mean() / (1 - y.mean())))


def test_distinctive_words_match_python(spark, odd_dir):
    posts = {}
    for r in pq.read_table(f"{odd_dir}/posts.parquet").to_pylist():
        if r["post_key"] not in posts or r["crawled_at"] > posts[r["post_key"]]["crawled_at"]:
            posts[r["post_key"]] = r
    post_of = {r["comment_key"]: r["post_key"] for r in pq.read_table(f"{odd_dir}/comments.parquet").to_pylist()}
    counts: dict[str, Counter] = {}
    for key, text in latest_texts(odd_dir).items():
        if post_of[key] in posts and (words := py_filtered(text)):
            counts.setdefault(posts[post_of[key]]["owner_username"], Counter()).update(words)
    accounts = Counter(w for c in counts.values() for w in c)
    expected = set()
    for owner, c in counts.items():
        score = {w: round(n * math.log((len(counts) + 1) / (accounts[w] + 1)), 6) for w, n in c.items()}
        for k, w in enumerate(sorted(c, key=lambda w: (-score[w], w))[:10]):
            expected.add((owner, k + 1, w, c[w], accounts[w], score[w]))
    found = training.run_account_distinctive_words(spark, odd_dir).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_distinctive_words_split_the_texts_once(spark):
    # Accounts and words are made up for the test.
    rows = [("a", ["sun", "sun", "sea"]), ("a", ["sea"]), ("b", ["sun"]), (None, ["fog"]), ("c", []), ("d", [None]), ("e", None)]
    found = X.distinctive_words(spark.createDataFrame(rows, "owner_username STRING, filtered_words ARRAY<STRING>"), 1)
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1, "sea", 2, 1, 1.832581), ("b", 1, "sun", 1, 2, 0.510826), (None, 1, "fog", 1, 1, 0.916291)}
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_training_summary_save_and_reload(spark, sf_mid, tmp_path):
    path = str(tmp_path / "model")
    summary = training.run_train_sentiment_model(spark, sf_mid, path).first()
    assert summary.used == len(py_used(sf_mid))
    assert summary.positives == sum(r["positive"] for r in py_used(sf_mid))
    assert summary.vocabulary_size == len(py_vocab(sf_mid))
    assert 0.0 <= summary.training_accuracy <= 1.0
    loaded = PipelineModel.load(path)
    # Comments made up for the test.
    sample = spark.createDataFrame([("che bella foto",), ("worst ever",), ("😀",), ("",)], "comment STRING")
    first = [r.prediction for r in loaded.transform(sample).collect()]
    again = [r.prediction for r in PipelineModel.load(path).transform(sample).collect()]
    assert first == again and set(first) <= {0.0, 1.0}
    refit = M.fit_sentiment_model(training.training_records(spark, sf_mid))
    assert list(refit.stages[3].coefficients) == pytest.approx(list(loaded.stages[3].coefficients), rel=1e-9)


def test_batch_scores_equal_texts_equally(spark, sf_small):
    scored = training.run_score_comments_batch(spark, sf_small)
    texts = latest_texts(sf_small)
    rows = scored.collect()
    assert {r.comment_key for r in rows} == set(texts)
    by_text: dict[str, set] = {}
    for r in rows:
        by_text.setdefault(texts[r.comment_key], set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_text.values())


def test_evaluation_is_deterministic_and_bounded(spark, sf_mid):
    a = training.run_evaluate_classifier(spark, sf_mid).first()
    b = training.run_evaluate_classifier(spark, sf_mid).first()
    assert a.test_records == b.test_records > 0
    for v in (a.accuracy, a.precision, a.recall, a.f1):
        assert v is None or 0.0 <= v <= 1.0


def test_commenter_sentiment_counts_every_scored_comment(spark, sf_small):
    got = training.run_commenter_sentiment(spark, sf_small).collect()
    rows = pq.read_table(f"{sf_small}/comments.parquet").to_pylist()
    best: dict[int, dict] = {}
    for r in rows:
        if r["comment_key"] not in best or r["crawled_at"] > best[r["comment_key"]]["crawled_at"]:
            best[r["comment_key"]] = r
    want: dict[str, int] = {}
    for r in best.values():
        if r["text"] is not None and r["commenter"] is not None:
            want[r["commenter"]] = want.get(r["commenter"], 0) + 1
    assert {r.commenter: r.comments for r in got} == want
    assert all(0.0 <= r.mean_prediction <= 1.0 and 0 <= r.accounts <= r.comments for r in got)


def test_caption_vs_comments_covers_captioned_commented_posts(spark, sf_small):
    got = training.run_caption_vs_comment_sentiment(spark, sf_small).collect()
    posts = pq.read_table(f"{sf_small}/posts.parquet").to_pylist()
    latest: dict[int, dict] = {}
    for p in posts:
        if p["post_key"] not in latest or p["crawled_at"] > latest[p["post_key"]]["crawled_at"]:
            latest[p["post_key"]] = p
    commented: dict[int, int] = {}
    comments = pq.read_table(f"{sf_small}/comments.parquet").to_pylist()
    best: dict[int, dict] = {}
    for c in comments:
        if c["comment_key"] not in best or c["crawled_at"] > best[c["comment_key"]]["crawled_at"]:
            best[c["comment_key"]] = c
    for c in best.values():
        if c["text"] is not None:
            commented[c["post_key"]] = commented.get(c["post_key"], 0) + 1
    want = {k: n for k, n in commented.items() if k in latest and latest[k]["caption"] is not None}
    assert {r.post_key: r.comments for r in got} == want
    assert all(r.caption_prediction in (0.0, 1.0) and 0.0 <= r.mean_prediction <= 1.0 for r in got)


def test_a_large_corpus_is_fitted_by_few_tasks(spark, monkeypatch):
    class Tasks:
        def fit(self, rows):
            return rows.rdd.getNumPartitions(), rows.count()

    records = spark.range(40).selectExpr("id AS line_no", "concat('word ', id) AS comment", "int(id % 2) AS positive")
    monkeypatch.setattr(M, "ROWS_PER_TASK", 1)
    assert M.fit_sentiment_model(records, pipeline=Tasks()) == (M.FEW_TASKS, 40)
    assert M.fit_sentiment_model(records, partitions=20, pipeline=Tasks()) == (20, 40)
    assert M.reporting_tasks(3) == 3
