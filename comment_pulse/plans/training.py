"""Training, evaluation and batch scoring jobs of the sentiment model."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.operators import model as M
from comment_pulse.operators import text as X
from comment_pulse.plans.crawl import latest_comments, latest_posts
from comment_pulse.session import fresh_path
from comment_pulse.sources import index_store
from comment_pulse.sources.tables import read_table
from comment_pulse.sources.training_csv import parse_training_lines, read_training_csv

# Intercept of the fixed stand-in word weights.
STANDIN_INTERCEPT = 1.0 / 8


def training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus parsed from its CSV lines, with ``line_no``."""
    return parse_training_lines(read_table(spark, data_dir, "corpus_lines"))


def corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable training rows with their tokens and filtered words."""
    return X.remove_stop_words(X.tokenize(M.usable_rows(training_records(spark, data_dir))))


def comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest comments with a text, with tokens and filtered words."""
    comments = latest_comments(spark, data_dir, "text").where(F.col("text").isNotNull())
    return X.remove_stop_words(X.tokenize(comments, "text"))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.word_counts(corpus_words(spark, data_dir))


# Models trained in this process, by (application, corpus folder): one fit per
# session and corpus is enough for every scoring job that follows.
_TRAINED: dict[tuple[str, str], str] = {}


def train_sentiment_model(records: DataFrame, model_path: str, partitions: int | None = None) -> DataFrame:
    """Drop unusable rows, fit the pipeline, save it to ``model_path`` and
    return one summary row of the fit."""
    model = M.fit_sentiment_model(records, partitions)
    # A new folder per model: an existing path is an error, never replaced.
    model.write().save(model_path)
    spark = records.sparkSession
    reason = M.training_reason(F.col("positive"), F.col("comment"))
    counts = records.agg(F.count(F.lit(1)).alias("records"), F.count_if(reason == M.USED).alias("used"),
                         F.count_if((reason == M.USED) & (F.col("positive") == 1)).alias("positives")).first()
    vocab = model.stages[2].getVectors().count()
    fitted = model.transform(M.usable_rows(records).select("comment", "positive"))
    accuracy = fitted.agg(F.avg((F.col("prediction") == F.col("positive").cast("double")).cast("double"))).first()[0]
    return spark.createDataFrame(
        [(counts["records"], counts["used"], counts["positives"], vocab, accuracy)],
        "records BIGINT, used BIGINT, positives BIGINT, vocabulary_size BIGINT, training_accuracy DOUBLE")


def score_comments_batch(model: PipelineModel, comments: DataFrame, posts: DataFrame, target: str) -> DataFrame:
    """Score every comment with a text, write the scored table to ``target``
    as its new version and return it read back."""
    owners = posts.select("post_key", "owner_username")
    rows = (comments.where(F.col("text").isNotNull())
                    .select("comment_key", "post_key", F.col("text").alias("comment"))
                    .join(owners, "post_key", "left"))
    scored = model.transform(rows).select("comment_key", "post_key", "owner_username", "prediction")
    return index_store.replace_table(scored, target)


# ---- jobs ----------------------------------------------------------------------------------

def run_read_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus parsed from its CSV lines."""
    return training_records(spark, data_dir).drop("line_no")


def run_validate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus records counted by whether they can train the model."""
    return M.validate_training_rows(training_records(spark, data_dir))


def run_tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of every newest comment text."""
    comments = latest_comments(spark, data_dir, "text").where(F.col("text").isNotNull())
    return X.tokenize(comments, "text").select("comment_key", "tokens")


def run_remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment tokens without English stop words."""
    return comment_words(spark, data_dir).select("comment_key", "filtered_words")


def run_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model vocabulary: words of usable training comments seen at least five times."""
    return vocabulary(spark, data_dir)


def run_fit_word_vectors(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Learned 50-dimensional vectors of the vocabulary words."""
    return M.fit_word_vectors(corpus_words(spark, data_dir), partitions)


def run_embed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's mean word vector under the fixed stand-in vector table."""
    vectors = X.standin_vectors(vocabulary(spark, data_dir))
    return X.mean_word_vectors(comment_words(spark, data_dir), vectors, "comment_key")


def run_fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression weights fitted on stand-in comment vectors of the corpus."""
    words = corpus_words(spark, data_dir)
    vectors = X.standin_vectors(X.word_counts(words))
    features = X.mean_word_vectors(words, vectors, "line_no")
    labelled = features.join(words.select("line_no", "positive"), "line_no")
    return M.fit_classifier(labelled)


def run_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's margin and prediction under fixed stand-in word weights."""
    weights = X.standin_weights(vocabulary(spark, data_dir))
    margins = X.margin_from_weights(comment_words(spark, data_dir), weights, STANDIN_INTERCEPT, "comment_key")
    return margins.withColumn("prediction", X.prediction_from_margin(F.col("margin")))


def run_train_sentiment_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                              csv_path: str | None = None, partitions: int | None = None) -> DataFrame:
    """Fit and save the sentiment model; one summary row of the fit.

    The corpus is the table of CSV lines, or the CSV file at ``csv_path``.
    """
    path = model_path or fresh_path(spark, "model")
    records = read_training_csv(spark, csv_path) if csv_path else training_records(spark, data_dir)
    summary = train_sentiment_model(records, path, partitions)
    if model_path is None and csv_path is None:
        _TRAINED[(spark.sparkContext.applicationId, os.path.abspath(data_dir))] = path
    return summary


def trained_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """Load the model saved at ``model_path``.

    Without a path, the model this session already trained on the same corpus
    is loaded, or one is trained and saved into a new folder first.
    """
    if model_path is None:
        key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
        model_path = _TRAINED.get(key)
        if model_path is None:
            model_path = fresh_path(spark, "model")
            train_sentiment_model(training_records(spark, data_dir), model_path)
            _TRAINED[key] = model_path
    return PipelineModel.load(model_path)


def run_score_comments_batch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every crawled comment scored by the saved model, written and read back."""
    model = trained_model(spark, data_dir, model_path)
    return score_comments_batch(model, latest_comments(spark, data_dir, "post_key", "text"),
                                latest_posts(spark, data_dir, "owner_username"), fresh_path(spark, "scored-comments"))


def commenter_sentiment(scored: DataFrame, comments: DataFrame) -> DataFrame:
    """Per commenter: comments scored, positive share, and accounts addressed.

    ``scored`` is the batch-scored comment table (comment_key, owner_username,
    prediction); ``comments`` supplies each comment's author.  Two aggregation
    levels keep the distinct-account count cheap for prolific commenters.
    """
    authored = scored.join(comments.where(F.col("commenter").isNotNull()).select("comment_key", "commenter"),
                           "comment_key", "inner")
    per_owner = (authored.groupBy("commenter", "owner_username")
                         .agg(F.count(F.lit(1)).alias("_n"), F.sum("prediction").alias("_pos")))
    return (per_owner.groupBy("commenter")
                     .agg(F.sum("_n").alias("comments"), (F.sum("_pos") / F.sum("_n")).alias("mean_prediction"),
                          F.count("owner_username").alias("accounts")))


def run_commenter_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How positively each commenter writes, across the accounts they address."""
    comments = latest_comments(spark, data_dir, "post_key", "text", "commenter")
    model = trained_model(spark, data_dir, model_path)
    scored = score_comments_batch(model, comments, latest_posts(spark, data_dir, "owner_username"),
                                  fresh_path(spark, "scored-comments"))
    return commenter_sentiment(scored, comments)


def caption_vs_comment_sentiment(model: PipelineModel, posts: DataFrame, scored: DataFrame) -> DataFrame:
    """Per post: the model's verdict on its caption beside the positive share
    of its scored comments.  Posts without a caption or without scored
    comments are left out."""
    captions = (posts.where(F.col("caption").isNotNull())
                     .select("post_key", "owner_username", F.col("caption").alias("comment")))
    caption_scores = model.transform(captions).select("post_key", "owner_username",
                                                      F.col("prediction").alias("caption_prediction"))
    reception = (scored.groupBy("post_key")
                       .agg(F.count(F.lit(1)).alias("comments"), F.avg("prediction").alias("mean_prediction")))
    return caption_scores.join(reception, "post_key", "inner")


def run_caption_vs_comment_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each post's caption verdict beside the positive share of its comments."""
    model = trained_model(spark, data_dir, model_path)
    posts = latest_posts(spark, data_dir, "owner_username", "caption")
    scored = score_comments_batch(model, latest_comments(spark, data_dir, "post_key", "text"),
                                  posts, fresh_path(spark, "scored-comments"))
    return caption_vs_comment_sentiment(model, posts, scored)


def run_evaluate_classifier(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Accuracy, precision, recall and F1 of the model on a held-out corpus split."""
    used = M.usable_rows(training_records(spark, data_dir))
    train, test = M.holdout_split(used)
    model = M.fit_sentiment_model(train, partitions)
    scored = model.transform(test.select("comment", F.col("positive").cast("double").alias("positive")))
    return M.classification_metrics(scored)


def run_account_distinctive_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that most set the comments on each account's posts apart."""
    # Deleted comments count as empty: a filter could be moved behind the tokenizer, which fails on null.
    comments = latest_comments(spark, data_dir, "post_key", "text").withColumn("text", F.coalesce("text", F.lit("")))
    owned = comments.join(latest_posts(spark, data_dir, "owner_username"), "post_key")
    return X.distinctive_words(X.remove_stop_words(X.tokenize(owned, "text")), k)


# Reference SQL: lower-cased ASCII word tokens of each latest comment text.
TOKENIZE_COMMENTS_SQL = """
WITH c AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_key ORDER BY crawled_at DESC) = 1
)
SELECT comment_key, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]'), lambda x: x <> '') AS tokens
FROM c WHERE text IS NOT NULL
"""
