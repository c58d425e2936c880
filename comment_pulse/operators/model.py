"""The sentiment model: tokens, stop words, word vectors and logistic regression
fitted as one MLlib pipeline, plus validation of the training rows."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comment_pulse.operators.text import MIN_COUNT, VECTOR_SIZE, stop_words_remover, tokenizer

BAD_LABEL = "bad_label"
NO_TEXT = "no_text"
USED = "used"
SEED = 42
ROWS_PER_TASK = 5000
FEW_TASKS = 16       # as many may always report to the driver in every iteration
ROWS_PER_REPORT = 100_000
TERM_FEATURES = 1 << 18


def training_reason(positive, comment):
    """Why a corpus row can or cannot train: 'bad_label', 'no_text' or 'used'."""
    return (F.when(positive.isNull() | ~positive.isin(0, 1), F.lit(BAD_LABEL))
             .when(comment.isNull() | (F.regexp_replace(comment, r"\s+", "") == ""), F.lit(NO_TEXT))
             .otherwise(F.lit(USED)))


def validate_training_rows(records: DataFrame) -> DataFrame:
    """Record counts per reason; all three reasons appear, 0 when none."""
    reason = training_reason(F.col("positive"), F.col("comment"))
    counts = records.select(reason.alias("reason")).agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in (BAD_LABEL, NO_TEXT, USED)])
    return counts.select(F.expr(f"stack(3, '{BAD_LABEL}', {BAD_LABEL}, '{NO_TEXT}', {NO_TEXT}, "
                                f"'{USED}', {USED}) AS (reason, records)"))


def usable_rows(records: DataFrame) -> DataFrame:
    """Only the rows that can train the model."""
    return records.where(training_reason(F.col("positive"), F.col("comment")) == USED)


def word2vec(size: int = VECTOR_SIZE, min_count: int = MIN_COUNT, partitions: int = 1) -> Word2Vec:
    """Word vectors with the model's settings: window 5, one pass, step 0.025.

    Training runs in ``partitions`` partitions; more partitions train faster
    on a large corpus but give different vectors.
    """
    return Word2Vec(inputCol="filtered_words", outputCol="vector", vectorSize=size, minCount=min_count,
                    windowSize=5, maxIter=1, stepSize=0.025, seed=SEED, numPartitions=partitions)


def logistic_regression(features: str = "vector", label: str = "positive") -> LogisticRegression:
    """Unregularised logistic regression with intercept, 100 iterations, tolerance 1e-6."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=100, tol=1e-6, regParam=0.0,
                              elasticNetParam=0.0, fitIntercept=True, standardization=True)


def sentiment_pipeline(partitions: int = 1) -> Pipeline:
    """The four stages, fitted together into one model."""
    return Pipeline(stages=[tokenizer(), stop_words_remover(), word2vec(partitions=partitions),
                            logistic_regression()])


def term_weight_pipeline() -> Pipeline:
    """Naive Bayes on the TF-IDF weights of the same words that the sentiment model reads."""
    return Pipeline(stages=[tokenizer(), stop_words_remover(),
                            HashingTF(inputCol="filtered_words", outputCol="terms", numFeatures=TERM_FEATURES),
                            IDF(inputCol="terms", outputCol="weights"),
                            NaiveBayes(featuresCol="weights", labelCol="positive", modelType="multinomial")])


def training_tasks(rows: DataFrame) -> int:
    """How many tasks train side by side, so that none holds more than about ROWS_PER_TASK rows."""
    return max(1, math.ceil(rows.count() / ROWS_PER_TASK))


def reporting_tasks(tasks: int) -> int:
    """Over how many tasks to spread the rows of a corpus whose word vectors train in ``tasks``.

    The classifier takes up to 100 iterations, and every task answers the driver in
    each, so those of a large corpus hold more rows than word vectors train on at once.
    """
    return min(tasks, max(FEW_TASKS, math.ceil(tasks * ROWS_PER_TASK / ROWS_PER_REPORT)))


def fit_sentiment_model(training: DataFrame, partitions: int | None = None, pipeline: Pipeline | None = None) -> PipelineModel:
    """Fit the pipeline (by default the sentiment model's) on usable rows, spread over
    ``partitions`` tasks, or as many as the rows need; word vectors may train in more.

    Each task gets its rows in a fixed order, so refits with one or two tasks are
    identical; with more, sums are rounded differently each time.  The rows are
    persisted, because the stages read them several times.
    """
    rows = usable_rows(training)
    tasks = partitions or training_tasks(rows)
    order = [c for c in ("line_no", "comment", "positive") if c in rows.columns]
    rows = (rows.repartition(partitions or reporting_tasks(tasks), order[0]).sortWithinPartitions(*order)
                .select("comment", F.col("positive").cast("double").alias("positive")).persist())
    try:
        return (pipeline or sentiment_pipeline(tasks)).fit(rows)
    finally:
        rows.unpersist()


def fit_word_vectors(filtered: DataFrame, partitions: int | None = None) -> DataFrame:
    """Learned vectors, one row per vocabulary word: ``word``, ``vector`` as an array.

    ``filtered`` has ``filtered_words`` and ``line_no``, which fixes the order of rows.
    """
    tasks = partitions or training_tasks(filtered)
    rows = filtered.repartition(tasks, "line_no").sortWithinPartitions("line_no").select("filtered_words")
    return word2vec(partitions=tasks).fit(rows).getVectors().select("word", vector_to_array("vector").alias("vector"))


def fit_classifier(features: DataFrame, label: str = "positive") -> DataFrame:
    """Fit the logistic regression on array features; one row per coefficient,
    index -1 holding the intercept."""
    data = features.select(array_to_vector("vector").alias("vector"), F.col(label).cast("double").alias(label))
    model = logistic_regression(label=label).fit(data)
    coef = [(i, float(w)) for i, w in enumerate(model.coefficients.toArray())]
    coef.append((-1, float(model.intercept)))
    spark = features.sparkSession
    return spark.createDataFrame(coef, "index INT, weight DOUBLE")


def classification_metrics(scored: DataFrame, label: str = "positive", prediction: str = "prediction") -> DataFrame:
    """Accuracy, and precision, recall and F1 for the positive class; a metric
    whose denominator is 0 is null."""
    y, p = F.col(label) == 1, F.col(prediction) == 1.0
    c = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                   F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(F.col("n").alias("test_records"),
                    F.try_divide(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    F.try_divide(2 * precision * recall, precision + recall).alias("f1"))


def holdout_split(records: DataFrame, key: str = "message_id", test_share_pct: int = 20):
    """Deterministic split by a hash of ``key``: repeated records fall on the same side."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return records.where(bucket >= test_share_pct), records.where(bucket < test_share_pct)
