"""Text features of the sentiment model and table-driven scoring.

Tokenising and stop-word removal reuse the model's own MLlib stages, so the
standalone queries split text exactly as the fitted pipeline does.  Word
vectors and word weights are plain tables joined to exploded words, which
keeps the vocabulary out of any single task.
"""

from __future__ import annotations

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comment_pulse.session import fresh_path

# Non-word characters, ASCII-only: accented letters and emoji split words.
TOKEN_PATTERN = r"\W"
VECTOR_SIZE = 50
MIN_COUNT = 5


def tokenizer(input_col: str = "comment", output_col: str = "tokens", pattern: str = TOKEN_PATTERN) -> RegexTokenizer:
    """Lower-cases and splits on ``pattern``, dropping empty pieces."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=pattern)


def stop_words_remover(input_col: str = "tokens", output_col: str = "filtered_words") -> StopWordsRemover:
    """Drops Spark's English stop words, ignoring case, keeping order and repeats."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=StopWordsRemover.loadDefaultStopWords("english"))


def tokenize(df: DataFrame, text_col: str = "comment") -> DataFrame:
    """Adds ``tokens``; rows with a null text must be removed first."""
    return tokenizer(text_col).transform(df)


def remove_stop_words(df: DataFrame) -> DataFrame:
    """Adds ``filtered_words`` from ``tokens``."""
    return stop_words_remover().transform(df)


def word_counts(filtered: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Words seen at least ``min_count`` times over all rows, with their counts."""
    return (filtered.select(F.explode("filtered_words").alias("word"))
                    .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
                    .where(F.col("occurrences") >= min_count))


def distinctive_words(owned: DataFrame, k: int = 10, owner: str = "owner_username") -> DataFrame:
    """Each owner's ``k`` words that most set its texts apart from those of others.

    ``owned`` has ``owner`` and ``filtered_words``.  A word scores its occurrences times
    the log of how few owners have it; ties go by the word.  Owners without words give no
    row.  Output: owner, rank (from 1), word, occurrences, accounts and score.
    """
    counts = (owned.select(owner, F.explode("filtered_words").alias("word"))
              .groupBy(owner, "word").agg(F.count(F.lit(1)).alias("occurrences")))
    # Three uses follow.  Read from storage, the words are split, counted and shuffled once for all.
    path = fresh_path(owned.sparkSession, "owner-words")
    counts.write.parquet(path)
    counts = owned.sparkSession.read.schema(counts.schema).parquet(path)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("accounts"))
    owners = counts.groupBy(owner).agg(F.count(F.lit(1)).alias("_words")).select(F.count(F.lit(1))).scalar()
    score = F.round(F.col("occurrences") * F.log((owners + 1) / (F.col("accounts") + 1)), 6)
    best = Window.partitionBy(owner).orderBy(F.desc("score"), "word")
    # Both sides grow with the texts, and their files are far smaller than their rows: neither is broadcast.
    return (counts.join(spread.hint("merge"), "word").withColumn("score", score).withColumn("rank", F.row_number().over(best).cast("int"))
            .where(F.col("rank") <= k).select(owner, "rank", "word", "occurrences", "accounts", "score"))


def standin_vectors(vocabulary: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """A fixed vector per vocabulary word: component k is ((L + k) mod 8 - 4) / 8,
    L the word's length.  Multiples of 1/8 keep every sum exact."""
    length = F.char_length("word")
    comps = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                        lambda k: ((length + k) % 8 - 4).cast("double") / 8)
    return vocabulary.select("word", comps.alias("vector"))


def standin_weights(vocabulary: DataFrame) -> DataFrame:
    """A fixed weight per vocabulary word: ((L mod 5) - 2) / 8, L its length."""
    return vocabulary.select("word", ((F.char_length("word") % 5 - 2).cast("double") / 8).alias("weight"))


def _words(filtered: DataFrame, key: str) -> DataFrame:
    # explode_outer keeps rows without words as a single null word.
    return filtered.select(key, F.size("filtered_words").alias("_n"), F.explode_outer("filtered_words").alias("word"))


def mean_word_vectors(filtered: DataFrame, vectors: DataFrame, key: str = "comment_key",
                      size: int = VECTOR_SIZE) -> DataFrame:
    """Per row, the mean of its filtered words' vectors.

    Words missing from ``vectors`` add zeros but still count in the divisor, and
    a row without words gets zeros, as the word-vector model does.  Each component
    is summed on its own, so a task holds one running sum per row instead of the
    vectors of all its words.
    """
    joined = _words(filtered, key).join(vectors, "word", "left")
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"_{i}") for i in range(size)]
    summed = joined.groupBy(key).agg(F.first("_n").alias("_n"), *sums)
    means = [F.when(F.col("_n") > 0, F.coalesce(f"_{i}", F.lit(0.0)) / F.col("_n")).otherwise(0.0) for i in range(size)]
    return summed.select(key, F.array(*means).alias("vector"))


def margin_from_weights(filtered: DataFrame, weights: DataFrame, intercept: float,
                        key: str = "comment_key") -> DataFrame:
    """Linear score of mean-pooled words: intercept + sum of word weights / words.

    Mean pooling followed by a linear model reduces to this, with
    weight(word) = coefficients · vector(word); unknown words weigh 0.
    """
    joined = _words(filtered, key).join(weights, "word", "left")
    agg = joined.groupBy(key).agg(F.first("_n").alias("_n"), F.sum(F.coalesce("weight", F.lit(0.0))).alias("_w"))
    margin = F.lit(intercept) + F.when(F.col("_n") > 0, F.col("_w") / F.col("_n")).otherwise(F.lit(0.0))
    return agg.select(key, margin.alias("margin"))


def prediction_from_margin(margin: Column) -> Column:
    """1.0 when the margin is positive (probability above 0.5), else 0.0."""
    return F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0))
