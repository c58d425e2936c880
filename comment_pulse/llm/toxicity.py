"""Score texts for toxicity with a weighted lexicon learnt from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs used as letters become plain letters.  A lexicon entry is the
beginning of a word, with the log odds of toxic over clean documents as its
weight.  An Aho-Corasick automaton finds all entries in one pass over the whole
text.  Entries inside an exception phrase don't count.  The summed weight is
divided by a slowly growing function of the text's length and turned into a
probability by a logistic curve fitted on labelled documents.

Null and empty texts match nothing and get the score of a text without matches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.llm.storage import pass_few_texts
from comment_pulse.sources.tables import read_table

# Characters that stand in for Latin letters: Cyrillic, Greek, digits and signs.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһӏκοανρτυ013457@$", "aeopcyxijsdhlkoavptuoieastas")
# Harmless phrases that hold words used as insults.
EXCEPTIONS = ("trash can", "trash bin", "trash day", "class clown", "clown fish", "circus clown", "idiot proof")
SAMPLE_ROWS = 20_000      # labelled documents used for training, at most
MIN_SUPPORT = 0.01        # share of toxic documents that an entry must reach
MIN_ODDS = 8.0            # how much likelier an entry must be in toxic documents
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W_]+")


class ToxicityModel(NamedTuple):
    lexicon: dict[str, float]          # folded beginning of a word -> weight
    exceptions: tuple[str, ...]        # folded phrases
    intercept: float
    slope: float


def fold(text: str | None) -> str:
    """The text in lower case with look-alike characters replaced."""
    return (text or "").lower().translate(LOOKALIKES)


def automaton(model: ToxicityModel) -> ahocorasick.Automaton:
    """The matcher for a model's entries and exception phrases."""
    found = ahocorasick.Automaton()
    for phrase in model.exceptions:
        found.add_word(phrase, (len(phrase), None))
    for entry, weight in model.lexicon.items():
        found.add_word(entry, (len(entry), weight))
    if len(found):
        found.make_automaton()
    return found


def lexicon_weight(matcher: ahocorasick.Automaton, text: str | None) -> float:
    """Length-normalised weight of the entries in a text."""
    if not len(matcher) or not text:
        return 0.0
    folded = fold(text)
    terms, shields = [], []
    for end, (size, weight) in matcher.iter(folded):
        start = end - size + 1
        if start and folded[start - 1].isalnum():
            continue
        if weight is None:
            shields.append((start, end))
        else:
            terms.append((start, weight))
    total = sum(w for at, w in terms if not any(a <= at <= b for a, b in shields))
    return total / math.log2(2 + len(folded) / 500)


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that hold a word, counted within the partition."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[toxic].update(set(_WORD.findall(fold(text))))
    words = list(counts[0].keys() | counts[1].keys())
    if words:  # without rows, the columns would have no usable type
        yield pd.DataFrame({"word": words, "toxic": [counts[1][w] for w in words],
                            "clean": [counts[0][w] for w in words]})


def learn_lexicon(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_odds: float = MIN_ODDS) -> dict[str, float]:
    """Beginnings of words that mark toxic documents, with their log odds.

    `labelled` has text and toxic (0 or 1).  Of entries where one begins with the
    other, the one that separates the labels best stays; on a tie the longer one.
    """
    words = (labelled.mapInPandas(_word_counts, "word string, toxic long, clean long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    documents = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(documents) < 2:
        return {}
    ratio = documents[0] / documents[1]
    lengths = F.sequence(F.lit(3), F.greatest(F.lit(3), F.least(F.lit(12), F.length("word"))))
    entries = (words.where("length(word) >= 3")
               .select(F.explode(F.transform(lengths, lambda n: F.substring("word", 1, n))).alias("entry"), "toxic", "clean")
               .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .withColumn("odds", (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ratio)
               .where((F.col("toxic") >= max(3.0, min_support * documents[1])) & (F.col("odds") >= min_odds)))
    lexicon: dict[str, float] = {}
    ranked = sorted(entries.collect(), key=lambda r: (-r["toxic"] * math.log(r["odds"]), -len(r["entry"]), r["entry"]))
    for r in ranked:  # at most 1 / min_support entries of any one document's words pass the support
        if not any(r["entry"].startswith(e) or e.startswith(r["entry"]) for e in lexicon):
            lexicon[r["entry"]] = math.log(r["odds"])
    return lexicon


def _fit_curve(groups: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Logistic intercept and slope over (weight, label, count) groups, by Newton steps."""
    x = np.array([[1.0, w] for w, _, _ in groups])
    y, n = (np.array([g[k] for g in groups], float) for k in (1, 2))
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (n * (y - p)) - 0.1 * beta
        beta += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(beta[0]), float(max(beta[1], 0.0))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   exceptions: Sequence[str] = EXCEPTIONS) -> ToxicityModel:
    """Learn from at most `sample_rows` labelled documents, picked by a hash of their id.

    Half of them, by another hash, give the lexicon; the curve is fitted on the
    other half.  Texts that occur more than once count once.
    """
    sample = (labels.where("toxic in (0, 1) and doc_id is not null")
              .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).distinct()
              .orderBy(F.xxhash64("_id"), "_toxic").limit(sample_rows))
    labelled = (pass_few_texts(docs).join(F.broadcast(sample), docs["doc_id"] == F.col("_id"))
                .select("text", F.col("_toxic").alias("toxic"), F.xxhash64("text").alias("key"))
                .dropDuplicates(["key"])).persist()
    lexicon = learn_lexicon(labelled.where("pmod(key, 2) = 0"))
    model = ToxicityModel(lexicon, tuple(fold(e) for e in exceptions), 0.0, 1.0)
    groups = (labelled.where("pmod(key, 2) = 1").select(F.round(weight_column(model), 1).alias("weight"), "toxic")
              .groupBy("weight", "toxic").count().collect())
    labelled.unpersist()
    intercept, slope = _fit_curve([tuple(g) for g in groups]) if groups else (-2.0, 1.0)
    return model._replace(intercept=intercept, slope=slope)


def weight_column(model: ToxicityModel, text: str = "text") -> Column:
    """The length-normalised lexicon weight of the text in a column."""
    matchers: list[ahocorasick.Automaton] = []

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        if not matchers:
            matchers.append(automaton(model))
        return texts.map(lambda t: lexicon_weight(matchers[0], t)).astype(float)

    return weight(text)


def toxicity_column(model: ToxicityModel, text: str = "text") -> Column:
    """The probability that the text in a column is toxic."""
    return 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * weight_column(model, text))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with the column score, which replaces one of that name."""
    return pass_few_texts(docs).withColumn("score", toxicity_column(model))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, with all their columns."""
    return pass_few_texts(docs).where(toxicity_column(train_toxicity(docs, labels)) < threshold)


def held_out(column: str, folds: int) -> Column:
    """Whether a row belongs to the fold that training never sees."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds)) == 2


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score, trained on the documents outside one fold."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out("doc_id", 4))
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out("doc_id", 4).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
