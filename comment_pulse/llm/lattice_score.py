"""Score texts by the probability of all ways to build them from subwords.

A text is lower-cased (A-Z), cut at white space and followed by an end token.  New
words are spelt: a word's probability is the sum over every segmentation into pieces
of an existing byte-level vocabulary, found by a forward recursion in log space.  The
first piece of a word starts with a space, as in the vocabulary, and each piece has
its own chance to be the word's last, so that the chances of all words add up to one
at most.  The vocabulary's ranks give the first weights, which rounds of
expectation-maximisation over all distinct training words then fit to the corpus.

Documents may come in kinds, such as languages, each with its own pieces and word
rates.  Words that a text has used before become likelier in it, by one of several
rates.  A text's score is its mean probability over all kinds and rates, whatever its
own kind is; all texts together have a probability of one at most.

Each distinct word is scored once.  The most used words are looked up where a document
is read; only the others are joined.  Null texts count as empty and hold the end token
alone.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.llm.blocks import runs
from comment_pulse.llm.byte_bpe import RANKS_FILE, load_ranks
from comment_pulse.llm.storage import pass_few_texts, stored
from comment_pulse.sources.tables import read_table

FREQUENT_WORDS = 100_000         # words that every task holds in memory, fewer where there are over 20 kinds
EM_ROUNDS = 2
GENERAL_RATE = 0.15              # share of a kind's unused chance that goes to words of other kinds
RECALL = (300.0, 3000.0, 30000.0)  # how many words a text needs until its own rates weigh as much as its kind's
_COUNTER_SIZE = 300_000          # words counted in a task before they are passed on


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, cut at ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def usable_pieces(ranks: dict[bytes, int]) -> list[bytes]:
    """The pieces that can occur in a lower-case word with a space before it."""
    whole = lambda part: part.split() == [part]
    return [piece for piece in ranks if piece == b" " or piece == piece.lower() and whole(piece.removeprefix(b" "))]


class Weights(NamedTuple):
    """Log probability of each piece where the word goes on after it, and where it ends."""

    inside: np.ndarray
    last: np.ndarray

    @classmethod
    def fitted(cls, pieces: list[bytes], uses: np.ndarray, ends: np.ndarray) -> Weights:
        """From how often each piece is used, and is a word's last; both are above 0."""
        first = np.array([piece[:1] == b" " for piece in pieces])
        share = np.log(uses) - np.log(np.where(first, uses[first].sum(), uses[~first].sum()))
        stop = np.clip(ends / uses, 1e-9, 1 - 1e-9)
        return cls(share + np.log1p(-stop), share + np.log(stop))


class Lattice:
    """Segmentations of many words at once into weighted pieces."""

    def __init__(self, pieces: list[bytes]) -> None:
        self._count = len(pieces)
        # Prefixes of pieces, numbered so that those that go on come first: only they have a row of next bytes.
        known = {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        longer = {prefix[:-1] for prefix in known if prefix}
        number = {prefix: k for k, prefix in enumerate(chain(sorted(longer | {b""}), known - longer - {b""}))}
        self._next = np.full((len(longer | {b""}), 256), -1, np.int32)
        for prefix, k in number.items():
            if prefix:
                self._next[number[prefix[:-1]], prefix[-1]] = k
        self._piece = np.full(len(number), -1, np.int32)
        self._piece[[number[piece] for piece in pieces]] = np.arange(len(pieces))
        self._root = number[b""]

    def _steps(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, ...]]]:
        """The positions where words start and end in their joined text and, by distance
        from the word's start, the pieces that start there: their starts, ends, numbers,
        and whether the word ends with them."""
        text = np.frombuffer(b"".join(b" " + word + b"\n" for word in words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        word_starts = np.cumsum(sizes + 1) - sizes - 1
        at, prefix, size, found = np.arange(len(text)), np.full(len(text), self._root), 0, []
        while len(at):  # no piece holds a line end, so none goes on after its word
            prefix, size = self._next[prefix, text[at + size]], size + 1
            piece = self._piece[prefix]
            whole = (prefix >= 0) & (piece >= 0)
            found.append((at[whole], at[whole] + size, piece[whole]))
            longer = (prefix >= 0) & (prefix < len(self._next))
            at, prefix = at[longer], prefix[longer]
        start, end, piece = map(np.concatenate, zip(*found, strict=True)) if found else np.zeros((3, 0), np.int64)
        distance = start - np.repeat(word_starts, sizes + 1)[start]
        order = np.argsort(distance.astype(np.min_scalar_type(distance.max(initial=0))), kind="stable")
        cuts = np.flatnonzero(np.diff(distance[order])) + 1
        columns = (start, end, piece, text[end] == ord("\n")) if len(end) else ()
        steps = list(zip(*(np.split(column[order], cuts) for column in columns), strict=True))
        return word_starts, word_starts + sizes, steps

    @staticmethod
    def _forward(starts: np.ndarray, ends: np.ndarray, steps: list[tuple[np.ndarray, ...]], weights: Weights) -> np.ndarray:
        """Log probability of reaching each position of the joined words."""
        reach = np.full(ends[-1] + 1 if len(ends) else 1, -np.inf)
        reach[starts] = 0.0
        for start, end, piece, last in steps:  # pieces of one step have different ends
            weight = np.where(last, weights.last[piece], weights.inside[piece])
            reach[end] = np.logaddexp(reach[end], reach[start] + weight)
        return reach

    def log_probabilities(self, words: list[bytes], kinds: list[Weights]) -> np.ndarray:
        """Natural logarithm of each word's summed probability of all segmentations
        (rows), with the weights of each kind (columns)."""
        starts, ends, steps = self._steps(words)
        return np.stack([self._forward(starts, ends, steps, weights)[ends] for weights in kinds], axis=1)

    def expected(self, words: list[bytes], weights: Weights) -> np.ndarray:
        """How often each piece is expected in the words (first row), and at their ends."""
        starts, ends, steps = self._steps(words)
        reach = self._forward(starts, ends, steps, weights)
        left = np.zeros(len(reach))  # share of segmentations that pass a position
        left[ends] = 1.0
        counts = np.zeros((2, self._count))
        for start, end, piece, last in reversed(steps):
            share = left[end] * np.exp(reach[start] + np.where(last, weights.last[piece], weights.inside[piece]) - reach[end])
            np.add.at(left, start, share)
            np.add.at(counts[0], piece, share)
            np.add.at(counts[1], piece[last], share[last])
        return counts


def count_words(docs: DataFrame, part: Column, parts: int) -> DataFrame:
    """Every distinct word of the documents, how often it is used in all, and, as
    `by_part`, in those of each part; `part` is a document's part as a number."""
    def rows(counts: list[Counter]) -> Iterator[pa.RecordBatch]:
        for k, words in enumerate(counts):
            yield pa.record_batch([pa.array(words.keys(), pa.binary()), pa.array([k] * len(words), pa.int32()),
                                   pa.array(words.values(), pa.int64())], ["word", "part", "count"])
            words.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list[Counter] = [Counter() for _ in range(parts)]
        for batch in batches:
            for text, k in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[k].update((text or b"").lower().split())
            if sum(map(len, counts)) > _COUNTER_SIZE:
                yield from rows(counts)
        yield from rows(counts)

    return (pass_few_texts(docs).select("text", part.alias("part"))
            .mapInArrow(count, "word binary, part int, count long").groupBy("word")
            .agg(F.sum("count").alias("uses"), F.array(*(F.sum(F.when(F.col("part") == k, F.col("count")).otherwise(0))
                                                         for k in range(parts))).cast("array<long>").alias("by_part")))


def fit_pieces(words: DataFrame, ranks: dict[bytes, int], kinds: int, rounds: int = EM_ROUNDS) -> list[Weights]:
    """Each kind's weights of the usable pieces, fitted to the kind's distinct words."""
    pieces = usable_pieces(ranks)
    uses = np.array([1 / (ranks[piece] + 10) for piece in pieces])  # falls with the rank, as word frequencies do
    weights = [Weights.fitted(pieces, uses, 0.4 * uses)] * kinds
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast((pieces, weights))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pieces, weights = shared.value
            lattice, counts = Lattice(pieces), np.zeros((kinds, 2, len(pieces)))
            for batch in batches:
                by_part = np.array(batch["by_part"].tolist()).reshape(len(batch), -1)
                for k in range(kinds):
                    counts[k] += lattice.expected(batch["word"][by_part[:, k] > 0].tolist(), weights[k])
            kind, piece = np.nonzero(counts[:, 0])
            yield pd.DataFrame({"kind": kind, "piece": piece, "uses": counts[kind, 0, piece], "ends": counts[kind, 1, piece]})

        found = (words.select("word", "by_part").mapInPandas(expect, "kind int, piece int, uses double, ends double")
                 .groupBy("kind", "piece").agg(F.sum("uses"), F.sum("ends")).collect())  # at most the vocabulary for each kind
        counts = np.zeros((kinds, 2, len(pieces)))
        for kind, piece, *values in found:
            counts[kind, :, piece] = values
        general = counts.sum(axis=0) + np.array([[0.1], [0.04]])
        general *= len(pieces) / 10 / general[0].sum()  # what a kind borrows from all others
        weights = [Weights.fitted(pieces, *(own + general)) for own in counts]
    return weights


class _Rates:
    """Word rates of each kind, with the chance that seen words leave to new ones."""

    def __init__(self, words: list[int], distinct: list[int], once: list[int], twice: list[int]) -> None:
        self.total, once, twice = (np.array(x, float) for x in (words, once, twice))
        self.discount = (once + 0.5) / (once + 2 * twice + 1)
        self.new = np.where(self.total > 0, self.discount * distinct / np.maximum(self.total, 1), 1.0)

    def log10(self, counts: np.ndarray, spelt: np.ndarray) -> np.ndarray:
        """Log10 probability of words (rows) in each kind (columns)."""
        with np.errstate(divide="ignore"):
            known = (np.maximum(counts - self.discount, 0) / np.maximum(self.total, 1)
                     + GENERAL_RATE * self.new * (counts.sum(axis=1) / max(self.total.sum(), 1))[:, None])
            return np.logaddexp(np.log(known), np.log((1 - GENERAL_RATE) * self.new) + spelt) / math.log(10)


def _most_used(words: DataFrame, limit: int) -> list:
    """The most used words, at most `limit`: as many whole levels of use as fit."""
    level = F.floor(8 * F.log2("uses"))
    sizes = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # at most 8 * 63 levels
    fitting = [row["level"] for row, total in zip(sizes, np.cumsum([row["count"] for row in sizes]), strict=True) if total <= limit]
    return words.where(level >= fitting[-1]).collect() if fitting else []


def score_texts(docs: DataFrame, training: Column, ranks_path: str, kind: Column | None = None,
                frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """One row for each row of `docs` (doc_id, text), with log10 probabilities.

    `training` marks the documents to learn from, and `kind` may tell apart those that
    use words at different rates; it is not looked at when a text is scored, and work
    grows with the number of kinds.  n_tokens counts the words and the end, n_known
    those that occur in training, train_tokens all of training's.  base_score is that
    of single words with add-one smoothing, score the lattice's.  Without training
    documents only the pieces are known.
    """
    ranks, spark = load_ranks(ranks_path), docs.sparkSession
    kind = F.lit("") if kind is None else F.coalesce(kind.cast("string"), F.lit(""))
    sizes = {r["kind"]: r["count"] for r in docs.where(training).groupBy(kind.alias("kind")).count().orderBy("kind").collect()}
    ends, kinds = sum(sizes.values()), max(len(sizes), 1)
    part = F.when(training, F.coalesce(*(F.when(kind == name, k) for k, name in enumerate(sizes)), F.lit(kinds))).otherwise(kinds)
    counts = stored(count_words(docs, part, kinds + 1), "word-counts")
    trained = F.aggregate(F.slice("by_part", 1, kinds), F.lit(0).cast("long"), lambda total, n: total + n)
    seen = counts.where(trained > 0)
    of_kind = [F.col("by_part")[k] for k in range(kinds)]
    distinct, *stats = seen.agg(F.count("*"), *(F.coalesce(F.sum(n), F.lit(0)) for n in of_kind), *(F.count_if(n > 0) for n in of_kind),
                                *(F.count_if(n == 1) for n in of_kind), *(F.count_if(n == 2) for n in of_kind)).first()
    rates = _Rates(*(stats[k: k + kinds] for k in range(0, 4 * kinds, kinds)))
    tokens, distinct = sum(stats[:kinds]) + ends, distinct + (ends > 0)
    model = spark.sparkContext.broadcast((usable_pieces(ranks), fit_pieces(seen, ranks, kinds)))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, weights = model.value
        lattice = Lattice(pieces)
        for batch in batches:
            if len(batch):
                by_kind = np.array(batch["by_part"].tolist())[:, :kinds]
                chances = rates.log10(by_kind, lattice.log_probabilities(batch["word"].tolist(), weights))
                yield pd.DataFrame({"word": batch["word"], "uses": batch["uses"], "count": by_kind.sum(axis=1), "rates": list(chances)})

    rated = stored(counts.mapInPandas(rate, "word binary, uses long, count long, rates array<double>"), "word-rates")
    top = _most_used(rated, min(frequent_words, 20 * FREQUENT_WORDS // kinds))
    frequent = spark.sparkContext.broadcast((
        [bytes(r["word"]) for r in top], np.array([r["count"] for r in top], np.int64),
        np.array([r["rates"] for r in top]).reshape(-1, kinds)))
    divisor = tokens + distinct + 1
    end = (ends + 1) / (tokens + 2)  # chance that a text ends before its next word

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, count, log_rates = frequent.value
        place = {word: k for k, word in enumerate(words)}
        for batch in batches:
            texts, n = [words_of(text) for text in batch["text"]], len(batch)
            sizes = np.fromiter(map(len, texts), np.int64, n)
            at = np.fromiter(map(place.get, chain.from_iterable(texts), repeat(-1)), np.int64, sizes.sum())
            text = np.repeat(np.arange(n), sizes)
            others = [Counter() for _ in texts]
            for k, word in zip(text[at < 0], (word for word, a in zip(chain.from_iterable(texts), at) if a < 0), strict=True):
                others[k][word] += 1
            pairs, times = np.unique((text * len(words) + at)[at >= 0], return_counts=True)
            text, at = np.divmod(pairs, max(len(words), 1))
            total = lambda values, of=text: np.bincount(of, values, n)
            again = np.repeat(np.arange(len(pairs)), times - 1)
            earlier = runs(np.ones(len(pairs), np.int64), times - 1)  # uses before each repeated one
            steps, scores = np.arange(sizes.max(initial=0)), []
            for recall in RECALL:
                spent = np.append(0, np.cumsum(np.log10(recall + steps)))[sizes]
                for k in range(kinds):
                    chance = log_rates[at, k]
                    repeated = np.log10(recall * 10 ** chance[again] + earlier)
                    scores.append(total(chance + math.log10(recall)) + total(repeated, text[again]) - spent)
            yield pd.DataFrame({
                "row": batch["row"], "doc_id": batch["doc_id"], "training": batch["training"], "n_tokens": sizes + 1,
                "n_known": total(times * (count[at] > 0)).astype(int) + (ends > 0),
                "base_score": total(times * np.log10((count[at] + 1) / divisor)) + math.log10((ends + 1) / divisor),
                "scores": list(np.stack(scores, axis=1)), "others": [list(c) for c in others], "times": [list(c.values()) for c in others]})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text",
                       training.alias("training"))
    begun = stored(rows.mapInPandas(add_up, "row long, doc_id long, training boolean, n_tokens long, n_known long, base_score double, "
                                            "scores array<double>, others array<binary>, times array<long>"), "text-scores")
    times = F.col("times")

    def other_uses(recall: float, k: int) -> Column:
        """What a word adds to a text's score: its first use, then the repeated ones."""
        chance = F.col("rates")[k]
        repeated = F.aggregate(F.sequence(F.lit(1).cast("long"), times - 1), F.lit(0.0), lambda total, earlier: total + F.log10(
            recall * F.pow(F.lit(10.0), chance) + earlier))
        return chance + math.log10(recall) + F.when(times > 1, repeated).otherwise(0.0)

    modes = [(recall, k) for recall in RECALL for k in range(kinds)]
    rest = (begun.select("row", F.explode(F.arrays_zip("others", "times")).alias("other"))
            .select("row", F.col("other.others").alias("word"), F.col("other.times").alias("times")).join(rated, "word").groupBy("row")
            .agg(F.sum(F.when(F.col("count") > 0, times)).alias("more_known"),
                 F.sum(times * F.log10((F.col("count") + 1) / F.lit(float(divisor)))).alias("more_base"),
                 *(F.sum(other_uses(*mode)).alias(f"more_{k}") for k, mode in enumerate(modes))))
    more = lambda name: F.coalesce(name, F.lit(0))
    totals = begun.join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + more("more_known")).alias("n_known"),
        (F.col("base_score") + more("more_base")).alias("base_score"),
        F.array(*(F.col("scores")[k] + more(f"more_{k}") for k in range(len(modes)))).alias("scores"))
    best = F.array_max("scores")
    mean = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.pow(F.lit(10.0), s - best)) / len(modes)
    length = (F.col("n_tokens") - 1) * math.log10(1 - end) + math.log10(end)
    return totals.select("doc_id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", (best + F.log10(mean) + length).alias("score"))


def run_lattice_score(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Log10 probability of every document, learnt from the documents outside one fold."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    scores = score_texts(docs, ~held_out, path, F.col("lang"))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
