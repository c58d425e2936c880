"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its
own positives, and no closer.

Every vector is turned by one random rotation and kept as a code of one bit per
dimension, the sign, together with its alignment (its mean absolute component: how much
of it lies along the code) and the length of what the code misses.  An anchor, rounded
to a few bits per dimension, meets a code by counting common bits.  By Cauchy-Schwarz the
part that the code misses adds at most the product of the lengths, so the count gives an
interval that surely holds the inner product.  Only vectors whose interval can matter are
scored, in whole numbers, so the result is exact.

Rows with a null label, id or vector, or with null or non-finite components, take no
part.  Ids are expected to be distinct; ties go to the smaller id.  Vectors of another
length than the anchor's aren't compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comment_pulse.llm.storage import stored

POSITIVES = 5
NEGATIVES = 3
LOWEST, HIGHEST = 50, 95        # a negative's score in percent of the positive's
ANCHOR_BLOCK = 4096
VECTOR_BLOCK = 32768
ANCHOR_BITS = 8
FIRST_LOOK = 64                 # vectors scored before the limit for the others is known


def labelled_vectors(table: DataFrame, factor: int = 256) -> DataFrame:
    """vec_id, label and the whole-number vector floor(factor * x) of each usable row."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)).where(usable)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(factor * x.cast("double"))).alias("vector")))


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


class Codes(NamedTuple):
    """One-bit codes of vectors, with what is needed to bound inner products."""

    bits: np.ndarray        # rows of 64-bit words
    alignment: np.ndarray   # mean absolute component after rotation
    missed: np.ndarray      # length of the part beside the code
    size: int               # dimensions

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        turned = vectors @ rotation(vectors.shape[1])
        alignment = np.abs(turned).mean(axis=1)
        missed = np.linalg.norm(turned - alignment[:, None] * np.where(turned >= 0, 1, -1), axis=1)
        return cls(as_words(turned >= 0), alignment, missed, vectors.shape[1])

    def interval(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that each vector can have with `anchor`."""
        turned = anchor @ rotation(self.size)
        low, step = turned.min(), max(np.ptp(turned) / (2 ** ANCHOR_BITS - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        rounding = np.abs(turned - low - step * levels).sum()
        common = sum(np.bitwise_count(self.bits & as_words(levels[None] >> k & 1 == 1)).sum(axis=1, dtype=np.int64) << k
                     for k in range(ANCHOR_BITS))
        on_code = 2 * (low * np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64) + step * common) - (
            low * self.size + step * levels.sum())
        beside = np.sqrt(np.maximum(anchor @ anchor - np.maximum(np.abs(on_code) - rounding, 0) ** 2 / self.size, 0))
        middle, reach = self.alignment * on_code, self.alignment * rounding + self.missed * beside
        slack = 1 + 1e-9 * (np.abs(middle) + reach)  # covers rounding of the sums above
        return middle - reach - slack, middle + reach + slack


def as_words(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Scores:
    """Inner products of one anchor with many vectors, worked out where first needed."""

    def __init__(self, anchor: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        self.anchor, self.vectors, self.ids = anchor, vectors, ids
        self.done, self.score = np.zeros(len(ids), bool), np.zeros(len(ids), np.int64)

    def of(self, rows: np.ndarray) -> np.ndarray:
        new = rows[~self.done[rows]]
        self.score[new] = self.vectors[new] @ self.anchor
        self.done[new] = True
        return self.score[rows]

    def best(self, rows: np.ndarray, greatest: np.ndarray, count: int, lowest: float = -math.inf,
             highest: float = math.inf) -> list[tuple[int, int]]:
        """(id, score) of the `count` best of `rows` with a score from `lowest` to `highest`,
        given the greatest score that each vector can have."""
        inside = lambda some: some[(self.of(some) >= lowest) & (self.score[some] <= highest)]
        limit = lowest
        if len(rows) > FIRST_LOOK:
            seen = self.score[inside(rows[np.argpartition(-greatest[rows], FIRST_LOOK)[:FIRST_LOOK]])]
            if len(seen) >= count:
                limit = max(limit, np.partition(seen, -count)[-count])
        found = inside(rows[greatest[rows] >= limit])
        found = found[np.lexsort((self.ids[found], -self.score[found]))][:count]
        return list(zip(self.ids[found].tolist(), self.score[found].tolist(), strict=True))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _in_blocks(vectors: DataFrame, anchors: DataFrame, search: Callable, schema: str, same_label: bool) -> DataFrame:
    """Let every block of anchors meet every block of vectors of its length, and of its
    label where wanted; `search` gets both as Arrow tables."""
    count = {"v": max(1, math.ceil(vectors.count() / VECTOR_BLOCK)), "q": max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))}

    def blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        # New names for all columns: both tables may come from the same one.
        return df.select(*(F.col(c).alias(c) for c in df.columns), F.size("vector").alias("length"),
                         (F.col("label") if same_label else F.lit(0)).alias("kind"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(count[own])).alias(own),
                         F.explode(F.expr(f"sequence(0L, {count[other] - 1}L)")).alias(other))

    keys = ["length", "kind", "v", "q"]
    return (blocks(vectors, "v", "q").groupBy(*keys).cogroup(blocks(anchors, "q", "v").groupBy(*keys))
            .applyInArrow(search, schema))


def closest_of_label(vectors: DataFrame, anchors: DataFrame, count: int = POSITIVES) -> DataFrame:
    """The `count` best other rows of each anchor's label: anchor_id, positive_id, positive_score."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            x, ids = _matrix(left), left["vec_id"].to_numpy()
            codes = Codes.of(x)
            for anchor, own in zip(_matrix(right), right["vec_id"].to_pylist(), strict=True):
                others = np.flatnonzero(ids != own)
                rows += [(own, *f) for f in Scores(anchor, x, ids).best(others, codes.interval(anchor)[1], count)]
        return _table(rows, ["anchor_id", "positive_id", "positive_score"])

    found = _in_blocks(vectors, anchors, search, "anchor_id long, positive_id long, positive_score long", True)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= count).drop("n")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * len(names))], names=names)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its `positives` best rows of the same label, the
    `negatives` best rows of other labels whose score is `lowest` to `highest` percent of
    the positive's.

    Both tables have vec_id, label and vector, an array of whole numbers whose products
    fit a long.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.
    """
    best = stored(closest_of_label(vectors, anchors, positives), "positives")
    pairs = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    wanted = anchors.join(pairs, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "positives")
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            x, ids, labels = _matrix(left), left["vec_id"].to_numpy(), left["label"].to_numpy()
            codes = Codes.of(x)
            for anchor, row in zip(_matrix(right), right.select(["vec_id", "label", "positives"]).to_pylist(), strict=True):
                least, greatest = codes.interval(anchor)
                scores, strange = Scores(anchor, x, ids), labels != row["label"]
                for positive in row["positives"]:
                    score = positive["positive_score"]
                    low, high = -(-lowest * score // 100), highest * score // 100
                    possible = np.flatnonzero(strange & (greatest >= low) & (least <= high))
                    rows += [(row["vec_id"], positive["positive_id"], score, *f)
                             for f in scores.best(possible, greatest, negatives, low, high)]
        return _table(rows, names)

    found = _in_blocks(vectors, wanted, search, ", ".join(f"{n} long" for n in names), False)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def hard_negatives_of_table(table: DataFrame, every: int = 50) -> DataFrame:
    """Hard negatives in `table` (vec_id, embedding, label) for the rows whose id is a
    multiple of `every`."""
    vectors = labelled_vectors(table)
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % every == 0))
