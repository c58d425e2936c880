"""Find documents that hold passages of a benchmark, also edited ones.

Word 4-grams of the benchmark items are seeds.  One pass over the documents cuts
out the passages around possible seeds, with a filter of fixed size.  Passages
are joined to the items on their seeds, and each pair that shares one, however
common, is scored by a Smith-Waterman alignment of its words with the item's.

Words are compared in lower case without punctuation.  Items of fewer than four
words have no seed and are never found; null texts match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from comment_pulse.llm.storage import pass_few_texts, stored
from comment_pulse.llm.wordhash import hash_words, shingles, text_slices
from comment_pulse.sources.tables import read_table

SEED_WORDS = 4
MIN_SHARE = 0.5       # alignment score, as a share of the item's words
MIN_MATCH = 8         # and in words, or the whole item where it is shorter
GAP = MISMATCH = 0.5  # costs against 1 for each equal word

_FILTER_BITS = 24
_PASSAGE_SCHEMA = "doc_id long, start int, words binary, hits array<struct<seed: long, at: int>>"


def _item_seeds(items: DataFrame) -> DataFrame:
    """The seeds and packed word hashes of each item (item, text)."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, texts in text_slices(batch.column(1)):
                words = hash_words(texts)
                hashes, at = shingles(words, SEED_WORDS)
                rows = np.arange(len(texts))
                own, ends = words.row[at], np.searchsorted(words.row, np.append(rows, len(rows)))
                packed = (words.hash >> np.uint64(33)).astype("<i4")
                yield pa.record_batch([
                    pa.array(keys[first: first + len(texts)]),
                    pa.array([packed[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.append(rows, len(rows))).astype(np.int32)),
                                             pa.array(hashes.view(np.int64))),
                ], names=["item", "item_words", "seeds"])

    return items.select("item", "text").mapInArrow(seeds, "item long, item_words binary, seeds array<long>")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of 2 MB that holds the low bits of every seed, whatever their number."""
    bits = (seeds.select(F.col("seed").bitwiseAND((1 << _FILTER_BITS) - 1).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("slot"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")))
    bitmap = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    for slot, value in bits.toLocalIterator():
        bitmap[slot] = value
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def _passages(docs: DataFrame, seeds: DataFrame, reach: int) -> DataFrame:
    """The stretches of documents within `reach` words of a possible seed."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(_seed_filter(seeds)))
    mask = np.uint64((1 << _FILTER_BITS) - 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in text_slices(batch.column(1)):
                words = hash_words(texts)
                hashes, at = shingles(words, SEED_WORDS)
                hit = np.flatnonzero(known[hashes & mask])
                if not len(hit):
                    continue
                at, row = at[hit], words.row[at[hit]]
                low = np.maximum(at - reach, np.searchsorted(words.row, row))
                high = np.minimum(at + SEED_WORDS + reach, np.searchsorted(words.row, row, "right"))
                cuts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (low > np.append(-1, high[:-1])))
                ends = np.append(cuts[1:], len(at))
                packed = (words.hash >> np.uint64(33)).astype("<i4")
                begins = np.searchsorted(words.row, row[cuts])
                places = at - np.repeat(low[cuts], ends - cuts)
                yield pa.record_batch([
                    pa.array(ids[first + row[cuts]]), pa.array((low[cuts] - begins).astype(np.int32)),
                    pa.array([packed[a:b].tobytes() for a, b in zip(low[cuts], high[ends - 1])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(cuts, len(at)).astype(np.int32)), pa.StructArray.from_arrays(
                        [pa.array(hashes[hit].view(np.int64)), pa.array(places.astype(np.int32))], ["seed", "at"])),
                ], names=["doc_id", "start", "words", "hits"])

    return (pass_few_texts(docs).select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
            .mapInArrow(cut, _PASSAGE_SCHEMA))


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its passage: 1 for an equal word, less
    the costs of differing, missing and added words.  All pairs advance together,
    one item word at a time."""
    width = max(map(len, passages))
    text = np.full((len(passages), width), -1, np.int64)
    for k, passage in enumerate(passages):
        text[k, : len(passage)] = passage
    words = np.full((len(items), max(map(len, items))), -2, np.int64)
    for k, item in enumerate(items):
        words[k, : len(item)] = item
    slope = GAP * np.arange(width)
    row, best = np.zeros((len(items), width)), np.zeros(len(items))
    for k in range(words.shape[1]):
        diagonal = np.zeros_like(row)
        diagonal[:, 1:] = row[:, :-1]
        diagonal += np.where(text == words[:, k: k + 1], 1.0, -MISMATCH)
        np.maximum(diagonal, row - GAP, out=diagonal)
        np.maximum(diagonal, 0.0, out=diagonal)
        row = np.maximum.accumulate(diagonal + slope, axis=1) - slope  # gaps along the passage
        np.maximum(best, row.max(axis=1), out=best)
    return best


@F.pandas_udf(DoubleType())
def _alignment(items: pd.Series, passages: pd.Series) -> pd.Series:
    found = np.zeros(len(items))
    unpacked = [[np.frombuffer(x, "<i4") for x in column] for column in (items, passages)]
    order = np.argsort([len(x) for x in unpacked[1]], kind="stable")
    for at in range(0, len(order), 64):
        some = order[at: at + 64]
        found[some] = alignment_scores(*([column[k] for k in some] for column in unpacked))
    return pd.Series(found)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents (doc_id, text) with the benchmark items (item_id, text) they hold.

    One row per document and item: doc_id, item_id, and score, the alignment score
    as a share of the item's words.
    """
    texts = benchmark.select("item_id", "text").where("text is not null").distinct()
    texts = texts.withColumn("item", F.xxhash64("item_id", "text"))
    items = stored(_item_seeds(texts).join(texts.select("item", "item_id"), "item"), "benchmark-items")
    seeds = items.select("item", F.explode(F.array_distinct("seeds")).alias("seed"))
    longest = items.agg(F.max(F.octet_length("item_words") / 4)).first()[0] or 0
    passages = stored(_passages(docs, seeds, int(longest)), "benchmark-passages")
    hits = passages.select("doc_id", "start", F.explode("hits").alias("hit")).select("doc_id", "start", "hit.*")

    near = (hits.join(seeds, "seed").groupBy("doc_id", "start", "item")
            .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    size = (F.octet_length("item_words") / 4).cast("int")
    pairs = (near.join(items.select("item", "item_id", "item_words"), "item")
             .join(passages.select("doc_id", "start", "words"), ["doc_id", "start"])
             .withColumn("size", size)
             .withColumn("near", F.expr("substring(words, 1 + 4 * greatest(0, first - size), 4 * (last - first + 2 * size + 4))")))
    aligned = pairs.select("doc_id", "item_id", "size", _alignment("item_words", "near").alias("words"))
    return (aligned.where((F.col("words") >= min_share * F.col("size")) & (F.col("words") >= F.least("size", F.lit(MIN_MATCH))))
            .groupBy("doc_id", "item_id").agg(F.max(F.col("words") / F.col("size")).alias("score")))


def drop_benchmark_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark item."""
    found = benchmark_matches(docs, benchmark).select(F.col("doc_id").alias("_found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found_id"], "left_anti")


def run_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items of `benchmark` that each document holds, whole or edited."""
    return benchmark_matches(read_table(spark, data_dir, "documents", "doc_id", "text"),
                             read_table(spark, data_dir, "benchmark", "item_id", "text"))
