"""Join documents whose sets of word 5-grams have a Jaccard similarity of 0.5 or more.

One changed word takes five n-grams out of a set, so a copy of 60 words with three
changes has a similarity of about 0.6 to the original, and two such copies have less.
Different texts rarely reach 0.3.

Texts with equal sets form one class and are compared once.  Classes are then
split recursively on sampled tokens: a run samples about one n-gram of each set
with a hash function that all sets share, so similar sets tend to sample the same
ones, and classes that sampled the same n-gram meet in a bucket.  Small buckets
are compared pair by pair and larger ones split again on the next sample.  Runs are
repeated until a pair at the threshold is found with the target recall.

Buckets that are large after the last split are joined to groups where they share
classes.  All pairs of a group that could be similar by their sizes are compared
exactly, block by block.  That takes time with the square of a group's size, but a
block returns only the number of links of each class and one link that connects it.

A sketch of the smallest hashes rejects pairs that are clearly different; all others
are settled by the exact similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from comment_pulse.llm.components import component_of
from comment_pulse.llm.storage import pass_few_texts, stored
from comment_pulse.llm.wordhash import hash_words, mix, run_hashes, shingles, text_slices
from comment_pulse.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.5
TARGET_RECALL = 0.99
DEPTH = 3            # samples on which a bucket may be split
SMALL_BUCKET = 16    # classes in a bucket that are compared pair by pair
SKETCH = 128         # smallest hashes kept for the first comparison
MARGIN = 0.2         # distance below the threshold at which the sketch rejects, over four standard errors
BLOCK_CLASSES = 512  # classes of a large group that are compared at once with as many others
BLOCK_BYTES = 1 << 23
BITS_PER_ID = 16     # of the bit map that finds the rows of some documents
MAP_BITS = 1 << 26

_HASH_BITS = np.uint64(40)
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SET_SCHEMA = "doc_id long, content long, samples array<long>, shingles binary"


def runs_needed(similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """Runs after which a pair at the threshold has met, even at full depth, with this chance."""
    shared = 2 * similarity / (1 + similarity) / similarity  # n-grams that both sets sample, on average
    return math.ceil(math.log(1 - recall) / math.log(1 - (1 - math.exp(-shared)) ** DEPTH))


def _set_rows(ids: np.ndarray, texts: pa.Array, runs: int, similarity: float) -> pa.RecordBatch:
    """The n-gram set of each text that has words, with its samples."""
    words = hash_words(texts)
    hashes, at = shingles(words, SHINGLE_WORDS)
    row = words.row[at]
    starts = np.flatnonzero(np.diff(words.row, prepend=-1))
    ends = np.append(starts[1:], len(words.row))[: len(starts)]
    short = ends - starts < SHINGLE_WORDS  # a text of fewer words is one n-gram
    hashes = np.append(hashes, run_hashes(words.hash, starts[short], ends[short]))
    row = np.append(row, words.row[starts[short]])
    both = np.sort(row.astype(np.uint64) << _HASH_BITS | hashes >> np.uint64(64) - _HASH_BITS)
    both = both[np.diff(both, prepend=~np.uint64(0)) != 0]
    row, token = (both >> _HASH_BITS).astype(np.int64), both & (np.uint64(1) << _HASH_BITS) - np.uint64(1)
    first = np.flatnonzero(np.diff(row, prepend=-1))
    size = np.diff(np.append(first, len(row)))
    content = np.add.reduceat(mix(token), first) if len(first) else np.zeros(0, np.uint64)
    limit = np.repeat(np.minimum(2.0 ** 64 / (similarity * size), 2.0 ** 64 - 2048).astype(np.uint64), size)
    picked = [np.flatnonzero(token * _FACTORS[slot] <= limit) for slot in range(runs * DEPTH)]
    slots = np.repeat(np.arange(len(picked)), [len(p) for p in picked])
    picked = np.concatenate(picked)
    order = np.argsort(row[picked], kind="stable")
    samples = (token[picked] << np.uint64(8)).astype(np.int64)[order] | slots[order]
    sample_ends = np.searchsorted(row[picked][order], row[first], "right")
    packed = (token >> np.uint64(8)).astype("<u4")
    return pa.record_batch([
        pa.array(ids[row[first]]), pa.array((content ^ mix(size.astype(np.uint64))).view(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.append(0, sample_ends).astype(np.int32)), pa.array(samples)),
        pa.array([packed[a: a + n].tobytes() for a, n in zip(first, size)], pa.binary()),
    ], names=["doc_id", "content", "samples", "shingles"])


def shingle_sets(docs: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """The n-gram set of each document (doc_id, text) that has an id and a word."""
    runs = runs_needed(similarity, recall)
    if runs * DEPTH > len(_FACTORS):
        raise ValueError(f"a recall of {recall} at {similarity} takes {runs} runs; at most {len(_FACTORS) // DEPTH} are possible")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in text_slices(batch.column(1)):
                yield _set_rows(ids[first: first + len(texts)], texts, runs, similarity)

    return (pass_few_texts(docs).select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
            .mapInArrow(sets, _SET_SCHEMA))


def likely_rows(table: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of `table` whose doc_id is in `ids`, and a few others.

    Every task checks its rows against a bit map of hashed ids, so that a join with
    `ids` afterwards shuffles little of a wide table.  The map has a bounded size; with
    very many ids more of the other rows pass.
    """
    count = ids.agg(F.approx_count_distinct("doc_id")).first()[0]
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(min(MAP_BITS, 64 + BITS_PER_ID * count)))
    word, place = F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(63).cast("int").alias("place")
    marks = ids.select(word, place).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("marks"))
    return (table.select("*", word, place).join(F.broadcast(marks), "word")
            .where(F.getbit("marks", F.col("place")) == 1).select(table.columns))


def candidate_pairs(sets: DataFrame, first_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs a < b of classes that met in a small bucket, and the groups (doc_id,
    component) of classes that met in large ones.  No pair lies within a group.
    The sets (doc_id, samples) whose doc_id is in `first_ids` stand for the classes."""
    slot = lambda sample: sample.bitwiseAND(255).cast("short")
    samples_at = lambda level: sets.select("doc_id", F.filter("samples", lambda s: slot(s) % DEPTH == level).alias("samples"))
    nodes = samples_at(0).join(first_ids, "doc_id", "left_semi").select("doc_id", F.explode("samples").alias("bucket"))
    nodes = nodes.withColumn("slot", slot(F.col("bucket")))
    pairs = None
    for level in range(DEPTH):
        nodes = stored(nodes, "bucket-members")
        buckets = nodes.groupBy("bucket").agg(F.count("*").alias("members"), F.min("doc_id").alias("first_id")).where("members > 1")
        full = stored(nodes.join(buckets, "bucket"), "shared-buckets")
        small, large = full.where(F.col("members") <= SMALL_BUCKET), full.where(F.col("members") > SMALL_BUCKET)
        found = (small.select("bucket", F.col("doc_id").alias("a"))
                 .join(small.select("bucket", F.col("doc_id").alias("b")), "bucket").where("a < b").select("a", "b"))
        pairs = found if pairs is None else pairs.union(found)
        if level + 1 < DEPTH:
            following = F.filter("samples", lambda s: slot(s) == F.col("slot") + 1)
            nodes = (large.select("doc_id", "bucket", "slot").join(likely_rows(samples_at(level + 1), large), "doc_id")
                     .select("doc_id", "bucket", F.explode(following).alias("sample"))
                     .select("doc_id", F.xxhash64("bucket", "sample").alias("bucket"), slot(F.col("sample")).alias("slot")))
    groups = component_of(large.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))).withColumnRenamed("node", "doc_id")
    group_of = lambda side: groups.select(F.col("doc_id").alias(side), F.col("component").alias(f"group_{side}"))
    apart = (pairs.distinct().join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
             .where(F.coalesce(F.col("group_a") != F.col("group_b"), F.lit(True))))
    return stored(apart.select("a", "b"), "candidate-pairs"), groups


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common n-grams of each set on the left with each on the right."""
    sets = left + right
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    on_left = row < len(left)
    common = (np.bincount(token[on_left], minlength=token.max() + 1) > 0) & (np.bincount(token[~on_left], minlength=token.max() + 1) > 0)
    row, token = row[common[token]], (np.cumsum(common) - 1)[token[common[token]]]
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    counts, width = np.zeros((len(left), len(right)), np.float32), 2048
    for first in range(0, int(common.sum()), width):
        some = slice(*np.searchsorted(token, [first, first + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[row[some], token[some] - first] = 1
        counts += held[: len(left)] @ held[len(left):].T
    return counts


def connected(adjacent: np.ndarray) -> np.ndarray:
    """The first node that each node of an adjacency matrix is connected to."""
    root = np.full(len(adjacent), -1)
    for node in range(len(adjacent)):
        reached = np.array([node]) if root[node] < 0 else np.zeros(0, int)
        while len(reached):
            root[reached] = node
            reached = np.flatnonzero(adjacent[reached].any(axis=0) & (root < 0))
    return root


def group_links(groups: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links in large groups (doc_id, component): class a is connected to b, and
    similar to n_links classes of the two blocks that were compared."""
    # Sets whose sizes lie more than one band apart can't be similar enough.
    band = F.floor(F.log(F.octet_length("shingles") / 4) / (1e-6 - math.log(similarity)))
    members = stored(classes.select("doc_id", "shingles", band.alias("band")).join(groups, "doc_id"), "group-members")
    parts = members.groupBy("component", "band").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_CLASSES, F.sum(F.octet_length("shingles")) / BLOCK_BYTES)).alias("parts"))
    number = lambda part: F.shiftleft(F.col("band"), 32) + part
    blocks = parts.select("component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "band")
    blocks = blocks.select("component", number(F.col("part")).alias("block"))
    both = (blocks.join(blocks.withColumnRenamed("block", "other"), "component")
            .where((F.col("block") <= F.col("other")) & (F.shiftright("other", 32) - F.shiftright("block", 32) <= 1)))
    placed = (members.join(parts, ["component", "band"])
              .select("component", "doc_id", "shingles", number(F.pmod(F.xxhash64("doc_id"), "parts")).alias("own")))

    def compare(key: tuple[int, int, int], rows: pd.DataFrame) -> pd.DataFrame:
        _, block, other = key
        sides = [rows[rows["own"] == b] for b in (block, other)]
        left, right = ([np.frombuffer(x, "<u4") for x in side["shingles"]] for side in sides)
        if not left or not right:
            return pd.DataFrame({"a": [], "b": [], "n_links": []}, dtype="int64")
        shared = shared_counts(left, right).astype(float)
        similar = shared / (np.array([[len(x)] for x in left]) + np.array([len(x) for x in right]) - shared) >= similarity
        if block == other:
            ids, adjacent = sides[0]["doc_id"].to_numpy(), similar & ~np.eye(len(left), dtype=bool)
        else:
            ids = np.concatenate([side["doc_id"] for side in sides])
            adjacent = np.zeros((len(ids), len(ids)), bool)
            adjacent[: len(left), len(left):], adjacent[len(left):, : len(left)] = similar, similar.T
        links = pd.DataFrame({"a": ids, "b": ids[connected(adjacent)], "n_links": adjacent.sum(axis=1)})
        return links[links["n_links"] > 0]

    return (both.withColumn("own", F.explode(F.array_distinct(F.array("block", "other")))).join(placed, ["component", "own"])
            .groupBy("component", "block", "other").applyInPandas(compare, "a long, b long, n_links long"))


@F.pandas_udf(DoubleType())
def sketch_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity estimated from the smallest hashes of two sets."""
    def estimate(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        size = SKETCH if max(len(x), len(y)) == SKETCH else len(x) + len(y)
        union = np.union1d(x, y)[:size]
        return np.isin(union, np.intersect1d(x, y)).sum() / len(union)
    return pd.Series([estimate(a, b) for a, b in zip(left, right, strict=True)], dtype=float)


@F.pandas_udf(DoubleType())
def set_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Exact Jaccard similarity of two packed sets."""
    def exact(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        shared = len(np.intersect1d(x, y))
        return shared / (len(x) + len(y) - shared)
    return pd.Series([exact(a, b) for a, b in zip(left, right, strict=True)], dtype=float)


def _with_both(pairs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """`pairs` with the smallest hashes of both classes, `size` bytes at most."""
    side = lambda key, name: classes.select(F.col("doc_id").alias(key), F.substring("shingles", 1, size).alias(name))
    return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")


def similar_classes(sets: DataFrame, first_ids: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between classes that are at least this similar: a is connected to b, and the
    sum of n_links over its rows counts the classes similar to a.  The sets (doc_id,
    samples, shingles) whose doc_id is in `first_ids` stand for the classes."""
    pairs, groups = candidate_pairs(sets, first_ids)
    ids_of = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    # All ids in pairs are first ones, so that the sketches alone are shuffled here.
    compared = stored(_with_both(pairs, likely_rows(sets, ids_of(pairs)), 4 * SKETCH)
                      .select("a", "b", sketch_similarity("left", "right").alias("estimate"))
                      .where(F.col("estimate") >= similarity - MARGIN), "near-pairs")
    # Few sets are compared in full, so only these are joined again.
    whole = stored(likely_rows(sets.select("doc_id", "shingles"), ids_of(compared).union(groups.select("doc_id"))), "compared-sets")
    similar = (_with_both(compared.select("a", "b"), whole, 2 ** 31 - 1)
               .where(set_similarity("left", "right") >= similarity).select("a", "b"))
    one = F.lit(1).cast("long").alias("n_links")
    ends = F.explode(F.array(F.struct("a", "b", one), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), one)))
    return similar.select(ends.alias("link")).select("link.*").union(group_links(groups, whole, similarity))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """One row for each document (doc_id, text) with an id.

    class_id is the smallest doc_id among the documents linked to it, directly or
    through others; n_links counts the different texts that the join matched with
    its text, and n_copies the other documents with the same n-gram set.  A text
    without words, or null, is alike to none.
    """
    sets = stored(shingle_sets(docs, similarity, recall), "shingle-sets")
    groups = stored(sets.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "set-classes")
    # The first document of each class stands for all of them.
    links = stored(similar_classes(sets, groups.select(F.col("first_id").alias("doc_id")), similarity), "similar-classes")
    degree = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("n_links"))
    known = (groups.join(component_of(links.select("a", "b")).withColumnRenamed("node", "first_id"), "first_id", "left")
             .join(degree, "first_id", "left")
             .select("content", F.coalesce("component", "first_id").alias("class_id"), "n_links", "n"))
    found = sets.select("doc_id", "content").join(known, "content")
    return (docs.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
            .join(found.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"),
                                              F.max("n").alias("n")), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.coalesce("n", F.lit(1)) - 1).alias("n_copies")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` without documents that are near copies of one with a smaller id."""
    copies = near_duplicates(docs, similarity).where("class_id != doc_id").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["_copy_id"], "left_anti")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))
