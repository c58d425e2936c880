"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cover a text's bytes.  Every token points to the token of the other side
that reaches farthest right among those it overlaps; a token that ends where one of the
other side ends points to the end of its group.  Doubling these pointers leads every
token to the last token of its group: the smallest stretch of bytes that both sides cut
at both ends.  Tokens of the two sides that share a group are linked, and the number of
documents that hold a link tells how well two ids match across the corpus.

Texts are cut at single spaces, which begin a token on both sides, so that each
distinct piece of a block of texts is aligned once.  Null and empty texts, and texts that
either tokenizer can't give back byte for byte, have no tokens, groups or links.
Repeated rows count as documents of their own; other columns are neither read nor
returned.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comment_pulse.llm.blocks import bounds, pack, runs, text_blocks, unpack
from comment_pulse.llm.byte_bpe import SPLIT_PATTERN
from comment_pulse.llm.storage import pass_few_texts, stored
from comment_pulse.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 4 << 20
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
PER_DOCUMENT = ("n_a", "n_b", "n_groups", "n_links")


def byte_of_letter() -> dict[str, int]:
    """The bytes that the letters of a byte-level vocabulary stand for: printable ones for
    themselves, the others, in order, for the letters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE (side a) and a sentence-piece model (side b)."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes, pattern: str = SPLIT_PATTERN) -> None:
        letters = byte_of_letter()
        vocabulary = json.loads(byte_vocabulary)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): rank for token, rank in vocabulary.items()}
        self.a = tiktoken.Encoding("a", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.tokens = (self._table(dict(zip(ranks.values(), ranks, strict=True))),
                       self._table({k: self._piece(k) for k in range(self.b.get_piece_size())}))

    def _piece(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()

    @staticmethod
    def _table(token: dict[int, bytes]) -> pa.Array:
        return pa.array([token.get(k, b"") for k in range(max(token) + 1)], pa.large_binary())

    def encode(self, pieces: Sequence[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both sides' ids of each piece with a space before it."""
        return [self.a.encode_ordinary(" " + p) for p in pieces], self.b.encode(list(pieces), num_threads=1)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, the token of side a that ends its group.

    Tokens are given by the rising offsets at which they end; both sides end together.
    """
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    pointer = np.concatenate([np.where(ends_b[over_a] == ends_a, np.arange(n), n + over_a) if n else over_a, over_b])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer[:n], pointer[n:]
        pointer = farther


class Aligned(NamedTuple):
    """Distinct pieces of text after alignment, one entry for each piece or link."""

    whole: np.ndarray       # whether both sides give back the piece's bytes
    counts: np.ndarray      # a row for each of PER_DOCUMENT
    groups: list[str]       # ids by group, like a1,a2|b1;a3|b2
    links: np.ndarray       # distinct links per piece
    pair: np.ndarray        # of each link: id of side a * 2 ** 32 + id of side b
    times: np.ndarray       # of each link: how often the piece holds it


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) with their number of tokens, by group."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def align_pieces(pair: TokenizerPair, pieces: Sequence[str]) -> Aligned:
    """Tokenize and align each piece with a space before it."""
    sides = pair.encode(pieces)
    raw = [b" " + p.encode() for p in pieces]
    whole = np.ones(len(pieces), bool)
    for ids, table in zip(sides, pair.tokens, strict=True):
        text = table.take(pa.array(chain.from_iterable(ids), pa.int64()))
        ends = bounds(np.diff(np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)))[bounds([len(i) for i in ids])]
        data = text.buffers()[2].to_pybytes() if len(text) else b""
        whole &= np.fromiter((data[a:b] == r for a, b, r in zip(ends, ends[1:], raw, strict=False)), bool, len(raw))
    sizes, flat, ends = [], [], []
    for ids, table in zip(sides, pair.tokens, strict=True):
        kept = [i if w else () for i, w in zip(ids, whole, strict=True)]
        sizes.append(np.array([len(i) for i in kept], np.int64))
        flat.append(np.fromiter(chain.from_iterable(kept), np.int64))
        ends.append(np.cumsum(np.diff(np.frombuffer(table.buffers()[1], np.int64, len(table) + 1))[flat[-1]]))
    end_a, end_b = group_ends(*ends)
    last, group_a = np.unique(end_a, return_inverse=True)
    group_b = np.searchsorted(last, end_b)
    in_a, in_b = (np.bincount(g, minlength=len(last)) for g in (group_a, group_b))
    owner = np.repeat(np.arange(len(pieces)), sizes[0])[last]
    n_groups = np.bincount(owner, minlength=len(pieces))
    n_links = np.diff(bounds(in_a * in_b)[bounds(n_groups)])

    # All tokens as text, those of side a before those of side b in every group.
    place_a = np.arange(len(group_a)) + bounds(in_b)[group_a]
    place_b = np.arange(len(group_b)) + bounds(in_a)[group_b + 1]
    words = np.empty(len(place_a) + len(place_b), object)
    for place, ids, group, mark in ((place_a, flat[0], group_a, "|"), (place_b, flat[1], group_b, ";")):
        ends_group = np.append(group[1:] != group[:-1], True)[:len(group)]
        words[place] = [f"{k}{mark}" if e else f"{k}," for k, e in zip(ids.tolist(), ends_group.tolist(), strict=True)]
    at = bounds(sizes[0] + sizes[1])
    groups = ["".join(words[a:b])[:-1] for a, b in zip(at, at[1:], strict=False)]

    # Each distinct id of side a meets each of side b in its group.
    (ga, ia, ta), (gb, ib, tb) = _counted(group_a, flat[0]), _counted(group_b, flat[1])
    met = np.bincount(gb, minlength=len(last))
    other = runs(bounds(met)[ga], met[ga])
    keys = np.repeat(ia, met[ga]) << 32 | ib[other]
    times = np.repeat(ta, met[ga]) * tb[other]
    holder = owner[np.repeat(ga, met[ga])]
    order = np.lexsort((keys, holder))
    first = np.flatnonzero(np.append(True, (np.diff(holder[order]) != 0) | (np.diff(keys[order]) != 0))[:len(order)])
    return Aligned(whole, np.array([*sizes, n_groups, n_links]), groups,
                   np.bincount(holder[order][first], minlength=len(pieces)), keys[order][first],
                   np.add.reduceat(times[order], first) if len(first) else times)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given sizes."""
    return np.diff(bounds(values)[bounds(sizes)])


def align_block(pair: TokenizerPair, ids: pa.Array, texts: Sequence[str | None], block: int) -> pa.RecordBatch:
    """One row for a block of texts: what each document holds, its pieces by number, the
    links of every piece, and how many documents hold each link."""
    cut = [LONE_SPACE.split(t) if t else [] for t in texts]
    words = pa.array(list(chain.from_iterable(cut)), pa.string()).dictionary_encode()
    found, numbers = align_pieces(pair, words.dictionary.to_pylist()), np.asarray(words.indices, np.int64)
    sizes = np.array([len(c) for c in cut], np.int64)
    good = _sums(~found.whole[numbers], sizes) == 0
    numbers, sizes = numbers[np.repeat(good, sizes)], np.where(good, sizes, 0)
    each, listed = iter(numbers.tolist()), sizes.tolist()
    digests = [sha256(";".join([found.groups[next(each)] for _ in range(n)]).encode()).hexdigest() if n else "" for n in listed]
    totals = [_sums(found.counts[k][numbers], sizes) for k in range(len(PER_DOCUMENT))]

    pairs, code = np.unique(found.pair, return_inverse=True)
    held = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(found.links) + numbers)
    doc, piece = held // max(len(found.links), 1), held % max(len(found.links), 1)
    link = code[runs(bounds(found.links)[piece], found.links[piece])]
    holders = np.bincount(np.unique(np.repeat(doc, found.links[piece]) * len(pairs) + link) % max(len(pairs), 1),
                          minlength=len(pairs))
    docs = pa.StructArray.from_arrays([ids, *map(pa.array, totals), pa.array(digests, pa.string())],
                                      ["doc_id", *PER_DOCUMENT, "groups_sha256"])
    return pa.record_batch({
        "block": pa.array([block]), "docs": pa.ListArray.from_arrays([0, len(docs)], docs),
        "sizes": [pack(sizes)], "numbers": [pack(numbers)], "links": [pack(found.links)], "codes": [pack(code)],
        "times": [pack(found.times)], "pairs": pa.ListArray.from_arrays([0, len(pairs)], pa.array(pairs)),
        "holders": pa.ListArray.from_arrays([0, len(pairs)], pa.array(holders))})


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_a and n_b tokens, n_groups,
    n_links (pairs of tokens that share a group), groups_sha256 (of the ids by group),
    n_best (links held by as many documents as the best link of their id of side a) and
    count_sum (the number of documents that hold a link, summed over links)."""
    with open(byte_path, encoding="utf-8") as vocabulary, open(piece_path, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary.read(), model.read()))
    texts = pass_few_texts(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    long, binary, array = T.LongType(), T.BinaryType(), T.ArrayType
    counted = [T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(n, long) for n in PER_DOCUMENT),
               T.StructField("groups_sha256", T.StringType())]
    packed = ["sizes", "numbers", "links", "codes", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = None
        for number, block in enumerate(text_blocks(batches, BLOCK_BYTES)):
            pair = pair or TokenizerPair(*shared.value)
            ids = block["doc_id"].combine_chunks()
            yield align_block(pair, ids, block["text"].to_pylist(), TaskContext.get().partitionId() << 32 | number)

    def finish(blocks: pa.Table, rated: pa.Table) -> pa.Table:
        """Add up the corpus-wide counts of the links of each document."""
        row = blocks.to_pylist()[0]
        sizes, numbers, links, codes, times = (unpack(row[c]) for c in packed)
        order, sums = np.argsort(rated["at"].to_numpy()), []
        for column in ("best", "total"):
            value = rated[column].to_numpy()[order].astype(np.int64)
            sums.append(_sums(_sums(value[codes] * times, links)[numbers], sizes))
        held = pa.Table.from_batches([pa.RecordBatch.from_struct_array(blocks["docs"].combine_chunks().flatten())])
        return held.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    aligned = stored(texts.mapInArrow(align, T.StructType([
        T.StructField("block", long), T.StructField("docs", array(T.StructType(counted))),
        *(T.StructField(n, binary) for n in packed), T.StructField("pairs", array(long)),
        T.StructField("holders", array(long))])), "aligned-tokens")
    pairs = (aligned.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "p"))
             .select("block", "at", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders")))
    counts = pairs.groupBy("pair").agg(F.sum("holders").alias("holders")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("holders").alias("most"))
    rated = counts.join(most, "a").select("pair", "holders", (F.col("holders") == F.col("most")).alias("best"))
    placed = pairs.join(rated.withColumnRenamed("holders", "total"), "pair").select(
        F.col("block").alias("of_block"), "at", "best", "total")
    return (aligned.select("block", "docs", *packed).groupBy("block").cogroup(placed.groupBy("of_block"))
            .applyInArrow(finish, T.StructType([*counted, T.StructField("n_best", long), T.StructField("count_sum", long)])))


def run_align_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, data_dir, "documents", "doc_id", "text"),
                        os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
