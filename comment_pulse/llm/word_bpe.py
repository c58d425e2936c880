"""BPE encoding and decoding by a table of distinct words.

For vocabularies whose tokens never span white space.  Texts are split into words in
blocks; every distinct word of the whole corpus is encoded once, in the task that
receives all its mentions side by side, and its ids go back to the blocks, where they
replace the word at each of its positions.  Ids are decoded by looking up their pieces in
a table with one entry per id.

Null and empty texts have no tokens and an empty decoded text.  Repeated rows and ids
give one row each; other columns are neither read nor returned.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from xxhash import xxh3_64

from comment_pulse.llm.blocks import bounds, pack, runs, unpack
from comment_pulse.llm.storage import pass_few_texts
from comment_pulse.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK_BYTES = 32 << 20          # larger blocks mention a word less often, so less is shuffled
MENTIONS_AT_ONCE = 200_000
TEXTS_AT_ONCE = 100
CHANGED = "the documents changed between two passes over them; store them first"


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Words per text, and the words of all texts as numbers into their distinct words.

    Only a few kinds of white space separate words here; others stay inside a word, where
    the tokenizer splits at them.
    """
    plain = pc.fill_null(texts, "")
    for space in "\n\r\t":
        plain = pc.replace_substring(plain, space, " ")
    words = pc.split_pattern(plain, " ")
    return np.asarray(pc.list_value_length(words), np.int64), words.flatten().dictionary_encode()


def free_unused() -> None:
    """Give memory back that a worker still keeps from earlier blocks: Arrow's, and that
    of arrays and tokenizers, which comes from the system's own pool."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def word_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """For about every BLOCK_BYTES of text: ids, words per text, words as numbers, and the
    distinct words that the numbers stand for."""
    def joined() -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]:
        ids, sizes, words = zip(*waiting, strict=True)
        waiting.clear()
        words = pa.chunked_array(words).unify_dictionaries()
        return (pa.concat_arrays(ids), np.concatenate(sizes),
                np.concatenate([np.asarray(w.indices, np.uint32) for w in words.chunks]), words.chunk(0).dictionary)

    free_unused()
    waiting, size = [], 0
    for batch in batches:
        waiting.append((batch["doc_id"], *word_numbers(batch["text"])))
        size += batch["text"].nbytes
        if size >= BLOCK_BYTES:
            yield joined()
            free_unused()
            size = 0
    if sum(len(w[0]) for w in waiting):
        yield joined()


def _split(batches: Iterator[pa.RecordBatch], distinct: bool) -> Iterator[pa.RecordBatch]:
    """Per block, its distinct words or its texts as word numbers.

    Both kinds come from separate passes over the texts; the hash of a block's numbers
    tells which belong together.
    """
    for ids, sizes, numbers, words in word_blocks(batches):
        digest = xxh3_64(numbers)
        digest.update(sizes)
        key = digest.intdigest() - (1 << 63)
        if distinct:
            yield pa.record_batch({"block": pa.array(np.full(len(words), key)),
                                   "number": pa.array(np.arange(len(words), dtype=np.int32)), "word": words})
        else:
            yield pa.record_batch({"block": pa.array([key]), "docs": pa.ListArray.from_arrays([0, len(ids)], ids),
                                   "sizes": pa.array([pack(sizes)]), "numbers": pa.array([pack(numbers)])})


def _token_lists(mentions: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row per block from its words' numbers, token counts and ids."""
    block, number, size = (np.concatenate([m[k] for m in mentions]) for k in range(3))
    ids = np.concatenate([m[3] for m in mentions])
    order = np.argsort(block, kind="stable")
    block, number, starts, size = block[order], number[order], bounds(size)[:-1][order], size[order]
    cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    rows = [(block[a], pack(number[a:b]), pack(size[a:b]), pack(ids[runs(starts[a:b], size[a:b])]))
            for a, b in zip(cuts, [*cuts[1:], len(block)], strict=True)]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3), strict=True)],
                           names=["block", "numbers", "sizes", "ids"])


def place_tokens(batches: Iterable[pa.RecordBatch], piece_of: list[str]) -> Iterator[pa.RecordBatch]:
    """The tokens of a block's texts, and their pieces joined by spaces, some texts at a time."""
    rows = [batch.slice(k, 1) for batch in batches for k in range(len(batch))]
    blocks, words = ([row for row in rows if row["docs"][0].is_valid == is_block] for is_block in (True, False))
    if not blocks or not words:
        raise RuntimeError(CHANGED)
    free_unused()
    numbers, sizes, ids = (np.concatenate([unpack(row[c][0].as_py(), kind) for row in words])
                           for c, kind in (("numbers", np.int64), ("sizes", np.int64), ("ids", np.uint32)))
    starts, counts = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    starts[numbers], counts[numbers] = bounds(sizes)[:-1], sizes
    del rows, words, numbers, sizes
    pieces = pa.array(piece_of, pa.large_string())
    for row in blocks:
        docs = row["docs"].flatten()
        mentioned, words_of = unpack(row["numbers"][0].as_py(), np.uint32), bounds(unpack(row["sizes"][0].as_py()))
        free_unused()
        for first in range(0, len(docs), TEXTS_AT_ONCE):  # keeps the arrays below small
            at = words_of[first: first + TEXTS_AT_ONCE + 1]
            part = mentioned[at[0]: at[-1]]
            tokens = ids[runs(starts[part], counts[part])].astype("<u4", copy=False)
            at = bounds(counts[part])[at - at[0]]
            text = pieces.take(pa.array(tokens))
            ends, joined = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)[at], text.buffers()[2] or b""
            packed, joined = memoryview(tokens).cast("B"), memoryview(joined)
            yield pa.record_batch({
                "doc_id": docs[first: first + TEXTS_AT_ONCE],
                "token_ids": pa.array([packed[4 * a: 4 * b] for a, b in zip(at, at[1:], strict=False)], pa.binary()),
                "decoded": pa.array([bytes(joined[a: max(a, b - 1)]) for a, b in zip(ends, ends[1:], strict=False)], pa.string())})


def encode_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, token_ids (packed little-endian unsigned 32-bit integers) and decoded, the
    text that the ids stand for, of every row of `docs` (doc_id, text).

    Texts are encoded as the tokenizers library does with the file at `tokenizer_path`,
    without adding special tokens.  `docs` is read twice and must give the same rows in
    the same order, as a stored table does; otherwise the job fails.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = file.read()
    library, context = Tokenizer.from_str(settings), docs.sparkSession.sparkContext
    shared = context.broadcast(settings)
    piece_of = context.broadcast([(library.id_to_token(k) or "") + " " for k in range(library.get_vocab_size())])
    texts = pass_few_texts(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    id_type = docs.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Mentions of a word are neighbours, so only the last word can occur in two batches.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        free_unused()
        encoder, last, last_ids, waiting, size = Tokenizer.from_str(shared.value), None, None, [], 0
        for batch in batches:
            if not len(batch):
                continue
            words = batch["word"].dictionary_encode()
            distinct = words.dictionary.to_pylist()
            again = int(distinct[0] == last)
            ids = [last_ids] * again + [e.ids for e in encoder.encode_batch(distinct[again:], add_special_tokens=False)]
            last, last_ids = distinct[-1], ids[-1]
            sizes = np.array([len(i) for i in ids])
            flat, which = np.array([k for i in ids for k in i], np.int64), np.asarray(words.indices)
            waiting.append((batch["block"].to_numpy(), batch["number"].to_numpy(), sizes[which],
                            flat[runs(bounds(sizes)[:-1][which], sizes[which])]))
            size += len(batch)
            if size >= MENTIONS_AT_ONCE:
                yield _token_lists(waiting)
                waiting, size = [], 0
        if waiting:
            yield _token_lists(waiting)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return place_tokens(batches, piece_of.value)

    words = texts.mapInArrow(lambda b: _split(b, True), "block long, number int, word string")
    encoded = (words.repartition("word").sortWithinPartitions("word")
               .mapInArrow(encode, "block long, numbers binary, sizes binary, ids binary"))
    blocks = texts.mapInArrow(lambda b: _split(b, False), T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(id_type)),
        T.StructField("sizes", T.BinaryType()), T.StructField("numbers", T.BinaryType())]))
    return blocks.unionByName(encoded, allowMissingColumns=True).groupBy("block").applyInArrow(place, T.StructType([
        T.StructField("doc_id", id_type), T.StructField("token_ids", T.BinaryType()),
        T.StructField("decoded", T.StringType())]))


def run_word_bpe(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokens = encode_tokens(read_table(spark, data_dir, "documents", "doc_id", "text"), path)
    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
