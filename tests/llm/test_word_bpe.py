"""Encoding by distinct words, against the tokenizers library.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comment_pulse.llm import word_bpe

ODD = [None, "", " \n\t ", "x" * 50_000, "it's\u00a0OK\x1cnow", "<|endoftext|>a<|startoftext|> B", "e\u0301 \u0301 \u03a3\u03a3 \u0130", "a\r\nb"]


def test_texts_are_encoded_as_by_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER_FILE)
    library, rng = Tokenizer.from_file(path), random.Random(4)
    texts = ODD * 2 + ["".join(rng.choices("abtheing  \n'sT12!.\u00e9\u6f22\U0001F642", k=rng.randrange(60))) for _ in range(600)]
    docs = (spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(None, "a b"), (3, "c")], "doc_id long, text string")
            .withColumn("word", F.lit("extra")))
    rows = word_bpe.encode_tokens(docs, path).collect()
    assert len(rows) == len(texts) + 2
    found = {r["doc_id"]: r for r in rows if r["doc_id"] != 3}
    assert found[None]["decoded"] == "a</w> b</w>"
    assert {r["decoded"] for r in rows if r["doc_id"] == 3} == {
        "c</w>", library.decode(library.encode(texts[3]).ids)}
    for k, text in enumerate(texts):
        if k != 3:
            ids = library.encode(text or "", add_special_tokens=False).ids
            assert list(np.frombuffer(found[k]["token_ids"], "<u4")) == ids
            assert found[k]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode_tokens(docs.limit(0), path).count() == 0


def test_a_block_gives_few_texts_at_a_time():
    texts = pa.record_batch({"doc_id": list(range(1234)), "text": [f"a b{k % 7}" for k in range(1234)]})
    words, blocks = (next(word_bpe._split(iter([texts]), distinct)) for distinct in (True, False))
    number = words["number"].to_numpy()
    tokens = word_bpe._token_lists([(words["block"].to_numpy(), number, np.ones(len(number), np.int64), number)])
    rows = [pa.Table.from_batches([b]) for b in (blocks, tokens)]
    group = pa.concat_tables([rows[0].append_column("ids", pa.nulls(1, pa.binary())),
                              rows[1].append_column("docs", pa.nulls(1, blocks["docs"].type)).select([*blocks.schema.names, "ids"])])
    found = list(word_bpe.place_tokens(group.to_batches(), [f"{word} " for word in words["word"].to_pylist()]))
    assert [len(batch) for batch in found] == [100] * 12 + [34]
    assert pa.Table.from_batches(found).select(["doc_id", "decoded"]).to_pylist() == [
        {"doc_id": k, "decoded": text} for k, text in enumerate(texts["text"].to_pylist())]
