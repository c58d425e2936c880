"""Token alignment against a plain version over whole texts.  All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from comment_pulse.llm import token_alignment

ODD = [None, "", " \n\t ", "x" * 5_000, " a  b ", "a▁b c", "<|endoftext|> </s>", "é z\x1c q", "a\r\n b", "\x00 z", "."]


def offsets(tokens):
    """(start, end) of each token."""
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends, strict=False))


def plain_alignment(texts, folder):
    """Rows by number, from whole texts and the libraries' own tokenizers."""
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    letters, rows, links = token_alignment.byte_of_letter(), [], []
    for text in texts:
        encoded, ids = a.encode(" " + (text or ""), add_special_tokens=False), b.encode(text or "")
        sides = [[bytes(letters[c] for c in t) for t in encoded.tokens],
                 [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode()
                  for k, p in zip(ids, map(b.id_to_piece, ids), strict=True)]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in sides):
            rows.append((0, 0, 0, 0, ""))
            links.append(Counter())
            continue
        spans = [offsets(s) for s in sides]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[[k for k, (s, e) in zip(i, o, strict=True) if low <= s and e <= high]
                   for i, o in zip((encoded.ids, ids), spans, strict=True)] for low, high in zip([0, *cuts], cuts, strict=False)]
        held = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        listed = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((len(encoded.ids), len(ids), len(groups), held.total(), sha256(listed.encode()).hexdigest()))
        links.append(held)
    documents = Counter(pair for held in links for pair in held)
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(best.get(x, 0), n)
    return [(*row, sum(t for p, t in held.items() if documents[p] == best[p[0]]), sum(t * documents[p] for p, t in held.items()))
            for row, held in zip(rows, links, strict=True)]


def test_alignment_equals_plain_version(spark):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(6)
    words = ["the", "Tokenization", "isn't", "über", "漢字", "\U0001F642", "3.14159", "un\nbroken", "antidisestablishment", " "]
    texts = ODD + ODD[:5] + [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(150)]
    texts += ["".join(rng.choices("abxz  \n'.1é", k=30)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pairs", F.lit("extra"))
    columns = (*token_alignment.PER_DOCUMENT, "groups_sha256", "n_best", "count_sum")
    paths = [os.path.join(folder, f) for f in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]
    rows = token_alignment.align_tokens(docs.repartition(5), *paths).collect()
    assert len(rows) == len(texts)
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}
    for k, expected in enumerate(plain_alignment(texts, folder)):
        assert found[k] == expected, texts[k]
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0


def test_pointers_end_where_both_sides_end():
    a, b = token_alignment.group_ends(np.array([2, 4, 7, 9]), np.array([3, 5, 7, 8, 9]))
    assert a.tolist() == [2, 2, 2, 3] and b.tolist() == [2, 2, 2, 3, 3]
