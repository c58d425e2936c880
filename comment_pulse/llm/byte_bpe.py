"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding.  The
encoder stores that last token for each prefix: a token fits at a position if
it and the last token before it stay two tokens when merged on their own.  The
encoding is read backwards from the end.  Appending bytes only extends the
table, and after an edit only the pieces around it are encoded anew.

Texts are first split into pieces by the vocabulary's split pattern; each piece
is encoded on its own, and special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from hashlib import sha256

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.llm.storage import pass_few_texts
from comment_pulse.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
CACHED_STRINGS = 200_000
CACHED_PAIRS = 300_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Packed(dict):
    """Packed ids by string, encoded when first asked for and kept within a bound."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, key: str) -> bytes:
        packed = self.encode(key)
        if len(self) >= CACHED_STRINGS:
            self.clear()
        if len(key) < 100:
            self[key] = packed
        return packed


class PrefixEncoder:
    """Encodes byte strings with one vocabulary of ranked tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.pieces = _Packed(lambda piece: array("I", self.encode_bytes(piece.encode())).tobytes())
        self.words = _Packed(self._encode_word)
        self._pairs: dict[int, bool] = {}
        self._edges: dict[bytes, tuple[list, list] | None] = {}
        # Finds the tokens that end at each byte, longest first; bytes are matched as Latin-1.
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()

    def _spans(self, token: bytes) -> tuple[list, list] | None:
        """How merging builds a token: the parts at its left and right edge, each with
        the rank of the merge that ends it.  None if merging never yields the token."""
        if token not in self._edges:
            parts, never = [token[i: i + 1] for i in range(len(token))], len(self.ranks)
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == never:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at: at + 2] = [parts[at] + parts[at + 1]]
            whole = [(token, never)]
            self._edges[token] = (left + whole, right + whole) if len(parts) == 1 else None
        return self._edges[token]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the boundary between two adjacent tokens alone.

        Parts on both sides join if their merge ranks before the merges that would
        end them; of equal ranks the leftmost goes first.
        """
        ours, theirs = self._spans(self.tokens[left]), self._spans(self.tokens[right])
        never = len(self.ranks)
        return ours is not None and theirs is not None and not any(
            (rank := self.ranks.get(a + b, never)) < a_ends and rank <= b_ends and rank < never
            for a, a_ends in ours[1] for b, b_ends in theirs[0])

    def extend(self, last: list[int], sizes: list[int], data: bytes, more: bytes) -> None:
        """Append `more` to `data`, whose prefixes end in the tokens `last` of the given sizes."""
        done, pairs = len(data), self._pairs  # prefixes that have their last token
        for at, (token, size) in self._endings.iter((data + more).decode("latin-1")):
            if at < done:
                continue
            key = (last[at - size] << 20 | token) if size <= at else ~token
            fits = pairs.get(key)
            if fits is None:
                if len(pairs) >= CACHED_PAIRS:
                    pairs.clear()
                fits = pairs[key] = (self._fits(last[at - size], token) if size <= at
                                     else self._spans(self.tokens[token]) is not None)
            if fits:
                last.append(token)
                sizes.append(size)
                done += 1

    def encode_bytes(self, data: bytes) -> list[int]:
        """Token ids of one piece."""
        if data in self.ranks:
            return [self.ranks[data]]
        last: list[int] = []
        sizes: list[int] = []
        self.extend(last, sizes, b"", data)
        ids, end = [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= sizes[end - 1]
        return ids[::-1]

    def _encode_word(self, word: str) -> bytes:
        """Packed ids of a word and the space before it, where the pieces of both
        don't depend on what surrounds them."""
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("white space beside a space")
        return b"".join(map(self.pieces.__getitem__, self.split.findall(" " + word)))

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; null counts as empty."""
        if not text:
            return b""
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            try:
                rest = b"".join(map(self.words.__getitem__, words))
                return b"".join(map(self.pieces.__getitem__, self.split.findall(first))) + rest
            except ValueError:
                pass  # runs of white space are split with their neighbours
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I"))) if packed else b""


@dataclass
class EncodedText:
    """A text with the encoding of each piece, to be edited in place."""

    encoder: PrefixEncoder
    pieces: list[str]
    packed: list[bytes]

    @classmethod
    def of(cls, encoder: PrefixEncoder, text: str) -> EncodedText:
        pieces = encoder.split.findall(text)
        return cls(encoder, pieces, [encoder.pieces[p] for p in pieces])

    def ids(self) -> array:
        return array("I", b"".join(self.packed))

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace the characters start:end; appending is replacing at the end.

        A piece depends on one character after its successor's start, so encoding
        restarts a little before the edit, and stops at the first old boundary.
        """
        first = at = 0
        while first < len(self.pieces) and at + len(self.pieces[first]) + 1 < start:
            at += len(self.pieces[first])
            first += 1
        text = "".join(self.pieces[first:])
        text = text[: start - at] + new + text[end - at:]
        after, boundaries, place = start - at + len(new), {}, at
        for k in range(first, len(self.pieces)):
            boundaries[place - end + start + len(new) - at] = k
            place += len(self.pieces[k])
        fresh, stop = [], len(self.pieces)
        for match in self.encoder.split.finditer(text):
            if match.start() >= after and match.start() in boundaries:
                stop = boundaries[match.start()]
                break
            fresh.append(match[0])
        self.pieces[first:stop] = fresh
        self.packed[first:stop] = [self.encoder.pieces[p] for p in fresh]


_ENCODERS: dict[str, PrefixEncoder] = {}  # kept by each Python worker, with its caches


def with_tokens(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decode: bool = True) -> DataFrame:
    """`docs` with token_ids (the ids packed as little-endian unsigned 32-bit
    integers) and, unless `decode` is off, decoded (the bytes those ids stand for).
    They replace columns of the same names.  A null text is empty.

    The rank file is read once here and broadcast; its size is that of the vocabulary.
    """
    ranks = load_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = sha256(repr((pattern, sorted(ranks.items()))).encode()).hexdigest()

    # One function gives both columns: a second one over the first would encode again.
    @F.pandas_udf("token_ids binary, decoded binary" if decode else "token_ids binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        if key not in _ENCODERS:
            _ENCODERS[key] = PrefixEncoder(shared.value, pattern)
        encoder = _ENCODERS[key]
        columns = {"token_ids": texts.map(encoder.encode)}
        if decode:
            columns["decoded"] = columns["token_ids"].map(encoder.decode)
        return pd.DataFrame(columns)

    made, names = encode("text"), ["token_ids", "decoded"][:1 + decode]
    return pass_few_texts(docs).withColumns({name: made[name] for name in names})


def run_byte_bpe(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = with_tokens(read_table(spark, data_dir, "documents", "doc_id", "text"), path)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
