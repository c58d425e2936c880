"""Find secrets in texts by patterns and by how badly they compress.

Patterns find assigned passwords and keys, access keys and long hexadecimal
strings.  Further candidates are long strings of letters and digits, also over several
lines, with a word such as "secret" or "key" close to them on either side.  Each is compressed together with the text around
it, with zstandard primed by the corpus's most frequent words: what it adds in bytes is
its novelty.  Long strings of letters and digits, and a candidate's own copies nearby,
are left out of this, so that a secret is as novel when it is repeated.  Random strings add most of their length, names and
words little, so incompressible candidates are reported.

Positions are code points, ends exclusive.  Null texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.llm.lattice_score import count_words
from comment_pulse.llm.storage import pass_few_texts, stored
from comment_pulse.sources.tables import read_table

DICTIONARY_BYTES = 65_536
DICTIONARY_WORDS = 10_000
MIN_NOVELTY = 0.6      # added bytes for each character of a candidate
SURROUNDINGS = 200     # characters on each side that a candidate is compressed with
NEARNESS = 40          # characters between a sensitive word and a candidate

_ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SENSITIVE = re.compile(r"(?i:passw|passphrase|secret|token|credential|private|bearer|auth|key)", re.ASCII)
_WORD_LENGTH = 10  # of the longest of these
# A long string, with the lines that follow if it is a line of a key.
_LONG = r"[A-Za-z0-9+/_=-]{16,}+"
_CANDIDATE = re.compile(_LONG + r"(?:(?<=[A-Za-z0-9+/_=-]{40})(?:[ \t\r]*\n[ \t]*|(?:\\r)?\\n)"
                        rf"(?:{_LONG}|[A-Za-z0-9+/]++={{1,2}}|[A-Za-z0-9+/]++(?=(?:\s|\\r|\\n)*-----END)))*+")
# Long strings with a letter and a digit, for Spark's regular expressions.
_MIXED_STRING = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+")
_NAME_PART = r"(?<![A-Za-z0-9+/=])[A-Za-z]++(?![0-9+/=])"  # the words of an identifier

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the patterns, by start and then in the order assign, access, hex."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGNED.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: span[1])


class NoveltyMeter:
    """Measures what a string adds to the compressed size of its surroundings."""

    def __init__(self, dictionary: bytes) -> None:
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=9, dict_data=primed)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Added bytes for each character of text[start:end]."""
        before, after = (part.replace(text[start:end], "") for part in (
            text[max(0, start - SURROUNDINGS - end + start): start], text[end: 2 * end - start + SURROUNDINGS]))
        before, after = before[-SURROUNDINGS:], after[:SURROUNDINGS]
        size = lambda s: len(self._compressor.compress(s.encode()))
        return (size(before + text[start:end] + after) - size(before + after)) / (end - start)

    def spans(self, text: str, taken: list[Span]) -> list[Span]:
        """Incompressible candidates near a sensitive word, outside the spans taken."""
        found: list[Span] = []
        begin, free = 0, 0  # of the last span taken, and after it
        for _, start, end in [*sorted(taken, key=lambda span: span[1]), ("", len(text), len(text))]:
            for m in _CANDIDATE.finditer(text, free, max(free, start)):
                # What follows a span directly is as close to a sensitive word as the span.
                low = min(begin, m.start()) if free and m.start() - free <= 2 else m.start()
                if (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
                        and _SENSITIVE.search(text, max(0, low - NEARNESS - _WORD_LENGTH), m.end() + NEARNESS + _WORD_LENGTH)
                        and self.novelty(text, *m.span()) >= MIN_NOVELTY):
                    found.append(("novel", *m.span()))
            if end > free:
                begin, free = start, end
        return found


def frequent_words(docs: DataFrame) -> bytes:
    """A compression dictionary of the most frequent words, the commonest last,
    without strings that could be secrets."""
    mixed = F.array_join(F.regexp_extract_all("text", F.lit(_MIXED_STRING), F.lit(0)), " ")
    names = F.array_join(F.regexp_extract_all(mixed, F.lit(_NAME_PART), F.lit(0)), " ")
    plain = docs.select(F.concat_ws(" ", F.regexp_replace("text", _MIXED_STRING, " "), names).alias("text"))
    counts = stored(count_words(plain, F.lit(0), 1), "dictionary-words").where("length(word) between 3 and 60")
    top = counts.orderBy(F.desc("uses"), "word").limit(DICTIONARY_WORDS).collect()
    return b" ".join(bytes(r["word"]) for r in reversed(top))[-DICTIONARY_BYTES:] or b"password = "


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row for each row of `docs` (doc_id, text) with its spans, an array of
    kind, start_at and end_at: assign, access, hex, or novel for those found by novelty."""
    dictionary = frequent_words(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        meter = NoveltyMeter(dictionary)
        for batch in batches:
            spans = []
            for text in batch["text"].fillna(""):
                base = pattern_spans(text)
                spans.append([{"kind": k, "start_at": a, "end_at": b} for k, a, b in base + meter.spans(text, base)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return pass_few_texts(docs).select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, spans array<struct<kind: string, start_at: int, end_at: int>>")


def span_digest(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start_at"], s["end_at"])), ",")


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = lambda s: F.array_position(F.array(*map(F.lit, ("assign", "access", "hex", "novel"))), s["kind"])
    in_order = F.array_sort("spans", lambda a, b: F.when(a["start_at"] != b["start_at"], a["start_at"] - b["start_at"])
                            .otherwise((order(a) - order(b)).cast("int")))
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.withColumn("spans", in_order).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_digest(base), 256).alias("base_sha256"),
        span_digest(F.col("spans")).alias("spans"), count("novel"))
