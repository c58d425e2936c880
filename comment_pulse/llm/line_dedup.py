"""Delete runs of lines that an earlier document, or an earlier part of the same
document, already holds.

Documents are winnowed: of every window, that is of consecutive lines which together
reach `min_words` words, the line with the smallest hash becomes a fingerprint.  Equal
windows have equal fingerprints, so a shared run of at least `min_words` words is always
found.  Fingerprints that occur at one place only are dropped.  Around the others, the
match is extended both ways to the windows that chose them, which are compared by their
whole content.  All but the first occurrence of a window are deleted; overlapping and
adjoining ones form maximal runs.

Lines are compared by their words in lower case; lines without words neither
match nor break a run.  "Earlier" means a smaller document id, then a smaller
line number.  Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comment_pulse.llm.storage import pass_few_texts, stored
from comment_pulse.llm.wordhash import hash_words, run_hashes, text_slices
from comment_pulse.sources.tables import read_table

MIN_WORDS = 50

_FINGERPRINT_SCHEMA = ("doc_id long, fingerprint long, line int, "
                       "windows array<struct<content: long, first_line: int, last_line: int>>")


def _fingerprint_rows(ids: np.ndarray, texts: pa.Array, min_words: int) -> pa.RecordBatch:
    """The window minima of a slice of texts, each with the windows that chose it."""
    words = hash_words(texts)
    changed = (np.diff(words.row, prepend=-1) != 0) | (np.diff(words.line, prepend=-1) != 0)
    starts = np.flatnonzero(changed)
    ends = np.append(starts[1:], len(words.row))[: len(starts)]
    lines = run_hashes(words.hash, starts, ends)
    row, number = words.row[starts], words.line[starts]
    last = np.searchsorted(ends, starts + min_words)  # the line with which the window is long enough
    first = np.flatnonzero(last < len(lines))
    first = first[row[first] == row[last[first]]]
    # Shortest windows looking back from each line too, so that a run's last lines are covered.
    back = np.searchsorted(starts, ends - min_words, "right") - 1
    end = np.flatnonzero(back >= 0)
    end = end[(row[back[end]] == row[end]) & (last[back[end]] != end)]
    first, last = np.append(first, back[end]), np.append(last[first], end)
    smallest = first.copy()  # the first of equally small lines
    growing, step = np.flatnonzero(last > first), 1
    while len(growing):
        following = first[growing] + step
        smallest[growing] = np.where(lines[following] < lines[smallest[growing]], following, smallest[growing])
        step += 1
        growing = growing[first[growing] + step <= last[growing]]
    order = np.argsort(smallest, kind="stable")
    first, last = first[order], last[order]
    chosen, begins = np.unique(smallest[order], return_index=True)
    windows = pa.StructArray.from_arrays([
        pa.array(run_hashes(lines, first, last + 1).view(np.int64)),
        pa.array(number[first].astype(np.int32)), pa.array(number[last].astype(np.int32)),
    ], ["content", "first_line", "last_line"])
    return pa.record_batch([
        pa.array(ids[row[chosen]]), pa.array(lines[chosen].view(np.int64)), pa.array(number[chosen].astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.append(begins, len(first)).astype(np.int32)), windows),
    ], names=["doc_id", "fingerprint", "line", "windows"])


def line_fingerprints(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines that are the smallest of a window, for each document in `docs` (doc_id,
    text), with those windows."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in text_slices(batch.column(1)):
                yield _fingerprint_rows(ids[first: first + len(texts)], texts, min_words)

    usable = pass_few_texts(docs).select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return usable.mapInArrow(fingerprints, _FINGERPRINT_SCHEMA)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The maximal runs of lines to delete: doc_id, first_line, last_line (from 0,
    inclusive), and the document that holds the run's start first, source_doc_id.

    Documents with fewer than `min_words` words, null or empty texts and null ids
    yield no row.
    """
    found = stored(line_fingerprints(docs, min_words), "line-fingerprints")
    repeated = found.groupBy("fingerprint").agg(F.count("*").alias("places")).where("places > 1")
    windows = stored(found.join(repeated, "fingerprint", "left_semi").select("doc_id", "fingerprint", F.inline("windows")),
                     "repeated-windows")
    position = F.struct("doc_id", "first_line", "last_line")
    earliest = (windows.groupBy("fingerprint", "content")
                .agg(F.min(position).alias("source"), F.max(position).alias("latest"))
                .where("source < latest").drop("latest"))
    # A window that overlaps its own first occurrence loses only the lines after it.
    later = (windows.join(earliest, ["fingerprint", "content"])
             .where(position > F.col("source"))
             .select("doc_id", "last_line", F.col("source.doc_id").alias("source_doc_id"),
                     F.when(F.col("doc_id") == F.col("source.doc_id"),
                            F.greatest("first_line", F.col("source.last_line") + 1))
                     .otherwise(F.col("first_line")).alias("first_line"))
             .where("first_line <= last_line"))
    in_order = Window.partitionBy("doc_id").orderBy("first_line", "last_line")
    reached = F.max("last_line").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("begins", F.coalesce(F.col("first_line") > reached + 1, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run")
            .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"),
                 F.min_by("source_doc_id", "first_line").alias("source_doc_id"))
            .drop("run"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` without the repeated runs, with all its columns.

    `n_chars`, where present, follows the new text.  A document of which no word
    is left goes; all other documents stay, also those with null or empty texts.
    """
    runs = (repeated_runs(docs, min_words).groupBy(F.col("doc_id").alias("_run_doc_id"))
            .agg(F.collect_list(F.struct("first_line", "last_line")).alias("_runs")))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists(
        "_runs", lambda run: i.between(run["first_line"], run["last_line"])))
    joined = docs.join(runs, docs["doc_id"] == runs["_run_doc_id"], "left")
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    shortened = joined.withColumn("text", text).where(
        F.col("_runs").isNull() | F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))
    if "n_chars" in docs.columns:
        shortened = shortened.withColumn("n_chars", F.when(F.col("_runs").isNull(), F.col("n_chars"))
                                         .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return shortened.select(*docs.columns)


def run_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of lines in `documents` that repeat earlier ones, of 50 words or more."""
    return repeated_runs(read_table(spark, data_dir, "documents", "doc_id", "text"))
