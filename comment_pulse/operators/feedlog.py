"""Operators over the raw message log: decoding, quarantine, replays, clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comment_pulse.functions.codec import decode_message, document_id, payload_text, standin_prediction
from comment_pulse.functions.timefmt import utc_day
from comment_pulse.operators.sequence import rank_all
from comment_pulse.schemas import MESSAGE_FIELDS, SCORED_COLUMNS

UNPARSABLE = "unparsable"
NO_COMMENT = "no_comment"
ACCEPTED = "accepted"

# Offsets are grouped in blocks of this many for the running-maximum scan;
# offsets are unique, so a block never holds more rows than this.
CLOCK_BLOCK = 1 << 20


def decode_records(log: DataFrame) -> DataFrame:
    """One row per log record: offset, append time and the ten typed fields.

    Works the same on a batch and on a streaming DataFrame.
    """
    text = payload_text(F.col("payload"))
    return (log.select("offset_id", "appended_at", decode_message(text).alias("_m"))
               .select("offset_id", "appended_at", *[F.col(f"_m.{f}").alias(f) for f in MESSAGE_FIELDS]))


def classify_records(log: DataFrame) -> DataFrame:
    """Decoded records with ``reason``: 'unparsable' (null, empty or not one
    JSON object), 'no_comment' (comment null or missing), else null; plus
    ``accepted`` and the raw ``payload`` for the quarantine table.
    """
    decoded = log.select("offset_id", "appended_at", "payload", decode_message(payload_text(F.col("payload"))).alias("_m"))
    reason = F.when(F.col("_m").isNull(), F.lit(UNPARSABLE)).when(F.col("_m.comment").isNull(), F.lit(NO_COMMENT))
    return decoded.select("offset_id", "appended_at", "payload",
                          *[F.col(f"_m.{f}").alias(f) for f in MESSAGE_FIELDS],
                          reason.alias("reason"), reason.isNull().alias("accepted"))


def quarantine_view(classified: DataFrame) -> DataFrame:
    """The verdict per record: offset, accepted flag and reason."""
    return classified.select("offset_id", "accepted", "reason")


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected records with their raw payload and reason, for the quarantine table."""
    return (classified.where(~F.col("accepted"))
                      .select("offset_id", "appended_at", "payload", "reason"))


def accepted_messages(classified: DataFrame) -> DataFrame:
    """Accepted records with their document id."""
    return (classified.where(F.col("accepted"))
                      .select("offset_id", "appended_at", *MESSAGE_FIELDS)
                      .withColumn("doc_id", document_id()))


def positional_document_ids(batch: DataFrame, batch_id: int, order: list | None = None) -> DataFrame:
    """Opt-in positional ids ``<batch_id>-<row index>`` in ``order`` (default:
    offset).  They depend on batch boundaries, so replays get new ids; the
    content-hash ``doc_id`` is the default for that reason.  Rows are numbered
    with a range-partitioned sort, not in one task."""
    ranked = rank_all(batch, order or [F.col("offset_id").asc()], name="_row")
    return ranked.withColumn("doc_id", F.concat_ws("-", F.lit(str(batch_id)), (F.col("_row") - 1).cast("string"))
                             ).drop("_row")


def distinct_documents(classified: DataFrame) -> DataFrame:
    """One row per distinct accepted message, with its doc_id and ``first_offset``.

    Grouping on the ten fields themselves keeps a fixed-width buffer (the
    smallest accepted offset), so Spark runs a hash aggregation with a
    map-side combine that collapses replays before the shuffle; the id is
    hashed once per document, not once per record.  Accepted records always
    have a comment and rejected ones never do, so they never share a group;
    rejected groups are dropped after the aggregation, where the predicate
    cannot be pushed back into the scan and re-run the JSON parse.
    """
    first = F.min(F.when(F.col("accepted"), F.col("offset_id"))).alias("first_offset")
    docs = classified.groupBy(*MESSAGE_FIELDS).agg(first).where(F.col("first_offset").isNotNull())
    return docs.select(document_id().alias("doc_id"), *MESSAGE_FIELDS, "first_offset")


def with_standin_prediction(docs: DataFrame) -> DataFrame:
    """Scored-index rows with the stand-in prediction."""
    return docs.withColumn("prediction", standin_prediction(F.col("comment")))


def standin_scored(log: DataFrame) -> DataFrame:
    """The scored index with the stand-in prediction: accepted records, one per doc_id."""
    docs = distinct_documents(classify_records(log))
    return with_standin_prediction(docs).select(*SCORED_COLUMNS)


def dedupe_replays(log: DataFrame) -> DataFrame:
    """First occurrence of each distinct payload, with the number of replays.

    Payloads are compared byte for byte by grouping on the bytes themselves;
    null payloads are never replays and are all kept.  Every aggregate buffer
    is fixed-width, so this is a hash aggregation whose map-side combine
    collapses replays before the shuffle.
    """
    present = log.where(F.col("payload").isNotNull())
    firsts = (present.groupBy("payload")
                     .agg(F.min("offset_id").alias("offset_id"),
                          F.min_by("appended_at", "offset_id").alias("appended_at"),
                          (F.count(F.lit(1)) - 1).alias("replays"))
                     .select("offset_id", "appended_at", "payload", "replays"))
    nulls = (log.where(F.col("payload").isNull())
                .select("offset_id", "appended_at", "payload", F.lit(0).cast("long").alias("replays")))
    return firsts.unionByName(nulls)


def late_records(log: DataFrame, block: int = CLOCK_BLOCK) -> DataFrame:
    """Records appended with a clock behind some earlier record in the log.

    The running maximum of append time in offset order is computed in two
    levels: a window per block of offsets (bounded by ``block`` rows) and a
    prefix maximum over the per-block maxima, which has one row per block.
    No step needs the whole log in one task.
    """
    t = log.select("offset_id", "appended_at", F.floor(F.col("offset_id") / block).alias("_block"))
    blocks = t.groupBy("_block").agg(F.max("appended_at").alias("_block_max"))
    prior = blocks.select("_block", F.max("_block_max").over(
        Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before_block"))
    in_block = t.withColumn("_before_row", F.max("appended_at").over(
        Window.partitionBy("_block").orderBy("offset_id").rowsBetween(Window.unboundedPreceding, -1)))
    joined = in_block.join(prior, "_block", "left")
    prev = F.greatest(F.col("_before_row"), F.col("_before_block"))
    return (joined.where(F.col("appended_at") < prev)
                  .select("offset_id", "appended_at",
                          (F.unix_micros(prev) - F.unix_micros(F.col("appended_at"))).alias("behind_us")))


def feed_quality_report(log: DataFrame) -> DataFrame:
    """Per UTC day of append time: records, rejects by reason, accepted and replays.

    A day's replays are its non-null records minus the first occurrences that
    fall on it, so no record is joined back on its payload bytes: one pass
    counts verdicts per day, and one aggregation over payloads finds each
    first occurrence's day.
    """
    day = utc_day(F.col("appended_at"))
    verdicts = (classify_records(log)
                .groupBy(day.alias("day"))
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count_if(F.col("reason") == UNPARSABLE).alias("unparsable"),
                     F.count_if(F.col("reason") == NO_COMMENT).alias("no_comment"),
                     F.count_if(F.col("reason").isNull()).alias("accepted"),
                     F.count_if(F.col("payload").isNotNull()).alias("_present")))
    firsts = (log.where(F.col("payload").isNotNull())
                 .groupBy("payload").agg(F.min_by("appended_at", "offset_id").alias("_first_at"))
                 .groupBy(utc_day(F.col("_first_at")).alias("day")).agg(F.count(F.lit(1)).alias("_firsts")))
    return (verdicts.join(firsts, "day", "left")
                    .select("day", "records", "unparsable", "no_comment", "accepted",
                            (F.col("_present") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("replayed")))


# Reference SQL: replays and late records need no decoding.
DEDUPE_REPLAYS_SQL = """
SELECT min(offset_id) AS offset_id, arg_min(appended_at, offset_id) AS appended_at, payload,
       count(*) - 1 AS replays
FROM feed_records WHERE payload IS NOT NULL GROUP BY payload
UNION ALL
SELECT offset_id, appended_at, payload, 0 FROM feed_records WHERE payload IS NULL
"""

LATE_RECORDS_SQL = """
WITH r AS (
  SELECT offset_id, appended_at,
         max(appended_at) OVER (ORDER BY offset_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM feed_records
)
SELECT offset_id, appended_at, epoch_us(prev) - epoch_us(appended_at) AS behind_us
FROM r WHERE appended_at < prev
"""
