"""Schemas shared by the feed, the model and the scored index."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of one comment message, in the order the crawler writes them.
MESSAGE_FIELDS = ["message_id", "post_id", "user", "comment", "caption", "image",
                  "timestamp", "likes", "lat", "lng"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.IntegerType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lng", T.FloatType()),
])

# The labelled corpus, bound to CSV columns by position.
TRAINING_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("subjective", T.IntegerType()),
    T.StructField("positive", T.IntegerType()),
    T.StructField("negative", T.IntegerType()),
    T.StructField("ironic", T.IntegerType()),
    T.StructField("lpositive", T.IntegerType()),
    T.StructField("lnegative", T.IntegerType()),
    T.StructField("top", T.IntegerType()),
    T.StructField("comment", T.StringType()),
])

# Columns stored in the scored index: the message without its timestamp,
# keyed by document id, plus the 0/1 prediction.
SCORED_COLUMNS = ["doc_id", "message_id", "post_id", "user", "comment", "caption",
                  "image", "likes", "lat", "lng", "prediction"]

# Raw log records as the relay appends them.
LOG_SCHEMA = T.StructType([
    T.StructField("offset_id", T.LongType()),
    T.StructField("appended_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])
