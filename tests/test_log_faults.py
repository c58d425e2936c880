"""Log tables in several files, late files, strict decoding and empty results.

The payloads are made up for the tests, some of them deliberately malformed.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comment_pulse.functions.codec import decode_message, document_id
from comment_pulse.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA
from comment_pulse.sources.tables import read_table


@pytest.mark.parametrize("text,accepted", [
    ('{"comment": "a"}', True), ('{"comment": "a"} trailing', False), ('{"comment": "a"}{"comment": "b"}', False),
    ("{'comment': 'a'}", False), ('["a"]', False), ("", False), ("null", False), ('[{"comment": "a"}]', False),
    ('{"comment": "a"}]', False), ('{"comment": "a"}] x', False), ('{"comment": "a"}}', False), ('{"comment": "a"},{"x": 1}', False),
    ('{"comment": "a", "x": 1, "x": 2}', True), (' {"comment": "a", "likes": "7", "z": [{}]}\n', True)])
def test_only_one_whole_json_object_is_decoded(spark, text, accepted):
    rows = spark.createDataFrame([(text,), ("{}",)], "text string").select(decode_message(F.col("text")).alias("m")).collect()
    assert (rows[0]["m"] is not None) == accepted and (not accepted or rows[0]["m"]["comment"] == "a")
    assert rows[1]["m"].asDict() == dict.fromkeys(MESSAGE_FIELDS)


def test_non_numeric_coordinates_are_null(spark):
    row = spark.createDataFrame([('{"comment": "a", "lat": "NaN"}',)], "t string").select(decode_message(F.col("t")).alias("m")).first()
    assert row["m"]["comment"] == "a" and row["m"]["lat"] is None


def test_zero_and_minus_zero_share_an_id(spark):
    rows = [tuple(zero if f in ("lat", "lng") else None for f in MESSAGE_FIELDS) for zero in (0.0, -0.0)]
    assert spark.createDataFrame(rows, MESSAGE_SCHEMA).select(document_id()).distinct().count() == 1
