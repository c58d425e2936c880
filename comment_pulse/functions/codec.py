"""Encoding and decoding of comment messages, all with built-in JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comment_pulse.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA

# Write nulls out so every message carries all ten keys.
JSON_WITH_NULLS = {"ignoreNullFields": "false"}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARK = "_end"
MARKED_SCHEMA = T.ArrayType(T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(END_MARK, T.StringType())]))


def payload_text(payload: Column) -> Column:
    """UTF-8 text of log bytes; each invalid sequence becomes U+FFFD instead of
    failing the record."""
    return F.make_valid_utf8(payload.cast("string"))


def decode_message(text: Column) -> Column:
    """Typed message struct from JSON text, null unless the whole text is one JSON object.

    Unknown keys are ignored; a missing, null or mistyped field is null while the others
    survive, so an object without known fields gives a struct of nulls.
    """
    # Parsers stop after a first value.  Here the text is followed by an object that holds
    # the text's hash: only if that is read as the second and last value is nothing left over.
    mark = F.xxhash64(text).cast("string")
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"'), mark, F.lit('"}]')), MARKED_SCHEMA, STRICT_JSON)
    # Bound to a variable, the parsed values are used three times but worked out once.
    return F.transform(F.array(values), lambda v: F.when(
        (F.size(v) == 2) & (v[1][END_MARK] == mark), v[0].dropFields(END_MARK)))[0]


def encode_message(*fields: str) -> Column:
    """One JSON object holding the given message fields, nulls written as null."""
    names = list(fields) or MESSAGE_FIELDS
    return F.to_json(F.struct(*[F.col(f) for f in names]), JSON_WITH_NULLS)


def document_id(*fields: str) -> Column:
    """Stable id of a message: SHA-256 of its ten fields written as JSON.

    Equal fields (null matching null) give equal ids in every run and on every
    machine, whatever the offset, batch or restart that delivered them.  Adding
    zero makes the coordinate -0.0 equal to 0.0.
    """
    names = list(fields) or MESSAGE_FIELDS
    values = [(F.col(f) + F.lit(0.0)).cast("float").alias(f) if f in ("lat", "lng") else F.col(f) for f in names]
    return F.sha2(F.to_json(F.struct(*values), JSON_WITH_NULLS), 256)


def standin_prediction(comment: Column) -> Column:
    """A deterministic stand-in for the model: 1.0 when the first character's
    code point is odd, else 0.0 (an empty comment gives 0.0).  It is not
    sentiment; it gives reports an exact, model-free expectation."""
    first = F.ascii(comment)
    return F.when((F.length(comment) > 0) & (first % 2 == 1), F.lit(1.0)).otherwise(F.lit(0.0))
