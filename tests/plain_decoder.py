"""A plain-Python decoder of the message log, written independently of the
library, used as a brute-force expectation for the log-derived jobs."""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow.parquet as pq

FIELDS = ["message_id", "post_id", "user", "comment", "caption", "image", "timestamp", "likes", "lat", "lng"]
INTS = {"message_id", "likes"}
FLOATS = {"lat", "lng"}


def _field(obj: dict, name: str):
    if name not in obj:
        return None
    v = obj[name]
    if v is None:
        return None
    if name in INTS:
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        return v if -2**31 <= v < 2**31 else None
    if name in FLOATS:
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        return float(np.float32(v))
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode(payload: bytes | None):
    """(reason, fields) for one payload: reason None means accepted."""
    if payload is None:
        return "unparsable", {f: None for f in FIELDS}
    text = payload.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "unparsable", {f: None for f in FIELDS}
    if not isinstance(obj, dict):
        return "unparsable", {f: None for f in FIELDS}
    fields = {f: _field(obj, f) for f in FIELDS}
    if fields["comment"] is None:
        return "no_comment", fields
    return None, fields


def log_rows(data_dir: str) -> list[dict]:
    t = pq.read_table(f"{data_dir}/feed_records.parquet").to_pylist()
    return sorted(t, key=lambda r: r["offset_id"])


def classified(data_dir: str) -> list[dict]:
    out = []
    for r in log_rows(data_dir):
        reason, fields = decode(r["payload"])
        out.append({"offset_id": r["offset_id"], "appended_at": r["appended_at"], "reason": reason, **fields})
    return out


def standin_rows(data_dir: str, keep_timestamp: bool = False) -> list[dict]:
    """Accepted records, one per distinct ten-field tuple, with the stand-in prediction."""
    seen = {}
    for r in classified(data_dir):
        if r["reason"] is not None:
            continue
        key = tuple(r[f] for f in FIELDS)
        if key in seen:
            continue
        c = r["comment"]
        pred = 1.0 if c and ord(c[0]) % 2 == 1 else 0.0
        row = {"doc_id": hashlib.sha256(repr(key).encode()).hexdigest(),
               **{f: r[f] for f in FIELDS if keep_timestamp or f != "timestamp"}, "prediction": pred}
        seen[key] = row
    return list(seen.values())
