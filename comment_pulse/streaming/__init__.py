"""Structured Streaming jobs over the message log.

Every job reads the log folder as a file stream, keeps its progress (and any
aggregation state) in a checkpoint, and writes through idempotent sinks, so a
stopped job resumes where it left off and a retried batch changes nothing.
"""
