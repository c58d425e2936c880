"""Comment sentiment analytics on Spark.

The library shapes crawled posts and comments into a flat message feed,
decodes and validates the message log, trains and applies a text-to-sentiment
model with Spark MLlib, stores scored messages under stable document ids and
reports which accounts and posts are best received.  Every job is a
DataFrame-to-DataFrame function, so Catalyst plans it and the same code runs
in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
