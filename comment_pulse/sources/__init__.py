"""Readers and writers: the project tables, the message log, the training CSV
and the keyed scored index."""
