"""Relational operators of the feed, the log, the reports and the model,
each a function from DataFrames to a DataFrame."""
