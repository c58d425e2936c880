"""Column-level functions built from Spark's built-in expressions only, so
they stay inside whole-stage code generation."""
