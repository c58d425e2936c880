"""Reading the labelled training corpus as CSV with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comment_pulse.schemas import TRAINING_SCHEMA

# A quoted field may hold commas; a doubled quote inside it stands for one quote.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_training_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files with a header line, binding columns by position to the
    nine-column schema.  Unparsable labels become null, missing trailing
    fields are null and extra fields are ignored."""
    opts = {**CSV_OPTIONS, **options}
    return spark.read.csv(path, schema=TRAINING_SCHEMA, header=True, **opts)


def parse_training_lines(lines: DataFrame, line_col: str = "line", order_col: str = "line_no",
                         **options: str) -> DataFrame:
    """Parse a table of CSV lines (one record per line) whose first line, in
    ``order_col`` order, is the header.  Same rules as :func:`read_training_csv`;
    ``order_col`` is kept so that callers can fix the row order."""
    opts = {k: v for k, v in {**CSV_OPTIONS, **options}.items() if k != "mode"}
    first = lines.select(F.min(order_col)).first()[0]
    body = lines.where(F.col(order_col) != first) if first is not None else lines
    parsed = body.select(order_col, F.from_csv(F.col(line_col), TRAINING_SCHEMA.simpleString()[7:-1]
                                               .replace(":", " "), opts).alias("_r"))
    return parsed.select(order_col, *[F.col(f"_r.{f.name}").alias(f.name) for f in TRAINING_SCHEMA.fields])


def write_training_csv(records: DataFrame, path: str) -> None:
    """Write corpus records as CSV files that :func:`read_training_csv` reads back;
    every file has the header line."""
    records.select(*TRAINING_SCHEMA.fieldNames()).write.csv(path, header=True, sep=CSV_OPTIONS["sep"],
                                                            quote=CSV_OPTIONS["quote"], escape=CSV_OPTIONS["escape"])
