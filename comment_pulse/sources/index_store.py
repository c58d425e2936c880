"""The scored index and other keyed or replaceable tables on plain Parquet.

Nothing here deletes data.  A keyed table is a folder of batch partitions
in which every write lands in its own ``written_at`` sub-partition; reading
resolves each key to its row from the newest batch and, within a batch, the
newest write.  So a retried or replayed batch changes nothing, and a
partial write never hides a complete one.  A replaceable table (report,
full index rebuild) gets a new ``version`` folder per write.  The small table
``finished`` beside them names each version once it is complete, and readers
take the newest one named there; an earlier version stays readable until the
owner of the folder removes it.

Compacting a keyed table writes its current rows as one batch into a new store
inside the folder.  From then on batches are written to and read from that
store alone, so no superseded batch is listed or read again.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COL = "batch_id"
WRITE_COL = "written_at"
VERSIONS = "version"
FINISHED = "finished"
COMPACTED = "_compacted"
COMPACTED_BATCH = -1    # older than any batch that follows


def _stamp() -> int:
    """Microseconds since the epoch: orders writes of the same batch."""
    return time.time_ns() // 1000


def current_store(spark: SparkSession, target: str) -> str:
    """The folder that holds the batches of the keyed table at ``target``: the
    newest compacted store, or ``target`` itself if there is none."""
    finished = f"{target}/{COMPACTED}/{FINISHED}"
    try:
        # Named twice, since Spark logs a stack trace when a single path is missing.
        stores = spark.read.schema("store STRING").parquet(finished, finished)
    except AnalysisException:
        return target
    return f"{target}/{COMPACTED}/{stores.agg(F.max('store')).first()[0]}"


def compact(rows: DataFrame, target: str) -> None:
    """Make ``rows``, one per key, the whole keyed table at ``target``.

    The new store counts only once it is complete, so a failure leaves the old
    table as it was; later batches upsert into the new one.  Nothing else may
    write to the table meanwhile, so run this between the batches of a stream
    or while it is stopped.  Without rows, the table stays as it is.
    """
    spark, stamp = rows.sparkSession, _stamp()
    store = f"store-{stamp:020d}"
    columns = {BATCH_COL: F.lit(COMPACTED_BATCH).cast("long"), WRITE_COL: F.lit(stamp).cast("long")}
    rows.withColumns(columns).write.partitionBy(*columns).parquet(f"{target}/{COMPACTED}/{store}")
    try:
        spark.read.parquet(f"{target}/{COMPACTED}/{store}")
    except AnalysisException:  # no row, no file
        return
    spark.createDataFrame([(store,)], "store STRING").coalesce(1).write.mode("append").parquet(
        f"{target}/{COMPACTED}/{FINISHED}")


def write_batches(df: DataFrame, target: str, key: Sequence[str] | str, batch_col: str = BATCH_COL) -> None:
    """Append rows tagged with ``batch_col`` as a new write of their batches.

    Within a batch one row per key is kept.  Earlier writes are left in
    place; readers prefer this write for the batches it contains.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [c for c in [*keys, batch_col] if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks column(s) {missing}")
    stamped = df.dropDuplicates([*keys, batch_col]).withColumn(WRITE_COL, F.lit(_stamp()).cast("long"))
    stamped.write.mode("append").partitionBy(batch_col, WRITE_COL).parquet(current_store(df.sparkSession, target))


def write_batch(df: DataFrame, target: str, key: Sequence[str] | str, batch_id: int) -> None:
    """Upsert one batch, e.g. from a streaming ``foreachBatch``."""
    write_batches(df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), target, key)


def latest_writes(spark: SparkSession, target: str, batch_col: str = BATCH_COL) -> DataFrame:
    """Rows of the newest write of every batch (earlier writes of a batch are
    superseded as a whole).  The per-batch maxima are one row per batch, so they go to
    every task; shuffling by batch would bring a large batch into one task."""
    stored = spark.read.parquet(current_store(spark, target))
    newest = stored.groupBy(batch_col).agg(F.max(WRITE_COL).alias("_newest"))
    return (stored.join(F.broadcast(newest), batch_col, "inner")
                  .where(F.col(WRITE_COL) == F.col("_newest")).drop("_newest"))


def read_current(spark: SparkSession, target: str, key: Sequence[str] | str, columns: Sequence[str] | None = None,
                 batch_col: str = BATCH_COL, version: Sequence[str] = ()) -> DataFrame:
    """The table as of its newest writes: per key, the row of the greatest
    (batch, write time), or before that of the greatest ``version`` columns."""
    keys = [key] if isinstance(key, str) else list(key)
    stored = spark.read.parquet(current_store(spark, target))
    cols = list(columns) if columns else [c for c in stored.columns if c not in (batch_col, WRITE_COL)]
    rest = [c for c in cols if c not in keys]
    order = F.struct(*version, batch_col, WRITE_COL)
    picked = stored.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*cols)


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``target`` and read the
    table back as of that version."""
    spark = df.sparkSession
    version = f"v{_stamp():020d}"
    df.write.mode("errorifexists").parquet(f"{target}/{VERSIONS}={version}")
    (spark.createDataFrame([(version, df.schema.json())], "version STRING, columns STRING").coalesce(1)
          .write.mode("append").parquet(f"{target}/{FINISHED}"))
    return read_latest_version(spark, target)


def read_latest_version(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version of a replaceable table, which may be empty."""
    newest = spark.read.parquet(f"{target}/{FINISHED}").orderBy(F.desc("version")).first()
    schema = StructType.fromJson(json.loads(newest["columns"]))
    return spark.read.schema(schema).parquet(f"{target}/{VERSIONS}={newest['version']}")


def overwrite_documents(df: DataFrame, target: str, id_col: str = "doc_id") -> DataFrame:
    """Replace the whole index at ``target`` with one row per ``id_col``.

    Input without the id column is rejected before anything is written, and
    the new version only becomes current once it is complete, so the old
    index stays intact on failure.  Returns the index read back.
    """
    if id_col not in df.columns:
        raise ValueError(f"input lacks the id column {id_col!r}")
    return replace_table(df.dropDuplicates([id_col]), target)


def write_search_index(df: DataFrame, index: str, nodes: str, id_col: str = "doc_id") -> None:
    """Bulk-write documents to a search index keyed by ``id_col``, so a
    repeated id replaces its document (the search connector must be on the
    classpath)."""
    if id_col not in df.columns:
        raise ValueError(f"input lacks the id column {id_col!r}")
    (df.write.format("org.elasticsearch.spark.sql").option("es.nodes", nodes)
       .option("es.mapping.id", id_col).mode("append").save(index))
