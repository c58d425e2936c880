"""Numbering rows within groups, and per-group limits, without letting one
huge group land on a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comment_pulse.session import checkpoint_root


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def number_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                         name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group in ``order`` (a total order).

    A plain window sends each group to one task, so a group holding a large
    share of the rows stalls the whole stage.  Here the rows are range
    partitioned on (group, order), which splits a hot group over many
    partitions; each piece is numbered locally, and the row counts of the
    earlier pieces of the same group are added back.  Only groups cut by a
    partition boundary need such an offset: at most two per partition, so
    that table is bounded by the partition count and is broadcast.  The
    partitioned rows are checkpointed, which also cuts the lineage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both branches below must see the same pieces, so the range-partitioned
    # rows are written once to the shared checkpoint folder; re-running the
    # range exchange could sample different boundaries.
    ranged = (df.repartitionByRange(n, *_cols(group), *order)
                .withColumn("_piece", F.spark_partition_id())
                .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_piece").orderBy(*order)) - 1)
    pieces = ranged.groupBy(*group, "_piece").agg(F.count(F.lit(1)).alias("_rows"))
    by_group = Window.partitionBy(*group)
    offsets = (pieces
               .withColumn("_pieces", F.count(F.lit(1)).over(by_group))
               .where(F.col("_pieces") > 1)
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(
                   by_group.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(*group, "_piece", "_offset"))
    joined = local.join(F.broadcast(offsets), [*group, "_piece"], "left")
    position = (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")
    return joined.select(*df.columns, position.alias(name))


def limit_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column], limit: int,
                        name: str = "position") -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 0 in ``name``.

    ``limit == 0`` keeps nothing and a negative limit keeps everything.  Spark
    turns the filter on ``row_number() <= limit`` into a partial group limit
    before the shuffle, up to the size set by
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if limit < 0:
        return number_within_groups(df, group, order, name)
    if limit == 0:
        return df.where(F.lit(False)).withColumn(name, F.lit(0).cast("int"))
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (df.withColumn("_rn", rn).where(F.col("_rn") <= limit)
              .withColumn(name, (F.col("_rn") - 1).cast("int")).drop("_rn"))


def rank_all(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank every row 1, 2, ... in ``order`` (a total order) without moving all
    rows to one task: a range-partitioned sort numbered piecewise."""
    numbered = number_within_groups(df, [], order, name="_pos")
    return numbered.withColumn(name, (F.col("_pos") + 1).cast("int")).drop("_pos")
