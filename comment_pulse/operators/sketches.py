"""Bounded-memory summaries: approximate medians, distinct counts and heavy hitters."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10000
# HLL sketch size 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14

# Pandas functions here run on executors; ship them by value so workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_median(df: DataFrame, key: str, value: str, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per key, a value whose rank is within n / accuracy of the middle rank.

    Each group keeps a quantile summary of bounded size instead of every
    distinct value, and summaries merge map-side before the shuffle.
    """
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.percentile_approx(value, 0.5, accuracy).alias(f"median_{value}")))


def approx_distinct(df: DataFrame, key: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per key, a HyperLogLog estimate of distinct ``value``s.

    Sketches have a fixed size, merge across partitions, and count exactly
    while a group has few distinct values.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(key)
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(f"distinct_{value}s")))


def _misra_gries(counters: int, key: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for pdf in batches:
            vc = pdf[key].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * counters:
                counts = _reduce(counts, counters)
        out = _reduce(counts, counters) if counts is not None else pd.Series(dtype="int64")
        yield pd.DataFrame({key: out.index.astype("int64"), "count": out.values.astype("int64")})
    return summarise


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """Keep at most ``counters`` counters: subtract the next largest count."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``support`` of all rows, in one pass of bounded memory.

    Each partition keeps a Misra-Gries summary of ``1 / error`` counters;
    summaries merge by adding counts, and every estimate undercounts by at
    most ``error`` of all rows.  Reported: every key at or above ``support``
    and none below ``support - error``; ``estimated_rows`` lies between the
    true count minus ``error`` times the row count and the true count.
    """
    counters = int(round(1 / error))
    summaries = df.select(key).mapInPandas(_misra_gries(counters, key),
                                           f"{key} BIGINT, count BIGINT")
    total = df.select(F.count(F.lit(1))).scalar()  # reads no column
    merged = (summaries.groupBy(key)
                       .agg(F.sum("count").alias("estimated_rows")))
    return merged.where(F.col("estimated_rows") >= (support - error) * total)
