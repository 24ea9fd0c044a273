"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys with more than ``min_rows`` rows and the number of ``_parts`` of at most that many.

    There are fewer than ``rows / min_rows`` such keys, counted with map-side combining.
    """
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.ceil(F.count(F.lit(1)) / min_rows).alias("_parts"))
    return counted.where("_parts > 1")


def join_splitting_hot_keys(big: DataFrame, lookup: DataFrame, key: str, min_rows: int, how: str = "inner") -> DataFrame:
    """``big.join(lookup, key, how)`` where ``lookup`` has at most one row per key.

    The rows of a hot key are dealt into parts by a hash of the whole row, and its
    lookup row is repeated for each part, so a key holding a third of the rows is
    joined by many tasks. Rows without a key, which match nothing, are spread too.
    """
    parts = F.broadcast(hot_keys(big, key, min_rows))  # one row for each min_rows rows, at most
    row = F.xxhash64(*big.columns)
    dealt = big.join(parts, key, "left").withColumn(
        "_part", F.when(F.col(key).isNull(), row).otherwise(F.pmod(row, F.coalesce("_parts", F.lit(1))))
    )
    last = F.coalesce("_parts", F.lit(1)) - 1
    repeated = lookup.join(parts, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [key, "_part"], how).drop("_part")
