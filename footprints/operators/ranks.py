"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: Column, order: Column, name: str, rows: int, piece_rows: int = 10_000) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each group, in the order of ``order``'s hash.

    A group is dealt out into pieces by that hash, so one that holds a third of all
    rows is numbered by many tasks; the sizes of the pieces, a small table, give each
    piece its first number. ``rows`` is the number of rows of ``df``; equal values of
    ``order`` are numbered next to each other.
    """
    pieces = max(1, rows // piece_rows)
    marked = df.withColumns({"_group": group, "_hash": F.xxhash64(order)}).withColumn("_piece", F.pmod("_hash", F.lit(pieces)))
    sizes = marked.groupBy("_group", "_piece").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_piece", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inner = F.row_number().over(Window.partitionBy("_group", "_piece").orderBy("_hash", order))
    numbered = marked.withColumn("_row", inner).join(starts, ["_group", "_piece"])
    return numbered.withColumn(name, F.col("_start") + F.col("_row") - 1).drop("_group", "_piece", "_hash", "_row", "_start")
