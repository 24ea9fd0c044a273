"""Reshaping: the weekday-by-hour matrix, melting measures, calendar order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprints.functions.calendar import WEEKDAY_NAMES, day_name

HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]


def day_hour_matrix(cells: DataFrame, measure: str) -> DataFrame:
    """Spread ``(day_no, hour_no, measure)`` cells into seven rows of 24 hour columns.

    Rows run Sunday (1) to Saturday (7) and are always all present; ``h00`` is
    12 AM and ``h23`` is 11 PM. A cell with no input row is NULL. Each hour column is
    one conditional aggregate over the cells of its weekday, so no extra pass is
    needed to discover pivot values.
    """
    spread = cells.groupBy("day_no").agg(
        *[F.max(F.when(F.col("hour_no") == hour, F.col(measure))).alias(name) for hour, name in enumerate(HOUR_COLUMNS)]
    )
    days = cells.sparkSession.range(1, len(WEEKDAY_NAMES) + 1).select(F.col("id").cast("int").alias("day_no"))
    matrix = days.join(spread, "day_no", "left")
    return matrix.select(
        day_name(F.col("day_no")).alias("day"), "day_no", *[F.col(c).cast("bigint").alias(c) for c in HOUR_COLUMNS]
    ).orderBy("day_no")


def unpivot_measures(df: DataFrame, ids: list[str], measures: list[str]) -> DataFrame:
    """One row per input row and measure: the id columns, ``variable`` and ``value``."""
    return df.unpivot(ids, measures, "variable", "value")


def calendar_order(df: DataFrame, reverse_hours: bool = False) -> DataFrame:
    """Order weekday-by-hour rows Sunday to Saturday and 12 AM to 11 PM (or reversed)."""
    hour = F.col("hour_no").desc() if reverse_hours else F.col("hour_no").asc()
    return df.orderBy(F.col("day_no").asc(), hour)
