"""How long the routes of a site take to answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERCENTS = (50, 95, 99)
# Durations are first counted by their leading bits, so that a route has few such ranges.
LEADING_BITS = 10


def route_of(endpoint: Column) -> Column:
    """A path without its query, in which ``*`` stands for each segment with a digit."""
    return F.regexp_replace(F.regexp_extract(endpoint, r"^[^?#]*", 0), r"(?<![^/])[^/0-9]*+[0-9][^/]*", "*")


def range_of(duration: Column) -> Column:
    """The start of the range of like durations that one lies in."""
    dropped = F.greatest(F.length(F.bin(duration)) - LEADING_BITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", duration, dropped), dropped)


def response_times(log: DataFrame, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """``route, requests, p50, p95, p99, slowest`` of a parsed log, in the unit of its durations.

    A percentile is the smallest duration that at least so many percent of the requests do
    not exceed. Requests are counted per route and duration before they are shuffled; the
    counts of ranges tell in which range a percentile lies, and only such ranges are sorted,
    so a route that gets most requests is no burden to one task. Requests without a whole
    number as duration are left out.
    """
    duration = F.when(F.col("duration").rlike(r"^[0-9]+\z"), F.col("duration").try_cast("bigint"))
    timed = log.where("parsed").select(route_of(F.col("endpoint")).alias("route"), duration.alias("duration")).where("duration is not null")
    counts = timed.groupBy("route", "duration").agg(F.count(F.lit(1)).alias("n")).withColumn("range", range_of(F.col("duration")))
    ranges = counts.groupBy("route", "range").agg(F.sum("n").alias("n"), F.max("duration").alias("slowest"))
    route = Window.partitionBy("route")
    ranges = ranges.withColumns({
        "requests": F.sum("n").over(route), "up_to": F.sum("n").over(route.orderBy("range")), "slowest": F.max("slowest").over(route)
    }).withColumn("before", F.col("up_to") - F.col("n"))

    def reached(rows: Column, percent: int) -> Column:
        return 100 * rows >= percent * F.col("requests")

    holds = [reached(F.col("up_to"), p) & ~reached(F.col("before"), p) for p in percents]
    wanted = ranges.select("route", "range", "requests", "slowest", "before", F.array(*holds).alias("holds")).where(F.exists("holds", lambda h: h))
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy("route", "range").orderBy("duration"))
    found = counts.join(wanted, ["route", "range"]).withColumn("so_far", so_far)
    return found.groupBy("route").agg(
        F.first("requests").alias("requests"),
        *[F.min(F.when(F.col("holds")[i] & reached(F.col("so_far"), p), F.col("duration"))).alias(f"p{p}") for i, p in enumerate(percents)],
        F.first("slowest").alias("slowest"),
    )
