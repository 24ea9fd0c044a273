"""What visitors do within and across their visits: funnels, referrers and returning visitors.

Requests are first summed up for each visitor and second, before any shuffle, so what a
visitor's windows read is bounded by the time span of the log and not by how many requests a
crawler or an office address sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# First path segments of the steps to a purchase, in order.
FUNNEL_STEPS = ("products", "cart", "checkout")

_DAY = 86_400


def page_of(endpoint: Column) -> Column:
    """The first segment of a request's path, as written."""
    return F.regexp_extract(endpoint, r"^/([^/?#]*)", 1)


def referring_site(referrer: Column) -> Column:
    """Host and port that a referrer names, in lower case; 'direct' without one."""
    site = F.lower(F.regexp_extract(referrer, r"^(?s:.*?)://([^/?#]*)", 1))
    return F.when(site != "", site).otherwise("direct")


def utc_day(time: Column) -> Column:
    """Days from 1970-01-01 to a timestamp, in UTC whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / _DAY).cast("int")


def session_steps(requests: DataFrame, gap_minutes: int = 30, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """One row for each session: ``visitor_id, session_start, referrer`` and a flag for each step.

    Sessions are those of ``operators.weblog.visitor_sessions``. A step is reached by a
    request for its page not earlier than a request that reached the step before it.
    ``referrer`` is that of the first request, of equal times the one with the least line_id.
    """
    page = page_of(F.col("endpoint"))
    moments = requests.where(F.col("event_time").isNotNull()).groupBy("visitor_id", F.unix_micros("event_time").alias("time")).agg(
        F.min(F.struct("line_id", "referrer")).alias("first"), *[F.max(F.coalesce(page == step, F.lit(False))).alias(step) for step in steps]
    )
    by_time = Window.partitionBy("visitor_id").orderBy("time")
    starts = F.coalesce(F.col("time") - F.lag("time").over(by_time) > gap_minutes * 60_000_000, F.lit(True))
    in_order = moments.withColumn("starts", starts.cast("long")).withColumn("session", F.sum("starts").over(by_time))
    so_far = Window.partitionBy("visitor_id", "session").orderBy("time")
    for before, step in zip(steps, steps[1:]):
        in_order = in_order.withColumn(step, F.col(step) & F.max(before).over(so_far))
    return in_order.groupBy("visitor_id", "session").agg(
        F.timestamp_micros(F.min("time")).alias("session_start"),
        F.min(F.struct("time", "first"))["first"]["referrer"].alias("referrer"),
        *[F.max(step).alias(step) for step in steps],
    ).drop("session")


def visitor_funnel(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visitors per UTC day on which their session starts, and how many reach each step in one session."""
    visitors = session_steps(requests, gap_minutes).groupBy(utc_day(F.col("session_start")).alias("day"), "visitor_id").agg(
        *[F.max(step).alias(step) for step in FUNNEL_STEPS]
    )
    product, cart, checkout = FUNNEL_STEPS
    return visitors.groupBy(F.date_from_unix_date("day").alias("day")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(product).alias("product_visitors"),
        F.count_if(cart).alias("cart_visitors"),
        F.count_if(checkout).alias("checkout_visitors"),
    )


def referrer_conversion(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions that each referring site starts, and the share of them that reaches checkout."""
    sessions = session_steps(requests, gap_minutes).withColumn("source", referring_site(F.col("referrer")))
    return sessions.groupBy("source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_if("checkout").alias("checkout_sessions"),
        (F.count_if("checkout") / F.count(F.lit(1))).alias("checkout_rate"),
    )


def page_flow(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``page, next_page, moves, visitors, share``: where sessions go next from each page, NULL where they end.

    Requests for one page in a row are one view of it. Of requests at the same time, those for
    pages that come first in the alphabet count as earlier.
    """
    seen = requests.where(F.col("event_time").isNotNull()).select(
        "visitor_id", F.unix_micros("event_time").alias("time"), F.coalesce(page_of(F.col("endpoint")), F.lit("")).alias("page")
    ).distinct()
    in_order = Window.partitionBy("visitor_id").orderBy("time", "page")
    starts = F.coalesce(F.col("time") - F.lag("time").over(in_order) > gap_minutes * 60_000_000, F.lit(True))
    views = seen.withColumns({"starts": starts, "before": F.lag("page").over(in_order)}).where("starts or page <> before")
    following = F.when(~F.lead("starts").over(in_order), F.lead("page").over(in_order))
    moves = views.withColumn("next_page", following).groupBy("page", "next_page").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("visitor_id").alias("visitors")
    )
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("page")))


def visitor_retention(requests: DataFrame) -> DataFrame:
    """Share of each week's new visitors who come back in each later week.

    Weeks start on Monday, UTC. A visitor's requests are reduced to the weeks that have any
    before they are shuffled.
    """
    monday = F.floor((utc_day(F.col("event_time")) + 3) / 7).cast("int")  # 1970-01-01 was a Thursday
    weeks = requests.where(F.col("event_time").isNotNull()).select("visitor_id", monday.alias("week")).distinct()
    cohorts = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("visitor_id")))
    active = cohorts.groupBy("cohort", (F.col("week") - F.col("cohort")).alias("week_no")).agg(F.count(F.lit(1)).alias("active_visitors"))
    size = F.max(F.when(F.col("week_no") == 0, F.col("active_visitors"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_visitors", size).select(
        F.date_from_unix_date(F.col("cohort") * 7 - 3).alias("cohort_week"), "week_no", "cohort_visitors", "active_visitors",
        (F.col("active_visitors") / F.col("cohort_visitors")).alias("retention"),
    )
