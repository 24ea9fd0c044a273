"""Comment-archive reports over the typed comment rows of ``sources.comments``.

All reports group on small keys (year, weekday, hour, score, community) and rely
on partial aggregation, so a community holding a third of the archive costs one
map-side counter per task rather than a hot shuffle partition. Top-k reports use
``orderBy().limit()`` or a ranked window with a ``rank <= k`` filter, which Spark
turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from footprints.functions.calendar import (
    day_name,
    day_number,
    epoch_date,
    hour_label,
    hour_of_day,
    local_epoch_seconds,
)
from footprints.operators.weblog import ranked_top
from footprints.operators.skew import join_splitting_hot_keys
from footprints.session import new_run_dir

PACIFIC = "America/Los_Angeles"


def body_length(body: Column) -> Column:
    """Length in Unicode code points; NULL stays NULL."""
    return F.char_length(body)


def comments_per_year(comments: DataFrame) -> DataFrame:
    """Comments per UTC year; comments without a time form one NULL-year row."""
    return comments.groupBy("year").agg(F.count(F.lit(1)).alias("comments"))


def comments_per_weekday(comments: DataFrame, year: int = 2014) -> DataFrame:
    """Comments per UTC weekday for one year (1 = Sunday)."""
    chosen = comments.where(F.col("year") == year).select(day_number(epoch_date(F.col("created_utc"))).alias("day_no"))
    counted = chosen.groupBy("day_no").agg(F.count(F.lit(1)).alias("comments"))
    return counted.select(day_name(F.col("day_no")).alias("day"), F.col("day_no").cast("int").alias("day_no"), "comments")


def _local_day_hour(comments: DataFrame, year: int, zone: str) -> DataFrame:
    """Rows of one UTC year with their weekday and hour in ``zone`` wall time.

    The year is chosen on UTC time before the shift, so the first hours of
    1 January UTC count as 31 December local time of the same selection.
    """
    chosen = comments.where(F.col("year") == year)
    local = local_epoch_seconds(F.col("created_utc"), zone)
    return chosen.select(
        "score",
        day_number(epoch_date(local)).cast("int").alias("day_no"),
        hour_of_day(local).alias("hour_no"),
    )


def _labelled(df: DataFrame, measure: str) -> DataFrame:
    return df.select(
        day_name(F.col("day_no")).alias("day"),
        hour_label(F.col("hour_no")).alias("hour"),
        "day_no",
        "hour_no",
        measure,
    )


def high_score_by_day_hour(
    comments: DataFrame, year: int = 2014, threshold: int = 1000, zone: str = PACIFIC
) -> DataFrame:
    """Comments scoring at least ``threshold`` per local weekday and hour of one year.

    Every (weekday, hour) cell holding a comment of the year is kept, with 0 when
    none of its comments reaches the threshold; NULL scores never count.
    """
    cells = _local_day_hour(comments, year, zone).groupBy("day_no", "hour_no").agg(
        F.count_if(F.coalesce(F.col("score") >= threshold, F.lit(False))).alias("score_gt_1k")
    )
    return _labelled(cells, "score_gt_1k")


def activity_by_day_hour(comments: DataFrame, year: int = 2014, zone: str = PACIFIC) -> DataFrame:
    """All comments of one year per local weekday and hour."""
    cells = _local_day_hour(comments, year, zone).groupBy("day_no", "hour_no").agg(
        F.count(F.lit(1)).alias("comments")
    )
    return _labelled(cells, "comments")


def length_by_score(
    comments: DataFrame, years: tuple[int, ...] = (2010, 2011, 2012), low: int = -200, high: int = 2000
) -> DataFrame:
    """Mean body length, its standard error and the comment count per score.

    The standard error is the sample deviation of the lengths over the square root
    of the number of comments with that score (bodies that are NULL count in the
    denominator only); it is NULL when fewer than two lengths are known.
    """
    chosen = comments.where(F.col("year").isin(list(years)) & F.col("score").between(low, high))
    length = body_length(F.col("body"))
    stats = chosen.groupBy("score").agg(
        F.avg(length).alias("avg_comment_length"),
        F.stddev_samp(length).alias("_sd"),
        F.count("score").alias("num_comments"),
    )
    return stats.select(
        "score",
        "avg_comment_length",
        F.try_divide(F.col("_sd"), F.sqrt("num_comments")).alias("se_comment_length"),
        "num_comments",
    )


def top_communities(comments: DataFrame, year: int = 2014, k: int = 20) -> DataFrame:
    """The ``k`` communities with most comments in one year; ties by name, NULL first."""
    counted = comments.where(F.col("year") == year).groupBy("subreddit").agg(F.count(F.lit(1)).alias("num_comments"))
    top = ranked_top(counted, k, [F.col("num_comments").desc(), F.col("subreddit").asc_nulls_first()])
    return top.select("rank", "subreddit", "num_comments")


def top_communities_by_year(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active communities of every year.

    ``row_number() <= k`` over a per-year window is planned with a partial group
    limit before the shuffle, so a year's full community list never meets in one
    task; only ``k`` candidates per year and partition move.
    """
    counted = (
        comments.where(F.col("year").isNotNull())
        .groupBy("year", "subreddit")
        .agg(F.count(F.lit(1)).alias("num_comments"))
    )
    order = Window.partitionBy("year").orderBy(F.col("num_comments").desc(), F.col("subreddit").asc_nulls_first())
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "subreddit", "num_comments")


def latest_rows(comments: DataFrame, columns: list[str]) -> DataFrame:
    """``id`` and ``columns``, one row per non-null id: the copy with the greatest ``retrieved_on``, then ``record_id``."""
    copies = comments.where(F.col("id").isNotNull()).groupBy("id")
    best = copies.agg(F.max(F.struct("retrieved_on", "record_id", F.struct(*columns).alias("row"))).alias("c"))
    return best.select("id", "c.row.*")


def parent_comment_id(parent_id: Column) -> Column:
    """The id of the comment that a reply answers; NULL for comments on a post."""
    return F.when(parent_id.startswith("t1_"), F.substring(parent_id, 4, 1 << 30))


def reply_rate_by_controversy(comments: DataFrame) -> DataFrame:
    """How often controversial and other comments receive replies.

    Replies are first counted per parent (map-side combined, so a thread with a
    million replies is one counter per task), then joined to the comments on id.
    """
    unique = latest_rows(comments, ["parent_id", "controversiality"])
    replies = (
        unique.select(parent_comment_id(F.col("parent_id")).alias("id"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("replies"))
    )
    joined = unique.select("id", "controversiality").join(replies, "id", "left")
    stats = joined.groupBy("controversiality").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("replies") > 0).alias("replied"),
        F.coalesce(F.sum("replies"), F.lit(0)).alias("_replies"),
    )
    return stats.select(
        "controversiality",
        "comments",
        "replied",
        (F.col("replied") / F.col("comments")).alias("reply_rate"),
        (F.col("_replies") / F.col("comments")).alias("avg_replies"),
    )


def reply_latency(comments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Seconds from a comment to its first reply, per community and year of the comment.

    Over the newest copy of each comment id, the earliest reply time is computed per
    parent first (map-side combined, so a hot thread is one value per task) and then
    joined to the parents. Replies timed before their parent count with latency 0.
    """
    unique = latest_rows(comments, ["parent_id", "created_utc", "year", "subreddit"])
    first_reply = (
        unique.select(parent_comment_id(F.col("parent_id")).alias("id"), "created_utc")
        .where(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
        .groupBy("id")
        .agg(F.min("created_utc").alias("first_reply_utc"))
    )
    answered = unique.where(F.col("created_utc").isNotNull()).join(first_reply, "id")
    latency = F.greatest(F.col("first_reply_utc") - F.col("created_utc"), F.lit(0))
    return answered.groupBy("subreddit", "year").agg(
        F.count(F.lit(1)).alias("answered_comments"),
        F.avg(latency).alias("mean_seconds"),
        F.percentile_approx(latency, 0.5, accuracy).alias("median_seconds"),
    )


def thread_depth(
    comments: DataFrame, work_dir: str | None = None, hot_rows: int = 1_000_000
) -> DataFrame:
    """Depth in its reply thread and top-level ancestor of every comment.

    Pointer jumping: every unresolved comment keeps a pointer to an ancestor and the
    distance to it, and each round replaces the pointer with the ancestor's own
    pointer, doubling the distance covered. A chain of length L resolves in about
    log2(L) rounds of one join each. A comment on a post (``t3_`` parent) has depth 1
    and is its own root; a chain ending at a missing, NULL or foreign parent, or
    running into a loop, gives NULL. The comments that a round moves are written as a Parquet
    table below ``work_dir`` (default: a fresh folder in the shared checkpoint
    folder) and read back, so the plan never grows with the number of rounds and a
    lost executor only costs the current round.

    A comment with millions of direct replies is a hot key on the pointer side of
    the join. The pointers to such an ancestor are dealt into parts of about ``hot_rows``,
    so no task receives a whole hot thread.
    """
    spark = comments.sparkSession
    work_dir = work_dir or new_run_dir(spark, "thread_depth")
    on_post, parent = F.col("parent_id").startswith("t3_"), parent_comment_id(F.col("parent_id"))
    state = latest_rows(comments, ["parent_id"]).select(
        "id",
        F.when(on_post, F.lit("done")).when(parent.isNotNull(), F.lit("open")).otherwise(F.lit("broken")).alias("status"),
        parent.alias("anc"),
        F.lit(1).alias("dist"),
        F.when(on_post, F.col("id")).alias("root_id"),
        F.when(on_post, F.lit(1)).alias("depth"),
    )
    paths = [f"{work_dir}/step-0"]
    pointers, open_count = _materialize(state, paths[0])
    for round_no in count(1):
        # a comment is written once more in every round that moves it; where it is not open, that is its last row
        settled = spark.read.schema(_STATE_SCHEMA).parquet(*paths).where(F.col("status") != "open")
        state = settled.unionByName(pointers)
        if open_count == 0:
            break
        ahead = state.select(
            F.col("id").alias("anc"),
            F.col("status").alias("a_status"),
            F.col("anc").alias("a_anc"),
            F.col("dist").alias("a_dist"),
            F.col("root_id").alias("a_root"),
            F.col("depth").alias("a_depth"),
        )
        # no ancestor can be hot while fewer than hot_rows pointers remain
        if open_count >= hot_rows:
            linked = join_splitting_hot_keys(pointers, ahead, "anc", hot_rows, "left")
        else:
            linked = pointers.join(ahead, "anc", "left")
        moved = linked.select(
            "id",
            F.coalesce("a_status", F.lit("broken")).alias("status"),  # the ancestor may be missing
            F.when(F.col("a_status") == "open", F.col("a_anc")).alias("anc"),
            F.when(F.col("a_status") == "open", F.col("dist") + F.col("a_dist")).alias("dist"),
            F.when(F.col("a_status") == "done", F.col("a_root")).alias("root_id"),
            F.when(F.col("a_status") == "done", F.col("dist") + F.col("a_depth")).alias("depth"),
        )
        paths.append(f"{work_dir}/step-{round_no}")
        pointers, still_open = _materialize(moved, paths[-1])
        if still_open == open_count:
            break  # no comment resolved this round: the rest lead into loops
        open_count = still_open
    resolved = F.col("status") == "done"
    return state.select(
        "id",
        F.when(resolved, F.col("depth")).cast("int").alias("depth"),
        F.when(resolved, F.col("root_id")).alias("root_id"),
    )


def conversation_summary(comments: DataFrame) -> DataFrame:
    """Size, authors, depth and duration of the conversation under each post.

    Repeated comments count once, in their latest copy. Comments of unknown depth, such as
    answers to missing ones, count in everything but the depth.
    """
    placed = latest_rows(comments, ["link_id", "author", "created_utc"]).where(F.col("link_id").isNotNull()).join(thread_depth(comments), "id")
    return placed.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct(F.when(F.col("author") != "[deleted]", F.col("author"))).alias("authors"),
        F.count_if(F.col("depth") == 1).alias("top_level"),
        F.max("depth").alias("max_depth"),
        (F.max("created_utc") - F.min("created_utc")).alias("duration_seconds"),
    )


_STATE_SCHEMA = "id string, status string, anc string, dist int, root_id string, depth int"


def _materialize(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the comments that a round moved, cutting the lineage; return those still open.

    Their number is observed while writing, so it costs no extra pass.
    """
    observed = Observation()
    df.observe(observed, F.count_if(F.col("status") == "open").alias("open")).write.parquet(path)
    written = df.sparkSession.read.schema(_STATE_SCHEMA).parquet(path)
    return written.where(F.col("status") == "open"), int(observed.get["open"])


def approx_length_quantiles(comments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile body length per community.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank error
    1/accuracy), so no group is ever sorted whole and the partial sketches combine
    map-side. Returned values are lengths that occur in the group.
    """
    lengths = comments.where(F.col("body").isNotNull()).select("subreddit", body_length(F.col("body")).alias("len"))
    stats = lengths.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n_bodies"),
        F.percentile_approx("len", [0.5, 0.9], accuracy).alias("q"),
    )
    return stats.select(
        "subreddit", "n_bodies", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_community_authors(comments: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct authors per community with HyperLogLog++."""
    named = comments.where(F.col("author").isNotNull() & (F.col("author") != "[deleted]"))
    return named.groupBy("subreddit").agg(F.approx_count_distinct("author", rsd).alias("approx_authors"))
