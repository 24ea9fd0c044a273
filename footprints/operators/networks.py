"""Networks in the comment archive: authors who answer each other, communities that share authors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from footprints.operators.comments import latest_rows, parent_comment_id
from footprints.operators.skew import join_splitting_hot_keys
from footprints.session import drop_stored, store_table

# Influence that flows along replies; the rest is given to all authors alike.
DAMPING = 0.85
# Rounds of passing influence on between two stored tables.
ROUNDS_STORED = 4


def is_named(author: Column) -> Column:
    """Whether a comment still has an author."""
    return author.isNotNull() & (author != "[deleted]")


def reply_network(comments: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """``author, answered, replies``: how often each author answers each other one.

    Replies are counted per parent and author before they meet the parent, and parents
    with more than ``hot_rows`` repliers are dealt out over tasks.
    """
    unique = latest_rows(comments, ["parent_id", "author"]).where(is_named(F.col("author")))
    given = unique.groupBy(parent_comment_id(F.col("parent_id")).alias("id"), "author").agg(F.count(F.lit(1)).alias("replies"))
    parents = unique.select("id", F.col("author").alias("answered"))
    met = join_splitting_hot_keys(given.where(F.col("id").isNotNull()), parents, "id", hot_rows).where("author <> answered")
    return met.groupBy("author", "answered").agg(F.sum("replies").alias("replies"))


def author_influence(network: DataFrame, error: float = 0.008) -> DataFrame:
    """``author, replies_given, replies_received, influence`` from a network of replies.

    Influence is the share of time that a walker spends with an author who passes from
    author to answered author in proportion to the replies, or jumps to any author with a
    chance of 15 % and from authors who answer nobody. Since such jumps go to all alike,
    they only scale the result: it is enough to add up what arrives over 0, 1, 2 ... replies,
    starting with 1 for each author, and to divide by the total.

    Every value is within ``error`` of the exact one, relative to it. The rounds end when what
    is still to arrive is known to be small, either for every author by the slowest decline
    from one group of rounds to the next, or for all authors together. Every group of rounds
    is stored in the shared folder. Joins on authors with very many partners are split by
    Spark's adaptive execution.
    """
    network = store_table(network, "reply-network")
    given = network.groupBy("author").agg(F.sum("replies").alias("replies_given"))
    received = network.groupBy(F.col("answered").alias("author")).agg(F.sum("replies").alias("replies_received"))
    authors = store_table(given.join(received, "author", "full").na.fill(0), "reply-authors")
    shares = network.join(given, "author").select("author", "answered", (DAMPING * F.col("replies") / F.col("replies_given")).alias("share"))
    shares = store_table(shares, "reply-shares")
    state = store_table(authors.select("author", F.lit(1.0).alias("total"), F.lit(1.0).alias("arrived")), "influence")
    while True:
        arrived, nothing = state.select("author", "arrived"), F.lit(0.0)
        added = state.select("author", "total", nothing.alias("recent"), F.col("arrived").alias("before"), nothing.alias("arrived"))
        for step in range(ROUNDS_STORED):
            passed = shares.join(arrived, "author").groupBy("answered").agg(F.sum(F.col("share") * F.col("arrived")).alias("arrived"))
            arrived = passed.where("arrived > 0").select(F.col("answered").alias("author"), "arrived")
            last = F.col("arrived") if step == ROUNDS_STORED - 1 else nothing
            added = added.union(arrived.select("author", "arrived", "arrived", nothing, last))
        seen = Observation()
        added = added.groupBy("author").agg(*[F.sum(c).alias(c) for c in ("total", "recent", "before", "arrived")]).observe(
            seen, F.max(F.try_divide("arrived", "before")).alias("kept"), F.max(F.col("recent") / F.col("total")).alias("share"), F.sum("arrived").alias("rest")
        )
        following = store_table(added.select("author", "total", "arrived"), "influence")
        drop_stored(state)
        state = following
        kept, share, rest = (seen.get[name] or 0.0 for name in ("kept", "share", "rest"))
        # each later group of rounds brings an author at most ``kept`` times what the one before it brought
        if (kept < 1 and share * kept / (1 - kept) <= error) or rest * DAMPING / (1 - DAMPING) <= error:
            break
    total = state.agg(F.sum("total")).scalar()
    return authors.join(state, "author").select("author", "replies_given", "replies_received", (F.col("total") / total).alias("influence"))


def community_overlap(comments: DataFrame, k: int = 10, active: int = 200) -> DataFrame:
    """``subreddit, rank, neighbour, shared, similarity``: the ``k`` communities with the most similar authors.

    Similarity is the number of shared authors over that of all authors of the two.
    Communities meet through each author who writes in several. The communities of an author
    with more than ``active`` are dealt into parts that meet all of them in different tasks,
    so that nobody is left out. Shared authors are counted before the shuffle, and of the
    pairs only the ``k`` best of each community and task are moved on.
    """
    members = comments.where(F.col("subreddit").isNotNull() & is_named(F.col("author"))).select("subreddit", "author").distinct()
    members = store_table(members, "community-members")
    sizes = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"))
    parts = members.groupBy("author").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("author", F.ceil(F.col("n") / active).cast("int").alias("parts"))
    several = members.join(parts, "author")
    left = several.select("author", F.pmod(F.xxhash64("subreddit"), "parts").cast("int").alias("part"), "subreddit")
    right = several.select("author", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("subreddit").alias("neighbour"))
    pairs = left.join(right, ["author", "part"]).where("subreddit < neighbour").groupBy("subreddit", "neighbour").agg(F.count(F.lit(1)).alias("shared"))
    both = pairs.join(sizes, "subreddit").join(sizes.toDF("neighbour", "others"), "neighbour").select(
        "subreddit", "neighbour", "shared", (F.col("shared") / (F.col("authors") + F.col("others") - F.col("shared"))).alias("similarity")
    )
    ways = F.array(F.struct("subreddit", "neighbour"), F.struct(F.col("neighbour").alias("subreddit"), F.col("subreddit").alias("neighbour")))
    each = both.select(F.explode(ways).alias("way"), "shared", "similarity").select("way.*", "shared", "similarity")
    best = Window.partitionBy("subreddit").orderBy(F.col("similarity").desc(), "neighbour")
    return each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("subreddit", "rank", "neighbour", "shared", "similarity")
