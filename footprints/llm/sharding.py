"""Deal documents into shards of even size that keep linked documents together.

Balanced label propagation: every document starts in a shard that follows from its id.
In each round the groups of linked documents that are still spread out ask for the shard
that holds most of their members and has room for all of them, and each shard lets in as
many as its quota allows, the largest first. Large groups move before small ones, so that
only a group that no shard can hold is cut, into as few pieces as the room allows.
Documents without links fill the rest, so that counts differ by one at most.

A group is one row in each round, however many documents it has, and the rounds are
stored in the shared folder. Only the room of each shard passes through the driver.

Defined results: a NULL text counts as an empty one, and equal texts are linked; rows
that repeat a document get a place each; shards of an empty table are empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footprints.operators.ranks import number_rows
from footprints.session import store_table

LARGE_SHARE = 64  # a group of at least this part of a shard is large; there are at most so many a shard
QUEUE_PIECES = 4096  # where more groups ask for a shard than are ranked singly, it lets them in by hash pieces


def of_shard(values: list[int], shard: Column) -> Column:
    """The value of a shard, from a list with one value for each."""
    return F.get(F.array(*(F.lit(v).cast("long") for v in values)), shard)


def wanted_shard(room: list[int]) -> Column:
    """The shard that holds most of a group, of those with room for what is ``left`` of it.

    Nearly full shards come after the others. Where no shard can hold the group, the
    emptiest one takes a piece.
    """

    def merit(shard: Column) -> Column:
        free = of_shard(room, shard)
        fits = free >= F.col("left")
        members = F.coalesce(F.try_element_at("homes", shard), F.lit(0))
        return F.struct(
            fits, F.when(fits, F.lit(0)).otherwise(free), free * 8 >= max(room), members, F.xxhash64("link", shard), shard.alias("shard")
        )

    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(len(room) - 1)), merit))["shard"]


def propagate(groups: DataFrame, room: list[int]) -> list[DataFrame]:
    """Move groups (``link, size, homes``) into shards and take what they need from ``room``.

    Returns tables of pieces ``link, size, first, stop, shard``. Groups that are refused
    in the end are in none of them.
    """
    waiting, pieces = groups.withColumns({"first": F.lit(0).cast("long"), "left": F.col("size")}), []
    while (state := waiting.agg(F.count(F.lit(1)).alias("groups"), F.max("left").alias("largest")).head())["groups"]:
        single = state["groups"] <= 2 * LARGE_SHARE * len(room)
        turn = F.col("left") * 2 >= state["largest"] if single else F.lit(True)
        asked = waiting.withColumn("shard", F.when(turn, wanted_shard(room)))
        asked = asked.withColumns({
            "piece": F.least("left", of_shard(room, F.col("shard"))),
            "rank": -F.col("left") if single else F.lit(0).cast("long"),
            "tie": F.xxhash64("link") if single else F.pmod(F.xxhash64("link", F.lit(len(pieces))), F.lit(QUEUE_PIECES)),
        })
        asked = store_table(asked, "sharding-round")
        queue = asked.where("shard is not null").groupBy("shard", "rank", "tie").agg(F.sum("piece").alias("rows"))
        queue = queue.withColumn("used", F.sum("rows").over(Window.partitionBy("shard").orderBy("rank", "tie")))
        # one row for each shard at most
        let_in = queue.where(F.col("used") <= of_shard(room, F.col("shard"))).groupBy("shard").agg(
            F.max(F.struct("rank", "tie")).alias("last"), F.max("used").alias("used")).collect()
        if not let_in:
            break
        rank, tie = [-(1 << 63)] * len(room), [0] * len(room)
        for row in let_in:
            rank[row["shard"]], tie[row["shard"]] = row["last"]
            room[row["shard"]] -= row["used"]
        last = of_shard(rank, F.col("shard"))
        moves = (F.col("rank") < last) | ((F.col("rank") == last) & (F.col("tie") <= of_shard(tie, F.col("shard"))))
        moves = F.coalesce(moves, F.lit(False))
        pieces.append(asked.where(moves).select("link", "size", "first", (F.col("first") + F.col("piece")).alias("stop"), "shard"))
        first = F.col("first") + F.when(moves, F.col("piece")).otherwise(0)
        waiting = asked.select("link", "size", "homes", first.alias("first"), (F.col("size") - first).alias("left")).where("left > 0")
    return pieces


def with_shard(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """The shard of the piece of its group that each row's ``number`` lies in, NULL if in none."""
    inside = F.expr("r.link = p.link and number >= first and number < stop")
    return rows.alias("r").join(pieces.alias("p"), inside, "left").select("r.link", "id", "doc", "shard")


def shard_documents(docs: DataFrame, link: Column, shards: int, doc_id: str = "doc_id") -> DataFrame:
    """``doc`` (the row), ``shard`` and ``slot`` (0, 1, 2 ... within the shard) for every row.

    Rows with the same ``link`` belong together. ``docs`` is stored once, so it should
    hold what identifies documents rather than their texts.
    """
    rows = store_table(docs.select(link.alias("link"), F.col(doc_id).alias("id"), F.struct("*").alias("doc")), "sharding-documents")
    total = rows.count()
    quota, extra = divmod(total, shards)
    room = [quota + (s < extra) for s in range(shards)]
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("home")
    homes = rows.groupBy("link", home).agg(F.count(F.lit(1)).alias("n"))
    groups = homes.groupBy("link").agg(F.sum("n").alias("size"), F.map_from_entries(F.collect_list(F.struct("home", "n"))).alias("homes"))
    groups = store_table(groups.where("size > 1"), "sharding-groups")
    large = F.col("size") >= max(2, quota // LARGE_SHARE)
    none = groups.limit(0).select("link", "size", F.col("size").alias("first"), F.col("size").alias("stop"), F.lit(0).alias("shard"))
    of_large = reduce(DataFrame.union, propagate(groups.where(large), room), none).drop("size")
    of_small = reduce(DataFrame.union, propagate(groups.where(~large), room), none).drop("size")

    # large groups and their pieces are few, so both are broadcast; a small group fits one task
    names = F.broadcast(groups.where(large).select("link"))
    in_large = number_rows(rows.join(names, "link", "left_semi"), F.col("link"), F.col("id"), "number", total)
    number = F.row_number().over(Window.partitionBy("link").orderBy("id")) - 1
    others = rows.join(names, "link", "left_anti").withColumn("number", number)
    placed = store_table(with_shard(in_large, F.broadcast(of_large)).union(with_shard(others, of_small)), "sharding-placed")

    free = number_rows(placed.where("shard is null").drop("shard"), F.lit(0), F.struct("id", "link"), "place", total)
    ends = F.array(*(F.lit(sum(room[: s + 1])) for s in range(shards)))
    free = free.withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col("place")))).drop("place")
    dealt = placed.where("shard is not null").unionByName(free)
    return number_rows(dealt, F.col("shard"), F.struct("id", "link"), "slot", total).select("doc", "shard", "slot")


def shard_equal_texts(docs: DataFrame, shards: int) -> DataFrame:
    """Shards of equal counts in which copies of a text lie together."""
    text = F.coalesce("text", F.lit(""))
    described = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = shard_documents(described, F.col("text_hash"), shards)
    return placed.select(
        "doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
