"""Interleave the documents of several sources at target weights.

Each source's documents are dealt into blocks, and blocks are scheduled as in Pfair
scheduling: block ``k`` of a source with share ``w`` is released at time ``k / w`` and due at
``(k + 1) / w``; every slot takes, among the released blocks, the one due first. At any point
of the mix a source is then less than one block away from its share. When a source has no
blocks left, time runs faster for the others, so that they go on in proportion.

The schedule has at most ``SLOTS`` slots, and one more for each source, at any size of the
table: it is made by Spark's driver from the sizes of the sources, and blocks of large tables
are larger. So that sources stay mixed within large blocks, the blocks of ``TOGETHER``
neighbouring slots take turns, ``BLOCK_ROWS`` documents at a time.

Defined results: every row is kept once; a NULL source counts as the empty name; an
empty table gives an empty mix; within a source the order is that of a hash of the id.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprints.operators.ranks import number_rows

BLOCK_ROWS = 8
SLOTS = 1 << 16
TOGETHER = 256
ROUNDING = 1e-9  # times closer than this, relative to them, are equal


def target_weights(sizes: dict[str, int], weights: dict[str, float] | None, exponent: float) -> dict[str, float]:
    """The weight of every source, in no particular unit.

    Without ``weights`` it is the number of rows to the power of ``exponent``, which lifts
    small sources; sources missing in ``weights``, or at zero, get the least weight given.
    """
    if weights is None:
        return {source: float(rows) ** exponent for source, rows in sizes.items()}
    least = min((w for w in weights.values() if w > 0), default=1.0)
    return {source: max(weights.get(source, 0.0), least) for source in sizes}


def earliest_deadline_first(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, list[int]]:
    """The slots of each source's blocks."""
    slots = {source: [] for source in blocks}
    waiting = [(0.0, source) for source, n in sorted(blocks.items()) if n]  # by release
    heapify(waiting)
    released, time = [], 0.0  # by deadline
    rest = sum(weights[source] for _, source in waiting)
    for slot in range(sum(blocks.values())):
        time += 1 / rest
        # at least one block must go, also where rounding leaves none
        while waiting and (waiting[0][0] < time * (1 - ROUNDING) or not released):
            source = heappop(waiting)[1]
            heappush(released, ((len(slots[source]) + 1) / weights[source], source))
        source = heappop(released)[1]
        slots[source].append(slot)
        if len(slots[source]) < blocks[source]:
            heappush(waiting, (len(slots[source]) / weights[source], source))
        elif waiting or released:
            rest = max(rest - weights[source], min(weights[s] for _, s in (waiting or released)[:1]))
    return slots


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, *, exponent: float = 0.7, slots: int = SLOTS,
    source: str = "source", doc_id: str = "doc_id", keep: list[str] | None = None,
) -> DataFrame:
    """Give every document its place in the mix.

    Returns the columns ``keep`` (all unless given) packed in ``doc``, with ``source``,
    ``source_row`` (its number within the source), ``block``, ``slot`` (of the block in
    the mix) and ``place`` (ascending through the whole mix).
    """
    rows = docs.select(
        F.coalesce(F.col(source), F.lit("")).alias("source"), F.col(doc_id).alias("id"), F.struct(*(keep or docs.columns)).alias("doc")
    )
    sizes = {r["source"]: r["rows"] for r in rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows")).collect()}  # one row for each source
    total = sum(sizes.values())
    turns = max(1, -(-total // (slots * BLOCK_ROWS)))  # that a block takes
    block_rows = turns * BLOCK_ROWS
    plan = earliest_deadline_first({s: -(-n // block_rows) for s, n in sizes.items()}, target_weights(sizes, weights, exponent))
    plan = docs.sparkSession.createDataFrame(list(plan.items()), "source string, slots array<long>")
    placed = number_rows(rows, F.col("source"), F.col("id"), "source_row", total)
    placed = placed.withColumn("block", F.floor(F.col("source_row") / block_rows)).join(F.broadcast(plan), "source")
    placed = placed.withColumn("slot", F.get("slots", F.col("block").cast("int")))
    turn = F.floor(F.col("source_row") % block_rows / BLOCK_ROWS)
    place = (F.floor(F.col("slot") / TOGETHER) * turns + turn) * TOGETHER + F.col("slot") % TOGETHER
    return placed.select("doc", "source", "source_row", "block", "slot", (place * BLOCK_ROWS + F.col("source_row") % BLOCK_ROWS).alias("place"))
