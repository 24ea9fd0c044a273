"""Resolve IPv4 addresses to countries through an IP range table.

A range join written as ``ip BETWEEN start AND end`` plans as a nested loop. Here the
ranges are kept by address block, so that an address needs an equi-join on its block and a
scan of that block's short array, sorted by (width, range_id): the first range that contains
it is the narrowest one, ties going to the smallest range_id.

Of the ranges that cover a block whole only the narrowest can win there, so a block keeps
that one and the ranges that start or end inside it. A range thus adds at most two entries,
however wide it is, and a table of all IPv4 addresses stays small enough to be broadcast.
Blocks are /16; one that holds the ends of more than ``CROWDED`` ranges keeps them by /24
block in a second table, treated in the same way. The tables are broadcast once their size
is checked, and the lookup is then map-side. Beyond the bound, distinct addresses are looked
up with shuffle joins and the answers joined back with hot addresses split into a broadcast
join. The fact rows are never multiplied.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprints.functions.weblog import ipv4_number
from footprints.operators.skew import join_splitting_hot_keys
from footprints.session import bounded_broadcast

# Largest lookup table (in range entries, summed over blocks) that is broadcast.
MAX_BROADCAST_ENTRIES = 2_000_000

# Largest country table (one row per code) that is broadcast to the range rows.
MAX_COUNTRY_ROWS = 100_000

# Ends of ranges in a /16 block beyond which they are kept by /24 block.
CROWDED = 32

RANGE_FIELDS = ["width", "range_id", "ip_start", "ip_end", "cca2", "cca3", "cn", "known_country"]


@dataclass
class RangeLookup:
    """Block-keyed range arrays: ``wide`` by /16 block, ``narrow`` by /24 block where many ranges end.

    ``broadcast`` is true when both tables passed the size check and are marked for
    broadcast.
    """

    narrow: DataFrame
    wide: DataFrame
    broadcast: bool = False

    def cache(self) -> RangeLookup:
        return RangeLookup(self.narrow.cache(), self.wide.cache(), self.broadcast)


def usable_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with a code and ``ip_start <= ip_end``; both ends are inclusive."""
    return ranges.where(
        F.col("cca2").isNotNull()
        & F.col("ip_start").isNotNull()
        & F.col("ip_end").isNotNull()
        & (F.col("ip_start") <= F.col("ip_end"))
    )


def _blocks(ranges: DataFrame, bits: int, start: str = "ip_start", end: str = "ip_end") -> DataFrame:
    """``block, whole, ends``: per block of ``2 ** bits`` addresses the narrowest range that covers it, and those that end in it."""
    first, last = F.col("block") * (1 << bits), (F.col("block") + 1) * (1 << bits) - 1
    cut = ranges.select(
        F.explode(F.sequence(F.shiftright(start, bits), F.shiftright(end, bits))).alias("block"),
        F.struct(*RANGE_FIELDS).alias("r"),
    )
    whole = (F.col("r.ip_start") <= first) & (F.col("r.ip_end") >= last)
    return cut.groupBy("block").agg(
        F.min(F.when(whole, F.col("r"))).alias("whole"), F.collect_list(F.when(~whole, F.col("r"))).alias("ends")
    )


def _sorted_ranges(ends: Column) -> Column:
    return F.array_sort(F.array_compact(F.concat(ends, F.array("whole")))).alias("ranges")


def prefix_table(ranges: DataFrame, countries: DataFrame | None = None) -> RangeLookup:
    """Block-keyed arrays of the usable ranges, each with its country attached.

    ``countries`` (one row per ``cca2`` with ``cca3`` and ``cn``) is attached to each
    range so that one lookup yields the code and the country together.
    """
    ranges = usable_ranges(ranges).select(
        (F.col("ip_end") - F.col("ip_start")).alias("width"),
        "range_id",
        "ip_start",
        "ip_end",
        "cca2",
    )
    if countries is not None:
        known = countries.select("cca2", "cca3", "cn", F.lit(True).alias("known_country"))
        # one row per code: broadcast once the row count is proven small
        ranges = ranges.join(bounded_broadcast(known, MAX_COUNTRY_ROWS), "cca2", "left")
    else:
        ranges = (
            ranges.withColumn("cca3", F.lit(None).cast("string"))
            .withColumn("cn", F.lit(None).cast("string"))
            .withColumn("known_country", F.lit(None).cast("boolean"))
        )
    blocks = _blocks(ranges, 16)
    crowded = F.size("ends") > CROWDED
    wide = blocks.select("block", _sorted_ranges(F.when(crowded, F.array()).otherwise(F.col("ends")))).where(F.size("ranges") > 0)
    # the parts of ranges that lie in a crowded block
    parts = blocks.where(crowded).select("block", F.explode("ends").alias("r")).select(
        "r.*", F.greatest("r.ip_start", F.col("block") * 65536).alias("part_start"), F.least("r.ip_end", F.col("block") * 65536 + 65535).alias("part_end")
    )
    narrow = _blocks(parts, 8, "part_start", "part_end").select("block", _sorted_ranges(F.col("ends")))
    return RangeLookup(narrow=narrow, wide=wide)


def _entries(table: DataFrame) -> int:
    return table.select(F.coalesce(F.sum(F.size("ranges")), F.lit(0)).alias("n")).first()["n"]


def broadcast_if_bounded(lookup: RangeLookup, max_entries: int = MAX_BROADCAST_ENTRIES) -> RangeLookup:
    """Mark both tables for broadcast when each holds at most ``max_entries`` entries (a block has one or more)."""
    if max(_entries(lookup.narrow), _entries(lookup.wide)) <= max_entries:
        return RangeLookup(F.broadcast(lookup.narrow), F.broadcast(lookup.wide), broadcast=True)
    return RangeLookup(lookup.narrow, lookup.wide, broadcast=False)


def lookup_range(
    df: DataFrame, ip: Column, lookup: RangeLookup, out: str = "geo", hot_rows: int = 1_000_000
) -> DataFrame:
    """Add struct column ``out`` with the narrowest range containing ``ip`` (or NULL).

    The struct carries ``width, range_id, ip_start, ip_end, cca2, cca3, cn`` and
    ``known_country`` (true when the code has a row in the country table). Rows whose
    address is not dotted IPv4 or lies in no usable range get NULL.

    With broadcast tables the lookup is map-side: row count and partitioning of
    ``df`` are unchanged. Otherwise each distinct address is looked up once with
    shuffle joins (a /24 block holds at most 256 addresses, so no key is hot) and
    the answers are joined back to the rows by address, with addresses of at least
    ``hot_rows`` rows joined by broadcast.
    """
    if lookup.broadcast or df.isStreaming:
        # a stream joins each micro-batch to the static tables directly
        return _lookup_rows(df, ip, lookup, out)
    with_ip = df.withColumn("_ip", ip)
    addresses = with_ip.select("_ip").where(F.col("_ip").isNotNull()).distinct()
    answers = _lookup_rows(addresses, F.col("_ip"), lookup, out)
    return join_splitting_hot_keys(with_ip, answers, "_ip", hot_rows, "left").drop("_ip")


def _lookup_rows(df: DataFrame, ip: Column, lookup: RangeLookup, out: str) -> DataFrame:
    keyed = (
        df.withColumn("_ipnum", ipv4_number(ip))
        .withColumn("_b24", F.shiftright("_ipnum", 8))
        .withColumn("_b16", F.shiftright("_ipnum", 16))
    )
    joined = keyed.join(
        lookup.narrow.select(F.col("block").alias("_b24"), F.col("ranges").alias("_narrow")), "_b24", "left"
    ).join(lookup.wide.select(F.col("block").alias("_b16"), F.col("ranges").alias("_wide")), "_b16", "left")

    def first_containing(arrays: str) -> Column:
        hits = F.filter(arrays, lambda r: (r["ip_start"] <= F.col("_ipnum")) & (F.col("_ipnum") <= r["ip_end"]))
        return F.get(hits, 0)

    # ranges compare by width and range_id first; a missing one never wins
    return joined.withColumn(out, F.least(first_containing("_narrow"), first_containing("_wide"))).drop(
        "_ipnum", "_b24", "_b16", "_narrow", "_wide"
    )


def geolocate_with_resolver(ips: DataFrame, resolver, ip_col: str = "ip", field: str = "country") -> DataFrame:
    """``ip, cca2`` from an injected lookup service instead of a range table.

    ``resolver(ip) -> str | None`` returns the service's JSON reply for one address
    (for example an HTTP client with its own timeout and retries). It runs on the
    executors over distinct addresses in Arrow batches; ``field`` is read from each
    reply with ``get_json_object``. A failed or empty reply gives NULL. Use it on the
    distinct addresses and join the result back, so each address is asked once.
    """
    def ask(batches):
        for batch in batches:
            replies = []
            for ip in batch[ip_col]:
                try:
                    replies.append(resolver(ip) if ip is not None else None)
                except Exception:  # an unreachable service leaves the address unresolved
                    replies.append(None)
            yield pd.DataFrame({"ip": batch[ip_col], "reply": replies})

    answered = ips.select(ip_col).mapInPandas(ask, "ip string, reply string")
    return answered.select("ip", F.get_json_object("reply", f"$.{field}").alias("cca2"))


def register_resolver(spark, resolver, name: str = "country_of_address", field: str = "country") -> str:
    """Make an injected lookup service callable by name from SQL: ``name(ip) -> cca2``.

    The function is an Arrow-batched pandas UDF; ``resolver(ip)`` returns the
    service's JSON reply and ``field`` is read from it. Apply it to distinct
    addresses and join back, so each address is asked once.
    """
    def answer(ip):
        if ip is None:
            return None
        try:
            reply = resolver(ip)
            value = json.loads(reply).get(field) if reply else None
        except Exception:  # an unreachable service or an unreadable reply leaves it unresolved
            return None
        return value if isinstance(value, str) else None

    @F.pandas_udf("string")
    def country_of(ips: pd.Series) -> pd.Series:
        return ips.map(answer)

    spark.udf.register(name, country_of)
    return name
