"""Group documents whose texts are nearly the same, by MinHash and an exact check.

1. One-permutation hashing: one pass over a text's shingle hashes keeps the least one in
   each bin; an empty bin borrows from the first filled one in its own random order
   (optimal densification). Groups of ``ROWS`` bins, the bands, are the bucket keys.
2. Texts with the same set of shingles form a class; only one of each class goes on.
3. Classes that share a bucket are candidates. A small bucket gives all its pairs; a large
   one a star around the member that meets most others, so pairs grow with the rows.
4. Candidates are compared on their full shingle sets; a hub's set is sent once for
   ``STAR_ROWS`` partners. Links are joined into connected components.
5. A star can miss links between its rays. So in each large bucket that still holds several
   components, the members outside the largest one are compared with all others. Texts of
   the bucket pass by ``STRAYS`` such members at a time.

The number of bands follows from the likeness that links two texts: a pair exactly that
much alike shares no bucket with a chance of at most ``MISSED``.

Defined results: texts without words are alone; rows that repeat a document are in one
group; a NULL ``doc_id`` is never the name of a group that has others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprints.llm.shingles import WEIGHTS, scramble, shingle_sets
from footprints.operators.components import connected_components
from footprints.session import store_table

ROWS = 5
MISSED = 5e-7
SMALL_BUCKET = 8
STAR_ROWS = 500
STRAYS = 100


def bands_for(likeness: int) -> int:
    """Bands with which sets that share ``likeness`` percent of their union meet, but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-((likeness / 100) ** ROWS)))


def least_match(likeness: int) -> float:
    """Share of equal bins, five standard errors below the likeness, that a comparison needs."""
    share = likeness / 100
    return share - 5 * math.sqrt(share * (1 - share) / (bands_for(likeness) * ROWS))


@cache
def donors_of(size: int) -> np.ndarray:
    """For each of ``size`` bins the order in which it asks the others for a value."""
    return np.array([np.random.default_rng(i).permutation(size) for i in range(size)])


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """The densified one-permutation sketch, of ``size`` bins, of a sorted, non-empty set of hashes."""
    bins = (hashes % np.uint64(size)).astype(int)
    least, filled = np.zeros(size, "u8"), np.zeros(size, bool)
    least[bins[::-1]] = hashes[::-1]  # the smallest of a bin is written last
    filled[bins] = True
    if not filled.all():
        empty = np.flatnonzero(~filled)
        donors = donors_of(size)[empty]
        least[empty] = least[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return least


def sketch(texts: pa.Array, bands: int) -> list[pa.Array]:
    """Per text: size of its set, two sums that name the set, and the bucket keys."""
    sizes, names, buckets = [], [], []
    order = np.arange(bands, dtype="u8")
    for hashes in shingle_sets(texts):
        sizes.append(len(hashes))
        names.append((int(hashes.sum(dtype="u8")), int(scramble(hashes).sum(dtype="u8"))))
        if len(hashes):
            keys = scramble((signature(hashes, bands * ROWS).reshape(bands, ROWS) * WEIGHTS[:ROWS]).sum(axis=1, dtype="u8") + order)
            buckets.append(keys.view("i8"))
        else:
            buckets.append(None)
    named = np.array(names, "u8").reshape(-1, 2).view("i8")
    return [pa.array(sizes, pa.int64()), pa.array(named[:, 0]), pa.array(named[:, 1]), pa.array(buckets, pa.list_(pa.int64()))]


def row_key(doc_id: str, text: str) -> Column:
    """A name for a row that its repetitions share."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket, size, node`` for classes (``node, buckets``) that meet others in a bucket."""
    dealt = classes.select("node", F.explode("buckets").alias("bucket"))
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return dealt.join(sizes, "bucket").select("bucket", "size", "node")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """``hub, node``: all pairs of small buckets and a star in each large one."""
    small = shared.where(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(F.array_sort(F.collect_list("node")).alias("nodes"))
    pairs = small.select(F.explode(F.flatten(F.transform("nodes", lambda a, i: F.transform(
        F.slice("nodes", i + 2, F.lit(SMALL_BUCKET)), lambda b: F.struct(a.alias("hub"), b.alias("node")))))).alias("pair")).select("pair.*")
    large = shared.where(F.col("size") > SMALL_BUCKET)
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = large.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    stars = large.join(hubs, "bucket").where("hub <> node").select("hub", "node")
    return pairs.union(stars).distinct()


def star_groups(pairs: DataFrame) -> DataFrame:
    """Comparisons of each hub with its partners, as ``confirmed_links`` takes them."""
    parts = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / STAR_ROWS).cast("int").alias("parts"))
    partners = pairs.join(parts, "hub").select("hub", F.pmod(F.xxhash64("node"), "parts").cast("int"), F.lit(True), "node", "node")
    hubs = parts.select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), F.lit(False), "hub", "hub")
    return partners.union(hubs).toDF("group", "part", "other", "node", "root")


def stray_groups(large: DataFrame, roots: DataFrame) -> DataFrame:
    """Comparisons of members outside their bucket's largest component with all its members.

    Buckets with the same largest component are taken together, so that a pair which
    meets in many of them is compared once.
    """
    placed = large.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    counts = placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed = counts.groupBy("bucket").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
    members = placed.join(mixed.select("bucket", "main"), "bucket").select("main", "node", "root").distinct()
    strays = members.where("root <> main")
    parts = strays.groupBy("main").agg(F.ceil(F.count(F.lit(1)) / STRAYS).cast("int").alias("parts"))
    held = strays.join(parts, "main").select("main", F.pmod(F.xxhash64("node"), "parts").cast("int"), F.lit(False), "node", "root")
    passing = members.join(parts, "main").select("main", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), F.lit(True), "node", "root")
    return held.union(passing).toDF("group", "part", "other", "node", "root")


def confirmed_links(docs: DataFrame, groups: DataFrame, likeness: int) -> DataFrame:
    """Links ``a, b`` whose full shingle sets share ``likeness`` percent of their union.

    In each (``group, part``) the nodes with ``other`` unset are held, and the others pass
    by them one at a time; nodes with the same ``root`` are linked already. ``docs`` has
    ``node, text``.
    """
    rows = docs.join(groups, "node").select("group", "part", "other", "node", "root", "text")
    size, enough = bands_for(likeness) * ROWS, least_match(likeness)
    # a fixed number of tasks: comparing takes long for the few bytes that it reads
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "group", "part").sortWithinPartitions("group", "part", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, sketches = None, [], None
        for batch in batches:
            found = []
            values = (batch[c].to_pylist() for c in ("group", "part", "other", "node", "root"))
            for group, part, other, node, root, hashes in zip(*values, shingle_sets(batch["text"]), strict=True):
                if current != (group, part):
                    current, held, sketches = (group, part), [], None
                if not other:
                    held.append((node, root, hashes))
                    continue
                near = held
                if len(held) > 2:  # one look at all sketches spares most comparisons of sets
                    sketches = np.stack([signature(h[2], size) for h in held]) if sketches is None else sketches
                    near = [held[i] for i in np.flatnonzero((sketches == signature(hashes, size)).mean(axis=1) >= enough)]
                for head, its_root, its_hashes in near:
                    if its_root != root:
                        both = len(np.intersect1d(its_hashes, hashes, assume_unique=True))
                        if 100 * both >= likeness * (len(its_hashes) + len(hashes) - both):
                            found.append((head, node))
            columns = np.array(found, "i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], names=["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", likeness: int = 85) -> DataFrame:
    """``row_key, doc_id, n_shingles, component_id, kept``: one row for each row of ``docs``.

    Texts are linked when their shingle sets share ``likeness`` percent of their union.
    ``component_id`` is the least ``doc_id`` of the documents that links lead to, and
    ``kept`` marks the document that has it.
    """
    bands = bands_for(likeness)
    keyed = docs.select(row_key(doc_id, text).alias("row_key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["doc_id"], *sketch(batch["text"], bands)], names=["row_key", "doc_id", "n_shingles", "set_a", "set_b", "buckets"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    sketches = keyed.mapInArrow(run, f"row_key long, doc_id {kind}, n_shingles long, set_a long, set_b long, buckets array<long>")
    sketches = store_table(sketches, "neardup-sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("row_key").alias("node"), F.min("doc_id").alias("least"), F.first("buckets").alias("buckets")
    )
    classes = store_table(classes, "neardup-classes")
    shared = store_table(shared_buckets(classes.select("node", "buckets")), "neardup-buckets")
    texts = keyed.select(F.col("row_key").alias("node"), "text")
    links = store_table(confirmed_links(texts, star_groups(store_table(candidate_pairs(shared), "neardup-pairs")), likeness), "neardup-links")
    roots = connected_components(links)
    strays = store_table(stray_groups(shared.where(F.col("size") > SMALL_BUCKET), roots), "neardup-strays")
    if not strays.isEmpty():
        roots = connected_components(links.union(confirmed_links(texts, strays, likeness)))
    rooted = classes.join(roots, "node", "left").select("set_a", "set_b", "least", F.coalesce("root", "node").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.join(names, "root").select("set_a", "set_b", "component")
    found = sketches.select("row_key", "doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("row_key", "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
