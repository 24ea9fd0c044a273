"""Fingerprints of documents that tell how much two of them share.

A fingerprint is the bottom-k sketch of a text: the ``K`` least hashes of its shingles
(runs of five words; a shorter text is one shingle). The sketch of a text's parts put
together follows from the parts' sketches, so parts can be sketched apart and merged.
From two sketches follow resemblance and containment, from one the number of distinct
shingles; the standard error of a resemblance is at most ``0.5 / sqrt(K)``.

Everything is built from array functions inside Spark.

Defined results: NULL and wordless texts have an empty sketch; two empty ones are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 128
SHINGLE = 5
SPACE = r"[\x20\x09-\x0D]+"
NEIGHBOUR_ROWS = 4_000
NEIGHBOUR_PARTS = 10_000


def least(hashes: Column) -> Column:
    """The sketch that an array of hashes gives."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, K)


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of a text column as ``name``."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), "")
    # each explode of one array holds its value, so that it is not computed for every shingle
    df = df.select("*", F.explode(F.array(words)).alias("_words"))
    df = df.select("*", F.explode(F.array(F.transform("_words", lambda w: F.xxhash64(w)))).alias("_hashes"))
    runs = F.transform(F.slice("_hashes", 1, F.greatest(F.size("_hashes") - SHINGLE + 1, F.lit(0))), lambda h, i: F.xxhash64(
        h, *(F.get("_hashes", i + j) for j in range(1, SHINGLE))))
    whole = F.when(F.size("_hashes") > 0, F.array(F.xxhash64("_hashes"))).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn(name, least(F.when(F.size("_hashes") >= SHINGLE, runs).otherwise(whole))).drop("_words", "_hashes")


def merged(a: Column, b: Column) -> Column:
    """The sketch of two parts together."""
    return least(F.concat(a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have."""
    both = F.size(F.array_intersect(merged(a, b), F.array_intersect(a, b)))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / F.greatest(F.size(merged(a, b)), F.lit(1)))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles: exact below ``K``."""
    reach = F.element_at(a, -1).cast("double") + F.lit(2.0**63)  # of the 2**64 hashes
    return F.when(F.size(a) < K, F.size(a).cast("double")).otherwise((K - 1) * F.lit(2.0**64) / reach)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one has."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def written(a: Column) -> Column:
    """A sketch as a string of hexadecimal digits."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def part_between(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` lie below a value, found by way of every ``step``-th of them."""
    if not cuts:
        return F.lit(0)
    step = max(1, round(len(cuts) ** 0.5))

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda cut: cut < value))

    passed = below(F.array(*map(F.lit, cuts[step - 1 :: step]))) * step
    return passed + below(F.slice(F.array(*map(F.lit, cuts)), passed + 1, F.lit(step)))


def with_next(df: DataFrame, order: str, ties: str) -> tuple[DataFrame, Window]:
    """Deal rows into parts in descending ``order`` so that each part also holds the next part's first row.

    Returns the rows with ``_guest`` (true for such a copy) and the window in which
    ``lead`` gives the next row of the whole table; the last row's next is the first.
    """
    low, rows = df.agg(F.min(order), F.count(F.lit(1))).head()
    parts = max(1, min(NEIGHBOUR_PARTS, rows // NEIGHBOUR_ROWS))
    shares = [i / parts for i in range(1, parts)]
    # parts hold like numbers of rows, however the values lie
    cuts = df.agg(F.percentile_approx(order, shares, 20 * parts)).head()[0] if shares else None
    dealt = df.withColumn("_part", part_between(F.coalesce(F.col(order), F.lit(low)), sorted(set(cuts or []))))
    # at most NEIGHBOUR_PARTS rows: each part's first row and the part that goes before it
    first = dealt.groupBy("_part").agg(F.max(order).alias(order))
    above = Window.orderBy(F.desc("_part"))
    last = F.min("_part").over(Window.partitionBy())
    first = first.select(order, F.coalesce(F.lag("_part").over(above), last).alias("_before"))
    guests = dealt.join(F.broadcast(first), order, "left")
    homes = F.array_compact(F.array(
        F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest")),
        F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("part"), F.lit(True).alias("guest"))),
    ))
    spread = guests.select(*df.columns, F.inline(homes).alias("_part", "_guest"))
    return spread, Window.partitionBy("_part").orderBy("_guest", F.desc(order), ties)


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text, sketch`` for every document."""
    return with_sketch(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", "sketch")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints answer to an edit: each text against one that ends like the next document.

    The edited text has its last half replaced by the beginning of the next document in
    descending ``doc_id``. ``near_edited`` is the resemblance of the two fingerprints,
    ``near_next`` that to the next document's.
    """
    rows, window = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    follow = F.lead("text").over(window)
    rows = rows.withColumn("_next", follow).withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("_next", F.lit("")), F.lit(1), half)))
    rows = with_sketch(with_sketch(rows.drop("_next"), "text", "sketch"), "edited", "edited_sketch")
    rows = rows.withColumn("next_sketch", F.lead("sketch").over(window)).where(~F.col("_guest"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("sketch")).alias("fingerprint"), written(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).cast("double").alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).cast("double").alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )
