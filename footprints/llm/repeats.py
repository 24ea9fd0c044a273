"""Find and remove long passages that occur more than once in a corpus.

A passage counts when ``LENGTH`` bytes of it also start anywhere else. Texts are compared
as UTF-8 bytes and matches do not cross documents.

1. Every ``LENGTH``-byte window is represented by an anchor, the ``ANCHOR`` bytes in it with
   the least hash, so equal windows meet under equal anchors. About one byte in 75 is one.
   The stretch around an anchor is all windows that it stands for.
2. Anchors that occur once are dropped. Equal stretches are one row with their count.
3. Stretches that share an anchor but differ are compared by an enhanced suffix array: a
   scan with a stack over the longest common prefixes visits every interval of suffixes that
   share ``LENGTH`` bytes or more, and intervals whose suffixes continue differently to the
   left are the maximal repeats, with all their places.

Documents are found again by a hash of id and text, which repeated rows share.

Defined results: NULL and short texts are kept as they are; repeated rows are copies of
each other, so both lose what they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprints.llm.shingles import INVERSES, POWERS, scramble, text_slices
from footprints.session import drop_stored, store_table

LENGTH = 200
ANCHOR = 50
CHUNK = 1 << 20  # windows looked at together, also within one very long text
PLACE = np.uint64((1 << 21) - 1)
BATCH_BYTES = 1 << 20  # stretches whose suffixes are sorted together


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of bytes follows."""
    return np.concatenate((np.zeros(1, "u8"), np.cumsum((data.astype("u8") + np.uint64(1)) * POWERS.upto(len(data)), dtype="u8")))


def run_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``[start, stop)``."""
    return scramble((sums[stop] - sums[start]) * INVERSES.upto(len(sums))[start] + (stop - start).astype("u8"))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``data`` the place of its anchor, and the hashes of all runs of ``ANCHOR`` bytes."""
    sums = byte_sums(data)
    runs = np.arange(len(data) - ANCHOR + 1)
    hashes = run_hash(sums, runs, runs + ANCHOR)
    value = (hashes & ~PLACE) | runs.astype("u8")  # the leftmost of equal runs
    width = LENGTH - ANCHOR + 1
    padded = np.full(-(-len(value) // width) * width, np.iinfo("u8").max, "u8")
    padded[: len(value)] = value
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - LENGTH + 1
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & PLACE).astype("i8"), hashes


def stretches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For slices of a string column: text number, start, stop, anchor hash and content hash of all stretches."""
    number = 0
    for data, offsets in text_slices(texts):
        for first in range(0, max(1, len(data) - LENGTH + 1), CHUNK):
            part = data[first : first + CHUNK + LENGTH - 1]
            if len(part) < LENGTH:
                break
            place, hashes = anchors(part)
            starts = np.arange(len(place)) + first
            text = np.searchsorted(offsets, starts, "right") - 1
            inside = starts + LENGTH <= offsets[text + 1]
            place, starts, text = place[inside], starts[inside], text[inside]
            if not len(place):
                continue
            new = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]))))
            low, high = starts[new], starts[np.concatenate((new[1:], [len(starts)])) - 1] + LENGTH
            content = run_hash(byte_sums(part), low - first, high - first)
            yield np.stack([text[new] + number, low - offsets[text[new]], high - offsets[text[new]], hashes[place[new]].view("i8"), content.view("i8")])
        number += len(offsets) - 1


def suffix_ranks(data: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4 ... 256 values."""
    ranks = [np.unique(data, return_inverse=True)[1].astype("i8")]
    for level in range(8):
        step, last = 1 << level, ranks[-1]
        after = np.full(len(last), -1, "i8")
        after[:-step] = last[step:]
        ranks.append(np.unique(last * (len(last) + 1) + after + 1, return_inverse=True)[1].astype("i8"))
    return ranks


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lengths of the common prefixes of suffixes ``a`` and ``b``, up to 511."""
    size, n = np.zeros(len(a), "i8"), len(ranks[0])
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + size, b + size
        fits = (x < n) & (y < n)
        same = fits & (ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)])
        size += same * (1 << level)
    return size


def maximal_repeats(parts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Repeats of at least ``LENGTH`` bytes among ``parts``: length, and part and start of every place."""
    sizes = np.array([len(p) for p in parts])
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    data = np.empty(begins[-1], "i8")
    data[begins[1:] - 1] = 256 + np.arange(len(parts))  # ends that match nothing
    solid = np.ones(len(data), bool)
    solid[begins[1:] - 1] = False
    data[solid] = np.frombuffer(b"".join(parts), "u1")
    ranks = suffix_ranks(data)
    owner = np.repeat(np.arange(len(parts)), sizes + 1)
    starts = np.flatnonzero(begins[owner + 1] - 1 - np.arange(len(data)) >= LENGTH)
    # suffixes that share 256 values are told apart by the next 256, more than a stretch has left
    suffixes = starts[np.lexsort((ranks[-1][np.minimum(starts + 256, len(data) - 1)], ranks[-1][starts]))]
    shared = common_prefixes(ranks, suffixes[:-1], suffixes[1:])
    # what stands to the left; the first byte of a part may follow anything
    left = np.where(suffixes == begins[owner[suffixes]], -1 - suffixes, data[suffixes - 1]).tolist()
    shared = np.append(np.where(shared >= LENGTH, shared, 0), 0).tolist()
    stack: list[list] = []  # intervals still open: common prefix, first suffix, the one left value or None
    for i, prefix in enumerate(shared):
        first, value = i, left[i]
        if stack and stack[-1][2] != value:
            stack[-1][2] = None
        while stack and stack[-1][0] > prefix:
            size, first, value = stack.pop()
            if value is None:
                places = suffixes[first : i + 1]
                yield size, owner[places], places - begins[owner[places]]
            if stack and stack[-1][2] != value:
                stack[-1][2] = None
        if prefix and (not stack or stack[-1][0] < prefix):
            stack.append([prefix, first, value])


def compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What repeats cover of stretches (``anchor, content, bytes``) that come ordered by anchor."""

    def compared(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        covered = [np.zeros(len(data) + 1, "i4") for _, data in rows]
        for size, parts, starts in maximal_repeats([data for _, data in rows]):
            for part, start in zip(parts.tolist(), starts.tolist(), strict=True):
                covered[part][start] += 1
                covered[part][start + size] -= 1
        names, first, last = [], [], []
        for (content, _), changes in zip(rows, covered, strict=True):
            inside = np.cumsum(changes) > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], inside)).astype("i1")))
            names += [content] * (len(edges) // 2)
            first += edges[::2].tolist()
            last += edges[1::2].tolist()
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["content", "first", "last"])

    rows, size, last = [], 0, None
    for batch in batches:
        for anchor, content, data in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "bytes")), strict=True):
            if size >= BATCH_BYTES and anchor != last:
                yield compared(rows)
                rows, size = [], 0
            rows.append((content, data))
            size, last = size + len(data), anchor
    if rows:
        yield compared(rows)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row_key, start, stop``: places of all repeats in ``docs`` (``row_key, doc_id, text``), in bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for text, start, stop, anchor, content in stretches(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[text]), pa.array(start, pa.int32()), pa.array((stop - start).astype("i2")), pa.array(anchor), pa.array(content)],
                    names=["row_key", "start", "size", "anchor", "content"],
                )

    found = store_table(docs.select("row_key", "text").mapInArrow(find, "row_key long, start int, size smallint, anchor long, content long"), "repeats-stretches")
    met = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = store_table(found.join(met, "anchor"), "repeats-shared")
    drop_stored(found)
    equal = shared.groupBy("content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_key", "start", "size", "anchor")).alias("one"))
    equal = store_table(equal.select("content", "n", "one.*"), "repeats-contents")
    differ = equal.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1").select("anchor")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places = batch["text"].to_pylist(), batch["places"].to_pylist()
            rows = [(p["anchor"], p["content"], data[p["start"] : p["start"] + p["size"]]) for t, ps in zip(texts, places, strict=True) for data in (t.encode(),) for p in ps]
            kinds = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["anchor", "content", "bytes"])

    wanted = equal.join(differ, "anchor").groupBy("row_key").agg(
        F.collect_list(F.struct("start", "size", "anchor", "content")).alias("places"))  # those of one text
    # the whole of docs is read here, so that its shuffle serves the caller's join as well
    pieces = docs.join(wanted, "row_key").select(*docs.columns, "places").mapInArrow(cut, "anchor long, content long, bytes binary")
    partly = pieces.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(compare_stretches, "content long, first int, last int")
    wholly = equal.where("n > 1").select("content", F.lit(0).alias("first"), F.col("size").cast("int").alias("last"))
    repeats = partly.union(wholly).groupBy("content").agg(F.collect_set(F.struct("first", "last")).alias("spans"))  # within one stretch
    placed = shared.join(repeats, "content").select("row_key", "start", F.explode("spans").alias("span"))
    return placed.select("row_key", (F.col("start") + F.col("span.first")).alias("start"), (F.col("start") + F.col("span.last")).alias("stop"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept`` (the bytes left) for every row of ``doc_id, text``."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(keyed).groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))  # those of one text
    kind = docs.schema["doc_id"].dataType.simpleString()

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, left, at, runs = text.encode(), [], 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if start > at or not runs:
                        left.append(data[at:start])
                        runs += 1
                    at = max(at, stop)
                kept = b"".join([*left, data[at:]])
                rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    joined = keyed.join(spans, "row_key", "left").select(*keyed.columns, "spans")
    return joined.mapInArrow(strip, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
