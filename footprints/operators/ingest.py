"""Copy the archives listed by the manifests into the raw store, in parallel.

The plan is computed with DataFrame operations: one entry per distinct archive,
its flat target name, its route (``small`` below 3000 MB, ``large`` at or above it
or when the size is unknown) and whether it must be copied at all:

* ``rejected``: another archive maps to the same flat target name;
* ``skipped``: the store already holds the target with exactly the known size.

The remaining files are copied on the executors with ``mapInPandas``. Small files
are dealt out to tasks by size; each large file has a task of its own, so a multi-GB
copy never queues behind others. The copy itself is an injected, picklable callable,
which publishes atomically (temporary name, size check, rename) so a retried task
or a rerun never exposes a partial file, and reports success or an error message.
Every file gets one receipt row, failures included.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprints.operators.archives import BYTES_PER_MB, LARGE_FILE_MB

RECEIPT_SCHEMA = "fname string, target string, route string, status string, error string"

# copy(fname, target, expected_size, route) -> error message, or None on success
Copier = Callable[[str, str, "int | None", str], "str | None"]


class LocalCopier:
    """Copy ``<source_root>/<fname>`` to ``<store_root>/<target>`` on a shared file system.

    The bytes go to a hidden temporary name first and are renamed into place only
    when the copy is complete and has the expected size. Files of the large route are
    copied in parts of ``part_bytes``, several at a time.
    """

    PARTS_AT_ONCE = 4

    def __init__(self, source_root: str, store_root: str, chunk_bytes: int = 8 << 20, part_bytes: int = 256 << 20):
        self.source_root = source_root
        self.store_root = store_root
        self.chunk_bytes = chunk_bytes
        self.part_bytes = part_bytes

    def _copy_whole(self, source: str, temporary: str) -> None:
        with open(source, "rb") as src, open(temporary, "wb") as dst:
            shutil.copyfileobj(src, dst, self.chunk_bytes)

    def _copy_in_parts(self, source: str, temporary: str) -> None:
        size = os.path.getsize(source)
        with open(temporary, "wb") as dst:
            dst.truncate(size)

        def copy_part(first: int) -> None:
            left = min(self.part_bytes, size - first)
            with open(source, "rb") as src, open(temporary, "r+b") as dst:
                src.seek(first)
                dst.seek(first)
                while left:
                    data = src.read(min(self.chunk_bytes, left))
                    if not data:
                        raise OSError(f"source ends {left} bytes early")
                    dst.write(data)
                    left -= len(data)

        with ThreadPoolExecutor(self.PARTS_AT_ONCE) as pool:
            list(pool.map(copy_part, range(0, size, self.part_bytes)))

    def __call__(self, fname: str, target: str, expected_size: int | None, route: str) -> str | None:
        source = os.path.join(self.source_root, fname)
        final = os.path.join(self.store_root, target)
        folder = os.path.dirname(final)
        temporary = os.path.join(folder, f".{os.path.basename(final)}.{uuid.uuid4().hex}.part")
        try:
            os.makedirs(folder, exist_ok=True)
            (self._copy_in_parts if route == "large" else self._copy_whole)(source, temporary)
            written = os.path.getsize(temporary)
            if expected_size is not None and written != expected_size:
                os.remove(temporary)
                return f"size mismatch: expected {expected_size} bytes, copied {written}"
            os.replace(temporary, final)
            return None
        except OSError as exc:
            if os.path.exists(temporary):
                os.remove(temporary)
            return f"{type(exc).__name__}: {exc}"


def ingest_plan(archives: DataFrame, store: DataFrame, threshold_mb: float = LARGE_FILE_MB) -> DataFrame:
    """Decide route and pre-copy status for each distinct archive.

    ``archives``: one row per distinct ``fname`` with ``fsize``, ``file_name`` and
    ``target``. ``store``: the store's current files as ``name, size``.
    Returns ``fname, target, fsize, route, status`` with status ``rejected``,
    ``skipped`` or NULL (to be copied).
    """
    clashes = archives.groupBy("target").agg(F.count(F.lit(1)).alias("_claims"))
    present = store.select(F.col("name").alias("file_name"), F.col("size").alias("fsize"), F.lit(True).alias("_stored"))
    present = present.dropDuplicates(["file_name", "fsize"])
    planned = (
        archives.join(clashes, "target")
        .join(present, ["file_name", "fsize"], "left")
    )
    large = F.col("fsize").isNull() | (F.col("fsize") >= F.lit(int(threshold_mb * BYTES_PER_MB)))
    return planned.select(
        "fname",
        "target",
        "fsize",
        F.when(large, F.lit("large")).otherwise(F.lit("small")).alias("route"),
        F.when(F.col("_claims") > 1, F.lit("rejected"))
        .when(F.col("_stored") & F.col("fsize").isNotNull(), F.lit("skipped"))
        .alias("status"),
    )


def _copy_batches(copier: Copier) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            receipts = []
            for fname, target, fsize, route in zip(batch["fname"], batch["target"], batch["fsize"], batch["route"]):
                size = None if pd.isna(fsize) else int(fsize)
                try:
                    error = copier(fname, target, size, route)
                except Exception as exc:  # a failed copy becomes a receipt, not a failed job
                    error = f"{type(exc).__name__}: {exc}"
                receipts.append((fname, target, route, "failed" if error else "copied", error))
            yield pd.DataFrame(receipts, columns=["fname", "target", "route", "status", "error"])

    return run


def deal_copies(pending: DataFrame, task_bytes: int = 4 << 30, piece_files: int = 10_000) -> DataFrame:
    """Give each large file a task of its own and spread small ones evenly by size.

    Small files get as many tasks as there are slots, and more when a task would copy
    over ``task_bytes``. They are ranked by size, in pieces of about ``piece_files``, and
    dealt out in turn. The names of large files, a short list, are numbered as one piece.
    """
    found = pending.groupBy("route").agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("fsize"), F.lit(0)).alias("bytes"))
    totals = {r["route"]: (r["files"], r["bytes"]) for r in found.collect()}
    files, size = totals.get("small", (0, 0))
    slots = pending.sparkSession.sparkContext.defaultParallelism
    small_tasks = min(files, max(slots, -(-size // task_bytes)))
    large_tasks = totals.get("large", (0, 0))[0]
    is_small = F.col("route") == "small"
    piece = F.when(is_small, F.pmod(F.xxhash64("fname"), F.lit(files // piece_files + 1))).otherwise(0)
    place = F.row_number().over(Window.partitionBy("route", "_piece").orderBy(F.desc("fsize"), "fname")) - 1
    task = F.when(is_small, (F.col("_piece") + place) % max(small_tasks, 1)).otherwise(place + small_tasks)
    placed = pending.withColumn("_piece", piece).withColumn("_task", task.cast("int"))
    return placed.repartitionById(max(1, small_tasks + large_tasks), "_task").drop("_piece", "_task")


def run_ingest(plan: DataFrame, copier: Copier) -> DataFrame:
    """Copy the planned files and return one receipt per file (lazy; write it once)."""
    decided = plan.where(F.col("status").isNotNull()).select(
        "fname", "target", "route", "status", F.lit(None).cast("string").alias("error")
    )
    pending = plan.where(F.col("status").isNull()).select("fname", "target", "fsize", "route")
    return decided.unionByName(deal_copies(pending).mapInPandas(_copy_batches(copier), RECEIPT_SCHEMA))


def copy_backlog(archives: DataFrame, store: DataFrame, threshold_mb: float = LARGE_FILE_MB) -> DataFrame:
    """``fname, target, fsize, route, state, stored_size`` for every distinct archive.

    ``state`` is ``complete`` when the store holds the target with the known size,
    ``incomplete`` when it holds a file of another size (an interrupted copy),
    ``missing`` when it holds none, and ``unknown_size`` when the manifests give no
    size to check against. A store may hold a name several times, in different folders:
    one file of the known size is enough, and otherwise the largest counts.
    """
    known = archives.select("file_name", F.col("fsize").alias("_known")).distinct()
    files = store.select(F.col("name").alias("file_name"), "size").join(known, "file_name")
    stored = files.groupBy("file_name", "_known").agg(F.coalesce(F.max(F.when(F.col("size") == F.col("_known"), F.col("size"))), F.max("size")).alias("stored_size"))
    large = F.col("fsize").isNull() | (F.col("fsize") >= F.lit(int(threshold_mb * BYTES_PER_MB)))
    same = (archives["file_name"] == stored["file_name"]) & archives["fsize"].eqNullSafe(stored["_known"])
    joined = archives.join(stored.select("file_name", "_known", "stored_size"), same, "left")
    return joined.select(
        "fname",
        "target",
        "fsize",
        F.when(large, F.lit("large")).otherwise(F.lit("small")).alias("route"),
        F.when(F.col("stored_size").isNull(), F.lit("missing"))
        .when(F.col("fsize").isNull(), F.lit("unknown_size"))
        .when(F.col("stored_size") == F.col("fsize"), F.lit("complete"))
        .otherwise(F.lit("incomplete"))
        .alias("state"),
        "stored_size",
    )
