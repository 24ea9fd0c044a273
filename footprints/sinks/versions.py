"""Partitioned Parquet datasets that change one partition at a time.

Spark can append to a dataset or overwrite it, but not replace rows in it safely. Here every
change writes its rows into a new folder, one directory per partition value, and then
publishes a version: a small file that lists the directories which make up the dataset.
Directories of partitions that did not change stay as they are, files and times included.

A version appears at once by renaming its finished file, so a job that is lost before leaves
the dataset as it was, and readers keep the version that they started with. Of two writers
at a time one fails. Directories that later versions no longer list are kept for such readers.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footprints.session import drop_stored, file_system, store_table

_VERSIONS = "_versions"


@dataclass
class Version:
    """Number, data directories below the root, and what the writer noted."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class VersionedDataset:
    """A dataset at ``root``, partitioned by ``column``; ``schema`` names all its columns."""

    def __init__(self, spark: SparkSession, root: str, column: str, schema: str):
        self.spark, self.root, self.column, self.schema = spark, root.rstrip("/"), column, schema

    def version(self) -> Version:
        """The newest published version; number 0 when there is none."""
        fs, path = file_system(self.spark, f"{self.root}/{_VERSIONS}")
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        numbers = [int(name) for name in names if name.isdigit()]
        if not numbers:
            return Version()
        stream = fs.open(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"{max(numbers):012d}"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(max(numbers), **json.loads(text))

    def read(self, version: Version | None = None, only: list[str] | None = None) -> DataFrame:
        """The rows of a version, by default the newest, or of ``only`` some of its directories."""
        folders = (version or self.version()).folders if only is None else only
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, change string").option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).drop("change")

    def publish(self, base: Version, rows: DataFrame, replaces: set[str] = frozenset(), **notes) -> Version:
        """Write ``rows`` and publish the version after ``base``, without the directories that they replace."""
        fs, root = file_system(self.spark, self.root)
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folders = [folder for folder in base.folders if folder not in replaces]
        change = f"change={uuid.uuid4().hex}"
        rows.hint("rebalance", self.column).write.partitionBy(self.column).parquet(f"{self.root}/{change}")
        written = [f.getPath().getName() for f in fs.listStatus(hadoop(root, change)) if f.isDirectory()]
        folders += [f"{change}/{name}" for name in sorted(written)]
        following = Version(base.number + 1, folders, base.notes | notes)
        draft, final = (hadoop(f"{self.root}/{_VERSIONS}/{name}") for name in (f"_{uuid.uuid4().hex}", f"{following.number:012d}"))
        stream = fs.create(draft, False)
        try:
            stream.write(json.dumps({"folders": folders, "notes": following.notes}).encode())
        finally:
            stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer has changed {self.root} meanwhile")
        return following


def folder_of_row(dataset: VersionedDataset) -> Column:
    """The directory, as versions list it, that a row of ``dataset`` was read from."""
    return F.regexp_extract("_metadata.file_path", r"/(change=[^/]+/[^/]+)/[^/]+\z", 1)


def merge_rows(dataset: VersionedDataset, rows: DataFrame, key: str, order: Column) -> Version:
    """Keep for every non-null ``key`` the row with the greatest ``order``, stored or new.

    New keys are added in new files. Where a new row takes the place of a stored one, the
    partition that held it is written again without it; other partitions are not touched.
    When no row is new or greater, nothing is written, so that deliveries may come in any
    order and more than once. Of rows equal in ``order`` the stored one stays.
    """
    base = dataset.version()
    columns = rows.columns
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("row")).select("row.*")
    if base.folders:
        stored = dataset.read(base).select(F.col(key), order.alias("_stored"), folder_of_row(dataset).alias("_folder"))
        best = best.join(stored, key, "left").where(F.col("_folder").isNull() | (order > F.col("_stored"))).drop("_stored")
    else:
        best = best.withColumn("_folder", F.lit(None).cast("string"))
    taken = store_table(best, "merge-rows")
    if taken.isEmpty():
        return base
    # at most one directory for each partition and change
    replaced = {unquote(row["_folder"]) for row in taken.where("_folder IS NOT NULL").select("_folder").distinct().collect()}
    written = taken.select(*columns)
    if replaced:
        kept = dataset.read(only=sorted(replaced)).join(taken.select(key), key, "left_anti")
        written = written.unionByName(kept.select(*columns))
    published = dataset.publish(base, written, replaced)
    drop_stored(taken)
    return published
