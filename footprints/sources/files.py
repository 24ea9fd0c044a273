"""File listings as rows: which files a dataset holds and how large they are.

``binaryFile`` lists files in parallel and exposes ``path`` and ``length``; when
``content`` is not selected the files are never opened. Data files are those with
no path segment starting with ``_`` or ``.``, which leaves out ``_SUCCESS``
markers, ``.crc`` checksums and anything under ``_temporary``. Spark's listing
already skips such entries; ``is_data_file`` applies the same rule to listings
that come from elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# a '/'-separated path segment that starts with '_' or '.'
_HIDDEN_SEGMENT = r"(^|/)[_.]"


def is_data_file(path: Column) -> Column:
    """True for paths with no segment starting with '_' or '.'."""
    return ~path.rlike(_HIDDEN_SEGMENT)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, name, size`` for every file below ``root``, recursively."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("length").alias("size"))
    )
    return listed.select("path", F.substring_index("path", "/", -1).alias("name"), "size")


def dataset_bytes_at(spark: SparkSession, root: str) -> int:
    """Total bytes of the data files below ``root`` (0 when there are none)."""
    files = list_files(spark, root)
    total = files.where(is_data_file(F.col("path"))).agg(F.coalesce(F.sum("size"), F.lit(0)).alias("b")).first()
    return int(total["b"])
