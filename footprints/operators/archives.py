"""Archive manifests and storage listings: classes, paths, yearly totals, byte counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprints.sources.files import is_data_file

LARGE_FILE_MB = 3000
BYTES_PER_MB = 1_000_000

_YEAR_SEGMENT = r"(^|/)year=([0-9]{4})(/|\z)"


def size_classes(entries: DataFrame, threshold_mb: float = LARGE_FILE_MB) -> DataFrame:
    """Keep ``.bz2`` archives, add ``size_mb`` and class each as small, large or unknown.

    The suffix test is case-sensitive, so checksum and text companions such as
    ``x.bz2.md5`` drop out. Exactly ``threshold_mb`` is large.
    """
    archives = entries.where(F.col("fname").endswith(".bz2"))
    size_mb = F.col("fsize").cast("double") / BYTES_PER_MB
    return archives.select(
        "manifest_id",
        "position",
        "fname",
        "fsize",
        size_mb.alias("size_mb"),
        F.when(size_mb.isNull(), F.lit("unknown"))
        .when(size_mb >= threshold_mb, F.lit("large"))
        .otherwise(F.lit("small"))
        .alias("size_class"),
    )


def _path_parts(target_prefix: str) -> list[Column]:
    """Year (second path segment), flat file name and target path of an archive's ``fname``."""
    file_name = F.substring_index("fname", "/", -1)
    year = F.when(F.col("fname").contains("/"), F.get(F.split("fname", "/", -1), 1))
    return [year.alias("year"), file_name.alias("file_name"), F.concat(F.lit(target_prefix), file_name).alias("target")]


def archive_paths(classified: DataFrame, target_prefix: str = "raw/") -> DataFrame:
    """Year, flat file name and target path of each listed archive."""
    return classified.select("manifest_id", "position", "fname", *_path_parts(target_prefix))


def distinct_archives(classified: DataFrame, target_prefix: str = "raw/") -> DataFrame:
    """One row per distinct ``fname`` with its largest known size, year and target."""
    return classified.groupBy("fname").agg(F.max("fsize").alias("fsize")).select("fname", "fsize", *_path_parts(target_prefix))


def manifest_by_year(archives: DataFrame, large_bytes: int = LARGE_FILE_MB * BYTES_PER_MB) -> DataFrame:
    """Number, total size and large/unknown counts of distinct archives per year."""
    return archives.groupBy("year").agg(
        F.count(F.lit(1)).alias("files"),
        (F.sum("fsize").cast("double") / BYTES_PER_MB).alias("total_mb"),
        F.count_if(F.col("fsize") >= large_bytes).alias("large_files"),
        F.count_if(F.col("fsize").isNull()).alias("unknown_size"),
    )


def large_archive_count(classified: DataFrame) -> DataFrame:
    """Manifest entries at or above the large-file threshold, and those without size."""
    return classified.agg(
        F.count_if(F.col("size_class") == "large").alias("large_files"),
        F.count_if(F.col("size_class") == "unknown").alias("unknown_files"),
    )


def dataset_bytes(listing: DataFrame) -> DataFrame:
    """Data files and their bytes per dataset of a storage listing."""
    data = is_data_file(F.col("path"))
    return listing.groupBy("dataset").agg(
        F.count_if(data).alias("files"),
        F.coalesce(F.sum(F.when(data, F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def conversion_ratio(listing: DataFrame, raw: str = "raw", converted: str = "converted") -> DataFrame:
    """Converted bytes over raw bytes, the size change caused by conversion."""
    data = listing.where(is_data_file(F.col("path")))
    totals = data.agg(
        F.coalesce(F.sum(F.when(F.col("dataset") == raw, F.col("size"))), F.lit(0)).cast("bigint").alias("raw_bytes"),
        F.coalesce(F.sum(F.when(F.col("dataset") == converted, F.col("size"))), F.lit(0))
        .cast("bigint")
        .alias("converted_bytes"),
    )
    return totals.select(
        "raw_bytes",
        "converted_bytes",
        F.when(F.col("raw_bytes") != 0, F.col("converted_bytes").cast("double") / F.col("raw_bytes")).alias("ratio"),
    )


def converted_years(listing: DataFrame, converted: str = "converted") -> DataFrame:
    """Years of the converted dataset from ``year=YYYY`` directories, with file and byte counts."""
    files = listing.where((F.col("dataset") == converted) & is_data_file(F.col("path")))
    tagged = files.select(F.regexp_extract("path", _YEAR_SEGMENT, 2).alias("y"), "size").where(F.col("y") != "")
    return tagged.groupBy(F.col("y").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes")
    )
