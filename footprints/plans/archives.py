"""Archive jobs: manifests, size classes, the distributed copy and storage totals.

Inputs (Parquet tables in ``data_dir``):

* ``archive_manifests(manifest_id, source, fetched_at, xml)``: XML file manifests
* ``archive_listing(path, dataset, name, size, modified)``: a recursive listing of
  the store holding the copied archives (``raw``) and the converted data
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footprints.operators import archives as ops
from footprints.operators.ingest import RECEIPT_SCHEMA, Copier, copy_backlog, ingest_plan, run_ingest
from footprints.session import new_run_dir
from footprints.sources.manifests import scan_manifests
from footprints.sources.tables import read_table


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file element of the XML manifests."""
    return scan_manifests(read_table(spark, data_dir, "archive_manifests"))


def manifest_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed file: manifest, position, name and its own size."""
    return manifest_entries(spark, data_dir)


def manifest_size_classes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bzip2 archives with size in MB and size class at 3000 MB."""
    return ops.size_classes(manifest_entries(spark, data_dir))


def archive_paths_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, flat file name and raw-store target of every listed archive."""
    return ops.archive_paths(manifest_size_classes_report(spark, data_dir))


def distinct_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct archive name with its largest known size."""
    return ops.distinct_archives(manifest_size_classes_report(spark, data_dir))


def manifest_by_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct archives, total MB, large and unknown-size counts per year."""
    return ops.manifest_by_year(distinct_archives(spark, data_dir))


def large_archive_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries at or above 3000 MB, and entries without a size."""
    return ops.large_archive_count(manifest_size_classes_report(spark, data_dir))


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storage listing table."""
    return read_table(spark, data_dir, "archive_listing")


def dataset_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files and bytes per dataset of the storage listing."""
    return ops.dataset_bytes(listing(spark, data_dir))


def conversion_ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted bytes over raw archive bytes."""
    return ops.conversion_ratio(listing(spark, data_dir))


def converted_years_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of the converted dataset with file and byte counts."""
    return ops.converted_years(listing(spark, data_dir))


def ingest_archives(
    spark: SparkSession,
    archives: DataFrame,
    store: DataFrame,
    copier: Copier,
    receipts_path: str | None = None,
) -> DataFrame:
    """Copy every planned archive with ``copier`` and store one receipt per file.

    ``archives``: distinct archives (``fname, fsize, file_name, target``); ``store``:
    the store's current files (``name, size``). The receipts are written once (the
    copies run exactly in that write) and returned read back from ``receipts_path``.
    """
    receipts_path = receipts_path or new_run_dir(spark, "ingest_receipts")
    receipts = run_ingest(ingest_plan(archives, store), copier)
    receipts.write.mode("errorifexists").parquet(receipts_path)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)


def raw_store_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw store's current files (``name, size``) from the storage listing."""
    return listing(spark, data_dir).where(F.col("dataset") == "raw").select("name", "size")


def archive_copy_backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which listed archives the raw store still lacks or holds incompletely."""
    return copy_backlog(distinct_archives(spark, data_dir), raw_store_listing(spark, data_dir))


def archive_ingest_report(spark: SparkSession, data_dir: str, copier: Copier) -> DataFrame:
    """Copy the manifests' archives into the raw store described by the listing."""
    return ingest_archives(spark, distinct_archives(spark, data_dir), raw_store_listing(spark, data_dir), copier)


# --- cross-check SQL (DuckDB) over the same tables, registered as views by name ---------

_DATA_FILE = "NOT regexp_matches(path, '(^|/)[_.]')"

# Data files and bytes per dataset of the storage listing.
DATASET_BYTES_SQL = (
    f"SELECT dataset, count(*) FILTER (WHERE {_DATA_FILE}) AS files, "
    f"CAST(coalesce(sum(size) FILTER (WHERE {_DATA_FILE}), 0) AS BIGINT) AS bytes FROM archive_listing GROUP BY dataset"
)

# Converted bytes over raw bytes.
CONVERSION_RATIO_SQL = f"""
SELECT raw_bytes, converted_bytes, CASE WHEN raw_bytes <> 0 THEN converted_bytes / raw_bytes END AS ratio
FROM (SELECT CAST(coalesce(sum(size) FILTER (WHERE dataset = 'raw'), 0) AS BIGINT) AS raw_bytes,
             CAST(coalesce(sum(size) FILTER (WHERE dataset = 'converted'), 0) AS BIGINT) AS converted_bytes
      FROM archive_listing WHERE {_DATA_FILE})
"""

# Years of the converted dataset from exact year=YYYY directories.
CONVERTED_YEARS_SQL = f"""
SELECT CAST(regexp_extract(path, '(^|/)year=([0-9]{{4}})(/|$)', 2) AS INTEGER) AS year, count(*) AS files,
       CAST(sum(size) AS BIGINT) AS bytes
FROM archive_listing
WHERE dataset = 'converted' AND {_DATA_FILE} AND regexp_matches(path, '(^|/)year=[0-9]{{4}}(/|$)')
GROUP BY 1
"""
