"""Year-partitioned datasets: whole reads, single-year reads and per-year views.

A dataset written with ``partitionBy("year")`` has one ``year=YYYY`` directory per
year (and ``year=__HIVE_DEFAULT_PARTITION__`` for rows without one). Reading the
root with a filter on ``year`` lets Spark prune to the matching directories, so a
one-year read lists and opens only that year's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_YEAR_DIR = r"(?:^|/)year=([0-9]{4})/"


def read_partitioned(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All partitions of ``root``; ``year`` comes from the directory names."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)


def read_year(spark: SparkSession, root: str, year: int, schema: str | None = None) -> DataFrame:
    """The rows of one year, reading only that year's directory (partition pruning)."""
    return read_partitioned(spark, root, schema).where(F.col("year") == F.lit(year))


def read_year_sql(spark: SparkSession, view: str, year: int) -> DataFrame:
    """One year from a registered view, with the year bound as a SQL parameter.

    The bound value reaches the scan as a partition filter, exactly like a literal.
    """
    return spark.sql(f"SELECT * FROM {view} WHERE year = :year", args={"year": year})


def read_years(spark: SparkSession, root: str, years: list[int], schema: str | None = None) -> DataFrame:
    """Stack the single-year reads of ``years``; each year is read once."""
    frames = [read_year(spark, root, y, schema) for y in dict.fromkeys(years)]
    if not frames:
        return read_partitioned(spark, root, schema).limit(0)
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return stacked


def partition_years(spark: SparkSession, root: str, schema: str | None = None) -> list[int]:
    """Years whose directory is exactly ``year=`` plus four digits.

    Only file paths are read (``_metadata.file_path``), never row data, and the
    result is the short list of partition values.
    """
    paths = read_partitioned(spark, root, schema).select(F.col("_metadata.file_path").alias("p"))
    years = paths.select(F.regexp_extract("p", _YEAR_DIR, 1).alias("y")).where(F.col("y") != "").distinct()
    return sorted(int(row["y"]) for row in years.collect())


def register_year_views(
    spark: SparkSession, root: str, prefix: str = "comments", schema: str | None = None
) -> DataFrame:
    """Register ``<prefix>_YYYY`` per year and ``<prefix>_all``; return their row counts.

    Rows are counted per partition directory in one pass over the dataset: a rollup
    gives each year directory's count and the grand total together. Directories
    that are not ``year=YYYY`` (such as the null partition) count only in the total.
    """
    whole = read_partitioned(spark, root, schema)
    whole.createOrReplaceTempView(f"{prefix}_all")
    for year in partition_years(spark, root, schema):
        read_year(spark, root, year, schema).createOrReplaceTempView(f"{prefix}_{year}")
    tagged = whole.select(F.regexp_extract(F.col("_metadata.file_path"), _YEAR_DIR, 1).alias("y"))
    counted = tagged.rollup("y").agg(F.count(F.lit(1)).alias("rows"), F.grouping("y").alias("is_total"))
    return counted.where((F.col("is_total") == 1) | (F.col("y") != "")).select(
        F.when(F.col("is_total") == 1, F.lit(f"{prefix}_all"))
        .otherwise(F.concat(F.lit(f"{prefix}_"), F.col("y")))
        .alias("view_name"),
        F.when(F.col("is_total") == 0, F.col("y").cast("int")).alias("year"),
        "rows",
    )
