"""Writers: stored tables, create-once tables, new Parquet datasets and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footprints.session import path_exists


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as Parquet table ``name`` at ``path``, replacing an earlier one.

    Returns the stored table read back, so later steps read the written files and
    not the lineage that produced them.
    """
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def create_table_once(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create Parquet table ``name`` at ``path`` from ``df`` unless it already exists.

    An existing table is left untouched and its rows are returned unchanged.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.mode("ignore").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def write_new_parquet(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``df`` as a new Parquet dataset; fail, writing nothing, if ``path`` exists."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"target already exists: {path}")
    df.write.mode("errorifexists").option("compression", compression).parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str, compression: str = "snappy") -> None:
    """Write one ``column=value`` directory per value, replacing earlier output at ``path``.

    The rebalance hint lets adaptive execution size the output files and split a
    large value over several tasks instead of writing it from one.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("compression", compression)
        .partitionBy(column)
        .parquet(path)
    )


def export_csv(df: DataFrame, path: str, table: str) -> DataFrame:
    """Store ``df`` as headerless comma-separated files at ``path``, replacing earlier ones there.

    The files make up the table ``table``, which is returned.
    """
    df.write.mode("overwrite").format("csv").option("header", "false").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)
