"""Stream sinks with restart-safe semantics.

``UpdateLog`` keeps the rows an aggregation emits in ``update`` mode: every micro-batch
is written to its own ``batch_id=N`` directory, replacing that directory when a
batch is replayed after a restart, so replays never duplicate rows. The current
result is the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class UpdateLog:
    """Idempotent ``foreachBatch`` target for keyed update-mode output."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The newest row per key over all written batches."""
        reader = spark.read
        if schema:
            reader = reader.schema(f"{schema}, batch_id bigint")
        updates = reader.parquet(self.path)
        newest = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        latest = updates.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
        return latest.drop("_n", "batch_id")
