"""Access-log streaming: append parsed lines to the log table; hourly request counts.

Both jobs read new log files as they land in a folder. Parsing is stateless, and
the Parquet file sink commits each micro-batch atomically through its metadata
log together with the checkpoint, so a restart neither loses nor repeats a line.
The hourly counts keep one state row per hour, enriched with the same broadcast
lookups as the batch table, and emit changed hours to an idempotent update log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footprints.operators.geo import RangeLookup
from footprints.operators.weblog import enrich_requests
from footprints.sources.access_log import parse_access_log
from footprints.streaming.sinks import UpdateLog

LINES_SCHEMA = "line_id bigint, log_file string, line string"
HOURLY_SCHEMA = "window_start timestamp, requests bigint"


def log_line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob`` as log lines."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_log_load(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the parsed lines to the Parquet log table at ``path`` (exactly once)."""
    writer = (
        parse_access_log(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def hourly_requests(lines: DataFrame, prefixes: RangeLookup, rules: dict) -> DataFrame:
    """Enriched requests per one-hour window of UTC event time (stream or batch)."""
    enriched = enrich_requests(parse_access_log(lines), prefixes, rules).where(F.col("event_time").isNotNull())
    counted = enriched.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("requests"))
    return counted.select(F.col("window.start").alias("window_start"), "requests")


def start_hourly_requests(
    lines: DataFrame, prefixes: RangeLookup, rules: dict, path: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, UpdateLog]:
    """Keep hourly counts up to date as lines arrive; late lines still count.

    There is no watermark: the state is one row per hour, so it stays small while
    lines days late are still added to their own hour.
    """
    log = UpdateLog(path, ["window_start"])
    writer = (
        hourly_requests(lines, prefixes, rules)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), log
