"""Streaming jobs run over the input folder until all present input is processed.

Each job streams the named table's Parquet files from ``data_dir`` (new files that
land there are picked up on the next trigger), keeps its checkpoint below the
shared folder, and with ``available_now`` stops once everything present has been
processed. The returned DataFrame is the sink's content read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footprints.plans.weblog import agent_rules, ip_prefixes
from footprints.session import is_folder, new_run_dir
from footprints.sources.access_log import LOG_COLUMNS
from footprints.sources.tables import read_table, table_path
from footprints.streaming import landing, relay, weblog

LOG_SCHEMA = (
    "line_id bigint, ipaddress string, clientidentd string, userid string, datetime string, method string, "
    "endpoint string, protocol string, responsecode int, contentsize bigint, referrer string, agent string, "
    "duration string, ip1 string, ip2 string, ip3 string, ip4 string, parsed boolean"
)


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table, which is a single file or a folder of part files."""
    path = table_path(data_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def message_relay_report(spark: SparkSession, data_dir: str, sink: str = "parquet") -> DataFrame:
    """Relay the feed to its topics; returns the relayed records (file sink)."""
    run = new_run_dir(spark, "message_relay")
    messages = relay.feed_stream(spark, *table_files(spark, data_dir, "feed_messages"))
    records = relay.relay_records(messages, read_table(spark, data_dir, "channel_topics"))
    query = relay.start_relay(records, sink, f"{run}/checkpoint", path=f"{run}/out")
    query.awaitTermination()
    return spark.read.schema(relay.RELAY_SCHEMA).parquet(f"{run}/out")


def dropped_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages the relay does not forward, with the reason (unknown channel, invalid JSON, empty)."""
    return relay.dropped_messages(read_table(spark, data_dir, "feed_messages"), read_table(spark, data_dir, "channel_topics"))


def feed_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the relayed messages by topic as they stream in, each once; returns the stored messages."""
    run = new_run_dir(spark, "feed_landing")
    messages = relay.feed_stream(spark, *table_files(spark, data_dir, "feed_messages"))
    query, stored = landing.start_landing(messages, read_table(spark, data_dir, "channel_topics"), f"{run}/messages", f"{run}/checkpoint")
    query.awaitTermination()
    return stored.read().select("msg_id", "topic", "payload", "published_at", "received_at")


def relay_topic_volume_report(spark: SparkSession, data_dir: str, lateness: str = relay.ALLOWED_LATENESS) -> DataFrame:
    """Relayed messages per topic and minute of publication, counted by a watermarked stream."""
    run = new_run_dir(spark, "relay_topic_volume")
    messages = relay.feed_stream(spark, *table_files(spark, data_dir, "feed_messages"))
    query, log = relay.start_topic_volume(
        messages, read_table(spark, data_dir, "channel_topics"), f"{run}/out", f"{run}/checkpoint", lateness
    )
    query.awaitTermination()
    return log.current(spark, relay.VOLUME_SCHEMA)


def stream_access_log_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log lines as a stream into a Parquet log table, exactly once; returns the table."""
    run = new_run_dir(spark, "stream_access_log")
    lines = weblog.log_line_stream(spark, *table_files(spark, data_dir, "weblog_lines"))
    weblog.start_log_load(lines, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(f"{run}/out").select(*LOG_COLUMNS)


def stream_hourly_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched requests per UTC hour kept up to date by a stream; returns the final counts."""
    run = new_run_dir(spark, "stream_hourly_requests")
    lines = weblog.log_line_stream(spark, *table_files(spark, data_dir, "weblog_lines"))
    query, log = weblog.start_hourly_requests(
        lines, ip_prefixes(spark, data_dir), agent_rules(spark, data_dir), f"{run}/out", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return log.current(spark, weblog.HOURLY_SCHEMA).select("window_start", F.col("requests").cast("bigint"))


# --- cross-check SQL (DuckDB) over the same tables, registered as views by name ---------

# Feed messages the relay does not forward, with the reason.
DROPPED_MESSAGES_SQL = """
SELECT msg_id, channel, received_at, reason FROM (
  SELECT m.msg_id, m.channel, m.received_at,
    CASE WHEN t.channel IS NULL THEN 'unknown_channel'
         WHEN m.payload IS NOT NULL AND NOT json_valid(m.payload) THEN 'invalid_json'
         WHEN m.payload IS NULL OR try(json(m.payload))::VARCHAR IN ('null', '{}', '[]', '""', '0', 'false') THEN 'empty'
    END AS reason
  FROM feed_messages m LEFT JOIN channel_topics t ON t.channel = m.channel)
WHERE reason IS NOT NULL
"""
