"""Relay feed messages to per-channel topics with Structured Streaming.

Messages ``(msg_id, channel, payload, published_at, received_at)`` arrive as a
stream. A message is relayed when its channel matches a row of the channel-topic
table exactly and its payload is valid JSON that is not empty (``null``, ``{}``,
``[]``, ``""``, ``0`` or ``false``). Each relayed message becomes one keyless record
``(topic, value)`` whose value is the payload's UTF-8 JSON bytes; redeliveries are
relayed again (at-least-once delivery, no de-duplication).

The topic table is small configuration joined to the stream as a broadcast
(stream-static join); the relay itself is stateless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footprints.functions.json import is_one_json_value
from footprints.session import bounded_broadcast
from footprints.streaming.sinks import UpdateLog

FEED_SCHEMA = "msg_id bigint, channel string, payload string, published_at timestamp, received_at timestamp"
RELAY_SCHEMA = "msg_id bigint, topic string, value binary"
VOLUME_SCHEMA = "topic string, window_start timestamp, messages bigint"

# JSON texts of the values treated as an empty message.
EMPTY_JSON = ["null", "{}", "[]", '""', "0", "false"]

BROADCAST_TOPICS = 100_000


def _parsed(payload: Column) -> Column:
    return F.try_parse_json(payload)


def payload_state(payload: Column) -> Column:
    """'ok', 'empty' or 'invalid_json' for a message payload."""
    value = _parsed(payload)
    # only short texts can be empty values; long payloads are never re-serialised
    compact = F.regexp_replace(payload, r"\s+", "")
    empty = F.is_variant_null(value) | (
        (F.length(compact) <= 7) & F.to_json(value).isin(EMPTY_JSON)
    )
    return (
        F.when(payload.isNull(), F.lit("empty"))
        .when(value.isNull() | ~is_one_json_value(payload), F.lit("invalid_json"))
        .when(empty, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def accept_duplicate_keys(df: DataFrame) -> DataFrame:
    """Let payload parsing accept objects that repeat a key (the last value wins).

    Such payloads are valid JSON; the setting is read when the parse expression is
    planned, so it is set before any relay plan is built.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def topic_table(topics: DataFrame) -> DataFrame:
    """The channel-to-topic table, marked for broadcast while it is small."""
    return bounded_broadcast(topics.select("channel", "topic").dropDuplicates(["channel"]), BROADCAST_TOPICS)


def relayed_messages(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """The messages that are relayed, with their topic (batch or stream)."""
    routed = accept_duplicate_keys(messages).join(topic_table(topics), "channel")
    return routed.where(payload_state(F.col("payload")) == "ok")


def relay_records(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """``msg_id, topic, value`` for every relayed message (batch or stream)."""
    return relayed_messages(messages, topics).select("msg_id", "topic", F.encode(F.col("payload"), "UTF-8").alias("value"))


def dropped_messages(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Messages the relay does not forward, with the reason."""
    known = topic_table(topics).select("channel", F.lit(True).alias("_known"))
    tagged = accept_duplicate_keys(messages).join(known, "channel", "left").select(
        "msg_id",
        "channel",
        "received_at",
        F.when(F.col("_known").isNull(), F.lit("unknown_channel"))
        .otherwise(payload_state(F.col("payload")))
        .alias("reason"),
    )
    return tagged.where(F.col("reason") != "ok")


def feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob`` as feed messages."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_relay(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    path: str | None = None,
    kafka_servers: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish relay records to the chosen sink: ``kafka``, ``console``, ``kafka+console`` or ``parquet``.

    Kafka receives keyless records on each row's topic. All sinks keep a checkpoint,
    so a restarted relay resumes after the last committed batch.
    """
    writer = records.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    if sink == "kafka":
        if not kafka_servers:
            raise ValueError("kafka sink needs kafka_servers")
        return writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers).start()
    if sink == "console":
        return writer.format("console").start()
    if sink == "kafka+console":
        if not kafka_servers:
            raise ValueError("kafka sink needs kafka_servers")

        def both(batch: DataFrame, batch_id: int) -> None:
            batch.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
            batch.show(truncate=False)

        return writer.foreachBatch(both).start()
    if sink == "parquet":
        if not path:
            raise ValueError("parquet sink needs a path")
        return writer.format("parquet").start(path)
    raise ValueError(f"unknown sink {sink!r}; choose kafka, console, kafka+console or parquet")


# Messages may arrive up to three hours after publication; the watermark keeps a
# margin over that so a message exactly three hours late is never dropped.
ALLOWED_LATENESS = "4 hours"


def topic_volume(records_with_time: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Relayed messages per topic per minute of publication, tolerating late arrivals.

    State for a minute is dropped once the watermark (latest publication time seen
    minus ``lateness``) passes it, so memory stays bounded on an endless feed.
    """
    return (
        records_with_time.withWatermark("published_at", lateness)
        .groupBy("topic", F.window("published_at", "1 minute"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("topic", F.col("window.start").alias("window_start"), "messages")
    )


def relayed_with_time(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Topic and publication time of every relayed message (batch or stream)."""
    return relayed_messages(messages, topics).select("topic", "published_at")


def start_topic_volume(
    messages: DataFrame, topics: DataFrame, path: str, checkpoint: str, lateness: str = ALLOWED_LATENESS,
    available_now: bool = True,
) -> tuple[StreamingQuery, UpdateLog]:
    """Maintain per-topic minute counts in an update log at ``path``."""
    log = UpdateLog(path, ["topic", "window_start"])
    writer = (
        topic_volume(relayed_with_time(messages, topics), lateness)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), log
