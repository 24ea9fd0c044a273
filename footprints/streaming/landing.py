"""Land relayed feed messages in a stored dataset, each message once.

Every micro-batch is merged into the dataset by message id. The stored ids are the memory of
what has landed, so a redelivery is recognised however late it comes, and a batch that is
repeated after a restart changes nothing. Of several deliveries the first received stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footprints.sinks.versions import VersionedDataset, merge_rows
from footprints.streaming.relay import relayed_messages

LANDED_SCHEMA = "msg_id bigint, topic string, payload string, published_at timestamp, received_at timestamp"


def start_landing(
    messages: DataFrame, topics: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, VersionedDataset]:
    """Merge the relayed messages of a stream into the dataset at ``path``, partitioned by topic."""
    stored = VersionedDataset(messages.sparkSession, path, "topic", LANDED_SCHEMA)
    rows = relayed_messages(messages, topics).select("msg_id", "topic", "payload", "published_at", "received_at")

    def land(batch: DataFrame, _: int) -> None:
        merge_rows(stored, batch, "msg_id", -F.unix_micros("received_at"))

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return (writer.trigger(availableNow=True) if available_now else writer).start(), stored
