"""Datasets that are merged delivery by delivery: comments, daily traffic, feed messages."""

from __future__ import annotations

import glob
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from footprints.plans import comments, weblog
from footprints.sinks.versions import VersionedDataset, merge_rows
from footprints.sources.comments import COMMENT_COLUMNS
from footprints.sources.tables import read_table
from footprints.streaming import landing, relay

from . import oracles
from .helpers import assert_same_rows, rows_of
from .test_networks import latest

SCHEMA = "id string, rank int, year int"


def files(root: str) -> dict[str, float]:
    return {path: os.stat(path).st_mtime for path in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def test_only_changed_partitions_are_written(spark, scratch):
    dataset = VersionedDataset(spark, f"{scratch}/data", "year", SCHEMA)

    def merge(rows):
        version = merge_rows(dataset, spark.createDataFrame(rows, SCHEMA), "id", F.col("rank"))
        return version.number, {tuple(r) for r in dataset.read().collect()}

    first = {("a", 1, 2001), ("b", 5, 2002), ("c", 1, None)}
    assert merge([*first, ("a", 0, 2003), (None, 9, 2001)]) == (1, first)
    before = files(scratch)
    # repeated, older and keyless rows change nothing
    assert merge([("b", 5, 2002), ("a", 0, 2009), (None, 1, 2001)]) == (1, first) and files(scratch) == before
    # a new row is added beside the stored ones, a greater one moves to another year
    assert merge([("d", 1, 2002)]) == (2, first | {("d", 1, 2002)})
    assert merge([("a", 2, 2002)]) == (3, {("a", 2, 2002), ("b", 5, 2002), ("c", 1, None), ("d", 1, 2002)})
    assert {path: time for path, time in files(scratch).items() if path in before} == before
    assert not any("year=2001" in folder for folder in dataset.version().folders)
    # the partition of a row without a year is found again
    assert merge([("c", 2, 2001)])[1] == {("a", 2, 2002), ("b", 5, 2002), ("c", 2, 2001), ("d", 1, 2002)}


def test_a_second_writer_fails(spark, scratch):
    dataset = VersionedDataset(spark, f"{scratch}/data", "year", SCHEMA)
    base, rows = dataset.version(), spark.createDataFrame([("a", 1, 2001)], SCHEMA)
    dataset.publish(base, rows)
    with pytest.raises(RuntimeError):
        dataset.publish(base, rows)
    assert dataset.read().count() == 1


def test_comment_archives_in_any_order(spark, odd_dir, scratch):
    records = read_table(spark, odd_dir, "comment_records")
    archives = sorted(r.archive for r in records.select("archive").distinct().collect())
    expected = list(latest(oracles.comment_rows(odd_dir)).values())
    late, early = records.where(F.col("archive") >= archives[40]), records.where(F.col("archive") < archives[45])  # five come twice
    for root, deliveries in ((f"{scratch}/a", (late, early)), (f"{scratch}/b", (early, late))):
        for delivery in deliveries:
            stored = comments.merge_archives(spark, delivery, root)
        assert_same_rows(stored.read(), expected, COMMENT_COLUMNS)
    before = files(scratch)
    comments.merge_archives(spark, late, f"{scratch}/a")
    assert files(scratch) == before


def test_daily_traffic_of_late_and_repeated_files(spark, odd_dir, scratch):
    days = defaultdict(list)
    for r in oracles.enriched(odd_dir):
        if r["event_time"] is not None:
            days[r["event_time"].date()].append(r)
    expected = [{"day": day, "requests": len(rows), "visitors": len({r["visitor_id"] for r in rows}), "bytes": sum(r["content_size"] or 0 for r in rows)}
                for day, rows in days.items()]
    lines, root = read_table(spark, odd_dir, "weblog_lines"), f"{scratch}/traffic"
    one_file = F.col("log_file") == lines.agg(F.max("log_file")).scalar()
    weblog.deliver_log_files(spark, lines.where(one_file), odd_dir, root)
    table = weblog.deliver_log_files(spark, lines, odd_dir, root)
    assert_same_rows(table, expected, table.columns)
    before = files(scratch)
    weblog.deliver_log_files(spark, lines.where(one_file), odd_dir, root)
    assert files(scratch) == before


def test_feed_lands_once_across_restarts(spark, odd_dir, scratch):
    feed, topics = read_table(spark, odd_dir, "feed_messages"), read_table(spark, odd_dir, "channel_topics")
    first = {}
    for r in relay.relayed_messages(feed, topics).select("msg_id", "topic", "payload", "published_at", "received_at").collect():
        if r.msg_id not in first or r.received_at < first[r.msg_id].received_at:
            first[r.msg_id] = r
    # the later half comes first, so that stored messages have to give way to earlier deliveries
    middle = feed.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).scalar()
    for part in (F.unix_micros("received_at") > middle, F.unix_micros("received_at") <= middle, F.lit(True)):
        feed.where(part).coalesce(2).write.mode("append").parquet(f"{scratch}/feed")
        query, stored = landing.start_landing(relay.feed_stream(spark, f"{scratch}/feed", files_per_batch=1), topics, f"{scratch}/landed", f"{scratch}/checkpoint")
        query.awaitTermination()
    assert rows_of(stored.read(), ["msg_id", "topic", "payload", "received_at"]) == sorted(((r.msg_id, r.topic, r.payload, r.received_at) for r in first.values()), key=repr)
