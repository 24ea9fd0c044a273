from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footprints.functions.enrichment import register_sql_functions
from footprints.plans import orders, streams
from footprints.plans import weblog as log_jobs
from footprints.sources.access_log import LOG_COLUMNS, parse_access_log
from footprints.sources.tables import read_table
from footprints.streaming import relay, weblog

from .helpers import rows_of


def _split_table(spark, data_dir, name, key, parts, folder):
    """Write the table as ``parts`` Parquet files ordered by ``key`` (one per arrival)."""
    df = read_table(spark, data_dir, name)
    bounds = df.select(F.percentile_approx(key, [i / parts for i in range(1, parts)], 10000).alias("b")).first()["b"]
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= edges[i + 1])
        out = f"{folder}/part{i:02d}"
        part.coalesce(1).write.parquet(out)
        files.append(out)
    return files


def _arrive(files, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, src in enumerate(files[:upto]):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                target = f"{landing}/{i:02d}-{name}"
                if not os.path.exists(target):
                    os.link(f"{src}/{name}", target)


def _relay_rows(df):
    return sorted((r["msg_id"], r["topic"], json.dumps(json.loads(bytes(r["value"]).decode("utf-8")), sort_keys=True))
                  for r in df.collect())


def test_relay_matches_batch_across_restart(spark, odd_dir, scratch):
    topics = read_table(spark, odd_dir, "channel_topics")
    expected = _relay_rows(relay.relay_records(read_table(spark, odd_dir, "feed_messages"), topics))
    files = _split_table(spark, odd_dir, "feed_messages", "received_at", 4, f"{scratch}/parts")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for upto in (2, 4):
        _arrive(files, landing, upto)
        records = relay.relay_records(relay.feed_stream(spark, landing, files_per_batch=1), topics)
        relay.start_relay(records, "parquet", ckpt, path=out).awaitTermination()
    got = _relay_rows(spark.read.schema(relay.RELAY_SCHEMA).parquet(out))
    assert got == expected


def test_relay_drops_and_counts_add_up(spark, odd_dir):
    messages = read_table(spark, odd_dir, "feed_messages")
    topics = read_table(spark, odd_dir, "channel_topics")
    relayed = relay.relay_records(messages, topics).count()
    dropped = streams.dropped_messages_report(spark, odd_dir)
    assert relayed + dropped.count() == messages.count()
    reasons = Counter(r["reason"] for r in dropped.collect())
    assert set(reasons) <= {"unknown_channel", "invalid_json", "empty"}


def test_payload_states(spark):
    # made-up payloads for each empty value, invalid text and ordinary messages
    payloads = {None: "empty", "null": "empty", "{}": "empty", "[]": "empty", '""': "empty", "0": "empty",
                "false": "empty", " { } ": "empty", '{"a":': "invalid_json", "not json": "invalid_json",
                '{"a":1}': "ok", "[0]": "ok", '"x"': "ok", "1": "ok", "true": "ok", '{"t":"é ✓"}': "ok"}
    payloads['{"a":1,"a":2}'] = "ok"  # repeated keys are valid JSON
    df = relay.accept_duplicate_keys(spark.createDataFrame([(k,) for k in payloads], "payload string"))
    got = {r["payload"]: r["s"] for r in df.select("payload", relay.payload_state(F.col("payload")).alias("s")).collect()}
    assert got == payloads


def test_relay_unknown_channel_variants(spark):
    topics = spark.createDataFrame([("geo-web-hits", "web_traffic")], "channel string, topic string")
    msgs = spark.createDataFrame(
        [(1, "geo-web-hits", '{"a":1}'), (2, "Geo-Web-Hits", '{"a":1}'), (3, "geo-web-hits ", '{"a":1}'), (4, "geo-web-hits", '{"a":1}')],
        "msg_id bigint, channel string, payload string",
    ).withColumn("received_at", F.current_timestamp())
    assert sorted(r["msg_id"] for r in relay.relay_records(msgs, topics).collect()) == [1, 4]
    assert sorted(r["msg_id"] for r in relay.dropped_messages(msgs, topics).collect()) == [2, 3]


def test_topic_volume_matches_batch_across_restart(spark, odd_dir, scratch):
    topics = read_table(spark, odd_dir, "channel_topics")
    batch = relay.relayed_with_time(read_table(spark, odd_dir, "feed_messages"), topics)
    expected = rows_of(batch.groupBy("topic", F.date_trunc("minute", "published_at").alias("window_start")).count())
    files = _split_table(spark, odd_dir, "feed_messages", "received_at", 3, f"{scratch}/parts")
    landing = f"{scratch}/landing"
    for upto in (1, 3):
        _arrive(files, landing, upto)
        query, log = relay.start_topic_volume(relay.feed_stream(spark, landing, files_per_batch=1), topics,
                                              f"{scratch}/out", f"{scratch}/ckpt", lateness="1 day")
        query.awaitTermination()
    assert rows_of(log.current(spark, relay.VOLUME_SCHEMA), ["topic", "window_start", "messages"]) == expected


def test_stream_log_load_exactly_once_across_restart(spark, odd_dir, scratch):
    expected = rows_of(parse_access_log(read_table(spark, odd_dir, "weblog_lines")), LOG_COLUMNS)
    files = _split_table(spark, odd_dir, "weblog_lines", "line_id", 4, f"{scratch}/parts")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for upto in (1, 3, 4):
        _arrive(files, landing, upto)
        weblog.start_log_load(weblog.log_line_stream(spark, landing, files_per_batch=1), out, ckpt).awaitTermination()
    got = spark.read.schema(streams.LOG_SCHEMA).parquet(out)
    assert rows_of(got, LOG_COLUMNS) == expected


def test_hourly_requests_match_batch_with_late_files(spark, odd_dir, scratch):
    enriched = log_jobs.enriched_requests(spark, odd_dir).where(F.col("event_time").isNotNull())
    expected = rows_of(enriched.groupBy(F.date_trunc("hour", "event_time").alias("window_start")).count())
    prefixes, rules = log_jobs.ip_prefixes(spark, odd_dir), log_jobs.agent_rules(spark, odd_dir)
    files = _split_table(spark, odd_dir, "weblog_lines", "line_id", 3, f"{scratch}/parts")
    landing = f"{scratch}/landing"
    for upto in (2, 3):
        _arrive(files, landing, upto)
        query, log = weblog.start_hourly_requests(weblog.log_line_stream(spark, landing, files_per_batch=1),
                                                  prefixes, rules, f"{scratch}/out", f"{scratch}/ckpt")
        query.awaitTermination()
    assert rows_of(log.current(spark, weblog.HOURLY_SCHEMA), ["window_start", "requests"]) == expected


def test_registered_stream_jobs_equal_batch(spark, odd_dir):
    assert rows_of(streams.stream_access_log_load_report(spark, odd_dir)) == rows_of(log_jobs.parsed_log(spark, odd_dir), LOG_COLUMNS)
    relayed = streams.message_relay_report(spark, odd_dir)
    topics = read_table(spark, odd_dir, "channel_topics")
    assert _relay_rows(relayed) == _relay_rows(relay.relay_records(read_table(spark, odd_dir, "feed_messages"), topics))


def test_order_status_sql_functions(spark, odd_dir):
    df = orders.order_status_enrichment_report(spark, odd_dir)
    src = {r["o_orderkey"]: r["o_orderstatus"] for r in read_table(spark, odd_dir, "orders").collect()}
    rows = df.collect()
    assert len(rows) == len(src)
    assert all(r["status_label"] == ("OPEN" if src[r["o_orderkey"]] == "O" else "FULFILLED") and r["flag"] is True for r in rows)
    assert dict(df.dtypes)["flag"] == "boolean"
    assert "EvalPython" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("status,label", [("O", "OPEN"), ("F", "FULFILLED"), ("P", "FULFILLED"), ("o", "FULFILLED"),
                                          ("", "FULFILLED"), (None, "FULFILLED")])
def test_order_status_label_cases(spark, status, label):
    register_sql_functions(spark)
    df = spark.createDataFrame([(status,)], "s string")
    assert df.selectExpr("order_status_label(s) AS l", "constant_flag() AS f").first().asDict() == {"l": label, "f": True}


def test_null_to_empty(spark):
    from footprints.functions.enrichment import null_to_empty

    df = spark.createDataFrame([("x",), (None,), ("",)], "s string")
    assert [r["v"] for r in df.select(null_to_empty(F.col("s")).alias("v")).collect()] == ["x", "", ""]


def test_hourly_stream_with_unbroadcast_lookup(spark, odd_dir, scratch):
    from footprints.operators.geo import broadcast_if_bounded, prefix_table
    from footprints.sources.country_file import first_country_per_code

    countries = first_country_per_code(log_jobs.country_codes(spark, odd_dir).rows)
    tables = broadcast_if_bounded(prefix_table(read_table(spark, odd_dir, "ip_ranges"), countries), max_entries=0)
    enriched = log_jobs.enriched_requests(spark, odd_dir).where(F.col("event_time").isNotNull())
    expected = rows_of(enriched.groupBy(F.date_trunc("hour", "event_time").alias("window_start")).count())
    query, log = weblog.start_hourly_requests(
        weblog.log_line_stream(spark, odd_dir, "weblog_lines.parquet"), tables, log_jobs.agent_rules(spark, odd_dir),
        f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    assert rows_of(log.current(spark, weblog.HOURLY_SCHEMA), ["window_start", "requests"]) == expected


def test_topic_volume_counts_messages_three_hours_late(spark, scratch):
    import datetime as dt

    topics = spark.createDataFrame([("geo-web-hits", "web_traffic")], "channel string, topic string")
    noon = dt.datetime(2024, 4, 1, 12, 0, 30)
    late = noon - dt.timedelta(hours=2, minutes=55)
    landing = f"{scratch}/landing"
    # made-up feed: the first file advances event time to noon, the second brings a late message
    first = [(1, "geo-web-hits", '{"a":1}', noon, noon)]
    second = [(2, "geo-web-hits", '{"a":2}', late, noon + dt.timedelta(minutes=1))]
    spark.createDataFrame(first, relay.FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    spark.createDataFrame(second, relay.FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    stream = (
        spark.readStream.schema(relay.FEED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(landing)
    )
    query, log = relay.start_topic_volume(stream, topics, f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    got = rows_of(log.current(spark, relay.VOLUME_SCHEMA), ["topic", "window_start", "messages"])
    want = [("web_traffic", late.replace(second=0), 1), ("web_traffic", noon.replace(second=0), 1)]
    assert got == sorted(want, key=repr)
