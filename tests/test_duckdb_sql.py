"""Each query against its cross-check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from footprints.plans import archives, comments, orders, streams, weblog

CASES = {
    "access_log_load": (weblog.parsed_log, weblog.PARSED_LOG_SQL),
    "log_time_parse": (weblog.log_time_parse_report, weblog.LOG_TIME_PARSE_SQL),
    "distinct_client_ips": (weblog.distinct_client_ips_report, weblog.DISTINCT_CLIENT_IPS_SQL),
    "distinct_agents": (weblog.distinct_agents_report, weblog.DISTINCT_AGENTS_SQL),
    "visitor_ids": (weblog.visitor_ids_report, weblog.VISITOR_IDS_SQL),
    "geolocate_ips": (weblog.geolocate_ips_report, weblog.GEOLOCATE_IPS_SQL),
    "comment_json_scan": (comments.comment_json_scan_report, comments.COMMENT_JSON_SCAN_SQL),
    "comments_per_year": (comments.comments_per_year_report, comments.COMMENTS_PER_YEAR_SQL),
    "comments_per_weekday": (comments.comments_per_weekday_report, comments.COMMENTS_PER_WEEKDAY_SQL),
    "high_score_by_day_hour": (comments.high_score_by_day_hour_report, comments.HIGH_SCORE_BY_DAY_HOUR_SQL),
    "activity_by_day_hour": (comments.activity_by_day_hour_report, comments.ACTIVITY_BY_DAY_HOUR_SQL),
    "length_by_score": (comments.length_by_score_report, comments.LENGTH_BY_SCORE_SQL),
    "top_communities": (comments.top_communities_report, comments.TOP_COMMUNITIES_SQL),
    "top_communities_by_year": (comments.top_communities_by_year_report, comments.TOP_COMMUNITIES_BY_YEAR_SQL),
    "reply_rate_by_controversy": (comments.reply_rate_by_controversy_report, comments.REPLY_RATE_BY_CONTROVERSY_SQL),
    "dataset_bytes": (archives.dataset_bytes_report, archives.DATASET_BYTES_SQL),
    "conversion_ratio": (archives.conversion_ratio_report, archives.CONVERSION_RATIO_SQL),
    "converted_years": (archives.converted_years_report, archives.CONVERTED_YEARS_SQL),
    "dropped_messages": (streams.dropped_messages_report, streams.DROPPED_MESSAGES_SQL),
    "order_status_enrichment": (orders.order_status_enrichment_report, orders.ORDER_STATUS_ENRICHMENT_SQL),
}


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["weblog_lines", "ip_ranges", "comment_records", "archive_listing", "feed_messages",
                 "channel_topics", "orders"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(sf001, name)}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    rel = duck.sql(sql)
    expected = rel.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert df.columns == list(rel.columns)
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b)
    diffs = [(x, y) for x, y in zip(a, b) if x != y and not all(
        (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9)) or p == q
        for p, q in zip(x, y))]
    assert not diffs, diffs[:3]
