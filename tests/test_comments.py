from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from footprints.operators import comments as ops
from footprints.plans import comments as jobs
from footprints.sources import partitioned
from footprints.sources.comments import COMMENT_COLUMNS, COMMENT_SCHEMA_DDL, scan_comment_json

from . import oracles
from .helpers import assert_same_rows, plan_text, rows_of

DAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


@pytest.fixture(scope="module")
def odd_comments(odd_dir):
    return oracles.comment_rows(odd_dir)


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_scan_matches_python_json(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(jobs.comments(spark, data_dir), oracles.comment_rows(data_dir), COMMENT_COLUMNS)


def test_scan_types_and_quarantine(spark):
    # made-up archive lines covering each typing rule
    raw = [
        (1, '{"id":"a","created_utc":"1202638499","score":5,"body":"x","controversiality":1,"retrieved_on":9}'),
        (2, '{"id":"b","created_utc":1420070399,"score":"12","body":null}'),
        (3, '{"id":7,"created_utc":"unknown","score":1.5,"author":["x"]}'),
        (4, '{"id":"d","created_utc":-5,"score":99999999999999999999}'),
        (5, '{"id":"e","body":"caf\\u00e9 \\ud83d\\ude00","created_utc":"00012"}'),
        (6, '{"id":"trunc","body":"abc'),
        (7, '[1, 2]'),
        (8, '"just text"'),
        (9, ''),
        (10, "{'id':'q'}"),
    ]
    scan = scan_comment_json(spark.createDataFrame(raw, "record_id bigint, raw string"))
    got = {r["record_id"]: r.asDict() for r in scan.rows.collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert (got[1]["created_utc"], got[1]["year"], got[1]["score"], got[1]["controversiality"]) == (1202638499, 2008, 5, 1)
    assert (got[2]["created_utc"], got[2]["year"], got[2]["score"], got[2]["body"]) == (1420070399, 2014, None, None)
    assert (got[3]["id"], got[3]["created_utc"], got[3]["score"], got[3]["author"]) == (None, None, None, None)
    assert (got[4]["created_utc"], got[4]["year"], got[4]["score"]) == (-5, 1969, None)
    assert got[5]["body"] == "café \U0001F600" and got[5]["created_utc"] == 12
    assert sorted(r["record_id"] for r in scan.quarantine.collect()) == [6, 7, 8, 9, 10]


def test_comments_per_year(spark, odd_dir, odd_comments):
    want = Counter(c["year"] for c in odd_comments)
    assert dict(rows_of(jobs.comments_per_year_report(spark, odd_dir))) == dict(want)


def test_comments_per_weekday(spark, odd_dir, odd_comments):
    want = Counter()
    for c in odd_comments:
        if c["year"] == 2014:
            want[datetime.fromtimestamp(c["created_utc"], tz=timezone.utc).strftime("%A")] += 1
    got = {r["day"]: (r["day_no"], r["comments"]) for r in jobs.comments_per_weekday_report(spark, odd_dir).collect()}
    assert {d: n for d, (_, n) in got.items()} == dict(want)
    assert all(DAYS[no - 1] == d for d, (no, _) in got.items())


def _pacific_cells(comments, year, measure):
    zone = ZoneInfo("America/Los_Angeles")
    cells = defaultdict(int)
    for c in comments:
        if c["year"] != year:
            continue
        local = datetime.fromtimestamp(c["created_utc"], tz=timezone.utc).astimezone(zone)
        key = (local.strftime("%A"), f"{local.hour % 12 or 12} {'AM' if local.hour < 12 else 'PM'}",
               (local.isoweekday() % 7) + 1, local.hour)
        cells[key] += measure(c)
    return [(*k, v) for k, v in cells.items()]


def test_high_score_by_day_hour(spark, odd_dir, odd_comments):
    want = _pacific_cells(odd_comments, 2014, lambda c: int(c["score"] is not None and c["score"] >= 1000))
    got = rows_of(jobs.high_score_by_day_hour_report(spark, odd_dir), ["day", "hour", "day_no", "hour_no", "score_gt_1k"])
    assert got == sorted(want, key=repr)


def test_activity_by_day_hour(spark, odd_dir, odd_comments):
    want = _pacific_cells(odd_comments, 2014, lambda c: 1)
    got = rows_of(jobs.activity_by_day_hour_report(spark, odd_dir), ["day", "hour", "day_no", "hour_no", "comments"])
    assert got == sorted(want, key=repr)
    assert sum(r[-1] for r in got) == sum(c["year"] == 2014 for c in odd_comments)


def test_pacific_shift_follows_daylight_saving(spark):
    # 2014-03-09 10:30 UTC is 03:30 PDT (after the change); 09:30 UTC is 01:30 PST
    rows = [(1, '{"id":"a","created_utc":1394361000,"score":1000}'), (2, '{"id":"b","created_utc":1394357400,"score":999}'),
            (3, '{"id":"c","created_utc":1388534400,"score":5}')]  # 2014-01-01 00:00 UTC: 31 Dec, 4 PM
    scan = scan_comment_json(spark.createDataFrame(rows, "record_id bigint, raw string"))
    got = rows_of(ops.high_score_by_day_hour(scan.rows), ["day", "hour", "score_gt_1k"])
    assert got == sorted([("Sunday", "3 AM", 1), ("Sunday", "1 AM", 0), ("Tuesday", "4 PM", 0)], key=repr)


def test_day_hour_matrix_and_unpivot(spark, odd_dir, odd_comments):
    cells = {(no, h): v for _, _, no, h, v in _pacific_cells(
        odd_comments, 2014, lambda c: int(c["score"] is not None and c["score"] >= 1000))}
    matrix = jobs.high_score_matrix_report(spark, odd_dir).collect()
    assert [r["day_no"] for r in matrix] == list(range(1, 8)) and [r["day"] for r in matrix] == DAYS
    for r in matrix:
        assert [r[f"h{h:02d}"] for h in range(24)] == [cells.get((r["day_no"], h)) for h in range(24)]
    melted = jobs.unpivot_measures_report(spark, odd_dir)
    grid = jobs.high_score_by_day_hour_report(spark, odd_dir)
    assert rows_of(melted) == sorted(
        ((d, h, "score_gt_1k", v) for d, h, v in rows_of(grid, ["day", "hour", "score_gt_1k"])), key=repr
    )
    back = melted.groupBy("day", "hour").pivot("variable", ["score_gt_1k"]).agg(F.first("value"))
    assert rows_of(back, ["day", "hour", "score_gt_1k"]) == rows_of(grid, ["day", "hour", "score_gt_1k"])


def test_length_by_score(spark, odd_dir, odd_comments):
    groups = defaultdict(list)
    for c in odd_comments:
        if c["year"] in (2010, 2011, 2012) and c["score"] is not None and -200 <= c["score"] <= 2000:
            groups[c["score"]].append(len(c["body"]) if c["body"] is not None else None)
    got = {r["score"]: r for r in jobs.length_by_score_report(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for score, lens in groups.items():
        known = [x for x in lens if x is not None]
        row = got[score]
        assert row["num_comments"] == len(lens)
        if known:
            assert math.isclose(row["avg_comment_length"], sum(known) / len(known))
        else:
            assert row["avg_comment_length"] is None
        if len(known) >= 2:
            mean = sum(known) / len(known)
            sd = math.sqrt(sum((x - mean) ** 2 for x in known) / (len(known) - 1))
            assert math.isclose(row["se_comment_length"], sd / math.sqrt(len(lens)), rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert row["se_comment_length"] is None


def test_top_communities(spark, odd_dir, odd_comments):
    counts = Counter(c["subreddit"] for c in odd_comments if c["year"] == 2014)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], (kv[0] is not None, kv[0] or "")))[:20]
    got = sorted(rows_of(jobs.top_communities_report(spark, odd_dir), ["rank", "subreddit", "num_comments"]))
    assert got == [(i + 1, s, n) for i, (s, n) in enumerate(ranked)]


def test_top_communities_by_year(spark, odd_dir, odd_comments):
    per_year = defaultdict(Counter)
    for c in odd_comments:
        if c["year"] is not None:
            per_year[c["year"]][c["subreddit"]] += 1
    want = []
    for y, counts in per_year.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], (kv[0] is not None, kv[0] or "")))[:20]
        want += [(y, i + 1, s, n) for i, (s, n) in enumerate(ranked)]
    df = jobs.top_communities_by_year_report(spark, odd_dir)
    assert sorted(rows_of(df, ["year", "rank", "subreddit", "num_comments"])) == sorted(want)
    assert "WindowGroupLimit" in plan_text(df)


def _latest(comments):
    best = {}
    for c in comments:
        if c["id"] is None:
            continue
        key = (c["retrieved_on"] is not None, c["retrieved_on"] or 0, c["record_id"])
        if c["id"] not in best or key > best[c["id"]][0]:
            best[c["id"]] = (key, c)
    return {i: c for i, (_, c) in best.items()}


def test_reply_rate_by_controversy(spark, odd_dir, odd_comments):
    unique = _latest(odd_comments)
    replies = Counter(c["parent_id"][3:] for c in unique.values() if c["parent_id"] and c["parent_id"].startswith("t1_"))
    stats = defaultdict(lambda: [0, 0, 0])
    for i, c in unique.items():
        s = stats[c["controversiality"]]
        s[0] += 1
        s[1] += replies[i] > 0
        s[2] += replies[i]
    got = {r["controversiality"]: r for r in jobs.reply_rate_by_controversy_report(spark, odd_dir).collect()}
    assert set(got) == set(stats)
    for k, (n, replied, total) in stats.items():
        r = got[k]
        assert (r["comments"], r["replied"]) == (n, replied)
        assert math.isclose(r["reply_rate"], replied / n) and math.isclose(r["avg_replies"], total / n)


def _depths(unique):
    out = {}
    for start in unique:
        seen, node, steps = set(), start, 0
        result = (None, None)
        while True:
            if node in seen:
                break
            seen.add(node)
            steps += 1
            parent = unique[node]["parent_id"]
            if parent is not None and parent.startswith("t3_"):
                result = (steps, node)
                break
            if parent is None or not parent.startswith("t1_") or parent[3:] not in unique:
                break
            node = parent[3:]
        out[start] = result
    return out


def test_thread_depth_brute_force(spark, odd_dir, odd_comments):
    want = _depths(_latest(odd_comments))
    got = {r["id"]: (r["depth"], r["root_id"]) for r in jobs.comment_thread_depth_report(spark, odd_dir).collect()}
    assert got == want


def test_thread_depth_loops_and_missing_parents(spark):
    # made-up threads: a chain of 9 under a post, a two-comment loop, a dangling parent and a foreign form
    rows = [(1, '{"id":"c0","parent_id":"t3_p","retrieved_on":1}')]
    rows += [(i + 1, f'{{"id":"c{i}","parent_id":"t1_c{i - 1}","retrieved_on":1}}') for i in range(1, 9)]
    rows += [(20, '{"id":"x","parent_id":"t1_y"}'), (21, '{"id":"y","parent_id":"t1_x"}'),
             (22, '{"id":"z","parent_id":"t1_x"}'), (23, '{"id":"d","parent_id":"t1_missing"}'),
             (24, '{"id":"f","parent_id":"t2_other"}'), (25, '{"id":"n"}'), (26, '{"id":"g","parent_id":"t1_d"}')]
    scan = scan_comment_json(spark.createDataFrame(rows, "record_id bigint, raw string"))
    got = {r["id"]: (r["depth"], r["root_id"]) for r in ops.thread_depth(scan.rows).collect()}
    assert got == {**{f"c{i}": (i + 1, "c0") for i in range(9)},
                   **{k: (None, None) for k in ["x", "y", "z", "d", "f", "n", "g"]}}


def test_approximate_quantiles_within_rank_bound(spark, odd_dir, odd_comments):
    lengths = defaultdict(list)
    for c in odd_comments:
        if c["body"] is not None:
            lengths[c["subreddit"]].append(len(c["body"]))
    got = {r["subreddit"]: r for r in jobs.approx_comment_length_quantiles_report(spark, odd_dir).collect()}
    assert set(got) == set(lengths)
    for sub, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[sub]["n_bodies"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[sub][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(0.01 * n, 1)


def test_approximate_authors_within_bound(spark, odd_dir, odd_comments):
    authors = defaultdict(set)
    for c in odd_comments:
        if c["author"] is not None and c["author"] != "[deleted]":
            authors[c["subreddit"]].add(c["author"])
    got = dict(rows_of(jobs.approx_community_authors_report(spark, odd_dir)))
    assert set(got) == set(authors)
    assert all(abs(got[s] - len(a)) <= max(0.1 * len(a), 2) for s, a in authors.items())


def test_parquet_conversion_round_trip_and_refusal(spark, odd_dir, odd_comments, scratch):
    target = f"{scratch}/converted"
    result = jobs.convert_to_parquet(spark, odd_dir, target, quarantine_path=f"{scratch}/quarantine")
    back = spark.read.schema(COMMENT_SCHEMA_DDL).parquet(target)
    assert_same_rows(back, odd_comments, COMMENT_COLUMNS)
    assert any(name.endswith(".gz.parquet") for name in os.listdir(target))
    assert result.input_bytes > 0 and result.output_bytes > 0 and result.quarantined > 0
    before = sorted(os.listdir(target))
    with pytest.raises(FileExistsError):
        jobs.convert_to_parquet(spark, odd_dir, target)
    assert sorted(os.listdir(target)) == before


def test_partition_round_trip_views_and_pruning(spark, odd_dir, odd_comments, scratch):
    root = f"{scratch}/by_year"
    jobs.write_by_year(spark, odd_dir, root)
    jobs.write_by_year(spark, odd_dir, root)  # a rerun replaces the earlier output
    whole = partitioned.read_partitioned(spark, root, COMMENT_SCHEMA_DDL)
    assert_same_rows(whole, odd_comments, COMMENT_COLUMNS)
    dirs = [d for d in os.listdir(root) if d.startswith("year=")]
    assert "year=__HIVE_DEFAULT_PARTITION__" in dirs
    one = partitioned.read_year(spark, root, 2014, COMMENT_SCHEMA_DDL)
    assert_same_rows(one, [c for c in odd_comments if c["year"] == 2014], COMMENT_COLUMNS)
    plan = plan_text(one)
    assert re.search(r"PartitionFilters: \[isnotnull\(year#\d+\), \(year#\d+ = 2014\)\]", plan), plan
    union = partitioned.read_years(spark, root, [2010, 2011, 2012], COMMENT_SCHEMA_DDL)
    assert_same_rows(union, [c for c in odd_comments if c["year"] in (2010, 2011, 2012)], COMMENT_COLUMNS)
    views = {r["view_name"]: (r["year"], r["rows"]) for r in partitioned.register_year_views(spark, root, "cm", COMMENT_SCHEMA_DDL).collect()}
    per_year = Counter(c["year"] for c in odd_comments if c["year"] is not None)
    assert views == {**{f"cm_{y}": (y, n) for y, n in per_year.items()}, "cm_all": (None, len(odd_comments))}
    assert spark.table("cm_2014").count() == per_year[2014] and "year" in spark.table("cm_2014").columns


def test_popular_posts_created_once(spark, odd_dir, scratch):
    first = jobs.popular_posts_table_report(spark, odd_dir, table="pp_test", path=f"{scratch}/pp")
    rows = rows_of(first)
    again = jobs.popular_posts_table_report(spark, "/nonexistent-input", table="pp_test", path=f"{scratch}/pp")
    assert rows_of(again) == rows
    assert rows == rows_of(jobs.high_score_by_day_hour_report(spark, odd_dir), ["day", "hour", "score_gt_1k"])


def test_bzip2_json_files_round_trip(spark, scratch):
    import bz2

    # made-up archive lines written as a bzip2 file and a plain file
    lines = ['{"id":"a","created_utc":1420070400,"score":3,"subreddit":"s","body":"x"}', '{"id":"b","body":', '[1]']
    os.makedirs(f"{scratch}/archives", exist_ok=True)
    with bz2.open(f"{scratch}/archives/cm_2015-01.bz2", "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(f"{scratch}/archives/cm_2015-02.json", "w") as fh:
        fh.write(lines[0].replace('"a"', '"c"') + "\n")
    from footprints.sources.comments import comment_lines_from_files

    scan = scan_comment_json(comment_lines_from_files(spark, f"{scratch}/archives"))
    assert sorted(r["id"] for r in scan.rows.collect()) == ["a", "c"]
    assert scan.quarantine.count() == 2


def test_year_bound_as_sql_parameter(spark, odd_dir, odd_comments, scratch):
    root = f"{scratch}/by_year"
    jobs.write_by_year(spark, odd_dir, root)
    partitioned.read_partitioned(spark, root, COMMENT_SCHEMA_DDL).createOrReplaceTempView("param_comments")
    one = partitioned.read_year_sql(spark, "param_comments", 2013)
    assert one.count() == sum(c["year"] == 2013 for c in odd_comments)
    assert re.search(r"PartitionFilters: \[isnotnull\(year#\d+\), \(year#\d+ = 2013\)\]", plan_text(one))


def test_reply_latency(spark, odd_dir, odd_comments):
    unique = _latest(odd_comments)
    first = {}
    for c in unique.values():
        p = c["parent_id"]
        if p and p.startswith("t1_") and c["created_utc"] is not None:
            first[p[3:]] = min(first.get(p[3:], c["created_utc"]), c["created_utc"])
    groups = defaultdict(list)
    for i, c in unique.items():
        if i in first and c["created_utc"] is not None:
            groups[(c["subreddit"], c["year"])].append(max(first[i] - c["created_utc"], 0))
    got = {(r["subreddit"], r["year"]): r for r in jobs.reply_latency_report(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for key, lat in groups.items():
        r = got[key]
        assert r["answered_comments"] == len(lat)
        assert r["mean_seconds"] == pytest.approx(sum(lat) / len(lat))
        lat.sort()
        assert r["median_seconds"] in lat


def test_calendar_order_and_labels(spark, odd_dir):
    from footprints.operators.reshape import calendar_order

    grid = jobs.high_score_by_day_hour_report(spark, odd_dir)
    forward = [(r["day_no"], r["hour_no"]) for r in calendar_order(grid).collect()]
    assert forward == sorted(forward)
    backward = [(r["day_no"], r["hour_no"]) for r in calendar_order(grid, reverse_hours=True).collect()]
    assert backward == sorted(backward, key=lambda x: (x[0], -x[1]))
    labels = {r["hour_no"]: r["hour"] for r in grid.collect()}
    assert all(labels[h] == f"{h % 12 or 12} {'AM' if h < 12 else 'PM'}" for h in labels)


def test_thread_depth_with_hot_ancestors_split(spark, odd_dir, odd_comments):
    want = _depths(_latest(odd_comments))
    got = {r["id"]: (r["depth"], r["root_id"]) for r in ops.thread_depth(jobs.comments(spark, odd_dir), hot_rows=2).collect()}
    assert got == want


def test_hot_key_join_matches_plain_join(spark):
    from footprints.operators.skew import hot_keys, join_splitting_hot_keys

    # made-up rows: key "a" holds most of them, one NULL key, one key without a match
    big = spark.createDataFrame([(i, "a") for i in range(50)] + [(100, "b"), (101, None), (102, "z")], "n int, k string")
    lookup = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    assert rows_of(hot_keys(big, "k", 10)) == [("a", 5)]
    for how in ("inner", "left"):
        plain = rows_of(big.join(lookup, "k", how), ["n", "k", "v"])
        split = rows_of(join_splitting_hot_keys(big, lookup, "k", 10, how), ["n", "k", "v"])
        assert split == plain
