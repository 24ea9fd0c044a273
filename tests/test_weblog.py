from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from footprints.functions.weblog import ipv4_number, parse_log_time, visitor_id
from footprints.operators import weblog as ops
from footprints.operators.agents import add_families
from footprints.operators.geo import lookup_range, prefix_table
from footprints.plans import weblog as jobs
from footprints.sources.access_log import LOG_COLUMNS, parse_access_log

from . import oracles
from .helpers import assert_same_rows, plan_text, rows_of

GOOD = (
    '172.16.1.5 - - [01/Mar/2024:00:31:12 +0000]  "GET /a HTTP/1.1" 200 3719 "-" '
    '"curl/8.5.0" 57618 "10.1.2.3, 80.22.237.66, 233.107.53.141, 245.93.216.114"'
)


def test_strict_grammar_edge_lines(spark):
    lines = [
        (1, GOOD),
        (2, GOOD.replace("]  ", "] ")),  # one space after the time
        (3, GOOD.replace(" 3719 ", " - ")),  # size '-'
        (4, GOOD.replace(', 245.93.216.114"', '"')),  # three forwarded addresses
        (5, ""),
        (6, GOOD + "\n"),  # trailing newline is not part of the grammar
        (7, GOOD.replace(" 3719 ", " 99999999999999999999 ")),  # size out of range
        (8, '1.2.3.4 - - [04/Nov/2015:08:15:00 +0000] "GET / HTTP/1.1" 200 1'),  # short common form
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    got = {r["line_id"]: r for r in parse_access_log(df, keep_rejected=True).collect()}
    assert got[1]["parsed"] and got[1]["ip1"] == "10.1.2.3" and got[1]["contentsize"] == 3719
    assert got[1]["responsecode"] == 200 and got[1]["agent"] == "curl/8.5.0" and got[1]["rejected_line"] is None
    for bad in (2, 3, 4, 5, 6, 8):
        assert not got[bad]["parsed"]
        assert all(got[bad][c] is None for c in LOG_COLUMNS[1:-1])
        assert got[bad]["rejected_line"] == dict(lines)[bad]
    assert got[7]["parsed"] and got[7]["contentsize"] is None


def test_lenient_grammar_accepts_short_form(spark):
    df = spark.createDataFrame(
        [(1, '1.2.3.4 - - [04/Nov/2015:08:15:00 +0000] "GET / HTTP/1.1" 200 -')], "line_id bigint, line string"
    )
    row = parse_access_log(df, lenient=True).first()
    assert row["parsed"] and row["ip1"] == "1.2.3.4" and row["contentsize"] is None and row["agent"] is None


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_parse_matches_python_regex(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = [{"line_id": r["line_id"], **oracles.parse_line(r["line"])} for r in oracles.table(data_dir, "weblog_lines")]
    assert_same_rows(jobs.parsed_log(spark, data_dir), expected, LOG_COLUMNS)


def test_log_time_cases(spark):
    cases = {
        "04/Nov/2015:08:15:00 +0000": datetime(2015, 11, 4, 8, 15),
        "09/Mar/2021:23:30:00 -0800": datetime(2021, 3, 10, 7, 30),
        "31/Apr/2024:10:00:00 +0000": None,
        "30/Feb/2024:10:00:00 +0000": None,
        "01/mar/2024:10:00:00 +0000": None,
        "01/Mar/2024:24:00:00 +0000": None,
        "1/Mar/2024:10:00:00 +0000": None,
        "01/Mar/2024:10:00:00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["e"] for r in df.select("t", parse_log_time(F.col("t")).alias("e")).collect()}
    assert got == cases


def test_log_time_does_not_depend_on_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = jobs.parsed_log(spark, sf001).select("line_id", F.unix_seconds(parse_log_time(F.col("datetime"))).alias("s"))
        a = rows_of(shifted)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    b = rows_of(jobs.parsed_log(spark, sf001).select("line_id", F.unix_seconds(parse_log_time(F.col("datetime"))).alias("s")))
    assert a == b


def test_log_time_matches_python(spark, odd_dir):
    expected = []
    for r in oracles.table(odd_dir, "weblog_lines"):
        p = oracles.parse_line(r["line"])
        expected.append({"line_id": r["line_id"], "event_time": oracles.parse_time(p["datetime"])})
    assert_same_rows(jobs.log_time_parse_report(spark, odd_dir), expected, ["line_id", "event_time"])


def test_ipv4_number(spark):
    cases = {"1.2.3.4": 16909060, "255.255.255.255": 4294967295, "0.0.0.0": 0, "256.1.1.1": None,
             "1.2.3": None, "2001:db8::1": None, "-": None, " 1.2.3.4": None, "1.2.3.4 ": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    assert {r["ip"]: r["n"] for r in df.select("ip", ipv4_number(F.col("ip")).alias("n")).collect()} == cases


def test_range_lookup_picks_narrowest(spark):
    # made-up ranges: a wide one, a nested narrower one, a tie on width, a reversed and a code-less one
    ranges = spark.createDataFrame(
        [
            (1, 167772160, 167837695, "AA"),  # 10.0.0.0 - 10.0.255.255
            (2, 167772416, 167772671, "BB"),  # 10.0.1.0 - 10.0.1.255
            (3, 167772416, 167772671, "CC"),  # same width, larger id
            (4, 167772800, 167772700, "DD"),  # start > end: unusable
            (5, 167772160, 167772160, None),  # no code: unusable
            (6, 167837696, 168034303, "EE"),  # 10.1.0.0 - 10.3.255.255, several /16 prefixes
            (7, 167772417, 167772417, "FF"),  # 10.0.1.1 alone, inside ranges 1 to 3
            (8, 167903232, 167969023, "GG"),  # 10.2.0.0 - 10.2.255.255, nested in range 6, exactly /16 wide
            (9, 167772672, 167838207, "HH"),  # 10.0.2.0 - 10.1.1.255, as wide as range 1, crosses a /16 edge
        ],
        "range_id bigint, ip_start bigint, ip_end bigint, cca2 string",
    )
    ips = spark.createDataFrame(
        [("10.0.0.0",), ("10.0.1.7",), ("10.0.1.255",), ("10.0.2.0",), ("10.3.255.255",), ("10.4.0.0",), ("::1",),
         ("10.0.1.1",), ("10.2.3.4",), ("10.1.0.200",), ("10.1.1.0",), ("10.1.2.0",)],
        "ip string",
    )
    got = dict(rows_of(ops.geolocate(ips, prefix_table(ranges))))
    # 10.0.2.0 lies in ranges 1 and 9 of equal width: the smaller range_id wins
    assert got == {"10.0.0.0": "AA", "10.0.1.7": "BB", "10.0.1.255": "BB", "10.0.2.0": "AA",
                   "10.3.255.255": "EE", "10.4.0.0": None, "::1": None, "10.0.1.1": "FF",
                   "10.2.3.4": "GG", "10.1.0.200": "HH", "10.1.1.0": "HH", "10.1.2.0": "EE"}


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_geolocate_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ips = sorted({oracles.parse_line(r["line"])["ip1"] for r in oracles.table(data_dir, "weblog_lines")} - {None})
    codes = oracles.geolocate(ips, oracles.table(data_dir, "ip_ranges"))
    expected = [{"ip": ip, "cca2": code} for ip, code in codes.items()]
    assert_same_rows(jobs.geolocate_ips_report(spark, data_dir), expected, ["ip", "cca2"])


def test_lookup_keeps_rows_and_needs_no_fact_shuffle(spark, sf001):
    parsed = jobs.parsed_log(spark, sf001)
    looked = lookup_range(parsed, F.col("ip1"), jobs.ip_prefixes(spark, sf001))
    assert looked.count() == parsed.count()
    plan = plan_text(looked)
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_country_codes_match_csv_reader(spark, odd_dir):
    lines = oracles.table(odd_dir, "country_lines")
    expected = [dict(zip(["line_no", "cn", "cca2", "cca3"], r)) for r in oracles.country_rows(lines)]
    codes = jobs.country_codes(spark, odd_dir)
    assert_same_rows(codes.rows, expected, ["line_no", "cn", "cca2", "cca3"])
    assert codes.skipped_count() == len(lines) - len(expected)


def test_country_line_quoting(spark):
    lines = spark.createDataFrame(
        [(1, "name,cca2,cca3"), (2, '"Outer Pragues, ""North""",SQ,SQQ'), (3, " Vargustan , DV ,DVS "),
         (4, "   "), (5, "Short,XX"), (6, "Too,Many,Fields,Here"), (7, "Ålbelberia,JH,JHV")],
        "line_no bigint, line string",
    )
    codes = jobs.parse_country_lines(lines)
    assert rows_of(codes.rows) == [
        (2, 'Outer Pragues, "North"', "SQ", "SQQ"), (3, "Vargustan", "DV", "DVS"), (7, "Ålbelberia", "JH", "JHV")
    ]
    assert codes.skipped_count() == 4


def test_ip_country_names_first_line_wins(spark, odd_dir):
    ips = sorted({oracles.parse_line(r["line"])["ip1"] for r in oracles.table(odd_dir, "weblog_lines")} - {None})
    codes = oracles.geolocate(ips, oracles.table(odd_dir, "ip_ranges"))
    countries = oracles.first_country(oracles.country_rows(oracles.table(odd_dir, "country_lines")))
    expected = [
        {"ip": ip, "cca2": c, "cca3": countries[c][0], "cn": countries[c][1]}
        for ip, c in codes.items() if c is not None and c in countries
    ]
    assert_same_rows(jobs.ip_country_names_report(spark, odd_dir), expected, ["ip", "cca2", "cca3", "cn"])


def test_agent_rules_order_and_unknowns(spark):
    rules = spark.createDataFrame(
        [(3, "browser", 3, "Safari/", "Safari"), (1, "browser", 1, "Edg/", "Edge"), (2, "browser", 2, "Chrome/", "Chrome"),
         (4, "os", 0, "Mozilla", "No browser"), (5, "browser", 0, None, "No token")],
        "rule_id bigint, kind string, priority int, token string, family string")
    agents = spark.createDataFrame(
        [("Mozilla Chrome/1 Safari/2 Edg/3",), ("Mozilla Chrome/1 Safari/2",), ("x Safari/1",), ("",), ("-",), (None,), ("edg/",)],
        "agent string",
    )
    got = dict(rows_of(add_families(agents, F.col("agent"), rules).select("agent", "browser_family")))
    assert got == {"Mozilla Chrome/1 Safari/2 Edg/3": "Edge", "Mozilla Chrome/1 Safari/2": "Chrome",
                   "x Safari/1": "Safari", "": "Other", "-": "Other", None: "Other", "edg/": "Other"}


def test_classify_agents_matches_rules(spark, odd_dir):
    rules = oracles.table(odd_dir, "agent_rules")
    agents = {oracles.parse_line(r["line"])["agent"] for r in oracles.table(odd_dir, "weblog_lines")}
    expected = [{"agent": a, "browser_family": oracles.classify(a, rules, "browser"),
                 "os_family": oracles.classify(a, rules, "os")} for a in agents]
    assert_same_rows(jobs.classify_agents_report(spark, odd_dir), expected, ["agent", "browser_family", "os_family"])
    per_browser = Counter(e["browser_family"] for e in expected)
    assert dict(rows_of(jobs.agents_per_browser_report(spark, odd_dir))) == dict(per_browser)


def test_visitor_id_is_md5_prefix(spark):
    df = spark.createDataFrame([("10.1.2.3", "curl/8.5.0")], "ip string, agent string")
    got = df.select(visitor_id(F.col("ip"), F.col("agent")).alias("v")).first()["v"]
    assert got == oracles.visitor_id("10.1.2.3", "curl/8.5.0")


def test_one_address_two_agents_is_two_visitors(spark, odd_dir):
    ids = jobs.visitor_ids_report(spark, odd_dir)
    per_ip = Counter(r["ip1"] for r in ids.collect())
    assert max(per_ip.values()) >= 1
    expected = Counter()
    for r in oracles.table(odd_dir, "weblog_lines"):
        p = oracles.parse_line(r["line"])
        if p["ip1"] is not None and p["agent"] is not None:
            expected[(p["ip1"], p["agent"])] += 1
    want = [{"ip1": i, "agent": a, "visitor_id": oracles.visitor_id(i, a), "requests": n} for (i, a), n in expected.items()]
    assert_same_rows(ids, want, ["ip1", "agent", "visitor_id", "requests"])


@pytest.fixture(scope="module")
def expected_enriched(odd_dir):
    return oracles.enriched(odd_dir)


def test_enriched_table_matches_oracle(spark, odd_dir, expected_enriched):
    df = jobs.enriched_requests(spark, odd_dir)
    assert_same_rows(df, expected_enriched, ops.ENRICHED_COLUMNS)
    assert "EvalPython" not in plan_text(df)


def test_stored_enriched_table_and_counts(spark, odd_dir, expected_enriched):
    stored = jobs.access_log_enrich_report(spark, odd_dir)
    assert_same_rows(stored, expected_enriched, ops.ENRICHED_COLUMNS)
    counts = jobs.access_log_counts_report(spark, odd_dir).first().asDict()
    assert counts["enriched_requests"] == len(expected_enriched)
    assert counts["total_lines"] >= counts["parsed_lines"] >= counts["client_lines"] >= counts["enriched_requests"]
    assert counts["distinct_ips"] >= counts["mapped_ips"]


def test_load_reports_counts_and_replaces(spark, odd_dir):
    first = jobs.load_access_log(spark, odd_dir, table="access_log_test")
    second = jobs.load_access_log(spark, odd_dir, table="access_log_test")
    lines = oracles.table(odd_dir, "weblog_lines")
    failed = sum(not oracles.parse_line(r["line"])["parsed"] for r in lines)
    assert (first.total_lines, first.failed_lines) == (len(lines), failed)
    assert second.table.count() == len(lines)
    assert second.table.where("rejected_line IS NOT NULL").count() == failed


def _audience(expected, key, k):
    visitors, requests = defaultdict(set), Counter()
    for e in expected:
        visitors[e[key]].add(e["visitor_id"])
        requests[e[key]] += 1
    ranked = sorted(visitors, key=lambda f: (-len(visitors[f]), f))[:k]
    return [(i + 1, f, len(visitors[f]), requests[f]) for i, f in enumerate(ranked)]


@pytest.mark.parametrize("k", [10, 3])
def test_browser_audience(spark, odd_dir, expected_enriched, k):
    got = rows_of(jobs.browser_audience_report(spark, odd_dir, k), ["rank", "browser_family", "visitors", "requests"])
    assert got == sorted(_audience(expected_enriched, "browser_family", k), key=repr)


def test_os_audience_and_export(spark, odd_dir, expected_enriched, scratch):
    want = _audience(expected_enriched, "os_family", 10)
    got = rows_of(jobs.os_audience_report(spark, odd_dir), ["rank", "os_family", "visitors"])
    assert got == sorted((w[:3] for w in want), key=repr)
    path = f"{scratch}/export"
    jobs.os_audience_export_report(spark, odd_dir, path=path)
    again = jobs.os_audience_export_report(spark, odd_dir, path=path)
    top = _audience(expected_enriched, "os_family", 100)
    assert sorted(rows_of(again)) == sorted((f, v) for _, f, v, _ in top)
    assert dict(again.dtypes)["users"] == "int"


def test_country_audience_exact_and_approx(spark, odd_dir, expected_enriched):
    visitors = defaultdict(set)
    for e in expected_enriched:
        visitors[e["cca3"]].add(e["visitor_id"])
    assert dict(rows_of(jobs.country_audience_report(spark, odd_dir))) == {c: len(v) for c, v in visitors.items()}
    approx = dict(rows_of(jobs.approx_country_visitors_report(spark, odd_dir)))
    assert set(approx) == set(visitors)
    for c, v in visitors.items():
        assert abs(approx[c] - len(v)) <= max(0.1 * len(v), 2)


def test_requests_per_hour(spark, odd_dir, expected_enriched):
    want = Counter(e["event_time"].hour if e["event_time"] else None for e in expected_enriched)
    assert dict(rows_of(jobs.requests_per_hour_report(spark, odd_dir))) == dict(want)


def _sessions(expected, gap):
    per = defaultdict(list)
    for e in expected:
        if e["event_time"] is not None:
            per[e["visitor_id"]].append(e["event_time"])
    out = []
    for v, times in per.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((v, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((v, start, prev, n))
    return sorted(out, key=repr)


def test_visitor_sessions_brute_force(spark, odd_dir, expected_enriched):
    got = rows_of(jobs.visitor_sessions_report(spark, odd_dir), ["visitor_id", "session_start", "session_end", "requests"])
    assert got == _sessions(expected_enriched, timedelta(minutes=30))


def test_sessions_gap_edges(spark):
    base = datetime(2024, 3, 1, 0, 0, 0)
    # made-up requests: exact 30-minute gap stays, 30 min + 1 s splits, equal times share a session
    times = [base, base + timedelta(minutes=30), base + timedelta(minutes=60, seconds=1),
             base + timedelta(minutes=60, seconds=1), base + timedelta(hours=5)]
    df = spark.createDataFrame([(7, t) for t in times], "visitor_id bigint, event_time timestamp")
    got = rows_of(ops.visitor_sessions(df, 30), ["session_start", "session_end", "requests"])
    assert got == [(base, base + timedelta(minutes=30), 2),
                   (base + timedelta(minutes=60, seconds=1), base + timedelta(minutes=60, seconds=1), 2),
                   (base + timedelta(hours=5), base + timedelta(hours=5), 1)]


def test_request_dimensions_keep_logged_user(spark, odd_dir, expected_enriched):
    df = jobs.request_dimensions_report(spark, odd_dir)
    assert sorted(r["line_id"] for r in df.collect()) == sorted(e["line_id"] for e in expected_enriched)
    assert "userid" in df.columns and "visitor_id" not in df.columns


def test_session_summary(spark, odd_dir, expected_enriched):
    sessions = _sessions(expected_enriched, timedelta(minutes=30))
    family = {e["visitor_id"]: e["browser_family"] for e in expected_enriched}
    per = defaultdict(list)
    for v, start, end, n in sessions:
        per[family[v]].append((n, (end - start).total_seconds()))
    got = {r["browser_family"]: r for r in jobs.session_summary_report(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for f, items in per.items():
        r = got[f]
        assert r["sessions"] == len(items)
        assert r["avg_requests"] == pytest.approx(sum(n for n, _ in items) / len(items))
        assert r["avg_duration_seconds"] == pytest.approx(sum(d for _, d in items) / len(items))
        assert r["single_request_share"] == pytest.approx(sum(n == 1 for n, _ in items) / len(items))


def test_error_rate_by_hour(spark, odd_dir, expected_enriched):
    groups = defaultdict(list)
    for e in expected_enriched:
        groups[(e["event_time"].hour if e["event_time"] else None, e["browser_family"])].append(e["response_code"])
    got = {(r["hour"], r["browser_family"]): r for r in jobs.error_rate_by_hour_report(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for key, codes in groups.items():
        r = got[key]
        assert r["requests"] == len(codes)
        assert r["client_error_share"] == pytest.approx(sum(400 <= c <= 499 for c in codes) / len(codes))
        assert r["server_error_share"] == pytest.approx(sum(500 <= c <= 599 for c in codes) / len(codes))


def test_lines_containing_the_field_separator(spark):
    # made-up line whose agent carries a control character (as in binary junk)
    odd_agent = "curl/8.5.0 \u0001 x"
    line = GOOD.replace('"curl/8.5.0"', f'"{odd_agent}"')
    df = spark.createDataFrame([(1, line), (2, None)], "line_id bigint, line string")
    got = {r["line_id"]: r for r in parse_access_log(df).collect()}
    assert got[1]["parsed"] and got[1]["agent"] == odd_agent and got[1]["ip4"] == "245.93.216.114"
    assert not got[2]["parsed"] and got[2]["agent"] is None


def test_cached_audience_reports_match_individual_reports(spark, odd_dir):
    reports = jobs.audience_reports(spark, odd_dir, k=10)
    assert rows_of(reports["browser_audience"]) == rows_of(jobs.browser_audience_report(spark, odd_dir))
    assert rows_of(reports["os_audience"]) == rows_of(jobs.os_audience_report(spark, odd_dir))
    assert rows_of(reports["country_audience"]) == rows_of(jobs.country_audience_report(spark, odd_dir))
    assert rows_of(reports["requests_per_hour"]) == rows_of(jobs.requests_per_hour_report(spark, odd_dir))


def test_lookup_without_broadcast_matches_broadcast(spark, odd_dir, expected_enriched):
    from footprints.operators.geo import broadcast_if_bounded, prefix_table
    from footprints.sources.country_file import first_country_per_code

    countries = first_country_per_code(jobs.country_codes(spark, odd_dir).rows)
    tables = prefix_table(jobs.read_table(spark, odd_dir, "ip_ranges"), countries)
    shuffled = broadcast_if_bounded(tables, max_entries=0)
    assert not shuffled.broadcast
    parsed = jobs.parsed_log(spark, odd_dir)
    assert_same_rows(ops.enrich_requests(parsed, shuffled, jobs.agent_rules(spark, odd_dir)), expected_enriched,
                     ops.ENRICHED_COLUMNS)
    broadcast = rows_of(lookup_range(parsed, F.col("ip1"), jobs.ip_prefixes(spark, odd_dir)).select("line_id", "geo"))
    for hot_rows in (1_000_000, 5):
        split = lookup_range(parsed, F.col("ip1"), shuffled, hot_rows=hot_rows).select("line_id", "geo")
        assert rows_of(split) == broadcast


def test_large_rule_tables_give_the_same_labels(spark, odd_dir):
    rules = jobs.agent_rules(spark, odd_dir)
    agents = ops.distinct_agents(jobs.parsed_log(spark, odd_dir))
    unused = spark.range(10_000).select(
        (F.col("id") + 1_000).alias("rule_id"), F.lit("browser").alias("kind"), (-F.col("id")).cast("int").alias("priority"),
        F.concat(F.lit("no agent has this "), "id").alias("token"), F.lit("None").alias("family"))
    assert rows_of(ops.classify_agents(agents, rules.unionByName(unused))) == rows_of(ops.classify_agents(agents, rules))


def test_replaced_rules_and_ranges_take_effect(spark, odd_dir, tmp_path):
    for name in ("agent_rules", "ip_ranges", "country_lines", "weblog_lines"):
        jobs.read_table(spark, odd_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    before = jobs.classify_agents_report(spark, str(tmp_path)).where("browser_family <> 'Other'").count()
    located = jobs.geolocate_ips_report(spark, str(tmp_path)).where("cca2 is not null").count()
    for name in ("agent_rules", "ip_ranges"):
        jobs.read_table(spark, odd_dir, name).limit(0).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
    assert before and jobs.classify_agents_report(spark, str(tmp_path)).where("browser_family <> 'Other'").isEmpty()
    assert located and jobs.geolocate_ips_report(spark, str(tmp_path)).where("cca2 is not null").isEmpty()


def test_ranges_of_all_addresses_are_broadcast(spark):
    # made-up table: 300,000 ranges side by side that cover IPv4, wider ones over them, crowded blocks of single addresses
    import bisect
    import random

    from footprints.operators.geo import broadcast_if_bounded

    pick = random.Random(4)
    cuts = [0, *sorted(pick.sample(range(1, 1 << 32), 299_999)), 1 << 32]
    side_by_side = [(i, a, b - 1, f"c{i % 50}") for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    nested = [(400_000 + i, i << 28, (i + 2) << 28, f"w{i}") for i in range(15)]  # the last one ends beyond IPv4
    nested.append((500_000, 0, (1 << 32) - 1, "all"))
    nested += [(600_000 + i, (9 << 24) + i, (9 << 24) + i + i % 3, f"s{i % 7}") for i in range(3000)]
    table = spark.createDataFrame(side_by_side + nested, "range_id bigint, ip_start bigint, ip_end bigint, cca2 string")
    lookup = broadcast_if_bounded(prefix_table(table).cache())
    assert lookup.broadcast

    numbers = [pick.randrange(1 << 32) for _ in range(3000)] + [(9 << 24) + i for i in range(0, 3100, 3)] + [c - 1 for c in cuts[1:200]]
    ips = {".".join(str(n >> shift & 255) for shift in (24, 16, 8, 0)): n for n in numbers}
    got = dict(rows_of(ops.geolocate(spark.createDataFrame([(ip,) for ip in ips], "ip string"), lookup)))

    def narrowest(n):
        hits = [r for r in nested if r[1] <= n <= r[2]] + [side_by_side[bisect.bisect_right(cuts, n) - 1]]
        return min(hits, key=lambda r: (r[2] - r[1], r[0]))[3]

    assert got == {ip: narrowest(n) for ip, n in ips.items()}
