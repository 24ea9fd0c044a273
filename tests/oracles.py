"""Brute-force expectations computed without Spark, from the same Parquet tables.

Each function restates a job's definition in the most direct way (Python's ``re``,
``datetime``, ``csv`` and ``json``; DuckDB for loading and plain SQL), so that the
Spark implementations can be compared against an independent formulation.
"""

from __future__ import annotations

import csv
import hashlib
import io
import json
import re
from datetime import datetime, timezone

import duckdb

LOG_PATTERN = re.compile(
    r'(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\]  "(\S+) (\S+) (\S+)" (\d{3}) (\d+) '
    r'"(.*)" "(.*)" (\S+) "(\S+), (\S+), (\S+), (\S+)"',
    re.ASCII,
)
FIELDS = [
    "ipaddress", "clientidentd", "userid", "datetime", "method", "endpoint", "protocol", "responsecode",
    "contentsize", "referrer", "agent", "duration", "ip1", "ip2", "ip3", "ip4",
]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def table(data_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM '{data_dir}/{name}.parquet'")
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def parse_line(line: str | None) -> dict:
    m = LOG_PATTERN.fullmatch(line) if line is not None else None
    if not m:
        return {**{f: None for f in FIELDS}, "parsed": False}
    out = dict(zip(FIELDS, m.groups()))
    for name, bits in (("responsecode", 31), ("contentsize", 63)):
        value = int(out[name])
        out[name] = value if value < 2**bits else None
    out["parsed"] = True
    return out


def parse_time(text: str | None) -> datetime | None:
    if text is None:
        return None
    m = re.fullmatch(r"(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})", text, re.ASCII)
    if not m or m.group(2) not in MONTHS:
        return None
    day, mon, year, hh, mm, ss, sign, oh, om = m.groups()
    try:
        local = datetime(int(year), MONTHS.index(mon) + 1, int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return None
    if int(oh) > 18 or int(om) > 59:
        return None
    offset = (int(oh) * 60 + int(om)) * (1 if sign == "+" else -1)
    from datetime import timedelta

    return (local - timedelta(minutes=offset)).replace(tzinfo=None)


def ipv4_number(ip: str | None) -> int | None:
    if ip is None:
        return None
    m = re.fullmatch(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})", ip, re.ASCII)
    if not m:
        return None
    parts = [int(p) for p in m.groups()]
    if any(p > 255 for p in parts):
        return None
    return (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3]


def geolocate(ips: list[str], ranges: list[dict]) -> dict[str, str | None]:
    usable = [
        r for r in ranges
        if r["cca2"] is not None and r["ip_start"] is not None and r["ip_end"] is not None
        and r["ip_start"] <= r["ip_end"]
    ]
    out = {}
    for ip in ips:
        n = ipv4_number(ip)
        best = None
        if n is not None:
            for r in usable:
                if r["ip_start"] <= n <= r["ip_end"]:
                    key = (r["ip_end"] - r["ip_start"], r["range_id"])
                    if best is None or key < best[0]:
                        best = (key, r["cca2"])
        out[ip] = best[1] if best else None
    return out


def country_rows(lines: list[dict]) -> list[tuple]:
    ordered = sorted(lines, key=lambda r: r["line_no"])
    rows = []
    for r in ordered[1:]:
        if r["line"] is None or r["line"].strip() == "":
            continue
        fields = next(csv.reader(io.StringIO(r["line"]), doublequote=True))
        if len(fields) != 3:
            continue
        rows.append((r["line_no"], *[f.strip() for f in fields]))
    return rows


def first_country(rows: list[tuple]) -> dict[str, tuple]:
    out = {}
    for line_no, cn, cca2, cca3 in sorted(rows):
        out.setdefault(cca2, (cca3, cn))
    return out


def classify(agent: str | None, rules: list[dict], kind: str) -> str:
    if agent is None or agent in ("", "-"):
        return "Other"
    for r in sorted((r for r in rules if r["kind"] == kind), key=lambda r: (r["priority"], r["rule_id"])):
        if r["token"] in agent:
            return r["family"]
    return "Other"


def visitor_id(ip: str, agent: str) -> int:
    return int(hashlib.md5(f"{ip}|{agent}".encode()).hexdigest()[:15], 16)


def enriched(data_dir: str, log: str = "weblog_lines") -> list[dict]:
    lines = table(data_dir, log)
    parsed = [{"line_id": r["line_id"], "log_file": r["log_file"], **parse_line(r["line"])} for r in lines]
    ips = sorted({p["ip1"] for p in parsed if p["ip1"] is not None})
    codes = geolocate(ips, table(data_dir, "ip_ranges"))
    countries = first_country(country_rows(table(data_dir, "country_lines")))
    rules = table(data_dir, "agent_rules")
    out = []
    for p in parsed:
        if p["ip1"] is None or p["agent"] is None:
            continue
        code = codes.get(p["ip1"])
        if code is None or code not in countries:
            continue
        out.append({
            "line_id": p["line_id"],
            "log_file": p["log_file"],
            "visitor_id": visitor_id(p["ip1"], p["agent"]),
            "cca3": countries[code][0],
            "event_time": parse_time(p["datetime"]),
            "browser_family": classify(p["agent"], rules, "browser"),
            "os_family": classify(p["agent"], rules, "os"),
            "endpoint": p["endpoint"],
            "referrer": p["referrer"],
            "method": p["method"],
            "response_code": p["responsecode"],
            "content_size": p["contentsize"],
        })
    return out


def comment_rows(data_dir: str) -> list[dict]:
    out = []
    for r in table(data_dir, "comment_records"):
        try:
            obj = json.loads(r["raw"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue

        def text(key):
            v = obj.get(key)
            return v if isinstance(v, str) else None

        def integer(key):
            v = obj.get(key)
            return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None

        cu = obj.get("created_utc")
        if isinstance(cu, bool):
            created = None
        elif isinstance(cu, int):
            created = cu
        elif isinstance(cu, str) and re.fullmatch(r"[0-9]+", cu):
            created = int(cu) if int(cu) < 2**63 else None
        else:
            created = None
        year = datetime.fromtimestamp(created, tz=timezone.utc).year if created is not None else None
        ctrl = integer("controversiality")
        out.append({
            "record_id": r["record_id"], "id": text("id"), "author": text("author"),
            "subreddit": text("subreddit"), "body": text("body"), "score": integer("score"),
            "created_utc": created, "parent_id": text("parent_id"), "link_id": text("link_id"),
            "controversiality": ctrl if ctrl is not None and -(2**31) <= ctrl < 2**31 else None,
            "retrieved_on": integer("retrieved_on"), "year": year,
        })
    return out
