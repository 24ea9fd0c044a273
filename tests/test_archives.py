from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from footprints.operators import archives as ops
from footprints.operators.ingest import LocalCopier, ingest_plan, run_ingest
from footprints.plans import archives as jobs
from footprints.sources.files import dataset_bytes_at, list_files

from . import oracles
from .helpers import assert_same_rows, rows_of


def _entries(data_dir):
    out = []
    for m in oracles.table(data_dir, "archive_manifests"):
        root = ET.fromstring(m["xml"].encode())
        for pos, f in enumerate(root.findall("file"), start=1):
            size = f.find("size")
            text = size.text.strip() if size is not None and size.text is not None else None
            fsize = int(text) if text is not None and re.fullmatch(r"[0-9]+", text) else None
            out.append({"manifest_id": m["manifest_id"], "source": m["source"], "position": pos,
                        "fname": f.get("name"), "fsize": fsize})
    return out


@pytest.fixture(scope="module")
def odd_entries(odd_dir):
    return _entries(odd_dir)


def _classified(entries):
    out = []
    for e in entries:
        if not e["fname"].endswith(".bz2"):
            continue
        mb = e["fsize"] / 1_000_000 if e["fsize"] is not None else None
        cls = "unknown" if mb is None else ("large" if mb >= 3000 else "small")
        out.append({**e, "size_mb": mb, "size_class": cls})
    return out


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_manifest_scan_matches_element_tree(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(jobs.manifest_scan_report(spark, data_dir), _entries(data_dir),
                     ["manifest_id", "source", "position", "fname", "fsize"])


def test_manifest_missing_size_does_not_shift(spark):
    # made-up manifest: the second entry has no size, the third an unreadable one
    xml = ('<files><file name="data/2008/a.bz2"><size>3000000000</size></file>'
           '<file name="data/2009/b.bz2"></file><file name="c&amp;d.bz2"><size> unknown </size></file>'
           '<file name="data/2010/e.bz2"><size> 12 </size></file></files>')
    df = spark.createDataFrame([(1, "m", xml)], "manifest_id bigint, source string, xml string")
    from footprints.sources.manifests import scan_manifests

    assert rows_of(scan_manifests(df), ["position", "fname", "fsize"]) == [
        (1, "data/2008/a.bz2", 3000000000), (2, "data/2009/b.bz2", None), (3, "c&d.bz2", None), (4, "data/2010/e.bz2", 12)]


def test_size_classes_and_paths(spark, odd_dir, odd_entries):
    classified = _classified(odd_entries)
    cols = ["manifest_id", "position", "fname", "fsize", "size_mb", "size_class"]
    assert_same_rows(jobs.manifest_size_classes_report(spark, odd_dir), classified, cols)
    paths = [{"manifest_id": c["manifest_id"], "position": c["position"], "fname": c["fname"],
              "year": c["fname"].split("/")[1] if "/" in c["fname"] else None,
              "file_name": c["fname"].split("/")[-1], "target": "raw/" + c["fname"].split("/")[-1]} for c in classified]
    assert_same_rows(jobs.archive_paths_report(spark, odd_dir), paths,
                     ["manifest_id", "position", "fname", "year", "file_name", "target"])
    counts = jobs.large_archive_count_report(spark, odd_dir).first()
    assert counts["large_files"] == sum(c["size_class"] == "large" for c in classified)
    assert counts["unknown_files"] == sum(c["size_class"] == "unknown" for c in classified)


def test_manifest_by_year(spark, odd_dir, odd_entries):
    best = {}
    for c in _classified(odd_entries):
        year = c["fname"].split("/")[1] if "/" in c["fname"] else None
        size = best.get(c["fname"], (year, None))[1]
        if c["fsize"] is not None and (size is None or c["fsize"] > size):
            size = c["fsize"]
        best[c["fname"]] = (year, size)
    per_year = defaultdict(list)
    for year, size in best.values():
        per_year[year].append(size)
    got = {r["year"]: r for r in jobs.manifest_by_year_report(spark, odd_dir).collect()}
    assert set(got) == set(per_year)
    for year, sizes in per_year.items():
        known = [s for s in sizes if s is not None]
        r = got[year]
        assert r["files"] == len(sizes)
        assert r["large_files"] == sum(s >= 3_000_000_000 for s in known)
        assert r["unknown_size"] == len(sizes) - len(known)
        assert (r["total_mb"] is None and not known) or abs(r["total_mb"] - sum(known) / 1e6) < 1e-6


def _is_data(path):
    return not any(seg.startswith(("_", ".")) for seg in path.split("/"))


def test_dataset_bytes_ratio_and_years(spark, odd_dir):
    listing = oracles.table(odd_dir, "archive_listing")
    totals = defaultdict(lambda: [0, 0])
    for r in listing:
        t = totals[r["dataset"]]
        if _is_data(r["path"]):
            t[0] += 1
            t[1] += r["size"]
    assert dict((d, (f, b)) for d, f, b in rows_of(jobs.dataset_bytes_report(spark, odd_dir))) == {
        d: tuple(v) for d, v in totals.items()}
    ratio = jobs.conversion_ratio_report(spark, odd_dir).first()
    raw, conv = totals.get("raw", [0, 0])[1], totals.get("converted", [0, 0])[1]
    assert (ratio["raw_bytes"], ratio["converted_bytes"]) == (raw, conv)
    assert ratio["ratio"] == pytest.approx(conv / raw)
    years = defaultdict(lambda: [0, 0])
    for r in listing:
        m = re.search(r"(?:^|/)year=(\d{4})(?:/|$)", r["path"])
        if r["dataset"] == "converted" and _is_data(r["path"]) and m:
            years[int(m.group(1))][0] += 1
            years[int(m.group(1))][1] += r["size"]
    assert {y: (f, b) for y, f, b in rows_of(jobs.converted_years_report(spark, odd_dir))} == {
        y: tuple(v) for y, v in years.items()}


def test_conversion_ratio_without_raw_bytes(spark):
    listing = spark.createDataFrame([("s/converted/year=2014/p.parquet", "converted", 10)], "path string, dataset string, size bigint")
    row = ops.conversion_ratio(listing).first()
    assert (row["raw_bytes"], row["converted_bytes"], row["ratio"]) == (0, 10, None)


def test_listing_real_files(spark, scratch):
    for rel, size in [("a/x.txt", 5), ("a/_SUCCESS", 0), ("a/.x.txt.crc", 3), ("b/c/y.txt", 11), ("_temporary/z", 7)]:
        os.makedirs(os.path.dirname(f"{scratch}/{rel}"), exist_ok=True)
        with open(f"{scratch}/{rel}", "wb") as fh:
            fh.write(b"x" * size)
    assert dataset_bytes_at(spark, scratch) == 16
    assert sorted(r["name"] for r in list_files(spark, scratch).collect()) == ["x.txt", "y.txt"]


def test_ingest_copies_skips_rejects_and_reruns(spark, scratch):
    # made-up archives on local disk standing in for a download mirror
    source, store = f"{scratch}/mirror", f"{scratch}/store"
    files = {"comments/2010/a.bz2": 10, "comments/2011/b.bz2": 20, "comments/2012/big.bz2": 30,
             "x/2013/dup.bz2": 4, "y/2013/dup.bz2": 4, "comments/2014/gone.bz2": 6, "comments/2014/short.bz2": 9}
    for name, size in files.items():
        if name.endswith("gone.bz2"):
            continue
        os.makedirs(os.path.dirname(f"{source}/{name}"), exist_ok=True)
        with open(f"{source}/{name}", "wb") as fh:
            fh.write(b"z" * (size - 2 if name.endswith("short.bz2") else size))
    os.makedirs(f"{store}/raw", exist_ok=True)
    with open(f"{store}/raw/a.bz2", "wb") as fh:
        fh.write(b"z" * 10)
    archives = spark.createDataFrame(
        [(n, s if not n.endswith("big.bz2") else None, n.split("/")[-1], "raw/" + n.split("/")[-1]) for n, s in files.items()],
        "fname string, fsize bigint, file_name string, target string",
    )
    store_rows = spark.createDataFrame([("a.bz2", 10)], "name string, size bigint")
    receipts = jobs.ingest_archives(spark, archives, store_rows, LocalCopier(source, store), f"{scratch}/r1")
    got = {r["fname"]: (r["route"], r["status"], r["error"] is not None) for r in receipts.collect()}
    assert got == {
        "comments/2010/a.bz2": ("small", "skipped", False),
        "comments/2011/b.bz2": ("small", "copied", False),
        "comments/2012/big.bz2": ("large", "copied", False),
        "x/2013/dup.bz2": ("small", "rejected", False),
        "y/2013/dup.bz2": ("small", "rejected", False),
        "comments/2014/gone.bz2": ("small", "failed", True),
        "comments/2014/short.bz2": ("small", "failed", True),
    }
    assert sorted(os.listdir(f"{store}/raw")) == ["a.bz2", "b.bz2", "big.bz2"]
    listed = list_files(spark, f"{store}/raw").select("name", "size")
    again = jobs.ingest_archives(spark, archives.where(~F.col("fname").endswith("big.bz2")), listed,
                                 LocalCopier(source, store), f"{scratch}/r2")
    statuses = {r["fname"]: r["status"] for r in again.collect()}
    assert statuses["comments/2011/b.bz2"] == "skipped" and "copied" not in statuses.values()


def test_ingest_plan_routes_threshold(spark):
    archives = spark.createDataFrame(
        [("a", 2_999_999_999, "a", "raw/a"), ("b", 3_000_000_000, "b", "raw/b"), ("c", None, "c", "raw/c")],
        "fname string, fsize bigint, file_name string, target string",
    )
    empty = spark.createDataFrame([], "name string, size bigint")
    assert dict(rows_of(ingest_plan(archives, empty), ["fname", "route"])) == {"a": "small", "b": "large", "c": "large"}


def test_copies_are_spread_over_tasks(spark):
    from pyspark import TaskContext

    # made-up archives; the copier reports its task as an error message
    sizes = [(f"s{i}", 1000 + i, "small") for i in range(40)] + [(f"l{i}", None, "large") for i in range(9)]
    plan = spark.createDataFrame([(n, n, s, r, None) for n, s, r in sizes], "fname string, target string, fsize bigint, route string, status string")
    receipts = run_ingest(plan, lambda *_: str(TaskContext.get().partitionId())).collect()
    tasks = {route: [r["error"] for r in receipts if r["route"] == route] for route in ("small", "large")}
    assert len(receipts) == 49 and len(set(tasks["large"])) == 9 and not set(tasks["large"]) & set(tasks["small"])
    counts = [tasks["small"].count(t) for t in set(tasks["small"])]
    assert len(counts) == min(40, spark.sparkContext.defaultParallelism) and max(counts) - min(counts) <= 1


def test_large_files_are_copied_in_parts(tmp_path):
    data = bytes(range(256)) * 5
    (tmp_path / "a").write_bytes(data)
    copier = LocalCopier(str(tmp_path), str(tmp_path), chunk_bytes=7, part_bytes=100)
    assert copier("a", "raw/a", len(data), "large") is None and (tmp_path / "raw/a").read_bytes() == data
    assert "size mismatch" in copier("a", "raw/b", 1, "large") and not (tmp_path / "raw/b").exists()


def test_copy_backlog_states(spark, odd_dir, odd_entries):
    best = {}
    for c in _classified(odd_entries):
        size = best.get(c["fname"])
        if c["fsize"] is not None and (size is None or c["fsize"] > size):
            size = c["fsize"]
        best[c["fname"]] = size
    stored = {}
    for r in oracles.table(odd_dir, "archive_listing"):
        if r["dataset"] == "raw":
            stored[r["name"]] = max(stored.get(r["name"], r["size"]), r["size"])
    got = {r["fname"]: r["state"] for r in jobs.archive_copy_backlog_report(spark, odd_dir).collect()}
    assert set(got) == set(best)
    for fname, size in best.items():
        have = stored.get(fname.split("/")[-1])
        want = "missing" if have is None else "unknown_size" if size is None else "complete" if have == size else "incomplete"
        assert got[fname] == want
