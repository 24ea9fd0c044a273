"""Reply network, influence, shared authors and conversations against exact solutions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from footprints.operators import networks
from footprints.plans import comments as jobs

from . import oracles
from .helpers import assert_same_rows, rows_of

NOBODY = (None, "[deleted]")


def latest(comments: list[dict]) -> dict[str, dict]:
    order = sorted(comments, key=lambda r: (r["retrieved_on"] is not None, r["retrieved_on"] or 0, r["record_id"]))
    return {r["id"]: r for r in order if r["id"] is not None}


@pytest.fixture(scope="module")
def archive(odd_dir):
    return oracles.comment_rows(odd_dir)


def exact_influence(replies: dict[tuple[str, str], int]) -> dict[str, float]:
    names = sorted({name for pair in replies for name in pair})
    place = {name: i for i, name in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for (a, b), n in replies.items():
        flow[place[b], place[a]] = n
    given = flow.sum(axis=0)
    flow = np.where(given > 0, flow / np.maximum(given, 1), 1 / len(names))
    found = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, found))


def check_influence(found, replies):
    exact = exact_influence(replies)
    given, received = Counter(), Counter()
    for (a, b), n in replies.items():
        given[a] += n
        received[b] += n
    assert {(r.author, r.replies_given, r.replies_received) for r in found} == {(a, given[a], received[a]) for a in exact}
    assert max(abs(r.influence / exact[r.author] - 1) for r in found) < 0.01
    assert sum(r.influence for r in found) == pytest.approx(1)


def test_influence_in_the_archive(spark, odd_dir, archive):
    unique, replies = latest(archive), Counter()
    for r in unique.values():
        parent = unique.get((r["parent_id"] or "")[3:]) if (r["parent_id"] or "").startswith("t1_") else None
        if parent and r["author"] not in NOBODY and parent["author"] not in NOBODY and r["author"] != parent["author"]:
            replies[r["author"], parent["author"]] += 1
    check_influence(jobs.author_influence_report(spark, odd_dir).collect(), replies)


def test_influence_that_swings_between_authors(spark):
    # made-up network: everybody answers one author, who answers all of them, and a ring of three
    replies = {(f"a{i}", "hub"): i + 1 for i in range(40)} | {("hub", f"a{i}"): 1 for i in range(40)} | {("x", "y"): 5, ("y", "z"): 1, ("z", "x"): 2, ("q", "x"): 1}
    network = spark.createDataFrame([(*pair, n) for pair, n in replies.items()], "author string, answered string, replies long")
    check_influence(networks.author_influence(network).collect(), replies)


def overlaps(members: dict[str, set[str]], k: int = 10) -> list[dict]:
    out = []
    for name, own in members.items():
        near = [(-len(own & other) / len(own | other), neighbour, len(own & other)) for neighbour, other in members.items() if neighbour != name and own & other]
        out += [{"subreddit": name, "rank": i, "neighbour": b, "shared": n, "similarity": -s} for i, (s, b, n) in enumerate(sorted(near)[:k], 1)]
    return out


def test_overlap_in_the_archive(spark, odd_dir, archive):
    members = defaultdict(set)
    for r in archive:
        if r["subreddit"] is not None and r["author"] not in NOBODY:
            members[r["subreddit"]].add(r["author"])
    found = jobs.community_overlap_report(spark, odd_dir)
    assert_same_rows(found, overlaps(members), found.columns)


def test_overlap_through_authors_who_write_everywhere(spark):
    # made-up archive: one author holds a third of all comments and writes in every community
    rows = [("everywhere", f"c{i}") for i in range(60)] + [(f"a{i % 17}", f"c{i * 7 % 60}") for i in range(120)]
    table = spark.createDataFrame(rows + rows[:50] + [("[deleted]", "c1"), (None, "c2"), ("a1", None)], "author string, subreddit string")
    members = defaultdict(set)
    for author, community in rows:
        members[community].add(author)
    found = networks.community_overlap(table, k=5, active=7)
    assert_same_rows(found, overlaps(members, 5), found.columns)


def test_conversations(spark, odd_dir, archive):
    unique = latest(archive)
    depth = dict(rows_of(jobs.comment_thread_depth_report(spark, odd_dir), ["id", "depth"]))
    posts = defaultdict(list)
    for r in unique.values():
        if r["link_id"] is not None:
            posts[r["link_id"]].append(r)
    expected = []
    for post, rows in posts.items():
        depths, times = [d for r in rows if (d := depth[r["id"]])], [r["created_utc"] for r in rows if r["created_utc"] is not None]
        expected.append({"link_id": post, "comments": len(rows), "authors": len({r["author"] for r in rows} - set(NOBODY)), "top_level": depths.count(1),
                         "max_depth": max(depths, default=None), "duration_seconds": max(times) - min(times) if times else None})
    found = jobs.conversation_summary_report(spark, odd_dir)
    assert_same_rows(found, expected, found.columns)
