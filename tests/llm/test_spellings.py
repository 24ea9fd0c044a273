"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np

from footprints.llm import spellings


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute_force(rows, every: int):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = h % len(run)
            counts[run[:at] + run[at + 1 :] if h % every == 0 else run] += 1
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: sorted((v for v in words if one_edit_apart(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 2 * n else None for w, n in words.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def test_forms_equal_brute_force(spark):
    random = np.random.default_rng(3)
    letters = list("abÀéÿ×")
    stems = ["".join(random.choice(letters, random.integers(4, 9))) for _ in range(25)]
    rows = []
    for i in range(150):
        words = []
        for w in random.choice(stems[: 1 + i % 25], 30):
            at = random.integers(len(w))
            words.append([w, w[:at] + w[at + 1 :], w[:at] + "b" + w[at:], w.upper(), w[:at] + "a" + w[at + 1 :]][min(4, random.geometric(0.4) - 1)])
        rows.append((i, " ".join(words)))
    rows += [(900, None), (901, ""), (902, "12 ?!"), (903, "x" * 70_000), (None, "no id"), rows[5], rows[5]]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, word string, n int").repartition(3)
    found = spellings.spelling_forms(spellings.frequent_words(spellings.words_with_typos(table, every=7))).collect()
    expected = brute_force(rows, 7)
    assert len(found) == len(expected) > 200 and {tuple(r) for r in found} == expected
    assert any(r.root != (r.form or r.word) for r in found)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert spellings.spelling_forms(spellings.frequent_words(spellings.words_with_typos(none))).count() == 0
