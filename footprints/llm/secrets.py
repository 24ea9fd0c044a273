"""Find credentials in texts, also those that only give themselves away together.

Some strings are secrets by their form: a value assigned to a name like ``password``, an
access key id, a long run of hexadecimal digits. Others are weak candidates: an account
name, a random-looking string or a server address may be harmless. A login consists of
complementary parts, so weak candidates are linked by an interval join: each part opens a
scope of ``SCOPE`` characters on both sides, and an identifier and a secret are reported
when they lie in each other's scope, a server address when both lie in its scope.

Texts are searched whole and where they lie. Spans are ``(kind, start, stop)`` in code
points, ordered by start and then by kind as listed in ``KINDS``.

Defined results: NULL and empty texts have no spans; repeated rows give equal results.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SCOPE = 200
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
CERTAIN = KINDS[:3]

ASCII_ANY_CASE = re.ASCII | re.IGNORECASE
# Secrets by their form, and the least length of the part that must not be shorter.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ASCII_ANY_CASE)
ASSIGN_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Weak candidates.
IDENTIFIER = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""", ASCII_ANY_CASE)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", ASCII_ANY_CASE)

Span = tuple[str, int, int]


def looks_random(value: str) -> bool:
    """Whether a string mixes digits with both cases and repeats few characters."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= 3.5


def link_parts(parts: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``parts`` that have one of ``others`` in their scope, without sharing text with it."""
    starts, stops = sorted(o[1] for o in others), sorted(o[2] for o in others)

    def within(places: list[int], low: int, high: int) -> bool:
        i = bisect_left(places, low)
        return i < len(places) and places[i] <= high

    return [p for p in parts if within(stops, p[1] - SCOPE, p[1]) or within(starts, p[2], p[2] + SCOPE)]


def apart(parts: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``parts`` that share no text with any of ``others``, which are ordered by start."""
    starts, reach = [o[1] for o in others], [0, *accumulate((o[2] for o in others), max)]
    return [p for p in parts if reach[bisect_left(starts, p[2])] <= p[1]]


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    identifiers = [("identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
    keys = [s for s in found if s[0] == "access"]
    if identifiers or keys:
        by_start = sorted(found, key=lambda s: s[1])
        taken = [s for s in by_start if s[0] != "access"]
        random = [("secret", *m.span()) for m in RANDOM.finditer(text) if looks_random(m[0])]
        secrets, names = taken + apart(random, by_start), identifiers + keys
        linked_names, linked_secrets = link_parts(names, secrets), link_parts(secrets, names)
        endpoints = link_parts([("endpoint", *m.span()) for m in ENDPOINT.finditer(text)], linked_names)
        found += [s for s in linked_names + linked_secrets if s[0] not in CERTAIN] + link_parts(endpoints, linked_secrets)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with each stretch covered by spans replaced by ``[REDACTED]``."""
    if not spans:
        return text
    parts, at, stop = [], 0, -1
    for _, start, end in spans:
        if start > stop:
            parts += [text[max(at, stop) : start], "[REDACTED]"]
        stop = max(stop, end)
    return "".join(parts) + text[stop:]


def spans_of(texts: pd.Series) -> pd.Series:
    """The spans of each text, as rows of ``kind, start, stop``."""
    return pd.Series([[{"kind": k, "start": a, "stop": b} for k, a, b in find_secrets(t)] for t in texts], dtype="object")


def redacted(texts: pd.Series) -> pd.Series:
    """Each text without the secrets that it holds."""
    return pd.Series([redact(t, find_secrets(t)) for t in texts], dtype="object")


def secret_spans(text: Column) -> Column:
    """The spans of a text column as an array of ``kind, start, stop``."""
    return F.pandas_udf(spans_of, "array<struct<kind:string,start:int,stop:int>>")(text)


def redact_secrets(text: Column) -> Column:
    """A text column without the secrets that it holds."""
    return F.pandas_udf(redacted, "string")(text)
