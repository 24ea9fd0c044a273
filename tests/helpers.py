from __future__ import annotations

import math

from pyspark.sql import DataFrame


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def dicts_to_rows(dicts: list[dict], columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(d[c]) for c in columns) for d in dicts), key=repr)


def assert_same_rows(df: DataFrame, expected: list[dict], columns: list[str]) -> None:
    got = rows_of(df, columns)
    want = dicts_to_rows(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
